"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Document pieces are shuffled by hash into fixed-size blocks, and each block is packed independently. Only the last
sequences in a block are left underfilled, so padding overhead is close to that of packing the whole corpus at once.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from railtide.llm.workspace import Workspace
from railtide.relational import aggregate, with_columns, with_row_number, select

# Training cost per sequence, in tokens: fixed overhead + sequence length + a quadratic attention term.
SEQUENCE_COSTS = MappingProxyType(
    {size: 128 + size + size**2 / 32768 for size in (512, 1024, 2048, 4096, 8192)}
)

_PLACEMENT_SCHEMA = "sequence_id long, sequence_length long, sequence_offset long"


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    block_pieces: int = 16384,
) -> DataFrame:
    """Build a packing plan from ``doc_id`` and ``n_tokens``. ``costs`` maps each allowed sequence length to its cost.

    Documents are split only if they exceed the maximum length, into full-length pieces and a remainder. Pieces are
    assigned longest first to the open sequence, of any length, with the tightest fit. If none has enough capacity, a
    new sequence is opened at the length with the lowest cost per token that fits the piece. Finally, each sequence
    shrinks to the cheapest length that fits its contents.

    Returns one row per piece and drops other input columns. ``doc_id``, ``doc_offset`` and ``n_tokens`` identify the
    piece's tokens, and ``sequence_id``, ``sequence_length`` and ``sequence_offset`` give their placement.

    - A document with a null or non-positive token count gets one row with 0 tokens and a null sequence.
    - Duplicate rows and null IDs are packed like any other row. Empty input returns an empty plan.
    - Ties are broken by smaller ID hash, earliest opened sequence and shorter length, so the plan does not depend
      on row order or partitioning.
    """
    if not costs or min(costs) < 1 or block_pieces < 1:
        raise ValueError(
            "at least one length is needed, and lengths and block_pieces must be positive"
        )
    costs, max_length = dict(sorted(costs.items())), max(costs)
    token_counts = select(docs, "doc_id", total="greatest(bigint(n_tokens), 0L)")
    offsets = select(
        token_counts,
        "*",
        doc_offset=f"explode(sequence(0L, greatest(total - 1, 0L), {max_length:d}L))",
    )
    pieces = select(
        offsets,
        "doc_id",
        "doc_offset",
        n_tokens=f"least(total - doc_offset, {max_length:d}L)",
    )
    with Workspace(docs.sparkSession) as workspace:
        hashed_pieces = with_columns(
            workspace.save(pieces, "pieces"),
            lot="xxhash64(doc_id, doc_offset, n_tokens)",
        )
        numbered_pieces = with_row_number(hashed_pieces, ["lot", *pieces.columns])

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("n_tokens", "descending"), ("row_no", "ascending")])
        lengths = block["n_tokens"].to_numpy()
        placement = np.zeros((3, len(block)), np.int64)
        placement[:, lengths > 0] = pack_best_fit(lengths[lengths > 0].tolist(), costs)
        placement[0] += block["block"][0].as_py() * block_pieces
        plan = block.select(["doc_id", "doc_offset", "n_tokens"])
        for name, values in zip(
            ("sequence_id", "sequence_length", "sequence_offset"), placement
        ):
            plan = plan.append_column(name, pa.array(values, mask=lengths == 0))
        return plan

    blocks = with_columns(
        numbered_pieces, block=f"(row_no - 1) div {block_pieces:d}"
    ).groupBy("block")
    return blocks.applyInArrow(
        pack_block,
        StructType(
            [*pieces.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)]
        ).toNullable(),
    )


def fill_sequences(plan: DataFrame, docs: DataFrame, pad_id: int) -> DataFrame:
    """Assemble sequences from a packing plan and the documents' ``token_ids``.

    Returns ``sequence_id``, ``token_ids`` padded to the sequence length, and the pieces' ``doc_ids`` and
    ``piece_lengths`` in order, which can be used to build an attention mask.

    The plan is joined on ``doc_id`` alone, so a null or duplicate ID among documents with tokens raises
    ``ValueError``. Rows with null or empty ``token_ids`` are dropped, and an empty plan returns no sequences.
    """
    docs = docs.select("doc_id", "token_ids").where("array_size(token_ids) > 0")
    if (
        invalid_row := aggregate(docs, ["doc_id"], copies="count(*)")
        .where("copies > 1 OR doc_id IS NULL")
        .first()
    ):
        raise ValueError(
            f"documents need ids of their own to be packed, but {invalid_row.doc_id} is null or repeated"
        )
    placements = plan.where("sequence_id IS NOT NULL")
    doc_plans = aggregate(
        placements,
        ["doc_id"],
        pieces=f"collect_list(struct({', '.join(plan.drop('doc_id').columns)}))",
    )
    pieces = docs.join(doc_plans, "doc_id").selectExpr("*", "inline(pieces)")
    pieces = with_columns(
        pieces, tokens="slice(token_ids, int(doc_offset) + 1, int(n_tokens))"
    )
    parts_expr = (
        "sort_array(collect_list(struct(sequence_offset, doc_id, n_tokens, tokens)))"
    )
    sequences = aggregate(
        pieces,
        ["sequence_id", "sequence_length"],
        parts=parts_expr,
        used="sum(n_tokens)",
    )
    return select(
        sequences,
        "sequence_id",
        token_ids=f"concat(flatten(parts.tokens), array_repeat({pad_id:d}, int(sequence_length - used)))",
        doc_ids="parts.doc_id",
        piece_lengths="parts.n_tokens",
    )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces by best fit in the given order, returning their sequence IDs, final sequence lengths and offsets."""
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    by_token_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    open_sequences: list[tuple[int, int]] = []
    used_tokens, sequence_ids, offsets = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_tokens, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_tokens, sequence_id = next(
                length for length in by_token_cost if length >= size
            ), len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if free_tokens > size:
            insort(open_sequences, (free_tokens - size, sequence_id))
    final_lengths = [
        next(length for length in by_cost if length >= used) for used in used_tokens
    ]
    return (
        sequence_ids,
        [final_lengths[sequence_id] for sequence_id in sequence_ids],
        offsets,
    )
