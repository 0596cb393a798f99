"""Deduplicate texts so that each distinct text is processed only once.

Duplicates are identified by digest and aggregated before the shuffle. The join back to the documents is salted by
document id to avoid skew, so even a text that makes up a third of the corpus does not produce an oversized task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.llm.batches import encode_utf8
from railtide.llm.workspace import Workspace, coalesce_like_source
from railtide.relational import aggregate, with_columns, hint_sort_merge_join

_NUM_SALTS = 1 << 16

# Canonical sort order for texts: by minimum document id, nulls last.
TEXT_ORDER = "doc_id IS NULL AS no_id, doc_id, text_id"


def compute_salt(id_col: str) -> Column:
    """Hash ``id_col`` into a fixed number of salt values to distribute the rows of a hot key."""
    return F.pmod(F.hash(id_col), F.lit(_NUM_SALTS))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


class DistinctTexts:
    """The distinct texts in a set of documents. Null and empty texts are treated as equal.

    ``table`` has one row per text: a unique ``text_id``, its minimum ``doc_id``, ``n_copies`` and the given
    ``summary`` of the text. The text itself is not stored; it is read from the source on demand.
    """

    def __init__(self, docs: DataFrame, summary: Column, workspace: Workspace) -> None:
        self._docs = docs
        hashed_docs = docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            compute_salt("doc_id").alias("salt"),
            summary.alias("found"),
        )
        agg_exprs = {
            "doc_id": "min(doc_id)",
            "n_copies": "count(*)",
            "salts": "collect_set(salt)",
        }
        texts = coalesce_like_source(
            aggregate(hashed_docs, ["digest"], **agg_exprs, summary="first(found)"),
            docs,
        )
        self.table = workspace.save(
            with_columns(texts, text_id="monotonically_increasing_id()"), "texts"
        )

    def fetch(self, requested: DataFrame) -> DataFrame:
        """Add ``doc_id`` and the UTF-8 encoded ``text`` to ``requested``, which must be unique on ``text_id``."""
        lookup_keys = self.table.selectExpr(
            "text_id", "doc_id", "digest", "array_min(salts) AS salt"
        )
        texts = self._docs.select(
            _text_digest().alias("digest"),
            compute_salt("doc_id").alias("salt"),
            encode_utf8().alias("text"),
        )
        matched = texts.join(lookup_keys.join(requested, "text_id"), ["digest", "salt"])
        return coalesce_like_source(
            matched.dropDuplicates(["digest", "salt"]).drop("digest", "salt"),
            self._docs,
        )

    def addressed(self, results: DataFrame) -> DataFrame:
        """Left join ``results`` onto the distinct texts. Callers must keep ``digest`` and ``salts`` for ``attach``."""
        return coalesce_like_source(
            self.table.join(results, "text_id", "left"), self._docs
        )

    def attach(self, results: DataFrame) -> tuple[DataFrame, str]:
        """Join per-text results onto the documents as a struct column. Return the DataFrame and that column's name.

        The struct also has ``is_first``, which is true for exactly one row per text, one with its minimum id.
        ``results`` must include ``digest``, ``salts`` and ``doc_id`` from ``addressed``.
        """
        digest_col, salt_col, first_col, result_col = (
            unused_column_name(self._docs, name)
            for name in ("digest", "salt", "first", "result")
        )
        fields = F.struct(
            *(name for name in results.columns if name not in ("digest", "salts"))
        )
        salted_results = results.select(
            F.col("digest").alias(digest_col),
            F.explode("salts").alias(salt_col),
            fields.alias(result_col),
        )
        row_number = F.row_number().over(
            Window.partitionBy(digest_col, salt_col).orderBy(F.asc_nulls_last("doc_id"))
        )
        docs = self._docs.withColumns(
            {digest_col: _text_digest(), salt_col: compute_salt("doc_id")}
        ).withColumn(first_col, row_number == 1)
        is_first = F.col(first_col) & F.col("doc_id").eqNullSafe(
            F.col(result_col)["doc_id"]
        )
        joined = docs.join(
            hint_sort_merge_join(salted_results), [digest_col, salt_col], "left"
        )
        flagged = joined.withColumn(
            result_col, F.col(result_col).withField("is_first", is_first)
        )
        return (
            coalesce_like_source(
                flagged.drop(digest_col, salt_col, first_col), self._docs
            ),
            result_col,
        )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(encode_utf8(), 256)), 1, 16)
