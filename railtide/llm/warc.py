"""Read and write deduplicated WARC archives, storing each payload once and its duplicates as revisit records.

Tasks stream records through PyArrow, so archives can be stored on a shared mount, HDFS, S3, Google Cloud Storage or
Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    byte_sizes,
    slice_by_bytes,
    encode_utf8,
)
from railtide.llm.distinct import compute_salt, unused_column_name
from railtide.llm.warc_records import build_warcinfo_record, page_record, read_pages
from railtide.llm.workspace import Workspace
from railtide.pruning import BLOOM_FILTER_WORDS, KeyBloomFilter
from railtide.relational import aggregate, with_columns, select, union_all
from railtide.storage.files import Folder
from railtide.storage.tables import VersionedTable

RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, original_record_id string, "
    "payload_digest string, payload_bytes long, payload binary"
)

_OWN = "railtide"
_CAPTURE_STRUCT = "struct(page_id, url, digest)"
_TASK_BYTES = 1 << 27


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    payload: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 25,
    captured: datetime | None = None,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> None:
    """Write one record per row to a directory of ``.warc.gz`` files, from ``page_id``, ``url`` and the ``payload`` column.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest ID becomes the
    response and the rest become revisits. All headers are regenerated and dated ``captured`` (default: now). Files roll
    over at ``archive_bytes``. To deduplicate existing archives, pass their resolved records with ``payload="payload"``.

    Files become visible atomically when their index is published, replacing those of any earlier write. Rerun the write
    if it is interrupted. ``filter_words`` caps the broadcast Bloom filter of revisits and does not affect the result.

    - Null payloads are treated as empty, and long payloads are not truncated.
    - Null IDs sort lowest, and the greater URL breaks ties. Rows identical in all three columns count as one capture,
      and the same record is written once per row.
    - A null or empty URL is read back as null. Spaces and control characters in URLs are percent-encoded.
    - Other columns are ignored, and empty input produces a directory with no records.
    """
    warc_date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    folder = Folder(pages.sparkSession, path)
    uri = folder.uri()
    run_dir = f"{_OWN}-run-{uuid.uuid4().hex[:12]}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_filesystem(uri)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(byte_sizes(batch["payload"]))
        )
        records = (
            page_record(page, warc_date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_record in records:
            # Each task attempt uses unique file names, and Spark commits only one attempt's file listing.
            filename = f"{uuid.uuid4().hex}.warc.gz"
            file_system.create_dir(f"{base_path}/{run_dir}")
            with file_system.open_output_stream(
                f"{base_path}/{run_dir}/{filename}", compression=None
            ) as file:
                bytes_written = file.write(
                    build_warcinfo_record(filename, warc_date)
                ) + file.write(first_record)
                while bytes_written < archive_bytes and (record := next(records, None)):
                    bytes_written += file.write(record)
            yield pa.record_batch(
                {"file": [f"{run_dir}/{filename}"], "size": [bytes_written]}
            )

    with Workspace(pages.sparkSession) as workspace:
        records = _deduplicate_payloads(
            pages, payload, min_revisit_bytes, filter_words, workspace
        )
        _index(folder, pages.sparkSession).replace(
            records.mapInArrow(write_files, "file string, size long")
        )


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the relative path (``file``) and ``size`` of each archive in a directory.

    For a directory created by ``write_archives``, read its index, raising ``FileNotFoundError`` if no write has
    completed. For any other directory, list all ``.warc`` and ``.warc.gz`` files.
    """
    folder = Folder(spark, path)
    if folder.glob(f"{_OWN}-{{index,run-*}}"):
        return _index(folder, spark).read()
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return select(files, file="substring_index(path, '/', -1)", size="length")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from every file in ``list_archive_files``, using ``RECORDS_SCHEMA``.

    Response digests are computed from the bytes read. Each task buffers only a few records, regardless of file size.
    """
    schema = arrow_schema(RECORDS_SCHEMA)
    uri = Folder(spark, path).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, base_path), records, buffered_bytes = (
            _resolve_filesystem(uri),
            [],
            0,
        )
        for filename in (
            filename for batch in batches for filename in batch["file"].to_pylist()
        ):
            with io.BufferedReader(
                file_system.open_input_stream(f"{base_path}/{filename}", None),
                SLICE_BYTES,
            ) as file:
                for record in read_pages(file):
                    records.append(record)
                    buffered_bytes += 256 + (record["payload_bytes"] or 0)
                    if buffered_bytes >= 8 * SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    files = list_archive_files(spark, path)
    n_files, n_bytes = files.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    n_partitions = min(
        n_files, max(2 * spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    )
    return (
        files.select("file")
        .repartition(max(n_partitions, 1))
        .mapInArrow(read_files, RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload and size from its response, and add that response's page ID as ``refers_to``.

    Responses are joined on payload digest, using the highest ID if several match. If none match, all three columns
    stay null. Drop ``payload`` to shuffle only headers. The input is scanned three times, so materialize it first.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    digest_col, salt_col, original_col = (
        unused_column_name(records, prefix) for prefix in ("digest", "salt", "original")
    )
    salted_records = records.withColumns(
        {
            digest_col: F.expr("if(record_type = 'revisit', payload_digest, NULL)"),
            salt_col: compute_salt("record_id"),
        }
    )
    responses = with_columns(
        records.where("record_type = 'response'"), **{digest_col: "payload_digest"}
    )
    originals = aggregate(
        responses,
        [digest_col],
        **{original_col: f"max(struct({', '.join(['page_id', *payload_cols])}))"},
    )
    salted_originals = (
        salted_records.select(digest_col, salt_col)
        .distinct()
        .join(originals, digest_col)
    )
    return with_columns(
        salted_records.join(salted_originals, [digest_col, salt_col], "left"),
        **{name: f"coalesce({name}, {original_col}.{name})" for name in payload_cols},
        refers_to=f"{original_col}.page_id",
    ).drop(digest_col, salt_col, original_col)


def _deduplicate_payloads(
    pages: DataFrame,
    payload: str,
    min_revisit_bytes: int,
    filter_words: int,
    workspace: Workspace,
) -> DataFrame:
    """Set ``original`` on each revisit and clear its payload.

    Only headers are shuffled by digest, after partial aggregation to one row per digest. The original is then
    replicated for each salt among its pages, which avoids join skew when most pages share a payload. Revisits are built
    from headers alone. Responses stream from the scan to the output files, with a broadcast Bloom filter excluding
    revisits. The filter's few false positives are recovered in another scan.
    """
    payloads = pages.select("page_id", "url", encode_utf8(payload).alias("payload"))
    payloads = with_columns(
        payloads, digest="unhex(sha1(payload))", size="length(payload)"
    )
    headers = workspace.save(
        payloads.drop("payload").withColumn("salt", compute_salt("page_id")),
        "page-headers",
    )
    digest_groups = aggregate(
        headers.where(f"size >= {min_revisit_bytes:d}"),
        ["digest"],
        original="max(struct(page_id, url))",
        n_pages="count(*)",
        salts="collect_set(salt)",
    )
    originals = select(
        digest_groups.where("n_pages > 1"), "digest", "original", salt="explode(salts)"
    )
    classified = headers.join(originals, ["digest", "salt"], "left").drop("salt")
    classified = workspace.save(
        with_columns(
            classified, original="if(original != struct(page_id, url), original, NULL)"
        ),
        "page-roles",
    )

    revisits = classified.where("original IS NOT NULL")
    revisit_filter = KeyBloomFilter(revisits, [_CAPTURE_STRUCT], filter_words)
    false_positives = select(
        revisit_filter.admit(classified.where("original IS NULL")),
        capture=_CAPTURE_STRUCT,
    )
    false_positives = workspace.save(false_positives, "mistaken-pages")
    recovery_candidates = KeyBloomFilter(
        false_positives, ["capture", "1"], filter_words
    ).admit(with_columns(revisit_filter.admit(payloads), capture=_CAPTURE_STRUCT))
    responses = union_all(
        [
            revisit_filter.reject(payloads),
            recovery_candidates.join(false_positives, "capture", "left_semi").drop(
                "capture"
            ),
        ]
    )
    return responses.unionByName(
        with_columns(revisits, payload="X''"), allowMissingColumns=True
    )


def _index(folder: Folder, spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, folder.child(f"{_OWN}-index"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
