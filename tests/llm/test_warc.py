import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from railtide.llm import warc
from railtide.llm.warc import read_archives, resolve_revisits, write_archives
from railtide.llm.warc_records import read_pages
from railtide.storage.files import Folder
from tests.llm.samples import prose
from tests.support import measured, collect_sorted_rows

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *(
        (number, f"http://example.org/{number}", "<p>Not found</p>")
        for number in range(40)
    ),
    *(
        (100 + number, f"http://example.org/p{number}", prose(300, number))
        for number in range(20)
    ),
    (200, "http://example.org/null", None),
    (201, None, ""),
    (
        202,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (203, "http://example.org/long", "long " * 4_000_000),
    (204, "http://example.org/twice", "twice"),
    (204, "http://example.org/twice", "twice"),
    (None, "http://example.org/no-id", "twice"),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr(
        "*", "'mine' AS payload", "'mine' AS digest", "'mine' AS original"
    )


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.mark.parametrize("filter_words", [1 << 21, 1])
def test_payloads_round_trip_and_deduplicate_to_max_page_id(
    spark, tmp_path, filter_words
):
    write_archives(
        make_pages_df(spark, PAGES),
        str(tmp_path / "warc"),
        archive_bytes=10_000,
        filter_words=filter_words,
    )
    actual = resolve_revisits(read_archives(spark, str(tmp_path / "warc"))).collect()

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        max_page_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == max_page_id else ("revisit", max_page_id)
        )
        expected.append(
            (page_id, payload, len(payload), digest(payload), *type_and_ref)
        )
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        expected
    )

    urls, record_ids = (
        {row.page_id: row[name] for row in actual} for name in ("url", "record_id")
    )
    assert (urls[201], urls[202]) == (
        None,
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    )
    assert all(
        row.original_record_id == record_ids[row.refers_to]
        for row in actual
        if row.record_type == "revisit"
    )
    assert len(list((tmp_path / "warc").rglob("*.warc.gz"))) > 3


def test_each_gzip_member_contains_one_valid_record(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    write_archives(
        make_pages_df(spark, rows),
        str(tmp_path / "warc"),
        min_revisit_bytes=3,
        captured=captured_at,
    )
    records_by_page_id = {}
    for file in (tmp_path / "warc").rglob("*.warc.gz"):
        for index, record in enumerate(iter_gzip_members(file.read_bytes())):
            raw_headers, _, rest = record.partition(b"\r\n\r\n")
            version, *lines = raw_headers.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            block = rest.removesuffix(b"\r\n\r\n")
            assert (version, headers["WARC-Date"]) == (
                "WARC/1.1",
                "2020-01-02T03:04:05Z",
            )
            assert int(headers["Content-Length"]) == len(block)
            assert headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
            assert (headers["WARC-Type"] == "warcinfo") == (index == 0)
            if index:
                records_by_page_id[int(headers["WARC-Page-ID"])] = (
                    headers["WARC-Type"],
                    block.partition(b"\r\n\r\n")[2],
                )
    assert records_by_page_id == {
        0: ("response", b"ab"),
        1: ("response", b"ab"),
        2: ("revisit", b""),
        3: ("response", b"abc"),
    }


def test_deduplicates_external_archives_and_tolerates_orphan_revisits(spark, tmp_path):
    # Build synthetic uncompressed WARC records.
    def make_record(record_type, url_path, block):
        headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n http://example.org/{url_path}\r\n"
        return f"{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    http_response = "HTTP/1.1 200 OK\r\n\r\nsame"
    (tmp_path / "old").mkdir()
    records = [
        make_record("request", "a", "GET"),
        make_record("response", "a", http_response),
        make_record("response", "b", http_response),
    ]
    (tmp_path / "old" / "crawl.warc").write_bytes(
        "".join([*records, make_record("revisit", "c", "")]).encode()
    )
    source_df = resolve_revisits(read_archives(spark, str(tmp_path / "old")))
    assert sorted((row.url[-1], row.payload) for row in source_df.collect()) == [
        ("a", b"same"),
        ("b", b"same"),
        ("c", None),
    ]

    write_archives(
        source_df.where("payload IS NOT NULL"), str(tmp_path / "new"), payload="payload"
    )
    rewritten_rows = read_archives(spark, str(tmp_path / "new")).collect()
    assert sorted((row.url[-1], row.record_type) for row in rewritten_rows) == [
        ("a", "revisit"),
        ("b", "response"),
    ]


def test_rejects_truncated_record():
    # Deliberately truncated: the block is shorter than its Content-Length.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    with pytest.raises(ValueError):
        list(read_pages(io.BufferedReader(io.BytesIO(gzip.compress(record)))))


@pytest.mark.parametrize("stopped_step", ["page_record", "publishing"])
def test_interrupted_write_never_exposes_partial_output(
    spark, tmp_path, monkeypatch, stopped_step
):
    path = str(tmp_path / "a folder")
    rows = PAGES[:60]
    original_page_record = warc.page_record

    def fail_on_last_page(page, captured):
        if page["page_id"] == 119:
            raise OSError("the cluster went away")
        return original_page_record(page, captured)

    def fail(*_):
        raise OSError("the cluster went away")

    def run_interrupted_write():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the cluster went away"
        ):
            if stopped_step == "page_record":
                patch.setattr(warc, "page_record", fail_on_last_page)
            else:
                patch.setattr(Folder, "create_text", fail)
            write_archives(make_pages_df(spark, rows), path, archive_bytes=1)

    run_interrupted_write()
    assert list(tmp_path.rglob("*.warc.gz"))
    with pytest.raises(FileNotFoundError):
        read_archives(spark, path)
    write_archives(make_pages_df(spark, rows), path)
    run_interrupted_write()
    assert collect_sorted_rows(read_archives(spark, path), "page_id") == [
        page_id for page_id, _, _ in rows
    ]


def test_payloads_are_not_shuffled(spark, tmp_path):
    """Payloads are not shuffled, even when a third of the pages are identical."""
    rows = [
        (page_id, None, prose(20_000, page_id if page_id % 3 else 0))
        for page_id in range(30)
    ]
    with measured(spark) as metrics:
        write_archives(make_pages_df(spark, rows), str(tmp_path))
    assert metrics.bytes_shuffled < len(rows[0][2]) / 10
    assert Counter(
        collect_sorted_rows(read_archives(spark, str(tmp_path)), "record_type")
    ) == {"response": 21, "revisit": 9}
