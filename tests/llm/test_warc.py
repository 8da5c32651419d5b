import gzip
import hashlib
import io
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from forecourt.llm.warc.archives import archive_pages, read_warc, restore_pages
from forecourt.llm.warc.records import WarcError, encode_record, scan_records
from forecourt.llm.warc.source import WarcDataSource, WarcReader, WarcWriter
from tests.helpers import get_physical_plan
from tests.llm.corpora import documents, generate_text, result_multiset

PAGE_SCHEMA = "page_id long, url string, html string"


def make_record(
    record_type: str, block: bytes, compress: bool = False, **headers: str
) -> bytes:
    return encode_record({"WARC-Type": record_type, **headers}, block, compress)


def scan_record_blocks(content: bytes, record_type: str) -> list[bytes]:
    records = scan_records(io.BytesIO(content), 0, len(content))
    return [
        record.read_block()
        for record in records
        if record.headers["warc-type"] == record_type
    ]


def test_archive_and_restore_round_trip(spark, tmp_path):
    nested_record = make_record("response", b"x" * 200).decode()
    bodies = [
        "a" * 99,
        "a" * 99,
        "é" * 50,
        "é" * 50,
        None,
        "",
        nested_record,
        nested_record,
        generate_text(1, 200_000),
    ]
    bodies += [generate_text("common", 50)] * 20
    rows = [
        (100 - n, f"https://example.org/{n}", html) for n, html in enumerate(bodies)
    ]
    rows += [rows[-1], rows[-2], (None, None, bodies[-1]), (1, None, "\r\n\r\n\x00")]
    archive_pages(documents(spark, rows, PAGE_SCHEMA), str(tmp_path / "with space"))

    expected = Counter()
    for page_id, url, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, canonical_id)
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        digest = hashlib.sha256(payload).hexdigest()
        expected[page_id, url, html or "", len(payload), digest, *type_and_ref] += 1
    columns = (
        "page_id url html payload_bytes payload_digest record_type refers_to".split()
    )
    assert (
        result_multiset(restore_pages(spark, str(tmp_path / "with space")), *columns)
        == expected
    )

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert archive_bytes.count(bodies[-1].encode()) == 3


def test_empty_table_round_trip(spark, tmp_path):
    archive_pages(documents(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert restore_pages(spark, str(tmp_path / "none")).collect() == []


def test_filters_are_pushed_down_without_leaking_across_queries(spark, tmp_path):
    record_types = ["request", "response", "metadata", "response"]
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_record(t, b"x" * n) for n, t in enumerate(record_types))
    )
    records_df = read_warc(spark, str(tmp_path), F.col("record_type") != "metadata")
    assert (
        "metadata"
        in get_physical_plan(records_df)
        .partition("PushedFilters")[2]
        .partition("\n")[0]
    )
    assert result_multiset(records_df.filter("content_length > 1"), "payload") == {
        (b"xxx",): 1
    }
    assert records_df.count() == 3
    assert result_multiset(
        read_warc(spark, str(tmp_path), payloads=False), "payload"
    ) == {(None,): 4}


@pytest.mark.parametrize(
    "packing", ["plain", "own members", "plain members", "one member"]
)
def test_reads_each_compression_layout_and_detects_truncation(packing):
    blocks = [b"", b"WARC/1.1\r\n\r\n", generate_text(1, 40_000).encode(), b"x"]
    record_specs = [
        (record_type, block)
        for block in blocks
        for record_type in ("request", "response")
    ]
    records = [
        make_record(record_type, block, packing == "own members")
        for record_type, block in record_specs
    ]
    content = b"".join(
        map(gzip.compress, records) if packing == "plain members" else records
    )
    content = gzip.compress(content) if packing == "one member" else content
    assert scan_record_blocks(content, "response") == blocks
    with pytest.raises(WarcError):
        scan_record_blocks(content[: len(content) * 3 // 4], "metadata")


def test_skipped_payloads_are_not_decompressed():
    # Deliberately corrupt the first gzip member, well past its headers.
    corrupt_member = bytearray(
        make_record("request", generate_text(1, 40_000).encode(), compress=True)
    )
    corrupt_member[20_000:30_000] = b"\xff" * 10_000
    with pytest.raises((zlib.error, gzip.BadGzipFile)):
        gzip.decompress(corrupt_member)
    assert scan_record_blocks(
        bytes(corrupt_member) + make_record("response", b"sound", True), "response"
    ) == [b"sound"]


def test_header_column_filter_skips_payloads(spark, tmp_path):
    # Deliberately corrupt the filtered-out member so that decompressing it would fail the read.
    corrupt_member = bytearray(
        make_record(
            "conversion", generate_text(1, 40_000).encode(), True, Language="deu"
        )
    )
    corrupt_member[20_000:30_000] = b"\xff" * 10_000
    valid_members = make_record(
        "conversion", b"yes", True, Language="eng"
    ) + make_record("conversion", b"none", True)
    (tmp_path / "a.wet.gz").write_bytes(corrupt_member + valid_members)
    predicate = ~F.col("lang").eqNullSafe("deu")
    records_df = read_warc(
        spark, str(tmp_path), predicate, header_columns={"lang": "LANGUAGE"}
    )
    actual = result_multiset(
        records_df, "lang", F.col("headers")["language"], "payload"
    )
    assert actual == {("eng", "eng", b"yes"): 1, (None, None, b"none"): 1}


@pytest.mark.parametrize("column", ["Payload", "two words"])
def test_rejects_conflicting_or_invalid_header_column_name(column):
    with pytest.raises(ValueError):
        WarcDataSource({"headerColumns": f'{{"{column}": "Language"}}'}).schema()


def test_header_values_are_escaped_to_prevent_injection():
    content = make_record("response", b"", Note="a\r\nWARC-Type: revisit")
    (record,) = scan_records(io.BytesIO(content), 0, len(content))
    assert (record.headers["warc-type"], record.headers["note"][:7]) == (
        "response",
        "a%0D%0A",
    )


def test_splits_large_files_and_ignores_uncommitted_writes(tmp_path):
    rows = [
        {
            "record_type": "resource",
            "record_id": f"<urn:test:{n}>",
            "date": "2026-01-01T00:00:00Z",
        }
        | {
            "target_uri": f"https://example.org/{n}" if n % 4 else None,
            "payload": bytes(1000),
        }
        for n in range(100)
    ]
    writer = WarcWriter(
        str(tmp_path), compress=False, file_bytes=70_000, split_bytes=3000
    )
    writer.write(iter([pa.RecordBatch.from_pylist(rows)]))
    writer.commit([writer.write(iter([pa.RecordBatch.from_pylist(rows)]))])

    reader = WarcReader(
        str(tmp_path), ["record_id"], partition_bytes=10_000, payloads=True
    )
    offset_filter = ds.GreaterThan(("offset",), 0)
    uri_filter = ds.Not(ds.StringEndsWith(("target_uri",), "1"))
    assert reader.pushFilters([uri_filter, offset_filter]) == [offset_filter]
    partitions = reader.partitions()
    record_ids = [
        i for p in partitions for batch in reader.read(p) for i in batch[0].to_pylist()
    ]
    assert len(list(tmp_path.glob("*.warc"))) == 2 and len(partitions) > 8
    assert sorted(record_ids) == sorted(
        f"<urn:test:{n}>" for n in range(100) if n % 4 and n % 10 != 1
    )
