import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from lurewatch.llm.warc_archives import normalise_archives, read_records, read_sidecars
from lurewatch.llm.warc_export import export_pages
from tests.llm.support import make_df_with_conflicting_columns, write_tables
from tests.support import assert_rows_equal

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_pages_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def reference_records(rows: list[tuple]) -> list[tuple]:
    records = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                i
                for i, _, other_html in rows
                if i is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return records


def make_resource_record(record_number: int, block: bytes) -> bytes:
    """Build a WARC resource record with header formatting that a third-party tool might produce."""
    fields = f"warc-type: resource\r\nWARC-Target-URI: file:\r\n {record_number}\r\nContent-Length:{len(block)}"
    header = f"WARC/1.0\r\n{fields}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, as_if_large, tmp_path
):
    rows = [
        (i, f"http://a.example/{i} b", "four" if i % 2 else "two") for i in range(6)
    ]
    export_pages(
        make_df_with_conflicting_columns(spark, make_pages_table(rows)),
        f"{tmp_path}/in",
        min_revisit_bytes=4,
        records_per_archive=2,
    )
    normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    actual = read_records(read_sidecars(spark, f"{tmp_path}/out")).select(
        "target_uri", "payload"
    )
    payloads = [b"two", None, b"two", None, b"two", b"four"]
    assert_rows_equal(
        actual,
        [(f"http://a.example/{i}%20b", payload) for i, payload in enumerate(payloads)],
    )


def test_each_record_becomes_gzip_member_indexed_by_sidecar(spark, tmp_path):
    blocks = [
        b"",
        gzip.compress(b"nested"),
        make_resource_record(9, b"nested"),
        random.Random(0).randbytes(3_000_000),
    ]
    records = [
        make_resource_record(*indexed_block) for indexed_block in enumerate(blocks)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/crawl 1.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    assert_rows_equal(
        normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out").select(
            "records", "error"
        ),
        [(4, None)],
    )

    [archive] = (path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz"))
    entries = read_sidecars(spark, f"{tmp_path}/out")
    members = [
        archive[entry.offset : entry.offset + entry.length]
        for entry in entries.orderBy("offset").collect()
    ]
    assert (
        b"".join(members) == archive and list(map(gzip.decompress, members)) == records
    )
    assert_rows_equal(
        read_records(entries.filter("target_uri = 'file: 2'")).select("payload"),
        [(blocks[2],)],
    )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    first = make_resource_record(1, b"whole")
    second = make_resource_record(2, random.Random(0).randbytes(500_000))
    # All files except the last two are deliberately corrupted.
    files = {
        "cut_stream": (gzip.compress(first + second)[:-1000], 1, True),
        "cut_record": (gzip.compress(first + second[:-1000]), 1, True),
        "no_length": (gzip.compress(first + b"WARC/1.0\r\n\r\n"), 1, True),
        "no_gzip": (b"plain text", 0, True),
        "odd_members": (
            gzip.compress(first + second[:30]) + gzip.compress(second[30:]),
            2,
            False,
        ),
        "no_records": (gzip.compress(b""), 0, False),
    }
    (tmp_path / "in").mkdir()
    for name, (content, *_) in files.items():
        (tmp_path / f"in/{name}.gz").write_bytes(content)
    report = normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    actual = report.selectExpr(
        "substring_index(source, '/', -1)", "records", "error IS NOT NULL"
    )
    assert_rows_equal(
        actual, [(f"{name}.gz", *expected) for name, (_, *expected) in files.items()]
    )
    assert read_records(read_sidecars(spark, f"{tmp_path}/out")).count() == 5
