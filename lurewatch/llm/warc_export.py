"""Export pages as WARC 1.1 archives with deduplicated payloads. Records are built with native Spark functions.

Each output file is a single gzip stream, which compresses best but is not splittable.
``warc_archives.normalise_archives`` makes such files seekable.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    substring,
    translate,
    when,
)

from lurewatch.functions.expressions import with_columns_evaluated_once
from lurewatch.llm.warc_records import RECORD_END
from lurewatch.operators.lookups import LookupTable

RECORDS_PER_ARCHIVE = 50_000

_PAGE_URN = "urn:lurewatch:page:"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _hex_to_base32(sha1_hex: Column) -> Column:
    chunks = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def _build_record_id(page_id: Column, sha1_hex: Column) -> Column:
    return concat_ws("", lit(f"<{_PAGE_URN}"), page_id, lit(":"), sha1_hex, lit(">"))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from an exported record's id, or return null for ids in any other format."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast("long")


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a WARC or HTTP header, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit("\r\n\r\n"))


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def export_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to gzip files in a new ``folder``.

    The payload is the UTF-8 HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes a response record, and the rest become revisit records that
    reference it and keep only the HTTP header. Duplicates of the response row are also written as responses. Null ids
    sort lowest. Whitespace in URLs is percent-encoded, and a null or empty URL becomes about:blank. Other columns are
    ignored. Empty input produces an archive with no records. All records are dated ``captured_at`` (default: now).
    """
    warc_date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_id = col("page_id")
    payload = col("payload")
    sha1_hex = col("sha1_hex")
    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS payload",
    )
    df = with_columns_evaluated_once(df, sha1_hex=sha1(payload))
    by_digest = df.filter(octet_length(payload) >= min_revisit_bytes).groupBy(
        "sha1_hex"
    )
    originals_df = (
        by_digest.agg(F.max(page_id).alias("original_id"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    df = LookupTable(originals_df, ["sha1_hex"]).attach(df, page_id)

    is_revisit = col("original_id").isNotNull() & ~page_id.eqNullSafe(
        col("original_id")
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(payload),
    }
    block = concat(
        _build_header("HTTP/1.1 200 OK", http_fields),
        when(is_revisit, "").otherwise(payload),
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page_id, sha1_hex),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(sha1_hex)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": when(
            is_revisit, _build_record_id(col("original_id"), sha1_hex)
        ),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    writer = df.select(concat(_build_header("WARC/1.1", warc_fields), block)).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        folder, "gzip", RECORD_END.decode()
    )
