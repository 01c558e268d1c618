"""Make gzipped WARC archives seekable, and read them in parallel.

A single-stream gzip archive is not splittable, so one task must read it sequentially. Normalising decompresses it once
and writes each record as a separate gzip member, plus a *sidecar*: a JSON Lines index of member offsets and lengths.
This gives every task random access to records, and filtering the sidecars prunes records before they are fetched.

Tasks open archives through Arrow file systems, which support shared mounts, HDFS and object stores.
"""

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, left, length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurewatch.llm.staging import stage
from lurewatch.llm.warc_records import (
    GZIP_WBITS,
    CorruptArchiveError,
    content_length,
    compress_record,
    parse_header_fields,
    read_header,
)
from lurewatch.session import get_shuffle_partitions
from lurewatch.sources.files import create_folder

COMPRESSION_LEVEL = 4

_REPORT_SCHEMA = "source string, archive string, records long, error string"
_SIDECAR_SCHEMA = "offset long, length long, record_type string, record_id string, target_uri string, payload_digest string"
_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, target_uri string, date string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)
_SIDECAR_SUFFIX = ".index.jsonl"
_SPLIT_BYTES = 4 * 2**20
_BUFFER_BYTES = 16 * 2**20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success. Task retries are idempotent: they write the same bytes."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _normalise_archive(source: str, target: str, level: int) -> dict:
    file_system, path = _resolve_filesystem(source)
    record_count, offset, error = 0, 0, None
    with (
        file_system.open_input_stream(path, compression=None) as compressed,
        _atomic_write(target + _SIDECAR_SUFFIX) as sidecar,
        _atomic_write(target) as archive,
    ):
        stream = gzip.GzipFile(fileobj=compressed, mode="rb")
        try:
            while header := read_header(stream):
                fields = parse_header_fields(header)
                member = b"".join(
                    compress_record(header, content_length(fields), stream, level)
                )
                archive.write(member)
                entry = {
                    "offset": offset,
                    "length": len(member),
                    **_extract_record_metadata(fields),
                }
                sidecar.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": target,
        "records": record_count,
        "error": error,
    }


def _extract_record_metadata(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite every ``*.gz`` under ``source`` into the new folder ``target``, and return one report row per archive.

    The report has ``source``, ``archive``, ``records`` and ``error``. Headers and blocks are copied byte for byte and
    in order, regardless of the source's gzip member boundaries. A corrupt archive does not fail the job: records before
    the corruption are kept, and ``error`` holds the error message.
    """
    folder = create_folder(spark, target)
    files_df = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                stem = uri.rpartition("/")[2].partition(".")[0]
                archive = f"{folder}/{stem}-{hashlib.sha1(uri.encode()).hexdigest()[:16]}.warc.gz"
                yield pa.RecordBatch.from_pylist(
                    [_normalise_archive(uri, archive, level)], schema
                )

    return stage(
        files_df.select("_metadata.file_path").mapInArrow(
            normalise_partition, _REPORT_SCHEMA
        ),
        "archive-report",
    )


def read_sidecars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in a normalised folder: ``archive``, offset, length, type, id, URI and payload digest."""
    index_df = spark.read.json(
        folder, _SIDECAR_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{_SIDECAR_SUFFIX}"
    )
    sidecar_path = col("_metadata.file_path")
    return index_df.select(
        left(sidecar_path, length(sidecar_path) - len(_SIDECAR_SUFFIX)).alias(
            "archive"
        ),
        "*",
    )


def _parsed(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, GZIP_WBITS))
    fields = parse_header_fields(read_header(stream))
    http_header = b""
    payload = stream.read(content_length(fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    record = {
        **_extract_record_metadata(fields),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if record["record_type"] == "revisit":
        return record | {
            "payload_bytes": content_length(parse_header_fields(http_header))
        }
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from ``read_sidecars``, including ``date``, ``refers_to`` and ``payload``.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the fetched bytes. Revisit records have a
    null payload and take their size and digest from the headers. Payloads keep their stored transfer encoding.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for uri, archive_entries in groupby(entries, lambda entry: entry["archive"]):
            file_system, path = _resolve_filesystem(uri)
            with (
                file_system.open_input_file(path) as raw,
                io.BufferedReader(raw, 2**20) as archive,
            ):
                for entry in archive_entries:
                    archive.seek(entry["offset"])
                    yield entry | _parsed(archive.read(entry["length"]))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in fetch_records(batches):
            records.append(record)
            buffered_bytes += 1024 + len(record.get("payload", b""))
            if buffered_bytes > _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    splits_df = index_df.select("archive", "offset", "length").repartition(
        get_shuffle_partitions(index_df.sparkSession),
        "archive",
        floor(col("offset") / _SPLIT_BYTES),
    )
    return splits_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )
