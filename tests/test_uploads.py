"""Tests that compare the upload jobs with a character-by-character reference CSV parser."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime

import pytest

from lurewatch.operators.workspaces import build_workspace_table
from lurewatch.plans import uploads as jobs
from lurewatch.sources.storage import load_table
from lurewatch.streaming.uploads import clean_uploads_stream
from tests.awkward import EDGE_CASE_CSV_TEXTS
from tests.support import add_file, assert_rows_equal, load


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = [""]
    state = "line start"
    i = 0
    while i < len(text):
        char, pair = text[i], text[i : i + 2]
        i += 1
        if state == "quoted":
            if char != '"' or pair == '""':
                fields[-1] += char
                i += pair == '""'
            else:
                state = "plain"
        elif char == "\n" or pair == "\r\n":
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
    return (
        None
        if state == "quoted"
        else records + ([] if state == "line start" else [fields])
    )


def missing(cell: str | None) -> bool:
    return cell is None or cell.strip() in ("", "nan", "NaN", "null", "NULL", "None")


def coerce(cell: str | None) -> tuple[str, float | None]:
    if missing(cell):
        return "missing", None
    text = {"True": "1", "False": "0"}.get(cell.strip(), cell.strip())
    try:
        value = float(text) if text.isascii() and "_" not in text else math.nan
    except ValueError:
        value = math.nan
    return (
        ("number", value)
        if math.isfinite(value)
        else ("text" if math.isnan(value) else "infinite", None)
    )


def first_numeric_value(cells) -> float | None:
    return next((value for _, value in map(coerce, cells) if value is not None), None)


@dataclass
class ParsedCsvFile:
    upload_id: int
    workspace_id: int
    header: list[str]
    rows: list[list[str | None]]

    @property
    def names(self) -> list[str]:
        names = (name.lower().strip() for name in self.header)
        names = (
            re.sub(
                "^(class|class_label|result|phishing|target|classification)$",
                "label",
                n,
            )
            for n in names
        )
        return [re.sub("^(website|domain|site|link)$", "url", name) for name in names]

    def columns(self, numeric_only: bool = False):
        for i, name in enumerate(self.names):
            if not (numeric_only and name in ("url", "source")):
                yield i + 1, name, [row[i] for row in self.rows]

    def values(self, name: str) -> list[float | None]:
        positions = [i for i, col_name in enumerate(self.names) if col_name == name]
        return [first_numeric_value(row[i] for i in positions) for row in self.rows]


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    """Write the sample uploads, edge cases and fuzzed CSV text to a temporary directory."""
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "1",
        "0",
        "label",
        "x",
    ]
    texts = EDGE_CASE_CSV_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(600)
    ]
    path = tmp_path_factory.mktemp("uploads")
    metadata = {"folder": ".", "file_name": "f", "uploaded_at": datetime(2025, 1, 1)}
    add_file(path, "upload_files", load(data_dir, "upload_files"))
    rows = [
        {"upload_id": -i, "workspace_id": -(i % 9), "csv_text": text} | metadata
        for i, text in enumerate(texts, 1)
    ]
    add_file(path, "upload_files", rows)
    return str(path)


@pytest.fixture(scope="module")
def readings(folder) -> dict[int, ParsedCsvFile | str]:
    """Map each upload ID to a ``ParsedCsvFile`` with short rows padded, or to its failure status."""
    parsed = {}
    for upload in load(folder, "upload_files").to_pylist():
        records = parse_csv_records(upload["csv_text"] or "")
        if records and max(map(len, records)) == len(records[0]):
            rows = [row + [None] * (len(records[0]) - len(row)) for row in records[1:]]
            parsed[upload["upload_id"]] = ParsedCsvFile(
                upload["upload_id"], upload["workspace_id"], records[0], rows
            )
        else:
            parsed[upload["upload_id"]] = "empty" if records == [] else "broken"
    return parsed


@pytest.fixture(scope="module")
def files(readings) -> list[ParsedCsvFile]:
    return [file for file in readings.values() if isinstance(file, ParsedCsvFile)]


def test_load_csv_files_reports_every_file_and_persists_rows(
    spark, folder, readings, files, tmp_path
):
    failed = [
        (key, status, None, None, None)
        for key, status in readings.items()
        if isinstance(status, str)
    ]
    loaded = [
        (
            f.upload_id,
            "loaded",
            len(f.rows),
            len(f.header),
            sum(missing(cell) for row in f.rows for cell in row),
        )
        for f in files
    ]
    assert_rows_equal(
        jobs.load_csv_files(spark, folder, str(tmp_path)), failed + loaded
    )
    rows = [
        (f.upload_id, n, [c for c in row if c is not None])
        for f in files
        for n, row in enumerate(f.rows, 1)
    ]
    assert_rows_equal(
        load_table(spark, f"{tmp_path}/rows").select("upload_id", "row_no", "cells"),
        rows,
    )
    assert load_table(spark, f"{tmp_path}/files").filter(
        "error IS NOT NULL"
    ).count() == len(failed)


def test_standardize_headers(spark, folder, files):
    non_feature_pattern = re.compile("^label$|url|domain|website|link|source")
    expected = [
        (
            f.upload_id,
            i + 1,
            f.header[i],
            name,
            f.names.count(name) > 1,
            not non_feature_pattern.search(name),
        )
        for f in files
        for i, name in enumerate(f.names)
    ]
    assert_rows_equal(jobs.standardize_headers(spark, folder), expected)


def test_detect_column_roles(spark, folder, files):
    def detect(file: ParsedCsvFile, by_name, by_value) -> tuple:
        named = [
            (i, "name") for i, header in enumerate(file.header, 1) if by_name(header)
        ]
        inferred = [
            (i, "content")
            for i, _, cells in file.columns()
            if by_value([c for c in cells if not missing(c)])
        ]
        return [*named, *inferred, (None, None)][0]

    url_names = "url website link address domain".split()
    label_names = "CLASS_LABEL result verified label class target phishing legitimate type category".split()
    label_values = set(
        "0 1 true false phishing legitimate good bad yes no ham spam".split()
    )

    def has_urls(cells: list[str]) -> bool:
        return any(
            hint in cell.lower()
            for cell in cells[:10]
            for hint in ("http", "www", ".com", ".org", ".net")
        )

    def has_labels(cells: list[str]) -> bool:
        return len(set(cells)) <= 10 and any(
            cell.lower() in label_values for cell in cells
        )

    expected = [
        (
            f.upload_id,
            *detect(f, lambda h: h.lower() in url_names, has_urls),
            *detect(f, label_names.count, has_labels),
        )
        for f in files
    ]
    assert_rows_equal(jobs.detect_column_roles(spark, folder), expected)


def test_coerce_numeric_cells(spark, folder, files):
    expected = [
        (f.upload_id, row_no, position, *coerce(cell))
        for f in files
        for position, _, cells in f.columns(numeric_only=True)
        for row_no, cell in enumerate(cells, 1)
    ]
    assert_rows_equal(jobs.coerce_numeric_cells(spark, folder), expected)


def test_encode_text_columns(spark, folder, files):
    expected = []
    for f in files:
        for position, _, cells in f.columns(numeric_only=True):
            if all(coerce(cell)[0] != "text" for cell in cells):
                continue
            if len({cell.strip() for cell in cells if not missing(cell)}) > 50:
                expected.append((f.upload_id, position, -1, None, len(cells)))
            else:
                counts = Counter(
                    "unknown" if missing(cell) else cell.strip() for cell in cells
                )
                expected += [
                    (f.upload_id, position, code, *item)
                    for code, item in enumerate(sorted(counts.items()))
                ]
    assert_rows_equal(jobs.encode_text_columns(spark, folder), expected)


def test_union_uploads_per_workspace(spark, folder, files, tmp_path):
    files_by_workspace = defaultdict(list)
    for f in files:
        files_by_workspace[f.workspace_id].append(f)
    unioned_columns, expected = {}, []
    for workspace_id, workspace_files in files_by_workspace.items():
        names = sorted(
            {name for f in workspace_files for name in f.names} - {"url", "source"}
        )
        unioned_columns[workspace_id] = [
            [
                value
                for f in workspace_files
                for value in (
                    f.values(name) if name in f.names else [0.0] * len(f.rows)
                )
            ]
            for name in names
        ]
        for name, values in zip(names, unioned_columns[workspace_id]):
            non_null = [value for value in values if value is not None]
            n_absent = sum(len(f.rows) for f in workspace_files if name not in f.names)
            mean = statistics.fmean(non_null) if non_null else None
            expected.append(
                (workspace_id, name, len(values), n_absent, values.count(None), mean)
            )
    assert_rows_equal(jobs.union_uploads(spark, folder, str(tmp_path)), expected)

    widest_workspace_id = max(
        unioned_columns, key=lambda workspace_id: len(unioned_columns[workspace_id])
    )
    workspace_df = build_workspace_table(
        load_table(spark, f"{tmp_path}/stacked"), widest_workspace_id
    )
    assert_rows_equal(
        workspace_df.drop("upload_id", "row_no"),
        zip(*unioned_columns[widest_workspace_id]),
    )


def test_upload_target_stats(spark, folder, files):
    expected = []
    for f in files:
        non_null = [value for value in f.values("label") if value is not None]
        targets = (
            non_null + [statistics.median(non_null)] * (len(f.rows) - len(non_null))
            if non_null
            else []
        )
        if len(set(targets)) in (2, 3):
            status = "ok"
            counts = (
                len(targets) - targets.count(min(targets)),
                targets.count(min(targets)),
            )
        else:
            status = "bad_target" if "label" in f.names else "no_target"
            counts = (None, None)
        expected.append((f.upload_id, status, len(f.rows), len(f.header), *counts))
    assert_rows_equal(jobs.upload_target_stats(spark, folder), expected)


def test_coalesce_labels(spark, folder, files):
    def parse_label(header: str, cell: str | None) -> int | None:
        value = coerce(cell)[1]
        if header in ("result", "verified"):
            return int(value == 1 if header == "result" else cell != "no")
        return (
            int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None
        )

    expected = []
    for f in files:
        headers = [
            header
            for header in ("CLASS_LABEL", "result", "label", "verified")
            if header in f.header
        ]
        for row_no, row in enumerate(f.rows, 1):
            candidates = [
                (parse_label(header, row[f.header.index(header)]), header)
                for header in headers
            ]
            expected.append(
                (
                    f.upload_id,
                    row_no,
                    *next((c for c in candidates if c[0] is not None), (0, None)),
                )
            )
    assert_rows_equal(jobs.coalesce_labels(spark, folder), expected)


def test_validate_uploads(spark, folder, files, tmp_path):
    expected = []
    for f in files:
        n_sparse = sum(
            2 * sum(map(missing, cells)) > len(cells) for _, _, cells in f.columns()
        )
        violations = (not f.rows, "label" not in f.header, n_sparse)
        expected.append((f.upload_id, *violations, not any(violations)))
    assert_rows_equal(jobs.validate_uploads(spark, folder, str(tmp_path)), expected)
    errors_df = load_table(spark, f"{tmp_path}/validation").selectExpr(
        "explode(errors) AS error"
    )
    assert not errors_df.filter("error = 'mostly missing columns: label'").isEmpty()


def test_clean_uploads_stream(spark, folder, readings, files, tmp_path):
    expected, expected_cleaned = [], []
    for f in (f for f in files if f.rows):
        for position, name, cells in f.columns(numeric_only=True):
            values = [coerce(cell)[1] for cell in cells]
            non_null = [value for value in values if value is not None]
            median = statistics.median(non_null) if non_null else None
            imputed = [median if value is None else value for value in values]
            summary = (
                (values.count(None), median, statistics.fmean(imputed))
                if non_null
                else (0, None, None)
            )
            expected.append((f.upload_id, position, name, len(cells), *summary))
            expected_cleaned.append((f.upload_id, position, imputed))
    assert_rows_equal(clean_uploads_stream(spark, folder, str(tmp_path)), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/cleaned").select(
            "upload_id", "position", "values"
        ),
        expected_cleaned,
    )
    assert spark.read.parquet(f"{tmp_path}/unreadable").count() == len(readings) - len(
        files
    )


def test_every_validation_error_is_logged(spark, data_dir, tmp_path, caplog):
    jobs.validate_uploads(spark, data_dir, str(tmp_path))
    errors = (
        load_table(spark, f"{tmp_path}/validation")
        .selectExpr("upload_id", "explode(errors)")
        .collect()
    )
    logged = [
        line
        for part in tmp_path.glob("error_log/*/part-*")
        for line in part.read_text().splitlines()
    ]
    assert len(logged) > 100 and f"have {len(errors)} errors" in caplog.text
    assert sorted(logged) == sorted(
        f"Upload {upload_id}: {' '.join(error.splitlines())}"
        for upload_id, error in errors
    )
