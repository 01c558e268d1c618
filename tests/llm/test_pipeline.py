import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from lurewatch.sources.storage import stage
from tests.llm.support import make_documents_table, write_tables
from tests.support import assert_rows_equal, to_pandas

LABELS = pa.table(
    {"doc_id": [*range(10, 30), *range(100, 120)], "quality": [1] * 20 + [0] * 20}
)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=make_documents_table([]), labels=LABELS)
    )
    assert packed.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed.columns
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, documents=make_documents_table(enumerate("abcd")))
    applied_filters = []

    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: applied_filters.append(
            condition
        ) or docs.where(condition)

    first_stage = make_filter_stage("doc_id > 0")
    failing_stage = make_filter_stage("assert_true(doc_id < 3, 'halfway') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", failing_stage)]
    )
    with pytest.raises(PySparkException, match="halfway"):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first_stage), ("second", make_filter_stage("doc_id < 3"))],
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").select(
            "doc_id", "text"
        ),
        [(1, "b"), (2, "c")],
    )
    assert applied_filters.count("doc_id > 0") == 1
