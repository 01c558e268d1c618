import pytest

from lurewatch.llm import texts
from lurewatch.operators import bounded


@pytest.fixture
def as_if_large(spark, many_tasks, monkeypatch):
    """Force the large-corpus code paths by disabling broadcasts and reducing the Arrow batch and chunk sizes."""
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(texts, "CHUNK_BYTES", 3000)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for setting in spark_conf.items():
        spark.conf.set(*setting)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
