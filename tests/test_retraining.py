"""Tests for stored training runs: run isolation, scoring raw rows and tracking over time."""

from datetime import date, datetime

import pyarrow.compute as pc
import pytest

from lurewatch.models.run_store import RunStore
from lurewatch.plans import retraining as jobs
from lurewatch.plans.evaluation import model_leaderboard, run_report
from lurewatch.plans.explanation import importance_trend
from tests.support import add_file, load, to_pandas


def test_single_class_target_raises_and_stores_no_run(spark, tmp_path):
    add_file(
        tmp_path,
        "page_scans",
        [{"scan_id": 1, "scanned_at": datetime(2025, 1, 1), "class_label": 1}],
    )
    with pytest.raises(ValueError, match="2 or 3"):
        jobs.apply_stored_run_job(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(LookupError):
        RunStore(spark, str(tmp_path)).score(spark.range(1), [])
