import pandas as pd
import pytest

from lurewatch.cli import find_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
    assert {"train_and_report", "tree_shap", "threat_table_stream"} <= set(find_jobs())


def test_options_are_passed_to_job(spark, small_dir, capsys):
    main(["dashboard_stats", small_dir, "--today", "2025-02-07"])
    assert "2025-02-01" in capsys.readouterr().out


def test_results_are_written_as_parquet_or_csv(spark, small_dir, tmp_path):
    main(
        [
            "random_sample",
            small_dir,
            "--size",
            "5",
            "--result",
            f"{tmp_path}/sample.csv",
        ]
    )
    assert (
        sum(len(pd.read_csv(part)) for part in (tmp_path / "sample.csv").glob("part-*"))
        == 5
    )
    main(
        [
            "threat_table_stream",
            small_dir,
            "--output-dir",
            f"{tmp_path}/state",
            "--result",
            f"{tmp_path}/threats",
        ]
    )
    assert pd.read_parquet(f"{tmp_path}/threats").url.is_unique
