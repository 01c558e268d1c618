"""A file-based store of training runs, partitioned by run.

Each table has one ``run=<id>`` partition per run. A run writes to its own staging directory and moves its partitions
into the tables only after all are written. Readers therefore see each completed run once, and a new run never modifies
an earlier one. The store can serve as ``data_dir`` for the jobs that rank models and track feature importances.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from lurewatch.functions.expressions import quoted
from lurewatch.models import registry
from lurewatch.models.recipe import Recipe
from lurewatch.operators.bounded import collect_summary, create_local_df
from lurewatch.sources.files import (
    create_folder,
    exists,
    move_folder,
    list_partition_values,
)
from lurewatch.sources.tables import RUN_SCHEMAS, SCHEMAS, read_table, table_path

# A run is complete once it has been published to the last of these tables.
_TABLES = (
    "run_features",
    "run_importances",
    "saved_trees",
    "model_scores",
    "saved_models",
    "run_results",
)


@dataclass(frozen=True)
class RunDraft:
    """A staged run that has a reserved id but is not yet published."""

    spark: SparkSession
    store_folder: str
    run_id: int

    @property
    def folder(self) -> str:
        return f"{self.store_folder}/runs/run={self.run_id}"

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write this run's partition of a table to the staging directory and read it back."""
        df.write.parquet(table_path(self.folder, table_name))
        return read_table(self.spark, self.folder, table_name)

    def publish(self) -> None:
        for table_name in _TABLES:
            partition_path = (
                f"{table_path(self.store_folder, table_name)}/run={self.run_id}"
            )
            move_folder(self.spark, table_path(self.folder, table_name), partition_path)


@dataclass(frozen=True)
class RunStore:
    spark: SparkSession
    folder: str

    def begin(self) -> RunDraft:
        """Reserve the next run id, starting at 1. Ids of aborted runs are not reused."""
        last_id = max(
            list_partition_values(self.spark, f"{self.folder}/runs", "run"), default=0
        )
        draft = RunDraft(self.spark, self.folder, last_id + 1)
        create_folder(self.spark, draft.folder)
        return draft

    def table(self, table_name: str) -> DataFrame:
        if exists(self.spark, table_path(self.folder, table_name)):
            return read_table(self.spark, self.folder, table_name)
        return create_local_df(self.spark, [], (SCHEMAS | RUN_SCHEMAS)[table_name])

    def features(self) -> list[str]:
        """Return the distinct candidate features across all runs."""
        return sorted(
            collect_summary(self.table("run_features").select("feature").distinct())[
                "feature"
            ].to_pylist()
        )

    def score(
        self, raw_df: DataFrame, keep_cols: Sequence[str], run_id: int | None = None
    ) -> DataFrame:
        """Score raw rows with a run (default: latest). Returns ``keep_cols``, model_name, p1, prediction, is_best."""
        results_df = registry.filter_successful(self.table("run_results"))
        candidates_df = (
            results_df if run_id is None else results_df.filter(col("run_id") == run_id)
        )
        if (
            best_model := candidates_df.orderBy(
                desc("run_id"), asc_nulls_last("model_rank")
            ).first()
        ) is None:
            raise LookupError(f"{self.folder} has no such run with a successful model")
        run_filter = col("run_id") == best_model.run_id
        features_df, models_df = (
            self.table(name).filter(run_filter)
            for name in ("run_features", "saved_models")
        )
        recipe = Recipe.from_table(features_df)
        models = registry.live_models(models_df, self.table("saved_trees"), recipe.used)
        scores_df = registry.score(
            list(models.values()), recipe.apply(raw_df), keep_cols
        )
        is_best = (col("model_id") == best_model.model_id) & lit(
            best_model.model_rank == 1
        )
        return scores_df.select(
            *map(quoted, keep_cols),
            "model_name",
            "p1",
            "prediction",
            is_best.alias("is_best"),
        )
