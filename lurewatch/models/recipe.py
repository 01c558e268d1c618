"""The preprocessing steps of a training run, persisted so that they can be reapplied to new data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lurewatch.functions.expressions import with_expressions
from lurewatch.operators.bounded import collect_summary, create_local_df
from lurewatch.operators.cleaning import Scaler, fill_missing
from lurewatch.operators.engineering import PairFeatureSpec, with_pair_columns
from lurewatch.sources.tables import RUN_SCHEMAS


@dataclass(frozen=True)
class Recipe:
    """Impute the raw features with ``medians``, add the ``pairs``, and standardise with ``scaler``."""

    medians: dict[str, float]
    pairs: list[PairFeatureSpec]
    scaler: Scaler

    @property
    def candidates(self) -> list[str]:
        """All raw and pair features, before feature selection."""
        return [*self.medians, *(pair.name for pair in self.pairs)]

    @property
    def used(self) -> list[str]:
        return list(self.scaler.features)

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Preprocess ``raw_df``. As in training, missing feature columns default to 0."""
        padded_df = with_expressions(
            raw_df,
            {
                feature: "0D"
                for feature in self.medians
                if feature not in raw_df.columns
            },
        )
        return self.scaler.apply(
            with_pair_columns(fill_missing(padded_df, self.medians), self.pairs)
        )

    def to_table(self, spark: SparkSession, run_id: int) -> DataFrame:
        specs = [(median, None, None, None) for median in self.medians.values()] + [
            (None, *p) for p in self.pairs
        ]
        scaling = dict(zip(self.used, zip(self.scaler.means, self.scaler.deviations)))
        rows = (
            (
                run_id,
                position,
                feature,
                *spec,
                feature in scaling,
                *scaling.get(feature, (None, None)),
            )
            for position, (feature, spec) in enumerate(zip(self.candidates, specs))
        )
        return create_local_df(spark, rows, RUN_SCHEMAS["run_features"])

    @classmethod
    def from_table(cls, run_features_df: DataFrame) -> "Recipe":
        rows = collect_summary(run_features_df).sort_by("position").to_pylist()
        medians = {
            row["feature"]: row["median"] for row in rows if row["operation"] is None
        }
        pairs = [
            PairFeatureSpec(*(row[name] for name in PairFeatureSpec._fields))
            for row in rows
            if row["operation"]
        ]
        features, means, stddevs = zip(
            *(
                (row["feature"], row["mean"], row["deviation"])
                for row in rows
                if row["used"]
            )
        )
        return cls(medians, pairs, Scaler(features, means, means, stddevs))
