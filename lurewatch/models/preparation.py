"""Preprocess raw numeric features into the inputs of a training run."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lurewatch.functions.expressions import quoted
from lurewatch.models.recipe import Recipe
from lurewatch.models.training import split_and_scale
from lurewatch.operators import cleaning, correlation, harmonize
from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.engineering import (
    PairFeatureSpec,
    leading_pairs,
    with_pair_columns,
)
from lurewatch.operators.pearson import pearson
from lurewatch.operators.sampling import with_content_key
from lurewatch.sources.storage import cached, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureTable:
    """Labelled, imputed ``rows``, the remaining ``features``, and the medians and pair specs used to build them."""

    rows: DataFrame
    features: list[str]
    medians: dict[str, float]
    pairs: list[PairFeatureSpec]

    @classmethod
    def of(cls, labelled_df: DataFrame, raw_features: Sequence[str]) -> "FeatureTable":
        """Impute missing values with medians and add the pair features."""
        medians = cleaning.medians(labelled_df, raw_features)
        pairs = leading_pairs(raw_features)
        features_df = with_pair_columns(
            cleaning.fill_missing(labelled_df, medians), pairs
        )
        return cls(
            features_df, [*raw_features, *(pair.name for pair in pairs)], medians, pairs
        )

    def without_redundant(self) -> tuple["FeatureTable", DataFrame]:
        """Drop features that are highly correlated with an earlier one; also return a summary of all features."""
        with cached(pearson(self.rows, self.features)) as corr_df:
            diagonal_df = corr_df.filter("position_a = position_b")
            means_df = diagonal_df.selectExpr(
                "feature_a AS feature", "n_rows", "mean_a AS mean_value"
            )
            summary = collect_summary(
                correlation.flag_redundant_features(corr_df).join(
                    broadcast(means_df), "feature"
                )
            )
        retained = set(summary.filter(summary["kept"])["feature"].to_pylist())
        dropped = [feature for feature in self.features if feature not in retained]
        log.info("Dropped %d redundant features: %s", len(dropped), ", ".join(dropped))
        table = replace(
            self,
            rows=self.rows.drop(*dropped),
            features=[f for f in self.features if f in retained],
        )
        return table, self.rows.sparkSession.createDataFrame(
            summary.sort_by("position")
        ).drop("max_earlier")

    def model_inputs(self, key_col: str, n_folds: int = 0) -> tuple[DataFrame, Recipe]:
        """Return the rows with ``split`` and the model features standardised on the training set, plus the recipe.

        If ``key_col`` is missing, it is derived from the row content. The split and scaling are not materialised.
        """
        features = harmonize.model_features(self.features)
        columns = ["label", *map(quoted, features)]
        if key_col in self.rows.columns:
            keyed_df = self.rows.selectExpr(key_col, *columns)
        else:
            keyed_df = stage(
                with_content_key(self.rows.selectExpr(*columns), key_col), "keyed"
            )
        scaled_df, scaler = split_and_scale(
            keyed_df, key_col, dict.fromkeys(features), n_folds
        )
        return scaled_df, Recipe(self.medians, self.pairs, scaler)
