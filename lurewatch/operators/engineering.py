"""Feature engineering for tables with any schema."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from lurewatch.functions.expressions import (
    finite_or_null,
    number,
    quoted,
    with_expressions,
)
from lurewatch.functions.numeric import EPSILON

LEADING_FEATURES = 4

_OPERATIONS = {
    "ratio": f"try_divide({{}}, {{}} + {number(EPSILON)})",
    "diff": "double({}) - {}",
}


class PairFeatureSpec(NamedTuple):
    first: str
    second: str
    operation: str

    @property
    def name(self) -> str:
        return "_".join(self)


def leading_pairs(features: Sequence[str]) -> list[PairFeatureSpec]:
    """Return ratio and difference specs for adjacent pairs of the first four features, skipping existing names."""
    adjacent_pairs = pairwise(features[:LEADING_FEATURES])
    specs = (
        PairFeatureSpec(first, second, operation)
        for first, second in adjacent_pairs
        for operation in _OPERATIONS
    )
    return [spec for spec in specs if spec.name not in features]


def with_pair_columns(df: DataFrame, specs: Sequence[PairFeatureSpec]) -> DataFrame:
    """Add pair features computed from columns with no missing values. Results that overflow a double become 0."""
    exprs = {
        spec.name: _OPERATIONS[spec.operation].format(
            quoted(spec.first), quoted(spec.second)
        )
        for spec in specs
    }
    return with_expressions(
        df,
        {name: f"coalesce({finite_or_null(expr)}, 0D)" for name, expr in exprs.items()},
    )


def with_pair_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add the ``leading_pairs`` features and return the DataFrame along with the new column names."""
    specs = leading_pairs(features)
    return with_pair_columns(df, specs), [spec.name for spec in specs]
