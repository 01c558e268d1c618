"""Small numeric expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    shiftright,
    shiftrightunsigned,
    signum,
    try_divide,
    xxhash64,
)

# Guards against division by zero and log(0).
EPSILON = 1e-8
SEED = 42


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def deterministic_uniform(key: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) that depends only on the row's key and the seed.

    Unlike ``rand``, it is stable across task retries, repartitioning and changes in row order.
    """
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def probability_bin(probability: Column, resolution: int) -> Column:
    """Map a probability to one of about ``10 * resolution`` order-preserving bins.

    Bins narrow towards 0 and 1, where the scores of confident models are concentrated.
    """
    clipped = least(greatest(probability, lit(1e-300)), lit(1 - 2**-53))
    log_odds = log(clipped / (1 - clipped))
    return floor(signum(log_odds) * log1p(F.abs(log_odds)) * resolution)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    size = F.size(values)
    return (
        get(values, shiftright(size - 1, 1)) / 2 + get(values, shiftright(size, 1)) / 2
    )
