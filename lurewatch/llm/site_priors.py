"""Estimate a document's quality prior from the other documents on its site, using hierarchical empirical Bayes.

Each path's rate of good documents follows a Beta distribution centred on its host's rate, which in turn follows one
centred on the corpus rate. Each prior's *strength* (its pseudo-count, in documents) is estimated from the
between-group variance. Sparse groups therefore shrink towards their parent level, and a level
that explains no variance has no effect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, zeroifnull

from lurewatch.llm.staging import stage
from lurewatch.operators.lookups import LookupTable

MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class Hierarchy:
    corpus_rate: float
    host_strength: float
    path_strength: float


def _prior_strength(within_var: float, between_var: float) -> float:
    """Return the parent level's prior strength: the clamped ratio of within-group to between-group variance."""
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 0
        else MAX_STRENGTH
    )


def _ratio(numerator: float, denominator: float) -> float:
    return max(numerator, 0.0) / denominator if denominator > 1e-9 else 0.0


def _fit_hierarchy(host_stats: DataFrame) -> Hierarchy:
    """Fit the hierarchy by the method of moments, using an unbalanced nested ANOVA."""
    totals = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_n) AS n",
        "sum(host_good) AS good",
        "sum(squares - path_squares) AS within_paths",
        "sum(path_squares - host_good * host_good / host_n) AS between_paths",
        "sum(host_good * host_good / host_n) - sum(host_good) * sum(host_good) / sum(host_n) AS between_hosts",
        "sum(squared_path_sizes / host_n) AS path_size_by_host",
        "sum(squared_path_sizes) / sum(host_n) AS path_size",
        "sum(host_n * host_n) / sum(host_n) AS host_size",
    ).first()
    if not totals.hosts:
        return Hierarchy(0.5, MAX_STRENGTH, MAX_STRENGTH)
    rate = (totals.good + 1) / (totals.n + 2)
    noise_var = (
        _ratio(totals.within_paths, totals.n - totals.paths)
        if totals.n > totals.paths
        else rate * (1 - rate)
    )
    path_excess = totals.between_paths - (totals.paths - totals.hosts) * noise_var
    path_var = _ratio(path_excess, totals.n - totals.path_size_by_host)
    host_excess = totals.between_hosts - (totals.hosts - 1) * noise_var
    host_excess -= (totals.path_size_by_host - totals.path_size) * path_var
    host_var = _ratio(host_excess, totals.n - totals.host_size)
    return Hierarchy(
        rate,
        _prior_strength(noise_var + path_var, host_var),
        _prior_strength(noise_var, path_var),
    )


def with_site_priors(evidence: DataFrame, salt_col: str) -> tuple[DataFrame, Hierarchy]:
    """Add ``host_prior`` and ``path_prior`` to materialised rows of ``host``, ``path`` and ``good`` (a probability).

    Both are leave-one-out posterior means, so a row's own evidence is not counted twice. Rows with a null ``good``
    receive priors but do not contribute to them. ``salt_col`` names the column used to salt skewed join keys.
    """
    path_stats = evidence.groupBy("host", "path").agg(
        count("good").cast("double").alias("path_n"),
        F.sum("good").alias("path_good"),
        F.sum(F.pow("good", 2)).alias("squares"),
    )
    path_stats = stage(path_stats.filter("path_n > 0"), "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"),
        F.sum("path_good").alias("host_good"),
        count("*").alias("paths"),
        F.sum("squares").alias("squares"),
        F.sum(F.pow("path_good", 2) / col("path_n")).alias("path_squares"),
        F.sum(F.pow("path_n", 2)).alias("squared_path_sizes"),
    )
    hierarchy = _fit_hierarchy(host_stats)

    path_joined = LookupTable(path_stats.drop("squares"), ["host", "path"]).attach(
        evidence, col(salt_col)
    )
    joined = LookupTable(
        host_stats.select("host", "host_n", "host_good"), ["host"]
    ).attach(path_joined, col(salt_col), evidence)
    prior = lit(hierarchy.corpus_rate)
    prior_cols = []
    for level, strength in (
        ("host", hierarchy.host_strength),
        ("path", hierarchy.path_strength),
    ):
        other_count = zeroifnull(f"{level}_n") - col("good").isNotNull().cast("int")
        other_good = least(
            greatest(zeroifnull(f"{level}_good") - zeroifnull("good"), lit(0)),
            other_count,
        )
        prior = (other_good + strength * prior) / (other_count + strength)
        prior_cols.append(prior.alias(f"{level}_prior"))
    return joined.select(*evidence.columns, *prior_cols), hierarchy
