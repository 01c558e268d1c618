"""Score each document's quality from its text and the priors for its host and path.

A logistic regression turns text features into a likelihood ratio. The site's other documents provide a prior (see
``site_priors``), and Bayes' rule combines the two. Strong text evidence therefore dominates the score, while an
ambiguous text falls back on the site prior.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    try_parse_url,
    when,
    zeroifnull,
)

from lurewatch.functions.numeric import deterministic_uniform
from lurewatch.llm.quality_features import FEATURES, text_features
from lurewatch.llm.rows import ROW_KEY, row_key, anti_join_by_key
from lurewatch.llm.site_priors import with_site_priors
from lurewatch.llm.staging import stage
from lurewatch.llm.texts import map_texts
from lurewatch.operators.batches import to_matrix
from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.lookups import LookupTable

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY = 0.5

_L2_PENALTY = 1.0
_MIN_SPREAD = 0.05
_NEWTON_STEPS = 50
_PROBABILITY_EPSILON = 1e-9


@dataclass(frozen=True)
class TextClassifier:
    """Linear model of the log odds that a document is good, with the prior log odds of the training labels."""

    weights: tuple[float, ...]
    intercept: float
    prior_log_odds: float

    def log_odds(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in zip(FEATURES, self.weights)),
            lit(self.intercept),
        )


def fit_text_classifier(features: np.ndarray, labels: np.ndarray) -> TextClassifier:
    """Fit a ridge logistic regression by Newton's method, given one row per feature. No samples give even odds."""
    mean, std = (
        (features.mean(axis=1), features.std(axis=1))
        if labels.size
        else np.zeros((2, len(features)))
    )
    std = np.maximum(std, _MIN_SPREAD)
    design = np.column_stack([(features.T - mean) / std, np.ones(len(labels))])
    prior_log_odds = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh((design @ weights + prior_log_odds) / 2)
        hessian = design.T @ (
            design * (probs * (1 - probs))[:, None]
        ) + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _L2_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    coefs = weights[:-1] / std
    return TextClassifier(
        tuple(coefs.tolist()),
        float(weights[-1] + prior_log_odds - coefs @ mean),
        prior_log_odds,
    )


def url_host(url: Column) -> Column:
    """Extract the lower-case host of a URL, for use as ``host`` in ``score_quality``."""
    return lower(try_parse_url(url, lit("HOST")))


def url_section(url: Column) -> Column:
    """Extract the top-level directory of a URL's path, for use as ``path`` in ``score_quality``."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _extract_features(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Return each row's id, row key, host, path, word count, features and ``label``."""

    def compute_features(texts: pa.Array) -> list[np.ndarray]:
        n_words, features = text_features(texts)
        return [n_words, *features]

    site_cols = (
        coalesce(col.cast("string"), lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        *row_key(),
        *site_cols,
    )
    output_schema = ", ".join(
        ["n_words long", *(f"{name} double" for name in FEATURES)]
    )
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    lookup = LookupTable(labels_by_doc.agg(avg("quality").alias("label")), ["doc_id"])
    return stage(
        lookup.attach(
            map_texts(keyed_docs, compute_features, output_schema),
            F.col("key_id"),
            keyed_docs,
        ),
        "text-features",
    )


def _sample_training_rows(labelled: DataFrame, max_rows: int) -> np.ndarray:
    """Collect features and labels of the lowest-hash rows, pre-filtering to avoid sorting the whole table."""
    candidates = labelled.filter(
        deterministic_uniform("key_id") * labelled.count() < 2 * max_rows + 100
    )
    sample = (
        candidates.orderBy(deterministic_uniform("key_id"), *ROW_KEY)
        .limit(max_rows)
        .select(*FEATURES, "label")
    )
    return to_matrix(collect_summary(sample, max_rows), len(FEATURES) + 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = MIN_QUALITY,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``quality``, ``kept`` and key.

    ``quality`` is the posterior probability that a document is good; ``text_score`` uses the text alone. ``kept`` is
    true if ``quality`` is at least ``min_quality``. ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1);
    other values are ignored, and multiple labels for one id are averaged. The classifier is trained on at most
    ``max_training_rows`` labelled rows, sampled by hash. The priors are estimated from all rows, using the label
    where available and the text score otherwise.

    Null and blank texts have quality 0 and do not affect the site priors. Without any labels, all other texts have
    quality 0.5. A null host or path is treated as a regular site. Duplicate rows and rows with null or duplicate ids
    are all scored. Other columns are ignored, and empty input returns no rows.
    """
    features = _extract_features(docs, labels, host, path)
    sample = _sample_training_rows(
        features.filter("label IS NOT NULL AND n_words > 0"), max_training_rows
    )
    classifier = fit_text_classifier(sample[:-1], sample[-1])

    log_odds = when(F.col("n_words") > 0, classifier.log_odds())
    soft_label = when(F.col("n_words") > 0, coalesce("label", _sigmoid(log_odds)))
    evidence = features.select(
        "doc_id",
        *ROW_KEY,
        "host",
        "path",
        log_odds.alias("log_odds"),
        soft_label.alias("good"),
    )
    with_priors, _ = with_site_priors(evidence, "key_id")

    site_log_odds = log(
        (F.col("path_prior") + _PROBABILITY_EPSILON)
        / (1 - F.col("path_prior") + _PROBABILITY_EPSILON)
    )
    quality = zeroifnull(
        _sigmoid(F.col("log_odds") - classifier.prior_log_odds + site_log_odds)
    )
    return with_priors.select(
        "doc_id",
        zeroifnull(_sigmoid(F.col("log_odds"))).alias("text_score"),
        "host_prior",
        "path_prior",
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
        *ROW_KEY,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Drop rows rejected by ``score_quality``, and any rows with the same id and text. All columns are preserved."""
    return anti_join_by_key(
        docs, score_quality(docs, labels, host, path, min_quality).filter("NOT kept")
    )
