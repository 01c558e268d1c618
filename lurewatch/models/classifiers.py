"""Configure the five supported Spark ML classifiers and fit them to a DataFrame."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lurewatch.functions.expressions import finite_or_null, number, quoted
from lurewatch.functions.numeric import SEED
from lurewatch.models import portable
from lurewatch.models.ensembles import BinnedBoosting, BinnedForest
from lurewatch.operators.bounded import create_local_df
from lurewatch.operators.cleaning import fill_missing
from lurewatch.operators.metrics import with_prediction
from lurewatch.sources.storage import checkpoint, current_version, new_version

# Declaring both classes avoids a scan and keeps the probability vector at length 2 when one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Approximate task launch overhead, measured in rows processed. Training pays it on each of its hundreds of passes.
_TASK_COST_ROWS = 1_250
_SHARED_TASK_COST_ROWS = 10_000
_MAX_TASK_ROWS = 500_000
# At or above this row count, ensembles are fitted on blocks of binned rows, which cost more per pass but less per row.
BINNED_ROW_THRESHOLD = 200_000


def build_classifier(name: str, n_rows: int) -> Estimator:
    """Build the named estimator, configured for a training set of ``n_rows`` rows."""
    is_large = n_rows >= BINNED_ROW_THRESHOLD
    forest_cls, gbt_cls = (
        (BinnedForest, BinnedBoosting)
        if is_large
        else (RandomForestClassifier, GBTClassifier)
    )
    match name:
        case portable.NAIVE_BAYES:
            return NaiveBayes(modelType="gaussian")
        case portable.DECISION_TREE:
            return DecisionTreeClassifier(maxDepth=10, impurity="gini", seed=SEED)
        case portable.RANDOM_FOREST:
            # Cache each row's node ids to avoid traversing all 100 trees on every pass.
            return forest_cls(
                numTrees=100,
                maxDepth=10,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                seed=SEED,
            )
        case portable.GRADIENT_BOOSTING:
            return gbt_cls(maxIter=100, maxDepth=5, stepSize=0.1, seed=SEED)
        case portable.LOGISTIC_REGRESSION:
            # Spark averages the loss over rows, so this penalty equals C = 1 on the summed loss.
            return LogisticRegression(
                regParam=1 / max(n_rows, 1),
                standardization=False,
                maxIter=1000,
                tol=1e-8,
            )
    raise ValueError(f"Unknown model {name!r}; the models are {portable.MODEL_NAMES}")


def build_training_vectors(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    n_rows: int,
    passthrough_cols: Sequence[str] = (),
    shared: bool = False,
) -> DataFrame:
    """Checkpoint ``label``, ``features`` and ``passthrough_cols``, deterministically partitioned and sorted by ``key``.

    Spark seeds bootstrap samples by partition and row position, so this layout makes fits reproducible.
    Data that is ``shared`` across the fits of a run uses fewer partitions, independent of the number of fits.
    """
    task_cost = _SHARED_TASK_COST_ROWS if shared else _TASK_COST_ROWS
    n_partitions = max(
        math.isqrt(n_rows // task_cost), math.ceil(n_rows / _MAX_TASK_ROWS), 2
    )
    vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({quoted(f)})' for f in features)})")
    )
    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    partitioned_df = df.repartition(n_partitions, key).sortWithinPartitions(key)
    return checkpoint(
        partitioned_df.select(label, vector.alias("features"), *passthrough_cols)
    )


def fit_scorer(
    name: str, training: DataFrame, key: str, fills: Mapping[str, float]
) -> PipelineModel:
    """Fit a classifier to the features named in ``fills``.

    The returned pipeline includes the imputation values, so it can score raw rows after being saved and loaded.
    """
    n_rows = training.count()
    vectors = build_training_vectors(
        fill_missing(training, fills), key, list(fills), n_rows
    )
    model = (
        build_classifier(name, n_rows)
        .fit(vectors)
        .setPredictionCol("")
        .setRawPredictionCol("")
    )
    input_exprs = {
        f"_input{i}": f"coalesce({finite_or_null(f'double({quoted(feature)})')}, {number(fill_value)})"
        for i, (feature, fill_value) in enumerate(fills.items())
    }
    select_list = ", ".join(
        f"{expr} AS {column}" for column, expr in input_exprs.items()
    )
    imputer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    return PipelineModel(
        [
            imputer,
            VectorAssembler(inputCols=list(input_exprs), outputCol="features"),
            model,
        ]
    )


def save_scorer(spark: SparkSession, scorer: PipelineModel, path: str) -> None:
    with new_version(spark, path) as folder:
        scorer.save(folder)


def load_scorer(spark: SparkSession, path: str) -> PipelineModel:
    if (folder := current_version(spark, path)) is None:
        raise FileNotFoundError(f"No model at {path}")
    return PipelineModel.load(folder)


def apply_scorer(scorer: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``p1`` (phishing probability) and ``prediction`` columns."""
    p1 = vector_to_array(col("probability"))[1].alias("p1")
    return with_prediction(scorer.transform(df).select(*map(quoted, df.columns), p1))


def fit_logistic_weights(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Fit a logistic regression to convergence and return (feature, weight) rows, including '(intercept)'.

    The result is empty unless both classes are present.
    """
    [(n_rows, n_phishing)] = df.agg(count("*"), count_if(col("label") == 1)).collect()
    weights = []
    if 0 < n_phishing < n_rows:
        model = build_classifier(portable.LOGISTIC_REGRESSION, n_rows).fit(
            build_training_vectors(df, key, features, n_rows)
        )
        weights = [
            *zip(features, model.coefficients.toArray()),
            ("(intercept)", model.intercept),
        ]
    return create_local_df(df.sparkSession, weights, "feature string, weight double")
