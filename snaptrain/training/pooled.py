"""One classifier for all tables and groups, trained across the cluster by MLlib."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from snaptrain.operators.snapshots import snapshot_as_of
from snaptrain.training.common import FEATURES, all_finite
from snaptrain.training.logistic import LABEL

# Clip log odds to this bound so that probabilities do not round to exactly 1.
_MAX_LOG_ODDS = 36.0


def fit_pooled_model(rows: DataFrame, as_of: Column) -> DataFrame | None:
    """Fit a logistic regression of `converted` on the labeled rows committed by `as_of`.

    Return a single row with `as_of`, `n_rows`, `intercept` and `weights`, or None if either
    class is missing.
    """
    examples = snapshot_as_of(rows, as_of).filter(
        all_finite(*FEATURES) & isnotnull(LABEL)
    )
    n_rows, n_positive = examples.select(count("*"), count_if(LABEL)).first()
    if n_positive in (0, n_rows):
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples.select(*FEATURES, col(LABEL).cast("double").alias("label"))
    )
    model = LogisticRegression(family="binomial").fit(vectors)
    return rows.sparkSession.range(1, numPartitions=1).select(
        as_of.alias("as_of"),
        lit(n_rows).cast("bigint").alias("n_rows"),
        lit(model.intercept).alias("intercept"),
        lit(model.coefficients.toArray().tolist()).alias("weights"),
    )


def score_rows_after_cutoff(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict a `probability` for rows with finite features committed after the model's `as_of`.

    `model` is the output of `fit_pooled_model`. An empty `model` produces an empty result.
    """
    model_row = model.select(unix_micros("as_of"), "intercept", "weights").first()
    as_of, intercept, weights = model_row or (None, 0.0, [])
    log_odds = sum((col(x) * w for x, w in zip(FEATURES, weights)), lit(intercept))
    clipped_log_odds = least(
        greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)
    )
    is_after_cutoff = col("committed_at") > timestamp_micros(lit(as_of).cast("bigint"))
    return rows.filter(all_finite(*FEATURES) & is_after_cutoff).select(
        "row_id", LABEL, (1 / (1 + exp(-clipped_log_odds))).alias("probability")
    )
