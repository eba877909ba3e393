"""Churn model that predicts which recently active users will stop watering.

To avoid data leakage, the model trains on earlier cutoffs whose labels were already known at the
prediction cutoff.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    isnotnull,
    lit,
)

from loamstar.functions.times import timestamp_ntz_literal, hours_between
from loamstar.sources.scratch import materialize

PERIOD_DAYS = 28
TRAINING_CUTOFFS = 3

# Aggregates over a user's watering days before a cutoff; ``age`` is 1 for the day just before the cutoff.
FEATURES = {
    "idle_days": "min(age)",
    "log_idle_days": "ln(min(age))",
    "log_tenure": "ln(max(age))",
    "log_days_last_week": "log1p(count_if(age <= 7))",
    "log_days_last_period": f"log1p(count_if(age <= {PERIOD_DAYS}))",
    "log_days_ever": "log1p(count(age))",
    "log_waterings_last_period": f"log1p(sum(if(age <= {PERIOD_DAYS}, waterings, 0)))",
}

# Probabilities are rounded to mask floating-point noise from the order in which tasks sum gradients.
_ROUNDING_DIGITS = 6


def build_user_snapshots(waterings: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute ``FEATURES`` and labels for recently active users, at ``cutoff`` and ``periods_back`` periods earlier."""
    days_before = ceil(
        hours_between(col("created_at"), timestamp_ntz_literal(cutoff)) / 24
    )
    daily_counts = (
        waterings.filter(isnotnull("user_id") & (days_before > -PERIOD_DAYS))
        .groupBy("user_id", days_before.alias("days_before"))
        .agg(count_distinct("id").alias("waterings"))
    )
    return (
        daily_counts.selectExpr(
            "*", f"explode(sequence(0, {TRAINING_CUTOFFS})) AS periods_back"
        )
        .selectExpr("*", f"days_before - periods_back * {PERIOD_DAYS} AS lead")
        .selectExpr("*", "if(lead > 0, lead, NULL) AS age")
        .groupBy("user_id", "periods_back")
        .agg(
            expr(f"sum(if(age <= {PERIOD_DAYS}, waterings, 0)) AS recent_waterings"),
            expr(f"NOT any(lead BETWEEN {1 - PERIOD_DAYS} AND 0) AS lapsed"),
            *[
                expr(f"double({agg_expr}) AS {name}")
                for name, agg_expr in FEATURES.items()
            ],
        )
        .filter("recent_waterings > 0")
    )


def _fit_logistic_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the smoothed lapse rate if either class is missing from the training data.
    """
    num_rows, num_lapsed = train_df.agg(count("*"), count_if("lapsed")).first()
    if num_lapsed in (0, num_rows):
        return lit((num_lapsed + 1) / (num_rows + 2))
    examples = train_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        expr("double(lapsed) AS label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    logit = sum(
        (
            col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-logit))


def predict_lapse(waterings: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each user active in the period before ``cutoff`` won't water in the next period.

    ``lapsed`` is the actual outcome observed in ``waterings``.
    """
    snapshots = materialize(build_user_snapshots(waterings, cutoff))
    probability = F.round(
        _fit_logistic_model(snapshots.filter("periods_back > 0")), _ROUNDING_DIGITS
    ).alias("lapse_probability")
    return snapshots.filter("periods_back = 0").select(
        "user_id", "recent_waterings", "lapsed", probability
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None if either class is missing."""
    # The unpartitioned window is bounded: one row per distinct probability, at most 10**_ROUNDING_DIGITS + 1.
    counts = predictions.groupBy("lapse_probability").agg(
        expr("double(count_if(lapsed)) AS gone"),
        expr("double(count_if(NOT lapsed)) AS loyal"),
    )
    counts = counts.withColumn(
        "loyal_so_far", F.sum("loyal").over(Window.orderBy("lapse_probability"))
    )
    return counts.selectExpr(
        "try_divide(sum(gone * (loyal_so_far - loyal / 2)), sum(gone) * sum(loyal))"
    ).first()[0]
