"""Estimate the probability that a lane's next shipment fails, using empirical Bayes.

Each lane's failure rate is shrunk towards the fleet-wide rate. The prior strength is estimated from the data:
the more the between-lane variance exceeds sampling noise, the less shrinkage is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.models.scores import risk_scores
from lanebook.operators.book import days_before_latest
from lanebook.operators.keyed import scalar_aggregate
from lanebook.operators.machine_health import LANE_KEYS, shipment_attempts
from lanebook.scratch import materialize

# Lanes wear out and get repaired, so attempt weights decay exponentially with this half-life.
HALF_LIFE_DAYS = 56

# Lower and upper bounds on the intraclass correlation: the share of outcome variance attributed to lanes.
_LANE_CORRELATION_BOUNDS = (0.001, 0.5)


def lane_failure_risk(book: DataFrame, held_out_days: int = 0) -> DataFrame:
    """Estimate each lane's ``risk`` from data up to ``held_out_days`` before the book's latest day.

    ``test_attempts`` and ``test_failures`` are the counts for the holdout period.
    """
    attempts = shipment_attempts(book).withColumn(
        "age", F.datediff(days_before_latest(book, held_out_days), "order_date")
    )
    is_train = F.col("age") >= 0
    is_failure = F.col("failed")
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)
    lane_counts = attempts.groupBy(*LANE_KEYS).agg(
        F.count_if(is_train).alias("attempts"),
        F.count_if(is_train & is_failure).alias("failures"),
        F.sum(F.when(is_train, weight)).alias("recent_attempts"),
        F.sum(F.when(is_train & is_failure, weight).otherwise(0)).alias(
            "recent_failures"
        ),
        F.count_if(~is_train).alias("test_attempts"),
        F.count_if(~is_train & is_failure).alias("test_failures"),
    )
    lanes = materialize(lane_counts.filter(F.col("attempts") > 0))
    prior_strength = F.col("prior.strength")
    risk = (F.col("recent_failures") + prior_strength * F.col("prior.rate")) / (
        F.col("recent_attempts") + prior_strength
    )
    with_prior = lanes.withColumn("prior", scalar_aggregate(lanes, _beta_prior()))
    return with_prior.select(
        *LANE_KEYS, risk.alias("risk"), "test_attempts", "test_failures"
    )


def _beta_prior() -> Column:
    """Fit the beta prior by the method of moments: the fleet's failure ``rate`` and its ``strength`` in attempts."""
    num_lanes = F.count("*")
    total_attempts = F.sum("attempts")
    rate = F.sum("failures") / total_attempts
    sum_of_squares = (
        F.sum(F.col("failures") ** 2 / F.col("attempts")) - total_attempts * rate**2
    )
    lane_correlation = F.try_divide(
        F.try_divide(sum_of_squares, rate * (1 - rate)) - num_lanes,
        total_attempts - num_lanes,
    )
    lower_bound, upper_bound = map(F.lit, _LANE_CORRELATION_BOUNDS)
    prior_strength = (
        1 / F.least(F.greatest(lane_correlation, lower_bound), upper_bound) - 1
    )
    return F.struct(rate.alias("rate"), prior_strength.alias("strength"))


def failure_risk_scores(predictions: DataFrame) -> DataFrame:
    """Evaluate the predicted lane risks against the held-out attempts."""
    return risk_scores(predictions, F.col("test_attempts"), F.col("test_failures"))
