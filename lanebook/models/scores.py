"""Evaluation metrics for risk predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.measures import total
from lanebook.operators.keyed import shuffle_partitions
from lanebook.scratch import materialize


def risk_scores(predictions: DataFrame, trials: Column, positives: Column) -> DataFrame:
    """Return one row with the ``auc`` (area under the ROC curve) and mean ``squared_error`` of the ``risk`` column.

    Each row represents ``trials`` outcomes, of which ``positives`` were positive. The AUC is exact: risks are
    range-partitioned and sorted, and only the per-partition totals pass through an unpartitioned window.
    """
    risk = F.col("risk")
    negatives = trials - positives
    totals_by_risk = predictions.groupBy("risk").agg(
        total(positives).alias("events"),
        total(negatives).alias("misses"),
        F.sum(positives * (1 - risk) ** 2 + negatives * risk**2).alias("error"),
    )
    partitioned = totals_by_risk.repartitionByRange(
        shuffle_partitions(totals_by_risk), "risk"
    )
    with_partition_id = materialize(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    preceding_negatives = F.sum("misses").over(Window.orderBy("range")) - F.col(
        "misses"
    )
    offsets = (
        with_partition_id.groupBy("range")
        .agg(total("misses").alias("misses"))
        .select("range", preceding_negatives.alias("below"))
    )
    negatives_below = (
        F.col("below")
        + F.sum("misses").over(Window.partitionBy("range").orderBy("risk"))
        - F.col("misses") / 2
    )
    num_outcomes = total("events") + total("misses")
    return (
        with_partition_id.join(offsets, "range")
        .withColumn("right_pairs", F.col("events") * negatives_below)
        .agg(
            num_outcomes.alias("outcomes"),
            total("events").alias("events"),
            F.try_divide(
                F.try_divide(F.sum("right_pairs"), total("events")), total("misses")
            ).alias("auc"),
            F.try_divide(F.sum("error"), num_outcomes).alias("squared_error"),
        )
    )
