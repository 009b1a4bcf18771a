"""Segment machines by when they sell, such as weekend or office-hour sites, to plan refill routes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import HOURS_PER_DAY, WEEKDAYS, is_weekend
from lanebook.models.clustering import with_cluster
from lanebook.operators.book import dated_sales
from lanebook.scratch import materialize

SEGMENTS = 4
MIN_ORDERS = 50


class Segmentation(NamedTuple):
    """Each machine's segment assignment, and each segment's centroid (mean profile)."""

    machines: DataFrame
    means: DataFrame


def demand_profiles(book: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Build a ``profile`` of 24 hourly, then 7 weekday order shares for each machine with at least ``min_orders``."""
    sales = dated_sales(book).filter(F.col("hour").between(0, HOURS_PER_DAY - 1))
    bucket_conditions = [F.col("hour") == hour for hour in range(HOURS_PER_DAY)]
    bucket_conditions += [
        F.weekday("order_date") == day for day in range(len(WEEKDAYS))
    ]
    machines = sales.groupBy("machine_code").agg(
        F.count("*").alias("cnt"),
        (F.count_if(is_weekend("order_date")) / F.count("*")).alias("weekend_share"),
        F.array(*map(F.count_if, bucket_conditions)).alias("profile"),
    )
    shares = F.transform("profile", lambda count: count / F.col("cnt"))
    return machines.filter(F.col("cnt") >= min_orders).withColumn("profile", shares)


def demand_segments(
    book: DataFrame, num_segments: int = SEGMENTS, min_orders: int = MIN_ORDERS
) -> Segmentation:
    """Cluster the machines' profiles. Segments are numbered by ascending weekend share to keep their IDs stable."""
    clustered = with_cluster(
        materialize(demand_profiles(book, min_orders)), "profile", num_segments
    )
    mean_profile = F.array(
        *[F.avg(F.col("profile")[i]) for i in range(HOURS_PER_DAY + len(WEEKDAYS))]
    )
    centroids = materialize(
        clustered.groupBy("cluster")
        .agg(
            F.count("*").alias("machines"),
            F.avg("weekend_share").alias("mean_weekend_share"),
            mean_profile.alias("mean_profile"),
        )
        .withColumn(
            "segment",
            F.row_number().over(Window.orderBy("mean_weekend_share", "mean_profile"))
            - 1,
        )
    )
    machines = clustered.join(centroids, "cluster").select(
        "machine_code",
        "cnt",
        "weekend_share",
        "segment",
        _euclidean_distance("profile", "mean_profile").alias("distance"),
    )
    return Segmentation(
        machines,
        centroids.select("segment", "machines", "mean_weekend_share", "mean_profile"),
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda a, b: (a - b) ** 2)
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
