"""Schema drift detection for vendor responses: new fields and changed JSON types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanebook.operators.keyed import join_null_safe
from lanebook.schemas import ORDER_FIELDS, STOCK_FIELDS
from lanebook.scratch import materialize
from lanebook.sources.pages import infer_entry_schemas, order_entries, stock_entries

_REFRESH_KEYS = ["source", "batch_seq"]


def response_field_drift(order_pages: DataFrame, stock_pages: DataFrame) -> DataFrame:
    """Return each ``field`` and ``json_type`` observed per ``source`` and refresh.

    ``occurrences`` counts how many of the refresh's ``entries`` contain the pair. ``declared`` flags fields that
    the readers use. ``is_new`` flags pairs seen for the first time in a source that had entries in earlier refreshes.
    """
    sources = {
        "orders": (order_pages, order_entries),
        "stock": (stock_pages, stock_entries),
    }
    orders, stock = (
        infer_entry_schemas(*args).withColumn("source", F.lit(name))
        for name, args in sources.items()
    )
    # There are few distinct schemas, so count entries by schema before exploding their fields.
    schema_counts = materialize(
        orders.union(stock).groupBy(*_REFRESH_KEYS, "fields", "types").count()
    )

    is_later = F.col("batch_seq") > F.min("batch_seq").over(
        Window.partitionBy("source")
    )
    totals = (
        schema_counts.groupBy(*_REFRESH_KEYS)
        .agg(F.sum("count").alias("entries"))
        .withColumn("is_later", is_later)
    )
    last_type = F.element_at(
        F.reverse("types"),
        F.array_position(F.reverse("fields"), F.col("field")).cast("int"),
    )
    field_counts = (
        schema_counts.withColumn("field", F.explode(F.array_distinct("fields")))
        .groupBy(*_REFRESH_KEYS, "field", last_type.alias("json_type"))
        .agg(F.sum("count").alias("occurrences"))
    )
    first_seen = F.min("batch_seq").over(
        Window.partitionBy("source", "field", "json_type")
    )
    is_order = F.col("source") == "orders"
    is_declared = F.when(is_order, F.col("field").isin(ORDER_FIELDS)).otherwise(
        F.col("field").isin(STOCK_FIELDS)
    )
    is_new = F.col("is_later") & (F.col("batch_seq") == first_seen)
    return join_null_safe(field_counts, totals, _REFRESH_KEYS).select(
        *field_counts.columns,
        "entries",
        is_declared.alias("declared"),
        is_new.alias("is_new")
    )
