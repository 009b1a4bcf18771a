"""Maintain the live stock table and low-stock alerts from the stock feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanebook.operators.keyed import last_per_key, scalar_aggregate
from lanebook.operators.stock import SLOT_KEYS, stock_readings, with_label
from lanebook.operators.stock_history import level_changes, stock_levels
from lanebook.schemas import TIMESTAMP, INT, LONG, STOCK, TEXT, build_schema
from lanebook.scratch import materialize
from lanebook.sources.inputs import read_input_stream
from lanebook.sources.tables import Table
from lanebook.sources.warehouse import Warehouse
from lanebook.streaming.runner import start_stream

LIVE_STOCK = build_schema(
    STOCK, refreshed_at=TIMESTAMP, batch_seq=LONG, arrival_id=LONG
)

_OBSERVATION = build_schema(machine_code=TEXT, product_code=TEXT, batch_seq=LONG)
LAST_LEVELS = build_schema(_OBSERVATION, stock_level=TEXT)
ALERTS = build_schema(
    _OBSERVATION,
    fetched_at=TIMESTAMP,
    product_name=TEXT,
    remaining=INT,
    capacity=INT,
    previous_level=TEXT,
    stock_level=TEXT,
)


def live_stock_table(warehouse: Warehouse) -> Table:
    """Return the table of stock from the latest refresh, which may be only partially received."""
    return warehouse.table("live_stock", LIVE_STOCK)


def alerts_table(warehouse: Warehouse) -> Table:
    """Return the table of each product's stock level transitions between ok, low and out."""
    return warehouse.table("stock_alerts", ALERTS)


def stream_stock(
    warehouse: Warehouse, folder: str, locations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the live stock table. A refresh may span micro-batches; late rows from older refreshes are ignored."""
    live_stock = live_stock_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        newest_in_batch = batch_df.agg(
            F.max(F.array("batch_seq", F.unix_micros("fetched_at")))
        ).first()[0]
        if newest_in_batch is None:
            return
        newest_fetch = max(
            newest_in_batch, live_stock.note("newest_fetch", newest_in_batch)
        )
        batch_seq, fetched_micros = newest_fetch
        is_latest_refresh = F.col("batch_seq") == batch_seq
        readings_df = stock_readings(batch_df.filter(is_latest_refresh)).fillna(
            0, ["remaining", "capacity"]
        )
        combined_df = readings_df.unionByName(
            live_stock.read().filter(is_latest_refresh), allowMissingColumns=True
        )
        stock_df = with_label(
            last_per_key(combined_df, SLOT_KEYS, ["arrival_id"]), locations
        )
        refreshed_at = F.timestamp_micros(F.lit(fetched_micros))
        live_stock.replace(
            stock_df.withColumn("refreshed_at", refreshed_at), newest_fetch=newest_fetch
        )

    source_df = read_input_stream(warehouse.spark, folder, "stock_feed")
    return start_stream(warehouse, "live_stock", source_df, process_batch, interval)


def stream_alerts(
    warehouse: Warehouse, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append an alert whenever a product's stock level changes. Refreshes are expected to arrive in order.

    A reading is processed only if it is from a later refresh than the product's stored level, so redelivered
    files have no effect. Alerts are deduplicated and written before the levels, so restarts are idempotent too.
    """
    alerts = alerts_table(warehouse)
    last_levels = warehouse.table("stock_levels", LAST_LEVELS)

    def process_batch(batch_df: DataFrame) -> None:
        state_df = last_levels.read()
        new_levels_df = materialize(
            _filter_new_observations(state_df, stock_levels(batch_df))
        )
        levels_df = new_levels_df.unionByName(state_df, allowMissingColumns=True)
        changes_df = level_changes(levels_df).filter(F.isnotnull("fetched_at"))
        existing_df = alerts.read().filter(
            F.col("batch_seq") >= scalar_aggregate(new_levels_df, F.min("batch_seq"))
        )
        alerts.append(changes_df.join(existing_df, _OBSERVATION.names, "left_anti"))
        last_levels.replace(
            last_per_key(levels_df.to(LAST_LEVELS), SLOT_KEYS, ["batch_seq"])
        )

    source_df = read_input_stream(warehouse.spark, folder, "stock_feed")
    return start_stream(warehouse, "stock_alerts", source_df, process_batch, interval)


def _filter_new_observations(
    state_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    joined_df = observations_df.join(
        state_df.select(*SLOT_KEYS, F.col("batch_seq").alias("seen_through")),
        SLOT_KEYS,
        "left",
    )
    return joined_df.filter(
        F.isnull("seen_through") | (F.col("batch_seq") > F.col("seen_through"))
    )
