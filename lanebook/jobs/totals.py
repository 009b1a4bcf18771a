"""Incrementally maintain hourly, daily and weekly sales totals from the raw store, including corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.functions.clock import week_start
from lanebook.functions.measures import sum_money
from lanebook.operators.book import normalize_orders, shipped_orders
from lanebook.schemas import DATE, LONG, MONEY, TEXT, TIMESTAMP_NTZ, build_schema
from lanebook.scratch import materialize, scratch_scope
from lanebook.sources.tables import DatePartitionedTable
from lanebook.sources.warehouse import Warehouse

TOTALS_SCHEMA = build_schema(
    grain=TEXT,
    period_start=TIMESTAMP_NTZ,
    machine_code=TEXT,
    cnt=LONG,
    rev=MONEY,
    week=DATE,
)


def totals_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table of fleet-wide hourly totals and per-machine daily and weekly totals, partitioned by week."""
    return warehouse.dated_table(
        "sales_totals", TOTALS_SCHEMA, "week", ["grain", "period_start"]
    )


def update_totals(warehouse: Warehouse) -> None:
    """Bring the totals up to date with the raw store.

    Each changed order is subtracted from the periods of its old version and added to those of its new one,
    so only the affected weekly partitions are rewritten. The update is idempotent.
    """
    store = warehouse.raw_store
    totals = totals_table(warehouse)
    applied_revision = totals.note("store_revision")
    current_revision = store.revision()
    if applied_revision == current_revision:
        return
    changes = store.changes_since(applied_revision)
    if changes is None:
        totals.replace(
            _aggregate_totals(_compute_deltas(store.read(), 1)),
            store_revision=current_revision,
        )
        return
    with scratch_scope(warehouse.spark):
        deltas = materialize(
            _aggregate_totals(
                _compute_deltas(changes.after, 1).union(
                    _compute_deltas(changes.before, -1)
                )
            )
        )
        affected_weeks = totals.dates_in(deltas)
        updated_totals = _aggregate_totals(
            totals.read_dates(affected_weeks).unionByName(deltas)
        )
        totals.replace_dates(
            affected_weeks, updated_totals, store_revision=current_revision
        )


def _compute_deltas(raw_orders: DataFrame, sign: int) -> DataFrame:
    """Return each shipped order's contribution to the hourly, daily and weekly totals, multiplied by ``sign``."""

    def build_period(grain: str, start: Column, machine_code: Column) -> Column:
        start = start.cast(TIMESTAMP_NTZ).alias("period_start")
        return F.struct(
            F.lit(grain).alias("grain"), start, machine_code.alias("machine_code")
        )

    day = F.col("order_date")
    week = week_start("order_date")
    machine = F.col("machine_code")
    hour = F.timestamp_add("HOUR", "hour", day.cast(TIMESTAMP_NTZ))
    periods = F.array(
        build_period("hour", hour, F.lit(None)),
        build_period("day", day, machine),
        build_period("week", week, machine),
    )
    return shipped_orders(normalize_orders(raw_orders)).select(
        F.inline(periods),
        F.lit(sign).alias("cnt"),
        (F.col("price_eur") * sign).alias("rev"),
        week.alias("week"),
    )


def _aggregate_totals(partial_totals: DataFrame) -> DataFrame:
    grouped = partial_totals.groupBy("week", "grain", "period_start", "machine_code")
    totals = grouped.agg(F.sum("cnt").alias("cnt"), sum_money("rev").alias("rev"))
    return totals.filter((F.col("cnt") != 0) | (F.col("rev") != 0))
