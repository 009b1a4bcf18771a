"""Sales aggregations by day, machine and product.

``qty`` is units, ``cnt`` is order lines and ``rev`` is revenue in euros, all for shipped rows only. Fleet-level
rows have a null ``machine_code``. Rankings and product lists are built after aggregation, so each group
has one row per product regardless of order volume. Single-day reports accept an optional precomputed
machine dimension, ``machines_df``, which lets them scan only that day's orders.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import WEEKDAYS, OptionalDay
from lanebook.functions.measures import (
    is_shipped,
    machine_label,
    sum_money,
    nulls_last,
    collect_sorted_list,
    total,
)
from lanebook.operators.book import (
    resolve_day,
    dated_sales,
    machine_labels,
    order_lines,
    orders_on_day,
    with_short_name,
)
from lanebook.operators.keyed import join_null_safe
from lanebook.schemas import MONEY, TEXT


def group_by_machine_and_fleet(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` at both machine and fleet level in a single pass."""
    return df.groupingSets([[*keys, "machine_code"], [*keys]], *keys, "machine_code")


def _units_and_revenue() -> list[Column]:
    return [total("quantity").alias("qty"), sum_money().alias("rev")]


def _subtotals() -> list[Column]:
    return [total("qty").alias("qty"), sum_money("rev").alias("rev")]


def _best_seller_order() -> list[Column]:
    return [-F.col("qty"), *nulls_last("product_name")]


def _best_seller_rank(*partition_cols: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*_best_seller_order())
    )


def _best_seller_list(*extra_cols: str) -> Column:
    product = F.struct(F.col("product_name").alias("name"), *extra_cols, "qty", "rev")
    return collect_sorted_list(product, _best_seller_order()).alias("products")


def _dated_sales_totals(orders_df: DataFrame) -> list[Column]:
    is_dated_sale = is_shipped() & F.isnotnull("order_date")
    rev = sum_money(F.when(is_dated_sale, F.col("price_eur")))
    cnt = total(F.when(is_dated_sale, order_lines(orders_df)))
    return [rev.alias("rev"), cnt.alias("cnt")]


def _fleet_row(orders_df: DataFrame) -> DataFrame:
    null_text = F.lit(None).cast(TEXT)
    return orders_df.sparkSession.range(1, numPartitions=1).select(
        null_text.alias("machine_code"), null_text.alias("label")
    )


def all_days_product_sales(orders_df: DataFrame) -> DataFrame:
    """Aggregate units and revenue by date, machine and product."""
    return (
        dated_sales(orders_df)
        .groupBy("order_date", "machine_code", "product_name")
        .agg(*_units_and_revenue())
    )


def all_days_product_totals(orders_df: DataFrame) -> DataFrame:
    """Aggregate fleet-wide units and revenue by date and product."""
    return (
        dated_sales(orders_df)
        .groupBy("order_date", "product_name")
        .agg(*_units_and_revenue())
    )


def day_product_sales(orders_df: DataFrame, day: OptionalDay = None) -> DataFrame:
    """Aggregate units and revenue by machine and product for ``day`` (default: the latest order date)."""
    return all_days_product_sales(orders_on_day(orders_df, day))


def day_product_totals(orders_df: DataFrame, day: OptionalDay = None) -> DataFrame:
    """Aggregate fleet-wide units and revenue by product for ``day`` (default: the latest order date)."""
    return all_days_product_totals(orders_on_day(orders_df, day))


def day_machine_totals(orders_df: DataFrame, day: OptionalDay = None) -> DataFrame:
    """Aggregate units and revenue for each machine with sales on ``day`` (default: the latest order date)."""
    sales_df = dated_sales(orders_on_day(orders_df, day))
    return sales_df.groupBy("order_date", "machine_code").agg(*_units_and_revenue())


def day_totals_for_all_machines(
    orders_df: DataFrame, day: OptionalDay = None, machines_df: DataFrame | None = None
) -> DataFrame:
    """Return one day's units and revenue for every machine, zero-filling machines without sales."""
    totals_df = day_machine_totals(orders_df, day).drop("order_date")
    return join_null_safe(
        machine_labels(orders_df, machines_df), totals_df, ["machine_code"]
    ).fillna(0, ["qty", "rev"])


def rank_machine_products(product_sales_df: DataFrame) -> DataFrame:
    """Add ``product_rank`` by descending units within each date and machine, breaking ties by name."""
    return product_sales_df.withColumn(
        "product_rank", _best_seller_rank("order_date", "machine_code")
    )


def rank_fleet_products(
    product_totals_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Rank products by descending units within each date and add their display names."""
    rank = _best_seller_rank("order_date").alias("product_rank")
    named_df = with_short_name(product_totals_df, aliases_df)
    return named_df.select(
        "order_date", "product_name", "short_name", "qty", "rev", rank
    )


def day_report(
    orders_df: DataFrame, day: OptionalDay = None, machines_df: DataFrame | None = None
) -> DataFrame:
    """Return one day's product rows, machine subtotals and grand total, identified by ``row_kind``.

    ``day`` defaults to the latest order date of any status, so the report is empty if all its orders failed.
    """
    keys = ["order_date", "machine_code", "product_name"]
    row_kind = (
        F.when(F.grouping("machine_code") == 1, "total")
        .when(F.grouping("product_name") == 1, "machine")
        .otherwise("product")
    )
    # Each machine has exactly one rank-1 product, so counting those avoids the shuffle of a distinct count.
    machine_count = F.greatest(F.count_if(F.col("product_rank") == 1), F.lit(1))
    report_df = (
        rank_machine_products(day_product_sales(orders_df, day))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            row_kind.alias("row_kind"),
            *_subtotals(),
            machine_count.alias("machines"),
            F.min("product_rank").alias("product_rank"),
        )
    )
    rank = F.when(F.col("row_kind") == "product", F.col("product_rank")).alias(
        "product_rank"
    )
    return join_null_safe(
        report_df, machine_labels(orders_df, machines_df), ["machine_code"]
    ).select(
        "row_kind",
        "order_date",
        "machine_code",
        "label",
        "product_name",
        "qty",
        "rev",
        "machines",
        rank,
    )


def day_cards(
    orders_df: DataFrame,
    aliases_df: DataFrame,
    day: OptionalDay = None,
    machines_df: DataFrame | None = None,
) -> DataFrame:
    """Build a summary card for each machine and the fleet for ``day`` (default: the latest sale date)."""
    report_date = resolve_day(day, dated_sales(orders_df))
    sales_df = dated_sales(orders_df).filter(F.col("order_date") == report_date)
    products_df = group_by_machine_and_fleet(sales_df, "product_name").agg(
        *_units_and_revenue()
    )
    cards_df = (
        with_short_name(products_df, aliases_df)
        .groupBy("machine_code")
        .agg(*_subtotals(), _best_seller_list("short_name"))
    )
    return (
        join_null_safe(
            machine_labels(orders_df, machines_df).union(_fleet_row(orders_df)),
            cards_df,
            ["machine_code"],
        )
        .fillna(0, ["qty", "rev"])
        .withColumn("products", F.coalesce("products", F.array()))
        .select(report_date.alias("order_date"), "*")
        .filter(F.isnotnull("order_date"))
    )


def nest_days(orders_df: DataFrame) -> DataFrame:
    """Build one document per date and machine with sales, containing totals and products, best sellers first."""
    documents_df = (
        all_days_product_sales(orders_df)
        .groupBy("order_date", "machine_code")
        .agg(*_subtotals(), _best_seller_list())
    )
    labelled_df = join_null_safe(
        documents_df, machine_labels(orders_df), ["machine_code"]
    )
    return labelled_df.select(
        "order_date", "machine_code", "label", "qty", "rev", "products"
    )


def sales_overview(orders_df: DataFrame) -> DataFrame:
    """Return one row with the sales date range, revenue, order count, machine count and latest order date."""
    sale_date = F.when(is_shipped(), F.col("order_date"))
    return orders_df.agg(
        F.min(sale_date).alias("first_date"),
        F.max(sale_date).alias("last_date"),
        *_dated_sales_totals(orders_df),
        F.count_distinct("machine_code").alias("machines"),
        F.max("order_date").alias("latest_day"),
    )


def machine_kpis(orders_df: DataFrame) -> DataFrame:
    """Aggregate revenue and order count over the whole period for every machine and the fleet."""
    location_totals_df = orders_df.groupBy("machine_code", "location").agg(
        *_dated_sales_totals(orders_df)
    )
    machine_and_fleet_df = location_totals_df.withColumn(
        "machine_code", F.explode(F.array("machine_code", F.lit(None)))
    )
    # The placeholder row leaves the sums unchanged and guarantees a fleet total even for empty input.
    combined_df = machine_and_fleet_df.unionByName(
        _fleet_row(orders_df), allowMissingColumns=True
    )
    return combined_df.groupBy("machine_code").agg(
        F.when(F.isnotnull("machine_code"), machine_label(F.max("location"))).alias(
            "label"
        ),
        sum_money("rev").alias("rev"),
        total("cnt").alias("cnt"),
    )


def weekday_demand(orders_df: DataFrame) -> DataFrame:
    """Return order count, revenue and order share for all seven weekdays, per machine with sales and fleet-wide."""
    sales_df = dated_sales(orders_df).withColumn("day_no", F.weekday("order_date"))
    measures = F.struct(F.count("*").alias("cnt"), sum_money().alias("rev")).alias(
        "sold"
    )
    weekday_totals_df = (
        group_by_machine_and_fleet(sales_df, "day_no")
        .agg(measures)
        .groupBy("machine_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day_no", "sold"))).alias(
                "week"
            ),
            F.sum("sold.cnt").alias("all_orders"),
        )
    )
    day_totals = F.try_element_at("week", "day_no")
    order_count = F.coalesce(day_totals["cnt"], F.lit(0))
    return weekday_totals_df.select(
        "*", F.posexplode(F.lit(WEEKDAYS)).alias("day_no", "weekday")
    ).select(
        "machine_code",
        "weekday",
        order_count.alias("cnt"),
        F.coalesce(day_totals["rev"], F.lit(0).cast(MONEY)).alias("rev"),
        (order_count / F.col("all_orders")).alias("order_share"),
    )


def status_summary(orders_df: DataFrame) -> DataFrame:
    """Return order count, units, amount and order share by shipping status, per machine and fleet-wide."""
    statuses_df = group_by_machine_and_fleet(orders_df, "shipping_status").agg(
        F.count("*").alias("cnt"),
        total("quantity").alias("qty"),
        sum_money().alias("amount"),
    )
    # Unknown statuses are free text and may have high cardinality, so join the totals instead of using a window.
    totals_df = group_by_machine_and_fleet(orders_df).agg(
        F.count("*").alias("all_orders")
    )
    order_share = (F.col("cnt") / F.col("all_orders")).alias("order_share")
    return join_null_safe(statuses_df, totals_df, ["machine_code"]).select(
        "machine_code", "shipping_status", "cnt", "qty", "amount", order_share
    )


def run_book_sql(orders_df: DataFrame, machines_df: DataFrame, query: str) -> DataFrame:
    """Run a SQL query with the input DataFrames exposed as ``orders`` and ``machines``.

    Both names are CTEs scoped to the query, so the session's tables and views are unaffected.
    """
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    scoped_query = (
        "WITH orders AS (TABLE {book}), machines AS (TABLE {machines}) (\n"
        + escaped_query
        + "\n)"
    )
    return orders_df.sparkSession.sql(
        scoped_query, book=orders_df, machines=machines_df
    )
