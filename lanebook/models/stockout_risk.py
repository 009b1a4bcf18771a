"""Predict the probability of a stockout within the next few refreshes, using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import business_date
from lanebook.models.scores import risk_scores
from lanebook.operators.book import dated_sales
from lanebook.operators.keyed import join_null_safe, scalar_aggregate
from lanebook.operators.sequences import sum_between_dates
from lanebook.operators.stock import MACHINE_PRODUCT_KEYS, SLOT_KEYS
from lanebook.operators.stock_history import counted_observations
from lanebook.scratch import materialize

HORIZON_REFRESHES = 3
SALES_DAYS = 28


def stockout_risk(
    raw_stock: DataFrame, book: DataFrame, held_out_refreshes: int = 0
) -> DataFrame:
    """Predict the ``risk`` of each product in stock at the cutoff, the last refresh that is not held out.

    The model is trained on earlier readings whose full horizon had elapsed by the cutoff, and uses only
    sales from before the cutoff date. ``sold_out`` is the label observed in the held-out refreshes, if any.
    ``model`` is ``logistic_regression``, or the ``demand_share`` fallback until the training set has both classes.
    """
    examples = materialize(
        _build_training_examples(raw_stock, book, held_out_refreshes)
    ).withColumn("features", _feature_vector())
    train = examples.filter(
        (F.col("step") <= -HORIZON_REFRESHES) & F.isnotnull("sold_out")
    )
    current = examples.filter(F.col("step") == 0)
    if train.select("sold_out").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            train.select("features", F.col("sold_out").cast("double").alias("label"))
        )
        scored = model.transform(current)
        risk = vector_to_array(F.col("probability"))[1]
        model_name = "logistic_regression"
    else:
        scored = current
        risk = _cold_start_risk()
        model_name = "demand_share"
    return scored.select(
        *SLOT_KEYS,
        "remaining",
        risk.alias("risk"),
        "sold_out",
        F.lit(model_name).alias("model"),
    )


def _index_refreshes(raw_stock: DataFrame, held_out_refreshes: int) -> DataFrame:
    """Return one row per refresh with its ``step`` (0 at the cutoff) and the last sales date available to it."""
    newest_first = Window.orderBy(F.desc("batch_seq"))
    refresh_dates = raw_stock.groupBy("batch_seq").agg(
        business_date(F.min("fetched_at")).alias("day")
    )
    indexed = refresh_dates.withColumn(
        "step", held_out_refreshes + 1 - F.row_number().over(newest_first)
    )
    known_through = F.date_sub(
        F.min(F.when(F.col("step") <= 0, F.col("day"))).over(newest_first), 1
    )
    return indexed.select("batch_seq", "step", known_through.alias("known_through"))


def _build_training_examples(
    raw_stock: DataFrame, book: DataFrame, held_out_refreshes: int
) -> DataFrame:
    """Build point-in-time features and the ``sold_out`` label for every in-stock reading up to the cutoff."""
    slot_window = Window.partitionBy(*SLOT_KEYS).orderBy("step")
    is_sold_out = F.col("remaining") == 0
    depletion = F.lag("remaining").over(slot_window).cast("long") - F.col("remaining")
    history = (
        join_null_safe(
            counted_observations(raw_stock),
            _index_refreshes(raw_stock, held_out_refreshes),
            ["batch_seq"],
        )
        .withColumn("fall", depletion)
        .select(
            *SLOT_KEYS,
            "product_name",
            "step",
            "known_through",
            "remaining",
            F.avg(is_sold_out.cast("double")).over(slot_window).alias("share_out"),
            F.zeroifnull(
                F.avg(F.when(F.col("fall") >= 0, F.col("fall"))).over(slot_window)
            ).alias("usual_fall"),
            F.max(is_sold_out)
            .over(slot_window.rangeBetween(1, HORIZON_REFRESHES))
            .alias("sold_out"),
        )
    )
    in_stock = materialize(
        history.filter((F.col("step") <= 0) & (F.col("remaining") > 0))
    )
    lookback_start = F.date_sub("known_through", SALES_DAYS)
    sales = (
        dated_sales(book)
        .filter(
            F.isnotnull("product_name")
            & (F.col("order_date") > scalar_aggregate(in_stock, F.min(lookback_start)))
        )
        .withColumnsRenamed({"order_date": "time", "quantity": "value"})
    )
    with_sales = sum_between_dates(
        in_stock, sales, MACHINE_PRODUCT_KEYS, lookback_start, F.col("known_through")
    )
    return with_sales.withColumn("units_sold", F.greatest("value", F.lit(0)))


def _feature_vector() -> Column:
    # Zero sales usually indicates a product name mismatch with the book rather than zero demand.
    is_unmatched = (F.col("units_sold") == 0).cast("double")
    features = [
        F.log("remaining"),
        F.log1p("units_sold"),
        is_unmatched,
        F.log1p("usual_fall"),
        F.col("share_out"),
    ]
    return array_to_vector(F.array(*features))


def _cold_start_risk() -> Column:
    """Estimate risk as demand / (demand + stock) until both classes are observed. Assumes one day per refresh."""
    demand = (F.col("units_sold") + 1) * HORIZON_REFRESHES / SALES_DAYS
    return demand / (demand + F.col("remaining"))


def stockout_risk_scores(predictions: DataFrame) -> DataFrame:
    """Evaluate the predicted risks against the held-out refreshes, and report which ``model`` produced them."""
    scores = risk_scores(
        predictions.filter(F.isnotnull("sold_out")),
        F.lit(1),
        F.col("sold_out").cast("int"),
    )
    return scores.withColumn("model", scalar_aggregate(predictions, F.max("model")))
