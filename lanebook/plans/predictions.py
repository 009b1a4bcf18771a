"""Plans that run the models. Predictive models report metrics on a holdout of the most recent data."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.models import (
    appeal,
    assortment,
    failure_risk,
    forecast,
    segments,
    true_demand,
)
from lanebook.models import stockout_risk as stockouts
from lanebook.operators.stock import current_stock
from lanebook.session import run_concurrently
from lanebook.sources.franchise import to_order_book, to_stock_feed
from lanebook.sources.inputs import load
from lanebook.sources.warehouse import Warehouse

FAILURE_TEST_DAYS = 14

# The franchise fleet was restocked nightly for this many days at the end of the dataset.
FRANCHISE_TRIAL_DAYS = 14


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per machine and product for the sales book's last week."""
    warehouse = Warehouse.temporary(spark)
    book = load(spark, data_dir, "order_book")
    predictions = warehouse.save(
        "demand_forecast", forecast.forecast_demand(book, forecast.HORIZON_DAYS)
    )
    warehouse.report("demand_forecast", forecast.forecast_scores(predictions))
    return predictions


def shipment_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lane's next-shipment failure probability, with actuals from the sales book's last two weeks."""
    predictions = failure_risk.lane_failure_risk(
        load(spark, data_dir, "order_book"), FAILURE_TEST_DAYS
    )
    Warehouse.temporary(spark).report(
        "failure_risk", failure_risk.failure_risk_scores(predictions)
    )
    return predictions


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stocked product's stockout probability over the last three refreshes, with the actual outcome."""
    feed = load(spark, data_dir, "stock_feed")
    book = load(spark, data_dir, "order_book")
    predictions = stockouts.stockout_risk(feed, book, stockouts.HORIZON_REFRESHES)
    Warehouse.temporary(spark).report(
        "stockout_risk", stockouts.stockout_risk_scores(predictions)
    )
    return predictions.drop("model")


def machine_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines by temporal sales pattern and save each segment's mean profile."""
    segmentation = segments.demand_segments(load(spark, data_dir, "order_book"))
    Warehouse.temporary(spark).save("segment_profiles", segmentation.means)
    return segmentation.machines


def product_appeal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score product appeal, controlling for machine traffic, to find products that underperform in a machine."""
    return appeal.compute_appeal_scores(load(spark, data_dir, "order_book"))


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five products each machine does not carry, based on machines with a similar product mix."""
    stock = current_stock(load(spark, data_dir, "stock_feed"))
    return _recommend_and_evaluate(load(spark, data_dir, "order_book"), stock)


def franchise_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate assortment recommendations for the franchise fleet, which has clusters of similar machines."""
    stock = current_stock(to_stock_feed(load(spark, data_dir, "franchise_stock")))
    return _recommend_and_evaluate(
        to_order_book(load(spark, data_dir, "franchise_sales")), stock
    )


def _recommend_and_evaluate(book: DataFrame, stock: DataFrame) -> DataFrame:
    recommendations, _ = run_concurrently(
        book.sparkSession,
        lambda: assortment.recommend_products(book, stock),
        lambda: Warehouse.temporary(book.sparkSession).report(
            "assortment", assortment.evaluate_hit_rates(book)
        ),
    )
    return recommendations


def unconstrained_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand per machine and product assuming no stockouts, and the capacity needed to meet it."""
    return true_demand.unconstrained_demand(
        load(spark, data_dir, "stock_feed"), load(spark, data_dir, "order_book")
    )


def franchise_demand_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the franchise fleet's estimated demand with actual sales from a later trial without stockouts."""
    warehouse = Warehouse.temporary(spark)
    feed = to_stock_feed(load(spark, data_dir, "franchise_stock"))
    book = to_order_book(load(spark, data_dir, "franchise_sales"))
    evaluation = warehouse.save(
        "demand_check",
        true_demand.evaluate_against_trial(feed, book, FRANCHISE_TRIAL_DAYS),
    )
    warehouse.report("demand_check", true_demand.trial_scores(evaluation))
    return evaluation
