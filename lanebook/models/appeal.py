"""Estimate product appeal, controlling for the traffic of the machines that carry each product.

The model is ``orders = traffic * appeal`` over machine-product pairs with sales. Iterative proportional fitting
alternately updates traffic to match each machine's total and appeal to match each product's. Convergence is slow
when machines share few products, so each iteration starts from the optimal combination of the last few results
(Anderson acceleration; Walker and Ni, SIAM Journal on Numerical Analysis, 2011).
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.operators.book import named_products, recent_sales
from lanebook.operators.keyed import join_null_safe
from lanebook.operators.stock import MACHINE_PRODUCT_KEYS
from lanebook.scratch import materialize

SALES_LOOKBACK_DAYS = 28
TOLERANCE = 0.0009
MAX_ITERATIONS = 2000
ANDERSON_HISTORY_SIZE = 6


def compute_appeal_scores(
    orders: DataFrame, days: int = SALES_LOOKBACK_DAYS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute ``expected_cnt`` and ``performance`` for each machine-product pair with recent sales.

    A ``performance`` below 1 means the pair sold less than expected. Expected orders sum to each machine's total
    exactly and to each product's total within ``tolerance``.
    """
    sales = named_products(recent_sales(orders, days))
    pair_counts = materialize(
        sales.groupBy(*MACHINE_PRODUCT_KEYS).agg(F.count("*").alias("cnt"))
    )
    appeal = _fit_appeal(pair_counts, tolerance)
    fitted_df = join_null_safe(
        join_null_safe(
            pair_counts, _estimate_traffic(pair_counts, appeal), ["machine_code"]
        ),
        appeal,
        ["product_name"],
    )
    expected = F.col("traffic") * F.col("appeal")
    return fitted_df.withColumns(
        {"expected_cnt": expected, "performance": F.col("cnt") / expected}
    )


def _fit_appeal(pair_counts: DataFrame, tolerance: float) -> DataFrame:
    empty_history = F.array().cast("array<struct<target: double, miss: double>>")
    estimates = pair_counts.groupBy("product_name").agg(
        F.avg("cnt").alias("appeal"), empty_history.alias("sweeps")
    )
    accepted_df = estimates
    log_likelihood = -math.inf
    history_size = 0
    metric_exprs = _convergence_metrics()
    for _ in range(MAX_ITERATIONS):
        iteration_df = materialize(_run_iteration(pair_counts, estimates))
        metrics = iteration_df.agg(*metric_exprs).first()
        if metrics.worst_miss is None or metrics.worst_miss <= math.log1p(tolerance):
            return iteration_df.select("product_name", "appeal")
        if history_size <= 1 or metrics.likelihood >= log_likelihood:
            accepted_df = iteration_df
            log_likelihood = metrics.likelihood
            history_size = min(history_size + 1, ANDERSON_HISTORY_SIZE)
            estimates = _apply_anderson_mixing(
                accepted_df,
                _solve_mixing_weights(
                    np.array(metrics.overlaps, dtype=float)[
                        :history_size, :history_size
                    ]
                ),
            )
        else:
            # The Anderson step overshot. An unaccelerated step from the last accepted state always improves the fit.
            estimates = _apply_anderson_mixing(accepted_df, [1.0])
            history_size = 1
    raise RuntimeError(f"the appeal scores did not settle in {MAX_ITERATIONS} sweeps")


def _estimate_traffic(pair_counts: DataFrame, appeal: DataFrame) -> DataFrame:
    with_appeal = join_null_safe(
        pair_counts, appeal.select("product_name", "appeal"), ["product_name"]
    )
    return with_appeal.groupBy("machine_code").agg(
        (F.sum("cnt") / F.sum("appeal")).alias("traffic")
    )


def _run_iteration(pair_counts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute the log appeal that matches each product's total and prepend it, with its residual, to ``sweeps``."""
    with_traffic = join_null_safe(
        pair_counts, _estimate_traffic(pair_counts, estimates), ["machine_code"]
    )
    product_stats = with_traffic.groupBy("product_name").agg(
        F.sum("cnt").alias("orders"),
        F.log(F.sum("cnt") / F.sum("traffic")).alias("target"),
        F.sum(F.col("cnt") * F.log("traffic")).alias("traffic_likelihood"),
    )
    history_entry = F.struct(
        "target", (F.col("target") - F.log("appeal")).alias("miss")
    )
    return product_stats.join(estimates, "product_name").withColumn(
        "sweeps", F.array_prepend("sweeps", history_entry)
    )


def _convergence_metrics() -> list[Column]:
    """Build the fixed-size convergence aggregates, the only data collected to the driver in each iteration."""
    indices = range(ANDERSON_HISTORY_SIZE)
    gram_rows = [
        ", ".join(
            f"sum(orders * get(sweeps, {i}).miss * get(sweeps, {j}).miss)"
            for j in indices
        )
        for i in indices
    ]
    return [
        F.max(F.abs(F.col("sweeps")[0]["miss"])).alias("worst_miss"),
        F.sum(F.col("traffic_likelihood") + F.col("orders") * F.log("appeal")).alias(
            "likelihood"
        ),
        F.array(*[F.expr(f"array({row})") for row in gram_rows]).alias("overlaps"),
    ]


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for the weights, summing to 1, that minimize the combined residual of the stored iterations."""
    weights = np.linalg.solve(
        gram_matrix + 1e-10 * np.diag(gram_matrix.diagonal()), np.ones(len(gram_matrix))
    )
    return (weights / weights.sum()).tolist()


def _apply_anderson_mixing(iteration_df: DataFrame, weights: list[float]) -> DataFrame:
    mixed_target = sum(
        weight * F.col("sweeps")[i]["target"] for i, weight in enumerate(weights)
    )
    # Clamp the step so that a diverging estimate stays finite and can be evaluated and rejected.
    step = F.greatest(F.least(mixed_target - F.col("target"), F.lit(20)), F.lit(-20))
    history = F.slice("sweeps", 1, min(len(weights), ANDERSON_HISTORY_SIZE - 1))
    return iteration_df.select(
        "product_name",
        F.exp(F.col("target") + step).alias("appeal"),
        history.alias("sweeps"),
    )
