"""Portfolio series and risk statistics, for every portfolio at once.

Series are per entity (portfolio or instrument) and date; each holds at most
one row per calendar day, so the per-entity windows here stay small however
large the trade history grows.  Statistics are plain aggregates over those
series, plus exact interpolated quantiles for value at risk.

Conventions kept on purpose: returns are changes in market value (a purchase
looks like a gain, a sale like a loss); the first return of a series is 0 and
enters every statistic; deviations and covariances are sample forms.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.columns import normal_quantile
from foliolake.functions.quantiles import interpolated_quantiles

BLOCK_DAYS = 64  # days of a portfolio that are summed together
CONFIDENCE_LEVELS = [0.90, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99]


def simple_return(value: str, w: Window) -> F.Column:
    """value / previous value - 1 within the window; 0 on the first row."""
    prev = F.lag(value).over(w)
    return F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col(value), prev) - 1)


def log_return(value: str, w: Window) -> F.Column:
    """ln(value / previous value) within the window; 0 on the first row."""
    prev = F.lag(value).over(w)
    return F.when(prev.isNull(), F.lit(0.0)).otherwise(F.ln(F.try_divide(F.col(value), prev)))


def portfolio_values(spans: DataFrame, curves: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily market value and total cost per portfolio, over its open positions.

    A span takes the prices of its days along to its portfolio and becomes a row per day only
    there, where the days are summed.  Spans are cut every ``BLOCK_DAYS`` days, so a large
    portfolio is summed in several tasks.  Arguments are those of ``value_positions``.
    """
    first, last = F.col("first_idx").cast("int"), F.col("last_idx").cast("int")
    blocks = F.sequence(F.floor(first / BLOCK_DAYS), F.floor(last / BLOCK_DAYS))
    start = F.greatest(first, F.col("block") * BLOCK_DAYS).cast("int")
    end = F.least(last, F.col("block") * BLOCK_DAYS + (BLOCK_DAYS - 1)).cast("int")
    pieces = (spans.join(curves.select("asset_key", "prices"), "asset_key")
                   .select("portfolio_key", "quantity", "cost_basis", "first_idx", "last_idx", "prices",
                           F.explode(blocks).alias("block"))
                   .select("portfolio_key", "block", "quantity", "cost_basis", start.alias("start"),
                           F.slice("prices", start, end - start + 1).alias("prices")))
    daily = (pieces.repartition("portfolio_key", "block")
                   .select("portfolio_key", "block", "quantity", "cost_basis", "start",
                           F.posexplode("prices").alias("_pos", "_price")))
    totals = (daily.groupBy("portfolio_key", "block", (F.col("start") + F.col("_pos")).cast("bigint").alias("day_idx"))
                   .agg(F.sum(F.col("quantity") * F.col("_price")).alias("portfolio_value"),
                        F.sum("cost_basis").alias("total_cost")))
    return (totals.join(calendar.select("day_idx", "date"), "day_idx")
                  .select("portfolio_key", "date", "portfolio_value", "total_cost"))


def align_benchmark(values: DataFrame, benchmark: DataFrame, entity: str = "portfolio_key") -> DataFrame:
    """Pair each daily value with the benchmark price of the same day; shared days only."""
    return values.join(benchmark.select("date", "benchmark_price"), "date")


def risk_series(aligned: DataFrame, entity: str = "portfolio_key",
                value: str = "portfolio_value") -> DataFrame:
    """Aligned days with both simple returns, running peak, drawdown and
    cumulative changes, in one window pass per entity."""
    w = Window.partitionBy(entity).orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(value).over(running)
    first_value = F.first(value).over(running)
    first_bench = F.first("benchmark_price").over(running)
    return aligned.select(
        "*",
        simple_return(value, w).alias("portfolio_return"),
        simple_return("benchmark_price", w).alias("benchmark_return"),
        F.try_divide(F.col(value) - peak, peak).alias("drawdown"),
        ((F.try_divide(F.col(value), first_value) - 1) * 100).alias("portfolio_cumulative_pct"),
        ((F.try_divide(F.col("benchmark_price"), first_bench) - 1) * 100)
         .alias("benchmark_cumulative_pct"))


def risk_statistics(series: DataFrame, entity: str = "portfolio_key", confidence: float = 0.95,
                    risk_free: float = 0.04, periods: int = 252) -> DataFrame:
    """Per entity: volatility, Sharpe, Sortino, parametric VaR, drawdown and beta.

    ``series`` is the output of :func:`risk_series`.  Sortino divides the mean
    excess return by the sample deviation of the downside excess returns
    (returns strictly below the daily risk-free rate) about their own mean.
    """
    rf = risk_free / periods
    ann = math.sqrt(periods)
    r, b = F.col("portfolio_return"), F.col("benchmark_return")
    excess = r - F.lit(rf)
    downside = F.when(r < F.lit(rf), excess)
    agg = series.groupBy(entity).agg(
        F.count(F.lit(1)).alias("aligned_days"),
        F.avg(r).alias("_mean"),
        F.stddev_samp(r).alias("_sd"),
        F.avg(excess).alias("_mean_excess"),
        F.stddev_samp(downside).alias("_down_sd"),
        F.count(downside).alias("_down_n"),
        F.min("drawdown").alias("max_drawdown"),
        F.covar_samp(r, b).alias("_cov"),
        F.var_samp(b).alias("_var_b"))
    z = normal_quantile(1 - confidence)
    sd, down_sd = F.col("_sd"), F.col("_down_sd")
    return agg.select(
        entity, "aligned_days",
        (sd * F.lit(ann)).alias("volatility_annual"),
        F.when(sd > 0, F.col("_mean_excess") / sd * F.lit(ann)).otherwise(F.lit(0.0))
         .alias("sharpe_ratio"),
        F.when((F.col("_down_n") >= 2) & (down_sd > 0),
               F.col("_mean_excess") / down_sd * F.lit(ann)).otherwise(F.lit(0.0))
         .alias("sortino_ratio"),
        (F.col("_mean") + F.lit(z) * sd).alias("parametric_var_daily"),
        "max_drawdown",
        F.when(F.col("_var_b") > 0, F.col("_cov") / F.col("_var_b")).otherwise(F.lit(1.0))
         .alias("beta"))


def historical_var(series: DataFrame, entity: str = "portfolio_key",
                   confidences: dict[str, float] | None = None) -> DataFrame:
    """Interpolated low quantiles of each entity's returns (signed: losses negative).

    ``confidences`` maps output column to confidence; default one column
    ``historical_var_daily`` at 0.95.
    """
    confidences = confidences or {"historical_var_daily": 0.95}
    probs = {name: 1 - c for name, c in confidences.items()}
    return interpolated_quantiles(series, [entity], "portfolio_return", probs)


def approx_historical_var(series: DataFrame, entity: str = "portfolio_key",
                          confidence: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Approximate historical VaR with a fixed-size summary per entity."""
    return series.groupBy(entity).agg(
        F.percentile_approx("portfolio_return", 1 - confidence, accuracy).alias("approx_var_daily"))


def roi(series: DataFrame, entity: str = "portfolio_key") -> DataFrame:
    """Value, cost and return on investment on each entity's last aligned day."""
    last = F.max_by(F.struct("portfolio_value", "total_cost"), "date")
    agg = series.groupBy(entity).agg(last.alias("_l"))
    value, cost = F.col("_l.portfolio_value"), F.col("_l.total_cost")
    return agg.select(entity, value.alias("current_value"), cost.alias("total_cost"),
                      F.when(cost > 0, (value - cost) / cost).otherwise(F.lit(0.0)).alias("roi"))


def var_by_confidence(series: DataFrame, entity: str = "portfolio_key",
                      levels: list[float] | None = None) -> DataFrame:
    """Historical and parametric daily VaR at each confidence level, long format."""
    levels = levels or CONFIDENCE_LEVELS
    names = {f"h{i}": c for i, c in enumerate(levels)}
    hist = historical_var(series, entity, names)
    moments = series.groupBy(entity).agg(F.avg("portfolio_return").alias("_mean"),
                                         F.stddev_samp("portfolio_return").alias("_sd"))
    rows = F.array(*[
        F.struct(F.lit(float(c)).alias("confidence"),
                 F.col(f"h{i}").alias("historical_var_daily"),
                 (F.col("_mean") + F.lit(normal_quantile(1 - c)) * F.col("_sd"))
                  .alias("parametric_var_daily"))
        for i, c in enumerate(levels)])
    return (hist.join(moments, entity)
                .select(entity, F.inline(rows)))


def return_histogram(series: DataFrame, entity: str = "portfolio_key", bins: int = 50) -> DataFrame:
    """Counts of returns in ``bins`` equal-width bins from the minimum to the maximum.

    The maximum falls in the last bin; a constant series puts everything in bin 1
    with width 0.
    """
    w = Window.partitionBy(entity)
    lo, hi = F.min("portfolio_return").over(w), F.max("portfolio_return").over(w)
    ranged = series.select(entity, "portfolio_return", lo.alias("_lo"), hi.alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    raw_bin = F.floor((F.col("portfolio_return") - F.col("_lo")) / width) + 1
    bin_ = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    binned = ranged.select(entity, bin_.cast("int").alias("bin"),
                           F.col("_lo"), F.col("_hi"), width.alias("_width"))
    counted = binned.groupBy(entity, "bin").agg(F.count(F.lit(1)).alias("count"),
                                                F.first("_lo").alias("_lo"),
                                                F.first("_width").alias("_width"))
    return counted.select(entity, "bin",
                          (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("bin_low"),
                          (F.col("_lo") + F.col("bin") * F.col("_width")).alias("bin_high"),
                          "count")


def monthly_values(values: DataFrame, entity: str = "portfolio_key",
                   value: str = "portfolio_value") -> DataFrame:
    """Month-end value per entity and month with rows, and its change from the
    previous month that has rows (NULL for the first)."""
    monthly = (values.groupBy(entity, F.year("date").alias("year"), F.month("date").alias("month"))
                     .agg(F.max("date").alias("month_end_date"),
                          F.max_by(value, "date").alias("month_end_value"),
                          F.count(F.lit(1)).alias("days")))
    w = Window.partitionBy(entity).orderBy("year", "month")
    prev = F.lag("month_end_value").over(w)
    return monthly.withColumn("monthly_return", F.try_divide(F.col("month_end_value"), prev) - 1)
