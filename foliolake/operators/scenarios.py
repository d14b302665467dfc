"""What holdings gained or lost, or would have, on every past market day, and what may follow.

Scenario days are the benchmark's trading days.  An asset moves on a scenario day if it had
a close since the one before, so moves are kept only where there are any; a position has no
rows for days on which its asset stood still.  Positions meet moves by asset and portfolio
totals are summed in pieces before they meet, so no portfolio is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.columns import normal_quantile
from foliolake.functions.quantiles import interpolated_quantiles


def scenario_days(dates: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``date_key, scenario``: the scenario day that each date's closes count for.

    That is the first benchmark day from the date on, numbered from 0; number 0 only gives
    closes to compare with.  ``scenario_date`` is its date.  Dates after the last benchmark
    day are left out.  One window orders the calendar, which has a row a day at any scale.
    """
    marked = dates.select("date_key", "date").join(
        benchmark.select("date", F.lit(1).alias("_trades")), "date", "left")
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    since = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return marked.select(
        "date_key", F.coalesce(F.sum("_trades").over(until), F.lit(0)).cast("int").alias("scenario"),
        F.min(F.when(F.col("_trades") == 1, F.col("date"))).over(since).alias("scenario_date"),
    ).where("scenario_date IS NOT NULL")


def asset_moves(prices: DataFrame, days: DataFrame) -> DataFrame:
    """``asset_key, scenario, move``: relative change of each asset's latest close since the
    previous scenario day, for days with a new close and an earlier one."""
    closes = (prices.join(days, "date_key").groupBy("asset_key", "scenario")
                    .agg(F.max_by("close_price", "date_key").alias("close")))
    before = F.lag("close").over(Window.partitionBy("asset_key").orderBy("scenario"))
    return (closes.select("asset_key", "scenario", (F.col("close") / before - 1).alias("move"))
                  .where("scenario > 0 AND move IS NOT NULL"))


def scenario_parts(holdings: DataFrame, moves: DataFrame) -> DataFrame:
    """``part``, the gain of each holding (portfolio_key, asset_key, market_value) on each day its asset moved."""
    return holdings.join(moves, "asset_key").select(
        "portfolio_key", "asset_key", "scenario", (F.col("market_value") * F.col("move")).alias("part"))


def portfolio_scenarios(holdings: DataFrame, parts: DataFrame, days: DataFrame) -> DataFrame:
    """``portfolio_key, current_value, scenario, scenario_date, total``: one row per portfolio and
    scenario day, with total 0 where nothing moved."""
    named = days.where("scenario > 0").select("scenario", "scenario_date").distinct()
    count = named.agg(F.max("scenario")).first()[0] or 0
    grid = (holdings.groupBy("portfolio_key").agg(F.sum("market_value").alias("current_value"))
                    .withColumn("scenario", F.explode(F.sequence(F.lit(1), F.lit(count))))
            if count else holdings.select("portfolio_key", F.col("market_value").alias("current_value"),
                                          F.lit(0).alias("scenario")).limit(0))
    totals = parts.groupBy("portfolio_key", "scenario").agg(F.sum("part").alias("total"))
    return (grid.join(totals, ["portfolio_key", "scenario"], "left").join(named, "scenario")
                .select("portfolio_key", "current_value", "scenario", "scenario_date",
                        F.coalesce("total", F.lit(0.0)).alias("total")))


def simulated_var(scenarios: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Per portfolio: value, number of scenarios, low quantile of the relative results (losses
    negative), and the worst result with its day, the earliest if tied."""
    results = scenarios.withColumn("result", F.col("total") / F.col("current_value"))
    low = interpolated_quantiles(results, ["portfolio_key"], "result", {"simulated_var_daily": 1 - confidence})
    worst = results.groupBy("portfolio_key").agg(
        F.first("current_value").alias("current_value"), F.count(F.lit(1)).alias("scenarios"),
        F.min(F.struct("result", "scenario_date")).alias("worst"))
    return worst.join(low, "portfolio_key").select(
        "portfolio_key", "current_value", "scenarios", "simulated_var_daily",
        F.col("worst.result").alias("worst_return"), F.col("worst.scenario_date").alias("worst_date"))


def risk_contributions(holdings: DataFrame, parts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """``portfolio_key, asset_key, market_value, weight, risk_share`` of every holding.

    The share is the covariance of the holding's and the portfolio's gains over the variance
    of the portfolio's.  Days without a part add nothing to the sum of part x (total - mean
    total), so only days with a move are multiplied.  NULL with fewer than two scenario days
    or a total that never varies.
    """
    whole = scenarios.groupBy("portfolio_key").agg(
        F.avg("total").alias("mean"), (F.var_samp("total") * (F.count(F.lit(1)) - 1)).alias("squares"),
        (F.max("total") > F.min("total")).alias("varies"))
    totals = scenarios.join(whole, "portfolio_key").select(
        "portfolio_key", "scenario", (F.col("total") - F.col("mean")).alias("deviation"))
    shared = (parts.join(totals, ["portfolio_key", "scenario"]).groupBy("portfolio_key", "asset_key")
                   .agg(F.sum(F.col("part") * F.col("deviation")).alias("shared")))
    value = holdings.groupBy("portfolio_key").agg(F.sum("market_value").alias("current_value"))
    share = F.when(F.col("varies"), F.coalesce("shared", F.lit(0.0)) / F.col("squares"))
    return (holdings.join(value, "portfolio_key").join(whole, "portfolio_key", "left")
                    .join(shared, ["portfolio_key", "asset_key"], "left")
                    .select("portfolio_key", "asset_key", "market_value",
                            (F.col("market_value") / F.col("current_value")).alias("weight"),
                            share.alias("risk_share")))


def daily_results(valued: DataFrame, moves: DataFrame, days: DataFrame) -> DataFrame:
    """``portfolio_key, scenario, result``: what the holdings of the benchmark day before gained or
    lost, relative to their value.  ``valued`` numbers benchmark days from 1 in ``day_idx``, so
    holdings of day n meet the moves of scenario n."""
    last = days.agg(F.max("scenario")).first()[0] or 0
    held = valued.where(F.col("day_idx") <= last).select(
        "portfolio_key", "asset_key", F.col("day_idx").alias("scenario"), "market_value")
    gain = F.col("market_value") * F.coalesce("move", F.lit(0.0))
    return (held.join(moves, ["asset_key", "scenario"], "left").groupBy("portfolio_key", "scenario")
                .agg(F.try_divide(F.sum(gain), F.sum("market_value")).alias("result"))
                .where("result IS NOT NULL"))


BREACH_SCHEMA = "portfolio_key long, tested_days long, historical_breaches long, parametric_breaches long"


def backtest_var(results: DataFrame, confidence: float = 0.95, window: int = 252) -> DataFrame:
    """Days on which a portfolio lost more than the ``window`` results before had foretold.

    Each tested day has two forecasts: the interpolated low quantile of those results, and the
    one of a normal distribution with their mean and deviation.  The windows run over one row a
    day for each portfolio; the quantiles of all its days are found in one pass.
    """
    def count_breaches(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("scenario")
        result, parametric = pdf["result"].to_numpy(), pdf["parametric"].to_numpy(dtype=float)[window:]
        historical = np.empty(0)
        if len(result) > window:
            earlier = np.lib.stride_tricks.sliding_window_view(result, window)[:-1]
            spot = (window - 1) * (1 - confidence)
            low, high = int(np.floor(spot)), int(np.ceil(spot))
            ordered = np.partition(earlier, (low, high), axis=1)
            below, above = ordered[:, low], ordered[:, high]
            historical = np.where(below == above, below, (high - spot) * below + (spot - low) * above)
        tested = result[window:]
        return pd.DataFrame([{"portfolio_key": int(pdf["portfolio_key"].iloc[0]), "tested_days": len(tested),
                              "historical_breaches": int((tested < historical).sum()),
                              "parametric_breaches": int((tested < parametric).sum())}])

    before = Window.partitionBy("portfolio_key").orderBy("scenario").rowsBetween(-window, -1)
    result = F.col("result")
    normal = F.avg(result).over(before) + F.lit(normal_quantile(1 - confidence)) * F.stddev_samp(result).over(before)
    counted = (results.select("portfolio_key", "scenario", "result", normal.alias("parametric"))
                      .groupBy("portfolio_key").applyInPandas(count_breaches, BREACH_SCHEMA))
    return counted.where("tested_days > 0").select(
        "portfolio_key", "tested_days", (F.col("tested_days") * F.lit(1 - confidence)).alias("expected_breaches"),
        "historical_breaches", "parametric_breaches")


OUTLOOK_SCHEMA = ("portfolio_key long, current_value double, total_cost double, target_roi double, "
                  "target_chance double, low_value double, median_value double, high_value double")


def target_outlook(scenarios: DataFrame, goals: DataFrame, days: int = 252, paths: int = 20_000) -> DataFrame:
    """Chance that a portfolio reaches its target, and the 5 %, 50 % and 95 % points of its value,
    after ``days`` days drawn at random, with replacement, from its scenarios.

    ``goals`` holds (portfolio_key, total_cost, target_roi); without a target the chance is NULL.
    The figures come from ``paths`` simulated futures: a chance is then off by 0.0025 or less in
    two of three cases.  Draws depend on the portfolio's key alone, so a repeated task gives the
    same figures.  A group holds one row per scenario day, and memory is one number per path.
    """
    def simulate(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("scenario")
        first = pdf.iloc[0]
        growths = 1 + pdf["total"].to_numpy() / first["current_value"]
        random = np.random.default_rng(int(first["portfolio_key"]))
        values = np.full(paths, first["current_value"])
        for _ in range(days):
            values *= growths[random.integers(0, len(growths), paths)]
        target = first["total_cost"] * (1 + first["target_roi"]) if pd.notna(first["target_roi"]) else None
        low, median, high = np.quantile(values, [0.05, 0.5, 0.95])
        return pd.DataFrame([{
            "portfolio_key": int(first["portfolio_key"]), "current_value": first["current_value"],
            "total_cost": first["total_cost"], "target_roi": first["target_roi"],
            "target_chance": None if target is None else float((values >= target).mean()),
            "low_value": low, "median_value": median, "high_value": high}])

    rows = scenarios.select("portfolio_key", "current_value", "scenario", "total").join(goals, "portfolio_key")
    return rows.groupBy("portfolio_key").applyInPandas(simulate, OUTLOOK_SCHEMA)
