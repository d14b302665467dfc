"""A six-day series worked by hand, and the edge cases of the risk figures."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from foliolake.operators import risk

VALUES = [100, 110, 99, 104, 91, 117]
BENCH = [200, 204, 200, 202, 196, 206]


def _series(spark, values, bench, entity="P"):
    rows = [(entity, dt.date(2024, 1, i + 1), float(v), 100.0, float(b))
            for i, (v, b) in enumerate(zip(values, bench))]
    df = spark.createDataFrame(rows, "portfolio_key string, date date, portfolio_value double, "
                                     "total_cost double, benchmark_price double")
    return risk.risk_series(df)


def _summary(spark, values, bench):
    s = _series(spark, values, bench)
    stats = risk.risk_statistics(s).collect()[0].asDict()
    stats.update(risk.historical_var(s).collect()[0].asDict())
    stats.update(risk.roi(s).collect()[0].asDict())
    return stats


def test_small_case(spark):
    got = _summary(spark, VALUES, BENCH)
    expected = {
        "current_value": 117, "roi": 0.17, "max_drawdown": -0.172727273,
        "volatility_annual": 2.379829767, "sharpe_ratio": 3.710858754,
        "sortino_ratio": 8.410678211, "historical_var_daily": -0.11875,
        "parametric_var_daily": -0.211385311, "beta": 5.149568329,
    }
    for key, want in expected.items():
        assert got[key] == pytest.approx(want, rel=1e-8, abs=1e-9), key


def test_one_day(spark):
    got = _summary(spark, [100], [200])
    assert got["sharpe_ratio"] == 0 and got["sortino_ratio"] == 0
    assert got["historical_var_daily"] == 0 and got["max_drawdown"] == 0
    assert got["beta"] == 1
    assert got["volatility_annual"] is None and got["parametric_var_daily"] is None


def test_constant_value_and_benchmark(spark):
    got = _summary(spark, [100, 100, 100], [200, 200, 200])
    assert got["volatility_annual"] == 0 and got["sharpe_ratio"] == 0
    assert got["sortino_ratio"] == 0 and got["beta"] == 1


def test_series_against_itself_has_beta_one(spark):
    got = _summary(spark, VALUES, VALUES)
    assert got["beta"] == pytest.approx(1.0)


def test_drawdown_bounds_and_histogram(spark):
    s = _series(spark, VALUES, BENCH)
    for r in s.collect():
        assert -1 <= r.drawdown <= 0
    hist = risk.return_histogram(s, bins=50).collect()
    assert sum(r["count"] for r in hist) == len(VALUES)
    assert max(r.bin for r in hist) == 50 and min(r.bin for r in hist) == 1


def test_var_by_confidence_never_increases(spark):
    s = _series(spark, VALUES, BENCH)
    rows = sorted(risk.var_by_confidence(s).collect(), key=lambda r: r.confidence)
    assert len(rows) == 10
    for a, b in zip(rows, rows[1:]):
        assert b.historical_var_daily <= a.historical_var_daily + 1e-15
        assert b.parametric_var_daily <= a.parametric_var_daily + 1e-15
    assert math.isclose(rows[5].confidence, 0.95)
