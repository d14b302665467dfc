"""Named queries pass their parameters on."""

from __future__ import annotations

import math
import os

import pytest

from foliolake.plans import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_outlier_factor(spark, folder):
    assert queries.check_price_outliers(spark, folder, factor=1.0).count() > queries.check_price_outliers(spark, folder).count()


def test_periods_scale_volatility(spark, folder):
    year = {r[0]: r[1] for r in queries.volatility(spark, folder).collect()}
    day = {r[0]: r[1] for r in queries.volatility(spark, folder, periods=1).collect()}
    assert year and all(year[name] == pytest.approx(day[name] * math.sqrt(252)) for name in year)


def test_unknown_benchmark_gives_no_series(spark, folder):
    assert queries.align_benchmark(spark, folder, benchmark="none such").count() == 0


def test_provider_names(spark, folder):
    assert {r.provider for r in queries.orders_to_trades(spark, folder, provider="Desk").select("provider").distinct().collect()} == {"Desk"}
