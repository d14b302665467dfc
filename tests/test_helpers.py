"""Distributed helpers checked against brute force on small inputs built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foliolake.functions.columns import iso_date
from foliolake.functions.quantiles import interpolated_quantiles
from foliolake.functions.sequence import with_position


@pytest.mark.parametrize("partitions", [1, 7])
def test_positions_match_a_global_row_number(spark, partitions):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([1, 2, 3, None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "s string, n int")
    got = with_position(df, [F.col("s"), F.col("n").isNull(), F.col("n")], "pos")
    out = sorted((r.pos, r.s, r.n) for r in got.collect())
    assert [p for p, _, _ in out] == list(range(1, 301))
    keys = [((s is not None, s or ""), (n is None, n or 0)) for _, s, n in out]
    assert keys == sorted(keys)


def test_quantiles_match_numpy(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(-20, 20))) for g in "xyz" for _ in range(rng.randint(1, 60))]
    rows += [("x", None), ("w", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p05, r.p50) for r in
           interpolated_quantiles(df, ["g"], "v", {"p05": 0.05, "p50": 0.5}).collect()}
    for g in "xyzw":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g][0] == pytest.approx(np.percentile(vals, 5))
        assert got[g][1] == pytest.approx(np.percentile(vals, 50))


def test_iso_date_is_strict(spark):
    texts = ["2024-02-29", "2024-02-30", "2024/03/05", "05-03-2024", "20240305",
             "2024-03-05 10:00", "", None, "2024-3-5", " 2024-03-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", iso_date("t").alias("d")).collect()}
    assert got["2024-02-29"] is not None
    assert all(v is None for k, v in got.items() if k != "2024-02-29")


def test_nan_is_missing(spark):
    from foliolake.operators import cleaning
    from tests.frames import feeds, price
    f = feeds(spark, [price(2, float("nan")), price(3, 10.0), price(4, 11.0)])
    assert cleaning.clean_prices(f.price_feed, f.asset_params).count() == 2
    reasons = {r.reason for r in cleaning.rejected_prices(f.price_feed, f.asset_params).collect()}
    assert reasons == {"missing_close"}
