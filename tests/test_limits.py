"""VaR limits by calendar day and by what was known at the time, against SQL over the raw tables and invariants."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from marketlens.operators import var as vr
from marketlens.plans import limits


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_limits_match_sql(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    got = limits.asset_var_limits(spark, data, out_dir=str(tmp_path))
    assert_frames_match(got, limits.ASSET_VAR_LIMITS_SQL, data, ["asset_id", "limit_date", "confidence"])
    tests = spark.read.parquet(f"{tmp_path}/coverage").toPandas()
    rows = got.where("log_return IS NOT NULL").toPandas()
    for r in tests.itertuples():
        part = rows[(rows.asset_id == r.asset_id) & (rows.confidence == r.confidence)]
        assert (r.days, r.hits) == (len(part), (part.log_return <= -part[r.method]).sum())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restated_breaches_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_frames_match(limits.restated_var_breaches(spark, data), limits.RESTATED_VAR_BREACHES_SQL, data, ["asset_id", "forecast_date"])


def test_spans_do_not_show_in_the_limits(spark):
    """Short spans, gaps of over a year and month ends give what one span gives."""
    rng = np.random.default_rng(5)
    start = datetime.date(2018, 8, 31)
    rows = [(k, start + datetime.timedelta(int(d)), float(rng.normal())) for k in (1, 2) for d in range(0, 2000, 3)
            if not (k == 2 and 200 < d < 900)]
    df = spark.createDataFrame([*rows, (1, start + datetime.timedelta(1), None), (3, start, float("nan"))], "k long, d date, x double")
    ends = datetime.date(2019, 1, 1), datetime.date(2024, 12, 31)

    def found(years):
        return vr.calendar_var(df, "k", "d", "x", ["historical", "gaussian"], [0.9], *ends, years=years).toPandas().sort_values(["k", "day"])

    one, many = found(100), found(1)
    assert len(one) == len(many) and np.allclose(one[["n", "historical", "gaussian"]], many[["n", "historical", "gaussian"]])
    day = one[(one.k == 1) & (one.day == datetime.date(2019, 8, 31))].iloc[0]
    held = [x for k, d, x in rows if k == 1 and datetime.date(2019, 2, 28) <= d < datetime.date(2019, 8, 31)]
    assert day.n == len(held) and day.gaussian == pytest.approx(-(np.mean(held) - 1.2815515655446004 * np.std(held, ddof=1)))
    assert set(one.k) == {1, 2}


def test_later_revisions_leave_what_was_known(spark):
    start = datetime.date(2020, 1, 1)
    rng = np.random.default_rng(8)
    rows = []
    for i, x in enumerate(np.exp(np.cumsum(rng.normal(0, 0.01, 40)))):
        d = start + datetime.timedelta(i)
        rows.append((7, d, float(x), datetime.datetime(d.year, d.month, d.day, 22, tzinfo=datetime.timezone.utc)))
    late = (7, start + datetime.timedelta(20), 3.0, datetime.datetime(2020, 2, 5, 1, tzinfo=datetime.timezone.utc))
    schema = "asset_id long, trade_date date, adj_close double, loaded_at timestamp"
    plain, revised = (vr.restated_var(spark.createDataFrame(r, schema), 10, 0.1).toPandas().set_index("forecast_date") for r in (rows, [*rows, late]))
    until = [d for d in plain.index if d <= datetime.date(2020, 2, 4)]
    known = ["known_return", "known_var"]
    assert len(plain) == 29 and np.allclose(plain.loc[until, known], revised.loc[until, known])
    assert np.allclose(plain[known], plain[["final_return", "final_var"]])
    assert revised.loc[start + datetime.timedelta(20), "final_return"] > 0.5 > revised.loc[start + datetime.timedelta(20), "known_return"]
    empty = spark.createDataFrame([], schema)
    assert vr.restated_var(empty).where(F.lit(True)).count() == 0
