import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["equity_closes", "weekly_returns", "stock_names", "ff_factors", "bond_book", "yield_shocks",
          "heart_patients", "movies", "card_payments", "pca_card_txns"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="mltest-ckpt-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _naive_utc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-6, abs_=1e-9):
    a, b = _naive_utc(a), _naive_utc(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, key):
    out = []
    for k in key:
        v = _naive_utc(row[k])
        if hasattr(v, "item"):
            v = v.item()
        out.append(float(f"{v:.10g}") if isinstance(v, float) else v)
    return tuple(out)


def _sort_key(t):
    return tuple((0, "") if v is None else (1, v) for v in t)


def assert_frames_match(spark_df, sql: str, sf_dir: str, key: list[str], rel=1e-6, abs_=1e-9):
    """Compare a Spark result with DuckDB SQL over the same tables, rows paired in key order."""
    cols = spark_df.columns
    got_rows = spark_df.collect()
    con = duck(sf_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert set(names) == set(cols), (names, cols)
    want_rows = [dict(zip(names, r)) for r in res.fetchall()]
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    got_rows = sorted(got_rows, key=lambda r: _sort_key(_key(r, key)))
    want_rows = sorted(want_rows, key=lambda r: _sort_key(_key(r, key)))
    bad = []
    for g, w in zip(got_rows, want_rows):
        for c in cols:
            gv, wv = g[c], w[c]
            if hasattr(wv, "item"):
                wv = wv.item()
            if isinstance(gv, list) and wv is not None:
                wv = list(wv)
            if not _close(gv, wv, rel, abs_):
                bad.append((_key(g, key), c, gv, wv))
    assert not bad, bad[:10]
