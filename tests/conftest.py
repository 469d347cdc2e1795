"""Shared fixtures: one local Spark session and helpers to compare jobs with reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sunledger-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sunledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("power_readings", "meters", "meter_contracts", "electricity_rates", "emission_factors"):
        if os.path.exists(f"{tables_dir}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _sort_key(row, cols):
    key = []
    for c in cols:
        v = _norm(row[c])
        if v is None:
            key.append((1, ""))
        elif isinstance(v, float):
            key.append((0, f"{v:.6e}"))
        elif isinstance(v, (int, bool)):
            key.append((0, f"{int(v):+025d}"))
        else:
            key.append((0, str(v)))
    return key


def assert_same_rows(df, tables_dir: str, sql: str, rel_tol: float = 1e-9):
    """The job's rows equal the SQL's rows as multisets (doubles to a relative tolerance)."""
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [r.asDict() for r in df.collect()]
    assert len(actual) == len(expected)
    a = sorted(actual, key=lambda r: _sort_key(r, cols))
    e = sorted(expected, key=lambda r: _sort_key(r, cols))
    mismatches = []
    for ra, re_ in zip(a, e):
        for c in cols:
            x, y = ra[c], re_[c]
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9)
            else:
                ok = _norm(x) == _norm(y)
            if not ok:
                mismatches.append((c, x, y, ra))
    assert not mismatches, mismatches[:5]


# Small hand-made tables -------------------------------------------------------------

import datetime as _dt

import pyarrow as pa
import pyarrow.parquet as pq

READINGS_SCHEMA = pa.schema(
    [
        ("meter_id", pa.int64()),
        ("area_code", pa.string()),
        ("date", pa.string()),
        ("time", pa.string()),
        ("demand", pa.int64()),
        ("solar", pa.int64()),
        ("solar_ratio", pa.int64()),
        ("ingested_at", pa.timestamp("us", tz="UTC")),
    ]
)
METERS_SCHEMA = pa.schema(
    [
        ("meter_id", pa.int64()),
        ("area_code", pa.string()),
        ("meter_label", pa.string()),
        ("tariff_category", pa.string()),
        ("solar_capacity", pa.int64()),
        ("commissioned_on", pa.date32()),
        ("decommissioned_on", pa.date32()),
    ]
)
RATES_SCHEMA = pa.schema(
    [
        ("fiscal_year", pa.int32()),
        ("rate_category", pa.string()),
        ("electricity_rate_yen_per_kwh", pa.float64()),
        ("valid_from", pa.date32()),
        ("valid_to", pa.date32()),
    ]
)
FACTORS_SCHEMA = pa.schema(
    [
        ("fiscal_year", pa.int32()),
        ("provider", pa.string()),
        ("co2_factor_t_per_kwh", pa.float64()),
        ("valid_from", pa.date32()),
        ("valid_to", pa.date32()),
    ]
)


def yearly(year_values, label):
    """Lookup rows valid 1 January to 31 December of each year."""
    return [(y, label, v, _dt.date(y, 1, 1), _dt.date(y, 12, 31)) for y, v in year_values]


def write_tables(folder, readings, meters=(), rates=(), factors=()):
    """Write the four input tables as ``<name>.parquet`` files into ``folder``; returns ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema, rows in (
        ("power_readings", READINGS_SCHEMA, readings),
        ("meters", METERS_SCHEMA, meters),
        ("electricity_rates", RATES_SCHEMA, rates),
        ("emission_factors", FACTORS_SCHEMA, factors),
    ):
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def tables_dir(tmp_path):
    return str(tmp_path / "tables")
