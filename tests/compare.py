"""Order-insensitive comparison of Spark results with DuckDB results.

Values are normalised by the Spark schema: structs become tuples in field
order, maps become sorted (key, value) tuples, doubles are rounded to 9
significant digits, and rows compare as a sorted multiset.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RAW_TABLES = ["actor_films", "games", "game_details", "teams", "devices", "web_events"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_with_views(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    return con


def _norm(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        if isinstance(value, dict):
            return tuple(_norm(value.get(f.name), f.dataType) for f in dtype.fields)
        return tuple(_norm(v, f.dataType) for v, f in zip(value, dtype.fields))
    if isinstance(dtype, T.MapType):
        items = value.items() if isinstance(value, dict) else value
        return tuple(sorted((_norm(k, dtype.keyType), _norm(v, dtype.valueType))
                            for k, v in items))
    if isinstance(dtype, T.ArrayType):
        return tuple(_norm(v, dtype.elementType) for v in value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)) or isinstance(value, (float, decimal.Decimal)):
        v = float(value)
        return float(f"{v:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalise_spark(df: DataFrame) -> list[tuple]:
    schema = df.schema
    rows = [tuple(_norm(r[i], f.dataType) for i, f in enumerate(schema.fields))
            for r in df.collect()]
    return sorted(rows, key=_key)


def normalise_duckdb(con, sql: str, schema: T.StructType) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    by_name = {n: i for i, n in enumerate(names)}
    out = []
    for r in rows:
        out.append(tuple(_norm(r[by_name[f.name]] if f.name in by_name else r[i], f.dataType)
                         for i, f in enumerate(schema.fields)))
    return sorted(out, key=_key)


def duckdb_type(dtype: T.DataType) -> str:
    """The DuckDB spelling of a Spark type, as DESCRIBE prints it."""
    simple = {T.StringType: "VARCHAR", T.IntegerType: "INTEGER", T.LongType: "BIGINT",
              T.DoubleType: "DOUBLE", T.DateType: "DATE", T.BooleanType: "BOOLEAN",
              T.TimestampNTZType: "TIMESTAMP"}
    for spark_type, name in simple.items():
        if isinstance(dtype, spark_type):
            return name
    if isinstance(dtype, T.ArrayType):
        return duckdb_type(dtype.elementType) + "[]"
    if isinstance(dtype, T.MapType):
        return f"MAP({duckdb_type(dtype.keyType)}, {duckdb_type(dtype.valueType)})"
    if isinstance(dtype, T.StructType):
        return "STRUCT(" + ", ".join(f"{f.name} {duckdb_type(f.dataType)}"
                                     for f in dtype.fields) + ")"
    raise TypeError(dtype)


def assert_same_columns(df: DataFrame, con, sql: str) -> None:
    described = [(r[0], r[1].replace('"', "")) for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert described == [(f.name, duckdb_type(f.dataType)) for f in df.schema.fields]


def assert_same(df: DataFrame, con, sql: str, name: str = "") -> None:
    assert_same_columns(df, con, sql)
    got = normalise_spark(df)
    want = normalise_duckdb(con, sql, df.schema)
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(
            f"{name}: {len(got)} rows from Spark, {len(want)} from SQL\n"
            f"  in SQL only: {missing}\n  in Spark only: {extra}")
