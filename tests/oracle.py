"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "films", "film_credits", "similar_results", "link_edges", "ngram_shards", "area_counts",
    "county_poverty", "county_detail", "country_growth", "eeg_readings", "mixed_samples",
    "product_listings",
)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def assert_same_bag(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = sorted(rows_of(spark_df.toPandas(), columns), key=_key)
    want = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
