"""Helpers that compare a Spark result with reference SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["mail_topic", "labelled_mail", "mailbox_listing", "mailbox_messages", "seen_ids", "http_observations",
          "tls_observations", "mail_index", "subject_requests", "field_tags"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of(pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns), columns)


def duck_rows(base_dir: str, sql: str, columns=None):
    pdf = duck(base_dir).sql(sql).to_arrow_table().to_pandas()
    return rows_of(pdf, columns or list(pdf.columns))


def assert_same(df, base_dir: str, sql: str):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(base_dir, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
