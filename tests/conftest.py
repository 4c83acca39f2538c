"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from reelnet.session import RECOMMENDED_CONF

TABLES = ["films", "genre_listings", "wiki_pages", "plot_files", "persons", "cast_credits",
          "graph_nodes", "graph_edges", "node_updates", "lexicon"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("reelnet-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelnet-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def rows_of(df):
    return canon([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return canon([tuple(r[names.index(c)] for c in columns) for r in res.fetchall()])
