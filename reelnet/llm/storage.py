"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelnet.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: lineage ends, and columns are compressed."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_batches_small(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers of this session get at most ``rows`` rows at a time.

    Spark's default of 10,000 suits short rows; that many long texts take hundreds of megabytes in each
    worker.  A smaller setting of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    if now <= 0 or now > rows:
        spark.conf.set(name, str(rows))
