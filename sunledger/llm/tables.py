"""Reading input tables and storing intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    The lineage ends at the files, so a lost executor costs a re-read, not a
    recomputation, and later readers fetch only the columns they use.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
