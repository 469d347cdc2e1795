"""Dealing rows out to tasks, so that what a task holds stays small however large a table gets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task gets at most, on average.
TASK_ROWS = 2_000_000
#: Rows of one group, such as a meter's day, that may go to one task as they are: one a second for a day.
CROWDED = 86_400


def group_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows each group of equal ``columns`` has, and whether these are too many for one task."""
    sizes = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return sizes.withColumn("crowded", F.col("rows") > CROWDED)


def total_size(sizes: DataFrame) -> tuple[int, int]:
    """Number of rows in all groups, and of crowded groups."""
    return tuple(sizes.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count_if("crowded")).first())


def deal_out(df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """``df`` with equal values of ``columns`` in one partition.

    Where its number of ``rows`` needs more partitions than the session's default, there are more.
    """
    needed = -(-rows // TASK_ROWS)
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *columns) if needed > default else df.repartition(*columns)
