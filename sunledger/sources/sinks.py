"""Publishing results: named views, stored tables and year-partitioned tables.

A stored table is written as Parquet, replacing what the same location held, and is
read back so later products scan the stored copy instead of recomputing its lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


#: Stored tables take a fifth less space this way than with Parquet's default, in the same time.
COMPRESSION = "zstd"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable as ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, location: str, name: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``location`` (replacing its contents) and return the stored copy.

    ``location`` is a folder, or a catalog table name (no ``/``) written with
    ``saveAsTable``.
    """
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" not in location:
        writer.format("parquet").saveAsTable(location)
        stored = df.sparkSession.table(location)
    else:
        writer.parquet(location)
        # The schema is given: a partitioned table without rows has no file to infer it from.
        stored = df.sparkSession.read.schema(df.schema).parquet(location)
    if partition_by:
        # Partition columns come back last; restore the written column order.
        stored = stored.select(*df.columns)
    if name:
        stored.createOrReplaceTempView(name)
    return stored


def _path(spark: SparkSession, location: str):
    """The file system of ``location``, as Hadoop sees it, and the path on it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a folder on the file system it names, local or remote."""
    files, path = _path(spark, location)
    return files.exists(path) and files.getFileStatus(path).isDirectory()


def complete_versions(spark: SparkSession, location: str) -> list[int]:
    """Numbers n of the folders ``version=<n>`` whose write has finished, in order."""
    files, path = _path(spark, f"{location}/version=*/_SUCCESS")
    return sorted(int(f.getPath().getParent().getName().removeprefix("version=")) for f in files.globStatus(path) or [])


def folder_names(spark: SparkSession, location: str, depth: int) -> list[str]:
    """Names of the ``column=value`` folders ``depth`` levels below ``location``, relative to it."""
    files, path = _path(spark, "/".join([location] + ["*=*"] * depth))
    found = [str(f.getPath().toString()).split("/")[-depth:] for f in files.globStatus(path) or [] if f.isDirectory()]
    return sorted("/".join(parts) for parts in found)


def overwrite_partitions(df: DataFrame, location: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``location`` that ``df`` holds rows for.

    Rows of a partition are brought together first, so it gets one file, not one a task.
    """
    (
        df.repartition(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(location)
    )
