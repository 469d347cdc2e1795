"""Stored tables whose partitions are replaced together, or not at all.

A change is written to new folders first. Then a small index is stored that names, for every
partition, the folder with its present rows. Readers follow the newest complete index. So a
job that stops midway leaves the tables as they were, and one that is reading while
another writes sees a consistent state. Only the partitions that a change touches are written.

Folders that no index names any longer stay in place, for readers that still use them; they
can be cleared when no job runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .sinks import COMPRESSION, complete_versions, folder_names


class StoredTables:
    """Tables below ``location``, all partitioned by the same columns; without any, tables are replaced as a whole.

    Partition columns take part in storage only: a table is read back without them.
    """

    def __init__(self, spark: SparkSession, location: str, partition_by: Sequence[str]):
        self.spark = spark
        self.location = location.rstrip("/")
        self.partition_by = list(partition_by)

    def _index(self) -> dict:
        """Mark of the newest commit, and per table its schema and the folder of each partition."""
        complete = complete_versions(self.spark, f"{self.location}/index")
        if not complete:
            return {"mark": None, "tables": {}}
        return json.loads(self.spark.read.text(f"{self.location}/index/version={complete[-1]}", wholetext=True).first()[0])

    @property
    def mark(self) -> str | int | None:
        """What the newest commit was marked with; None before the first."""
        return self._index()["mark"]

    def touched(self, rows: DataFrame) -> set[str]:
        """Partitions that ``rows`` belong to, as many as the calendar and the buckets allow."""
        return {"/".join(f"{c}={row[c]}" for c in self.partition_by) for row in rows.select(self.partition_by).distinct().collect()}

    def write(self, name: str, df: DataFrame) -> dict:
        """Store ``df`` as a new version of table ``name``, which readers don't see before it is published."""
        run = f"run={uuid.uuid4().hex}"
        folder = f"{self.location}/{name}/{run}"
        if self.partition_by:
            df.repartition(*self.partition_by).write.partitionBy(*self.partition_by).parquet(folder, compression=COMPRESSION)
            partitions = folder_names(self.spark, folder, len(self.partition_by))
        else:
            df.write.parquet(folder, compression=COMPRESSION)
            partitions = [""]
        return {"schema": df.drop(*self.partition_by).schema.jsonValue(), "partitions": dict.fromkeys(partitions, run)}

    def publish(self, mark: str | int, versions: dict[str, dict]) -> None:
        """Let readers see written versions, each in place of the partitions it has, and remember ``mark``."""
        index = self._index()
        for name, version in versions.items():
            earlier = index["tables"].get(name, {"partitions": {}})
            index["tables"][name] = {"schema": version["schema"], "partitions": earlier["partitions"] | version["partitions"]}
        index["mark"] = mark
        # A change that stopped may have left a folder of the next number without its end.
        started = [int(name.removeprefix("version=")) for name in folder_names(self.spark, f"{self.location}/index", 1)]
        text = self.spark.createDataFrame([(json.dumps(index),)], "value string")
        text.coalesce(1).write.text(f"{self.location}/index/version={max(started, default=-1) + 1}")

    def commit(self, mark: str | int, tables: dict[str, DataFrame]) -> None:
        """Replace the partitions for which ``tables`` hold rows, and remember ``mark``."""
        self.publish(mark, {name: self.write(name, df) for name, df in tables.items()})

    def read(self, name: str, version: dict, only: Iterable[str] | None = None) -> DataFrame:
        """The rows of a written version, or of some of its partitions."""
        schema, partitions = StructType.fromJson(version["schema"]), version["partitions"]
        wanted = partitions if only is None else [p for p in only if p in partitions]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        base = f"{self.location}/{name}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{partitions[p]}/{p}".rstrip("/") for p in wanted])
        return rows.select(schema.names)

    def table(self, name: str, only: Iterable[str] | None = None) -> DataFrame | None:
        """The present rows of a table, or of some of its partitions; None if it was never stored."""
        stored = self._index()["tables"].get(name)
        if stored is None:
            return None
        return self.read(name, stored, only)
