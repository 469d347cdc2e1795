"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.tables import stored


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free checksum of a table of edges."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph reaches.

    ``edges`` has two columns of one orderable type; null ends, loops and repeated edges
    are ignored. Returns ``node`` and ``component``, one row per node that has an edge to
    another one.

    Stars are built in alternation: every node hands its larger neighbours, then its
    smaller ones, to the smallest of them. Edges never grow in number, long chains shorten
    by a constant factor a pass, and the pass that changes nothing leaves one star per
    component. Each pass is stored, so no pass repeats earlier ones.
    """
    left, right = edges.columns
    a, b = F.col("a"), F.col("b")
    edges = stored(
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (a != b))
        .distinct(),
        "component-edges",
    )
    before = None
    while (now := _fingerprint(edges)) != before and now[0]:
        before = now
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        hubs = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(hubs, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where(a != b).distinct(), "component-edges")
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).unionByName(roots)
