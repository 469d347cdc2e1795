"""Summaries of a supply area's day that can be merged, and answers from them.

A summary holds the exact number of rows, a sketch of the meters (HyperLogLog) and one of the
demand values (KLL). Its size is bounded, however many readings the day has. The sketches are larger
than Spark's defaults: distinct meters are off by about 1%, and the ranks of quantiles by about
0.2% of the rows, also after merging. Up to some hundred rows, quantiles are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of the registers of a meter sketch.
METER_REGISTERS = 14
#: Accuracy of a demand sketch.
DEMAND_ACCURACY = 1000
QUANTILES = {"demand_p05": 0.05, "demand_p50": 0.5, "demand_p95": 0.95}


def summarise_area_days(staged: DataFrame) -> DataFrame:
    """One summary (area_code, day, rows, meters, demand) per area and day."""
    return staged.groupBy("area_code", F.to_date("recorded_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("meter_id", METER_REGISTERS).alias("meters"),
        F.kll_sketch_agg_bigint("demand_mw", DEMAND_ACCURACY).alias("demand"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per area and day, from any number of them."""
    return summaries.groupBy("area_code", "day").agg(
        F.sum("rows").alias("rows"),
        F.hll_union_agg("meters").alias("meters"),
        F.kll_merge_agg_bigint("demand", DEMAND_ACCURACY).alias("demand"),
    )


def rolling_quantiles(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per area and day: rows, meters and demand quantiles of that day and the ``days`` - 1 before it.

    A task holds the summaries of an area, one for each of its days.
    """
    last_days = Window.partitionBy("area_code").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = summaries.select(
        "area_code",
        F.col("day").alias("recorded_date"),
        F.sum("rows").over(last_days).alias("rows"),
        F.hll_union_agg("meters").over(last_days).alias("meters"),
        F.kll_merge_agg_bigint("demand", DEMAND_ACCURACY).over(last_days).alias("demand"),
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("demand", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()]
    return merged.select("area_code", "recorded_date", "rows", F.hll_sketch_estimate("meters").alias("approx_meters"), *quantiles)
