"""Exact distinct counts over many overlapping ranges of days.

An entity is counted in a range exactly once: on its first day there, the day
whose previous day of presence lies before the range.  So it is enough to know how
many entities came on each day after having been away since each earlier day.  That
table is small, and answers any range without touching the entities again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubshare.functions import days


def returns(presence: DataFrame, entity: str, groups: dict[str, Column]) -> DataFrame:
    """``group, dt, previous, entities``: how many entities of a group came on ``dt``
    after having been there last on ``previous`` (NULL: never).

    ``presence`` has one row per entity and ``dt``; ``groups`` says which of these rows belong to each group.
    """
    before = Window.partitionBy(entity).orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    seen = presence.select("dt", *(F.when(belongs, F.struct(
        F.lit(name).alias("group"), F.last(F.when(belongs, F.col("dt")), ignorenulls=True).over(before).alias("previous"))).alias(name)
        for name, belongs in groups.items()))
    return seen.select("dt", F.inline(F.array_compact(F.array(*groups)))).groupBy("group", "dt", "previous") \
        .agg(F.count("*").alias("entities"))


def distinct_in_ranges(returned: DataFrame, ranges: DataFrame, groups: list[str]) -> DataFrame:
    """``from_dt, to_dt`` of each different range, with the number of distinct entities of each group.

    ``returned`` comes from :func:`returns`; ``ranges`` has ``from_dt, to_dt``, both inclusive.
    """
    ranges = ranges.select("from_dt", "to_dt").distinct()
    first, last = (F.to_date(c, days.DAY_FORMAT) for c in ("from_dt", "to_dt"))
    each_day = ranges.select("from_dt", "to_dt", F.explode(F.sequence(first, last)).alias("day")) \
        .select("from_dt", "to_dt", F.date_format("day", days.DAY_FORMAT).alias("dt"))
    new = F.col("previous").isNull() | (F.col("previous") < F.col("from_dt"))
    return each_day.join(returned, "dt", "left").groupBy("from_dt", "to_dt").agg(*(
        F.coalesce(F.sum(F.when(new & (F.col("group") == name), F.col("entities"))), F.lit(0)).cast("long").alias(name)
        for name in groups))
