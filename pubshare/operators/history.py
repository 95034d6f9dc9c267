"""Operators over per-entity histories: runs of equal values, streaks and
as-of lookups.

Each works on one row per (entity, day), partitions its window by the entity
and orders by day, so a window partition holds one entity's days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubshare.functions import days


def runs_of_equal(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Maximal runs of consecutive rows (by ``order``) with equal ``value``.

    NULL equals NULL.  Returns ``key, value, first, last, rows`` per run.
    """
    w = Window.partitionBy(key).orderBy(order)
    changed = F.when(F.lag(F.col(value)).over(w).eqNullSafe(F.col(value))
                     & F.lag(F.col(order)).over(w).isNotNull(), 0).otherwise(1)
    marked = df.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(key, "_run").agg(
        F.first(value).alias(value), F.min(order).alias("first"), F.max(order).alias("last"),
        F.count(F.lit(1)).alias("rows")).drop("_run")


def changes(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Rows whose ``value`` differs from the previous row's (NULL differs
    from any code); returns ``key, order, from_value, to_value``."""
    w = Window.partitionBy(key).orderBy(order)
    prev_order = F.lag(F.col(order)).over(w)
    prev = F.lag(F.col(value)).over(w)
    marked = df.select(key, order, prev_order.alias("_prev_order"), prev.alias("_from"),
                       F.col(value).alias("_to"))
    return marked.where(F.col("_prev_order").isNotNull() & ~F.col("_from").eqNullSafe(F.col("_to")))


def longest_streaks(day_rows: DataFrame, key: str, day_col: str = "dt") -> DataFrame:
    """Longest run of consecutive calendar days per entity, earliest on a tie.

    ``day_rows`` holds distinct (entity, valid day key).  Day number minus
    row number is constant within a run of consecutive days.
    """
    day_no = F.datediff(days.day_date(day_col), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(key).orderBy(day_col)
    grouped = day_rows.withColumn("_grp", day_no - F.row_number().over(w))
    runs = grouped.groupBy(key, "_grp").agg(F.count(F.lit(1)).alias("len"),
                                            F.min(day_col).alias("start"))
    best = runs.groupBy(key).agg(F.min(F.struct((-F.col("len")).alias("neg"), F.col("start"))).alias("b"))
    return best.select(key, (-F.col("b.neg")).cast("int").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"))


def as_of(facts: DataFrame, states: DataFrame, key: str, order: str,
          state_cols: list[str], stamp: str) -> DataFrame:
    """For each fact row, the latest state row of its key at or before its order value.

    Facts and states are stacked and one window per key carries the last
    state forward as a struct (non-NULL even when the state values are
    NULL), so no range join is needed.  ``stamp`` names the output column
    holding the matched state's order value (NULL if none).  On equal order
    values the state sorts first, so it counts as "at or before".
    """
    fact_cols = list(facts.columns)
    state = F.struct(F.col(order).alias(stamp), *[F.col(c) for c in state_cols])
    f = facts.select(*fact_cols, F.lit(1).alias("_kind"),
                     F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType).alias("_state"))
    s_cols = [F.col(c) if c in (key, order) else F.lit(None).cast(facts.schema[c].dataType).alias(c)
              for c in fact_cols]
    s = states.select(*s_cols, F.lit(0).alias("_kind"), state.alias("_state"))
    w = Window.partitionBy(key).orderBy(order, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = f.unionByName(s).withColumn("_state", F.last("_state", ignorenulls=True).over(w))
    return carried.where(F.col("_kind") == 1).select(
        *fact_cols, F.col(f"_state.{stamp}").alias(stamp),
        *[F.col(f"_state.{c}").alias(c) for c in state_cols])
