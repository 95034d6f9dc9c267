"""Operators that put aggregates side by side or one above the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Place one-row aggregates next to each other.

    Each input is a global aggregate, which always has exactly one row, so
    the cross join is a broadcast of single rows and never multiplies data.
    """
    return reduce(lambda a, b: a.crossJoin(b), one_row)


def stack_labelled(parts: list[tuple[str, DataFrame]], label_col: str) -> DataFrame:
    """Stack periods under a label column, keeping duplicates (UNION ALL)."""
    labelled = [df.select(F.lit(label).alias(label_col), "*") for label, df in parts]
    return reduce(lambda a, b: a.unionByName(b), labelled)


def compare_snapshots(current: DataFrame, earlier: DataFrame, key: str,
                      measures: dict[str, str], carry: list[str]) -> DataFrame:
    """Pair the groups of two snapshots on ``key`` and take absolute changes.

    ``measures`` maps each measure column to the name of its absolute
    difference.  Both sides keep their measures under ``t_``/``y_``
    prefixes; ``carry`` columns come from the current side.  NULL keys never
    pair, and a key with several groups on a side pairs every combination.
    """
    cur = current.select(*carry, *[F.col(m).alias(f"t_{m}") for m in measures])
    if key not in carry:
        cur = cur.withColumn(key, current[key])
    old = earlier.select(F.col(key).alias("_y_key"), *[F.col(m).alias(f"y_{m}") for m in measures])
    joined = cur.join(old, cur[key] == old["_y_key"], "inner")
    out = [F.col(c) for c in carry]
    out += [F.col(f"t_{m}") for m in measures] + [F.col(f"y_{m}") for m in measures]
    out += [F.abs(F.col(f"t_{m}") - F.col(f"y_{m}")).alias(diff) for m, diff in measures.items()]
    return joined.select(*out)


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` first rows of each group under ``order``, numbered 1..n.

    Filtering directly on ``row_number`` lets Spark insert a group limit
    before the shuffle, so each map task sends at most ``n`` rows per group
    and a hot group never travels whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
