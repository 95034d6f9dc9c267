"""Exact ordered positions within large groups, without one task per group.

A window ordered over a whole group (all accounts of a day) runs in a single
task.  Here each group is first cut into pieces that are contiguous slices of
its order: value ranges at approximate quantiles of the value and, where a
single value fills a range (a hot value shared by many rows), further slices
of that value's rows at approximate quantiles of the tiebreak.  Rows are
ranked inside their piece in parallel, and each piece's offset — the count
and sum of all rows in earlier pieces — comes from a small per-piece
aggregate.  Positions, competition ranks and prefix sums are exact whatever
the cut points are; the quantiles only balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Value ranges per group (and tiebreak slices per hot value); the per-piece
#: aggregate has at most groups x RANGES x (RANGES + 1) rows.
RANGES = 64

#: Columns naming a row's piece, in the order of the pieces.
PIECE = ["_vr", "_part", "_tr"]


def _join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[f"_r_{c}"])
        cond = part if cond is None else cond & part
    out = left.join(right, cond, how)
    return out.drop(*[f"_r_{c}" for c in cols])


def _below(cuts: str, x: Column) -> Column:
    """Number of cut points strictly below ``x``: monotone in ``x``."""
    return F.coalesce(F.size(F.filter(F.col(cuts), lambda c: c < x)), F.lit(0))


def tag_pieces(df: DataFrame, group_cols: list[str], value: str, tiebreak: str,
               descending: bool = True, ranges: int = RANGES) -> DataFrame:
    """Add ``_vr``, ``_part`` and ``_tr``: the piece of the group's order
    (by ``value``, then ``tiebreak`` ascending) that each row falls in.

    ``_vr`` is the value range.  Cut points keep the value's own type, so the
    rows equal to a range's upper cut share one exact value; they form their
    own part of the range — first in a descending order, last in an
    ascending one — and are sliced again at the group's cut points of a
    numeric ``tiebreak`` (``_tr``).  Both sets of cut points come from one
    aggregate per group.  Ordering pieces by (``_vr``, ``_part``, ``_tr``)
    follows the group's order.
    """
    probs = [i / ranges for i in range(1, ranges)]
    numeric = isinstance(df.schema[value].dataType, T.NumericType)
    v = F.col(value) if numeric else F.col(value).cast("double")
    slice_ties = ranges > 1 and isinstance(df.schema[tiebreak].dataType, T.NumericType)
    cut_aggs = [F.percentile_approx(v, probs, 1000).alias("_cuts")]
    if slice_ties:
        cut_aggs.append(F.percentile_approx(F.col(tiebreak), probs, 1000).alias("_tcuts"))
    cuts = df.groupBy(*group_cols).agg(*cut_aggs)
    cuts = cuts.select(*[F.col(c).alias(f"_r_{c}") for c in group_cols],
                       "_cuts", *(["_tcuts"] if slice_ties else []))
    below = _below("_cuts", v)
    vr = (F.lit(ranges - 1) - below) if descending else below
    upper = F.try_element_at(F.col("_cuts"), below + 1)
    at_upper = F.coalesce(v == upper, F.lit(False))
    part = F.when(at_upper, 0 if descending else 1).otherwise(1 if descending else 0)
    tr = F.when(at_upper, _below("_tcuts", F.col(tiebreak))).otherwise(0) if slice_ties else F.lit(0)
    return _join_on(df, cuts, group_cols).select(
        "*", vr.alias("_vr"), part.alias("_part"), tr.alias("_tr")).drop("_cuts", "_tcuts")


def ordered_positions(df: DataFrame, group_cols: list[str], value: str, tiebreak: str,
                      descending: bool = True, ranges: int = RANGES) -> DataFrame:
    """Add exact order statistics of ``value`` within each group.

    Order is by ``value`` (descending by default), then ``tiebreak``
    ascending.  Added columns: ``pos`` (1-based row number), ``rank``
    (1 + rows with a strictly better value), ``before`` (sum of ``value``
    over rows ordered strictly before this one; 0 for the first),
    ``group_rows`` and ``group_total``.  ``value`` must be non-NULL.
    """
    tagged = tag_pieces(df, group_cols, value, tiebreak, descending, ranges)
    stats = tagged.groupBy(*group_cols, *PIECE).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    by_group = Window.partitionBy(*group_cols).orderBy(*PIECE)
    earlier = by_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *group_cols, *PIECE,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s_off"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("group_rows"),
        F.sum("_s").over(Window.partitionBy(*group_cols)).alias("group_total"))
    # Ties of a value never leave its part, so its rank counts from the
    # part's first piece.
    offsets = offsets.select(
        *[F.col(c).alias(f"_r_{c}") for c in [*group_cols, *PIECE]],
        "_n_off", "_s_off", "group_rows", "group_total",
        F.min("_n_off").over(Window.partitionBy(*group_cols, "_vr", "_part")).alias("_part_off"))

    by_value: Column = F.desc(value) if descending else F.asc(value)
    inner = Window.partitionBy(*group_cols, *PIECE).orderBy(by_value, F.asc(tiebreak))
    ties = Window.partitionBy(*group_cols, *PIECE).orderBy(by_value)
    local = tagged.select(
        "*",
        F.row_number().over(inner).alias("_pos"),
        F.rank().over(ties).alias("_rank"),
        F.coalesce(F.sum(value).over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    out = _join_on(local, offsets, [*group_cols, *PIECE])
    return out.select(
        *df.columns,
        (F.col("_n_off") + F.col("_pos")).alias("pos"),
        (F.col("_part_off") + F.col("_rank")).alias("rank"),
        (F.col("_s_off") + F.col("_before")).alias("before"),
        "group_rows", "group_total")
