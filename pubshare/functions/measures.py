"""Measure expressions shared by the reports.

All are built-in column expressions, so they stay inside whole-stage code
generation and aggregate partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Content grades that reports split on, compared exactly as stored.
GRADES = ("a", "b", "c", "d")

#: Audit codes: not applied, pending, approved, rejected, withdrew, removed for a violation.
AUDIT_CODES = ("1", "2", "3", "4", "5", "7")

APPROVED = "3"
REMOVED = "7"
HEAD_LEVELS = (1, 2)
HEAD_COHORT = "头部"

#: Display labels of the coverage cohorts; the head label opens with a
#: full-width bracket and closes with an ASCII one.
COHORT_LABELS = {
    "1": "本月未申请用户",
    "2": "本月待审核用户",
    "3": "本月通过用户",
    "4": "本月驳回用户",
    "5": "本月退出用户",
    "7": "本月违规退出用户",
    "头部": "本月无资格用户（1/2级)",
}

THIS_WEEK = "本周"
LAST_WEEK = "上周"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_sum(value: Column | str, cond: Column) -> Column:
    """Sum ``value`` over rows meeting ``cond``; rows outside add 0."""
    return F.sum(F.when(cond, _c(value)).otherwise(F.lit(0)))


def flag_count(cond: Column) -> Column:
    """Count rows meeting ``cond``; NULL when there are no rows at all."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL.

    Decimal sums are cast to double before dividing so the quotient is the
    plain double quotient rather than a rounded decimal.
    """
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def grade_is(grade: str, col: str = "fc_level") -> Column:
    return F.col(col) == F.lit(grade)


def status_is(code: str, col: str = "audit_status") -> Column:
    return F.col(col) == F.lit(code)


def is_active(col: str = "user_active_state") -> Column:
    return F.col(col) == F.lit("yes")


def is_head(col: str = "level") -> Column:
    return F.col(col).isin(*HEAD_LEVELS)


def is_self_registered(col: str = "mobile") -> Column:
    """Self-registered accounts have a mobile number longer than 5 characters."""
    return F.length(F.col(col)) > 5


def code_label(col: Column | str, labels: dict[str, str]) -> Column:
    """Map codes to labels; a code without a label becomes NULL."""
    c = _c(col)
    expr = None
    for code, label in labels.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(
            c == F.lit(code), F.lit(label))
    return expr


def percent_text(num: Column | str, den: Column | str) -> Column:
    """Share as percent text such as ``12.5%`` or ``33.33%``.

    Computed exactly from decimal sums with two decimals: the hundredths of
    a percent are ``10000 * num / den`` rounded half away from zero by integer
    division, so no intermediate rounding can move the last digit.  Trailing
    zeros after the first decimal are dropped.  NULL when the denominator is
    0 or NULL.
    """
    cents_n = (_c(num).cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    cents_d = (_c(den).cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    abs_n, abs_d = F.abs(cents_n), F.abs(cents_d)
    top = (abs_n * F.lit(20000) + abs_d).cast("decimal(38,0)")
    bottom = (abs_d * F.lit(2)).cast("decimal(38,0)")
    # Decimal division rounds to six places, so its floor can be one off;
    # correct it with exact integer comparisons.
    guess = F.floor(top / bottom).cast("decimal(38,0)")
    exact = (F.when(guess * bottom > top, guess - 1)
             .when((guess + 1) * bottom <= top, guess + 1)
             .otherwise(guess))
    rounded = exact.cast("long")
    negative = (F.signum(cents_n) * F.signum(cents_d) < 0) & (rounded > 0)
    whole = F.floor(rounded / F.lit(100)).cast("long")
    frac = (rounded % F.lit(100)).cast("int")
    frac_text = F.when(frac % 10 == 0, (frac / 10).cast("int").cast("string")).otherwise(
        F.lpad(frac.cast("string"), 2, "0"))
    text = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")),
                    whole.cast("string"), F.lit("."), frac_text, F.lit("%"))
    return F.when((cents_d == 0) | cents_d.isNull() | cents_n.isNull(), F.lit(None)).otherwise(text)
