"""Reference SQL of each query, bound to the default run day."""

from pubshare.functions.days import bind_days, shift_day, trailing_days
from pubshare.plans import accounts, jobs, reports

D = jobs.RUN_DAY


def bind(sql, **extra):
    return bind_days(sql, D, **extra)
