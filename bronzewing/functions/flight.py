"""Flight-level predicates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_scope(code: Column, scope) -> Column:
    """Exact, case-sensitive membership; padded or lower-case codes do not match.

    A NULL code gives NULL, which a filter, ``when`` or ``count_if`` treats as
    no match. The plain IN form lets the filter reach the Parquet scan.
    """
    return code.isin(list(scope))


def touches_scope(origin: Column, dest: Column, scope) -> Column:
    """True when origin or destination is a scope airport."""
    return in_scope(origin, scope) | in_scope(dest, scope)


def directional_time(origin: Column, dep_time: Column, arr_time: Column, scope) -> Column:
    """Scheduled time at the scope end: departure if the origin is in scope, else arrival."""
    return F.when(in_scope(origin, scope), dep_time).otherwise(arr_time)


def delay_label(arr_delay: Column, threshold: float = 15) -> Column:
    """1 when the arrival is threshold minutes late or more; NULL delay gives 0."""
    return F.when(arr_delay >= threshold, 1).otherwise(0)


def is_one(indicator: Column) -> Column:
    """True when a 0/1 indicator equals 1; NULL counts as not set."""
    return F.coalesce(indicator == 1, F.lit(False))


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator; NULL when the denominator is 0."""
    return F.lit(100.0) * rate(numerator, denominator)


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Text before the last '/'; '' when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
