"""Property tests: strict number parsing agrees with a plain-Python statement of the rule."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bronzewing.functions.calendar import date_from_parts
from bronzewing.functions.layout import DOUBLE_COLUMNS, EXTRACT_COLUMNS, INT_COLUMNS
from bronzewing.functions.parsing import parse_double, parse_int
from bronzewing.sources.extract import csv_scan

SPACE = " \t\u00a0\u2003"  # ASCII space, tab, no-break space, em space
ALPHABET = "0123456789+-.eE" + SPACE + "aN"
INT_RULE = re.compile(r"[+-]?[0-9]+")
DEC_RULE = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")


def _strip(s: str) -> str:
    return s.strip(" \t\n\r\f\v\u00a0\u2003")


def expected_int(s):
    if s is None:
        return None
    t = _strip(s)
    if not INT_RULE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def expected_double(s):
    if s is None:
        return None
    t = _strip(s)
    return float(t) if DEC_RULE.fullmatch(t) else None


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=200)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = df.select("i", parse_int(F.col("s")).alias("n"), parse_double(F.col("s")).alias("d")).collect()
    for r in got:
        s = values[r.i]
        assert r.n == expected_int(s), (s, r.n)
        want = expected_double(s)
        assert (r.d is None and want is None) or abs(r.d - want) <= 1e-9 * max(1.0, abs(want)), (s, r.d)


def test_lines_are_typed_field_by_field_after_one_look(spark):
    texts = ["7", "0905", "12.50", "5.", ".5", ".", "1.2.3", "", None, " 8 ", "+9", "-3", "NA", "1e3", "99999999999", "\u00a04", "3|4"]
    # each line has one of the texts in one field, and plain numbers or nothing in the others
    rows = [
        (k, *[text if c == odd else other for c in EXTRACT_COLUMNS])
        for k, (text, odd, other) in enumerate((t, c, o) for t in texts for c in ("YEAR", "DISTANCE") for o in ("6", None))
    ]
    lines = spark.createDataFrame(rows, ", ".join(["delivery_id long", *[f"{c} string" for c in EXTRACT_COLUMNS]]))
    scanned = csv_scan(lines)
    for r in scanned.collect():
        given = dict(zip(EXTRACT_COLUMNS, rows[r.delivery_id][1:]))
        assert all(r[c] == expected_int(given[c]) for c in INT_COLUMNS), given
        assert all(r[c] == expected_double(given[c]) for c in DOUBLE_COLUMNS), given
    two = scanned.select("YEAR", "DISTANCE")
    assert two._jdf.queryExecution().optimizedPlan().toString().count("concat_ws(") == 1


def test_dates_are_read_without_a_pattern(spark):
    parts = [(2024, 2, 29), (2023, 2, 29), (2023, 12, 31), (2023, 4, 31), (2023, 0, 1), (2023, 13, 1), (999, 1, 1), (10000, 1, 1),
             (2023, 1, None), (None, 1, 1), (2023, 1, -1)]
    dates = spark.createDataFrame(parts, "y int, m int, d int").select(
        date_from_parts(F.col("y"), F.col("m"), F.col("d")).cast("string").alias("date")
    )
    assert [r.date for r in dates.collect()] == ["2024-02-29", None, "2023-12-31", *[None] * 8]
    assert "yyyy" not in dates._jdf.queryExecution().optimizedPlan().toString()
