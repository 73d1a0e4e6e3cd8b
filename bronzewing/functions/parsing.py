"""Typing of extract text fields, as built-in column expressions.

The rules are strict on purpose: an integer field is a run of digits with an
optional sign, a decimal field additionally allows one fractional part.
Anything else (``NA``, ``12.5`` in an integer field, ``NaN``) becomes NULL
instead of failing the job, so one dirty line never stops a build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bronzewing.functions.layout import DOUBLE_COLUMNS, INT_COLUMNS

# Unsigned numbers; a possessive quantifier never steps back.
_INT_PLAIN = r"^[0-9]++$"
_DECIMAL_PLAIN = r"^[0-9]++[.]?[0-9]*+$"
_INT_CORE = r"[+-]?[0-9]+"
_DECIMAL_CORE = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
# Leading or trailing white space, ASCII or Unicode.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def plain_numbers(ints: list[Column], decimals: list[Column]) -> Column:
    """True when the texts of a line hold nothing but digits, and points in ``decimals``.

    One look at the joined texts takes the place of one per field. Each non-NULL text then casts
    directly; one that is no number, like ``1.2.3``, casts to NULL.
    """
    return F.concat_ws("", *ints, F.lit("|"), *decimals).rlike(r"^[0-9]*+[|][0-9.]*+$")


def _parse(text: Column, plain: str, core: str, to: str, known_plain: Column | None) -> Column:
    """Strict parse of a number shaped like ``core``, surrounding white space ignored.

    Where ``known_plain`` is true, the text's shape needs no look.

    Text of the ``plain`` shape, which most values have, casts directly. Other non-NULL text may
    have a sign, or white space around the number, Unicode spaces included. It is read in a lambda,
    which Spark keeps out of the code it generates for a row: with both ways of all columns in it, that
    code is too large for the JVM to compile, and runs several times slower.
    """
    number = rf"(?U)^\s*({core})\s*$"
    other = F.transform(F.array(text), lambda t: F.regexp_extract(t, number, 1).try_cast(to))
    shaped = text.rlike(plain) if known_plain is None else known_plain | text.rlike(plain)
    return F.when(shaped, text.try_cast(to)).when(text.isNotNull(), other[0])


def parse_int(text: Column, known_plain: Column | None = None) -> Column:
    """Read text as a base-10 int; surrounding space ignored, else NULL."""
    return _parse(text, _INT_PLAIN, _INT_CORE, "int", known_plain)


def parse_double(text: Column, known_plain: Column | None = None) -> Column:
    """Read text as a decimal number ('1.00' is 1.0), else NULL."""
    return _parse(text, _DECIMAL_PLAIN, _DECIMAL_CORE, "double", known_plain)


def typed(name: str, text: Column | None = None, known_plain: Column | None = None) -> Column:
    """The typed value of an extract column, aliased to its name."""
    c = F.col(name) if text is None else text
    if name in INT_COLUMNS:
        return parse_int(c, known_plain).alias(name)
    if name in DOUBLE_COLUMNS:
        return parse_double(c, known_plain).alias(name)
    return c.cast("string").alias(name)


def unparsed(name: str) -> Column:
    """True when a non-NULL field of a numeric column fails to parse."""
    c = F.col(name)
    if name in INT_COLUMNS:
        return c.isNotNull() & parse_int(c).isNull()
    if name in DOUBLE_COLUMNS:
        return c.isNotNull() & parse_double(c).isNull()
    return F.lit(False)
