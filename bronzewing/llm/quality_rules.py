"""Quality rules that clean a text line by line and then judge what is left.

Each line is judged first: navigation (items between three or more separators), boilerplate (cookie
notices, licence lines, script warnings), symbols instead of words, and text that
breaks off without punctuation after a few words. A document fails if lines that fail
hold too many of its words. Everything runs in DataFrame functions, within each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.tables import documents, text_or_empty

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
WINDOW = 5
#: Phrases, in lower case, that mark a line as boilerplate.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "use cookies", "accept cookies",
    "cookie policy", "enable javascript", "javascript is disabled", "lorem ipsum", "sign up for our newsletter",
    "subscribe to our", "click here to", "share this", "skip to content", "powered by wordpress",
)
MAX_LOST = 0.5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _once(value: Column, use) -> Column:
    """use(value), with the value computed once per row however often use names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(hashes: Column) -> Column:
    """How many words, given by their hashes, lie in windows of five words that the text has twice or more.

    Sorting the windows' hashes brings equal ones together; the words that the
    repeated windows cover are then counted from one window's place to the next.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i")),
    )

    def places(s: Column) -> Column:
        twice = F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    found = _once(F.sort_array(windows), lambda s: _once(places(s), covered))
    return F.when(F.size(hashes) > WINDOW, found).otherwise(F.lit(0).cast("long"))


def line_fails(line: Column) -> Column:
    """Whether a line is to be removed: boilerplate, navigation, symbols, or a few words without an end."""
    lower = F.lower(line)
    boilerplate = F.lit(False)
    for phrase in BOILERPLATE:
        boilerplate = boilerplate | F.contains(lower, F.lit(phrase))
    words = F.greatest(F.length(_without(line, SPACES)), F.lit(1))
    symbols = (F.length(line) - F.length(_without(line, SYMBOLS))) / words > 0.1
    menu = F.length(line) - F.length(_without(line, SEPARATORS)) >= 3
    marks = F.rlike(line, F.lit(f"[{SYMBOLS}{SEPARATORS}]"))  # most lines have none, and need no counts
    breaks_off = (F.length(line) < 20) & ~F.rlike(line, F.lit(r"""[.!?:;,"'”’»)\]…。！？][\x20\x09-\x0D]*$"""))
    return boilerplate | breaks_off | (marks & (menu | symbols))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """One row per document with its counts, its cleaned text and whether it is kept.

    doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (see repeated_words), lost_share (of the characters, those in
    lines that fail), base_failed (under 10 words, or over 20% repeated words), kept and
    clean_text (the lines that pass). kept is false if base_failed, or if more than max_lost is
    lost. A null text counts as empty. Repeated rows are judged each; other columns aren't read.
    """
    text = text_or_empty("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = _once(
        _words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.aggregate(w, F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("chars"),
            _once(F.transform(w, lambda x: F.xxhash64(x)), repeated_words).alias("again"),
        ),
    )
    full = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    lines = _once(
        full,
        lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"),
            F.length(F.array_join(x, "\n")).alias("chars"),
            F.array_join(F.filter(x, lambda y: ~line_fails(y)), "\n").alias("clean"),
        ),
    )
    found = rows.select(
        "doc_id",
        counts.alias("w"),
        lines.alias("l"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        found.select(
            "doc_id",
            F.col("w.n").alias("n_words"),
            F.col("w.chars").alias("word_chars"),
            "n_symbols",
            F.col("l.again").alias("n_dup_lines"),
            F.col("w.again").alias("n_repeat_words"),
            F.col("l.clean").alias("clean_text"),
            (1 - F.length("l.clean") / F.greatest("l.chars", F.lit(1))).alias("lost_share"),
        )
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts and whether it is kept."""
    return judge_quality(documents(spark, data_dir)).drop("clean_text")
