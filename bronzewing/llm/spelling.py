"""Groups spelling variants: words one letter apart, by walking a trie that is a table.

Two words one edit apart share their first half or their last half, so each word is kept
twice, forwards and backwards, and edits are sought in its second half only. Walks
go through the trie level by level. A state is a word, the level (its position), a node of the
trie and, after the one edit, the spelling that its path has taken. In each level all states are
joined with the edges that leave their nodes; an edge carries two letters, the first of which
an edit may change or add. A branch that only one word has left is an edge to that
word's end, where the walk finishes by comparing the spellings. States whose next letters no
edge has are gone after the join.

Edges are derived from the sorted words: a word adds an edge if it is the first of those that
share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.llm.tables import documents, stored

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 7  # code points of a word
TYPO_ODDS = 31  # one run in so many loses a letter
TOP = SHORTEST // 2  # no walk begins above this level
DEPTH = 32  # words beyond this length are compared without the trie
END = "$"  # follows each word's last letter
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def misspelt_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST,
                   odds: int = TYPO_ODDS) -> DataFrame:
    """The words of whole texts with their number n, after one run in ``odds`` lost a letter.

    A word is a longest run of Latin letters, A-Z in lower case. Which runs lose which letter
    follows from a checksum of the document's id and the run, so it's the same in every run.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    found = docs.select(F.col(id_col).cast("string").alias("id"), F.explode(runs).alias("run"))
    lower = F.when(F.col("run").rlike(r"[^\x00-\x7F]"), F.translate("run", UPPER, LOWER)).otherwise(F.lower("run"))
    drawn = found.select(lower.alias("run"), F.crc32(F.concat(F.coalesce("id", F.lit("")), F.lit(":"), lower)).alias("h"))
    place = (F.col("h") % F.length("run")).cast("int")
    less = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    word = F.when(F.col("h") % odds == 0, less).otherwise(F.col("run")).alias("word")
    return drawn.select(word).where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _common_start(a: Column, b: Column) -> Column:
    """How many first letters two texts share; none if one is null."""
    longest = F.least(F.length(a), F.length(b))
    same = F.aggregate(F.sequence(F.lit(1), longest), F.lit(0),
                       lambda n, k: n + (F.substring(a, F.lit(1), k) == F.substring(b, F.lit(1), k)).cast("int"))
    return F.coalesce(same, F.lit(0))


def _forest(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards (path), with the first level of its walks (begin), how many letters
    it shares with the path before it (before) and with any other (shared)."""
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.explode(F.array(
        F.struct(F.lit(False).alias("back"), F.concat("word", F.lit(END)).alias("path"), half.alias("begin")),
        F.struct(F.lit(True).alias("back"), F.concat(F.reverse("word"), F.lit(END)).alias("path"),
                 (F.length("word") - half).alias("begin")),
    ))
    paths = words.where(F.length("word") <= DEPTH).select("n", ways.alias("w")).select("n", "w.*")
    order = Window.partitionBy("back", F.substring("path", 1, TOP)).orderBy("path")
    beside = paths.withColumns({"_before": F.lag("path").over(order), "_after": F.lead("path").over(order)})
    before, after = (_common_start(F.col("path"), F.col(c)) for c in ("_before", "_after"))
    return beside.withColumns({"before": before, "shared": F.greatest(before, after)}).drop("_before", "_after")


def _letter(path: Column, k: int) -> Column:
    return F.substring(path, k + 1, 1)


def _edges(forest: DataFrame, level: int) -> DataFrame:
    """The trie's edges from this level's nodes: node, first and second letter; and end, end_n where one word is left."""
    alone = F.col("shared") < level + 2
    return forest.where((F.col("shared") >= level) & (F.col("before") < level + 2)).select(
        F.xxhash64("back", F.substring("path", 1, level)).alias("node"),
        _letter(F.col("path"), level).alias("first"), _letter(F.col("path"), level + 1).alias("second"),
        F.when(alone, F.col("path")).alias("end"), F.when(alone, F.col("n")).alias("end_n"),
    )


def _beginning(forest: DataFrame, level: int) -> DataFrame:
    """States without an edit so far: one that will change the next letter, and one that will add a letter."""
    path = F.col("path")
    moves = F.explode(F.array(F.struct(F.lit("change").alias("move"), _letter(path, level + 1).alias("second")),
                              F.struct(F.lit("add").alias("move"), _letter(path, level).alias("second"))))
    here = forest.where((F.col("begin") <= level) & (F.col("shared") >= level))
    return here.select("back", "path", "n", F.lit(None).cast("string").alias("near"), moves.alias("m")).select(
        "back", "path", "n", "near", "m.*"
    )


def _continuing(states: DataFrame, level: int) -> DataFrame:
    """States after their edit: both next letters must match."""
    return states.where("end is null").select(
        "back", "path", "n", "near", F.lit("keep").alias("move"), _letter(F.col("near"), level + 1).alias("second")
    )


def _step(states: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Join the level's states with the edges from their nodes."""
    path = F.col("path")
    own = F.coalesce("near", "path")
    at = states.withColumns({"node": F.xxhash64("back", F.substring(own, 1, level)), "letter": _letter(own, level)})
    # each pair of words of one length is found from the one with the smaller letter
    allowed = (
        F.when(F.col("move") == "change", (F.col("letter") != END) & (F.col("first") > F.col("letter")))
        .when(F.col("move") == "add", F.col("first") != F.col("second"))
        .otherwise(F.col("first") == F.col("letter"))
    )
    changed = F.concat(F.substring(path, 1, level), F.col("first"), F.substring(path, F.lit(level + 2), F.length(path)))
    added = F.concat(F.substring(path, 1, level), F.col("first"), F.substring(path, F.lit(level + 1), F.length(path)))
    near = F.when(F.col("move") == "change", changed).when(F.col("move") == "add", added).otherwise(F.col("near"))
    met = at.join(edges, ["node", "second"]).where(allowed)
    return met.select("back", "path", "n", near.alias("near"), "end", "end_n").where("end is null or end = near")


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs one edit apart whose longer word is beyond the trie's depth, by the words less each letter."""
    size = F.length("word")
    long = words.where(size >= DEPTH)
    less = F.concat(F.expr("substring(word, 1, place - 1)"), F.expr("substring(word, place + 1)"))
    cut = long.where(size > DEPTH).select("word", "n", F.explode(F.sequence(F.lit(1), size)).alias("place"))
    cut = cut.select("word", "n", "place", F.xxhash64(less).alias("rest"), F.length("word").alias("size"))
    other = cut.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "place", "rest", "size")
    changed = cut.join(other, ["place", "rest", "size"]).where("word < near")
    whole = long.select("word", "n", F.xxhash64("word").alias("rest"), (size + 1).alias("size"))
    added = whole.join(other, ["rest", "size"])
    pairs = changed.select("word", "n", "near", "near_n").unionByName(added.select("word", "n", "near", "near_n"))
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways: word, near, near_n.

    ``words`` has distinct words and their number n; none is shorter than SHORTEST.
    """
    forest = stored(_forest(words), "word-forest")
    deepest = forest.agg(F.max("shared")).first()[0] or 0
    levels: dict[int, DataFrame] = {}
    for level in range(TOP, deepest + 1):
        states = _beginning(forest, level)
        if level - 2 in levels:
            states = states.unionByName(_continuing(levels[level - 2], level))
        levels[level] = stored(_step(states, _edges(forest, level), level), "trie-level")
    pairs = _long_neighbours(words)
    spelling = {c: F.when(F.col("back"), F.reverse(F.rtrim(F.col(c), F.lit(END)))).otherwise(F.rtrim(F.col(c), F.lit(END)))
                for c in ("path", "near")}
    for found in levels.values():
        ended = found.where("end is not null")
        pairs = pairs.unionByName(ended.select(spelling["path"].alias("word"), "n", spelling["near"].alias("near"),
                                               F.col("end_n").alias("near_n")))
    both = F.explode(F.array(F.struct("word", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead to. Each round doubles the distance; forms grow tenfold, so few are needed."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(reached.join(onward, "root", "left"), "spelling-roots")
        if further.where("_next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    A word's form is the most frequent near word (the first in code-point order of several), if it is
    at least ``times`` as frequent; else null. root is where the forms lead from the word, itself without one.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    rows = words.join(best, "word", "left").withColumn("best", form)
    rows = stored(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"),
                              (-F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common form of every word of 7 letters or more that the documents have twice or more."""
    words = stored(misspelt_words(documents(spark, data_dir)).where("n >= 2"), "words")
    return spelling_variants(words)
