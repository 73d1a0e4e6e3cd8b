"""Finds test passages in training documents through a positional inverted index.

The index holds one posting (document, position, term) for each training word that any
test item has. To look up a run of words, the lists of its rarest terms are read first:
each position, less the term's offset in the item, says where the item would begin in the
document, and only beginnings on which these short lists agree are compared with
the lists of all the other terms. Common words are therefore never paired with
documents, however often they occur.

Terms are 64-bit hashes of words. All of it runs in DataFrame functions; only narrow rows
are shuffled, and no list is gathered into one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.llm.tables import documents, stored, table, text_or_empty

WINDOW_WORDS = 10  # an item's run of so many words marks a document
RAREST = 3  # lists intersected before all others
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The text's words, A-Z in lower case: runs of ASCII letters and digits and any characters beyond ASCII."""
    full = text_or_empty(text)
    lower = F.when(full.rlike(r"[^\x00-\x7F]"), F.translate(full, UPPER, LOWER)).otherwise(F.lower(full))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def positional_index(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Postings (doc_id, pos, term) of whole texts, all or only those of the terms.

    After its last word, each text has an end mark (the term of the empty word), whose
    position is its number of words. It is always kept.
    """
    marked = F.concat(words(text_col), F.array(F.lit("")))
    found = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(marked).alias("pos", "word"))
    postings = found.select("doc_id", "pos", F.xxhash64("word").alias("term"))
    if terms is None:
        return postings
    return postings.join(terms.select("term").unionByName(_end_mark(docs.sparkSession)).distinct(), "term", "left_semi")


def _end_mark(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.xxhash64(F.lit("")).alias("term"))


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
               window: int = WINDOW_WORDS) -> DataFrame:
    """One row per item word: item (a key of its own per row), item_id, offset, term, span.

    span is the number of words that must match on end: the window, or all of a shorter item.
    """
    listed = items.select(F.monotonically_increasing_id().alias("item"), F.col(id_col).alias("item_id"),
                          words(text_col).alias("words"))
    return listed.select("item", "item_id", F.least(F.size("words"), F.lit(window)).alias("span"),
                         F.size("words").alias("item_words"), F.posexplode("words").alias("offset", "word")).select(
        "item", "item_id", "span", "item_words", "offset", F.xxhash64("word").alias("term")
    )


def _rarest_terms(index: DataFrame, terms: DataFrame, rarest: int) -> DataFrame:
    """Per window of an item (item, first), its rarest terms in the index, with their rank."""
    counts = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    weighed = terms.join(counts, "term", "left")
    first = F.explode(F.sequence(F.greatest(F.lit(0), F.expr("offset - span + 1")),
                                 F.least(F.col("offset"), F.expr("item_words - span"))))
    in_windows = weighed.select("*", first.alias("first"))
    order = Window.partitionBy("item", "first").orderBy(F.coalesce("n", F.lit(0)), "offset")
    return in_windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rarest).drop("n")


def phrase_matches(index: DataFrame, terms: DataFrame, rarest: int = RAREST) -> DataFrame:
    """Where documents repeat items: doc_id, item_id, item, offset, pos, length.

    Each row is a longest run of words, at least the item's span, that the document has from
    pos and the item from offset. Rows of one doc_id are taken as one document.
    """
    anchors = _rarest_terms(index, terms, rarest).select("item", "span", "offset", "term").distinct()
    begins = index.join(anchors, "term").groupBy("doc_id", "item", (F.col("pos") - F.col("offset")).alias("begin"))
    agreed = begins.agg(F.count(F.lit(1)).alias("n"), F.first("span").alias("span"))
    agreed = stored(agreed.where(F.col("n") >= F.least(F.lit(rarest), F.col("span"))).drop("n", "span"), "item-places")

    expected = agreed.join(terms, "item").withColumn("pos", F.col("begin") + F.col("offset"))
    same = F.expr("p.doc_id <=> e.doc_id and p.pos = e.pos and p.term = e.term")
    ids = agreed.select(F.col("doc_id").alias("_id")).distinct()
    lists = index.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    met = expected.alias("e").join(lists.alias("p"), same, "left_semi").distinct()

    place = ["doc_id", "item", "begin"]
    order = Window.partitionBy(*place).orderBy("offset")
    runs = met.withColumn("run", F.col("offset") - F.row_number().over(order))
    return (
        runs.groupBy(*place, "run", "item_id", "span")
        .agg(F.min("offset").alias("offset"), F.count(F.lit(1)).cast("int").alias("length"))
        .where("length >= span")
        .select("doc_id", "item_id", "item", "offset", (F.col("begin") + F.col("offset")).alias("pos"), "length")
    )


def proximity_matches(index: DataFrame, terms: DataFrame, within: int = 2 * WINDOW_WORDS, rarest: int = RAREST) -> DataFrame:
    """Documents with a window's rarest terms close together, in any order: doc_id, item_id, item, first, pos.

    They show reworded copies that no phrase matches. Close means that the others lie at most so many words
    before or after the rarest, at pos; first is the window's offset in the item.
    """
    anchors = _rarest_terms(index, terms, rarest)
    needed = anchors.groupBy("item", "first").agg(F.count_distinct("term").alias("needed"))
    # a term that a window has twice counts once
    wanted = anchors.groupBy("item", "item_id", "first", "term").agg(F.min("rank").alias("rank")).join(needed, ["item", "first"])
    near = Window.partitionBy("doc_id", "item", "first").orderBy("pos").rangeBetween(-within, within)
    seen = F.lit(0)
    for k in range(1, rarest + 1):
        seen = seen + F.max((F.col("rank") == k).cast("int")).over(near)
    found = index.join(wanted, "term").withColumn("seen", seen)
    return found.where("rank = 1 and seen = needed").select("doc_id", "item_id", "item", "first", "pos")


def words_hit(matches: DataFrame) -> DataFrame:
    """Per document with a match: n_hit words inside any, and the item_ids in order as strings."""
    order = Window.partitionBy("doc_id").orderBy("pos", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("pos") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest(F.col("pos"), F.coalesce(F.max(end).over(order), F.lit(0))))
    return matches.withColumn("fresh", fresh).groupBy("doc_id").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text",
                           window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (ids of the items found), contaminated.

    A word is hit if it lies in a run of ``window`` words that an item has too; a shorter item
    counts as a whole. Null and empty texts have no words, and items without words are never
    found. An item without an id marks words but isn't listed. Rows that repeat a doc_id share
    their hits. Other columns aren't read, whatever their names.
    """
    terms = stored(item_terms(items, item_id_col, item_text_col, window), "item-terms")
    index = stored(positional_index(docs, terms, id_col, text_col), "postings")
    hits = stored(words_hit(phrase_matches(index, terms)), "items-found").withColumnRenamed("doc_id", "_id")
    ends = index.join(_end_mark(docs.sparkSession), "term", "left_semi")
    return ends.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        F.col("pos").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in how many items."""
    found = contaminated_documents(documents(spark, data_dir), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
