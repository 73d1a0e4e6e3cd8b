"""Exact duplicates, found by progressively finer keys: length, prefix hash, full hash.

A first pass over the texts groups them by length and then by a hash of their
first characters. Only groups of two or more can hold copies. They are marked in
a bitmap of fixed size, by which a second pass decides for which texts to read
and hash the whole content. A marked text without a copy costs one hash and
nothing else, so the result doesn't depend on the bitmap's size.

Only narrow rows are shuffled, each grouping combines rows before its shuffle,
and all of it runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.tables import documents, stored, text_or_empty

PREFIX_CHARS = 256
BITMAP_BLOCKS = 256  # of 32,768 bits, so 1 MB in all


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; null as the empty text."""
    return F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", " ")


def _slot(length: Column, prefix: Column) -> Column:
    """The bit, counted over all blocks, of a length and prefix hash."""
    return F.pmod(F.xxhash64(length, prefix), F.lit(BITMAP_BLOCKS * 32768))


def _shared_keys(docs: DataFrame, text: str) -> DataFrame:
    """Bitmap blocks with a bit set for each length and prefix hash that two texts share."""
    norm = normalised(text)
    keys = docs.select(F.length(norm).alias("size"), F.xxhash64(F.substring(norm, 1, PREFIX_CHARS)).alias("prefix"))
    by_prefix = keys.groupBy("size", "prefix").agg(F.count(F.lit(1)).alias("n"))
    shared = by_prefix.where("n > 1").select(_slot(F.col("size"), F.col("prefix")).alias("slot"))
    return shared.groupBy(F.expr("slot div 32768").alias("block")).agg(
        F.bitmap_construct_agg(F.expr("slot % 32768")).alias("bits")
    )


def _is_marked(bits: Column, slot: Column) -> Column:
    """Whether the slot's bit is set in its block; a missing block has none."""
    bit = slot % 32768
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical with each run of white space replaced by
    one space. The row with the smallest id stays (null counts as largest); rows
    that repeat both id and text are all marked as kept, as ids are taken to be
    unique. A null text is an empty one. text_sha256 is null for texts whose length
    and prefix already set them apart, unless hash_all asks for every hash. Other
    columns aren't read, whatever their names.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    marks = _shared_keys(source, "_text")
    norm = normalised("_text")
    rows = source.select("doc_id", norm.alias("norm")).withColumn(
        "slot", _slot(F.length("norm"), F.xxhash64(F.substring("norm", 1, PREFIX_CHARS)))
    )
    rows = rows.join(F.broadcast(marks), F.expr("slot div 32768") == F.col("block"), "left")
    rows = rows.select("doc_id", "norm", _is_marked(F.col("bits"), F.col("slot")).alias("marked"))
    read = F.lit(True) if hash_all else F.col("marked")
    hashes = stored(
        rows.select("doc_id", "marked", F.when(read, F.unhex(F.sha2(F.col("norm"), 256))).alias("sha")), "text-hashes"
    )
    groups = (
        hashes.where("marked")
        .groupBy("sha")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    # texts that length and prefix set apart stay out of the join, where those without a hash would share one key
    alone = hashes.where("not marked").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return (
        hashes.where("marked").join(groups, "sha", "left")
        .unionByName(alone.select("sha", "doc_id", "marked", "keep_id", "group_size"))
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents less all exact copies but the first of each group, columns unchanged."""
    gone = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which exact copy of each document stays, with every text's hash."""
    return exact_duplicates(documents(spark, data_dir), hash_all=True)
