"""From raw documents to packed training sequences, in stages that each write a table.

Every stage is a function of (spark, docs, data_dir) that returns a DataFrame. run()
writes each one's rows to the shared folder and hands them to the next, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzewing.llm.exact_dedup import without_exact_copies
from bronzewing.llm.near_duplicates import without_near_copies
from bronzewing.llm.packing import pack, tokenizer_file
from bronzewing.llm.repeated_passages import without_repeated_passages
from bronzewing.llm.tables import documents, stored
from bronzewing.llm.toxicity import THRESHOLD, trained_model, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are likely to be toxic."""
    return without_toxic(docs, trained_model(spark, data_dir), THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages from all documents but the first that has them."""
    return without_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut each document's token ids into sequences of power-of-two lengths."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
