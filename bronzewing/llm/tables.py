"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.jobs import fresh_folder, table

__all__ = ["stored", "table", "text_or_empty"]


def stored(df: DataFrame, kind: str) -> DataFrame:
    """The rows of df, written once to the shared folder and read back from there.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(col: str) -> Column:
    """The text column, null read as the empty text."""
    return F.coalesce(F.col(col), F.lit(""))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents."""
    return table(spark, data_dir, "documents")
