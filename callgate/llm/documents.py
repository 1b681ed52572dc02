"""Reading the corpus tables, and columns that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text column, with NULL as the empty text."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: CRC-32 of its id's digits."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that working columns beside
    it cannot clash with the caller's column names."""
    return F.struct(*[docs[f"`{name.replace('`', '``')}`"] for name in docs.columns])


def unpacked(df: DataFrame, row: str = "row") -> DataFrame:
    return df.select(f"{row}.*")
