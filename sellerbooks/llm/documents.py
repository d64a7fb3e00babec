"""The table of documents that the jobs of this package read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Jobs read these columns alone, so any others, whatever their names, neither matter nor survive.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet").select(*COLUMNS)
