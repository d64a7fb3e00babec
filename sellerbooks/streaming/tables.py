"""Stored warehouse tables that are updated in place.

A table is a folder of Parquet files in buckets, decided by the hash of a few key columns.  An update
reads and rewrites the buckets that its rows fall into, with Spark's dynamic partition overwrite;
the others stay as they are.  Two updates of one table must not run at the same time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting with the number of buckets.  A warehouse keeps the number it was created with; about one
#: per gigabyte of the largest table keeps updates small.
BUCKETS_SETTING, BUCKETS = "spark.sellerbooks.buckets", "16"

APPLIED = (
    "applied_at timestamp, applied_pull long, is_stored boolean, "
    "creation_user string, creation_date timestamp, latest_user string, latest_update timestamp"
)


class Table(NamedTuple):
    """Name, key and declared columns of a stored table; ``spread`` decides a row's bucket."""

    name: str
    key: list[str]
    columns: str
    spread: list[str]

    def bucket(self, spark: SparkSession) -> Column:
        buckets = int(spark.conf.get(BUCKETS_SETTING, BUCKETS))
        return F.pmod(F.xxhash64(*self.spread), F.lit(buckets)).cast("int")

    def read(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """All rows with their ``bucket``; none before the first update."""
        schema = f"{self.columns}, bucket int"
        try:
            return spark.read.schema(schema).parquet(f"{warehouse}/{self.name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def update(self, warehouse: str, touched: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the stored rows of all buckets that ``touched`` falls into by what ``merge`` makes of them."""
        spark = touched.sparkSession
        buckets = [row.bucket for row in touched.select(self.bucket(spark).alias("bucket")).distinct().collect()]
        if not buckets:
            return
        stored = self.read(spark, warehouse)
        names = [name for name in stored.columns if name != "bucket"]
        merged = merge(stored.where(F.col("bucket").isin(buckets)).drop("bucket"))
        (merged.select(*names, self.bucket(spark).alias("bucket"))
         .hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{warehouse}/{self.name}"))
