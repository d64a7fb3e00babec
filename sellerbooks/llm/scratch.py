"""Tables written between steps, in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession) -> str:
    """Folder for this session's intermediate tables, below ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it then uses a temporary folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="sellerbooks-")
        spark.conf.set("spark.checkpoint.dir", shared)
    return shared.rstrip("/")


def written(table: DataFrame) -> DataFrame:
    """The same rows, written once as Parquet and read back, so that later steps don't derive them again.

    A lost executor takes no part of the table with it. The files go when the application ends.
    """
    spark = table.sparkSession
    path = f"{scratch_folder(spark)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(table.schema).parquet(path)
