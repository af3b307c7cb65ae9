"""Tables written once to the shared folder, so that later steps neither recompute nor lose them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from artvet.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the session's shared checkpoint folder; it goes when the application ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    This cuts the lineage: an executor lost later costs no recomputation of
    what stands before it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
