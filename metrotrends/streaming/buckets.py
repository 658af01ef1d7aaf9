"""A table kept in hash buckets: a batch writes a new version of the buckets that it changes and leaves all others alone.

A version is the partition ``bucket=<b>/batch_id=<n>``, so a replayed batch replaces
its own output. Readers take the latest version of each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.session import materialize

BUCKETS = 64


def bucket(key) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def buckets_of(keys: DataFrame) -> DataFrame:
    """The distinct buckets (at most ``BUCKETS``) that the keys in the only column of ``keys`` fall in."""
    return materialize(keys.select(bucket(keys.columns[0])).distinct())


def read_buckets(spark: SparkSession, path: str, key: str, only: DataFrame | None = None, before: int | None = None) -> DataFrame:
    """The current rows, of the buckets in ``only``, as they were before batch ``before``."""
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    last = rows.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    if only is not None:
        last = last.join(F.broadcast(only), "bucket")
    return rows.join(F.broadcast(last), ["bucket", "batch_id"]).filter(F.col(key).isNotNull()).drop("bucket", "batch_id")


def write_buckets(rows: DataFrame, path: str, key: str, changed: DataFrame, batch_id: int) -> None:
    """Writes the buckets in ``changed``, of which ``rows`` holds all rows. A row without a key keeps an emptied bucket."""
    out = rows.withColumn("bucket", bucket(key)).unionByName(changed, allowMissingColumns=True)
    (out.withColumn("batch_id", F.lit(batch_id)).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(path))
