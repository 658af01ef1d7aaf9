"""Global numbering in a sort order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrotrends.session import materialize


def in_ranges(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``_pid``: the number of each row's range in ascending ``order``; ranges hold about equally many rows.

    There are as many ranges as the session's shuffle partitions. The result is
    materialised, so that the sampled range boundaries are fixed.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).transform(materialize)


def dense_positions(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ascending ``order``.

    Rows are dealt to ranges of the order columns; every range numbers its own
    rows, and a count summary (one row per range) supplies the offsets. The
    order columns must identify a row.
    """
    ranged = in_ranges(df, order, partitions)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w_off = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(w_in))
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_rn")).cast("long")).drop("_pid", "_rn", "_off")
