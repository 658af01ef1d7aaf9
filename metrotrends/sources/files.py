"""Reading trees of many small files from the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from metrotrends.sinks.files import _filesystem, resolve_root

FILES_A_BATCH = 1000


def read_text_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """(path, content) of every file below ``root`` whose name ends in ``suffix``.

    Spark's own reader lists all files on the driver and counts each as megabytes,
    so that a task gets only a few. Here the driver lists the folders directly
    below ``root``, and tasks list and read what lies in them.
    """
    from pyarrow import fs

    root = resolve_root(spark, root)
    filesystem, base = _filesystem(root)
    top = [(f.path,) for f in filesystem.get_file_info(fs.FileSelector(base))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = _filesystem(root)
        found: list[tuple[str, str]] = []
        for entry in filesystem.get_file_info([path for batch in batches for path in batch["path"]]):
            inside = filesystem.get_file_info(fs.FileSelector(entry.path, recursive=True)) if entry.type == fs.FileType.Directory else [entry]
            for file in inside:
                if file.type == fs.FileType.File and file.path.endswith(suffix) and not file.base_name.startswith((".", "_")):
                    with filesystem.open_input_stream(file.path) as stream:
                        found.append((file.path, stream.read().decode("utf-8")))
                if len(found) == FILES_A_BATCH:
                    yield pd.DataFrame(found, columns=["path", "content"])
                    found = []
        yield pd.DataFrame(found, columns=["path", "content"])

    tasks = max(int(spark.sparkContext.defaultParallelism), int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return spark.createDataFrame(top, "path string").repartition(tasks).mapInPandas(run, "path string, content string")
