"""Tables that are replaced while others read them.

A table is a folder of versions. A new version is written beside the old ones and counts only once it is complete,
so readers always find a whole table, and those who opened an earlier version can go on reading it. Nothing is
removed here: leave old versions to the storage's own clean-up, which must spare the last.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Written by Spark as the last file of a complete table.
COMPLETE = "_SUCCESS"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = sorted(status.getPath().getName() for status in files.listStatus(folder) if status.isDirectory())
    marker = lambda name: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/{COMPLETE}")
    return [name for name in names if files.exists(marker(name))]


def current_path(spark: SparkSession, path: str) -> str | None:
    """The folder of the table's last complete version, or None if there is none yet."""
    names = _versions(spark, path)
    return f"{path}/{names[-1]}" if names else None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table as last replaced."""
    found = current_path(spark, path)
    if found is None:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(found)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` by ``df``, which may read the version before, and return it as stored."""
    spark, path = df.sparkSession, path.rstrip("/")
    names = _versions(spark, path)
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    version = f"{path}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(version)
    return spark.read.schema(df.schema).parquet(version)
