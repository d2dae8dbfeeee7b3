"""Writers and readers for the tables a run keeps.

Every table is Parquet at a path the caller chooses. Overwrites are whole-table except
the history, which is partitioned by ``event_date`` and rewritten one day at a time
(dynamic partition overwrite), so a rerun of a day replaces that day and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencekpi.operators.history import history_order


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and modification time of a table; a replaced or extended table differs."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a run's snapshot into the history, one partition per ``event_date``.

    The first run creates the table. Only the days present in ``snapshot`` are replaced
    (dynamic partition overwrite), so a rerun of the same day leaves one copy of it.
    """
    (
        snapshot.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history with columns of every run merged (new metrics appear as nulls in older
    days) and ``event_date`` back as ``yyyy-MM-dd`` text, first among the columns."""
    df = spark.read.option("mergeSchema", "true").option("basePath", path).parquet(path)
    if "event_date" in df.columns and not isinstance(df.schema["event_date"].dataType, T.StringType):
        df = df.withColumn("event_date", F.date_format(F.col("event_date"), "yyyy-MM-dd"))
    return df.select(history_order(df.columns))


_BI_TYPES = {"bigint": T.LongType(), "float": T.DoubleType(), "text": T.StringType(), "date": T.DateType()}


def conform_export(df: DataFrame, overrides: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Cast a table to BI-friendly types.

    Integers stay integers, doubles stay doubles, arrays and structs become JSON text and
    other types are unchanged. Per-column ``overrides`` (``{"date": [...], "text": [...],
    "float": [...], "bigint": [...]}``) then win, applied in the order date, text, float,
    bigint; unreadable values become null.
    """
    overrides = {k: list(v) for k, v in (overrides or {}).items()}
    chosen: dict[str, str] = {}
    for kind in ("date", "text", "float", "bigint"):
        for c in overrides.get(kind, []):
            chosen.setdefault(c, kind)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = chosen.get(field.name)
        if kind == "date":
            if isinstance(field.dataType, T.StringType):
                c = F.try_to_date(c, "yyyy-MM-dd")
            else:
                c = c.try_cast("date")
        elif kind == "text":
            c = F.to_json(c) if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)) else c.cast("string")
        elif kind in ("float", "bigint"):
            c = c.try_cast(_BI_TYPES[kind])
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(field.dataType, T.FloatType):
            c = c.cast("double")
        cols.append(c.alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Relation:
    """A declared join between two exported tables; ``right_keys`` where the right table names its keys otherwise."""

    left: str
    right: str
    keys: tuple[str, ...]
    right_keys: tuple[str, ...] | None = None


def join_relations(tables: Mapping[str, DataFrame], base: str, relations: Sequence[Relation]) -> DataFrame:
    """Chain left joins from ``base`` along the declared relations.

    The right side is reduced to one row per key first (its first row by the other
    columns), so a relation never multiplies the base rows; right-side columns that clash
    with columns already present are prefixed with the table name.
    """
    out = tables[base]
    for rel in relations:
        keys = list(rel.keys)
        named = dict(zip(rel.right_keys or rel.keys, keys))
        right = tables[rel.right]
        # A right-hand column that has the name of a left-hand key, but is none, gives way to it.
        right = right.select(*(F.col(c).alias(named.get(c, f"{rel.right}_{c}" if c in keys else c)) for c in right.columns))
        rest = [c for c in right.columns if c not in keys]
        if rest:
            first = F.min_by(F.struct(*rest), F.struct(*rest))
            right = right.groupBy(*keys).agg(first.alias("_r")).select(*keys, "_r.*")
        renamed = [F.col(c).alias(f"{rel.right}_{c}" if c in out.columns else c) for c in rest]
        out = out.join(right.select(*keys, *renamed), keys, "left")
    return out


def check_relations(tables: Mapping[str, DataFrame], relations: Sequence[Relation]) -> DataFrame:
    """Per relation on one key: left rows, null, unmatched and repeated keys, and the rows a left join would give.

    Both sides are counted per key first, so a frequent key is one row when the sides meet.
    """
    found = None
    for rel in relations:
        (left_key,), (right_key,) = rel.keys, rel.right_keys or rel.keys
        left = tables[rel.left].groupBy(F.col(left_key).alias("key")).agg(F.count("*").alias("n"))
        right = tables[rel.right].where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("key")).agg(F.count("*").alias("m"))
        total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
        counts = left.join(right, "key", "full").agg(
            total(F.col("n")).alias("left_rows"),
            total(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
            total(F.when(F.col("key").isNotNull() & F.col("m").isNull(), F.col("n"))).alias("unmatched_rows"),
            F.count_if(F.col("m") > 1).alias("repeated_keys"),
            total(F.col("n") * F.coalesce("m", F.lit(1))).alias("joined_rows"))
        names = {"left_table": rel.left, "left_key": left_key, "right_table": rel.right, "right_key": right_key}
        row = counts.select(*(F.lit(value).alias(name) for name, value in names.items()), *counts.columns)
        found = row if found is None else found.unionByName(row)
    return found
