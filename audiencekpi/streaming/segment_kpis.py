"""Per-segment KPIs kept current from a stream of behaviour rows.

Each micro-batch gives per-segment changes: what its rows add to the totals, and which profiles are active for the
first time. Spark's streaming state remembers the profiles seen so far, so the work of a batch follows the batch and
not the history. The changes are added to the running totals of the batch before and the per-segment table is
replaced; readers always find a complete one.

The checkpoint records which input each batch covered and what was seen before it. After a stop the unfinished batch
is replayed with the same rows, and its totals are written over, so nothing is lost or counted twice. Late and
back-filled rows simply come in a later batch; with no time window every row counts, so the final table equals the
batch result over the whole input.

Totals hold for the members they were made with. When membership changes, start again with a new state folder. For
very many profiles, let the session keep streaming state in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audiencekpi.operators import metrics as met
from audiencekpi.operators.membership import INDEX, SEGMENTS, sized_broadcast
from audiencekpi.sources import sinks
from audiencekpi.sources.versions import replace_table
from audiencekpi.specs import Metric, TimeWindow

#: Aggregates of which a segment's total is the sum over its members' rows.
ADDITIVE = ("count", "sum")
#: Profiles that are active, or have a value, for the first time.
ACTIVE, VALUED = "new_active", "new_valued"


def profile_changes(rows: DataFrame, metric: Metric, window: TimeWindow | None = None, as_of=None) -> DataFrame:
    """What a stream's rows change: a row with its value for each qualifying one, and one more with a mark each
    time a profile is active, or has a value, for the first time."""
    kept = met.metric_rows(rows, metric, window, as_of)
    values = met.value_columns(metric)[1:]
    has_value = F.coalesce(*(F.col(v).cast("double") for v in values)).isNotNull()
    first = lambda some, mark: some.select("key").dropDuplicates(["key"]).withColumn(mark, F.lit(1))
    changes = kept.select("key", *values).unionByName(first(kept, ACTIVE), allowMissingColumns=True)
    # A count is a value in itself: every active profile has one.
    return changes if metric.agg == "count" else changes.unionByName(first(kept.where(has_value), VALUED), allowMissingColumns=True)


def segment_changes(changes: DataFrame, sets: DataFrame, key: str) -> DataFrame:
    """The changes summed up per segment, by way of one row per profile of the batch."""
    columns = [c for c in changes.columns if c != "key"]
    sums = [F.sum(c).alias(c) for c in columns]
    per_profile = changes.where("key IS NOT NULL").groupBy(F.col("key").alias(key)).agg(*sums)
    return per_profile.join(sets.select(key, SEGMENTS), key).select(F.explode(SEGMENTS).alias(INDEX), *columns).groupBy(INDEX).agg(*sums)


def start_segment_kpi_stream(
    spark: SparkSession,
    rows: DataFrame,
    sets: DataFrame,
    segments: DataFrame,
    segment_count: int,
    metric: Metric,
    state: str,
    output: str,
    window: TimeWindow | None = None,
    as_of=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``rows`` (a streaming DataFrame of the metric's source table).

    ``state`` holds the streaming checkpoint and the running totals; ``output`` is the per-segment table, to be read
    with ``read_current``. Starting again with the same folders goes on after the last finished batch. Only
    aggregates that add up (``ADDITIVE``) are supported.
    """
    if metric.agg not in ADDITIVE:
        raise ValueError(f"streaming supports {', '.join(ADDITIVE)}, not {metric.agg!r}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        totals = segment_changes(batch, sets, metric.join_key)
        if batch_id:
            totals = totals.unionByName(batch.sparkSession.read.parquet(f"{state}/totals/batch={batch_id - 1}"))
            totals = totals.groupBy(INDEX).agg(*(F.sum(c).alias(c) for c in totals.columns if c != INDEX))
        path = f"{state}/totals/batch={batch_id}"
        sinks.write_overwrite(totals, path)
        kpis = met.kpis_of_totals(batch.sparkSession.read.parquet(path), metric, ACTIVE, ACTIVE if metric.agg == "count" else VALUED)
        tags = sized_broadcast(segments.select(INDEX, "ps_name", "segment_id", "segment_name"), segment_count)
        replace_table(met.single_metric_kpis(kpis.join(tags, INDEX), metric), output)

    changes = profile_changes(rows, metric, window, as_of)
    writer = changes.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over a folder (optionally only files matching ``file_glob``);
    files are taken in arrival order, at most so many files or bytes (not both) in a batch, but at least one file."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)
