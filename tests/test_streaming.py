"""Per-segment KPIs from a stream: a stop and restart neither loses nor double-counts rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from audiencekpi.operators import metrics as met
from audiencekpi.sources.versions import read_current
from audiencekpi.specs import Metric
from audiencekpi.streaming.segment_kpis import file_stream, start_segment_kpi_stream

METRICS = [Metric("pageviews", "rows", "count", "1"), Metric("spend", "rows", "sum", "amount"), Metric("cheap", "rows", "count", "amount", "WHERE time < 250")]
SCHEMA = "canonical_id string, time bigint, amount string"
BATCHES = [
    [("a", 100, "1.005"), ("b", 100, "n/a"), (None, 100, "7")],
    [("a", 200, "2"), ("a", 200, "2"), ("z", 300, "5"), ("d", 1, None)],  # a repeated row counts twice; z is not a member
    [("c", 50, "1" + "0" * 30), ("b", 10, "4.5")],  # late rows; b has its first value
    [("z", 1, "1")],
]


@pytest.mark.parametrize("metric", METRICS, ids=lambda m: m.name)
def test_stream_resumes_and_matches_batch(spark, scratch_dir, metric):
    segs = spark.createDataFrame([(i, "P", str(i), f"S{i}") for i in range(4)], "segment_index int, ps_name string, segment_id string, segment_name string")
    sets = spark.createDataFrame([("a", "a", [0]), ("b", "b", [0, 1]), ("c", "c", [1]), ("d", "d", [2])], "canonical_id string, cdp_customer_id string, segments array<int>")
    landing, state, out = (f"{scratch_dir}/{name}" for name in ("landing", "state", "out"))
    columns = ["segment_id", *(f"{metric.name}_{k}" for k in ("uniques", "total", "average"))]

    def land(i):
        pq.write_table(pa.table({"canonical_id": [r[0] for r in BATCHES[i]], "time": pa.array([r[1] for r in BATCHES[i]], pa.int64()), "amount": pa.array([r[2] for r in BATCHES[i]], pa.string())}), f"{landing}/part{i}.parquet")

    def run():
        stream = file_stream(spark, landing, SCHEMA, max_files_per_trigger=1)
        start_segment_kpi_stream(spark, stream, sets, segs, 4, metric, state, out).awaitTermination()
        return sorted(map(tuple, read_current(spark, out).select(columns).collect()))

    def whole(upto):
        rows = spark.createDataFrame([r for b in BATCHES[:upto] for r in b], SCHEMA)
        wide = met.segment_metrics(sets, met.profile_metrics({"rows": rows}, [metric]), [metric], segs, 4)
        return sorted(map(tuple, wide.where(F.col(columns[1]).isNotNull()).select(columns).collect()))

    os.makedirs(landing)
    land(0)
    assert run() == whole(1)
    land(1)
    land(2)
    land(3)
    assert run() == whole(4)  # a restart picks up where the checkpoint left off
    assert run() == whole(4)  # nothing new: the table stays the same
    # A batch without members changes no total, and a replayed batch writes over its own totals.
    assert sorted(os.listdir(f"{state}/totals")) == [f"batch={i}" for i in range(4)]


def test_small_files_share_a_batch(spark, scratch_dir):
    for i in range(6):
        os.makedirs(f"{scratch_dir}/landing", exist_ok=True)
        pq.write_table(pa.table({"n": [i]}), f"{scratch_dir}/landing/part{i}.parquet")
    size = os.path.getsize(f"{scratch_dir}/landing/part0.parquet")
    for limit, expected in ((100 * size, [6]), (3 * size, [3, 3]), (1, [1] * 6)):
        batches = []
        stream = file_stream(spark, f"{scratch_dir}/landing", "n bigint", max_bytes_per_trigger=limit)
        stream.writeStream.foreachBatch(lambda batch, _: batches.append(batch.count())).option("checkpointLocation", f"{scratch_dir}/state-{limit}").trigger(availableNow=True).start().awaitTermination()
        assert batches == expected


def test_only_additive_metrics_stream(spark):
    with pytest.raises(ValueError):
        start_segment_kpi_stream(spark, None, None, None, 0, Metric("m", "rows", "max", "amount"), "", "")
