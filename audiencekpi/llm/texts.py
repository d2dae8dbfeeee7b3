"""Helpers shared by the corpus operators: stage tables and passing texts to Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.session import work_folder

#: Text bytes handled at once inside a task; a longer text is handled alone.
CHUNK_BYTES = 8 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared working folder and read it back: later steps neither recompute it nor
    depend on the executors that made it."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even where ids are null or repeated; rows equal in both are interchangeable."""
    return F.xxhash64(F.col(id_col), F.length(text_col), F.col(text_col))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches so that each holds about size bytes of text, given as UTF-8 bytes."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary() if pa.types.is_string(batch.column(column).type) else pa.large_binary())
        values, start, held = [], 0, 0
        for at, value in enumerate(texts):
            value = value.as_py()
            values.append(value)
            held += len(value or b"")
            if held >= size:
                yield batch.slice(start, at + 1 - start), values
                values, start, held = [], at + 1, 0
        if values:
            yield batch.slice(start), values
    pa.default_memory_pool().release_unused()  # the process waits for its next task, maybe of another step


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...], new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch without the dropped columns, followed by the new ones."""
    kept = [name for name in batch.schema.names if name not in drop]
    return pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *new.values()], names=[*kept, *new])


def map_batches(df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    return df.mapInArrow(func, schema)


def id_type(df: DataFrame, id_col: str) -> str:
    return df.schema[id_col].dataType.simpleString()


def shared(spark: SparkSession, value: object):
    """Broadcast a value whose size the caller has bounded."""
    return spark.sparkContext.broadcast(value)
