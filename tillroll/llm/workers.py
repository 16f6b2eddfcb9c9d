"""Helpers for operators whose core runs in Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ROWS_AT_ONCE = 500


def importable(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it.

    On a cluster install the package on the executors or pass it with
    ``--py-files``; a path that they lack is ignored.
    """
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*paths, home])


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to slices of each partition's rows, in order.

    Slices are short, so that whole long texts and what is made of them never
    pile up in a worker.
    """
    importable(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield function(batch.slice(start, ROWS_AT_ONCE))

    return df.mapInArrow(run, schema)


def integer_lists(parts: list[bytes]) -> pa.ListArray:
    """One Arrow list of int32 values for each buffer of little-endian 32-bit integers."""
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))


def list_buffers(column: pa.ListArray) -> list[np.ndarray]:
    """The int32 values of each list, without copying them; a null list is empty."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
