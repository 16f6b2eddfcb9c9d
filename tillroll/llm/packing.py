"""Pack documents into training sequences by length patterns."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.word_tokens import word_tokenizer
from tillroll.llm.workers import ROWS_AT_ONCE, importable
from tillroll.session import materialize

SEQUENCE_TOKENS = 1024
FIT_STEPS = 300
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each tokenized document (with ``end_id`` at its end) into pieces of at most ``size`` tokens.

    Only longer documents are cut; all their pieces but the first are full.
    ``ids_crc32`` lets a loader verify the ids of a piece. ``place`` numbers
    the pieces of one length within a task's ``part``.
    """
    importable(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), np.zeros(size + 1, int)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some, rows = batch.slice(at, ROWS_AT_ONCE), []
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encode(some.column("text").to_pylist())):
                    ids = memoryview(ids + end)
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        stop = start + ((total - start) % size or size)
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]), part,
                                     seen[stop - start]))
                        seen[stop - start] += 1
                        start, piece = stop, piece + 1
                columns = zip(("doc_id", "piece", "start", "length", "ids_crc32", "part", "place"), zip(*rows))
                kinds = {"piece": pa.int32(), "part": pa.int32()}
                yield pa.record_batch({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


class Slots(NamedTuple):
    """Where pieces go: from ``key`` on, the pieces of a length take one sequence after another."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _patterns(size: int) -> np.ndarray:
    """Every way to fill a sequence with one to three lengths, largest first; 0 pads a row."""
    a, b = np.meshgrid(np.arange(1, size + 1), np.arange(size), indexing="ij")
    c = size - a - b
    fit = (c >= 0) & (a >= b) & (b >= c)
    return np.stack([a[fit], b[fit], c[fit]], axis=1)[::-1]


def _fit(patterns: np.ndarray, wanted: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Repeats >= 0 of each pattern whose lengths add up to ``wanted`` as nearly as least squares allow.

    Multiplicative steps keep every repeat non-negative and never raise the
    squared error. Patterns with a length that doesn't occur stay at zero.
    """
    def gathered(values: np.ndarray) -> np.ndarray:
        return values[patterns].sum(axis=1)

    width = len(wanted)
    wanted = np.r_[0.0, wanted[1:]]
    repeats = np.where((wanted[patterns] > 0) | (patterns == 0), 1.0, 0.0).prod(axis=1)
    target = gathered(wanted)
    for _ in range(steps):
        made = sum(np.bincount(patterns[:, i], weights=repeats, minlength=width) for i in range(3))
        made[0] = 0.0
        repeats *= target / np.maximum(gathered(made), 1e-12)
    return repeats


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack a histogram of lengths, longest first, each into the fullest sequences that have room."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for space in range(length, size):
            while count and room.get(space):
                pattern, times = room[space].pop()
                # as many of this length as one sequence takes
                each = min(space // length, count)
                used = min(times, count // each)
                if used < times:
                    room[space].append((pattern, times - used))
                room.setdefault(space - each * length, []).append((pattern + (length,) * each, used))
                count -= used * each
        each = size // length
        for times, copies in ((count // each, each), (1, count % each)):
            if times and copies:
                room.setdefault(size - copies * length, []).append(((length,) * copies, times))
    return [group for groups in room.values() for group in groups]


def plan(histogram: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with how often it is used; together they use up the histogram.

    ``histogram[n]`` counts the pieces of n tokens. Repeats of exact patterns
    are fitted to it and rounded so that their running sum stays right; what
    they leave is packed by best fit. The plan's size depends on ``size``
    alone, however many pieces there are.
    """
    left = histogram.astype(np.int64).copy()
    patterns = _patterns(size)
    running = np.floor(np.cumsum(_fit(patterns, left)) + 0.5).astype(np.int64)
    chosen = []
    for pattern, times in zip(patterns.tolist(), np.diff(np.r_[0, running]).tolist()):
        if not times:
            continue
        lengths = tuple(n for n in pattern if n)
        times = min(times, *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            for n in lengths:
                left[n] -= times
            chosen.append((lengths, times))
    return chosen + _best_fit(left, size)


def slots(chosen: list[tuple[tuple[int, ...], int]], size: int = SEQUENCE_TOKENS) -> Slots:
    """Number a plan's sequences and hand their places to the pieces of each length, in order."""
    taken, rows, sequence = [0] * (size + 1), [], 0
    for lengths, times in chosen:
        offset = 0
        for n in lengths:
            rows.append(((n << 48) + taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return Slots(table[:, 0], table[:, 1], table[:, 2])


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the patterns allow.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` for each piece (see ``pieces``). A null
    text is one end id. Repeated rows and rows without ``doc_id`` are packed
    like any other; an empty table gives no rows.

    Only the histogram of lengths, with at most ``size`` numbers, reaches the
    driver. Pieces are numbered within their task first, so one common length
    is never sorted or gathered in one place.
    """
    cut = materialize(pieces(docs, tokenizer_path, end_id, size))
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, count in cut.groupBy("length").count().collect():
        histogram[length] = count
    where = slots(plan(histogram, size), size)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            key = (rows["length"].to_numpy() << 48) + rows.pop("rank").to_numpy()
            slot = np.searchsorted(where.key, key, side="right") - 1
            yield rows.assign(sequence_id=where.sequence[slot] + key - where.key[slot], offset=where.offset[slot])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (cut.groupBy("part", "length").count()
              .select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    ranked = cut.join(counts, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")
