"""Find stretches of words that repeat with a period, and collapse them.

A run is a stretch in which words ``period`` apart are always equal, and that
no neighbouring word continues. Menus, tables and stuck generators leave such
runs in texts.

Runs are found by catching squares. A catcher stands on every completed block
of 2, 4, 8, ... words and waits for the words after it to repeat the block. One
that does so at a distance tells the period of a square; squares of the same
period merge into their run. All words that reach a catcher are compared with
it in one array operation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import map_arrow

LEAST_WORDS = 6
LEAST_EXPONENT = 4
SCHEMA = ("doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _stretches(numbers: np.ndarray, period: int) -> list[tuple[int, int]]:
    """Start and length of every long enough run of this period, whether or not a smaller one fits too."""
    same = np.r_[False, numbers[period:] == numbers[:-period], False]
    edges = np.flatnonzero(same[1:] != same[:-1])
    lengths = edges[1::2] - edges[::2] + period
    kept = lengths >= max(LEAST_WORDS, LEAST_EXPONENT * period)
    return list(zip(edges[::2][kept].tolist(), lengths[kept].tolist()))


def word_runs(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start and period.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_EXPONENT`` periods. In
    the first three of its periods there is a whole block of about the
    period's size, whose copy one period later is in the run as well. So the
    catchers of blocks of ``size`` words cover periods from (2 * size - 1) / 3
    up to those of the next size.
    """
    total, size = len(numbers), 2
    found: dict[tuple[int, int], int] = {}
    # How far the farthest known run over each word reaches, and its period.
    reach, inside = np.zeros(total + 1, dtype=np.int64), np.ones(total + 1, dtype=np.int64)
    # The hash of the block that starts at each word; equal hashes are checked word by word below.
    hashes = numbers.astype(np.uint64) * _FACTOR + np.uint64(1)
    hashes = hashes[:-1] * _FACTOR + (hashes[1:] ^ (hashes[1:] >> np.uint64(29)))
    while (least := -(-(2 * size - 1) // 3)) * LEAST_EXPONENT <= total:
        most = min(-(-(4 * size - 1) // 3) - 1, total // LEAST_EXPONENT)
        blocks = hashes[::size]
        padded = np.r_[hashes, np.zeros(most + size, dtype=np.uint64)]
        later = np.lib.stride_tricks.as_strided(padded[least:], (len(blocks), most - least + 1), (8 * size, 8))
        block, shift = np.nonzero(later == blocks[:, None])
        if len(block):
            start, period = block * size, shift + least
            known = (reach[start] >= start + period + size) & (period % inside[start] == 0)
            for one in np.unique(period[~known & (start + period < len(hashes))]).tolist():
                for at, length in _stretches(numbers, one):
                    if (at, length) not in found:
                        found[at, length] = one
                        part = slice(at, at + length)
                        inside[part] = np.where(reach[part] < at + length, one, inside[part])
                        reach[part] = np.maximum(reach[part], at + length)
        if len(hashes) <= size:
            break
        hashes = hashes[:-size] * _FACTOR + (hashes[size:] ^ (hashes[size:] >> np.uint64(29)))
        size *= 2
    return sorted((at, length, period) for (at, length), period in found.items())


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text's words, and the text with one period left of each, joined by single spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
    runs = word_runs(numbers) if len(words) >= LEAST_WORDS else []
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of every document.

    Words end at ASCII white space and are numbered from 0. ``runs`` lists each
    run's ``start``, ``length`` and smallest ``period`` by start and period;
    runs may overlap. ``collapsed`` leaves out every word that some run holds
    after its first period. A text that is null or has no word has no runs and
    collapses to an empty one. Repeated rows come back as often as they went
    in, and other columns aren't read.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, texts = zip(*map(collapse, batch.column("text").to_pylist())) if batch.num_rows else ((), ())
        listed = [[{"start": s, "length": n, "period": p} for s, n, p in some] for some in runs]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "runs": pa.array(listed, kind),
                                "collapsed": pa.array(texts, pa.string())})

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, SCHEMA)
