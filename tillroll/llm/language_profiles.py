"""Identify languages by the rank order of their most frequent letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.workers import importable, map_arrow

PROFILE_GRAMS = 300
UNKNOWN = "und"

# Profiles settle early; this many documents of each language are enough to learn one.
TRAINING_DOCS = 2000

# Up to three code points of 21 bits make one n-gram; EDGE stands for a word's ends.
BITS, EDGE = 21, ord("_")

# Characters counted at once, up to the end of their last word.
SLICE = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool, count=0x110000)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters in a whole text, ascending, and how often each occurs.

    A word's ends count as letters, but no n-gram reaches over them. So long
    texts are counted in slices that end between two words.
    """
    text, parts, start = text or "", [], 0
    while start < len(text) or not parts:
        end = min(start + SLICE, len(text))
        while end < len(text) and text[end].isalpha():
            end += 1
        parts.append(_count_slice(text[start:end]))
        start = end
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([grams for grams, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([times for _, times in parts]), len(grams)).astype(np.int64)


def _count_slice(text: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    letter = np.r_[False, _letters()[points], False]
    points = np.where(letter, np.r_[0, points, 0], EDGE)
    kept = letter | np.r_[True, letter[:-1]]  # one edge between two words
    points, letter = points[kept], letter[kept]
    if not letter.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    pairs = points[:-1] << BITS | points[1:]
    triples = (pairs[:-1] << BITS | points[2:])[letter[1:-1]]
    return np.unique(np.concatenate([points[letter], pairs[letter[:-1] | letter[1:]], triples]), return_counts=True)


def ranked(grams: np.ndarray, times: np.ndarray, most: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams; equally frequent ones in ascending order."""
    return grams[np.argsort(-times, kind="stable")[:most]]


def learn_profiles(labelled: DataFrame, most_docs: int = TRAINING_DOCS) -> dict[str, list[int]]:
    """The ranked n-grams of each language in ``lang``, from ``text``.

    About ``most_docs`` documents of each language are read, chosen by the
    hash of ``doc_id``; all of them where there are fewer. Rows without text or language teach
    nothing, nor do those labelled ``und``, whose language nobody knows. A profile has at most ``PROFILE_GRAMS`` n-grams, so all of them
    fit the driver.
    """
    importable(labelled.sparkSession)
    rows = labelled.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    rows = rows.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    sizes = dict(rows.groupBy("lang").count().collect())
    if not sizes:
        return {}
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), size) < most_docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for lang, texts in docs.groupby("lang")["text"]:
                grams, times = zip(*map(count_grams, texts))
                counted = pd.DataFrame({"gram": np.concatenate(grams), "times": np.concatenate(times)})
                yield counted.groupby("gram", as_index=False).sum().assign(lang=lang)[["lang", "gram", "times"]]

    counts = (chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    by_times = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    top = counts.withColumn("place", F.row_number().over(by_times)).where(F.col("place") <= PROFILE_GRAMS)
    profiles: dict[str, list[int]] = {}
    for lang, gram, _ in sorted(top.select("lang", "gram", "place").collect(), key=lambda r: (r[0], r[2])):
        profiles.setdefault(lang, []).append(gram)
    return profiles


class Profiles:
    """Learned profiles, ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.order = [np.argsort(profiles[lang], kind="stable") for lang in self.langs]
        self.grams = [np.array(profiles[lang], dtype=np.int64)[order] for lang, order in zip(self.langs, self.order)]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is least out of place, and how well it fits from 0 to 1."""
        grams = ranked(*count_grams(text))
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        far = []
        for known, order in zip(self.grams, self.order):
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            moved = np.abs(order[at] - np.arange(len(grams)))
            far.append(int(np.where(known[at] == grams, moved, PROFILE_GRAMS).sum()))
        best = int(np.argmin(far))
        return self.langs[best], 1 - far[best] / (PROFILE_GRAMS * len(grams))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Ties go to the first language in
    alphabetical order. Other columns aren't read; repeated rows stay.
    """
    known = Profiles(profiles)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [known.identify(text) for text in batch.column("text").to_pylist()]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                                "score": pa.array([x[1] for x in found], pa.float64())})

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                     "doc_id long, lang_pred string, score double")


def with_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The documents with a letter in ``text``, with the identified language as ``lang``.

    If no language was learned, ``lang`` stays as it is. All columns stay in
    their order, and repeated rows stay too.
    """
    known = Profiles(profiles)
    text = docs.columns.index("text")
    lang = docs.columns.index("lang") if "lang" in docs.columns else None

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(text).to_pylist()
        if profiles:
            found = pa.array([known.identify(t)[0] if has_letter(t) else None for t in texts], pa.string())
            batch = batch.append_column("lang", found) if lang is None else batch.set_column(lang, "lang", found)
        return batch.filter(pa.array(map(has_letter, texts), pa.bool_()))

    typed = docs.withColumn("lang", F.col("lang").cast("string") if lang is not None else F.lit(None).cast("string"))
    return map_arrow(docs, run, typed.schema if profiles else docs.schema)
