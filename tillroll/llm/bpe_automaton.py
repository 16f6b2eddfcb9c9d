"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton reads tokens: after a token it is in that token's state, and a
state says which tokens may follow. At first there are only bytes, and any
byte may follow any other. Each merge ``u v -> w`` then adds a gadget, in
order of rank: ``v`` may no longer follow ``u``, the new arc ``w`` may follow
whatever ``u`` could follow, and what could follow ``v`` may follow ``w``. In
the finished automaton each word has exactly one path: its BPE encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tillroll.llm.word_tokens import MOST_PARTS, WordMemo, plain_word
from tillroll.llm.workers import integer_lists, list_buffers, map_arrow


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Automaton:
    """Transition tables for one vocabulary, and the walk over a word's bytes."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        """``labels`` names each token's bytes; ``merges`` lists (left, right, merged) by rank."""
        self._order(labels, merges)
        self._add_gadgets(labels, merges)
        self._spell(labels)

    def _order(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]) -> None:
        """Place tokens so that what a merge bans from a state is one interval of places.

        A token stands before those that begin with it by a merge, the latest
        first: a ban on ``v`` also holds for what later merges build from it.
        """
        self.place, self.after = {}, {}
        extended: dict[int, list[int]] = {}
        made = {merged for _, _, merged in merges}
        for left, _, merged in merges:
            extended.setdefault(left, []).append(merged)
        stack = [(token, False) for token in labels if token not in made]
        place = 0
        while stack:
            token, done = stack.pop()
            if done:
                self.after[token] = place
                continue
            self.place[token] = place
            place += 1
            stack.append((token, True))
            stack.extend((child, False) for child in extended.get(token, ()))  # the last is popped first

    def _add_gadgets(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]) -> None:
        """Keep, for each state, the banned intervals: disjoint and ascending."""
        bans: dict[int, tuple[array, array]] = {token: (array("i"), array("i")) for token in labels}
        newest: dict[int, int] = {}  # the latest merge so far that begins with a token
        for left, right, merged in merges:
            # the token itself and what later merges build from it, but not what earlier ones have built
            start = self.place[right]
            stop = self.place[newest[right]] if right in newest else self.after[right]
            newest[left] = merged
            follows = bans[right]
            bans[merged] = (follows[0][:], follows[1][:])
            starts, stops = bans[left]
            at = bisect_right(starts, start)
            if at and stops[at - 1] >= stop:
                continue
            end = at
            while end < len(starts) and stops[end] <= stop:
                end += 1
            starts[at:end], stops[at:end] = array("i", [start]), array("i", [stop])
        self.bans = bans

    def _spell(self, labels: dict[int, bytes]) -> None:
        """A table of steps over bytes that finds the longest token which begins at a position.

        An arc holds its token, the length of its label, the token's place and
        bans, and the arc of the next shorter token with which its label begins.
        """
        self.step: dict[int, int] = {}
        named, nodes = {}, 1
        for token, label in labels.items():
            node = 0
            for byte in label:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = nodes
                    nodes += 1
                node = self.step[key]
            named[node] = token
        self.longest: list[tuple | None] = [None]
        for key in self.step:  # in the order of their nodes, so a label's beginning comes before it
            token, shorter = named.get(len(self.longest)), self.longest[key >> 8]
            self.longest.append(shorter if token is None else
                                (token, len(labels[token]), self.place[token], *self.bans[token], shorter))
        del self.place, self.after, self.bans

    def encode(self, word: bytes) -> list[int]:
        """The tokens of a word's only path. Every byte must have a token.

        The longest arc is tried first. Any path to a position is the only one,
        so a position from which the walk fails is never tried again.
        """
        size, at = len(word), 0
        step, longest = self.step.get, self.longest
        path, dead = [], set()
        starts, stops = (), ()
        while at < size:
            node = 0
            for byte in word[at:]:
                deeper = step(node << 8 | byte)
                if deeper is None:
                    break
                node = deeper
            arc = longest[node]
            while True:
                if arc is None:
                    dead.add(at)
                    _, length, _, _, _, arc = path.pop()
                    at -= length
                    starts, stops = path[-1][3:5] if path else ((), ())
                    continue
                _, length, here, next_starts, next_stops, shorter = arc
                if at + length not in dead:
                    ban = bisect_right(starts, here) - 1
                    if ban < 0 or here >= stops[ban]:
                        path.append(arc)
                        at += length
                        starts, stops = next_starts, next_stops
                        break
                arc = shorter
        return [arc[0] for arc in path]


class Vocabulary:
    """What a byte-level BPE file of the ``tokenizers`` format says about its tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.ids, self.merges, self.letters = stored["model"]["vocab"], stored["model"]["merges"], byte_of_letter()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.labels = {token: bytes(map(self.letters.__getitem__, text)) for text, token in self.ids.items()}
        self.special_labels = {token: text.encode() for text, token in self.special.items()}


@lru_cache(maxsize=2)
def arc_labels(path: str) -> dict[int, bytes]:
    """The bytes of each token, special ones included."""
    vocabulary = Vocabulary(path)
    return vocabulary.labels | vocabulary.special_labels


def read_labels(ids: list[int], labels: dict[int, bytes]) -> str:
    """The labels of a path's arcs in turn, read as UTF-8; broken sequences become U+FFFD."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


class Encoder:
    """Whole texts to ids (little-endian 32-bit integers), for a byte-level BPE file."""

    def __init__(self, path: str):
        vocabulary = Vocabulary(path)
        ids = vocabulary.ids
        pairs = [m.split(" ") if isinstance(m, str) else m for m in vocabulary.merges]
        self.automaton = Automaton(vocabulary.labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.special, self.letters = vocabulary.special, vocabulary.letters
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.marks = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.path = lru_cache(maxsize=MOST_PARTS)(self._path)
        self.encode = WordMemo(self._ids)

    def _ids(self, text: str) -> bytes:
        if plain := plain_word(text):
            letters, marks = plain.groups()
            known = self.path(letters.encode())
            return known + self.path(marks.encode()) if marks else known
        ids = b""
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                ids += array("i", [self.special[part]]).tobytes()
            elif part:
                words = self.split(part)
                ids += b"".join(self.path(bytes(map(self.letters.__getitem__, word))) for word, _ in words)
        return ids

    def _path(self, word: bytes) -> bytes:
        return array("i", self.automaton.encode(word)).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; a null or empty text has no ids.

    The strings of special tokens in a text become their ids, and no others
    are added. Rows stay as they are, repeated ones and those without
    ``doc_id`` too.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encoder(tokenizer_path).encode(batch.column("text").to_pylist())
        return pa.record_batch({"doc_id": batch.column("doc_id"), "ids": integer_lists(ids)})

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                     "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text``, read back from ``ids``, to ``doc_id`` and ``ids``; special tokens are kept."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels = arc_labels(tokenizer_path)
        texts = [read_labels(ids.tolist(), labels) for ids in list_buffers(batch.column("ids"))]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"),
                                "text": pa.array(texts, pa.string())})

    return map_arrow(tokens.select("doc_id", "ids"), run, "doc_id long, ids array<int>, text string")
