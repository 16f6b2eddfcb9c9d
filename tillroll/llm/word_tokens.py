"""Exact tokenizer ids at the cost of one lookup per word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

MOST_WORDS = 500_000

MOST_PARTS = 200_000

# White space before a space: there a space doesn't start a new word.
_RUN = re.compile(r" (?<=\s )")
_WORD_START = re.compile(r"(?<=\S)(?= )")

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Without such characters, Python's white space and lower case are those of the tokenizers.
_UNUSUAL = re.compile(rf"[^\t-\r -~{LETTERS}]")
# A word that every split pattern used here cuts alike: after its last letter.
plain_word = re.compile(rf"( ?[{LETTERS}]++)([!-/:-@\[-`{{-~]*+)").fullmatch


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMemo(dict):
    """Remembers what a function makes of each word, for whole texts cut at spaces.

    A space after a character that isn't white space always starts a new word
    in the split patterns of the tokenizers used here, so words may be treated
    one by one. ``function`` gets a word with its leading space and returns a
    buffer. Frequent words are looked up. About ``most`` words are remembered:
    when half of them are new, those not used since the last such time are
    forgotten. ``loose`` says that neither case nor white space changes what
    the function returns, except in texts with one of the ``marks`` (in lower
    case); then fewer different words are left.
    """

    def __init__(self, function: Callable[[str], bytes], most: int = MOST_WORDS, loose: bool = False,
                 marks: tuple[str, ...] = ()):
        super().__init__()
        self.function, self.most, self.loose, self.marks = function, most, loose, marks
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.function(" " + word)
        self[word] = found
        return found

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        return [self._read(text) if text else b"" for text in texts]

    def _read(self, text: str) -> bytes:
        if len(self) > self.most // 2:
            self.older = dict(self)
            self.clear()
        if self.loose and not _UNUSUAL.search(text):
            lower = text.lower()
            if not any(mark in lower for mark in self.marks):
                return b"".join(map(self.__getitem__, lower.split()))
        if _RUN.search(text):
            head, *words = _WORD_START.split(text)
            words = [w[1:] for w in words]
        else:
            head, *words = text.split(" ")
        return self.function(head) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordMemo:
    """Texts to ids (little-endian 32-bit integers), as the tokenizer file encodes them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def prepared(text: str) -> str:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))

    # Letters and marks are prepared one by one, so a table of them serves for whole plain words.
    single = {c: prepared(chr(c)) for c in range(0x100) if plain_word("a" + chr(c)) or re.match(f"[{LETTERS}]", chr(c))}
    single[ord(" ")] = prepared(" a")[:-1]
    tokenize = tokenizer.model.tokenize

    @lru_cache(maxsize=MOST_PARTS)
    def part_ids(part: str) -> bytes:
        return array("I", [token.id for token in tokenize(part)]).tobytes()

    def ids(word: str) -> bytes:
        if plain := plain_word(word):
            letters, marks = plain.groups()
            known = part_ids(letters.translate(single))
            return known + part_ids(marks.translate(single)) if marks else known
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    special = tuple(token.content.lower() for token in tokenizer.get_added_tokens_decoder().values())
    return WordMemo(ids, loose=prepared(" A\n") == prepared("a"), marks=special)
