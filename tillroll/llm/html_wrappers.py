"""Infer the layout that a site's pages share, as one expression without alternatives.

A page is a tree of elements and text blocks. Wrappers are such trees too, in
which an element may be optional or repeated and a text may be a slot. Two of
them are merged by going through their elements side by side: equal elements
merge, those that only one side has become optional, and neighbours that look
the same fold into a repeated group. A text stays known while all pages have
the same one there, and becomes a slot when they differ.

So a wrapper never offers a choice between two layouts, and its size follows
the layout, not the number of pages.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import xxhash

TEXT = "#"
DEEPEST = 60  # elements nested deeper belong to the last one that counts
LONGEST_GROUP = 3

_TOKEN = re.compile(r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
  | <(script|style|title|textarea|noscript|template|iframe|svg|select|noframes)\b[^>]*+>.*?(?:</\1\b[^>]*+>?|\Z)
  | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
  | <[!?/][^>]*+>?""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
_CAMEL = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul button""".split())
BREAKS = frozenset(["br", "hr", "html", "head", "option"])
# Elements that end where their parent does or the next of their kind begins.
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
         **dict.fromkeys(_HEADINGS, _HEADINGS)}
_LOOSE = frozenset(["p", *_ENDS])


class Node:
    """An element or text of a wrapper, with what all pages so far have there."""

    __slots__ = ("key", "kids", "optional", "repeated", "pages", "chars", "linked", "digest", "blocks", "kept", "place")

    def __init__(self, key: str, kids: list[Node] | None = None, optional: bool = False, repeated: bool = False, pages: int = 1,
                 chars: int = 0, linked: int = 0, digest: int | None = 0, blocks: list[int] | None = None):
        self.key, self.kids, self.optional, self.repeated, self.pages = key, kids or [], optional, repeated, pages
        self.chars, self.linked, self.digest, self.blocks = chars, linked, digest, blocks or []

    def packed(self) -> list:
        return [self.key, [kid.packed() for kid in self.kids], int(self.optional), int(self.repeated), self.pages, self.chars,
                self.linked, self.digest]

    def __str__(self) -> str:
        """The wrapper as an expression, for people."""
        inner = TEXT if self.key == TEXT else f"<{self.key}>{''.join(map(str, self.kids))}</{self.key.split()[0]}>"
        sign = ("*" if self.optional else "+") if self.repeated else "?" if self.optional else ""
        return f"({inner}){sign}" if sign else inner


def dump(wrapper: Node) -> str:
    return json.dumps(wrapper.packed(), ensure_ascii=False, separators=(",", ":"))


def load(text: str) -> Node:
    def unpacked(fields: list) -> Node:
        return Node(fields[0], [unpacked(kid) for kid in fields[1]], bool(fields[2]), bool(fields[3]), *fields[4:])

    return unpacked(json.loads(text))


@lru_cache(maxsize=50_000)
def _names(attributes: str) -> str:
    """The words of an element's class, id and role, without numbers."""
    values = " ".join(_NAMES.findall(attributes))
    return " ".join(dict.fromkeys(["", *(w.lower() for w in _WORD.findall(values)), *(w.lower() for w in _CAMEL.findall(values))]))


def parse_page(html: str | None) -> tuple[Node, list[str]]:
    """The page's tree, repeated neighbours folded, and its text blocks in page order.

    Tags may be unclosed, misplaced or cut off. References are decoded, and
    white space inside a block becomes one space. Scripts, styles, titles and
    comments of the markup hold no text.
    """
    root = Node("html")
    stack, opened, blocks, pending = [("html", root)], defaultdict(int), [], []
    linked, in_link, at = 0, False, 0
    html = html or ""

    def end_block() -> None:
        nonlocal linked
        if pending:
            text = "".join(pending)
            text = " ".join((unescape(text) if "&" in text else text).split())
            pending.clear()
            if text:
                stack[-1][1].kids.append(Node(TEXT, chars=len(text), linked=min(linked, len(text)), blocks=[len(blocks)],
                                              digest=xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))))
                blocks.append(text)
            linked = 0

    def close(names: tuple[str, ...]) -> None:
        """End the innermost of these elements; a loose one only if no other element lies between."""
        if stack[-1][0] in names and len(stack) > 1:
            opened[stack.pop()[0]] -= 1
            return
        if not any(map(opened.get, names)):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                for name, _ in stack[depth:]:
                    opened[name] -= 1
                del stack[depth:]
                return
            if names[0] in _LOOSE and stack[depth][0] not in _LOOSE:
                return

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pending.append(html[at:token.start()])
            linked += in_link and token.start() - at
        at = token.end()
        name = token[3]
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            in_link = not token[2]
        if name in BREAKS:
            end_block()
        elif name in BLOCKS:
            end_block()
            if token[2]:
                in_link = in_link and name in _LOOSE
                if name != "body":
                    close((name,))
                continue
            close(("p",))
            if name in _ENDS:
                close(_ENDS[name])
            if name == "body":
                continue
            parent = stack[-1][1]
            opened[name] += 1
            if len(stack) > DEEPEST:
                stack.append((name, parent))
                continue
            node = Node(name + _names(token[4]) if token[4] else name)
            parent.kids.append(node)
            stack.append((name, node))
    pending.append(html[at:])
    end_block()
    _finish(root)
    return root, blocks


def _finish(node: Node) -> None:
    """Add up the texts below an element and fold its repeated parts; empty elements go."""
    for kid in node.kids:
        if kid.key != TEXT:
            _finish(kid)
        node.chars, node.linked = node.chars + kid.chars, node.linked + kid.linked
        node.digest = (node.digest * 1_000_003 ^ kid.digest) & (1 << 64) - 1
    if len(node.kids) > 1 or not node.chars:
        node.kids = fold([kid for kid in node.kids if kid.chars])


def _alike(a: Node, b: Node) -> bool:
    """Whether two neighbours may be repetitions: the same element and, if it may hold anything, the same kinds of parts."""
    return a.key == b.key and (a.key == TEXT or a.key.split()[0] in _LOOSE or {k.key for k in a.kids} == {k.key for k in b.kids})


def fold(kids: list[Node]) -> list[Node]:
    """Merge neighbouring groups of up to ``LONGEST_GROUP`` elements that look the same."""
    out: list[Node] = []
    for kid in kids:
        out.append(kid)
        for size in range(1, LONGEST_GROUP + 1):
            if len(out) < 2 * size:
                break
            if out[-size - 1].key != kid.key:
                continue
            first, second = out[-2 * size:-size], out[-size:]
            if all(map(_alike, first, second)):
                for a, b in zip(first, second):
                    merge(a, b, same_pages=True)
                    a.repeated = True
                del out[-size:]
                break
    return out


def merge(into: Node, other: Node, same_pages: bool = False) -> None:
    """Widen a wrapper so that it fits what the other one fits."""
    into.pages = max(into.pages, other.pages) if same_pages else into.pages + other.pages
    into.chars, into.linked = into.chars + other.chars, into.linked + other.linked
    into.digest = into.digest if into.digest == other.digest else None
    into.optional, into.repeated = into.optional or other.optional, into.repeated or other.repeated
    into.blocks += other.blocks
    if len(into.kids) == len(other.kids) < 2:
        if not into.kids:
            return
        if into.kids[0].key == other.kids[0].key:
            merge(into.kids[0], other.kids[0], same_pages)
            return
    kids = []
    for a, b in aligned(into.kids, other.kids):
        if a and b:
            merge(a, b, same_pages)
        else:
            (a or b).optional = True
        kids.append(a or b)
    into.kids = fold(kids)


def aligned(left: list[Node], right: list[Node]) -> Iterator[tuple[Node | None, Node | None]]:
    """Pair the elements of two sequences in order; one without a counterpart comes with None.

    At a mismatch, the side that needs to skip fewer elements to find the
    other's next one does so.
    """
    if [a.key for a in left] == [b.key for b in right]:
        yield from zip(left, right)
        return
    places = []
    for side in (left, right):
        found = defaultdict(list)
        for i, node in enumerate(side):
            found[node.key].append(i)
        places.append(found)

    def skipped(side: int, key: str, start: int) -> float:
        known = places[side].get(key, ())
        i = bisect_left(known, start)
        return known[i] - start if i < len(known) else float("inf")

    i = j = 0
    while i < len(left) and j < len(right):
        if left[i].key == right[j].key:
            yield left[i], right[j]
            i, j = i + 1, j + 1
            continue
        in_left, in_right = skipped(0, right[j].key, i), skipped(1, left[i].key, j)
        if in_left <= in_right:
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1
    yield from ((a, None) for a in left[i:])
    yield from ((None, b) for b in right[j:])
