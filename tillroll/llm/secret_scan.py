"""Find credentials in texts and tell live ones from widely copied examples."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


class Detector(NamedTuple):
    """A pattern whose last group, if any, is the credential; shorter credentials don't count."""

    kind: str
    pattern: str
    group: int
    least: int


# Always reported.
BASE = (
    Detector("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             1, 6),
    Detector("access", r"AKIA[A-Z0-9]+", 0, 20),
    Detector("hex", r"[0-9a-f]{24,}", 0, 24),
)

# Well-known token shapes, reported only where they belong to few owners.
ISSUED = Detector("issued", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}"
                            r"|sk_live_[A-Za-z0-9]{24,}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+)",
                  0, 20)

# A credential with more owners than this was copied from an example.
MOST_OWNERS = 3
MASK = "[credential removed]"

SPAN = "struct<start:int,rank:int,kind:string,value_start:int,stop:int,owned_by:bigint>"
KEYS = ("doc_id", "text_hash")


def _spans(text: str, rank: int, detector: Detector) -> F.Column:
    """The detector's matches in a text column, with code-point positions and the credential's hash.

    Positions follow from the lengths of the matches and of the pieces
    between them.
    """
    pattern = F.lit(detector.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(detector.group))
    between = F.slice(F.split(text, detector.pattern, -1), F.lit(1), F.size(found))

    def add(state: F.Column, match: F.Column) -> F.Column:
        start = state["at"] + F.length(match["between"])
        stop = start + F.length(match["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(detector.kind).alias("kind"),
                        (stop - F.length(match["value"])).alias("value_start"), stop.alias("stop"),
                        F.xxhash64(match["value"]).alias("owned_by"))
        return F.struct(stop.alias("at"), F.when(F.length(match["value"]) >= detector.least,
                                                 F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    matches = F.arrays_zip(between.alias("between"), found.alias("found"), values.alias("value"))
    read = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.col(text).rlike(detector.pattern), read).otherwise(none)


def scan(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """The candidates of every whole text, with whoever published it and where."""
    rows = docs.select(F.col("doc_id"), F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spans = F.concat(*[_spans("text", rank, detector) for rank, detector in enumerate((*BASE, ISSUED))])
    return rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "owner", "repository", F.array_sort(spans).alias("spans"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS) -> DataFrame:
    """Find the credentials of every document and count in how many repositories of how many owners each occurs.

    Returns ``doc_id``, ``text_hash`` and ``spans``: an array, by start and
    then kind, of ``start``, ``rank``, ``kind``, ``value_start``, ``stop``
    (code points, end exclusive), ``base``, ``live``, ``owners`` and
    ``repositories``. A credential is live if at most ``most_owners`` owners
    have it anywhere in the table, in however many repositories they repeat
    it; otherwise it is an example that many have copied. Without a column for
    repositories, every document is one. Base kinds are listed either way, issued tokens only if live.

    A null text is empty. Null owners count as nobody. Every row gives one
    row, repeated ones too; an empty table gives none. Candidates are folded
    by credential and owner before they are counted, so one that a third of
    all documents hold costs a row per task and owner.
    """
    scanned = materialize(scan(docs, owner, repository))
    held = scanned.where("size(spans) > 0").select(*KEYS, "owner", "repository", F.explode("spans").alias("span"))
    credential = F.col("span.owned_by").alias("credential")
    spread = materialize(held.select(credential, "owner", "repository").distinct()
                         .groupBy("credential", "owner").agg(F.count("repository").alias("repositories"))
                         .groupBy("credential").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories")))
    live = F.col("owners") <= most_owners
    base = F.col("span.rank") < len(BASE)
    judged = (held.select(*KEYS, credential, "span").distinct().join(spread, "credential").where(base | live)
              .select(*KEYS, F.struct("span.start", "span.rank", "span.kind", "span.value_start", "span.stop",
                                      base.alias("base"), live.alias("live"), "owners", "repositories").alias("span")))
    found = judged.groupBy(*KEYS).agg(F.array_sort(F.collect_list("span")).alias("found")).toDF("id", "hash", "found")
    none = F.array().cast(found.schema["found"].dataType)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return scanned.join(found, same, "left").select(*KEYS, F.coalesce("found", none).alias("spans"))


def _masked(text: F.Column, live: F.Column) -> F.Column:
    """The text with a mark for each live span, by start, and for each repeat of a live value between them.

    Longer values are looked for first, so that one inside another leaves no
    rest. Values have no backslash, so they can be quoted in a pattern.
    """
    values = F.transform(live, lambda s: F.substring(text, s["value_start"] + 1, s["stop"] - s["value_start"]))
    longest = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    repeats = F.concat(F.lit(r"\Q"), F.array_join(longest, r"\E|\Q"), F.lit(r"\E"))

    def piece(start: F.Column, length: F.Column) -> F.Column:
        return F.regexp_replace(F.substring(text, start + 1, length), repeats, F.lit(MASK))

    def add(state: F.Column, span: F.Column) -> F.Column:
        before = F.concat(state["text"], piece(state["at"], span["value_start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(span["value_start"] < state["at"], state["text"]).otherwise(before).alias("text"))

    return F.aggregate(live, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                       lambda state: F.concat(state["text"], piece(state["at"], F.length(text))))


def remove_live_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Replace each live credential's value in ``text`` by a fixed mark, wherever the document repeats it.

    Examples that many have copied stay, and so do all other columns and all
    rows.
    """
    spans = find_secrets(docs, owner).select(*KEYS, F.filter("spans", lambda s: s["live"]).alias("live"))
    found = materialize(spans.where("size(live) > 0").distinct().toDF("found_id", "found_hash", "found_live"))
    text = docs["text"]
    same = (docs["doc_id"].eqNullSafe(found["found_id"])
            & (F.xxhash64(F.coalesce(text, F.lit(""))) == found["found_hash"]))
    return docs.join(found, same, "left").select(
        *[F.when(found["found_live"].isNull(), text).otherwise(_masked(text, found["found_live"])).alias("text") if name == "text" else docs[name]
          for name in docs.columns])
