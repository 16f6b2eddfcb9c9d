"""Audit how text filters interact: what each one removes in every order of applying them.

Documents are first reduced to cells: how many documents of a part fail the
same filters. Each cell is then taken through all orders by SQL folds, which
give one set of counts for each step of each order; adding them up over a
part's cells gives the audit. No text is read twice, however many orders
there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKS = "[#$%&*|]"

# The filters, by letter; bit i of a mask is set if a document fails the i-th.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def own_failures(text: Column) -> Column:
    """The mask of the filters that look at one text only.

    A: fewer than 50 words. B: under 65 distinct words of 100. C: over 5
    capitals (A-Z) of 100 characters. D: has one of the marks ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return F.transform(F.array(words), lambda w: (
        F.when(F.size(w) < LEAST_WORDS, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(w)) < LEAST_DISTINCT_PERCENT * F.size(w), 2).otherwise(0)))[0] \
        + F.when(100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length(text), 4).otherwise(0) \
        + F.when(text.rlike(MARKS), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, and how many documents fail just these filters: all, good and toxic ones.

    The copies of one text may be any share of all documents, so they are only
    aggregated; the rows that come first in their group are then looked up by
    text and document id together.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        own_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")))
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    marked = (rows.join(firsts.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
              .select("doc_id", "part", "mask", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("copy")))
    return (marked.join(judged, "doc_id", "left")
            .groupBy("part", (F.col("mask") + F.when(F.col("copy"), COPY).otherwise(0)).alias("mask"))
            .agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def _orders() -> Column:
    """Every order of the filters, with the mask bits in that order, as one constant array."""
    return F.array(*[F.struct(F.lit("".join(order)).alias("name"),
                              F.array(*[F.lit(1 << FILTERS.index(letter)) for letter in order]).alias("bits"))
                     for order in permutations(FILTERS)])


# One cell in one order: its documents stay until the first filter that they fail.
_FOLD = """aggregate(o.bits, named_struct('gone', false, 'steps', cast(array() AS array<struct<{kinds}>>)),
    (so_far, bit) -> named_struct(
        'gone', so_far.gone OR mask & bit <> 0,
        'steps', concat(so_far.steps, array(named_struct(
            'kept', if(so_far.gone OR mask & bit <> 0, 0L, docs),
            'removed', if(NOT so_far.gone AND mask & bit <> 0, docs, 0L),
            'redundant', if(so_far.gone AND mask & bit <> 0, docs, 0L),
            'unique_fails', if(mask = bit, docs, 0L),
            'good_lost', if(NOT so_far.gone AND mask & bit <> 0, good, 0L),
            'toxic_lost', if(NOT so_far.gone AND mask & bit <> 0, toxic, 0L))))),
    so_far -> so_far.steps)""".format(kinds=", ".join(f"{name}: bigint" for name in COUNTS))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for every part of the documents.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which names the part;
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. The filters are A to
    D of ``own_failures`` and E, a text that a smaller ``doc_id`` has too,
    anywhere in the table. Returns for each ``part``, ``filter_order`` and
    ``step`` the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (an earlier step took them, but this filter fails them too)
    and ``unique_fails`` (they fail no other filter), the ``good_lost`` and
    ``toxic_lost`` of those removed, and the filter's ``shapley`` value: what
    it removes over all orders.

    A null text is empty and a null source is the part ``''``. A document
    without an id is nobody's copy and has no label. Repeated rows count each
    time and aren't copies of each other. An empty table has no parts.
    """
    orders, steps = _orders(), len(FILTERS)
    counted = (failure_cells(docs, labels).withColumn("orders", orders)
               .select("part", F.posexplode(F.expr(f"flatten(transform(orders, o -> {_FOLD}))")).alias("place", "step"))
               .groupBy("part", "place").agg(*[F.sum(f"step.{name}").alias(name) for name in COUNTS]))
    named = counted.select(
        "part", F.element_at(orders, (F.floor(F.col("place") / steps) + 1).cast("int"))["name"].alias("filter_order"),
        (F.col("place") % steps + 1).alias("step"), *COUNTS)
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
