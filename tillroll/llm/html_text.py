"""Take the main text out of web pages, by the layout that each site's pages share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.html_wrappers import TEXT, Node, aligned, dump, load, merge, parse_page
from tillroll.llm.url_reputation import split_url
from tillroll.llm.workers import ROWS_AT_ONCE, importable, map_arrow
from tillroll.session import materialize, new_work_dir

# Wrappers merged by one task at a time.
WRAPPERS_AT_ONCE = 64
# A text that so many pages of a site share, while others differ, belongs to the site.
LEAST_SHARED = 3

# What class, id and role names say about an element.
REMARKS = frozenset("comment comments commentlist disqus reply replies respond discussion".split())
ASIDE = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation
    menu menus submenu breadcrumb breadcrumbs pagination pager footer contentinfo sidebar complementary widget widgets cookie cookies
    consent gdpr notice notices popup modal overlay alert dialog newsletter subscribe signup login search share sharing social
    related recommended toolbar skip""".split())
HEADS = frozenset("header masthead topbar".split())
CONTENT = frozenset("content article post entry story main".split())
ASIDE_TAGS = frozenset("nav aside footer form menu dialog button search".split())

# How much a text counts; a page keeps those of its highest level above NOTHING.
NOTHING, SITE, LOOSE, ENCLOSED, MAIN = range(5)
# Not a level of texts: an element that should count for nothing, but holds an article.
AROUND = -1


@lru_cache(maxsize=50_000)
def _role(key: str) -> str:
    """What an element's tag and names say it holds."""
    tag, *names = key.split()
    if not REMARKS.isdisjoint(names):
        return "remarks"
    if tag in ("article", "main"):
        return "main"
    if tag in ASIDE_TAGS or not ASIDE.isdisjoint(names):
        return "aside"
    if tag == "header" or not HEADS.isdisjoint(names):
        return "head"
    return "content" if not CONTENT.isdisjoint(names) else ""


def _has_main(node: Node) -> bool:
    return any(_role(kid.key) in ("main", "content") or _has_main(kid) for kid in node.kids if kid.key != TEXT)


def _inside(node: Node, level: int, site: Node) -> int:
    """The level inside an element, given that of its parent."""
    role = _role(node.key)
    if level == NOTHING or role == "remarks":
        return NOTHING
    if role in ("main", "content"):
        return {LOOSE: MAIN, AROUND: ENCLOSED}.get(level, level)
    if role == "aside" or role == "head" and level not in (MAIN, ENCLOSED):
        if node.key.startswith("form") and level == LOOSE and 2 * node.chars > site.chars:
            return level  # some sites put the whole page into a form
        return AROUND if level in (LOOSE, AROUND) and _has_main(node) else NOTHING
    return level


def text_levels(page: Node, wrapper: Node, blocks: int) -> list[int]:
    """How much each text block of a page counts, judged by its place in the site's wrapper.

    Elements tagged or named as menus, headers, footers, sidebars, notices,
    adverts, forms or comments count for nothing, and articles most. A text
    outside of an article counts little if over half of what the site has in
    its place is links, or if all pages have the same there although they
    differ elsewhere.
    """
    levels = [NOTHING] * blocks

    def walk(page: Node, known: Node, level: int, sure: bool) -> None:
        for place, part in aligned(known.kids, page.kids):
            if part is None:
                continue
            place = place or part
            inner = level if part.key == TEXT else _inside(place, level, wrapper)
            certain = sure or _role(place.key) == "main"
            if not certain and inner > SITE:
                shared = place.digest is not None and place.pages >= LEAST_SHARED and wrapper.digest is None
                if shared or part.key == TEXT and 2 * place.linked > place.chars:
                    inner = SITE
            if part.key == TEXT:
                for block in part.blocks:
                    levels[block] = max(inner, NOTHING)
            else:
                walk(part, place, inner, certain)

    walk(page, wrapper, LOOSE, False)
    return levels


def main_text(html: str | None, wrapper: Node | None = None) -> str:
    """The main text of a page, its blocks joined by single spaces; without a wrapper, the page is its own."""
    page, blocks = parse_page(html)
    levels = text_levels(page, wrapper or page, len(blocks))
    best = max(levels, default=NOTHING)
    return " ".join(text for text, level in zip(blocks, levels) if level == best != NOTHING)


@lru_cache(maxsize=1000)
def _known(wrapper: str) -> Node:
    return load(wrapper)


def _merged(wrappers: list[str]) -> str:
    first, *others = map(load, wrappers)
    for other in others:
        merge(first, other)
    return dump(first)


def site_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each ``host``, which fits the ``html`` of all its pages.

    Pages are merged where they are read. The wrappers that this leaves of a
    host are merged in rounds, a few dozen in a task, so that a host with any
    share of all pages is spread over many tasks.
    """
    importable(pages.sparkSession)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some, sites = batch.slice(start, ROWS_AT_ONCE), {}
                for host, html in zip(some.column("host").to_pylist(), some.column("html").to_pylist()):
                    page, _ = parse_page(html)
                    if host in sites:
                        merge(sites[host], page)
                    else:
                        sites[host] = page
                yield pa.record_batch({"host": pa.array(sites, pa.string()),
                                       "wrapper": pa.array(map(dump, sites.values()), pa.string())})

    def combine(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"host": batch.column("host"),
                                "wrapper": pa.array(map(_merged, batch.column("wrappers").to_pylist()), pa.string())})

    found = materialize(pages.where("host IS NOT NULL").select("host", "html").mapInArrow(infer, "host string, wrapper string"))
    while (most := found.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(-(-most // WRAPPERS_AT_ONCE)))
        groups = (found.withColumn("part", part).groupBy("host", "part")
                  .agg(F.sort_array(F.collect_list("wrapper")).alias("wrappers")))
        found = materialize(map_arrow(groups.select("host", "wrappers"), combine, "host string, wrapper string"))
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    The article is kept whole, with its headings; what else a page shows is
    left out (see ``text_levels``). The layout is learned from all pages of the
    same host; a page whose ``url`` is null or names no host stands for itself.
    ``text`` is empty if ``html`` is null, empty or without text. Repeated rows
    come back as often as they went in, other columns aren't read, and an empty
    table gives no rows.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.nullif(split_url(F.col("url").cast("string"))[0], F.lit("")).alias("host"),
                        F.col("html").cast("string").alias("html"))
    path = new_work_dir(spark, "wrappers")
    site_wrappers(rows).write.parquet(path)
    wrappers = spark.read.schema("host string, wrapper string").parquet(path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html, _known(wrapper) if wrapper else None)
                 for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist())]
        return pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    return map_arrow(rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper"), run,
                     "page_id long, url string, text string")
