"""Page texts, filter audits and word runs against plain versions, on small tables with odd rows."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest

from tillroll.llm import filter_audit, html_text, html_wrappers, periodic_runs

PAGES = "page_id long, url string, html string, host string, wrapper string, text string"

# Made-up pages of two sites. The first has plain names; the second has none, so that only its layout tells.
NAMED = """<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style><script>var a="</p><article>no";</script></head>
<body class="has-sidebar"><header>no <a href="/">Home</a></header><nav><ul><li><a href=x>no</a><li><a href=y>no</a></ul></nav>
<div class="cookie-notice">no &amp; no</div><article><header><h1>Head {0}</h1></header><p><b>One &lt;{0}&gt;<br>two
 three<p>four<!-- no -->teen&nbsp;five<div class="ad">no {0}</div><ul><li>six</ul>
<section id="comments"><article><p>no {0}</p></article></section></article>
<aside><p>no</p></aside><form><p>no</p><textarea>no</textarea></form><footer>&copy; no {0}</footer>"""
PLAIN = """<div class="x1"><a href="a">no</a> <a href="b">no</a></div><div class="x2"><p>no, on all pages</p></div>
<div class="x3"><h2>Head {0}</h2>{1}</div><div class="x2">no, at the end</div>"""


def test_pages_keep_the_article_only(spark):
    rows = [(i, f"https://A.example.com/{i}", NAMED.format(i)) for i in range(5)]
    rows += [(10 + i, f"http://b.example.com/{i}", PLAIN.format(i, f"<p>text {i}</p>" * i)) for i in range(8)]
    rows += [(20, "http://a.example.com/", None), (21, None, "<p>alone"), (22, "odd", "a < b &am"), (23, "http://c.example.com", ""),
             (None, None, "<main>x</main>"), (24, "http://b.example.com/", "word " * 50_000), (0, *rows[0][1:])]
    pages = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], PAGES).repartition(4)
    found = html_text.extract_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    for i in range(5):
        assert texts[i] == f"Head {i} One <{i}> two three fourteen five six"
    for i in range(8):
        assert texts[10 + i] == " ".join([f"Head {i}"] + [f"text {i}"] * i)
    assert [texts[i] for i in (20, 21, 22, 23, None)] == ["", "alone", "a < b &am", "", "x"]
    assert texts[24] == ("word " * 50_000).strip()
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_wrappers_have_optional_and_repeated_parts_and_slots():
    first, second = (html_wrappers.parse_page(html)[0] for html in (
        "<div><h1>A</h1><p>x</p><p>y</p></div><dl><dt>1<dd>2<dt>3<dd>4</dl><footer>same</footer>",
        "<div><h1>B</h1><table><tr><td>z</table></div><footer>same</footer>"))
    html_wrappers.merge(first, second)
    assert str(first) == ("<html><div><h1>#</h1>(<p>#</p>)*(<table><tr><td>#</td></tr></table>)?</div>"
                          "(<dl>(<dt>#</dt>)+(<dd>#</dd>)+</dl>)?<footer>#</footer></html>")
    assert first.kids[-1].digest is not None and first.kids[0].kids[0].digest is None
    assert html_wrappers.dump(html_wrappers.load(html_wrappers.dump(first))) == html_wrappers.dump(first)


def test_a_crowded_site_is_merged_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(html_text, "WRAPPERS_AT_ONCE", 2)
    rows = [("h", f"<p>{i}</p>" + "<div>menu</div>" * (i % 2)) for i in range(40)]
    found = html_text.site_wrappers(spark.createDataFrame(rows, "host string, html string").repartition(9)).collect()
    assert [r.host for r in found] == ["h"]
    wrapper = html_wrappers.load(found[0].wrapper)
    assert (wrapper.pages, str(wrapper)) == (40, "<html><p>#</p>(<div>#</div>)?</html>")


DOCS = "doc_id long, text string, source string, mask int, part string, good int"


def plain_audit(rows, labels):
    """Every document through every order of the filters."""
    first, parts, found, shapley = {}, {}, {}, {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
        parts.setdefault(source or "", []).append(({k for k, failed in fails.items() if failed}, labels.get(doc_id, (0, 0))))
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                before = [d for d in docs if not d[0] & set(order[:step - 1])]
                out = [d for d in before if letter in d[0]]
                found[part, order, step] = (len(before) - len(out), len(out), sum(letter in d[0] for d in docs) - len(out),
                                            sum(d[0] == {letter} for d in docs), sum(d[1][0] for d in out), sum(d[1][1] for d in out))
                shapley[part, letter] = shapley.get((part, letter), 0) + len(out)
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_filter_audit_equals_every_order_in_turn(spark):
    random = np.random.default_rng(4)
    words = ["alpha", "beta", "É", "x|y", "CAPS", *(f"w{i}" for i in range(80))]
    rows = [(i, " ".join(random.choice(words[random.integers(0, 5):], random.integers(1, 120))), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, rows[i][1], "s1") for i in range(20)]
    rows += [(200, None, None), (201, "", "s0"), (202, "one\x1cword only", ""), (None, rows[0][1], "s2"), (7, rows[7][1], "s1"),
             (203, "long " * 60_000, "s2")]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 110, 3)}
    docs = spark.createDataFrame([(*row, 1, "clash", 1) for row in rows], DOCS).repartition(3)
    judged = spark.createDataFrame([(i, *pair) for i, pair in labels.items()] + [(None, 1, 1), (3, None, 0)], "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(docs, judged).collect()}
    assert found == plain_audit(rows, labels)
    assert filter_audit.audit(docs.where("false"), judged).count() == 0


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                part = words[start:i + period]
                smaller = any(part[q:] == part[:-q] for q in range(1, period))
                if i > start and len(part) >= max(6, 4 * period) and not smaller:
                    found.add((start, len(part), period))
                start = i + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_word_runs_equal_all_periods(letters):
    random = np.random.default_rng(letters)
    for case in range(400):
        words = random.integers(0, letters, random.integers(6, 90)).tolist()
        if case % 2:
            start = int(random.integers(0, len(words)))
            period = int(random.integers(1, (len(words) - start) // 3 + 2))
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        assert periodic_runs.word_runs(np.array(words)) == plain_runs(words)


def test_runs_collapse_to_one_period(spark):
    texts = {1: "menu\tHome  News " * 4 + "end", 2: "a a a a a", 3: "a a a a a a", 4: None, 5: " \n", 6: "no run here", 7: "é \x1c " * 70_000,
             None: "x y " * 4}
    docs = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()] + [(3, texts[3], None)],
                                 "doc_id long, text string, runs string").repartition(2)
    rows = periodic_runs.find_runs(docs).collect()
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in rows}
    assert len(rows) == 9
    assert found == {1: ([(0, 12, 3)], "menu Home News end"), 2: ([], "a a a a a"), 3: ([(0, 6, 1)], "a"), 4: ([], ""), 5: ([], ""),
                     6: ([], "no run here"), 7: ([(0, 140_000, 2)], "é \x1c"), None: ([(0, 8, 2)], "x y")}
    assert periodic_runs.find_runs(docs.where("false")).count() == 0
