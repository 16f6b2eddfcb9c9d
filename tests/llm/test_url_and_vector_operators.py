"""URL and vector operators against plain versions, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import bucket_links, hamming_search, url_reputation, vector_dedup
from tillroll.llm.components import connected_components

VECTORS = "vec_id long, embedding array<float>, label int, node long"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.05 * random.standard_normal(16) * (i % 3)).tolist(), i % 2, 5) for i in range(300)]
    odd = [(300, None, 1, 5), (301, [0.0] * 16, 1, 5), (302, [float("nan")] * 16, 1, 5), (303, rows[0][1], None, 5),
           (304, [], 1, 5), (305, [1.0, None], 1, 5), (306, [1.0, 2.0], 1, 5), (307, rows[0][1], 0, None)]
    return spark.createDataFrame(rows + odd, VECTORS).repartition(3)


@pytest.mark.parametrize("most", [bucket_links.MOST_AT_ONCE, 4])
def test_vector_groups_equal_all_pairs(vectors, most, monkeypatch):
    monkeypatch.setattr(bucket_links.link_buckets, "__defaults__", (None, most))
    rows = {r.vec_id: r for r in vectors.collect()}
    usable = [i for i, r in rows.items() if r.label is not None and r.embedding and len(r.embedding) == 16
              and all(x == x for x in r.embedding) and any(r.embedding)]
    unit = np.array([rows[i].embedding for i in usable], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([rows[i].label for i in usable])
    near = (unit @ unit.T >= vector_dedup.LEAST_COSINE) & (label[:, None] == label)
    links = dict(zip(usable, near.sum(axis=1) - 1))
    group = np.array(usable)
    for _ in range(20):
        group = np.array([group[row].min() for row in near])
    groups = dict(zip(usable, group))
    for r in vector_dedup.near_duplicate_vectors(vectors).collect():
        expected = groups.get(r.vec_id, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links.get(r.vec_id, 0), expected, expected == r.vec_id)
    assert vector_dedup.near_duplicate_vectors(vectors.where("false")).count() == 0


def test_code_search_equals_all_distances(vectors):
    codes = hamming_search.binary_codes(vectors)
    known = {r.vec_id: r.code & (1 << 64) - 1 for r in codes.collect()}
    assert set(range(300)) <= set(known) and not {300, 301, 302, 304, 305} & set(known)
    found = {}
    for r in hamming_search.nearest_codes(codes, codes.where("vec_id % 50 = 0"), 7).orderBy("place").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    assert len(found) == 6
    for query, near in found.items():
        assert near == sorted(((known[query] ^ code).bit_count(), i) for i, code in known.items())[:7]
    assert hamming_search.nearest_codes(codes, codes.where("false")).count() == 0
    assert hamming_search.nearest_codes(codes.where("false"), codes).count() == 0


@pytest.mark.parametrize("rows", [3, 14, 60, 3000])
def test_code_search_in_rounds_and_in_blocks(spark, rows, monkeypatch):
    """Near, far, equal and repeated codes; small blocks, so that several meet."""
    monkeypatch.setattr(hamming_search, "CODES_AT_ONCE", 700)
    monkeypatch.setattr(hamming_search, "QUERIES_AT_ONCE", 5)
    random = np.random.default_rng(rows)
    values = random.integers(-2**63, 2**63, rows)
    values[rows // 2:] = values[:rows - rows // 2] ^ (1 << random.integers(0, 63, rows - rows // 2))
    values[-rows // 4:] = values[0]
    known = [(i, int(code)) for i, code in enumerate(values)] + [(0, int(values[0]))]
    codes = spark.createDataFrame(known, "vec_id long, code long").repartition(3)
    asked = known[:rows:max(rows // 12, 1)]
    found = {}
    for r in hamming_search.nearest_codes(codes, spark.createDataFrame(asked, "vec_id long, code long"), 6).orderBy("place").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    assert found == {i: sorted((((code ^ other) & (1 << 64) - 1).bit_count(), j) for j, other in known)[:6] for i, code in asked}


def test_more_vectors_get_finer_buckets_and_miss_no_more(spark):
    random = np.random.default_rng(1)
    one, other = random.standard_normal((2, 3000, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.93 * one + np.sqrt(1 - 0.93 ** 2) * other
    strangers = []
    for rows in (50_000, 100_000, 3_200_000):
        plan = vector_dedup.tables_for(rows)
        cells = vector_dedup.buckets(one, *plan)
        assert (cells == vector_dedup.buckets(near, *plan)).any(axis=1).mean() > 0.98
        strangers.append(rows * (cells == vector_dedup.buckets(other, *plan)).sum() / len(one))
    assert strangers[2] < 64 ** 0.5 * strangers[0]          # 64 times the rows


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (None, 3), (5, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_sites_are_parted_by_any_public_suffix(spark, tmp_path):
    (tmp_path / "list").write_text("// sites\ncom\nuk\ngov.uk\ncom.mx\ngithub.io\n\n*.ck\n!www.ck\na.b.c.jp\n公司.cn\n", "utf-8")
    expected = {"x.a.gov.uk": ("gov.uk", "a.gov.uk"), "a.com.mx": ("com.mx", "a.com.mx"), "me.github.io": ("github.io", "me.github.io"),
                "github.io": ("github.io", "github.io"), "x.y.co.ck": ("co.ck", "y.co.ck"), "a.www.ck": ("ck", "www.ck"),
                "ck": ("ck", "ck"), "x.y.a.b.c.jp": ("a.b.c.jp", "y.a.b.c.jp"), "x.b.c.jp": ("jp", "c.jp"), "": ("", ""),
                "x.example.com": ("com", "example.com"), "a.b.xn--55qx5d.cn": ("xn--55qx5d.cn", "b.xn--55qx5d.cn"), "a.b.com:8080": ("com", "b.com"),
                "10.0.0.1:80": ("10.0.0.1", "10.0.0.1"), "11.1.0.1": ("11.1.0.1", "11.1.0.1"), "[::1]:80": ("[::1]", "[::1]")}
    hosts = spark.createDataFrame([(host,) for host in expected], "host string")
    found = url_reputation.registered_domains(hosts, url_reputation.public_suffixes(str(tmp_path / "list")))
    assert {r.host: (r.suffix, r.domain) for r in found.collect()} == expected
    with pytest.raises(FileNotFoundError):
        url_reputation.public_suffixes(str(tmp_path / "none"))


def test_urls_follow_the_longest_rule_and_then_the_record(spark):
    urls = ["http://A.example.NET/fr/1", "https://example.net/en/x?q#f", "http://m.example.com/de/", "http://x.org/fr/9",
            "http://bad.test/a", "http://good.test/a", "no scheme", None, "http://net", "a://b://c/d", "http://xexample.com/de/"]
    bulk = [(1000 + i, f"http://{'bad' if i % 2 else 'good'}.test/{i}") for i in range(400)]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0]), *bulk], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i % 2 == 1) for i, _ in bulk] + [(None, True), (3, None)], "page_id long, bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_reputation.judge_urls(pages, outcomes).where("page_id < 1000").collect()}
    assert found == {
        0: ("a.example.net", "/fr/1", "net/", "block"), 1: ("example.net", "/en/x", "example.net/en/", "allow"),
        2: ("m.example.com", "/de/", "example.com/de/", "block"), 3: ("x.org", "/fr/9", "org/fr/", "allow"),
        4: ("bad.test", "/a", None, "block"), 5: ("good.test", "/a", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("net", "", None, "allow"), 9: ("b:", "//c/d", None, "allow"),
        10: ("xexample.com", "/de/", None, "allow")}
    assert url_reputation.judge_urls(pages, outcomes.where("false")).count() == len(urls) + 1 + len(bulk)
    assert url_reputation.judge_urls(pages.where("false"), outcomes).count() == 0
