"""Text operators against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (bpe_automaton, extendible_shards, language_profiles, packing, secret_scan, simhash,
                          token_files)
from tillroll.llm.word_tokens import tokenizer_file, word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, node long"

# Made-up texts; the credentials belong to nobody.
PROSE = "the quick brown fox jumps over the lazy dog and runs on through the old wood until night falls again"
TEXTS = [None, "", " ", "  two  spaces \n\n and\tlines ", PROSE, PROSE, PROSE.upper(), "a" * 3000, "é漢字 👩‍👩‍👧 ß",
         "x<|endoftext|> y <|endoftext|>", "it's 12,345 don't", f"{PROSE} " * 300, "\x1c odd \x1c blanks",
         'password = "hunter22x" and token: abc, secret=token: abcdefgh', "AKIA" + "A1B2" * 5, "0123456789abcdef" * 2,
         "Élan ÀÖ' Straße, naïve_ `ok` ÿes... ªº µm e\u0301! d'll we're' ÷×, x's. ΣΑΣ, A\u0300"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}", "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def tokenizer(name):
    found = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_bpe_automaton_equals_the_library_and_reads_back(docs, none):
    path, encode = tokenizer_file("byte_bpe_50k.json"), tokenizer("byte_bpe_50k.json")
    found = bpe_automaton.decode(bpe_automaton.encode(docs, path), path).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert (row.ids, row.text) == (encode(text), text)
    assert bpe_automaton.encode(none, path).count() == 0


def test_an_arc_leads_to_the_next_shorter_one():
    labels = {0: b"a", 1: b"b", 2: b"c", 3: b"ab", 4: b"bc", 5: b"abc"}
    automaton = bpe_automaton.Automaton(labels, [(1, 2, 4), (0, 1, 3), (0, 4, 5)])
    arc, tokens = automaton.longest[-1], []
    while arc:
        tokens.append(arc[0])
        arc = arc[-1]
    assert tokens == [5, 3, 0]
    assert [automaton.encode(word) for word in (b"abc", b"abbc", b"aab", b"")] == [[5], [3, 4], [0, 3], []]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name):
    encode, read = tokenizer(name), word_tokenizer(tokenizer_file(name))
    pieces = ["a", "B", "'S", "'", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "Σ", "İ", "é", "e\u0301", "½", "7", ".", "<|endoftext|>",
              "<|ENDOFTEXT|>", "Word", "word"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(pieces, random.integers(1, 12))) for _ in range(2000)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in read(texts)] == [encode(text) for text in texts]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, none):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    for i in prints:
        assert (found[i].fingerprint, found[i].component_id) == (f"{prints[i]:016x}", group[i])
    assert simhash.near_duplicates(docs).count() == len(TEXTS) + 2
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("most_bits", [0, 4, 5])
def test_fingerprints_some_bits_apart_are_linked(docs, monkeypatch, most_bits):
    """Made-up fingerprints at every distance from 1 to 7 bits, in either half or both."""
    random = np.random.default_rng(2)
    prints, node = {}, 0
    for distance in range(1, 8):
        for _ in range(12):
            base = int(random.integers(-2**63, 2**63)) & (1 << 64) - 1
            flips = sum(1 << int(bit) for bit in random.permutation(64)[:distance])
            for bits in (base, base ^ flips):
                prints[node] = bits
                node += 1
    rows = [(i, i, bits - (1 << 64) if bits >> 63 else bits) for i, bits in prints.items()]
    made = docs.sparkSession.createDataFrame(rows, "doc_id long, text_hash long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: made)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, most_bits=most_bits).collect()}
    assert found == {i: i - i % 2 if (prints[i] ^ prints[i - i % 2]).bit_count() <= most_bits else i for i in prints}


def test_secrets_equal_plain_patterns_and_examples_are_told_apart(spark, docs, none):
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    for i, text in enumerate(TEXTS):
        expected = []
        for rank, detector in enumerate(secret_scan.BASE):
            pattern = detector.pattern.replace("[0-9a-f]{24,}", "[0-9a-f]+")
            expected += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text or "")
                         if len(m[detector.group]) >= detector.least]
        assert [(s.start, s.rank, s.stop) for s in found[i]] == sorted(expected)
    copied = spark.createDataFrame([(i, "token=copied-example", None, f"s{i}", None, None) for i in range(9)]
                                   + [(9, "é token=only-mine-1 only-mine-1", None, "s1", None, None), (10, None, None, None, None, None)],
                                   SCHEMA)
    texts = {r.doc_id: r.text for r in secret_scan.remove_live_secrets(copied).collect()}
    assert texts[0] == "token=copied-example" and texts[10] is None
    assert texts[9] == f"é token={secret_scan.MASK} {secret_scan.MASK}"
    assert secret_scan.find_secrets(none).count() == 0


def test_a_credential_of_few_owners_is_live_in_any_number_of_documents(spark):
    # Made-up credentials.
    issued = "ghp_" + "A1b2" * 9
    rows = [(i, f"note {i} token=repeated-key-1", "s1") for i in range(30)] + [(i, issued, "s2") for i in range(30, 60)]
    repeated = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in secret_scan.remove_live_secrets(repeated).collect()}
    assert texts == {i: f"note {i} token={secret_scan.MASK}" if i < 30 else secret_scan.MASK for i in range(60)}
    spans = secret_scan.find_secrets(repeated).where("doc_id >= 30").collect()
    assert [[(s.kind, s.live, s.owners, s.repositories) for s in r.spans] for r in spans] == [[("issued", True, 1, 30)]] * 30


def test_a_credential_inside_another_leaves_no_rest(spark):
    # Made-up credentials.
    cases = {"password=acme2024 and token=acme2024-prod-77x, é acme2024-prod-77x acme2024": "password=# and token=#, é # #",
             "secret: removed, token=0123456789abcdef01234567": "secret: #, token=#",
             "password=token=acme20 or token=acme2024x": "password=# or token=#"}
    rows = spark.createDataFrame([(i, text, "s1") for i, text in enumerate(cases)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in secret_scan.remove_live_secrets(rows).collect()}
    assert found == {i: text.replace("#", secret_scan.MASK) for i, text in enumerate(cases.values())}


def test_languages_are_told_apart_on_held_out_texts(spark, docs, none):
    words = {"en": "the of and thing over with about there", "de": "der und nicht schön über auch ein machen"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words[lang].split())), lang)
            for i, lang in enumerate(["en", "de"] * 20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles.learn_profiles(texts.where("doc_id < 20"))
    found = {r.doc_id: r.lang_pred for r in language_profiles.identify_languages(texts, profiles).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    odd = {r.doc_id: r for r in language_profiles.identify_languages(docs, profiles).collect()}
    assert [(odd[i].lang_pred, odd[i].score) for i in (0, 1, 2)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language_profiles.learn_profiles(none) == {}


def test_long_texts_are_counted_in_slices(monkeypatch):
    texts = [PROSE, " é  ", "", "x" * 90, *(t for t in TEXTS if t)]
    whole = [language_profiles.count_grams(text) for text in texts]
    monkeypatch.setattr(language_profiles, "SLICE", 7)
    for text, (grams, times) in zip(texts, whole):
        sliced = language_profiles.count_grams(text)
        assert sliced[0].tolist() == grams.tolist() and sliced[1].tolist() == times.tolist()


def test_stages_read_each_text_once_and_move_it_once(docs):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    languages = plan(language_profiles.with_languages(docs, {"en": [1]}))
    assert languages.count("MapInArrow") == 1 and "EvalPython" not in languages
    groups = plan(simhash.without_near_duplicates(docs.coalesce(1)))
    assert groups.count("Exchange hashpartitioning") <= 2  # the documents, and the keys to keep


def test_texts_labelled_unknown_get_a_learned_language(spark):
    rows = [(1, "the of and thing", "en"), (2, "der und nicht auch", "de"), (3, "xyzzy plugh", "und"), (4, "xyzzy plugh", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles.learn_profiles(texts)
    assert set(profiles) == {"en", "de"}
    found = {r.doc_id: r.lang for r in language_profiles.with_languages(texts, profiles).collect()}
    assert set(found) == {1, 2, 3, 4} and set(found.values()) == {"en", "de"}


def test_texts_without_letters_go_even_if_no_language_is_labelled(spark):
    rows = [(1, "words", None), (2, "12 + 34", None), (3, None, None), (4, "é", "und"), (5, "", "und")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.identified(spark, texts, "").collect())) == [rows[0], rows[3]]


def test_token_files_keep_order_and_ids(spark, docs, none, tmp_path):
    path, encode = tokenizer_file("word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    kept = docs.where("doc_id IS NOT NULL").distinct()
    token_files.write_tokens(kept, f"{tmp_path}/tokens", path, end_id=1)
    found = token_files.with_checksums(token_files.read_tokens(spark, f"{tmp_path}/tokens")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, TEXTS, strict=True):
        ids = [*encode(text), 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_tokens(none, f"{tmp_path}/none", path, end_id=1)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_packing_cuts_only_long_documents_and_leaves_no_gap(docs, none):
    path, encode = tokenizer_file("byte_bpe_50k.json"), tokenizer("byte_bpe_50k.json")
    found = packing.pack(docs.where("doc_id IS NOT NULL").distinct(), path, end_id=2, size=64).collect()
    ends, sizes = {}, {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    for row in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        ids = [*encode(TEXTS[row.doc_id]), 2]
        assert row.start == sizes.get(row.doc_id, 0) and (row.piece == 0 or row.length == 64)
        assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start:row.start + row.length], "<u4").tobytes())
        sizes[row.doc_id] = row.start + row.length
    assert sizes == {i: len(encode(text)) + 1 for i, text in enumerate(TEXTS)}
    assert len(ends) <= -(-sum(sizes.values()) // 64) + 1
    assert packing.pack(none, path, end_id=2).count() == 0


def test_shards_fit_and_keep_every_row(spark, none, tmp_path):
    rows = [(i, "word " * (i % 50), None, None, None, None) for i in range(400)] + [(7, "copy " * 20,) + (None,) * 4] * 90
    rows += [(1000, "long " * 1000,) + (None,) * 4, (1001, None) + (None,) * 4]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    extendible_shards.write_shards(docs, f"{tmp_path}/shards", most_bytes=2000)
    found = extendible_shards.read_shards(spark, f"{tmp_path}/shards", docs.schema)
    assert found.count() == len(rows)
    sizes = found.groupBy("shard").agg(F.sum(F.length("text")).alias("bytes"), F.count("*").alias("rows")).collect()
    assert all((r.bytes or 0) <= 2000 or r.rows == 1 for r in sizes)
    extendible_shards.write_shards(none, f"{tmp_path}/none")
    assert extendible_shards.read_shards(spark, f"{tmp_path}/none", none.schema).columns == [*none.columns, "shard"]
    assert extendible_shards.read_shards(spark, f"{tmp_path}/none", none.schema).count() == 0


def test_only_shards_that_are_too_large_split(spark):
    """The directory against one that splits bucket by bucket; columns named like the operator's own stay."""
    rows = [(i, "x" * (i * 37 % 400), f"{i}", i, None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _hash string, _bytes long, _bucket string").repartition(3)
    hashes = {r.doc_id: (r.bits, len(r.text)) for r in
              docs.select("doc_id", "text", F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0").alias("bits")).collect()}
    expected, waiting = {}, [""]
    while waiting:
        prefix = waiting.pop()
        inside = {i: size for i, (bits, size) in hashes.items() if bits.startswith(prefix)}
        if sum(inside.values()) <= 5000:
            expected |= {i: f"s{prefix}" for i in inside}
        else:
            waiting += [prefix + "0", prefix + "1"]
    found = extendible_shards.assign_shards(docs, most_bytes=5000).collect()
    assert {r.doc_id: r.shard for r in found} == expected
    assert sorted(tuple(r)[:5] for r in found) == rows


def test_stages_keep_columns_and_clean_documents(spark, docs):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert kept.where("doc_id = 4").count() >= 1, name
    ids = [r.doc_id for r in corpus_pipeline.STAGES[1][1](spark, docs, "").collect()]
    assert ids.count(4) == 1 and 5 not in ids and 6 not in ids
    assert ids.count(None) == 1


def test_texts_that_share_an_id_are_deduplicated_apart(spark):
    rows = [(1, PROSE), (1, "something else"), (1, PROSE), (2, PROSE), (None, "of its own"), (None, "of its own"), (3, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {tuple(r) for r in kept.collect()} == {(1, PROSE), (1, "something else"), (None, "of its own"), (3, None)}
    assert kept.count() == 4
