"""Operators on texts against plain Python over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, fingerprints, mixing, pages, privacy, repeats, similarity_join, token_shards
from ledgerlens.llm.fingerprints import Fingerprint
from ledgerlens.llm.lexicon import Lexicon, compile_lexicon
from ledgerlens.llm.suffixes import suffix_array
from ledgerlens.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string"
ODD = [None, "", " \n\t", "it's We'LL", "ΑΣ ΣΑΣ σς", "İstanbul ǅ ½²x", "<|endoftext|> hi <|startoftext|>", "日本語 テスト é é 😀", "a" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # An extra column has a name that the operators use themselves.
    return spark.createDataFrame([(i, x, "kept") for i, x in enumerate(ODD)] + [(None, "x y", None)], SCHEMA + ", mark string")


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_and_decoding_equal_the_library(odd_docs):
    library = tokenizer()
    rows = bpe.decode_documents(bpe.encode_documents(odd_docs)).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens) == (struct.pack(f"<{len(ids)}I", *ids), len(ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_knows_its_words_only():
    words = {"".join(random.Random(i).choices("abc", k=i % 7 + 1)): struct.pack("<II", i, 7) for i in range(300)}
    lexicon = Lexicon(compile_lexicon(words.items()))
    assert all(lexicon.get(word) == ids for word, ids in words.items())
    assert lexicon.get("zz") is None and Lexicon(compile_lexicon([])).get("a") is None


def test_wavelet_matrix_reads_counts_and_finds():
    for size in (0, 1, 511, 512, 700):
        ids = np.random.default_rng(size).integers(0, 50, size).astype(np.uint16)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 6).to_bytes())
        assert (matrix.to_array() == ids).all() and [matrix.access(i) for i in range(0, size, 97)] == ids[::97].tolist()
        for value in range(0, 60, 7):
            places = np.flatnonzero(ids == value)
            assert matrix.count(value) == len(places)
            assert [matrix.select(value, k) for k in range(len(places))] == places.tolist()


def test_token_shards_give_back_every_document(spark, odd_docs, tmp_path):
    docs = odd_docs.where("doc_id IS NOT NULL")
    token_shards.write_shards(docs, str(tmp_path / "shards"), shard_tokens=10)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_shards.read_shards(spark, str(tmp_path / "shards")).collect()}
    library, start = tokenizer(), 0
    for doc_id, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[doc_id] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 9), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, None, "a")], SCHEMA + ", source string")
    words, mixed = Counter(), Counter()
    for _, text, source in rows:
        words[source] += text.count("w")
    mix = mixing.mix_sources(docs).collect()
    for row in mix:
        mixed[row.source] += (row.text or "").count("w")
    total, weights = sum(words.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    for source, weight in weights.items():
        assert abs(mixed[source] - total * weight / 7) < 20
    assert max(Counter(row.doc_id for row in mix).values()) <= 3
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_end_at_what_sources_can_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 5)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.set_targets(sizes, mixing.rotating_weights(sizes)).collect()}
    assert got == {"a": 30.0, "b": 770.0, "c": 300.0, None: 15.0}


def test_likeness_of_long_repetitive_texts():
    long, half = Fingerprint.of("so " * 70_000), Fingerprint.of("so " * 35_000 + "different words here " * 10)
    assert abs(long.likeness(half) - 0.5) < 0.05 and Fingerprint.parse(str(long)).likeness(half) == long.likeness(half)


def test_fingerprints_add_up_and_measure_likeness(odd_docs):
    a, b = "one two three four\nfive", "six seven eight nine\n\nx"
    assert Fingerprint.of(a) + Fingerprint.of(b) == Fingerprint.of(f"{b}\n{a}") != Fingerprint.of(a)
    assert Fingerprint.parse(str(Fingerprint.of(f"{a}\n{b}") - Fingerprint.of(b))) == Fingerprint.of(a)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edited(odd_docs.where("doc_id IS NOT NULL")).collect()}
    for doc_id, text in enumerate(ODD):
        text, after = text or "", ODD[(doc_id + 1) % len(ODD)] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[9].near_next == 1.0 and rows[9].fingerprint == rows[10].fingerprint


def similar_components(rows):
    sets, parent = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_similar_documents_equal_all_pairs(spark):
    rng, rows = random.Random(3), []
    for size in [1, 3, 5, 6, 8, 10, 14, 20, 21, 25, 60, 90, 300] * 4:
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(rng.choice([1, 2, 5])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.choice([0, 1])] = [f"w{rng.randrange(3000)}"] * rng.choice([0, 1, 5])
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "")]
    docs, want = spark.createDataFrame(rows, SCHEMA), similar_components(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.link_similar(docs).collect()} == want
    kept = [r.doc_id for r in similarity_join.drop_similar(docs.union(docs.limit(5))).collect()]
    assert sorted(kept) == sorted({component for _, component in want.values()})


def test_unrelated_documents_stay_when_ids_are_null_or_repeated(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[4]), (9, texts[4]), (None, ""), (None, None)]
    kept = [(r.doc_id, r.text) for r in similarity_join.drop_similar(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(kept) == 7 and {(None, texts[0]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (None, ""), (None, None)} < set(kept)


def test_similar_documents_around_a_shared_passage(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(120)]
    rows = []
    for i in range(90):
        words = list(passage)
        if i % 3:  # edits within the passage
            for _ in range(rng.randrange(1, 7)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        else:  # text of its own after the passage
            words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(80))]
        rows.append((i, " ".join(words)))
    want = similar_components(rows)
    found = similarity_join.link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert 1 < len({component for _, component in want.values()}) < len(rows)


def test_sets_under_one_element_are_shuffled_once_to_compare_them(spark, tmp_path, capsys):
    rows = [(1, (0, 20, 5), 5, [0] * 16), (1, (0, 20, 3), 3, [1] + [0] * 15), (1, (0, 20, 4), 4, [-1] * 16), (1, (9, 20, 6), 6, [0] * 16), (2, (0, 20, 7), 7, [0] * 16)]
    layout = "element long, of struct<before: int, size: int, key: long>, root long, brief array<long>"
    spark.createDataFrame(rows, layout).write.parquet(str(tmp_path / "apart"))
    pairs = similarity_join.pairs_apart(spark.read.parquet(str(tmp_path / "apart")))
    assert [tuple(r) for r in pairs.collect()] == [(3, 5)]
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        similarity_join.pairs_apart(spark.read.parquet(str(tmp_path / "apart"))).explain()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert "ReusedExchange" in capsys.readouterr().out


def test_large_sets_are_compared_when_they_share_enough_elements(spark):
    rng, rows, similar = random.Random(2), [], set()
    empty = np.zeros(0, np.uint64)
    shapes = [(300, 50, 50), (300, 100, 0), (300, 0, 100), (30, 5, 5), (600, 150, 20), (3, 1, 0), (900, 0, 0), (2400, 400, 400)]
    for number, (both, one, other) in enumerate(shapes * 2):
        # What only one set has comes first in one half of the cases, and anywhere in the other.
        places = list(range(both + one + other))
        if number >= len(shapes):
            rng.shuffle(places)
        own, its, shared = places[:one], places[one : one + other], places[one + other :]
        sets = [np.sort(np.array(x, np.uint64)) + np.uint64(number * 10_000) for x in (own + shared, its + shared)]
        before = [{int(e): i for i, e in enumerate(similarity_join.first_elements(x, empty))} for x in sets]
        for side, elements in enumerate(sets):
            for element, at in before[side].items():
                if 3 * (at + min(at, before[1 - side].get(element, at))) <= len(elements):
                    rows.append((element, (at, len(elements), 2 * number + side), 2 * number + side, [0] * 16))
        if 100 * both >= 75 * (both + one + other):
            similar.add((2 * number, 2 * number + 1))
    layout = "element long, of struct<before: int, size: int, key: long>, root long, brief array<long>"
    pairs = similarity_join.pairs_apart(spark.createDataFrame(rows, layout)).collect()
    found = {tuple(x) for x in pairs}
    assert len(found) == len(pairs) and similar <= found
    rows = [(1, (3, 3000, key), key, [0] * 16) for key in (1, 2)]  # one element in common, by chance
    assert similarity_join.pairs_apart(spark.createDataFrame(rows, layout)).isEmpty()


def test_similar_sets_meet_among_a_quarter_of_their_elements():
    rng = np.random.default_rng(9)
    for size in (1, 3, 4, 8, 60, 300, 350):
        one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        other = one[size // 4 :]
        for common in (one[:0], one[::3]):
            firsts = [similarity_join.first_elements(x, common) for x in (one, other)]
            assert [len(x) for x in firsts] == [len(x) // 4 + 1 for x in (one, other)]
            assert len(np.intersect1d(*firsts))


def test_repeated_strings_equal_a_count_of_all_windows(spark, monkeypatch):
    rng = random.Random(4)

    def words(n):
        return " ".join(f"w{rng.randrange(500)}" for _ in range(n))

    passages = [words(n) for n in (60, 90, 110, 300)]
    texts = [" ".join(rng.choice([*passages, words(rng.choice([3, 130]))]) for _ in range(rng.randrange(5))) for _ in range(60)]
    texts += [words(60) + passages[1][:380] + words(50) for _ in range(20)] + ["a" * 1500, "é" * 250, "é" * 250, None, ""]
    data, seen = [(x or "").encode() for x in texts], Counter()
    for text in data:
        seen.update(text[k : k + 400] for k in range(len(text) - 399))
    want = {}
    for i, text in enumerate(data):
        covered = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                covered[k : k + 400] = True
        want[i] = (bytes(np.frombuffer(text, np.uint8)[~covered]), int((np.diff(covered.astype(int), prepend=0) == 1).sum()))
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for share in (repeats.SHARE, 3000):  # the second sends some anchors the way of the large ones
        monkeypatch.setattr(repeats, "SHARE", share)
        assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect()} == want


def test_suffix_array():
    rng = random.Random(1)
    for size in [0, 1, 2, 5, 9] * 20 + [60] * 60:
        text = bytes(rng.choices(b"abc"[: rng.choice([1, 2, 3])], k=size))
        assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def test_private_values_and_revealing_terms(spark):
    # All names and numbers are made up.
    texts = [None, "", "call +1 (555) 010-9999 or a.b@x.com, 10.0.0.300 10.0.0.30", "4111 1111 1111 1111 and 4111111111111112", "1" * 3000, "a@b.c@d.e_f@g.h"]
    texts += [f"{x} says {x} Zorblax zap@corp.com of {x}" for x in ("one", "two", "six", "ten")]
    texts.append("says of " * 300)  # words that occur elsewhere reveal little
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: [(texts[r.doc_id][s.start : s.end], privacy.KINDS[s.kind]) for s in r.spans] for r in privacy.find_private_spans(docs).collect()}
    assert found[0] == found[1] == found[4] == []
    assert found[2] == [("+1 (555) 010-9999", "phone"), ("a.b@x.com", "email"), ("10.0.0.30", "ip")]
    assert found[3] == [("4111 1111 1111 1111", "card")]
    assert found[5] == [("a@b.c", "email"), ("d.e_f@g.h", "email")]
    assert found[6] == [("Zorblax", "term"), ("zap@corp.com", "email")]
    masked = {r.doc_id: r.text for r in privacy.mask_private(docs).collect()}
    assert masked[6] == "one says one ******* [EMAIL] of one" and masked[0] is None and masked[4] == texts[4]


def test_articles_without_what_surrounds_them(spark):
    html = (
        '<html><body><div class="site-header">Logo</div><div class="wrap"><div class="side-menu">a b</div><div class="post-7"><h2>T &amp; x</h2>'
        "<p>%s<b>wo</b>rld<br>1 < 2<form>f</form><ul><li>one<li>two</ul><div class='comments'>nice</div></div></div><div class=cookie-notice>ok</div>"
    )
    rows = [(i, f"http://h.com/{i}", html % ("Hello " * i)) for i in range(8)] + [(90, None, None), (91, "", "plain"), (92, "x://", "<p>only<p>two")]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "T & x\nHello Hello world 1 < 2\none\ntwo"
    assert (got[90], got[91], got[92]) == ("", "plain", "only\ntwo")


def test_articles_in_elements_that_name_a_side_part(spark):
    html = (
        '<html><body class="home has-sidebar"><nav>Home</nav><div class="comments-open"><article><h1>Title</h1><p>%s</p><h2 id="related-work">Related work</h2>'
        '<section id="search-algorithms"><p>Trees</p></section><div id="comments">nice</div></article></div><div class="sidebar">Latest</div></body></html>'
    )
    plain = '<body class="no-sidebar"><form id="page"><div class="menu">a b</div><div><p>%s</p></div></form></body>'
    rows = [(i, f"http://{'hg'[i % 2]}.com/{i}", (plain if i % 2 else html) % ("Some words " * 9)) for i in range(8)]
    # A layout that only one page of many has.
    rows += [(i, f"http://r.com/{i}", f"<body><p>{'Some words ' * 9}</p></body>") for i in range(100, 140)]
    rows.append((140, "http://r.com/x", f'<body class="search-off"><div class="share-0"><p>{"Rare words " * 9}</p></div><div class="share">Tell</div></body>'))
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    words = ("Some words " * 9).strip()
    assert got[0] == f"Title\n{words}\nRelated work\nTrees"
    assert got[1] == words and got[140] == words.replace("Some", "Rare")
