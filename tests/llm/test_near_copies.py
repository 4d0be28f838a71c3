"""Near copies among documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from ledgerlens.llm.near_copies import COORDINATES, link_near_copies, often_in_batches


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def groups(texts: dict[int, str | None]) -> dict[int, int]:
    """The smallest id that links lead to."""
    sets, group = {i: shingle_set(x) for i, x in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_those_of_all_pairs(spark):
    # Texts made up for the test: chains of edits, a passage that many share, copies, odd and very long ones.
    random.seed(2)
    words = lambda n: [random.choice("abcdefgh") + str(random.randrange(40)) for _ in range(n)]
    texts, shared = {}, words(60)
    for chain in range(12):
        text = words(random.randrange(5, 250))
        for step in range(8):
            texts[chain * 100 + step] = " ".join(text)
            for _ in range(max(1, len(text) // 60)):
                text[random.randrange(len(text))] = words(1)[0]
    texts |= {5000 + i: " ".join(words(i) + shared) for i in range(40)}
    texts |= {6000: None, 6001: "", 6002: " \t\n", 6003: "One", 6004: "one ", 6005: "é one", 6006: "\u0085 x"}
    texts |= {7000 + i: " ".join(map(str, range(i * 1000, 30000))) for i in range(3)}
    table = spark.createDataFrame([(i, x, "kept") for i, x in texts.items()], "doc_id long, text string, key string")
    got = {x.doc_id: x for x in link_near_copies(table).collect()}
    want = groups(texts)
    assert {i: x.component_id for i, x in got.items()} == want
    assert all(x.n_shingles == len(shingle_set(texts[i])) and x.kept == (want[i] == i) for i, x in got.items())


def test_null_and_repeated_ids_and_no_rows(spark):
    table = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    rows = sorted(map(tuple, link_near_copies(table).collect()), key=str)
    assert rows == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True), (None, 1, 4, False), (None, 1, None, True)]
    assert link_near_copies(table.limit(0)).count() == 0


def test_only_values_that_many_sets_have_are_counted(spark):
    rows = [(k, [7, *range(100 * k, 100 * k + COORDINATES - 1)]) for k in range(1, 40)]
    sets = spark.createDataFrame(rows, "key long, values array<long>").coalesce(1)
    assert [(r.value, r.n) for r in often_in_batches(sets).collect()] == [(7, 39)]
