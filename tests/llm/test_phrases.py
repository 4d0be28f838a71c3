"""Phrase mining against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import phrases


def strongest(texts: list[tuple], best: int) -> list[tuple]:
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        candidates = {x: a for x, a in n.items() if len(x) > 1 and a >= 10}
        rows = []
        for phrase, a in candidates.items():
            if len(phrase) == 2 and any(100 * b >= 50 * a for x, b in candidates.items() if len(x) == 3 and phrase in (x[:2], x[1:])):
                continue
            score, cut = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), n[phrase[:cut]], n[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("budget", [1 << 20, 400])
def test_phrases_equal_those_of_plain_python(spark, monkeypatch, budget):
    # Texts made up for the test; the small budget deals frequent words to many groups.
    monkeypatch.setattr(phrases, "BUDGET", budget)
    random.seed(budget)
    words = ["the", "The", "of", "new", "york", "city", "é", "über", "日本", "x y", "a-b"]
    text = lambda n: "".join(random.choice(words) + random.choice([" ", " ", " \t", ", ", ".", "\r\n"]) for _ in range(n))
    texts = [(lang, text(size)) for lang in ("en", "de", None, "und") for size in (1, 2, 30, 300, 4000)]
    texts += [("long", "big apple, " * 200_000), ("fr", None), ("fr", ""), ("fr", " . "), ("la", "ave " * 15)] + [("en", "rare pair")] * 12
    table = spark.createDataFrame([(*x, 1) for x in texts], "lang string, text string, n int")
    for best in (5, 2000):
        assert sorted(map(tuple, phrases.mine_phrases(table, best).collect())) == strongest(texts, best)


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(10**12 + 1, 10**12 + 3, 10**12 + 7)], "a long, l long, r long")
    assert row.select(phrases.cut_score("a", "l", "r")).first()[0] == 10**6 * (10**12 + 1) ** 2 // ((10**12 + 3) * (10**12 + 7))


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
