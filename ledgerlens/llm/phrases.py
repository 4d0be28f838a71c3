"""Phrases of words that occur together more often than apart, counted in suffix subtrees.

The tree of all suffixes, cut at three words, is built in parts that fit in a task's memory. Words
are counted first. A group of subtrees takes the suffixes that begin with some of the words; those
of a very frequent word are dealt by their second word as well, and by the third where that one is
frequent too. Each group sorts its suffixes by themselves, and reads how often a phrase occurs from
the totals of the leaves below it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, store, tasks_for, text_or_empty
from ledgerlens.llm.hashing import mix_bits, word_hashes

#: Phrases that occur less often are no candidates.
LEAST = 10
#: Phrases reported for each language.
BEST = 2000
#: Suffixes in a group of subtrees on average; words with more than a quarter as many are dealt further.
BUDGET = 1 << 19
#: Words that a task counts before it sends their counts on, and bytes of text that it hashes at a time.
HELD, PART = 1 << 19, 1 << 20

_BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]")
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_BREAK = np.zeros(256, np.int32)
_BREAK[[*b".,;:!?\n\v\f\r"]] = 1
_FOLDED[(_BREAK == 1) | (_FOLDED == 9)] = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def parts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined by line ends, about PART bytes at a time.

    Longer texts are cut at the end of a piece, so no phrase is lost.
    """
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            at = 0
            while at < len(text):
                end = _BREAKS.search(text, at + PART) if len(text) - at > PART else None
                part = text[at : end.start() if end else len(text)]
                at += len(part) + 1
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] >= PART:
                    sizes[lang] = 0
                    yield lang, b"\n".join(waiting.pop(lang))
    for lang, parts in waiting.items():
        yield lang, b"\n".join(parts)


def hash_words(lang: str, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's folded bytes, where its words start, their hashes with the language, and the piece that each is in."""
    data = np.frombuffer(text, np.uint8)
    folded = _FOLDED[data]
    starts, hashes = word_hashes(folded)
    salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    return folded, starts, mix_bits(hashes + salt), np.cumsum(_BREAK[data])[starts]


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, id, n``: how often each word occurs at least LEAST times; ``word`` is null for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple]] = {}
        for lang, text in parts_by_language(batches):
            held.setdefault(lang, []).append(hash_words(lang, text)[:3])
            if sum(len(x[1]) for x in held[lang]) >= HELD:
                yield totals(lang, held.pop(lang))
        for lang, parts in held.items():
            yield totals(lang, parts)

    def totals(lang: str, parts: list[tuple]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *(len(x[0]) + 1 for x in parts)])
        data = np.concatenate([y for x in parts for y in (x[0], _FOLDED[9:10])])
        starts = np.concatenate([x[1] + at for x, at in zip(parts, offsets, strict=False)])
        ids, first, n = np.unique(np.concatenate([x[2] for x in parts]), return_index=True, return_counts=True)
        starts, spaces, raw = starts[first], np.flatnonzero(data == 32), data.tobytes()
        ends = spaces[np.searchsorted(spaces, starts)]
        words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        columns = [pa.array([lang] * (len(ids) + 1)), pa.array([*words, None], pa.binary()), pa.array([*ids.view(np.int64), None], pa.int64()), pa.array([*n, n.sum()], pa.int64())]
        return pa.record_batch(columns, ["lang", "word", "id", "n"])

    counted = docs.mapInArrow(count, "lang string, word binary, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= LEAST) | F.col("word").isNull()).withColumn("word", F.col("word").cast("string"))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def suffix_leaves(docs: DataFrame, frequent: np.ndarray, groups: int) -> DataFrame:
    """``part, leaves``: the suffixes of at least two words, cut at three, dealt to groups of subtrees.

    ``leaves`` packs the three words' hashes, 0 for none, and a count for each different suffix.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, text in parts_by_language(batches):
            _, _, words, piece = hash_words(lang, text)
            second = np.where(piece[1:] == piece[:-1], words[1:], np.uint64(0))
            third = np.append(np.where(piece[2:] == piece[:-2], words[2:], np.uint64(0)), np.uint64(0))[: len(second)]
            held.append(np.stack([words[:-1], second, third])[:, second != 0])
            size += held[-1].shape[1]
            if size >= HELD:
                yield pack(np.concatenate(held, axis=1))
                held, size = [], 0
        if size:
            yield pack(np.concatenate(held, axis=1))

    def pack(suffixes: np.ndarray) -> pa.RecordBatch:
        first, second, third = suffixes
        pairs = mix_bits(first * _STEP + second)
        whole = mix_bits(pairs * _STEP + third)
        often = is_in(first, frequent)
        prefix = np.where(often, np.where(often & is_in(second, frequent), whole, pairs), first)
        part = prefix % np.uint64(groups)
        # Equal suffixes come together, as do those of a word, which makes them small when compressed.
        order = np.lexsort([first >> np.uint64(32) << np.uint64(32) | whole >> np.uint64(32), part])
        suffixes, part = suffixes[:, order], part[order]
        new = np.flatnonzero(np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)))
        counts = np.diff(np.append(new, len(part))).astype(np.uint32)
        suffixes, part = suffixes[:, new], part[new]
        edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
        leaves = [suffixes[:, a:b].tobytes() + counts[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
        return pa.record_batch([pa.array(part[edges[:-1]].astype(np.int32)), pa.array(leaves, pa.binary())], ["part", "leaves"])

    return docs.mapInArrow(deal, "part int, leaves binary")


def subtree_counts(leaves: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``first, second, third, n``: how often each phrase occurs at least LEAST times; ``third`` is 0 for two words."""

    def build(table: pa.Table) -> pa.Table:
        suffixes, counts = [], []
        for packed in table.column("leaves").to_pylist():
            size = len(packed) // 28
            suffixes.append(np.frombuffer(packed, np.uint64, 3 * size).reshape(3, size))
            counts.append(np.frombuffer(packed, np.uint32, size, 24 * size))
        first, second, third = np.concatenate(suffixes, axis=1)
        counts = np.concatenate(counts).astype(np.int64)
        pairs = mix_bits(first * _STEP + second)
        at, n = node_totals(mix_bits(pairs * _STEP + third), counts)
        keep = (n >= LEAST) & (third[at] != 0)
        at, n = at[keep], n[keep]
        pair_at, pair_n = node_totals(pairs, counts)
        # The suffixes of two frequent words are in several groups; what each has is added up later.
        keep = (pair_n >= LEAST) | is_in(first[pair_at], frequent) & is_in(second[pair_at], frequent)
        pair_at, pair_n = pair_at[keep], pair_n[keep]
        both = np.append(at, pair_at)
        columns = [first[both], second[both], np.append(third[at], np.zeros(len(pair_at), np.uint64)), np.append(n, pair_n)]
        return pa.table([pa.array(x.view(np.int64)) for x in columns], ["first", "second", "third", "n"])

    def node_totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each different key, one of its leaves, and the sum of their counts."""
        order = np.argsort(keys)
        starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        return order[starts], np.add.reduceat(counts[order], starts)

    counted = leaves.groupBy("part").applyInArrow(build, "first long, second long, third long, n long")
    return counted.groupBy("first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def cut_score(whole: str, left: str, right: str) -> Column:
    """A million times the squared count of a phrase by those of its two parts, rounded down, in exact integers."""
    a, l, r = (f"CAST({x} AS decimal(16, 0))" for x in (whole, left, right))
    return F.expr(f"({a} * {a} * CAST(1000000 AS decimal(7, 0))) div ({l} * {r})")


def mine_phrases(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two or three words of each language in ``docs`` (``lang, text``).

    Columns are ``lang, rank, phrase, a, l, r, n, score``: a phrase occurs ``a`` times, its parts
    ``l`` and ``r`` times, where it is cut so that ``score`` is lowest, and the language has ``n``
    words. A phrase is left out when at least half of its occurrences are in one longer phrase.
    Letters A to Z are folded, and phrases don't cross ``.,;:!?`` or line ends. A null text is
    empty, a null language is ``und``, and no texts give no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    words = store(count_words(texts), "phrase-words")
    totals = words.where("word IS NULL").select("lang", F.col("n").alias("in_lang"))
    n = totals.agg(F.sum("in_lang")).first()[0] or 0
    # At most 4 * n / BUDGET words can be this frequent.
    frequent = words.where("word IS NOT NULL").where(F.col("n") > BUDGET // 4).select("id").collect()
    frequent = np.sort(np.array([x.id for x in frequent], np.int64).view(np.uint64))
    leaves = suffix_leaves(texts, frequent, 1 + n // BUDGET)
    nodes = store(subtree_counts(leaves, frequent), "phrase-counts")

    def word(place: str) -> DataFrame:
        return words.where("word IS NOT NULL").select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"), F.col("lang").alias(f"{place}_lang"))

    pairs = nodes.where("third = 0").drop("third").join(word("first"), "first").join(word("second"), "second")
    pairs = store(pairs.select("first", "second", F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"), F.col("first_n").alias("l"), F.col("second_n").alias("r")), "phrase-pairs")
    heads = pairs.select("first", "second", F.col("a").alias("head_n"))
    tails = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail_n"), F.col("phrase").alias("tail"))
    triples = nodes.where("third != 0").join(heads, ["first", "second"]).join(tails, ["second", "third"]).join(word("first"), "first").join(word("third"), "third")
    early, late = cut_score("n", "first_n", "tail_n"), cut_score("n", "head_n", "third_n")
    triples = store(triples.select(
        "first", "second", "third", F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_word", "tail").alias("phrase"), F.col("n").alias("a"),
        F.when(early <= late, F.col("first_n")).otherwise(F.col("head_n")).alias("l"),
        F.when(early <= late, F.col("tail_n")).otherwise(F.col("third_n")).alias("r"),
    ), "phrase-triples")
    inside = triples.select("a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("part"))
    inside = inside.groupBy("part.first", "part.second").agg(F.max("a").alias("longer"))
    kept = pairs.join(inside, ["first", "second"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    columns = ["lang", "phrase", "a", "l", "r"]
    scored = kept.select(*columns).unionByName(triples.select(*columns)).withColumn("score", cut_score("a", "l", "r"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of a language are among the best of its parts, so no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(tasks_for(docs.sparkSession)))
    parts = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    ranked = parts.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("in_lang").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return mine_phrases(read_documents(spark, folder, "lang", "text"))
