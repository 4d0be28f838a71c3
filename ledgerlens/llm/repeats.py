"""Remove long byte strings that a corpus repeats, with suffix arrays over small shares of it.

Every window of WIDTH bytes has an anchor: its first part of CORE bytes whose hash is lowest. Equal
windows have equal anchors, so windows are shared out by anchor, and those that follow each other
with the same one travel together as a piece of text. A piece that occurs again is repeated as a
whole. Where different pieces share an anchor, a suffix array of them brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, store, tasks_for, text_or_empty
from ledgerlens.llm.hashing import mix_bits
from ledgerlens.llm.suffixes import suffix_array

#: Bytes of a string that must not occur twice, and of the part that places it.
WIDTH, CORE = 400, 240
#: Bytes that one suffix array covers. Anchors with more text are shared out by single windows.
SHARE = 200_000
#: Bytes of a text that are hashed at a time.
STRETCH = 1 << 20
#: Bits of the filter that picks the pieces to compare.
FILTER_BITS = 1 << 25

_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    size = STRETCH + WIDTH
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def part_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all parts of ``size`` bytes of at most one stretch, in their order."""
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix_bits((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[size - 1 : size - 1 + count])


def cut_pieces(text: bytes) -> tuple[np.ndarray, ...]:
    """Begin and end of the window starts of each piece, the hashes of its anchor and of the whole
    piece, and where the anchor begins."""
    found = [np.zeros((0, 5), np.int64)]
    for offset in range(0, len(text) - WIDTH + 1, STRETCH):
        data = np.frombuffer(text, np.uint8)[offset : offset + STRETCH + WIDTH - 1]
        cores = part_hashes(data, CORE)
        # The position in the low bits makes the first of equal parts the lowest.
        low = np.uint64(2 * STRETCH - 1)
        anchors = window_minima((cores & ~low) | np.arange(len(cores), dtype=np.uint64), WIDTH - CORE + 1) & low
        begins = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] + np.uint64(1)))
        ends = np.append(begins[1:], len(anchors))
        anchors = anchors[begins].astype(np.int64)
        # Windows of a piece hold its anchor, so its first and last window cover it without a gap.
        starts = part_hashes(data, WIDTH)
        own = mix_bits(mix_bits(starts[begins] + (ends - begins).astype(np.uint64)) + starts[ends - 1]) ^ mix_bits((anchors - begins).astype(np.uint64))
        found.append(np.stack([begins + offset, ends + offset, cores[anchors].view(np.int64), own.view(np.int64), anchors + offset], 1))
    return tuple(np.concatenate(found).T)


PIECES = "mark long, begin int, end int, anchor long, piece long"


def list_pieces(docs: DataFrame) -> DataFrame:
    """All pieces of all texts, with the mark of their row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in range(0, batch.num_rows, 500):
                part = batch.slice(some, 500)
                cuts = [cut_pieces(x.encode("utf-8", "surrogatepass")) for x in part.column(1).to_pylist()]
                marks = np.repeat(part.column(0).to_numpy(), [len(x[0]) for x in cuts])
                begins, ends, anchors, pieces = (np.concatenate([x[k] for x in cuts]) for k in range(4))
                columns = [marks, begins.astype(np.int32), ends.astype(np.int32), anchors, pieces]
                yield pa.record_batch([pa.array(x) for x in columns], ["mark", "begin", "end", "anchor", "piece"])

    return docs.mapInArrow(cut, PIECES)


def send_pieces(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor, piece, text, core``: each different piece with one of ``anchors``.

    ``core`` is the anchor's place in the piece. A bitmap of fixed size tells the tasks which pieces
    to send, and a join drops the few that are too much.
    """
    slots = anchors.select(F.pmod("anchor", F.lit(FILTER_BITS)).alias("slot"))
    pages = slots.groupBy(F.floor(F.col("slot") / 32768).alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pages.collect():
        bits[row.page * 4096 : (row.page + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            rows = {}
            for value in batch.column(1).to_pylist():
                text = value.encode("utf-8", "surrogatepass")
                begins, ends, anchors, pieces, cores = cut_pieces(text)
                slots = anchors % FILTER_BITS
                for k in np.flatnonzero(wanted[slots >> 3] >> (slots & 7).astype(np.uint8) & 1):
                    rows[int(anchors[k]), int(pieces[k])] = (text[begins[k] : ends[k] + WIDTH - 1], int(cores[k] - begins[k]))
            columns = list(zip(*((*key, *value) for key, value in rows.items()), strict=True)) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "piece", "text", "core"])

    sent = docs.mapInArrow(send, "anchor long, piece long, text binary, core int").join(anchors, "anchor")
    return sent.dropDuplicates(["anchor", "piece"])


def _ranges(at: np.ndarray) -> list[dict]:
    """Rising numbers as ranges of consecutive ones."""
    cut = np.flatnonzero(np.diff(at) > 1)
    return [{"low": int(a), "high": int(b) + 1} for a, b in zip(at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)], strict=True)]


RANGES = "anchor long, piece long, ranges array<struct<low: int, high: int>>"


def compare_pieces(pieces: DataFrame) -> DataFrame:
    """The window starts of each piece whose window is also in another place of these pieces."""

    def compare(rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        # Every window holds its whole anchor, and only equal anchors can be in equal windows, so
        # one byte that UTF-8 never has stands for them while sorting.
        short = [text[:core] + b"\xff" + text[core + CORE :] for _, _, text, core in rows]
        lengths = np.array(list(map(len, short)))
        firsts = np.cumsum(lengths) - lengths
        order = np.array(suffix_array(b"".join(short)))
        owners = np.searchsorted(firsts, order, "right") - 1
        starts = order - firsts[owners]
        whole = starts <= np.array([len(row[2]) - WIDTH for row in rows])[owners]
        owners, starts = owners[whole], starts[whole]
        windows = [rows[k][2][at : at + WIDTH] for k, at in zip(owners.tolist(), starts.tolist(), strict=True)]
        same = np.array([False, *map(eq, windows, windows[1:]), False])
        repeated = same[1:] | same[:-1]
        owners, starts = owners[repeated], starts[repeated]
        order = np.lexsort([starts, owners])
        kept, cuts = np.unique(owners[order], return_index=True)
        out = [(*rows[k][:2], _ranges(x)) for k, x in zip(kept, np.split(starts[order], cuts[1:]), strict=False)]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))]
        columns = list(zip(*out, strict=True)) if out else [[]] * 3
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "piece", "ranges"])

    def share_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes, int]] = []
        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > SHARE // 4 and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield compare(rows)

    tasks = tasks_for(pieces.sparkSession)
    ordered = pieces.select("anchor", "piece", "text", "core").repartition(tasks, "anchor").sortWithinPartitions("anchor", "piece")
    return ordered.mapInArrow(share_out, RANGES)


def compare_windows(pieces: DataFrame) -> DataFrame:
    """As ``compare_pieces``, for anchors with too much text for one suffix array."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                windows = part_hashes(np.frombuffer(text, np.uint8), WIDTH).view(np.int64)
                count = len(windows)
                columns = [np.full(count, anchor), np.full(count, piece), np.arange(count, dtype=np.int32), windows]
                yield pa.record_batch([pa.array(x) for x in columns], ["anchor", "piece", "at", "window"])

    windows = pieces.select("anchor", "piece", "text").mapInArrow(hashes, "anchor long, piece long, at int, window long")
    windows = store(windows, "repeat-windows")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    found = windows.join(twice, "window", "left_semi").select("anchor", "piece", F.struct(F.col("at").alias("low"), (F.col("at") + 1).alias("high")).alias("range"))
    return found.groupBy("anchor", "piece").agg(F.collect_list("range").alias("ranges"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """``mark, ranges``: where windows begin that occur again, for the rows ``mark, text``."""
    pieces = store(list_pieces(docs), "repeat-pieces")
    anchors = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high"))
    anchors = store(anchors.where("n > 1"), "repeat-anchors")
    shared = store(pieces.join(anchors.select("anchor"), "anchor"), "repeat-shared")
    whole = shared.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.max(F.col("end") - F.col("begin")).alias("length"))
    whole = store(whole, "repeat-different")
    everything = F.array(F.struct(F.lit(0).alias("low"), F.col("length").alias("high")))
    copied = whole.where("n > 1").select("anchor", "piece", everything.alias("ranges"))
    mixed = whole.groupBy("anchor").agg(F.sum(F.col("length") + WIDTH - 1).alias("bytes"), F.count("*").alias("different")).where("different > 1")
    sent = store(send_pieces(docs, mixed.select("anchor", "bytes")), "repeat-texts")
    some = compare_pieces(sent.where(F.col("bytes") <= SHARE)).unionByName(compare_windows(sent.where(F.col("bytes") > SHARE)))
    repeated = copied.unionByName(some)
    places = shared.join(repeated, ["anchor", "piece"]).select("mark", "begin", F.explode("ranges").alias("x")).distinct()
    moved = F.struct((F.col("begin") + F.col("x.low")).alias("low"), (F.col("begin") + F.col("x.high")).alias("high"))
    return places.groupBy("mark").agg(F.sort_array(F.collect_list(moved)).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept``: each text's UTF-8 bytes without those that are covered
    by a string of WIDTH bytes that also begins elsewhere, in any text or the same one.

    Strings are judged on the input, so all places of a string lose it. Null texts count as
    empty. Repeated rows are copies of each other and lose what is long enough.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), text_or_empty().alias("text"))
    ranges = store(find_repeats(rows.select("mark", "text")), "repeat-places").withColumnRenamed("mark", "of")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_spans", "kept"]
        for batch in batches:
            out = []
            for doc_id, value, found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = value.encode("utf-8", "surrogatepass")
                kept, at, spans = [], 0, 0
                for x in found or ():
                    # A new span begins only where a byte lies between it and the last one.
                    if x["low"] > at or not spans:
                        kept.append(text[at : x["low"]])
                        spans += 1
                    at = max(at, x["high"] + WIDTH - 1)
                out.append((doc_id, len(text), spans, b"".join([*kept, text[at:]])))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*out, strict=True)) if out else [[]] * 4
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    joined = rows.join(ranges, F.col("mark") == F.col("of"), "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes and spans are removed as repeats, and a digest of the rest."""
    cut = remove_repeats(read_documents(spark, folder, "doc_id", "text"))
    removed = (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed")
    return cut.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
