"""Document fingerprints that add up: a multiset hash over paragraphs.

Every paragraph is hashed to a wide vector of small integers, and a document's fingerprint is
the sum of its paragraphs' vectors, lane by lane, modulo a power of two. Paragraphs can so be
added to or taken from a fingerprint without the rest of the text, and their order is free.
The first lanes are random for each paragraph and tell multisets apart. The others sum signed
marks for the paragraph's runs of words, so that their correlation measures shared text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, tasks_for, text_or_empty
from ledgerlens.llm.hashing import run_hashes, word_hashes

#: 32-bit lanes that are random for each paragraph.
IDENTITY_LANES = 8
#: 32-bit lanes that sum marks; likeness has a standard error of about one over their root.
LIKENESS_LANES = 256
#: Words in a run.
RUN = 3


class Fingerprint:
    """The sum of the vectors of a multiset of paragraphs."""

    def __init__(self, identity: np.ndarray | None = None, likeness: np.ndarray | None = None):
        self.identity = np.zeros(IDENTITY_LANES, np.uint32) if identity is None else identity
        self.likeness_lanes = np.zeros(LIKENESS_LANES, np.uint32) if likeness is None else likeness

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """The fingerprint of a text; its paragraphs are its lines, and empty ones count as well.

        The empty text has one empty paragraph.
        """
        lines = text.encode("utf-8", "surrogatepass").split(b"\n")
        lanes = np.frombuffer(b"".join(hashlib.blake2b(x, digest_size=4 * IDENTITY_LANES).digest() for x in lines), "<u4")
        identity = lanes.reshape(-1, IDENTITY_LANES).sum(0, dtype=np.uint32)

        data = np.frombuffer(b"\n".join(lines), np.uint8)
        starts, words = word_hashes(data)
        line = np.searchsorted(np.flatnonzero(data == 10), starts)
        whole = line[RUN - 1 :] == line[: max(0, len(line) - RUN + 1)]
        # Single words count only where a line has too few for a run; many texts share them.
        few = np.bincount(line, minlength=len(lines))[line] < RUN
        bits = np.concatenate([run_hashes(words, RUN)[whole], words[few]])
        signs = 1.0 - 2.0 * ((bits >> np.uint64(60)) & np.uint64(1)).astype(float)
        sums = np.bincount((bits % np.uint64(LIKENESS_LANES)).astype(np.int64), signs, LIKENESS_LANES)
        return cls(identity, sums.astype(np.int64).astype(np.uint32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity + other.identity, self.likeness_lanes + other.likeness_lanes)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity - other.identity, self.likeness_lanes - other.likeness_lanes)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and str(self) == str(other)

    def __hash__(self) -> int:
        return hash(str(self))

    def __str__(self) -> str:
        return base64.b64encode(self.identity.tobytes() + self.likeness_lanes.tobytes()).decode()

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        """The fingerprint that ``str`` wrote."""
        data = base64.b64decode(text)
        return cls(np.frombuffer(data, "<u4", IDENTITY_LANES), np.frombuffer(data, "<u4", LIKENESS_LANES, 4 * IDENTITY_LANES))

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal multisets, about the share of common runs for others, near 0 without any."""
        if (self.identity == other.identity).all():
            return 1.0
        a, b = self.likeness_lanes.view(np.int32).astype(float), other.likeness_lanes.view(np.int32).astype(float)
        longest = max(a @ a, b @ b)
        return float(min(1.0, max(0.0, a @ b / longest))) if longest else 0.0


def deal_by_range(docs: DataFrame) -> DataFrame:
    """``range, lent, doc_id, text``: ranges of ascending doc_id, each with the row that follows it.

    A row with ``lent`` set is a copy of the next range's first document, and in the last range
    of the very first one. Null ids come first. The driver holds the first id of each range, and
    there is about one range for each task.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "doc_id", text_or_empty().alias("text"))
    n = tasks_for(docs.sparkSession)
    cuts = np.unique(rows.approxQuantile("place", [k / n for k in range(1, n)], 0.1 / n)).astype(np.int64)

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, places.to_numpy(), "right"))

    firsts = rows.select("place", range_of("place").alias("range")).groupBy("range").agg(F.min("place").alias("first"))
    firsts = sorted((x.range, x.first_place) for x in firsts.withColumnRenamed("first", "first_place").collect())
    lenders = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def ranges_of(places: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, places.to_numpy(), "right")
        return pd.Series([[a, lenders[b]] if b in lenders else [a] for a, b in zip(own, places, strict=True)])

    return rows.select(F.posexplode(ranges_of("place")).alias("lent", "range"), "place", "doc_id", "text")


def fingerprint_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of whole texts and of edited ones, with the likeness between them.

    In an edited text the last half of the code points is replaced by as many, or all, from the
    start of the document with the next higher doc_id; the first follows the last. Null texts
    count as empty. Rows that share an id are ordered by text; a lone document follows itself.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(doc_id: int | None, text: str, own: Fingerprint, after: str, following: Fingerprint) -> tuple:
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            changed = Fingerprint.of(edited)
            digest = hashlib.sha256(edited.encode()).hexdigest()
            return doc_id, len(text), digest, str(own), str(changed), own.likeness(changed), own.likeness(following)

        last = None
        for batch in batches:
            made = []
            for number, lent, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = Fingerprint.of(text)
                if last and last[0] == number and not last[1]:
                    made.append(row(*last[2:], text, own))
                last = (number, lent, doc_id, text, own)
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*made, strict=True) if made else [[]] * 7, kinds, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    dealt = deal_by_range(docs).repartition("range").sortWithinPartitions("range", "lent", "place", "text")
    return dealt.select("range", "lent", "doc_id", "text").mapInArrow(measure, schema)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited text and to the next one."""
    return fingerprint_edited(read_documents(spark, folder, "doc_id", "text"))
