"""Token ids of a corpus in compressed shard files, in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, tasks_for, text_or_empty
from ledgerlens.llm.wavelet import WaveletMatrix
from ledgerlens.llm.wordpieces import encoder_for, read_vocabulary
from ledgerlens.session import run_folder

#: Id appended to each document.
END_ID = 1
#: A shard closes at the first document that brings it to this many tokens.
SHARD_TOKENS = 4_000_000

SHARD_SCHEMA = "part int, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"


def write_shards(
    docs: DataFrame, path: str, vocabulary_path: str | None = None, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every whole text and write the ids to ``path`` as shards in ascending doc_id order.

    Each row of a shard file holds one wavelet matrix with the ids and lengths of its documents.
    Null texts count as empty and still get the end id. Documents without an id come first;
    rows that share an id are ordered by text. ``path`` must not exist yet.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = encoder_for(vocabulary), TaskContext.get().partitionId(), 0
        bits = max(end_id, len(encoder.tokens) - 1).bit_length()
        kind = np.uint16 if bits <= 16 else np.uint32
        ids: list[np.ndarray] = []
        owners: list[int | None] = []

        def shard() -> pa.RecordBatch:
            nonlocal start
            lengths, tokens = [len(x) for x in ids], np.concatenate(ids)
            ids.clear()
            values = [part, start, len(tokens), owners.copy(), lengths, WaveletMatrix.build(tokens, bits).to_bytes()]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            owners.clear()
            start += len(tokens)
            names = ["part", "part_start", "n_tokens", "doc_ids", "lengths", "matrix"]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(np.frombuffer(encoder.encode(text) + end, "<u4").astype(kind))
                owners.append(doc_id)
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield shard()
                    size = 0
        if ids:
            yield shard()

    rows = docs.select("doc_id", text_or_empty().alias("text"))
    ordered = rows.repartitionByRange(tasks_for(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the shard files alone.

    ``start`` counts the ids of all documents before it. The driver gets one total for each
    writing task, to turn starts within a task into starts within the corpus.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before, total = {}, 0
    for row in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        before[row.part] = total
        total += row.n

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, _, doc_ids, lengths, matrix = (column[row] for column in batch.columns)
                ids = WaveletMatrix.from_bytes(matrix.as_buffer().to_pybytes()).to_array()
                ends = np.cumsum(lengths.values.to_numpy())
                begins = ends - lengths.values.to_numpy()
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begins, ends, strict=True)]
                starts = begins + before[part.as_py()] + start.as_py()
                columns = [doc_ids.values, pa.array(starts), lengths.values, pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as shards and read each document's place and checksum back."""
    path = run_folder(spark, "token-shards")
    write_shards(read_documents(spark, folder, "doc_id", "text"), path)
    return read_shards(spark, path)
