"""BPE encoding and decoding of a corpus through a lexicon of its frequent words."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.common import keep_row, read_documents, text_or_empty
from ledgerlens.llm.lexicon import compile_lexicon
from ledgerlens.llm.wordpieces import WordEncoder, encoder_for, read_vocabulary

#: Words compiled into the lexicon. Others are merged when met, so this changes speed, not results.
LEXICON_WORDS = 65_536


def count_words(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``word, n`` over all texts, cut as the vocabulary cuts them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = encoder_for(vocabulary), Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(encoder.words(value))
            if len(seen) > 500_000:
                yield flush()
        yield flush()

    parts = docs.select(text_or_empty(text).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, vocabulary: str, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words and send the file to every executor.

    Returns the file's name for ``SparkFiles``; executors that join later fetch it as well.
    """
    encoder = WordEncoder(vocabulary)
    top = count_words(docs, vocabulary, text).orderBy(F.desc("n"), "word").limit(size)
    data = compile_lexicon((row.word, encoder.memo.merge(row.word)) for row in top.collect())
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.bin")
    with open(path, "wb") as file:
        file.write(data)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def map_encoded(
    docs: DataFrame,
    vocabulary: str,
    lexicon: str | None,
    fields: dict[str, T.DataType],
    derive: Callable[[WordEncoder, bytes], tuple],
    text: str = "text",
) -> DataFrame:
    """Encode each whole text and add the columns ``fields``, which ``derive`` makes from the ids.

    Every other column stays as it is; a column of the same name as a new one is replaced.
    """
    names = list(fields)
    rows = keep_row(docs).withColumn("text", text_or_empty(F.col("row")[text]))
    made = T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
    made_type = to_arrow_type(made)
    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("made", made)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary, SparkFiles.get(lexicon) if lexicon else None)
        for batch in batches:
            values = [derive(encoder, encoder.encode(x)) for x in batch.column(1).to_pylist()]
            made = pa.array([dict(zip(names, x, strict=True)) for x in values], made_type)
            yield pa.record_batch([batch.column(0), made], ["row", "made"])

    out = rows.mapInArrow(encode, schema)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in fields]
    return out.select(*kept, *[F.col("made")[c].alias(c) for c in names])


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, text: str = "text") -> DataFrame:
    """Documents with ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    A null text counts as empty and has no ids. Repeated rows stay repeated.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    fields = {"n_tokens": T.LongType(), "ids": T.BinaryType()}
    return map_encoded(docs, vocabulary, share_lexicon(docs, vocabulary, text), fields, lambda _, ids: (len(ids) // 4, ids), text)


def decode_documents(encoded: DataFrame, vocabulary_path: str | None = None, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the text that the ids stand for; null ids give the empty text."""
    vocabulary = read_vocabulary(vocabulary_path)

    @F.pandas_udf("string")
    def decode(column):
        encoder = encoder_for(vocabulary)
        return column.map(lambda x: encoder.decode(x or b""))

    return encoded.withColumn("decoded", decode(F.col(ids)))


def _digests(encoder: WordEncoder, ids: bytes) -> tuple[int, str, str]:
    decoded = encoder.decode(ids).encode()
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of their decoding."""
    docs = read_documents(spark, folder, "doc_id", "text")
    vocabulary = read_vocabulary()
    fields = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    lexicon = share_lexicon(docs, vocabulary)
    return map_encoded(docs, vocabulary, lexicon, fields, _digests).select("doc_id", *fields)
