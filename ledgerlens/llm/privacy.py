"""Find and remove personal data, and the terms that would give it away.

Patterns find the protected values: email and network addresses, card and phone numbers. What a
term discloses about a value is estimated from the corpus: with the information content of the
value, -log p(value), and the pointwise mutual information of value and term, the term reveals
PMI / IC of the value. It is all of it when the term never occurs away from the value. Terms near a
value that reveal more than a threshold are masked along with it. All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, store, text_or_empty

# A match can only begin where a run of its first characters does or where the last match ended.
# Saying so, and never giving characters back, keeps the search linear and finds the same matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Code points on either side of a value in which terms are looked for, and terms taken there.
REACH, NEAR = 60, 3
#: Different surroundings in which a term must stand with a value to tell anything about it.
SUPPORT = 3
#: Share of a value's information content that a term may reveal.
THRESHOLD = 0.9

_WORD = r"[\p{L}\p{N}]"
_OTHER = r"[^\p{L}\p{N}]"


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern passes the kind's check."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15)


def _parts(kind: str, text: Column) -> tuple[Column, Column]:
    """The matches of a kind, and the texts before, between and after them."""
    pattern = F.lit(PATTERNS[kind])
    return F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)


def _matches(kind: str, text: Column) -> Column:
    """All matches as structs, with the text around each; starts follow from the gaps' lengths."""
    found, gaps = _parts(kind, text)
    # Zipped, so that each array is made once and not again for every match.
    zipped = F.arrays_zip(found.alias("value"), gaps.alias("before"), F.slice(gaps, 2, 2**31 - 1).alias("after"))

    def describe(x: Column, place: Column) -> Column:
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), place.alias("place"), F.length(x["before"]).alias("gap"), x["value"].alias("value"),
            F.right(x["before"], F.lit(REACH)).alias("before"), F.left(x["after"], F.lit(REACH)).alias("after"),
        )

    return F.filter(F.transform(zipped, describe), lambda x: x["value"].isNotNull())


def _terms(start: Column, end: Column, before: Column, after: Column) -> Column:
    """The nearest terms on either side, with their places in the text.

    A word that the edge of the reach may have cut is left out.
    """
    before = F.when(F.length(before) < REACH, before).otherwise(F.regexp_replace(before, f"^{_WORD}+", ""))
    after = F.when(F.length(after) < REACH, after).otherwise(F.regexp_replace(after, f"{_WORD}+$", ""))
    found = []
    for between in range(NEAR):
        tail = F.regexp_extract(before, rf"(?<!{_WORD})({_WORD}+(?:{_OTHER}+{_WORD}+){{{between}}}{_OTHER}*)$", 1)
        word = F.regexp_extract(tail, f"^{_WORD}+", 0)
        found.append(F.struct(F.lower(word).alias("term"), (start - F.length(tail)).alias("start"), (start - F.length(tail) + F.length(word)).alias("end")))
        head = F.regexp_extract(after, rf"^{_OTHER}*(?:{_WORD}+{_OTHER}+){{{between}}}{_WORD}+", 0)
        word = F.regexp_extract(head, f"{_WORD}+$", 0)
        found.append(F.struct(F.lower(word).alias("term"), (end + F.length(head) - F.length(word)).alias("start"), (end + F.length(head)).alias("end")))
    return F.filter(F.array(*found), lambda x: x["term"] != "")


def find_values(docs: DataFrame) -> DataFrame:
    """One row per protected value in ``docs``: ``row, doc_id, mark, kind, start, end, value, terms``.

    Each row of ``docs`` also gives a row with ``kind`` null, and ``row`` numbers these. The
    table is stored, so the numbers stay the same.
    """
    text = text_or_empty()
    none = F.array(F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (("kind", "int"), ("place", "int"), ("gap", "int"), ("value", "string"), ("before", "string"), ("after", "string"))]))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("mark"), text.alias("text"))
    # Texts without a digit or an @ can't hold any value.
    every = F.concat(none, *[_matches(kind, F.col("text")) for kind in PATTERNS])
    found = rows.select("row", "doc_id", "mark", F.explode(F.when(F.col("text").rlike("[0-9@]"), every).otherwise(none)).alias("x"))
    found = store(found.select("row", "doc_id", "mark", "x.*"), "private-matches")
    # A match starts after all gaps and matches before it.
    upto = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("value")).over(upto).cast("int")
    placed = found.where("kind IS NOT NULL").withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    valid = F.lit(False)
    for kind in PATTERNS:
        valid = valid | ((F.col("kind") == KINDS.index(kind)) & is_valid(kind, F.col("value")))
    placed = placed.where(valid).withColumn("terms", _terms(F.col("start"), F.col("end"), F.col("before"), F.col("after")))
    placed = placed.withColumn("around", F.xxhash64("before", "after"))
    columns = ["row", "doc_id", "mark", "kind", "start", "end", "value", "around", "terms"]
    return store(placed.select(*columns).unionByName(found.where("kind IS NULL").select("row", "doc_id", "mark", "kind"), allowMissingColumns=True), "private-values")


def revealing_terms(docs: DataFrame, values: DataFrame) -> DataFrame:
    """``value, term`` where the term reveals more of the value than THRESHOLD.

    Surroundings that repeat count once, so copies of a document tell nothing new. Terms are
    counted over all texts.
    """
    near = values.where("kind IS NOT NULL").select(F.lower("value").alias("value"), "around", F.explode("terms.term").alias("term")).distinct()
    pairs = near.groupBy("value", "term").agg(F.count("*").alias("together")).where(F.col("together") >= SUPPORT)
    each = values.where("kind IS NOT NULL").groupBy(F.lower("value").alias("value")).agg(F.count_distinct("around").alias("n_value"))
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_or_empty()), F.lit(f"{_WORD}+"), F.lit(0))).alias("term"))
    words = store(words.groupBy("term").agg(F.count("*").alias("n_term")), "term-counts")
    total = F.lit(float(words.agg(F.sum("n_term")).first()[0] or 1))
    together = F.log(F.col("together") * total / (F.col("n_value") * F.col("n_term")))
    share = together / F.log(total / F.col("n_value"))
    return pairs.join(each, "value").join(words, "term").where(share >= THRESHOLD).select("value", "term")


def find_private_spans(docs: DataFrame) -> DataFrame:
    """``row, doc_id, mark, spans`` for each row of ``docs``.

    A span has ``start, kind, end``: code points, end exclusive, and the place of its kind in
    KINDS. Spans are sorted. Null and empty texts have none.
    """
    values = find_values(docs)
    revealing = revealing_terms(docs, values).toDF("of", "revealing")
    near = values.where("kind IS NOT NULL").select("row", "doc_id", "mark", F.lower("value").alias("value"), F.explode("terms").alias("x"))
    terms = near.join(revealing, (F.col("value") == F.col("of")) & (F.col("x.term") == F.col("revealing")))
    terms = terms.select("row", "doc_id", "mark", F.lit(KINDS.index("term")).alias("kind"), "x.start", "x.end").distinct()
    spans = values.select("row", "doc_id", "mark", "kind", "start", "end").unionByName(terms)
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    return spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("mark").alias("mark"), F.sort_array(F.collect_list(span)).alias("spans"))


def mask_private(docs: DataFrame) -> DataFrame:
    """``docs`` with each protected value replaced by its kind, as in ``[EMAIL]``, and each
    revealing term by as many asterisks. A column ``n_chars`` follows the new text."""
    term = KINDS.index("term")
    spans = find_private_spans(docs).select("mark", F.filter("spans", lambda x: x["kind"] == term).alias("terms"))
    spans = store(spans.where(F.size("terms") > 0).dropDuplicates(["mark"]).toDF("of", "terms"), "private-terms")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("mark")).join(spans, F.col("mark") == F.col("of"), "left")
    # Terms are masked first, at the same length, so that the patterns still match what they did.
    def hide(text: Column, x: Column) -> Column:
        length = x["end"] - x["start"]
        return F.overlay(text, F.repeat(F.lit("*"), length), x["start"] + 1, length)

    text = F.coalesce(F.aggregate("terms", F.col("row.text"), hide), F.col("row.text"))
    rows = rows.select("row", text.alias("text"))
    # Phone numbers go before cards and addresses, whose patterns could match a part of them.
    for kind in ("email", "phone", "card", "ip"):
        found, gaps = _parts(kind, F.col("text"))
        shown = F.transform(found, lambda x: F.when(is_valid(kind, x), F.lit(f"[{kind.upper()}]")).otherwise(x))
        joined = F.array_join(F.zip_with(gaps, shown, lambda gap, x: F.concat(gap, F.coalesce(x, F.lit("")))), "")
        rows = rows.select("row", F.when(F.size(found) > 0, joined).otherwise(F.col("text")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds, and where."""
    found = find_private_spans(read_documents(spark, folder, "doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
