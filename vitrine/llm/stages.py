"""Pipeline stages: documents in, the documents that stay (or their sequences) out.

Every stage works with any further columns that the documents carry, whatever
their names, and returns them unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, exact, language, near, packing, spans
from vitrine.llm.jobs import END_OF_DOCUMENT, tokenizer_path


def _under_plain_names(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Runs ``work`` on documents whose further columns, but for those ``used``, cannot clash with its own."""
    further = {c: f"__column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", *used)}
    out = work(docs.withColumnsRenamed(further))
    return out.withColumnsRenamed({new: old for old, new in further.items()}).select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents in a recognised language, which replaces their ``lang``.

    Texts that are null or without any letter have none and go. The samples come from
    the documents' own ``lang`` column; where it is missing or null throughout, no language
    is known and every document with a letter stays as it is.
    """
    samples = language.training_samples(docs) if "lang" in docs.columns else {}

    def work(rows: DataFrame) -> DataFrame:
        if not samples:
            return rows.filter(F.col("text").rlike(r"\p{L}"))
        found = language.identify(rows, samples, keep_text=True)
        found = found.filter(F.col("lang_pred") != language.UNKNOWN).drop("lang")
        return found.withColumnRenamed("lang_pred", "lang")

    return _under_plain_names(docs, work, "lang")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id.

    Rows that repeat an id and text become one. Documents without an id stay, unless an
    equal text has one.
    """

    def work(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("__digest", exact.digest(F.col("text")))
        copies = exact.exact_copies(rows).filter("group_size > 1").select(
            F.col("text_sha256").alias("__digest"), F.col("keep_id").alias("__keep"), F.lit(True).alias("__copied")
        )
        found = rows.join(copies.distinct(), "__digest", "left")
        # What is left has one row for each text, but for rows that repeat the id as well.
        found = found.filter(F.col("__copied").isNull() | F.col("doc_id").eqNullSafe(F.col("__keep")))
        return found.dropDuplicates(["__digest"])

    return _under_plain_names(docs, work)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without words, and without an id, stay.
    """

    def work(rows: DataFrame) -> DataFrame:
        verdicts = near.near_duplicates(rows).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
        return rows.join(verdicts.filter("not kept").select("doc_id"), "doc_id", "left_anti")

    return _under_plain_names(docs, work)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the passages that occur more than once.

    Every document stays, if need be with an empty text; ``n_chars`` follows the new text.
    """

    def work(rows: DataFrame) -> DataFrame:
        cut = spans.remove_repeats(rows, whole_characters=True)
        return cut.withColumn("text", F.col("kept_bytes").cast("string")).drop("spans", "kept_bytes")

    cleaned = _under_plain_names(docs, work)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return packing.pack(bpe.encode(docs.select("doc_id", "text"), tokenizer_path()), END_OF_DOCUMENT)
