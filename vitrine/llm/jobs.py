"""Runnable text jobs: ``(spark, source_folder) -> DataFrame``.

Each job applies one operator to the whole ``documents`` table (or
``conversations``) and returns its result with digests of the texts it made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, cascade, exact, language, near, packing, quality, repair, simhash, spans, toxicity, whitening

#: The tokenizer's file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Closes a document in packed sequences.
END_OF_DOCUMENT = 2


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold a document belongs to, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's tokens in power-of-two sequences, with a checksum of each."""
    encoded = bpe.encode(read(spark, source, "documents").select("doc_id", "text"), tokenizer_path())
    pieces = packing.pack(encoded, END_OF_DOCUMENT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("piece_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document; documents of fold 1 of 3 are held out of the samples."""
    docs = read(spark, source, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    samples = language.training_samples(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples)


def training_labels(spark: SparkSession, source: str, label: str) -> DataFrame:
    """Labels outside the held-out fold 0 of 5; only one row of a repeated label counts."""
    return read(spark, source, "labels").filter(fold("doc_id", 5) != 0).groupBy("doc_id").agg(F.max(label).alias(label))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """A quality score for every document."""
    network = quality.train(read(spark, source, "documents"), labels=training_labels(spark, source, "quality"))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    docs = read(spark, source, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return quality.score(docs, network).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxic_documents(spark: SparkSession, source: str) -> DataFrame:
    """A toxicity score for every document, and the number of sentences that cause it."""
    model = toxicity.train(read(spark, source, "documents"), labels=training_labels(spark, source, "toxic"))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    docs = read(spark, source, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return toxicity.score(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("offending").alias("n_offending")
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Counts for every document, and whether it passes the quality rules."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    return cascade.apply_rules(docs, cascade.rules_by_yield(docs))


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact.exact_copies(read(spark, source, "documents"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return near.near_duplicates(read(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, with a digest of the rest."""
    cut = spans.remove_repeats(read(spark, source, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept_bytes") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer_path(), decoded=True).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding's whitened value on each principal component.

    ``deviation`` is null where it doesn't fit a long.
    """
    vectors = whitening.whole_vectors(read(spark, source, "embeddings").select("vec_id", "embedding"), "embedding").drop("embedding")
    model, different = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whitening.whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(whitening.identity_error(different, model)).alias("identity_error"),
    )


def similar_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """For every document, its fingerprint and the group of documents with near ones."""
    return simhash.near_duplicates(read(spark, source, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A repair report for every ``conv_id`` of ``conversations``, whether or not it has turns."""
    found = conversations.select("conv_id").distinct().join(repair.repair(turns), "conv_id", "left")
    return found.fillna(repair.NOTHING).drop("turns")
