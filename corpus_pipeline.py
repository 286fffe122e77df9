"""From raw documents to packed training sequences.

``run(spark, folder)`` applies ``STAGES`` one after the other to the ``documents``
table of a folder. Each stage's result is written to the shared folder of the
session and read again, so a lost executor repeats one stage's tasks at most. The
packed sequences of each length lie in a folder of their own, for a trainer to draw
batches from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import packing, stages
from vitrine.sources.workspace import new_run_dir

STAGES = [
    ("language", stages.identify_language),
    ("exact_copies", stages.drop_exact_copies),
    ("near_copies", stages.drop_near_copies),
    ("repeated_passages", stages.remove_repeated_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """The packed sequences of the documents in ``source``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        made = stage(spark, docs, source)
        if stage is stages.pack_sequences:
            packing.write_buckets(made, f"{folder}/{name}")
        else:
            made.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{name}").select(*made.columns)
    return docs
