"""Helpers that the text operators share: mapping texts in tasks, cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.flat import GROUP_BYTES, byte_groups
from vitrine.sources.workspace import new_run_dir, shared_dir

#: Name under which a text travels to the tasks; no output column may use it.
TEXT = "__text"


def map_texts(df: DataFrame, text: str, new: str, start: Callable[[], Callable[[pa.Array], list[pa.Array]]], group_bytes: int = GROUP_BYTES, keep_text: bool = False) -> DataFrame:
    """``df`` without its text column, with the columns that a function makes of each text.

    ``new`` declares the new columns in DDL; a column of ``df`` with the same
    name is replaced. ``start`` runs once in each task and returns the function,
    which gets the texts of about ``group_bytes`` at a time (null: empty) and
    returns one array for each new column. With ``keep_text`` the text stays as it is,
    and travels once for both uses.
    """
    fields = T.StructType.fromDDL(new)
    kept = [c for c in df.columns if (keep_text or c != text) and c not in fields.names]
    source = df.select(*kept) if keep_text else df.select(*kept, F.coalesce(F.col(text), F.lit("")).alias(TEXT))
    at = kept.index(text) if keep_text else len(kept)
    schema = T.StructType([*source.schema.fields[: len(kept)], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            texts = batch.column(at)
            for rows, _, _ in byte_groups(texts, group_bytes):
                part = batch.slice(rows.start, rows.stop - rows.start)
                made = make(part.column(at).fill_null(""))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *made], names=schema.names)
        # The worker waits for its next task, maybe of another job; until then others can use the memory.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


_ready: list[tuple] = []


def prepared(make: Callable, source: object) -> object:
    """``make(source)``, made once in each Python worker for as long as it asks for nothing else.

    Workers outlive their jobs. Only the latest result is kept, so that the tables of one
    operator take no memory from the next.
    """
    if not _ready or _ready[0][:2] != (make, source):
        _ready.clear()  # first, so that both are never held at once
        _ready.append((make, source, make(source)))
    return _ready[0][2]


#: Longer texts are only learned from where there are too few others, so that a sample of
#: whole texts stays small.
LONG = 20_000


def labelled_sample(
    docs: DataFrame, text: str, label: str, most: int, labels: DataFrame | None = None, key: str = "doc_id"
) -> DataFrame:
    """Up to ``most`` whole labelled texts, chosen by hash: ``h``, ``label`` as a number, and ``text``.

    ``labels`` has the label of each ``key``; without it, ``docs`` has the labels themselves.
    Copies of a text with the same label count once, so that a large group of them cannot
    fill the sample. Rows with a null label are left out; a null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    marks = [F.xxhash64(body).alias("h"), (F.length(body) > LONG).alias("long")]
    value = F.col(label).cast("double").alias("label")
    # Hashes are enough to choose by; no text meets the labels, and only the chosen ones are dealt out.
    if labels is None:
        rows = docs.select(*marks, value)
    else:
        rows = docs.select(key, *marks).join(labels.select(key, value), key).drop(key)
    chosen = rows.filter("label IS NOT NULL").distinct().orderBy("long", "h", "label").limit(most).drop("long")
    texts = docs.select(marks[0], body.alias("text"))
    return texts.join(F.broadcast(chosen), "h").dropDuplicates(["h", "label"]).orderBy("h", "label").select("h", "label", "text")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps read the written rows, so a lost executor costs no earlier step.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``settled``, as a compressed table: for results of many rows."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
