"""Writing, reading and registering Parquet tables.

New rows are always written to a folder of their own, checked there, and only
then *committed*: one row in the table's commit log makes them visible. A job
that fails at any point before that leaves the table as it was, readers never
see half a write, and data is written once. A commit either replaces everything
before it or adds to it, and carries the counts of the run that made it.

    <path>/parts/<id>/...    data folders, one per write
    <path>/commits/...       the commit log

Folders that no commit names any more stay until the deployment's retention
rule removes them; ``retired_folders`` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.workspace import path_exists
from vitrine.specs import TableSpec

COMMIT_SCHEMA = (
    "number bigint, part string, replaces boolean, committed_at timestamp, counts map<string,bigint>, mark bigint"
)


class EmptyResultError(ValueError):
    """Raised instead of replacing a table with nothing."""


def _writer(df: DataFrame, spec: TableSpec):
    if spec.partition_by and spec.rebalance:
        # Hash on the partition columns so each task writes few folders, and let
        # adaptive execution split a partition that a hot state makes too large.
        df = df.hint("rebalance", *spec.partition_by)
    w = df.select(*spec.columns).write.option("compression", "snappy")
    if spec.partition_by:
        w = w.partitionBy(*spec.partition_by)
    return w


def _with_empty_partitions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Spark stores an empty partition value as the default partition, which reads
    back as null; where the column is declared non-null it was the empty string."""
    fixes = {
        c: F.coalesce(F.col(c), F.lit(""))
        for c in spec.partition_by
        if not spec.field(c).nullable
    }
    return (df.withColumns(fixes) if fixes else df).select(*spec.columns)


def read_folder(spark: SparkSession, spec: TableSpec, *folders: str) -> DataFrame:
    """Read data folders with the declared schema.

    The schema is passed so partition values are never type-inferred ('01' stays text).
    """
    read = spark.read.schema(spec.schema).parquet
    # Partition folders are found below one root at a time.
    parts = [read(f) for f in folders] if spec.partition_by else [read(*folders)]
    df = parts[0]
    for more in parts[1:]:
        df = df.unionByName(more)
    return _with_empty_partitions(df, spec)


# ---------------------------------------------------------------- commits


def table_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The commits of the table at ``path`` with their counts; None if it has none."""
    log = f"{path}/commits"
    return spark.read.schema(COMMIT_SCHEMA).parquet(log) if path_exists(spark, log) else None


def _commits(spark: SparkSession, path: str) -> list:
    """The commits that make up the table now, oldest first."""
    history = table_history(spark, path)
    # The log has one short row per write, and replacing commits end the search.
    rows = sorted(history.collect(), key=lambda r: (r.number, r.part)) if history else []
    first = max((i for i, r in enumerate(rows) if r.replaces), default=0)
    return rows[first:]


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The data folders that make up the table at ``path``; empty before the first commit."""
    return [f"{path}/parts/{r.part}" for r in _commits(spark, path)]


def last_commit(spark: SparkSession, path: str):
    """The newest commit of the table at ``path``, or None."""
    rows = _commits(spark, path)
    return rows[-1] if rows else None


def retired_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of replaced data, which a retention rule may remove once no reader needs them."""
    history = table_history(spark, path)
    live = set(current_folders(spark, path))
    known = [f"{path}/parts/{r.part}" for r in history.collect()] if history else []
    return sorted(set(known) - live)


@dataclass(frozen=True)
class Staged:
    """Written and checked rows that readers of the table don't see yet."""

    spec: TableSpec
    path: str
    part: str

    @property
    def folder(self) -> str:
        return f"{self.path}/parts/{self.part}"

    def rows(self, spark: SparkSession) -> DataFrame:
        return read_folder(spark, self.spec, self.folder)

    def commit(
        self, spark: SparkSession, counts: dict[str, int] | None = None, replaces: bool = True, mark: int | None = None
    ) -> DataFrame:
        """Make the rows the table (or add them to it) and return them.

        ``mark`` says how far the source of the rows has been read.
        """
        last = last_commit(spark, self.path)
        entries = [F.lit(x) for item in (counts or {}).items() for x in item]
        row = spark.range(0, 1, 1, 1).select(
            F.lit(last.number + 1 if last else 1).cast("bigint").alias("number"),
            F.lit(self.part).alias("part"),
            F.lit(replaces).alias("replaces"),
            F.current_timestamp().alias("committed_at"),
            (F.create_map(*entries) if entries else F.lit(None)).cast("map<string,bigint>").alias("counts"),
            F.lit(mark).cast("bigint").alias("mark"),
        )
        # One task writes one file, which appears by a single rename.
        row.write.mode("append").parquet(f"{self.path}/commits")
        return self.rows(spark)


def stage(
    df: DataFrame, spec: TableSpec, path: str, check: Callable[[DataFrame], None] | None = None
) -> Staged:
    """Write ``df`` beside the table at ``path``, without changing what readers see.

    ``check`` receives the written rows and raises to refuse them.
    """
    staged = Staged(spec, path, uuid.uuid4().hex)
    _writer(df, spec).parquet(staged.folder)
    if check is not None:
        check(staged.rows(df.sparkSession))
    return staged


def require_rows(spec: TableSpec) -> Callable[[DataFrame], None]:
    """A check that refuses an empty result."""

    def check(written: DataFrame) -> None:
        if written.isEmpty():
            raise EmptyResultError(f"{spec.name}: no rows to publish; previous table kept")

    return check


def replace_table(
    df: DataFrame,
    spec: TableSpec,
    path: str,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with ``df``; return the table read back.

    By default an empty result aborts. The returned rows stay readable when the
    table is replaced again. A partition that no longer has rows is gone.
    """
    return stage(df, spec, path, check or require_rows(spec)).commit(df.sparkSession)


def read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """The current rows of the table at ``path``.

    A plain folder of Parquet files, as ``append_table`` writes, is read as it is.
    """
    return read_folder(spark, spec, *(current_folders(spark, path) or [path]))


def append_table(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Add rows to the plain Parquet folder at ``path`` without touching earlier files."""
    _writer(df, spec).mode("append").parquet(path)


# ---------------------------------------------------------------- catalog


def _quoted(value: object) -> str:
    """A SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_table(spark: SparkSession, spec: TableSpec, folder: str, stored_partitions: bool) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    keys = ", ".join(f"`{c}`" for c in spec.partition_by)
    if not stored_partitions:
        # Partitions are then found in the table's folder, so that moving the table
        # to another folder moves all of them at once. The setting is read when the
        # table is created; a session of its own leaves the caller's settings alone.
        spark = spark.newSession()
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    spark.sql(
        f"CREATE TABLE `{spec.database}`.`{spec.name}` ({cols}) USING parquet "
        f"{f'PARTITIONED BY ({keys})' if keys else ''} LOCATION {_quoted(folder)}"
    )


def register_table(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    database_location: str | None = None,
    properties: dict[str, str] | None = None,
    stored_partitions: bool = False,
) -> str:
    """Point the catalog table at the current rows of the table at ``path``.

    The table is external: dropping it never deletes data. An existing table
    moves to the new rows in one step, so readers always find it. Properties are
    set after each write. With ``stored_partitions`` the catalog holds the list of
    partitions itself, kept up to date by ``sync_partitions``; such a table is made
    anew when it is registered at another place. Returns the qualified name.
    """
    where = f" LOCATION {_quoted(database_location)}" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{spec.database}`{where}")
    name = f"`{spec.database}`.`{spec.name}`"
    # A table made of several parts can't be one catalog location; those are read by read_table.
    folder = (current_folders(spark, path) or [path])[-1]
    if spark.catalog.tableExists(spec.qualified_name):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if about.get("Type") != "EXTERNAL":
            raise ValueError(f"{spec.qualified_name} is not an external table; refusing to repoint it")
        found = spark.table(spec.qualified_name).schema
        same = [(f.name, f.dataType) for f in found] == [(f.name, f.dataType) for f in spec.schema]
        if same and not stored_partitions and about.get("Partition Provider") != "Catalog":
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(folder)}")
        else:
            spark.sql(f"DROP TABLE {name}")
            _create_table(spark, spec, folder, stored_partitions)
    else:
        _create_table(spark, spec, folder, stored_partitions)
    props = {**spec.properties, **(properties or {})}
    if props:
        text = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({text})")
    if stored_partitions and spec.partition_by:
        sync_partitions(spark, spec)
    spark.catalog.refreshTable(spec.qualified_name)
    return spec.qualified_name


def read_registered(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read a registered table through the catalog."""
    return _with_empty_partitions(spark.table(spec.qualified_name), spec)


def sync_partitions(spark: SparkSession, spec: TableSpec) -> None:
    """Add catalog partitions for new folders and drop those whose folders are gone."""
    spark.sql(f"MSCK REPAIR TABLE `{spec.database}`.`{spec.name}` SYNC PARTITIONS")
