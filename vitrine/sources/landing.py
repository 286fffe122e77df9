"""Landed inputs.

``Sources`` reads the source tables of a landing area (one Parquet dataset per
table) with their declared schemas, so a scan never infers types and only the
columns a query uses are read. ``read_landing_csv`` reads raw landing CSV files
as the upstream systems drop them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import specs
from vitrine.specs import TableSpec


class MissingColumnsError(ValueError):
    """A source table lacks declared columns; nothing downstream is run."""


def require_columns(df: DataFrame, spec: TableSpec) -> None:
    """Fail, naming them, when ``df`` lacks declared columns (exact names)."""
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{spec.name} lacks declared columns: {missing}")


class Sources:
    """The source tables found under one folder, ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, spec: TableSpec) -> DataFrame:
        path = f"{self.folder}/{spec.name}.parquet"
        df = self.spark.read.parquet(path)
        require_columns(df, spec)
        # Select and cast to the declared schema: extra columns are ignored and
        # a changed physical type fails here rather than deep inside a job.
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        )

    def stored_columns(self, spec: TableSpec) -> list[str]:
        """Column names of the stored dataset, exactly as written (from its footer)."""
        return self.spark.read.parquet(f"{self.folder}/{spec.name}.parquet").columns

    def customer_landing(self) -> DataFrame:
        return self.table(specs.CUSTOMER_LANDING)

    def order_landing(self) -> DataFrame:
        return self.table(specs.ORDER_LANDING)

    def order_item_landing(self) -> DataFrame:
        return self.table(specs.ORDER_ITEM_LANDING)

    def product_registry(self) -> DataFrame:
        return self.table(specs.PRODUCT_REGISTRY)

    def lake_grants(self) -> DataFrame:
        return self.table(specs.LAKE_GRANTS)

    def access_requests(self) -> DataFrame:
        return self.table(specs.ACCESS_REQUESTS)

    def api_calls(self) -> DataFrame:
        return self.table(specs.API_CALLS)


def _utc_time(instant: Column) -> Column:
    """An instant as zone-less UTC time, whatever the session's zone."""
    seconds = (F.unix_micros(instant) / 1_000_000).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def read_landing_csv(
    spark: SparkSession, path: str, columns: tuple[str, ...], stamped: bool = False
) -> DataFrame:
    """Read headed UTF-8 landing CSV files as text columns, with file and landing time.

    Every text arrives as it was written: quotes are doubled inside a quoted field,
    a backslash is an ordinary character, and quoted fields may hold commas, line
    breaks and outer spaces. An empty field is null, a quoted empty field is an
    empty text. The header is checked by name (``enforceSchema=False``): a file that
    lacks a declared column or orders them differently fails the read instead
    of shifting values between columns. A short or malformed row fails too
    (``FAILFAST``). Every value stays text; typing happens in the ingest job, so
    an unparseable time is quarantined rather than failing the whole load.

    ``source_file`` and ``landed_at`` come from the file's metadata, or, if the files
    are ``stamped``, from columns of these names that follow the others.
    As fields may hold line breaks, a file is read by one task: land many files
    rather than one huge one.
    """
    stamps = ("source_file", "landed_at") if stamped else ()
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, *stamps)])
    # Spark turns this marker into null. A fresh one can't occur in the files.
    empty_field = uuid.uuid4().hex
    df = (
        spark.read.schema(schema)
        .options(header=True, enforceSchema=False, mode="FAILFAST", multiLine=True)
        .options(quote='"', escape='"', nullValue=empty_field, emptyValue="")
        .csv(path)
    )
    if stamped:
        return df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    return df.select(
        *columns,
        F.col("_metadata.file_path").alias("source_file"),
        _utc_time(F.col("_metadata.file_modification_time")).alias("landed_at"),
    )
