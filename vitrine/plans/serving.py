"""Serving: the bodies of the two API endpoints, and replay of logged calls.

The endpoints answer from the published snapshots. Their request parameter is
cleaned and validated before any data is read; an invalid state raises
``InvalidRequest`` (an HTTP 400 in the API) instead of returning rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.states import classify_state, clean_code, clean_state, is_state_code

SERVE_ACTIVE_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "ultima_compra",
    "dias_desde_ultima_compra",
    "ativo",
]


class InvalidRequest(ValueError):
    """A request parameter that the endpoint rejects."""


def parse_estado(estado: str | None) -> str | None:
    """Clean a raw ``estado`` parameter: None stays None, else a valid code or raise."""
    if estado is None:
        return None
    code = clean_code(estado)
    if code is None:
        raise InvalidRequest(f"invalid state parameter {estado!r}; use a code such as SP")
    return code


def serve_by_state(by_state: DataFrame) -> DataFrame:
    """Every state with its count and date, largest count first (as a number)."""
    return by_state.select("customer_state", "total_clientes", "data_referencia").orderBy(
        F.col("total_clientes").desc(), F.col("customer_state").asc()
    )


def serve_active(
    active: DataFrame, estado: str | None = None, limit: int = specs.SERVE_ACTIVE_LIMIT
) -> DataFrame:
    """Active customers, optionally of one validated state, newest first, capped."""
    code = parse_estado(estado)
    rows = active if code is None else active.where(F.col("customer_state") == F.lit(code))
    return (
        rows.select(*SERVE_ACTIVE_COLUMNS)
        .orderBy(F.col("ultima_compra").desc_nulls_last(), F.col("customer_id").asc())
        .limit(limit)
    )


def active_answers(active: DataFrame, limit: int = specs.SERVE_ACTIVE_LIMIT) -> DataFrame:
    """The rows of every answer of the active-customer endpoint, in one pass.

    ``estado`` is the filter (null: none) and ``position`` the place in its answer.
    Each stored state is cut to its first ``limit`` rows, which Spark does in every
    task before it shuffles; the unfiltered answer is then found among those.
    """
    newest = [F.col("ultima_compra").desc_nulls_last(), F.col("customer_id").asc()]

    def place(within: str) -> Column:
        return F.row_number().over(Window.partitionBy(within).orderBy(*newest))

    heads = (
        active.select(*SERVE_ACTIVE_COLUMNS)
        .withColumn("position", place("customer_state"))
        .where(F.col("position") <= limit)
    )
    nothing = F.lit(None).cast("string")
    filters = F.when(is_state_code("customer_state"), F.array("customer_state", nothing)).otherwise(F.array(nothing))
    return (
        heads.withColumn("estado", F.explode(filters))
        .withColumn("position", place("estado"))
        .where(F.col("position") <= limit)
        .select(*specs.ACTIVE_ANSWERS.columns)
    )


def read_answer(answers: DataFrame, estado: str | None) -> DataFrame:
    """One prepared answer, in order, for a raw ``estado`` parameter; only its own files are read."""
    code = parse_estado(estado)
    mine = F.col("estado").isNull() if code is None else F.col("estado") == F.lit(code)
    return answers.where(mine).orderBy("position").select(*SERVE_ACTIVE_COLUMNS)


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, nulls written as null."""
    return df.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json")
    )


def serve_by_state_json(by_state: DataFrame) -> DataFrame:
    """By-state endpoint rows as JSON objects; dates as yyyy-MM-dd."""
    return to_json_records(serve_by_state(by_state))


def serve_active_json(active: DataFrame, estado: str | None = None) -> DataFrame:
    """Active endpoint rows as JSON objects; times in ISO 8601 with a UTC ``Z``."""
    rows = serve_active(active, estado)
    # The text of a zone-less time is the same in every session; formatting would go
    # through the session's zone.
    stored = F.col("ultima_compra").cast("string")
    iso = F.concat(F.substring(stored, 1, 10), F.lit("T"), F.substring(stored, 12, 8), F.lit("Z"))
    return to_json_records(rows.withColumn("ultima_compra", iso))


def normalize_state(calls: DataFrame) -> DataFrame:
    """Clean and classify the raw state parameter of every logged call."""
    return calls.select(
        "call_id",
        "estado",
        clean_state("estado").alias("estado_clean"),
        classify_state("estado").alias("status"),
    )


def answer_logged_calls(
    calls: DataFrame,
    by_state: DataFrame,
    active: DataFrame,
    limit: int = specs.SERVE_ACTIVE_LIMIT,
) -> DataFrame:
    """Replay each logged call against the snapshots: HTTP status and rows returned.

    The possible answers are few (one per route and valid code), so they are
    computed once as a table of at most 29 rows and joined to the calls; the
    call log is never grouped or sorted.
    """

    def capped(c):
        return F.least(c, F.lit(limit)).cast("int")

    per_state = (
        active.where(F.col("customer_state").isin(specs.STATE_CODES))
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit(specs.ROUTE_ACTIVE).alias("route"),
            F.col("customer_state").alias("code"),
            capped(F.col("n")).alias("answer_rows"),
        )
    )
    everyone = active.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(specs.ROUTE_ACTIVE).alias("route"),
        F.lit(None).cast("string").alias("code"),
        capped(F.col("n")).alias("answer_rows"),
    )
    states = by_state.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(specs.ROUTE_BY_STATE).alias("route"),
        F.lit(None).cast("string").alias("code"),
        F.col("n").cast("int").alias("answer_rows"),
    )
    answers = per_state.unionByName(everyone).unionByName(states)

    route, status = F.col("route"), classify_state("estado")
    keyed = calls.select(
        "call_id",
        "route",
        F.when(route == specs.ROUTE_ACTIVE, clean_state("estado")).alias("code"),
        F.when(route == specs.ROUTE_BY_STATE, F.lit(200))
        .when((route == specs.ROUTE_ACTIVE) & (status == "invalid"), F.lit(400))
        .when(route == specs.ROUTE_ACTIVE, F.lit(200))
        .otherwise(F.lit(404))
        .alias("http_status"),
    )
    # At most 29 answer rows (one per route and state code): a bounded broadcast.
    joined = keyed.join(
        F.broadcast(answers),
        (keyed["route"] == answers["route"]) & keyed["code"].eqNullSafe(answers["code"]),
        "left",
    )
    return joined.select(
        keyed["call_id"],
        F.col("http_status").cast("int").alias("http_status"),
        F.when(F.col("http_status") == 200, F.coalesce(answers["answer_rows"], F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("rows_returned"),
    )
