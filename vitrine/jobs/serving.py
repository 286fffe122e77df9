"""Jobs serving the products and analysing the API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.base import (
    STATE_CODES_SQL,
    WITH_ACTIVE,
    WITH_BOTH,
    WITH_BY_STATE,
    active,
    by_state,
)
from vitrine.plans import api_usage, serving
from vitrine.sources.landing import Sources


def serve_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body of the by-state endpoint."""
    return serving.serve_by_state(by_state(spark, source_dir))


def serve_active(spark: SparkSession, source_dir: str, estado: str | None = "SP") -> DataFrame:
    """Body of the active-customer endpoint for a raw ``estado`` parameter."""
    return serving.serve_active(active(spark, source_dir), estado)


def serve_by_state_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """By-state endpoint rows as JSON objects."""
    return serving.serve_by_state_json(by_state(spark, source_dir))


def serve_active_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active endpoint rows (all states) as JSON objects."""
    return serving.serve_active_json(active(spark, source_dir), None)


def normalize_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and classified state parameter of every logged call."""
    return serving.normalize_state(Sources(spark, source_dir).api_calls())


def answer_logged_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged call replayed against the current snapshots."""
    return serving.answer_logged_calls(
        Sources(spark, source_dir).api_calls(),
        by_state(spark, source_dir),
        active(spark, source_dir),
    )


def api_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate latency percentiles per route and month."""
    return api_usage.latency_percentiles(Sources(spark, source_dir).api_calls())


def latency_goal_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily slow and timed-out calls per route."""
    return api_usage.latency_goal_breaches(Sources(spark, source_dir).api_calls())


def api_calls_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily active-endpoint demand per requested state."""
    return api_usage.calls_by_state(Sources(spark, source_dir).api_calls())


def api_usage_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly usage per API key."""
    return api_usage.usage_by_key(Sources(spark, source_dir).api_calls())


# Reference SQL (DuckDB) stating what each exact job above returns.

_CODES = STATE_CODES_SQL
_WS = "[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]"
_CLEAN = f"upper(regexp_replace(estado, '^{_WS}+|{_WS}+$', '', 'g'))"
_ESTADO_CLEAN = f"CASE WHEN {_CLEAN} IN {_CODES} THEN {_CLEAN} END"
_STATUS = (
    f"CASE WHEN estado IS NULL THEN 'absent' WHEN {_CLEAN} IN {_CODES} THEN 'valid' "
    "ELSE 'invalid' END"
)

SERVE_BY_STATE_SQL = (
    WITH_BY_STATE + "\nSELECT * FROM by_state ORDER BY total_clientes DESC, customer_state"
)

SERVE_ACTIVE_SQL = (
    WITH_ACTIVE
    + """
SELECT customer_id, customer_unique_id, customer_state, ultima_compra,
       dias_desde_ultima_compra, ativo
FROM active WHERE customer_state = 'SP' ORDER BY ultima_compra DESC, customer_id LIMIT 1000"""
)

SERVE_BY_STATE_JSON_SQL = (
    WITH_BY_STATE
    + """
SELECT CAST(json_object('customer_state', customer_state, 'total_clientes', total_clientes,
                        'data_referencia', strftime(data_referencia, '%Y-%m-%d')) AS VARCHAR) AS json
FROM by_state ORDER BY total_clientes DESC, customer_state"""
)

SERVE_ACTIVE_JSON_SQL = (
    WITH_ACTIVE
    + """
SELECT CAST(json_object('customer_id', customer_id, 'customer_unique_id', customer_unique_id,
                        'customer_state', customer_state,
                        'ultima_compra', strftime(ultima_compra, '%Y-%m-%dT%H:%M:%SZ'),
                        'dias_desde_ultima_compra', dias_desde_ultima_compra,
                        'ativo', ativo) AS VARCHAR) AS json
FROM (SELECT * FROM active ORDER BY ultima_compra DESC, customer_id LIMIT 1000)
ORDER BY ultima_compra DESC, customer_id"""
)

NORMALIZE_STATE_SQL = f"""
SELECT call_id, estado, {_ESTADO_CLEAN} AS estado_clean, {_STATUS} AS status FROM api_calls"""

ANSWER_LOGGED_CALLS_SQL = (
    WITH_BOTH
    + f""",
per_state AS (SELECT customer_state, count(*) AS n FROM active GROUP BY customer_state)
SELECT call_id,
       CAST(CASE WHEN route = '/clientes/por-estado' THEN 200
                 WHEN route = '/clientes/ativos' AND ({_STATUS}) = 'invalid' THEN 400
                 WHEN route = '/clientes/ativos' THEN 200 ELSE 404 END AS INTEGER) AS http_status,
       CAST(CASE WHEN route = '/clientes/por-estado' THEN (SELECT count(*) FROM by_state)
                 WHEN route = '/clientes/ativos' AND estado IS NULL
                     THEN least((SELECT count(*) FROM active), 1000)
                 WHEN route = '/clientes/ativos' AND ({_STATUS}) = 'valid'
                     THEN least(coalesce((SELECT n FROM per_state
                                          WHERE customer_state = {_ESTADO_CLEAN}), 0), 1000)
                 ELSE 0 END AS INTEGER) AS rows_returned
FROM api_calls"""
)

LATENCY_GOAL_BREACHES_SQL = """
SELECT route, CAST(called_at AS DATE) AS call_date, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE latency_ms > 5000) AS BIGINT) AS slow,
       CAST(count(*) FILTER (WHERE latency_ms IS NULL) AS BIGINT) AS timed_out
FROM (SELECT DISTINCT * FROM api_calls) GROUP BY 1, 2"""

API_CALLS_BY_STATE_SQL = f"""
SELECT CAST(called_at AS DATE) AS call_date, {_ESTADO_CLEAN} AS estado_clean,
       CAST(count(*) AS BIGINT) AS calls
FROM (SELECT DISTINCT * FROM api_calls)
WHERE route = '/clientes/ativos' AND ({_STATUS}) <> 'invalid'
GROUP BY 1, 2"""

API_USAGE_BY_KEY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM api_calls),
per_second AS (
    SELECT api_key, CAST(date_trunc('month', called_at) AS DATE) AS month,
           date_trunc('second', called_at) AS second, count(*) AS n,
           count(*) FILTER (WHERE route = '/clientes/ativos' AND ({_STATUS}) = 'invalid') AS invalid
    FROM c GROUP BY 1, 2, 3
)
SELECT api_key, month, CAST(sum(n) AS BIGINT) AS calls, CAST(sum(invalid) AS BIGINT) AS invalid,
       CAST(max(n) AS BIGINT) AS peak_per_second, max(n) > 50 AS over_throttle
FROM per_second GROUP BY 1, 2"""
