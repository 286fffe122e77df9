"""Jobs over the product registry, the grants in force and the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import access
from vitrine.sources.landing import Sources


def entitlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants each principal should hold, expanded from the registry."""
    return access.entitlements(Sources(spark, source_dir).product_registry())


def consumer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each principal, the tables it may read."""
    return access.consumer_tables(entitlements(spark, source_dir))


def access_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal-by-table access levels derived from the registry."""
    registry = Sources(spark, source_dir).product_registry()
    return access.access_matrix(access.entitlements(registry), registry)


def audit_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged request labelled allowed or denied."""
    src = Sources(spark, source_dir)
    return access.audit_access(src.access_requests(), src.lake_grants())


def audit_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excess grants in force and missing expected grants."""
    src = Sources(spark, source_dir)
    return access.audit_grants(
        src.lake_grants(), access.entitlements(src.product_registry())
    )


def grant_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uses and last use of each grant in force."""
    src = Sources(spark, source_dir)
    return access.grant_usage(src.lake_grants(), src.access_requests())


def denied_by_principal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily requests and denials per principal."""
    return access.denied_by_principal(audit_access(spark, source_dir))


# Reference SQL (DuckDB) stating what each job above returns.

ENTITLEMENTS_SQL = """
WITH consumers AS (
    SELECT DISTINCT r.table_name, lower(regexp_replace(c.x, '^[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+$', '', 'g')) AS principal
    FROM product_registry r, unnest(r.consumers) AS c(x)
    WHERE r.kind = 'product'
)
SELECT DISTINCT principal, table_name, permission FROM (
    SELECT principal, table_name, p.permission FROM consumers,
           (VALUES ('SELECT'), ('DESCRIBE')) AS p(permission)
    WHERE principal IS NOT NULL AND principal <> ''
    UNION ALL
    SELECT o.principal, table_name, 'ALL' FROM product_registry, (VALUES ('etl'), ('admin')) AS o(principal)
    WHERE kind = 'product'
    UNION ALL
    SELECT 'api', table_name, p.permission FROM product_registry,
           (VALUES ('SELECT'), ('DESCRIBE')) AS p(permission)
    WHERE kind = 'product' AND table_name IN ('clientes_por_estado_v1', 'clientes_ativos_v1')
    UNION ALL
    SELECT 'etl', table_name, 'SELECT' FROM product_registry WHERE kind = 'internal'
)"""

CONSUMER_TABLES_SQL = (
    "WITH e AS ("
    + ENTITLEMENTS_SQL
    + """)
SELECT principal, list_sort(list_distinct(list(table_name))) AS tables,
       CAST(count(DISTINCT table_name) AS INTEGER) AS table_count
FROM e WHERE permission IN ('SELECT', 'ALL') GROUP BY principal"""
)

ACCESS_MATRIX_SQL = (
    "WITH e AS ("
    + ENTITLEMENTS_SQL
    + """),
p AS (SELECT principal FROM e UNION SELECT 'legacy'),
t AS (SELECT DISTINCT table_name FROM product_registry)
SELECT p.principal, t.table_name,
       CASE WHEN EXISTS (SELECT 1 FROM e WHERE e.principal = p.principal AND e.table_name = t.table_name
                         AND e.permission = 'ALL') THEN 'ALL'
            WHEN EXISTS (SELECT 1 FROM e WHERE e.principal = p.principal AND e.table_name = t.table_name
                         AND e.permission = 'SELECT') THEN 'read'
            ELSE 'none' END AS access
FROM p, t"""
)

AUDIT_ACCESS_SQL = """
SELECT r.request_id, r.requested_at, r.principal, r.table_name, r.permission,
       CASE WHEN EXISTS (SELECT 1 FROM lake_grants g
                         WHERE g.principal = r.principal AND g.table_name = r.table_name
                           AND (g.permission = r.permission OR g.permission = 'ALL'))
            THEN 'allowed' ELSE 'denied' END AS decision
FROM access_requests r"""

AUDIT_GRANTS_SQL = (
    "WITH e AS ("
    + ENTITLEMENTS_SQL
    + """),
a AS (SELECT DISTINCT principal, table_name, permission FROM lake_grants)
SELECT principal, table_name, permission, 'excess' AS finding FROM (SELECT * FROM a EXCEPT SELECT * FROM e)
UNION ALL
SELECT principal, table_name, permission, 'missing' FROM (SELECT * FROM e EXCEPT SELECT * FROM a)"""
)

GRANT_USAGE_SQL = """
WITH g AS (SELECT DISTINCT principal, table_name, permission FROM lake_grants),
r AS (SELECT DISTINCT * FROM access_requests)
SELECT g.principal, g.table_name, g.permission, CAST(count(r.request_id) AS BIGINT) AS uses,
       max(r.requested_at) AS last_used_at
FROM g LEFT JOIN r ON r.principal = g.principal AND r.table_name = g.table_name
                  AND (r.permission = g.permission OR g.permission = 'ALL')
GROUP BY g.principal, g.table_name, g.permission"""

DENIED_BY_PRINCIPAL_SQL = (
    "WITH a AS ("
    + AUDIT_ACCESS_SQL
    + """)
SELECT CAST(requested_at AS DATE) AS request_date, principal, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE decision = 'denied') AS BIGINT) AS denied
FROM (SELECT DISTINCT * FROM a) GROUP BY 1, 2"""
)

# Each distinct request once, as the continuous audit keeps it.
AUDIT_ACCESS_SQL_DISTINCT = "SELECT DISTINCT * FROM (" + AUDIT_ACCESS_SQL + ")"
