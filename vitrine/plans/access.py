"""Access analytics: expected grants from the product registry, and audits of the
grants in force and of the logged table requests against them.

Nothing is enforced here; grants and requests are tables. Names and
permissions compare exactly (case and white space matter), except consumer
names in the registry, which are normalised when the registry is expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.states import strip_ws

# Roles with fixed grants on every product, the API role and the tables its
# endpoints serve, and the retired role kept in the matrix.
OWNER_ROLES = ("etl", "admin")
API_ROLE = "api"
API_TABLES = ("clientes_por_estado_v1", "clientes_ativos_v1")
RETIRED_ROLE = "legacy"
READ = ("SELECT", "DESCRIBE")


def entitlements(registry: DataFrame) -> DataFrame:
    """Distinct (principal, table_name, permission) the registry calls for."""
    consumers = F.array_distinct(
        F.filter(
            F.transform(F.coalesce(F.col("consumers"), F.array()), lambda x: F.lower(strip_ws(x))),
            lambda x: x.isNotNull() & (x != ""),
        )
    )
    kind, table = F.col("kind"), F.col("table_name")

    def grants(principal, permission):
        return F.struct(principal.alias("principal"), F.lit(permission).alias("permission"))

    reader_grants = F.transform(
        consumers, lambda p: F.array(*[grants(p, perm) for perm in READ])
    )
    product_grants = F.concat(
        F.flatten(reader_grants),
        F.array(*[grants(F.lit(r), "ALL") for r in OWNER_ROLES]),
        F.when(
            table.isin(*API_TABLES), F.array(*[grants(F.lit(API_ROLE), p) for p in READ])
        ).otherwise(F.array().cast("array<struct<principal:string,permission:string>>")),
    )
    internal_grants = F.array(grants(F.lit("etl"), "SELECT"))
    all_grants = (
        F.when(kind == "product", product_grants)
        .when(kind == "internal", internal_grants)
    )
    return (
        registry.select(table, F.explode(all_grants).alias("g"))
        .select("g.principal", "table_name", "g.permission")
        .distinct()
    )


def consumer_tables(entitled: DataFrame) -> DataFrame:
    """Per principal, the sorted distinct tables it may read (SELECT or ALL).

    Each list is bounded by the number of tables in the registry.
    """
    readable = entitled.where(F.col("permission").isin("SELECT", "ALL"))
    return readable.groupBy("principal").agg(
        F.array_sort(F.collect_set("table_name")).alias("tables"),
    ).withColumn("table_count", F.size("tables"))


def access_matrix(entitled: DataFrame, registry: DataFrame) -> DataFrame:
    """Access level ('ALL', 'read' or 'none') of every principal on every table.

    Principals are those entitled plus the retired role. The matrix has a row for
    every distinct principal and table by definition, so these two short lists
    are joined in full.
    """
    tables = registry.select("table_name").where(F.col("table_name").isNotNull()).distinct()
    principals = (
        entitled.select("principal")
        .unionByName(registry.sparkSession.createDataFrame([(RETIRED_ROLE,)], "principal string"))
        .distinct()
    )
    pairs = principals.crossJoin(tables)
    levels = entitled.groupBy("principal", "table_name").agg(
        F.max(F.col("permission") == "ALL").alias("has_all"),
        F.max(F.col("permission") == "SELECT").alias("has_select"),
    )
    return pairs.join(levels, ["principal", "table_name"], "left").select(
        "principal",
        "table_name",
        F.when(F.col("has_all"), F.lit("ALL"))
        .when(F.col("has_select"), F.lit("read"))
        .otherwise(F.lit("none"))
        .alias("access"),
    )


def _grant_sets(grants: DataFrame) -> DataFrame:
    """Permissions in force per (principal, table_name), as a set."""
    return grants.groupBy("principal", "table_name").agg(
        F.collect_set("permission").alias("permissions")
    )


def audit_access(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Label each logged request 'allowed' or 'denied' by the grants in force.

    Grants are reduced to one permission set per principal and table before
    the join, so repeated grant rows cannot multiply requests. The grant side
    is small; Spark broadcasts it when its size estimate allows and otherwise
    shuffles both sides, with adaptive skew handling for a busy principal.
    """
    sets = _grant_sets(grants)
    joined = requests.join(sets, ["principal", "table_name"], "left")
    perms = F.coalesce(F.col("permissions"), F.array().cast("array<string>"))
    allowed = F.array_contains(perms, F.col("permission")) | F.array_contains(perms, "ALL")
    return joined.select(
        "request_id",
        "requested_at",
        "principal",
        "table_name",
        "permission",
        F.when(allowed, F.lit("allowed")).otherwise(F.lit("denied")).alias("decision"),
    )


def audit_grants(grants: DataFrame, entitled: DataFrame) -> DataFrame:
    """Grants in force that are not expected ('excess') and expected ones absent ('missing')."""
    keys = ["principal", "table_name", "permission"]
    tagged = grants.select(*keys, F.lit(1).alias("actual"), F.lit(0).alias("expected")).unionByName(
        entitled.select(*keys, F.lit(0).alias("actual"), F.lit(1).alias("expected"))
    )
    sides = tagged.groupBy(*keys).agg(F.max("actual").alias("a"), F.max("expected").alias("e"))
    return sides.where(F.col("a") != F.col("e")).select(
        *keys, F.when(F.col("a") == 1, F.lit("excess")).otherwise(F.lit("missing")).alias("finding")
    )


def grant_usage(grants: DataFrame, requests: DataFrame) -> DataFrame:
    """How often each distinct grant was used, and when last.

    Requests are first counted per (principal, table, permission), which
    collapses a busy principal map-side; an ALL grant then takes the counts of
    every permission on its table.
    """
    keys = ["principal", "table_name", "permission"]
    used = (
        requests.distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("uses"), F.max("requested_at").alias("last_used_at"))
    )
    used_any = used.groupBy("principal", "table_name").agg(
        F.sum("uses").alias("uses"), F.max("last_used_at").alias("last_used_at")
    )
    distinct_grants = grants.select(*keys).distinct()
    specific = distinct_grants.where(F.col("permission") != "ALL").join(used, keys, "left")
    blanket = distinct_grants.where(F.col("permission") == "ALL").join(
        used_any, ["principal", "table_name"], "left"
    )
    return specific.unionByName(blanket).select(
        *keys,
        F.coalesce(F.col("uses"), F.lit(0)).cast("bigint").alias("uses"),
        "last_used_at",
    )


def denied_by_principal(audited: DataFrame) -> DataFrame:
    """Requests and denials per day and principal (null principal is a group).

    Rows sharing a request_id are copies, so whole-row distinct counts each once.
    """
    return (
        audited.distinct()
        .groupBy(F.to_date("requested_at").alias("request_date"), "principal")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("decision") == "denied").alias("denied"),
        )
    )
