"""Grants and audits on a registry small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

from vitrine import specs
from vitrine.plans import access

READ = {"SELECT", "DESCRIBE"}


def _registry(spark):
    rows = [
        ("clientes_ativos_v1", "clientes", 1, [" CRM", "crm", "", None], "team", None, "product"),
        ("pedidos_v1", "pedidos", 1, None, "team", None, "product"),
        ("customer", "clientes", None, ["crm"], "team", None, "internal"),
    ]
    return spark.createDataFrame(rows, specs.PRODUCT_REGISTRY.schema)


def test_entitlements_of_products_and_internal_tables(spark):
    got = sorted(map(tuple, access.entitlements(_registry(spark)).collect()))
    assert got == sorted(
        [("crm", "clientes_ativos_v1", p) for p in READ]
        + [("api", "clientes_ativos_v1", p) for p in READ]
        + [(role, table, "ALL") for role in ("etl", "admin") for table in ("clientes_ativos_v1", "pedidos_v1")]
        + [("etl", "customer", "SELECT")]
    )


def _grants(spark, rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(*r, None, at) for r in rows], specs.LAKE_GRANTS.schema)


def test_requests_are_allowed_by_their_own_or_the_full_permission(spark):
    grants = _grants(spark, [("crm", "t", "SELECT"), ("crm", "t", "SELECT"), ("etl", "t", "ALL")])
    asked = [("crm", "t", "SELECT"), ("crm", "t", "DESCRIBE"), ("CRM", "t", "SELECT"), ("etl", "t", "INSERT"), (None, "t", "SELECT")]
    at = dt.datetime(2024, 1, 2)
    requests = spark.createDataFrame([(i, at, *r, None) for i, r in enumerate(asked)], specs.ACCESS_REQUESTS.schema)
    got = {r.request_id: r.decision for r in access.audit_access(requests, grants).collect()}
    assert got == {0: "allowed", 1: "denied", 2: "denied", 3: "allowed", 4: "denied"}


def test_audit_finds_excess_and_missing_grants(spark):
    entitled = access.entitlements(_registry(spark)).where("table_name = 'customer' OR principal = 'crm'")
    grants = _grants(
        spark,
        [("crm", "clientes_ativos_v1", "SELECT"), ("legacy", "customer", "ALL"), ("legacy", "customer", "ALL"), ("etl", "customer", "SELECT")],
    )
    got = sorted(map(tuple, access.audit_grants(grants, entitled).collect()))
    assert got == [("crm", "clientes_ativos_v1", "DESCRIBE", "missing"), ("legacy", "customer", "ALL", "excess")]
