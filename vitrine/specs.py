"""Declared tables: schemas, keys, partition columns and product properties.

Every table is declared once here; readers, writers, the catalog definition and
the contract checks all derive from these specs, so a column can never be typed
one way in a job and another way in the catalog.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 27 Brazilian state codes (UF), in alphabetical order.
STATE_CODES = [
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO",
    "MA", "MG", "MS", "MT", "PA", "PB", "PE", "PI", "PR",
    "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
]

# Text layout of every time column in the order landing files.
LANDING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Publish defaults: the snapshot date used when none is given, and the
# activity window of the active-customer product in calendar days.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)
DEFAULT_WINDOW_DAYS = 90

# Serving limits: rows returned by the active-customer endpoint, rows shown by
# a saved preview, and the latency goal of the API in milliseconds.
SERVE_ACTIVE_LIMIT = 1000
PREVIEW_ROWS = 100
LATENCY_GOAL_MS = 5000
# Requests per second allowed per API key by the usage plan.
THROTTLE_PER_SECOND = 50

# API routes as the gateway matches them (exact, case-sensitive).
ROUTE_ACTIVE = "/clientes/ativos"
ROUTE_BY_STATE = "/clientes/por-estado"


@dataclass(frozen=True)
class TableSpec:
    """One declared table."""

    name: str
    database: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    properties: dict[str, str] = field(default_factory=dict)
    # Hash the rows on the partition columns before writing (one more shuffle)
    # so each task writes one folder. Worth it for small products and for customers,
    # whom every task would otherwise spread over a file per state. Orders arrive
    # already shuffled by their key and have only a few partition values, so each
    # task writes its few folders after a local sort.
    rebalance: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.partition_by]

    def field(self, name: str) -> T.StructField:
        return self.schema[name]

    @property
    def qualified_name(self) -> str:
        return f"{self.database}.{self.name}"


def quarantine_of(landing: TableSpec) -> TableSpec:
    """Rejected rows of a landing table, with the names of the rules they break."""
    reasons = T.StructField("reasons", T.ArrayType(T.StringType()))
    return TableSpec(f"{landing.name}_quarantine", landing.database, T.StructType([*landing.schema.fields, reasons]))


def _s(name: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, T.StringType(), nullable)


CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + ORDER_TIME_COLUMNS

# Landing rows: the CSV columns as text, plus the file they came from and when
# that file landed.
CUSTOMER_LANDING = TableSpec(
    name="customer_landing",
    database="landing",
    schema=T.StructType(
        [_s(c) for c in CUSTOMER_COLUMNS]
        + [_s("source_file"), T.StructField("landed_at", T.TimestampNTZType())]
    ),
)

ORDER_LANDING = TableSpec(
    name="order_landing",
    database="landing",
    schema=T.StructType(
        [_s(c) for c in ORDER_COLUMNS]
        + [_s("source_file"), T.StructField("landed_at", T.TimestampNTZType())]
    ),
)

ORDER_ITEM_COLUMNS = ("order_id", "item_number", "product_id", "price", "freight_value")

ORDER_ITEM_LANDING = TableSpec(
    name="order_item_landing",
    database="landing",
    schema=T.StructType(
        [_s("order_id"), T.StructField("item_number", T.IntegerType())]
        + [_s(c) for c in ("product_id", "price", "freight_value", "source_file")]
        + [T.StructField("landed_at", T.TimestampNTZType())]
    ),
)

# Columns that must be present and non-null for a landed row to be ingested.
CUSTOMER_REQUIRED = ("customer_id", "customer_unique_id", "customer_state")
ORDER_REQUIRED = ("order_id", "customer_id")

CUSTOMER = TableSpec(
    name="customer",
    database="clientes_domain",
    schema=T.StructType(
        [
            _s("customer_id", False),
            _s("customer_unique_id", False),
            _s("customer_zip_code_prefix"),
            _s("customer_city"),
            _s("customer_state", False),
        ]
    ),
    key=("customer_id",),
    partition_by=("customer_state",),
)

ORDERS = TableSpec(
    name="orders",
    database="pedidos_domain",
    schema=T.StructType(
        [_s("order_id", False), _s("customer_id", False), _s("order_status")]
        + [T.StructField(c, T.TimestampNTZType()) for c in ORDER_TIME_COLUMNS]
    ),
    key=("order_id",),
    partition_by=("order_status",),
    rebalance=False,
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    database="pedidos_domain",
    schema=T.StructType(
        [_s("order_id", False), T.StructField("item_number", T.IntegerType(), False), _s("product_id")]
        + [T.StructField(c, T.DecimalType(12, 2)) for c in ("price", "freight_value")]
    ),
    key=("order_id", "item_number"),
    rebalance=False,
)

# Times that a replay of the order quarantine made readable, beside what had landed.
ORDER_REPAIRS = TableSpec(
    name="order_repairs",
    database="quality",
    schema=T.StructType(
        [_s("order_id", False), _s("source_file"), T.StructField("landed_at", T.TimestampNTZType())]
        + [_s("column_name", False), _s("landed_text"), T.StructField("repaired", T.TimestampNTZType())]
    ),
)

# Rows that each erasure of inactive persons changed, per table.
ERASURES = TableSpec(
    name="erasures",
    database="quality",
    schema=T.StructType(
        [T.StructField("data_referencia", T.DateType()), T.StructField("keep_days", T.IntegerType())]
        + [_s("table_name"), T.StructField("changed_rows", T.LongType())]
    ),
)

SALES_FACTS = TableSpec(
    name="sales_facts",
    database="pedidos_domain",
    schema=T.StructType(
        ORDER_ITEMS.schema.fields
        + [_s("customer_id", False), _s("order_status"), T.StructField("order_purchase_timestamp", T.TimestampNTZType())]
        + [_s(c) for c in ("customer_unique_id", "customer_city", "customer_state")]
    ),
    key=ORDER_ITEMS.key,
)

CLIENTES_POR_ESTADO = TableSpec(
    name="clientes_por_estado_v1",
    database="clientes_domain",
    schema=T.StructType(
        [
            _s("customer_state", False),
            T.StructField("total_clientes", T.LongType(), False),
            T.StructField("data_referencia", T.DateType(), False),
        ]
    ),
    key=("customer_state",),
    properties={
        "data_product": "clientes_por_estado_v1",
        "domain": "clientes",
        "version": "v1",
        "product_owner": "Time Clientes",
        "sla": "06:00 UTC",
        "periodicidade": "diaria",
    },
)

CLIENTES_ATIVOS = TableSpec(
    name="clientes_ativos_v1",
    database="clientes_domain",
    schema=T.StructType(
        [
            _s("customer_id", False),
            _s("customer_unique_id", False),
            _s("customer_state", False),
            T.StructField("ultima_compra", T.TimestampNTZType(), False),
            T.StructField("dias_desde_ultima_compra", T.IntegerType(), False),
            T.StructField("ativo", T.BooleanType(), False),
            T.StructField("data_referencia", T.DateType(), False),
        ]
    ),
    key=("customer_id",),
    partition_by=("customer_state",),
    properties={
        "data_product": "clientes_ativos_v1",
        "domain": "clientes",
        "version": "v1",
        "product_owner": "Time Clientes",
        "sla": "06:00 UTC",
        "periodicidade": "diaria",
        "classificacao": "Behavioral Data Product",
    },
)

CLIENTES_ATIVOS_V2 = TableSpec(
    name="clientes_ativos_v2",
    database="clientes_domain",
    schema=T.StructType([f for f in CLIENTES_ATIVOS.schema.fields if f.name != "customer_id"]),
    key=("customer_unique_id",),
    partition_by=("customer_state",),
    properties={**CLIENTES_ATIVOS.properties, "data_product": "clientes_ativos_v2", "version": "v2"},
)

# Every answer of the active-customer endpoint, one folder per state filter.
ACTIVE_ANSWERS = TableSpec(
    name="clientes_ativos_respostas",
    database="clientes_domain",
    schema=T.StructType(
        [_s("estado"), T.StructField("position", T.IntegerType(), False)]
        + [f for f in CLIENTES_ATIVOS.schema.fields if f.name != "data_referencia"]
    ),
    key=("estado", "position"),
    partition_by=("estado",),
)

CLIENTES_POR_CIDADE = TableSpec(
    name="clientes_por_cidade_v1",
    database="clientes_domain",
    schema=T.StructType(
        [
            _s("customer_state", False),
            _s("customer_city"),
            T.StructField("total_clientes", T.LongType(), False),
            T.StructField("data_referencia", T.DateType(), False),
        ]
    ),
    key=("customer_state", "customer_city"),
    partition_by=("customer_state",),
)

PEDIDOS_POR_STATUS = TableSpec(
    name="pedidos_por_status_v1",
    database="pedidos_domain",
    schema=T.StructType(
        [_s("order_status"), T.StructField("month", T.DateType()), T.StructField("orders", T.LongType(), False)]
    ),
    key=("order_status", "month"),
)

PEDIDOS_ATRASADOS = TableSpec(
    name="pedidos_atrasados_v1",
    database="pedidos_domain",
    schema=T.StructType(
        [_s("order_id", False), _s("customer_id", False), _s("customer_state"), _s("order_status")]
        + [
            T.StructField(c, T.TimestampNTZType())
            for c in ("order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date")
        ]
        + [T.StructField("dias_atraso", T.IntegerType(), False), T.StructField("data_referencia", T.DateType(), False)]
    ),
    key=("order_id",),
    partition_by=("customer_state",),
)

# What one run of the daily cycle reports.
RUN_METRICS = T.StructType(
    [T.StructField("data_referencia", T.DateType()), T.StructField("window_days", T.IntegerType())]
    + [
        T.StructField(c, T.LongType())
        for c in ("customers_ingested", "orders_ingested", "states", "total_clientes", "active_customers")
    ]
)

RUN_CHECKS = TableSpec(
    name="run_checks",
    database="quality",
    schema=T.StructType(
        [_s("check_name"), _s("subject"), T.StructField("passed", T.BooleanType()), T.StructField("data_referencia", T.DateType())]
    ),
)

BACKFILL_LOG = TableSpec(
    name="backfill_log",
    database="quality",
    schema=T.StructType(
        [T.StructField("number", T.LongType()), T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType())]
        + RUN_METRICS.fields
    ),
)

# How well repurchases were foreseen one horizon before the cutoff.
REPURCHASE_QUALITY = TableSpec(
    name="repurchase_quality",
    database="quality",
    schema=T.StructType(
        [T.StructField("cutoff", T.TimestampNTZType()), T.StructField("horizon_days", T.IntegerType())]
        + [T.StructField("customers", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ("mean_score", "share_who_bought", "ranking")]
    ),
)

PRODUCT_REGISTRY = TableSpec(
    name="product_registry",
    database="governance",
    schema=T.StructType(
        [
            _s("table_name", False),
            _s("domain", False),
            T.StructField("product_version", T.IntegerType()),
            T.StructField("consumers", T.ArrayType(T.StringType())),
            _s("owner", False),
            _s("partition_key"),
            _s("kind", False),
        ]
    ),
    key=("table_name",),
)

LAKE_GRANTS = TableSpec(
    name="lake_grants",
    database="governance",
    schema=T.StructType(
        [
            _s("principal", False),
            _s("table_name", False),
            _s("permission", False),
            _s("granted_by"),
            T.StructField("granted_at", T.TimestampNTZType(), False),
        ]
    ),
)

ACCESS_REQUESTS = TableSpec(
    name="access_requests",
    database="governance",
    schema=T.StructType(
        [
            T.StructField("request_id", T.LongType(), False),
            T.StructField("requested_at", T.TimestampNTZType(), False),
            _s("principal"),
            _s("table_name", False),
            _s("permission", False),
            _s("session_id"),
        ]
    ),
)

API_CALLS = TableSpec(
    name="api_calls",
    database="serving",
    schema=T.StructType(
        [
            T.StructField("call_id", T.LongType(), False),
            T.StructField("called_at", T.TimestampNTZType(), False),
            _s("route", False),
            _s("estado"),
            _s("api_key"),
            T.StructField("latency_ms", T.IntegerType()),
        ]
    ),
)

# The landing table behind each ingested table.
LANDING_OF = {
    CUSTOMER.name: CUSTOMER_LANDING, ORDERS.name: ORDER_LANDING, ORDER_ITEMS.name: ORDER_ITEM_LANDING
}

SOURCE_TABLES = {
    s.name: s
    for s in (
        CUSTOMER_LANDING,
        ORDER_LANDING,
        ORDER_ITEM_LANDING,
        PRODUCT_REGISTRY,
        LAKE_GRANTS,
        ACCESS_REQUESTS,
        API_CALLS,
    )
}
