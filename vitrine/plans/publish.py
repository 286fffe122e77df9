"""The products, and publishing each as a single current snapshot.

Every product is declared once in ``PRODUCTS``: its table, how it is built, and
what a run reports. Publishing, the daily cycle and catalog registration all
follow that declaration. A publish writes the new snapshot beside the current
one and refuses an empty result; only then do readers and the catalog table
switch to it, so a state that lost its last active customer also loses its
partition. Counts are taken with ``observe`` in the pass that writes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from vitrine import specs
from vitrine.plans import products, registry_products
from vitrine.sources.tables import register_table, require_rows, stage
from vitrine.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Product:
    """One published table: ``build(customers, orders, as_of, days)`` gives its rows."""

    spec: specs.TableSpec
    build: Callable[[DataFrame, DataFrame, _dt.date, int], DataFrame]
    #: SQL aggregates that a run reports beside the number of rows.
    measures: dict[str, str] = field(default_factory=dict)
    #: Whether the activity window shapes the product; it is then a catalog property.
    windowed: bool = False


BY_STATE = Product(
    specs.CLIENTES_POR_ESTADO,
    lambda customers, orders, as_of, days: products.customers_by_state(customers, as_of),
    {"total_clientes": "sum(total_clientes)"},
)
ACTIVE = Product(specs.CLIENTES_ATIVOS, products.active_customers, windowed=True)
ACTIVE_PERSONS = Product(specs.CLIENTES_ATIVOS_V2, products.active_persons, windowed=True)
BY_CITY = Product(
    specs.CLIENTES_POR_CIDADE,
    lambda customers, orders, as_of, days: registry_products.customers_by_city(customers, as_of),
)
ORDERS_BY_STATUS = Product(
    specs.PEDIDOS_POR_STATUS,
    lambda customers, orders, as_of, days: registry_products.orders_by_status_month(orders),
)
LATE_DELIVERIES = Product(
    specs.PEDIDOS_ATRASADOS,
    lambda customers, orders, as_of, days: registry_products.late_deliveries(orders, customers, as_of),
)

PRODUCTS = {
    p.spec.name: p for p in (BY_STATE, ACTIVE, ACTIVE_PERSONS, BY_CITY, ORDERS_BY_STATUS, LATE_DELIVERIES)
}


@dataclass
class PublishReport:
    rows: int
    total_clientes: int | None = None


def publish(
    product: Product,
    customers: DataFrame,
    orders: DataFrame | None,
    warehouse: Warehouse,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> tuple[DataFrame, PublishReport]:
    """Publish one product; return the published table and what was counted.

    The counts, the date and the window are kept with the snapshot.
    """
    spark, spec, path = customers.sparkSession, product.spec, warehouse.path(product.spec)
    seen = Observation()
    rows = product.build(customers, orders, as_of, days).observe(
        seen, F.count(F.lit(1)).alias("rows"), *[F.expr(e).alias(k) for k, e in product.measures.items()]
    )
    staged = stage(rows, spec, path, require_rows(spec))
    counts = {k: v for k, v in seen.get.items() if v is not None}
    window = {"window_days": days} if product.windowed else {}
    table = staged.commit(spark, {**counts, **window})
    properties = {"dias_atividade": str(days)} if product.windowed else {}
    register_table(spark, spec, path, warehouse.database_location(spec), properties)
    return table, PublishReport(**counts)


def publish_customers_by_state(
    customers: DataFrame, warehouse: Warehouse, as_of: _dt.date = specs.DEFAULT_AS_OF
) -> tuple[DataFrame, PublishReport]:
    """Publish the by-state product; report states published and customer total."""
    return publish(BY_STATE, customers, None, warehouse, as_of)


def publish_active_customers(
    customers: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> tuple[DataFrame, PublishReport]:
    """Publish the active-customer product partitioned by state; report its size."""
    return publish(ACTIVE, customers, orders, warehouse, as_of, days)


def publish_active_persons(
    customers: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> tuple[DataFrame, PublishReport]:
    """Publish the active product per person, partitioned by state; report its size."""
    return publish(ACTIVE_PERSONS, customers, orders, warehouse, as_of, days)
