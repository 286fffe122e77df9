"""The active-customer product kept current as orders land.

The current version of every order, with its buyer and purchase time, is kept in
checkpointed state, so late and repeated landings count as in the ingest. Only
orders that some landed version placed within the window are passed on: they alone
can make a buyer active, and when a buyer is active its latest purchase is among
them. The product is then a join of those few orders with the customer table, and
no history is read again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.times import midnight, parse_landing_time
from vitrine.plans.ingest import ORDER_ORDER, order_is_bad
from vitrine.plans.products import active_customers
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming.versions import keep_versions


def maintain_active(
    order_landing: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Drain an order landing stream and return the active-customer product."""
    # Good times have one layout, so they sort alike as text and as times; times take less state.
    times = {c: parse_landing_time(c) for c in specs.ORDER_TIME_COLUMNS}
    good = order_landing.where(~order_is_bad()).withColumns(times)
    start_of_window = F.lit(midnight(as_of - _dt.timedelta(days=days))).cast("timestamp_ntz")
    orders = keep_versions(
        good,
        "order_id",
        ORDER_ORDER,
        ["customer_id", "order_purchase_timestamp"],
        f"{warehouse.root}/_current/orders",
        warehouse.checkpoint("current_orders"),
        ever=F.col("order_purchase_timestamp") >= start_of_window,
    )
    return active_customers(customers, orders, as_of, days)
