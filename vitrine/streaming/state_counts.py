"""Customer counts per state, maintained as customer rows land.

Each customer's current row lives in streaming state (keyed by customer_id). A
newly landed row that beats it under the ingest order takes its place, so a
customer who moves is counted once, in the new state; a repeat or an older row
changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from vitrine import specs
from vitrine.plans.ingest import CUSTOMER_ORDER, good_customer_rows
from vitrine.plans.products import customers_by_state
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming.versions import keep_versions


def count_states(
    landing: DataFrame, warehouse: Warehouse, as_of: _dt.date = specs.DEFAULT_AS_OF
) -> DataFrame:
    """Drain a customer landing stream; return customers per state for ``as_of``."""
    customers = keep_versions(
        good_customer_rows(landing),
        "customer_id",
        CUSTOMER_ORDER,
        ["customer_state"],
        f"{warehouse.root}/_current/customers",
        warehouse.checkpoint("current_customers"),
    )
    return customers_by_state(customers, as_of)
