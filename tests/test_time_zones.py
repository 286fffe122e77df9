"""Results do not depend on the session's time zone. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from vitrine import specs
from vitrine.plans import access, api_usage, serving
from vitrine.sources.landing import read_landing_csv

#: A time that clocks in New York skipped.
SKIPPED = dt.datetime(2025, 3, 9, 2, 30)


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_served_time_is_the_stored_one(zoned):
    active = zoned.createDataFrame(
        [("c1", "u1", "SP", SKIPPED, 10, True)],
        "customer_id string, customer_unique_id string, customer_state string, ultima_compra timestamp_ntz, "
        "dias_desde_ultima_compra int, ativo boolean",
    )
    body = json.loads(serving.serve_active_json(active).first().json)
    assert body["ultima_compra"] == "2025-03-09T02:30:00Z"


def test_busiest_second_holds_one_second(zoned):
    hour = dt.timedelta(hours=1)
    rows = [(i, SKIPPED + i * hour, "/clientes/ativos", None, "k", 5) for i in range(2)]
    usage = api_usage.usage_by_key(zoned.createDataFrame(rows, specs.API_CALLS.schema)).first()
    assert (usage.calls, usage.peak_per_second) == (2, 1)


def test_landing_time_is_utc(zoned, tmp_path):
    file = tmp_path / "a.csv"
    file.write_text("x\n1\n")
    os.utime(file, (1_735_689_600, 1_735_689_600))
    assert read_landing_csv(zoned, str(tmp_path), ("x",)).first().landed_at == dt.datetime(2025, 1, 1)


def test_matrix_has_every_principal_and_table(spark):
    registry = spark.createDataFrame([("t1",), ("t2",), ("t2",)], "table_name string")
    entitled = spark.createDataFrame([("crm", "t1", "SELECT"), ("etl", "t2", "ALL")], "principal string, table_name string, permission string")
    got = {(r.principal, r.table_name): r.access for r in access.access_matrix(entitled, registry).collect()}
    assert got == {
        ("crm", "t1"): "read", ("crm", "t2"): "none", ("etl", "t1"): "none", ("etl", "t2"): "ALL",
        ("legacy", "t1"): "none", ("legacy", "t2"): "none",
    }
