"""Customer scores: ranks equal a plain count, and no later purchase changes a forecast. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from vitrine import specs
from vitrine.plans import scoring
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir


@pytest.mark.parametrize("values", [[1], [3] * 50, [*range(300)], [0] * 400 + [*range(7)], []])
def test_scores_follow_the_share_of_smaller_values(spark, values):
    values = values + [random.Random(len(values)).randrange(1000) for _ in values]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.select("v", scoring.score_by_rank(df, F.col("v")).alias("score")).collect()
    assert len(got) == len(values)
    for r in got:
        assert r.score == 1 + 5 * sum(v < r.v for v in values) // len(values)


CUTOFF = dt.datetime(2024, 7, 1)


def _scores(spark, orders):
    customers = spark.createDataFrame([(f"c{i}",) for i in range(200)], "customer_id string")
    wh = Warehouse(new_run_dir(spark, "test-warehouse"))
    df = spark.createDataFrame(orders, "customer_id string, order_purchase_timestamp timestamp_ntz")
    return {r.customer_id: r.score for r in scoring.repurchase_scores(customers, df, wh, CUTOFF).collect()}, wh


def test_repurchase_scores(spark):
    rng = random.Random(5)
    # Every fourth customer buys every other week, the others once in a while.
    orders = [(f"c{i}", dt.datetime(2023, 6, 1) + dt.timedelta(days=rng.randrange(396), hours=1))
              for i in range(200) for _ in range(26 if i % 4 == 0 else 2)]
    before, wh = _scores(spark, orders)
    later = [("c1", CUTOFF + dt.timedelta(days=d)) for d in range(50)] + [("c0", None), ("unknown", dt.datetime(2024, 1, 1))]
    after, _ = _scores(spark, orders + later)
    assert after == pytest.approx(before) and set(before) == {c for c, t in orders if t < CUTOFF}
    often = [s for c, s in before.items() if int(c[1:]) % 4 == 0]
    seldom = [s for c, s in before.items() if int(c[1:]) % 4]
    assert min(often) > 0.8 > 0.6 > sum(seldom) / len(seldom) and all(0 <= s <= 1 for s in before.values())
    quality = read_table(spark, specs.REPURCHASE_QUALITY, wh.path(specs.REPURCHASE_QUALITY)).first()
    assert quality.ranking > 0.6
    # The stored model gives the same scores.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{wh.root}/models/repurchase").select("path")
    model = PipelineModel.load(files.first().path.split("-made-")[0] + "-made-" + files.first().path.split("-made-")[1].split("/")[0])
    bought = spark.createDataFrame(orders, "customer_id string, purchased timestamp_ntz")
    again = scoring.score_repurchase(model, scoring.purchase_features(bought, CUTOFF)).select("customer_id", "score")
    assert dict(map(tuple, again.collect())) == pytest.approx(before)


def test_scores_after_an_observed_job(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    orders = [(f"c{i}", dt.datetime(2023, 9, 1) + dt.timedelta(days=97 * k + i)) for i in range(20) for k in range(3)]
    scores, _ = _scores(spark, orders)
    assert len(scores) == 20 and all(0 <= s <= 1 for s in scores.values())


def test_too_little_history_gives_even_chances(spark):
    scores, _ = _scores(spark, [("c1", dt.datetime(2024, 6, 20))])
    assert scores == {"c1": 0.5}
    assert _scores(spark, [])[0] == {}
