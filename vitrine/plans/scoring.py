"""Scores of single customers: segments for marketing, chances of a repurchase for CRM."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.plans.products import active_customers
from vitrine.plans.sales import MONEY, UNSOLD_STATUSES
from vitrine.sources.tables import replace_table
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir

#: Scores go from 1 to this, which is best.
CLASSES = 5
#: Parts into which the different values of a measure are dealt to be ranked.
PARTS = 64


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a folder of this run, as several jobs read it."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_by_rank(rows: DataFrame, measure: Column) -> Column:
    """A score from 1 to 5 by how many of all ``rows`` have a smaller ``measure``: 1 + floor(5 * smaller / all).

    Rows are counted per value, and the values dealt into ranges. Running totals within the
    ranges, and over the few ranges, give every value its rank, so no task sorts all rows.
    What comes back is an expression with the four values at which the score rises.
    """
    counts = rows.select(measure.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.agg(F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)])).first()[0] or []
    part = sum(((F.col("value") > F.lit(c)).cast("int") for c in sorted(set(cuts))), F.lit(0))
    dealt = counts.withColumn("part", part)
    earlier = (Window.unboundedPreceding, -1)
    # At most one row for each range.
    parts = dealt.groupBy("part").agg(F.sum("n").alias("inside")).select(
        "part",
        F.coalesce(F.sum("inside").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("below"),
        F.sum("inside").over(Window.partitionBy()).alias("every"),
    )
    within = F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(*earlier))
    ranked = dealt.withColumn("within", F.coalesce(within, F.lit(0))).join(F.broadcast(parts), "part")
    smaller = F.col("within") + F.col("below")
    rises = ranked.agg(
        *[F.min(F.when(CLASSES * smaller >= k * F.col("every"), F.col("value"))) for k in range(1, CLASSES)]
    ).first()
    score = F.lit(1)
    for value in rises:
        if value is not None:
            score = score + (measure >= F.lit(value)).cast("int")
    return score


def customer_segments(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Every active customer with its orders, spending, and scores for recency, frequency and value.

    Orders with a purchase time count whatever their status; money counts from priced
    items of orders that were not canceled or unavailable. Scores compare the customer
    with all active ones in the country.
    """
    revenue = items.where("price IS NOT NULL").groupBy("order_id").agg(F.sum("price").alias("revenue"))
    sold = ~F.coalesce(F.lower(F.trim("order_status")), F.lit("")).isin(*UNSOLD_STATUSES)
    per_buyer = orders.join(revenue, "order_id", "left").groupBy("customer_id").agg(
        F.count("order_purchase_timestamp").alias("orders"),
        F.coalesce(F.sum(F.when(sold, F.col("revenue"))), F.lit(0)).cast(MONEY).alias("spent"),
    )
    active = active_customers(customers, orders, as_of, days).join(per_buyer, "customer_id")
    measured = _written(
        active.select("customer_id", "customer_state", "dias_desde_ultima_compra", "orders", "spent"), "segments"
    )
    return measured.withColumns(
        {
            "recency_score": score_by_rank(measured, -F.col("dias_desde_ultima_compra")),
            "frequency_score": score_by_rank(measured, F.col("orders")),
            "value_score": score_by_rank(measured, F.col("spent")),
        }
    )


# ---------------------------------------------------------------- repurchase

FEATURES = ["log_orders", "orders", "log_rate", "log_recency"]


def purchase_features(purchases: DataFrame, at: _dt.datetime) -> DataFrame:
    """What the purchases before ``at`` tell of each customer who made any."""
    time = F.lit(at).cast("timestamp_ntz")
    past = purchases.where(F.col("purchased") < time).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.timestamp_diff("DAY", F.min("purchased"), time).alias("known_days"),
        F.timestamp_diff("DAY", F.max("purchased"), time).alias("quiet_days"),
    )
    return past.select(
        "customer_id",
        "orders",
        F.log("orders").alias("log_orders"),
        F.log(F.col("orders") / (F.col("known_days") + 30)).alias("log_rate"),
        F.log(F.col("quiet_days") + 1.0).alias("log_recency"),
    )


def _with_outcome(purchases: DataFrame, at: _dt.datetime, horizon: _dt.timedelta) -> DataFrame:
    """The features at a past time, with ``label`` 1 for customers who bought within the horizon."""
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (at, at + horizon))
    buyers = purchases.where((F.col("purchased") >= start) & (F.col("purchased") < end)).select("customer_id").distinct()
    found = purchase_features(purchases, at).join(buyers.withColumn("label", F.lit(1.0)), "customer_id", "left")
    return found.fillna(0.0, ["label"])


def train_repurchase(
    purchases: DataFrame, at: _dt.datetime, horizon: _dt.timedelta, folder: str | None = None
) -> PipelineModel | None:
    """A logistic model of who buys again within the horizon, from outcomes known at ``at``.

    It is stored in ``folder`` (by default one of this run) and read back, because a freshly
    fitted model holds on to its session, which can't be sent to tasks once any job was observed.
    None if nobody had purchased one horizon earlier.
    """
    past = _with_outcome(purchases.where(F.col("purchased") < F.lit(at).cast("timestamp_ntz")), at - horizon, horizon)
    if past.isEmpty():
        return None
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-4)]
    folder = folder or new_run_dir(purchases.sparkSession, "model")
    Pipeline(stages=steps).fit(past).save(folder)
    return PipelineModel.load(folder)


def score_repurchase(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """``features`` with ``score``, the chance of a purchase within the model's horizon (no model: one half)."""
    if model is None:
        return features.withColumn("score", F.lit(0.5))
    return model.transform(features).withColumn("score", vector_to_array("probability")[1])


def repurchase_scores(
    customers: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    cutoff: _dt.datetime,
    horizon: _dt.timedelta = _dt.timedelta(days=90),
) -> DataFrame:
    """The chance that each customer who bought before ``cutoff`` buys again within the horizon.

    The model learns from the horizon before the cutoff and is stored under the
    warehouse for reuse (``PipelineModel.load``). Its quality is measured one horizon
    earlier: a model of that time is held against what customers then did, and the
    result is kept in the table ``repurchase_quality``.
    """
    before = F.col("purchased") < F.lit(cutoff).cast("timestamp_ntz")
    bought = orders.select("customer_id", F.col("order_purchase_timestamp").alias("purchased")).where(before)
    purchases = _written(bought.join(customers.select("customer_id"), "customer_id"), "purchases")

    earlier = train_repurchase(purchases, cutoff - horizon, horizon)
    tested = score_repurchase(earlier, _with_outcome(purchases, cutoff - horizon, horizon))
    totals = tested.agg(F.count(F.lit(1)), F.avg("score"), F.avg("label")).first()
    both = totals[2] not in (None, 0.0, 1.0)
    ranking = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(tested) if both else math.nan
    spark = customers.sparkSession
    quality = spark.createDataFrame([(cutoff, horizon.days, *totals, ranking)], specs.REPURCHASE_QUALITY.schema)
    replace_table(quality, specs.REPURCHASE_QUALITY, warehouse.path(specs.REPURCHASE_QUALITY))

    made = _dt.datetime.now(_dt.timezone.utc)
    folder = f"{warehouse.root}/models/repurchase/{cutoff:%Y-%m-%d}-made-{made:%Y%m%dT%H%M%S%f}"
    model = train_repurchase(purchases, cutoff, horizon, folder)
    return score_repurchase(model, purchase_features(purchases, cutoff)).select("customer_id", "score")
