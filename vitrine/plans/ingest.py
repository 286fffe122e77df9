"""Ingestion: landed rows to the deduplicated customer and orders tables.

A landed row is *good* when its declared non-null columns are filled and, for
orders, every time text parses. Bad rows go to the quarantine with their
reasons. Good rows are reduced to the current version of each key: the latest
``landed_at``, ties broken by the remaining columns in table order, nulls last.
Values are kept exactly as landed (no trimming or case change); only order
times are typed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from vitrine import specs
from vitrine.functions.states import is_state_code
from vitrine.functions.times import is_landing_time, parse_landing_time
from vitrine.operators.dedupe import first_per_key
from vitrine.operators.rules import Rule, broken_rules, rule_violations
from vitrine.sources.tables import EmptyResultError, Staged, read_table, stage

# ---------------------------------------------------------------- row rules


def customer_ingest_rules() -> list[Rule]:
    """Rules whose breach keeps a landed customer row out of the table."""
    return [Rule(f"null_{c}", F.col(c).isNull()) for c in specs.CUSTOMER_REQUIRED]


def customer_landing_rules() -> list[Rule]:
    """Every declared rule of a landed customer row, for the landing report."""
    state, zip_ = F.col("customer_state"), F.col("customer_zip_code_prefix")
    return customer_ingest_rules() + [
        Rule("state_not_code", state.isNotNull() & ~is_state_code(state), value=state),
        Rule(
            "zip_not_five_digits",
            zip_.isNotNull() & ~zip_.rlike(r"\A[0-9]{5}\z"),
            value=zip_,
        ),
    ]


def order_landing_rules() -> list[Rule]:
    """Every declared rule of a landed order row; all of them quarantine it."""
    rules = [Rule(f"null_{c}", F.col(c).isNull()) for c in specs.ORDER_REQUIRED]
    for c in specs.ORDER_TIME_COLUMNS:
        rules.append(Rule("bad_time", ~is_landing_time(c), column=c, value=F.col(c)))
    return rules


def order_item_rules() -> list[Rule]:
    """Rules of a landed order item: a key, and amounts of up to ten digits with two decimals."""
    rules = [Rule(f"null_{c}", F.col(c).isNull()) for c in specs.ORDER_ITEMS.key]
    for c in ("price", "freight_value"):
        bad = F.col(c).isNotNull() & ~F.col(c).rlike(r"\A[0-9]{1,10}\.[0-9]{2}\z")
        rules.append(Rule(f"bad_{c}", bad, column=c, value=F.col(c)))
    return rules


def _any_broken(rules: list[Rule]) -> Column:
    cond = F.lit(False)
    for r in rules:
        cond = cond | r.broken
    return cond


def customer_is_bad() -> Column:
    """True for a landed customer row that ingestion quarantines."""
    return _any_broken(customer_ingest_rules())


def order_is_bad() -> Column:
    """True for a landed order row that ingestion quarantines."""
    return _any_broken(order_landing_rules())


# ---------------------------------------------------------------- reports


def validate_customer_landing(landing: DataFrame) -> DataFrame:
    """One row per landed customer row and rule it breaks, repeats included."""
    v = rule_violations(
        landing, customer_landing_rules(), ["customer_id", "source_file", "landed_at"]
    )
    return v.select("customer_id", "source_file", "landed_at", "rule", "value")


def validate_order_landing(landing: DataFrame) -> DataFrame:
    """One row per landed order row and rule instance it breaks, repeats included."""
    return rule_violations(
        landing, order_landing_rules(), ["order_id", "source_file", "landed_at"]
    )


# ---------------------------------------------------------------- current rows

CUSTOMER_ORDER = [("landed_at", "desc")] + [
    (c, "asc") for c in specs.CUSTOMER_COLUMNS if c != "customer_id"
] + [("source_file", "asc")]

ORDER_ORDER = [("landed_at", "desc")] + [
    (c, "asc") for c in specs.ORDER_COLUMNS if c != "order_id"
] + [("source_file", "asc")]


ORDER_ITEM_ORDER = [("landed_at", "desc")] + [
    (c, "asc") for c in specs.ORDER_ITEM_COLUMNS if c not in specs.ORDER_ITEMS.key
] + [("source_file", "asc")]


def good_customer_rows(landing: DataFrame) -> DataFrame:
    """Landed customer rows that ingestion keeps (before deduplication)."""
    return landing.where(~customer_is_bad())


def good_order_rows(landing: DataFrame) -> DataFrame:
    """Landed order rows that ingestion keeps (before deduplication)."""
    return landing.where(~order_is_bad())


def current_customers(landing: DataFrame) -> DataFrame:
    """The customer table as ingestion builds it: one current row per customer_id."""
    best = first_per_key(good_customer_rows(landing), ["customer_id"], CUSTOMER_ORDER)
    return best.select(*specs.CUSTOMER.columns)


def type_orders(rows: DataFrame) -> DataFrame:
    """Landed order text to the typed orders columns (times parsed, zone-less)."""
    return rows.select(
        "order_id",
        "customer_id",
        # An empty status is stored as the null partition, so it reads back null.
        F.when(F.col("order_status") != "", F.col("order_status")).alias("order_status"),
        *[parse_landing_time(c).alias(c) for c in specs.ORDER_TIME_COLUMNS],
    )


def current_orders(landing: DataFrame) -> DataFrame:
    """The orders table as ingestion builds it: one typed current row per order_id."""
    best = first_per_key(good_order_rows(landing), ["order_id"], ORDER_ORDER)
    return type_orders(best)


def _judge_orders(landing: DataFrame) -> DataFrame:
    """Landed order rows with typed times, and whether each row is ``bad``; every text is parsed once."""
    read = landing.withColumns({f"read_{c}": parse_landing_time(c) for c in specs.ORDER_TIME_COLUMNS})
    bad = F.lit(False)
    for c in specs.ORDER_REQUIRED:
        bad = bad | F.col(c).isNull()
    for c in specs.ORDER_TIME_COLUMNS:
        bad = bad | (F.col(c).isNotNull() & F.col(f"read_{c}").isNull())
    times = {c: F.col(f"read_{c}") for c in specs.ORDER_TIME_COLUMNS}
    return read.select(*[times.get(c, F.col(c)).alias(c) for c in landing.columns], bad.alias("bad"))


def _current_judged_orders(judged: DataFrame) -> DataFrame:
    """``current_orders`` of judged rows: good time texts sort as their times do."""
    best = first_per_key(judged.where(~F.col("bad")).drop("bad"), ["order_id"], ORDER_ORDER)
    status = F.when(F.col("order_status") != "", F.col("order_status"))
    return best.withColumn("order_status", status).select(*specs.ORDERS.columns)


def current_order_items(landing: DataFrame) -> DataFrame:
    """The order items as ingestion builds them: one typed current row per order and item number."""
    good = landing.where(~_any_broken(order_item_rules()))
    best = first_per_key(good, specs.ORDER_ITEMS.key, ORDER_ITEM_ORDER)
    return best.select(*[F.col(f.name).cast(f.dataType) for f in specs.ORDER_ITEMS.schema.fields])


def customer_reasons() -> Column:
    """Names of the ingest rules a landed customer row breaks."""
    return broken_rules(customer_ingest_rules())


def order_reasons() -> Column:
    """Names of the rules a landed order row breaks (each name once)."""
    return F.array_distinct(broken_rules(order_landing_rules()))


def quarantined_customers(landing: DataFrame) -> DataFrame:
    """Landed customer rows that ingestion rejects, with their reasons."""
    return landing.where(customer_is_bad()).withColumn("reasons", customer_reasons())


def quarantined_orders(landing: DataFrame) -> DataFrame:
    """Landed order rows that ingestion rejects, with their reasons."""
    return landing.where(order_is_bad()).withColumn("reasons", order_reasons())


# ---------------------------------------------------------------- jobs


@dataclass
class IngestReport:
    """Counts of one ingest run, taken from the pass that wrote the table."""

    rows_read: int
    rows_quarantined: int
    duplicates_removed: int
    rows_written: int


@dataclass
class StagedIngest:
    """One landing read whole and written beside its table; readers see it after ``commit``."""

    table: Staged
    quarantine: Staged
    report: IngestReport
    #: Whether the quarantine holds all rejected rows, or only those to add to it.
    whole_quarantine: bool = True

    def commit(self, spark: SparkSession) -> DataFrame:
        """Switch the quarantine and the table to the new rows, with the run's counts."""
        counts = asdict(self.report)
        self.quarantine.commit(spark, counts, replaces=self.whole_quarantine)
        return self.table.commit(spark, counts)


@dataclass(frozen=True)
class Arrivals:
    """A landing of which an earlier run ingested all but the ``new`` rows.

    Every new row landed after all the others. ``held`` is the commit by which the
    table got the others; without it nothing was ingested and all rows are new.
    ``figures`` describe the whole landing: landed rows, bad rows and good keys.
    """

    new: DataFrame
    figures: DataFrame
    held: Row | None = None


def stage_customers(landing: DataFrame, table_path: str, quarantine_path: str) -> StagedIngest:
    """Write the customer table, partitioned by state, without replacing the current one.

    Fails when no good row remains. Bad rows are written with their reasons.
    """
    return _stage_ingest(
        landing, landing, customer_is_bad(), current_customers, quarantined_customers, specs.CUSTOMER,
        specs.CUSTOMER_LANDING, table_path, quarantine_path,
    )


def stage_orders(landing: DataFrame, table_path: str, quarantine_path: str) -> StagedIngest:
    """Write the orders table, partitioned by status, without replacing the current one."""
    return _stage_ingest(
        landing, _judge_orders(landing), F.col("bad"), _current_judged_orders, quarantined_orders, specs.ORDERS,
        specs.ORDER_LANDING, table_path, quarantine_path,
    )


def stage_order_items(landing: DataFrame, table_path: str, quarantine_path: str) -> StagedIngest:
    """Write the order items table without replacing the current one; unreadable amounts are quarantined."""
    rules = order_item_rules()
    return _stage_ingest(
        landing,
        landing,
        _any_broken(rules),
        current_order_items,
        lambda rows: rows.where(_any_broken(rules)).withColumn("reasons", broken_rules(rules)),
        specs.ORDER_ITEMS,
        specs.ORDER_ITEM_LANDING,
        table_path,
        quarantine_path,
    )


def ingest_customers(
    landing: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, IngestReport]:
    """Replace the customer table from landed rows; return it and the counts."""
    staged = stage_customers(landing, table_path, quarantine_path)
    return staged.commit(landing.sparkSession), staged.report


def ingest_orders(
    landing: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, IngestReport]:
    """Replace the orders table from landed rows; return it and the counts."""
    staged = stage_orders(landing, table_path, quarantine_path)
    return staged.commit(landing.sparkSession), staged.report


def ingest_order_items(
    landing: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, IngestReport]:
    """Replace the order items table from landed rows; return it and the counts."""
    staged = stage_order_items(landing, table_path, quarantine_path)
    return staged.commit(landing.sparkSession), staged.report


def stage_new_customers(arrivals: Arrivals, table_path: str, quarantine_path: str) -> StagedIngest:
    """``stage_customers`` of a landing whose earlier rows the table holds."""
    return _stage_new(
        arrivals, current_customers, quarantined_customers, specs.CUSTOMER, specs.CUSTOMER_LANDING,
        table_path, quarantine_path,
    )


def stage_new_orders(arrivals: Arrivals, table_path: str, quarantine_path: str) -> StagedIngest:
    """``stage_orders`` of a landing whose earlier rows the table holds."""
    return _stage_new(
        arrivals, current_orders, quarantined_orders, specs.ORDERS, specs.ORDER_LANDING,
        table_path, quarantine_path,
    )


def _stage_new(
    arrivals: Arrivals,
    build: Callable[[DataFrame], DataFrame],
    quarantined: Callable[[DataFrame], DataFrame],
    spec: specs.TableSpec,
    landing_spec: specs.TableSpec,
    table_path: str,
    quarantine_path: str,
) -> StagedIngest:
    # The latest landed row of a key is its current one, so new rows replace stored ones
    # of the same key and the others stay as they are.
    spark, held = arrivals.new.sparkSession, arrivals.held
    newest = build(arrivals.new)
    stored = Staged(spec, table_path, held.part).rows(spark)
    kept = stored.join(newest.select(*spec.key), list(spec.key), "left_anti")
    written = Observation()
    result = kept.unionByName(newest).observe(written, F.count(F.lit(1)).alias("rows"))
    quarantine = stage(quarantined(arrivals.new), specs.quarantine_of(landing_spec), quarantine_path)
    table = stage(result, spec, table_path)
    landed, rows = arrivals.figures.first(), written.get["rows"]
    read, bad = landed.landed_rows, landed.bad_rows
    report = IngestReport(read, bad, read - bad - rows, rows)
    return StagedIngest(table, quarantine, report, whole_quarantine=False)


def _stage_ingest(
    landing: DataFrame,
    judged: DataFrame,
    is_bad: Column,
    build: Callable[[DataFrame], DataFrame],
    quarantined: Callable[[DataFrame], DataFrame],
    spec: specs.TableSpec,
    landing_spec: specs.TableSpec,
    table_path: str,
    quarantine_path: str,
) -> StagedIngest:
    # Observations on the scan and on the result are filled by the write, so the
    # counts come from the same pass that builds the table.
    seen = Observation()
    observed = judged.observe(
        seen, F.count(F.lit(1)).alias("read"), F.count_if(is_bad).alias("bad")
    )
    written = Observation()
    result = build(observed).observe(written, F.count(F.lit(1)).alias("rows"))

    def require_rows(rows: DataFrame) -> None:
        if rows.isEmpty():
            raise EmptyResultError(f"{spec.name}: no good landed row; table kept")

    quarantine = stage(quarantined(landing), specs.quarantine_of(landing_spec), quarantine_path)
    table = stage(result, spec, table_path, require_rows)
    read, bad, rows = seen.get["read"], seen.get["bad"], written.get["rows"]
    return StagedIngest(table, quarantine, IngestReport(read, bad, read - bad - rows, rows))


def read_quarantine(spark: SparkSession, landing_spec: specs.TableSpec, path: str) -> DataFrame:
    """The landed rows that ingestion rejected, with their reasons."""
    return read_table(spark, specs.quarantine_of(landing_spec), path)


def read_customers(spark, path: str) -> DataFrame:
    """The customer table written at ``path``."""
    return read_table(spark, specs.CUSTOMER, path)


def read_orders(spark, path: str) -> DataFrame:
    """The orders table written at ``path``."""
    return read_table(spark, specs.ORDERS, path)
