"""Row rules: named boolean checks over the columns of a landed row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named rule; ``broken`` is true on a row that breaks it.

    ``column`` names the column a rule instance is about (or None), and
    ``value`` is the offending value rendered as text (or None).
    """

    name: str
    broken: Column
    column: str | None = None
    value: Column | None = None


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    names = [F.when(r.broken, F.lit(r.name)) for r in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def rule_violations(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """One row per input row and broken rule instance, with ``keep`` columns.

    Rules are evaluated with one generator over the row, so the input is scanned
    once however many rules there are.
    """
    entries = [
        F.when(
            r.broken,
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.column).cast("string").alias("column_name"),
                (r.value if r.value is not None else F.lit(None)).cast("string").alias("value"),
            ),
        )
        for r in rules
    ]
    hits = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(hits).alias("v")).select(
        *keep, "v.rule", "v.column_name", "v.value"
    )
