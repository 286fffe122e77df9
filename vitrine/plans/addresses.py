"""Customer addresses in one standard form.

Campaigns select customers by state and city, and a customer whose city is spelled
in another way, or whose state is missing, drops out of them. Here every spelling
of a city becomes the one that most customers carry, zip codes get their leading
zeros back, and a missing state is taken from the neighbours in the same zip code.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import specs
from vitrine.functions.states import clean_state, single_spaces, strip_ws


@F.pandas_udf(T.StringType())
def without_marks(texts: pd.Series) -> pd.Series:
    """Texts without accents and other combining marks, in decomposed form."""
    return texts.map(
        lambda text: "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
    )


def standard_zip(c: Column | str) -> Column:
    """Five digits, with the leading zeros that spreadsheets take away; null for anything else."""
    digits = strip_ws(c)
    return F.when(digits.rlike(r"\A[0-9]{1,5}\z"), F.lpad(digits, 5, "0"))


def plain_city(c: Column | str) -> Column:
    """Lower case with single spaces; null for a name without any character."""
    return F.nullif(single_spaces(F.lower(c)), F.lit(""))


def _most_frequent(rows: DataFrame, group: str, value: str) -> DataFrame:
    """For each group the ``value`` that stands for the most ``customers``; ties go to the smallest."""
    return rows.groupBy(group).agg(F.min_by(value, F.struct(-F.col("customers"), value)).alias("usual"))


def city_spellings(cities: DataFrame) -> DataFrame:
    """``spelling`` and the ``usual`` one, for each ``city`` that most customers spell with other accents."""
    counted = cities.where("city IS NOT NULL").groupBy("city").agg(F.count(F.lit(1)).alias("customers"))
    # Python sees every spelling once, not every customer.
    known = counted.withColumn("folded", without_marks("city"))
    usual = _most_frequent(known, "folded", "city")
    return known.join(usual, "folded").where("city <> usual").select(F.col("city").alias("spelling"), "usual")


def zip_states(customers: DataFrame) -> DataFrame:
    """``area`` (a zip code) and the ``usual`` state code among its customers."""
    counted = customers.where("zip IS NOT NULL AND state IS NOT NULL").groupBy("zip", "state").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return _most_frequent(counted, "zip", "state").withColumnRenamed("zip", "area")


def standard_addresses(customers: DataFrame) -> DataFrame:
    """The customer table with zip code, city and state in standard form; ids stay as they are."""
    plain = customers.select(
        "customer_id",
        "customer_unique_id",
        standard_zip("customer_zip_code_prefix").alias("zip"),
        plain_city("customer_city").alias("city"),
        clean_state("customer_state").alias("state"),
    )
    # Rows that need nothing from the other side are spread by their id instead of meeting in one task.
    own = F.concat(F.lit("-"), "customer_id")
    spellings = city_spellings(plain).select("spelling", F.col("usual").alias("usual_city"))
    states = zip_states(plain).select("area", F.col("usual").alias("usual_state"))
    wanted = F.when(F.col("state").isNull() & F.col("zip").isNotNull(), F.col("zip")).otherwise(own)
    found = (
        plain.withColumns({"spelling": F.coalesce("city", own), "area": wanted})
        .join(spellings, "spelling", "left")
        .join(states, "area", "left")
    )
    values = [
        "customer_id",
        "customer_unique_id",
        "zip",
        F.when(F.col("city").isNotNull(), F.coalesce("usual_city", "city")),
        F.coalesce("state", "usual_state"),
    ]
    return found.select(*values).toDF(*specs.CUSTOMER_COLUMNS)
