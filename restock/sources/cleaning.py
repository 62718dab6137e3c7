"""Cleaning of the raw inputs into the tables the planner uses.

* ``daily_demand``   -- one demand value per product and day from the raw sales
  reports: ids normalized, unknown ids and null demand set aside, the latest
  report per product, location and day kept, locations summed, and days
  without a report filled with zero.
* ``current_offers`` -- one current quote per product and supplier.
* ``product_master`` -- validated products with a derived lead time.

Scale notes.  A single product may hold a large share of all reports, so no
step groups by product alone before the reports are reduced to one row per
product and day: the reports are shuffled once, hash-partitioned by
(product, day), which spreads a hot product over its days, and both
reductions (latest report per location, then Σ over locations) run on that
partitioning.  Small dimension tables are left to
adaptive execution, which broadcasts them only when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.functions.columns import CATEGORIES, normalized_category, normalized_id

REPORT_KEY = ["product_id", "date", "location_id"]


def known_products(products: DataFrame) -> DataFrame:
    return products.select("product_id").distinct()


def normalized_reports(reports: DataFrame) -> DataFrame:
    """Reports with the product id trimmed and upper-cased."""
    return reports.withColumn("product_id", normalized_id("product_id"))


def usable_reports(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Reports of known products with a demand."""
    return normalized_reports(reports).where(F.col("demand").isNotNull()).join(known_products(products), "product_id", "left_semi")


def set_aside_reports(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Reports that cannot be used, with the reason: unknown id or null demand."""
    norm = normalized_reports(reports)
    flagged = norm.join(known_products(products).withColumn("_known", F.lit(True)),
                        "product_id", "left")
    return (flagged
            .where(F.col("_known").isNull() | F.col("demand").isNull())
            .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown_product"))
                        .otherwise(F.lit("null_demand")))
            .drop("_known"))


# (recorded_at, demand) packed into one decimal(38,0) that orders like the
# pair: microseconds × 10^20 + demand + 2^63.  A bigint demand plus 2^63 lies
# in [0, 2^64) < 10^20, and microseconds up to year 9999 keep the key below
# 10^38.  A fixed-width key lets Spark combine reports in a hash aggregation
# on the map side; a struct maximum is only supported by a sort aggregation,
# which sorts every raw report before the shuffle.
_KEY = T.DecimalType(38, 0)


def _shift() -> Column:
    return F.lit(Decimal(10 ** 20)).cast(_KEY)


def _offset() -> Column:
    return F.lit(Decimal(2 ** 63)).cast(_KEY)


def report_order_key(recorded_at: str = "recorded_at", demand: str = "demand") -> Column:
    """Sort key of a report: later ``recorded_at`` first, then larger demand."""
    return (F.unix_micros(recorded_at).cast(_KEY) * _shift()
            + F.col(demand).cast(_KEY) + _offset())


def latest_by_key(grouped: GroupedData) -> DataFrame:
    """Per group, the ``recorded_at`` and ``demand`` of the report with the
    greatest ``report_order_key``, as a hash aggregation."""
    agg = grouped.agg(F.max("recorded_at").alias("recorded_at"),
                      F.max(report_order_key()).alias("_key"))
    demand = (F.col("_key") - F.unix_micros("recorded_at").cast(_KEY) * _shift()
              - _offset()).cast("bigint")
    return agg.withColumn("demand", demand).drop("_key")


def latest_reports(reports: DataFrame) -> DataFrame:
    """One report per product, day and location: the latest ``recorded_at``,
    and the largest demand among distinct reports that tie.

    Rows with null demand are dropped first.  Exact repeats collapse because
    they carry the same (recorded_at, demand) pair.  Ids are normalized but
    not checked against the product master here.

    The reports are hash-partitioned by (product, day), which also clusters
    them by (product, day, location): this reduction and the sum over
    locations in ``daily_sums`` then share one shuffle of the raw reports.
    Few reports are repeats or corrections, so combining on the map side
    before a first shuffle would save little.
    """
    norm = (normalized_reports(reports).where(F.col("demand").isNotNull())
            .repartition("product_id", "date"))
    return latest_by_key(norm.groupBy(*REPORT_KEY)).select(
        *REPORT_KEY, "recorded_at", "demand")


def daily_sums(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Σ over locations of the latest reports, per known product and day.

    Days without any kept report are absent here; ``daily_demand`` fills them.
    """
    sums = (latest_reports(reports)
            .groupBy("product_id", "date")
            .agg(F.sum("demand").alias("demand")))
    return sums.join(known_products(products), "product_id", "left_semi")


def zero_fill(sums: DataFrame, step_days: int = 1) -> DataFrame:
    """Every day (or every ``step_days``) from each product's first day to the
    last day over all products, with 0 where no report was kept.

    Each row is followed by the days up to its product's next one, so the
    sums are shuffled and sorted once and not joined with a calendar.
    """
    last_day = sums.agg(F.max("date")).scalar()
    following = F.lead("date").over(Window.partitionBy("product_id").orderBy("date"))
    until = F.greatest("kept", F.coalesce(F.date_sub("following", step_days), last_day))
    return (sums.where("product_id is not null and date is not null")
            .select("product_id", F.col("date").alias("kept"), "demand", following.alias("following"))
            .select("product_id", "kept", "demand",
                    F.explode(F.sequence("kept", until, F.make_dt_interval(F.lit(step_days)))).alias("date"))
            .select("product_id", "date", F.when(F.col("date") == F.col("kept"), F.coalesce("demand", F.lit(0)))
                    .otherwise(0).cast("bigint").alias("demand")))


def daily_demand(reports: DataFrame, products: DataFrame) -> DataFrame:
    """The cleaned daily demand table: product_id, date, demand."""
    return zero_fill(daily_sums(reports, products))


# ---------------------------------------------------------------- offers

OFFER_COLUMNS = ["product_id", "supplier_id", "buy_cost", "var_logistics_cost", "moq",
                 "lead_time_weeks", "quoted_at"]


def rejected_offers(offers: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Quotes naming a product or a supplier that does not exist (exact ids)."""
    p = known_products(products).withColumn("_p", F.lit(True))
    s = suppliers.select("supplier_id").distinct().withColumn("_s", F.lit(True))
    flagged = offers.join(p, "product_id", "left").join(s, "supplier_id", "left")
    return (flagged.where(F.col("_p").isNull() | F.col("_s").isNull())
            .withColumn("reason", F.when(F.col("_p").isNull(), F.lit("unknown_product"))
                        .otherwise(F.lit("unknown_supplier")))
            .select(*OFFER_COLUMNS, "reason"))


def current_offers(offers: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One current offer per product and supplier.

    The latest ``quoted_at`` wins; among distinct quotes at the same instant
    the lowest buy_cost, then var_logistics_cost, then moq.  A quote older
    than the current one never changes the result.
    """
    valid = (offers
             .join(known_products(products), "product_id", "left_semi")
             .join(suppliers.select("supplier_id").distinct(), "supplier_id", "left_semi"))
    best = (valid.groupBy("product_id", "supplier_id")
            .agg(F.min(F.struct(
                (-F.unix_micros("quoted_at")).alias("neg_quoted"),
                "buy_cost", "var_logistics_cost", "moq", "lead_time_weeks",
                "quoted_at")).alias("o")))
    return best.select("product_id", "supplier_id", "o.buy_cost", "o.var_logistics_cost",
                       "o.moq", "o.lead_time_weeks", "o.quoted_at")


# ---------------------------------------------------------------- products

PRODUCT_COLUMNS = ["product_id", "name", "category", "unit_value", "holding_cost",
                   "stockout_penalty", "unit_volume", "initial_stock", "lead_time_weeks"]


def _validity(products: DataFrame) -> DataFrame:
    cat = normalized_category("category")
    return products.withColumn(
        "_valid",
        F.col("category").isNotNull() & F.col("holding_cost").isNotNull()
        & F.col("initial_stock").isNotNull() & cat.isin(*CATEGORIES))


def valid_products(products: DataFrame) -> DataFrame:
    """Products that pass validation, category normalized; other columns as given
    (the recorded lead time is kept here, see ``product_master`` for the derived one)."""
    return (_validity(products).where("_valid").drop("_valid")
            .withColumn("category", normalized_category("category")))


def rejected_products(products: DataFrame) -> DataFrame:
    return (_validity(products).where(~F.col("_valid")).drop("_valid")
            .withColumn("reason", F.lit("invalid_product")))


def offer_lead_times(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Per product of ``products``: the slowest current offer (nulls ignored),
    1 without any, and the number of current offers."""
    stats = offers.groupBy("product_id").agg(
        F.max("lead_time_weeks").alias("_lt"), F.count(F.lit(1)).alias("n_offers"))
    return (products.select("product_id").join(stats, "product_id", "left")
            .select("product_id",
                    F.coalesce("_lt", F.lit(1)).cast("int").alias("lead_time_weeks"),
                    F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers")))


def product_master(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Valid products with normalized category and the lead time derived from
    their current offers (``offers`` must already be the current offers)."""
    lt = offer_lead_times(products, offers).select("product_id", "lead_time_weeks")
    return (valid_products(products).drop("lead_time_weeks")
            .join(lt, "product_id", "left")
            .select(*PRODUCT_COLUMNS))


@dataclass
class CleanInputs:
    """The cleaned planning inputs of one folder of raw tables."""

    products: DataFrame      # product master (valid products, derived lead time)
    offers: DataFrame        # current offers
    suppliers: DataFrame
    daily: DataFrame         # zero-filled daily demand
