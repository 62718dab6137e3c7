"""Reports on a purchase plan (order lines) and its stock plan (ending stock
and shortfall per product and period): costs, service, spend and checks of
the plan against every planning constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _long(row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn a one-row frame into one row per named column."""
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(key), F.col(n).cast("double").alias(value)) for n in names
    ])).alias("x")).select("x.*")


def _stock_costs(stock: DataFrame, master: DataFrame) -> DataFrame:
    """One row: holding and stockout cost of the stock plan over valid products."""
    return (stock.join(master.select("product_id", "holding_cost", "stockout_penalty"), "product_id")
            .agg(F.coalesce(F.sum(F.col("holding_cost") * F.col("ending_stock")), F.lit(0.0))
                 .alias("holding"),
                 F.coalesce(F.sum(F.col("stockout_penalty") * F.col("stockout")), F.lit(0.0))
                 .alias("stockout")))


COST_COMPONENTS = ["purchase", "fixed", "holding", "stockout", "total"]


def cost_breakdown(orders: DataFrame, stock: DataFrame, master: DataFrame,
                   suppliers: DataFrame) -> DataFrame:
    """Plan cost by component, fixed cost once per supplier and period.

    An empty order plan still reports the holding and stockout cost.
    """
    purchase = orders.agg(F.coalesce(F.sum("order_cost"), F.lit(0.0))).scalar()
    pairs = orders.select("supplier_id", "period_t").distinct()
    fixed = (pairs.join(suppliers.select("supplier_id", "fixed_cost"), "supplier_id")
             .agg(F.coalesce(F.sum("fixed_cost"), F.lit(0.0))).scalar())
    row = _stock_costs(stock, master).select(
        purchase.alias("purchase"), fixed.alias("fixed"), "holding", "stockout")
    row = row.withColumn("total", F.col("purchase") + F.col("fixed") + F.col("holding")
                         + F.col("stockout"))
    return _long(row, COST_COMPONENTS, "component", "eur")


def cost_shares(breakdown: DataFrame) -> DataFrame:
    """Purchase, holding and fixed cost as shares of their sum (stockout left out)."""
    parts = breakdown.where(F.col("component").isin("purchase", "holding", "fixed"))
    total = parts.agg(F.sum("eur")).scalar()
    return parts.select("component", "eur",
                        F.when(total == 0, F.lit(None)).otherwise(F.col("eur") / total)
                        .cast("double").alias("share"))


def plan_objective(orders: DataFrame, stock: DataFrame, master: DataFrame,
                   suppliers: DataFrame) -> DataFrame:
    """The planner's objective terms, fixed cost charged per order line."""
    purchase = orders.agg(F.coalesce(F.sum(
        F.col("units") * (F.col("buy_cost_per_unit") + F.col("var_cost_per_unit"))),
        F.lit(0.0))).scalar()
    fixed = (orders.where(F.col("units") > 0)
             .join(suppliers.select("supplier_id", "fixed_cost"), "supplier_id")
             .agg(F.coalesce(F.sum("fixed_cost"), F.lit(0.0))).scalar())
    row = _stock_costs(stock, master).select(
        purchase.alias("purchase_eur"), fixed.alias("fixed_eur"),
        F.col("holding").alias("holding_eur"), F.col("stockout").alias("stockout_eur"))
    return row.withColumn("total_eur", F.col("purchase_eur") + F.col("fixed_eur")
                          + F.col("holding_eur") + F.col("stockout_eur"))


def service_level(stock: DataFrame, forecast: DataFrame, tol: float = 0.5) -> DataFrame:
    """Share of periods with ending stock ≥ safety stock − tol, per product
    and overall (the overall row has a null product_id)."""
    served = F.when(F.col("ending_stock") >= F.col("safety_stock") - tol, 1.0).otherwise(0.0)
    periods = stock.join(forecast.select("product_id", "period_t", "safety_stock"), ["product_id", "period_t"])
    shares = [F.count(F.lit(1)).alias("n_periods"), F.avg(served).alias("service_level")]
    per_product = periods.groupBy("product_id").agg(*shares)
    # a global aggregate has its row even when no period matches
    overall = periods.agg(*shares).select(F.lit(None).cast("string").alias("product_id"), "n_periods", "service_level")
    return per_product.union(overall)


def low_service_products(service: DataFrame, target: float = 0.90) -> DataFrame:
    return service.where(F.col("product_id").isNotNull() & (F.col("service_level") < target))


def stockout_rate(stock: DataFrame, forecast: DataFrame) -> DataFrame:
    """Planned shortfall against forecast demand; 0 when there is no demand."""
    out = stock.agg(F.coalesce(F.sum("stockout"), F.lit(0.0))).scalar()
    dem = forecast.agg(F.coalesce(F.sum("demand_hat"), F.lit(0.0))).scalar()
    row = stock.sparkSession.range(1).select(out.cast("double").alias("stockout_units"),
                                             dem.cast("double").alias("demand_units"))
    return row.withColumn("stockout_rate", F.when(F.col("demand_units") == 0, F.lit(0.0))
                          .otherwise(F.col("stockout_units") / F.col("demand_units")))


def purchase_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("supplier_id", "period_t").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.sum("units").alias("total_units"), F.sum("order_cost").alias("total_cost"))


def supplier_utilization(orders: DataFrame) -> DataFrame:
    return orders.groupBy("supplier_id").agg(
        F.count_distinct("period_t").alias("active_weeks"),
        F.sum("order_cost").alias("total_spend"))


def category_spend(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Spend and share of spend per category over lines of valid products."""
    by_cat = (orders.join(master.select("product_id", "category"), "product_id")
              .groupBy("category").agg(F.sum("order_cost").alias("spend")))
    total = by_cat.agg(F.sum("spend")).scalar()
    return by_cat.select("category", "spend",
                         F.when(total == 0, F.lit(None)).otherwise(F.col("spend") / total)
                         .cast("double").alias("share"))


def spend_pivot(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Spend per period and supplier, zero-filled for every supplier, and the
    distinct products ordered per period.

    Each period is paired with the list of supplier ids, and the aggregated
    spend is joined to the pairs.
    """
    ids = suppliers.agg(F.collect_set("supplier_id")).scalar()
    pairs = orders.groupBy("period_t").agg(F.count_distinct("product_id").alias("n_products")).select(
        "period_t", "n_products", F.explode(ids).alias("supplier_id"))
    spend = orders.groupBy("period_t", "supplier_id").agg(F.sum("order_cost").alias("spend"))
    return pairs.join(spend, ["period_t", "supplier_id"], "left").select(
        "period_t", "supplier_id", F.coalesce(F.col("spend"), F.lit(0.0)).cast("double").alias("spend"), "n_products")


def supplier_minimums(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Order value at buy cost per supplier and period against the supplier's
    minimum; reported only, the planner does not enforce it."""
    value = orders.groupBy("supplier_id", "period_t").agg(
        F.sum(F.col("units") * F.col("buy_cost_per_unit")).alias("order_value"))
    return (value.join(suppliers.select("supplier_id", "min_order_euros"), "supplier_id")
            .withColumn("meets", F.col("order_value") >= F.col("min_order_euros")))


def warehouse_utilization(stock: DataFrame, master: DataFrame, capacity: DataFrame) -> DataFrame:
    """Stock volume per period and category, with a period-0 row for the
    initial stock, period totals and the share of the warehouse limit."""
    m = master.select("product_id", "category", "unit_volume", "initial_stock")
    rows = stock.join(m, "product_id")
    planned = rows.groupBy("period_t", "category").agg(
        F.sum(F.col("unit_volume") * F.col("ending_stock")).alias("volume_m3"))
    initial = (rows.select("product_id", "category", "unit_volume", "initial_stock").distinct()
               .groupBy("category").agg(
                   F.sum(F.col("unit_volume") * F.col("initial_stock")).alias("volume_m3"))
               .select(F.lit(0).alias("period_t"), "category", "volume_m3"))
    w = capacity.select("capacity_m3").scalar()
    both = planned.unionByName(initial)
    # One row per (period, category) after aggregation: a bounded window.
    total = F.sum("volume_m3").over(Window.partitionBy("period_t"))
    return both.select(F.col("period_t").cast("int"), "category",
                       F.col("volume_m3").cast("double"),
                       total.cast("double").alias("period_volume_m3"),
                       F.when(w == 0, F.lit(None)).otherwise(total / w).cast("double").alias("share"))


FEASIBILITY_RULES = ["balance", "floor", "offer", "line_size", "capacity"]


def plan_feasibility(orders: DataFrame, stock: DataFrame, forecast: DataFrame,
                     offers: DataFrame, master: DataFrame, capacity: DataFrame,
                     cap_m) -> DataFrame:
    """Check a plan against every constraint: rows checked, violations
    (slack < 0) and the least slack per rule."""
    m = master.select("product_id", "initial_stock", "unit_volume")
    w = Window.partitionBy("product_id").orderBy("period_t")
    valid_stock = stock.join(m, "product_id").withColumn(
        "prev", F.when(F.col("period_t") == 1, F.col("initial_stock").cast("double"))
        .otherwise(F.lag("ending_stock").over(w)))
    bought = orders.groupBy("product_id", "period_t").agg(F.sum("units").alias("bought"))
    matched = (valid_stock.join(forecast.select("product_id", "period_t", "demand_hat",
                                                "safety_stock"), ["product_id", "period_t"])
               .join(bought, ["product_id", "period_t"], "left"))
    balance = matched.select(F.lit("balance").alias("rule"), (F.lit(0.01) - F.abs(
        F.col("ending_stock") - F.col("prev") - F.coalesce("bought", F.lit(0.0))
        + F.col("demand_hat") - F.col("stockout"))).alias("slack"))
    floor = matched.select(F.lit("floor").alias("rule"),
                           (F.col("ending_stock") - F.col("safety_stock") + 0.0001).alias("slack"))
    lines = orders.join(offers.select("product_id", "supplier_id", "moq",
                                      F.lit(True).alias("_has")),
                        ["product_id", "supplier_id"], "left")
    offer = lines.select(F.lit("offer").alias("rule"),
                         F.when(F.col("_has"), F.lit(0.0)).otherwise(F.lit(-1.0)).alias("slack"))
    line_size = lines.where(F.col("_has")).select(
        F.lit("line_size").alias("rule"),
        (F.least(F.col("units") - F.col("moq"), F.lit(cap_m) - F.col("units")) + 0.005)
        .alias("slack"))
    cap = capacity.select("capacity_m3").scalar()
    capacity_rows = (stock.join(m, "product_id").groupBy("period_t")
                     .agg(F.sum(F.col("unit_volume") * F.col("ending_stock")).alias("v"))
                     .select(F.lit("capacity").alias("rule"), (cap - F.col("v")).alias("slack")))
    checks = balance.unionByName(floor).unionByName(offer).unionByName(line_size) \
        .unionByName(capacity_rows)
    per_rule = checks.groupBy("rule").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count(F.when(F.col("slack") < 0, 1)).alias("n_violations"),
        F.min("slack").cast("double").alias("worst_slack"))
    rules = stock.sparkSession.createDataFrame([(r,) for r in FEASIBILITY_RULES], "rule string")
    return (rules.join(per_rule, "rule", "left")
            .select("rule", F.coalesce("n_checked", F.lit(0)).cast("bigint").alias("n_checked"),
                    F.coalesce("n_violations", F.lit(0)).cast("bigint").alias("n_violations"),
                    "worst_slack"))


PLAN_KEY = ["product_id", "period_t"]


def plan_comparison(new_plan: DataFrame, orders: DataFrame, stock: DataFrame) -> DataFrame:
    """A newly solved plan against the plan under review, per product and period.

    ``new_plan`` has one row per product and period (``supplier_id``, ``units``,
    ``order_cost``, ``ending_stock``, ``stockout``); the plan under review is
    its order lines (``orders``, possibly several suppliers per period) and its
    stock plan (``stock``).  Every product and period of either plan gets a
    row: units and order cost count 0 where a plan buys nothing, stock columns
    stay null where a plan has no stock row for the period.  Differences are
    new − review.

    Both sides are reduced to one row per (product, period) before a full
    outer join on that key, so the join's shuffle partitioning is the one the
    review aggregation already produced.
    """
    new = new_plan.select(
        *PLAN_KEY, F.col("supplier_id").alias("new_supplier_id"),
        F.col("units").alias("new_units"), F.col("order_cost").alias("new_order_cost"),
        F.col("ending_stock").alias("new_ending_stock"),
        F.col("stockout").alias("new_stockout"))
    review_orders = orders.groupBy(*PLAN_KEY).agg(
        F.sum("units").alias("review_units"), F.sum("order_cost").alias("review_order_cost"),
        F.count_distinct("supplier_id").alias("review_n_suppliers"))
    review_stock = stock.select(*PLAN_KEY, F.col("ending_stock").alias("review_ending_stock"),
                                F.col("stockout").alias("review_stockout"))
    review = review_orders.join(review_stock, PLAN_KEY, "full")
    both = new.join(review, PLAN_KEY, "full")
    zero = F.lit(0.0)
    units_new = F.coalesce("new_units", zero)
    units_rev = F.coalesce("review_units", zero)
    cost_new = F.coalesce("new_order_cost", zero)
    cost_rev = F.coalesce("review_order_cost", zero)
    return both.select(
        *PLAN_KEY, "new_supplier_id",
        F.coalesce("review_n_suppliers", F.lit(0)).cast("bigint").alias("review_n_suppliers"),
        units_new.alias("new_units"), units_rev.alias("review_units"),
        (units_new - units_rev).alias("units_diff"),
        cost_new.alias("new_order_cost"), cost_rev.alias("review_order_cost"),
        (cost_new - cost_rev).alias("order_cost_diff"),
        "new_ending_stock", "review_ending_stock",
        (F.col("new_ending_stock") - F.col("review_ending_stock")).alias("ending_stock_diff"),
        "new_stockout", "review_stockout",
        (F.col("new_stockout") - F.col("review_stockout")).alias("stockout_diff"))


def purchase_orders(lines: DataFrame, offers: DataFrame, suppliers: DataFrame, first_day: Column) -> DataFrame:
    """Orders to send for planned ``lines``, one row per order line.

    Units are rounded up to whole ones and to the offer's MOQ, at the offer's
    current price; lines without a current offer are left out.  All lines of a
    supplier and period form one order, with its value, whether that reaches
    the supplier's minimum, and the day by which to send it: its period's first
    day less the longest lead time of its lines (one week if none is known).
    ``first_day`` is the first day of period 1.
    """
    key = ["supplier_id", "period_t"]
    sent = lines.where(F.col("units") > 0).select(*PLAN_KEY, "supplier_id", "units").join(
        offers.select("product_id", "supplier_id", "buy_cost", "moq", "lead_time_weeks"), ["product_id", "supplier_id"]).select(
        *key, "product_id", F.greatest(F.ceil("units"), F.ceil("moq")).alias("units"), F.col("buy_cost").alias("unit_price"),
        "lead_time_weeks")
    orders = sent.groupBy(*key).agg(
        F.sum(F.col("units") * F.col("unit_price")).alias("order_value"),
        F.coalesce(F.max("lead_time_weeks"), F.lit(1)).alias("lead_time")).join(
        suppliers.select("supplier_id", "min_order_euros"), "supplier_id").select(
        *key, "order_value", (F.col("order_value") >= F.col("min_order_euros")).alias("accepted"),
        F.date_add(first_day, (7 * (F.col("period_t") - 1 - F.col("lead_time"))).cast("int")).alias("send_by"))
    return sent.drop("lead_time_weeks").join(orders, key)
