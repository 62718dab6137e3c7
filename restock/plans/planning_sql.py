"""Independent DuckDB statements of what the planning and plan-report jobs return."""

from restock.plans.accuracy_sql import ACCURACY_CTES
from restock.plans.ingest_sql import CLEAN_CTES

# Plan-report CTEs; they follow ``CLEAN_CTES`` (or a statement that extends it).
PLAN_PARTS = """,
stock_costs AS (
    SELECT coalesce(sum(m.holding_cost * s.ending_stock), 0.0) AS holding,
           coalesce(sum(m.stockout_penalty * s.stockout), 0.0) AS stockout
    FROM planned_stock s JOIN master m USING (product_id)
),
breakdown AS (
    SELECT (SELECT coalesce(sum(order_cost), 0.0) FROM planned_orders) AS purchase,
           (SELECT coalesce(sum(s.fixed_cost), 0.0)
              FROM (SELECT DISTINCT supplier_id, period_t FROM planned_orders) p
              JOIN suppliers s USING (supplier_id)) AS fixed,
           holding, stockout
    FROM stock_costs
),
served AS (
    SELECT s.product_id,
           CASE WHEN s.ending_stock >= w.safety_stock - 0.5 THEN 1.0 ELSE 0.0 END AS ok
    FROM planned_stock s JOIN weekly_forecast w USING (product_id, period_t)
),
service AS (
    SELECT product_id, count(*)::BIGINT AS n_periods, avg(ok) AS service_level
    FROM served GROUP BY ROLLUP (product_id)
),
cap_m AS (
    SELECT 3 * count(DISTINCT period_t) * max(demand_hat) AS cap_m FROM weekly_forecast
),
netreq AS (
    SELECT w.product_id, w.period_t,
           sum(w.demand_hat) OVER (PARTITION BY w.product_id ORDER BY w.period_t
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_demand,
           w.safety_stock, m.initial_stock
    FROM weekly_forecast w JOIN master m USING (product_id)
),
requirements AS (
    SELECT product_id, period_t, cum_demand,
           max(greatest(0, cum_demand + safety_stock - initial_stock)) OVER (
               PARTITION BY product_id ORDER BY period_t
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS requirement
    FROM netreq
)
"""

PLAN_CTES = CLEAN_CTES + PLAN_PARTS

COST_BREAKDOWN_SQL = PLAN_CTES + """
SELECT u.component, u.eur FROM breakdown b,
LATERAL (VALUES ('purchase', b.purchase), ('fixed', b.fixed), ('holding', b.holding),
                ('stockout', b.stockout),
                ('total', b.purchase + b.fixed + b.holding + b.stockout)) AS u(component, eur)
"""

COST_SHARES_SQL = PLAN_CTES + """
SELECT u.component, u.eur,
       CASE WHEN b.purchase + b.holding + b.fixed = 0 THEN NULL
            ELSE u.eur / (b.purchase + b.holding + b.fixed) END AS share
FROM breakdown b,
LATERAL (VALUES ('purchase', b.purchase), ('holding', b.holding), ('fixed', b.fixed)) AS u(component, eur)
"""

PLAN_OBJECTIVE_SQL = PLAN_CTES + """,
t AS (
    SELECT (SELECT coalesce(sum(units * (buy_cost_per_unit + var_cost_per_unit)), 0.0)
              FROM planned_orders) AS purchase_eur,
           (SELECT coalesce(sum(s.fixed_cost), 0.0) FROM planned_orders o
              JOIN suppliers s USING (supplier_id) WHERE o.units > 0) AS fixed_eur,
           holding AS holding_eur, stockout AS stockout_eur
    FROM stock_costs
)
SELECT *, purchase_eur + fixed_eur + holding_eur + stockout_eur AS total_eur FROM t
"""

SERVICE_LEVEL_SQL = PLAN_CTES + "SELECT * FROM service"

LOW_SERVICE_PRODUCTS_SQL = PLAN_CTES + """
SELECT * FROM service WHERE product_id IS NOT NULL AND service_level < 0.90
"""

STOCKOUT_RATE_SQL = """
SELECT s.u AS stockout_units, d.d AS demand_units,
       CASE WHEN d.d = 0 THEN 0.0 ELSE s.u / d.d END AS stockout_rate
FROM (SELECT coalesce(sum(stockout), 0.0) AS u FROM planned_stock) s,
     (SELECT coalesce(sum(demand_hat), 0.0) AS d FROM weekly_forecast) d
"""

PURCHASE_SUMMARY_SQL = """
SELECT supplier_id, period_t, count(DISTINCT product_id)::BIGINT AS n_products,
       sum(units) AS total_units, sum(order_cost) AS total_cost
FROM planned_orders GROUP BY ALL
"""

SUPPLIER_UTILIZATION_SQL = """
SELECT supplier_id, count(DISTINCT period_t)::BIGINT AS active_weeks, sum(order_cost) AS total_spend
FROM planned_orders GROUP BY ALL
"""

CATEGORY_SPEND_SQL = PLAN_CTES + """,
c AS (SELECT m.category, sum(o.order_cost) AS spend FROM planned_orders o
      JOIN master m USING (product_id) GROUP BY m.category)
SELECT category, spend, spend / (SELECT sum(spend) FROM c) AS share FROM c
"""

SPEND_PIVOT_SQL = """
WITH periods AS (
    SELECT period_t, count(DISTINCT product_id)::BIGINT AS n_products FROM planned_orders GROUP BY 1
),
spend AS (
    SELECT period_t, supplier_id, sum(order_cost) AS spend FROM planned_orders GROUP BY ALL
)
SELECT p.period_t, s.supplier_id, coalesce(x.spend, 0.0) AS spend, p.n_products
FROM periods p CROSS JOIN suppliers s
LEFT JOIN spend x ON x.period_t = p.period_t AND x.supplier_id = s.supplier_id
"""

SUPPLIER_MINIMUMS_SQL = """
SELECT o.supplier_id, o.period_t, sum(o.units * o.buy_cost_per_unit) AS order_value,
       any_value(s.min_order_euros) AS min_order_euros,
       sum(o.units * o.buy_cost_per_unit) >= any_value(s.min_order_euros) AS meets
FROM planned_orders o JOIN suppliers s USING (supplier_id) GROUP BY o.supplier_id, o.period_t
"""

WAREHOUSE_UTILIZATION_SQL = PLAN_CTES + """,
rows AS (SELECT s.*, m.category, m.unit_volume, m.initial_stock
         FROM planned_stock s JOIN master m USING (product_id)),
vols AS (
    SELECT period_t, category, sum(unit_volume * ending_stock) AS volume_m3 FROM rows GROUP BY ALL
    UNION ALL
    SELECT 0, category, sum(unit_volume * initial_stock)
    FROM (SELECT DISTINCT product_id, category, unit_volume, initial_stock FROM rows) GROUP BY category
)
SELECT period_t::INTEGER AS period_t, category, volume_m3,
       sum(volume_m3) OVER (PARTITION BY period_t) AS period_volume_m3,
       CASE WHEN (SELECT capacity_m3 FROM capacity) = 0 THEN NULL
            ELSE sum(volume_m3) OVER (PARTITION BY period_t) / (SELECT capacity_m3 FROM capacity) END AS share
FROM vols
"""

PLAN_FEASIBILITY_SQL = PLAN_CTES + """,
vs AS (
    SELECT s.*, m.initial_stock, m.unit_volume,
           CASE WHEN s.period_t = 1 THEN m.initial_stock::DOUBLE
                ELSE lag(s.ending_stock) OVER (PARTITION BY s.product_id ORDER BY s.period_t) END AS prev
    FROM planned_stock s JOIN master m USING (product_id)
),
bought AS (SELECT product_id, period_t, sum(units) AS bought FROM planned_orders GROUP BY ALL),
matched AS (
    SELECT v.*, w.demand_hat, w.safety_stock, coalesce(b.bought, 0.0) AS bought
    FROM vs v JOIN weekly_forecast w USING (product_id, period_t)
    LEFT JOIN bought b USING (product_id, period_t)
),
lines AS (
    SELECT o.*, x.moq, x.product_id IS NOT NULL AS has_offer
    FROM planned_orders o LEFT JOIN offers x USING (product_id, supplier_id)
),
checks AS (
    SELECT 'balance' AS rule,
           0.01 - abs(ending_stock - prev - bought + demand_hat - stockout) AS slack FROM matched
    UNION ALL SELECT 'floor', ending_stock - safety_stock + 0.0001 FROM matched
    UNION ALL SELECT 'offer', CASE WHEN has_offer THEN 0.0 ELSE -1.0 END FROM lines
    UNION ALL SELECT 'line_size', least(units - moq, (SELECT cap_m FROM cap_m) - units) + 0.005
              FROM lines WHERE has_offer
    UNION ALL SELECT 'capacity', (SELECT capacity_m3 FROM capacity) - sum(unit_volume * ending_stock)
              FROM vs GROUP BY period_t
),
rules(rule) AS (VALUES ('balance'), ('floor'), ('offer'), ('line_size'), ('capacity'))
SELECT r.rule, count(c.slack)::BIGINT AS n_checked,
       count(*) FILTER (WHERE c.slack < 0)::BIGINT AS n_violations, min(c.slack) AS worst_slack
FROM rules r LEFT JOIN checks c USING (rule) GROUP BY r.rule
"""

ORDER_CANDIDATES_SQL = PLAN_CTES + """
SELECT w.product_id, o.supplier_id, w.period_t, o.buy_cost + o.var_logistics_cost AS unit_cost,
       s.fixed_cost, o.moq, (SELECT cap_m FROM cap_m) AS cap_m
FROM weekly_forecast w JOIN offers o USING (product_id) JOIN suppliers s USING (supplier_id)
WHERE w.product_id IN (SELECT product_id FROM master)
"""

NET_REQUIREMENTS_SQL = PLAN_CTES + "SELECT * FROM requirements"

CAPACITY_FEASIBILITY_SQL = PLAN_CTES + """
SELECT r.period_t, sum(m.unit_volume * (m.initial_stock + r.requirement - r.cum_demand)) AS least_volume_m3,
       any_value(c.capacity_m3) AS capacity_m3,
       sum(m.unit_volume * (m.initial_stock + r.requirement - r.cum_demand)) <= any_value(c.capacity_m3) AS fits
FROM requirements r JOIN master m USING (product_id), capacity c
GROUP BY r.period_t
"""

KPI_REPORT_SQL = ACCURACY_CTES + PLAN_PARTS + """,
acc AS (
    SELECT avg(mape) AS mean_mape, quantile_cont(mape, 0.5) AS median_mape,
           count(*) FILTER (WHERE mape > 0.30) AS n_above, count(*) AS n_products FROM mape
),
so AS (
    SELECT (SELECT coalesce(sum(stockout), 0.0) FROM planned_stock) AS u,
           (SELECT coalesce(sum(demand_hat), 0.0) FROM weekly_forecast) AS d
)
SELECT u.metric, u.value::DOUBLE AS value
FROM acc, breakdown b, so,
LATERAL (VALUES
    ('mean_mape', acc.mean_mape), ('median_mape', acc.median_mape),
    ('n_products_above', acc.n_above::DOUBLE), ('n_products_scored', acc.n_products::DOUBLE),
    ('purchase_eur', b.purchase), ('fixed_eur', b.fixed), ('holding_eur', b.holding),
    ('stockout_eur', b.stockout), ('total_eur', b.purchase + b.fixed + b.holding + b.stockout),
    ('service_level', (SELECT service_level FROM service WHERE product_id IS NULL)),
    ('stockout_units', so.u), ('demand_units', so.d),
    ('stockout_rate', CASE WHEN so.d = 0 THEN 0.0 ELSE so.u / so.d END)) AS u(metric, value)
"""

PURCHASE_ORDERS_SQL = CLEAN_CTES + """,
sent AS (
    SELECT l.supplier_id, l.period_t, l.product_id, greatest(ceil(l.units), ceil(o.moq))::BIGINT AS units,
           o.buy_cost AS unit_price, o.lead_time_weeks
    FROM planned_orders l JOIN offers o USING (product_id, supplier_id) WHERE l.units > 0
)
SELECT supplier_id, period_t, product_id, units, unit_price, sum(units * unit_price) OVER w AS order_value,
       order_value >= min_order_euros AS accepted,
       ((SELECT max(date) FROM sums) + 1 + 7 * (period_t - 1)::INTEGER
        - 7 * coalesce(max(lead_time_weeks) OVER w, 1)::INTEGER)::DATE AS send_by
FROM sent JOIN suppliers USING (supplier_id) WINDOW w AS (PARTITION BY supplier_id, period_t)
"""
