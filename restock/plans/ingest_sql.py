"""Independent DuckDB statements of what the ingest jobs return.

Each constant is a complete query over views named after the raw tables.
They state the cleaning rules plainly, without Spark, and the tests compare
the jobs with them.
"""

# CTEs: current offers, valid products with derived lead time, zero-filled daily demand.
CLEAN_CTES = """
WITH offers AS (
    SELECT product_id, supplier_id, buy_cost, var_logistics_cost, moq, lead_time_weeks, quoted_at
    FROM (SELECT DISTINCT * FROM supplier_offers
          WHERE product_id IN (SELECT product_id FROM products)
            AND supplier_id IN (SELECT supplier_id FROM suppliers))
    QUALIFY row_number() OVER (PARTITION BY product_id, supplier_id
        ORDER BY quoted_at DESC, buy_cost, var_logistics_cost, moq, lead_time_weeks) = 1
),
lead AS (
    SELECT p.product_id,
           coalesce(max(o.lead_time_weeks), 1)::INTEGER AS lead_time_weeks,
           count(o.supplier_id)::BIGINT AS n_offers
    FROM products p LEFT JOIN offers o USING (product_id)
    GROUP BY p.product_id
),
master AS (
    SELECT p.product_id, p.name, lower(trim(p.category)) AS category, p.unit_value,
           p.holding_cost, p.stockout_penalty, p.unit_volume, p.initial_stock,
           l.lead_time_weeks
    FROM products p JOIN lead l USING (product_id)
    WHERE p.category IS NOT NULL AND p.holding_cost IS NOT NULL AND p.initial_stock IS NOT NULL
      AND lower(trim(p.category)) IN ('electronics', 'consumables', 'industrial')
),
kept AS (
    SELECT upper(trim(product_id)) AS product_id, date, location_id, demand, recorded_at
    FROM demand_history
    WHERE demand IS NOT NULL
      AND upper(trim(product_id)) IN (SELECT product_id FROM products)
),
latest AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY product_id, date, location_id
        ORDER BY recorded_at DESC, demand DESC) = 1
),
sums AS (
    SELECT product_id, date, sum(demand)::BIGINT AS demand FROM latest GROUP BY product_id, date
),
spine AS (
    SELECT product_id,
           unnest(generate_series(min(date), (SELECT max(date) FROM sums), INTERVAL 1 DAY))::DATE AS date
    FROM sums GROUP BY product_id
),
daily AS (
    SELECT s.product_id, s.date, coalesce(x.demand, 0)::BIGINT AS demand
    FROM spine s LEFT JOIN sums x USING (product_id, date)
),
avg_weekly AS (
    SELECT product_id, 7 * avg(demand) AS avg_weekly_demand, count(*)::BIGINT AS n_days
    FROM daily GROUP BY product_id
),
capacity AS (
    SELECT coalesce(1.5 * sum(a.avg_weekly_demand * m.unit_volume), 0.0) AS capacity_m3,
           count(*)::BIGINT AS n_products
    FROM master m JOIN avg_weekly a USING (product_id)
)
"""

DAILY_DEMAND_SQL = CLEAN_CTES + "SELECT product_id, date, demand FROM daily"

CURRENT_OFFERS_SQL = CLEAN_CTES + "SELECT * FROM offers"

PRODUCT_MASTER_SQL = CLEAN_CTES + "SELECT * FROM master"

PRODUCT_LEAD_TIME_SQL = CLEAN_CTES + "SELECT * FROM lead"

AVG_WEEKLY_DEMAND_SQL = CLEAN_CTES + "SELECT * FROM avg_weekly"

WAREHOUSE_CAPACITY_SQL = CLEAN_CTES + "SELECT * FROM capacity"

UNFORECASTABLE_PRODUCTS_SQL = CLEAN_CTES + """
SELECT p.product_id, coalesce(a.n_days, 0)::BIGINT AS n_days
FROM products p LEFT JOIN avg_weekly a USING (product_id)
WHERE coalesce(a.n_days, 0) <= 28
"""

DATASET_SUMMARY_SQL = CLEAN_CTES + """
SELECT (SELECT count(*) FROM master)::BIGINT AS n_products,
       (SELECT count(*) FROM suppliers)::BIGINT AS n_suppliers,
       (SELECT count(*) FROM offers)::BIGINT AS n_offers,
       (SELECT count(*) FROM daily)::BIGINT AS n_demand_rows,
       (SELECT avg(m.initial_stock / a.avg_weekly_demand)
        FROM master m JOIN avg_weekly a USING (product_id)
        WHERE a.avg_weekly_demand > 0) AS mean_initial_weeks
"""

DEMAND_QUALITY_SQL = """
WITH copies AS (
    SELECT *, count(*) AS copies FROM demand_history GROUP BY ALL
),
flagged AS (
    SELECT c.*, upper(trim(c.product_id)) AS norm,
           upper(trim(c.product_id)) IN (SELECT product_id FROM products) AS known
    FROM copies c
),
newest AS (
    SELECT norm, date, location_id, max(recorded_at) AS newest
    FROM flagged WHERE known AND demand IS NOT NULL GROUP BY ALL
)
SELECT 'respelled' AS kind, coalesce(sum(copies) FILTER (WHERE product_id <> norm), 0)::BIGINT AS n_rows FROM flagged
UNION ALL SELECT 'unknown_product', coalesce(sum(copies) FILTER (WHERE NOT known), 0)::BIGINT FROM flagged
UNION ALL SELECT 'null_demand', coalesce(sum(copies) FILTER (WHERE demand IS NULL), 0)::BIGINT FROM flagged
UNION ALL SELECT 'repeat', coalesce(sum(copies - 1), 0)::BIGINT FROM flagged
UNION ALL SELECT 'superseded', count(*)::BIGINT
    FROM flagged f JOIN newest n USING (norm, date, location_id)
    WHERE f.known AND f.demand IS NOT NULL AND f.recorded_at < n.newest
"""
