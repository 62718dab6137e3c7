"""Independent DuckDB statement of the formula-model recursive forecast."""

from restock.plans.ingest_sql import CLEAN_CTES

FORMULA_RECURSIVE_FORECAST_SQL = "WITH RECURSIVE" + CLEAN_CTES.replace("WITH", "", 1) + """,
hist AS (
    SELECT product_id, list(demand::DOUBLE ORDER BY date) AS h
    FROM daily GROUP BY product_id HAVING count(*) > 28
),
steps(product_id, k, h, q10, q50, q90) AS (
    SELECT product_id, 0, h, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM hist
    UNION ALL
    SELECT product_id, k + 1, list_append(h, greatest(raw, 0)),
           greatest(raw - 1.25 * s, 0), greatest(raw, 0), greatest(raw + 1.25 * s, 0)
    FROM (SELECT product_id, k, h,
                 (h[-7] + h[-14] + 2 * list_avg(h[-28:])) / 4 AS raw,
                 list_stddev_samp(h[-28:]) AS s
          FROM steps WHERE k < 28)
)
SELECT s.product_id, (l.d + s.k)::DATE AS date, ((s.k - 1) // 7 + 1)::INTEGER AS period_t,
       s.q10, s.q50, s.q90
FROM steps s, (SELECT max(date) AS d FROM daily) l
WHERE s.k >= 1
"""
