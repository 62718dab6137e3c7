"""Independent DuckDB statements of what the accuracy and safety-stock jobs return."""

from restock.plans.ingest_sql import CLEAN_CTES

# Adds holdout scores, MAPE, weekly errors, the horizon rollup and the new forecast.
ACCURACY_CTES = CLEAN_CTES + """,
bounds AS (
    SELECT max(date) AS last_day, (max(date) - INTERVAL 3 MONTH)::DATE AS cutoff FROM daily
),
scores AS (
    SELECT f.product_id, f.date, d.demand, f.q10, f.q50, f.q90
    FROM quantile_forecasts f JOIN daily d USING (product_id, date), bounds b
    WHERE f.date > b.cutoff AND f.date <= b.last_day
),
mape AS (
    SELECT product_id, avg(abs(demand - q50) / demand) AS mape, count(*)::BIGINT AS n_rows
    FROM scores WHERE demand > 0 GROUP BY product_id
),
errors AS (
    SELECT product_id, date_trunc('week', date)::DATE AS week, sum(demand)::BIGINT AS actual,
           sum(q50) AS pred, sum(demand) - sum(q50) AS error
    FROM scores GROUP BY ALL
),
emp AS (
    SELECT product_id, stddev_samp(error) AS sigma_emp, count(*)::BIGINT AS n_weeks
    FROM errors GROUP BY product_id
),
rollup AS (
    SELECT f.product_id, (((f.date - b.last_day) - 1) // 7 + 1)::INTEGER AS period_t,
           greatest(sum(f.q50), 0) AS demand_hat,
           greatest(sqrt(sum(((f.q90 - f.q10) / (2 * 1.645)) ** 2)), 0.01) AS sigma,
           count(*)::BIGINT AS n_days
    FROM quantile_forecasts f, bounds b
    WHERE f.date > b.last_day AND f.date <= b.last_day + 28
    GROUP BY ALL
),
new_fc AS (
    SELECT r.product_id, r.period_t, r.demand_hat,
           greatest(r.sigma, coalesce(e.sigma_emp, 0), 0.01) AS sigma,
           greatest(1.645 * greatest(r.sigma, coalesce(e.sigma_emp, 0), 0.01)
                    * sqrt(coalesce(l.lead_time_weeks, 1)), 0) AS safety_stock
    FROM rollup r LEFT JOIN emp e USING (product_id) LEFT JOIN lead l USING (product_id)
)
"""

HOLDOUT_SCORES_SQL = ACCURACY_CTES + "SELECT * FROM scores"

QUANTILE_COVERAGE_SQL = ACCURACY_CTES + """
SELECT m.category, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN s.demand < s.q10 THEN 1.0 ELSE 0.0 END) AS below_q10,
       avg(CASE WHEN s.demand < s.q50 THEN 1.0 ELSE 0.0 END) AS below_q50,
       avg(CASE WHEN s.demand < s.q90 THEN 1.0 ELSE 0.0 END) AS below_q90
FROM scores s JOIN master m USING (product_id) GROUP BY m.category
"""

PINBALL_LOSS_SQL = ACCURACY_CTES + """
SELECT product_id, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN demand >= q10 THEN 0.1 * (demand - q10) ELSE 0.9 * (q10 - demand) END) AS loss_q10,
       avg(CASE WHEN demand >= q50 THEN 0.5 * (demand - q50) ELSE 0.5 * (q50 - demand) END) AS loss_q50,
       avg(CASE WHEN demand >= q90 THEN 0.9 * (demand - q90) ELSE 0.1 * (q90 - demand) END) AS loss_q90
FROM scores GROUP BY product_id
"""

PRODUCT_MAPE_SQL = ACCURACY_CTES + "SELECT * FROM mape"

FORECAST_MONITOR_SQL = ACCURACY_CTES + """
SELECT product_id, count(*) AS n_days, sum(q50 - demand) / nullif(sum(demand), 0) AS bias,
       avg(abs(demand - q50) / demand) FILTER (WHERE demand > 0) AS mape, coalesce(mape > 0.30, false) AS alert
FROM scores GROUP BY product_id
"""

WEEKLY_ERRORS_SQL = ACCURACY_CTES + "SELECT * FROM errors"

EMPIRICAL_SIGMA_SQL = ACCURACY_CTES + "SELECT * FROM emp"

WEEKLY_ROLLUP_SQL = ACCURACY_CTES + "SELECT * FROM rollup"

SAFETY_STOCK_SQL = ACCURACY_CTES + "SELECT * FROM new_fc"

ACCURACY_SUMMARY_SQL = ACCURACY_CTES + """
SELECT avg(mape) AS mean_mape, quantile_cont(mape, 0.5) AS median_mape,
       count(*) FILTER (WHERE mape > 0.30)::BIGINT AS n_above, count(*)::BIGINT AS n_products
FROM mape
"""

MAPE_BY_CATEGORY_SQL = ACCURACY_CTES + """
SELECT m.category, min(100 * x.mape) AS min_pct, quantile_cont(100 * x.mape, 0.5) AS median_pct,
       max(100 * x.mape) AS max_pct, avg(100 * x.mape) AS mean_pct, count(*)::BIGINT AS n_products
FROM mape x JOIN master m USING (product_id) GROUP BY m.category
"""

REPRESENTATIVE_BACKTEST_SQL = ACCURACY_CTES + """,
ranked AS (
    SELECT x.product_id, m.category,
           (row_number() OVER (PARTITION BY m.category ORDER BY x.mape, x.product_id) - 1) AS r,
           count(*) OVER (PARTITION BY m.category) AS n
    FROM mape x JOIN master m USING (product_id)
)
SELECT r.category, r.product_id, r.r::INTEGER AS mape_rank, s.date, s.demand, s.q10, s.q50, s.q90
FROM ranked r JOIN scores s USING (product_id)
WHERE r.r = r.n // 2 OR r.r = r.n // 2 - 1
"""

SAFETY_STOCK_ADEQUACY_SQL = ACCURACY_CTES + """,
ratio AS (
    SELECT avg(w.safety_stock) / greatest(any_value(p.p95), 1) AS ratio
    FROM weekly_forecast w
    JOIN (SELECT product_id, quantile_cont(error, 0.95) AS p95 FROM errors GROUP BY 1) p
      USING (product_id)
    GROUP BY w.product_id
)
SELECT count(ratio)::BIGINT AS n, avg(ratio) AS mean, stddev_samp(ratio) AS std,
       min(ratio) AS min, quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.5) AS p50,
       quantile_cont(ratio, 0.75) AS p75, max(ratio) AS max
FROM ratio
"""

SAFETY_WEEKS_PROFILE_SQL = """
SELECT period_t, count(*)::BIGINT AS n, avg(w) AS mean, stddev_samp(w) AS std, min(w) AS min,
       quantile_cont(w, 0.25) AS p25, quantile_cont(w, 0.5) AS p50, quantile_cont(w, 0.75) AS p75,
       max(w) AS max
FROM (SELECT period_t, safety_stock / greatest(demand_hat, 1) AS w FROM weekly_forecast)
GROUP BY period_t
"""

FORECAST_DIFF_SQL = ACCURACY_CTES + """,
pairs AS (
    SELECT u.metric, u.new, u.old
    FROM new_fc n JOIN weekly_forecast o USING (product_id, period_t),
    LATERAL (VALUES ('demand_hat', n.demand_hat, o.demand_hat), ('sigma', n.sigma, o.sigma),
                    ('safety_stock', n.safety_stock, o.safety_stock)) AS u(metric, new, old)
)
SELECT metric, count(*)::BIGINT AS n_rows, avg(abs(new - old)) AS mean_abs_diff,
       avg(100 * abs(new - old) / greatest(old, 0.000001)) AS mean_pct_diff,
       max(100 * abs(new - old) / greatest(old, 0.000001)) AS max_pct_diff
FROM pairs GROUP BY metric
"""

FORECAST_CHECKS_SQL = """
SELECT 'demand_hat_negative' AS rule, count(*) FILTER (WHERE demand_hat < 0)::BIGINT AS n_violations FROM weekly_forecast
UNION ALL SELECT 'sigma_below_floor', count(*) FILTER (WHERE sigma < 0.01)::BIGINT FROM weekly_forecast
UNION ALL SELECT 'safety_stock_negative', count(*) FILTER (WHERE safety_stock < 0)::BIGINT FROM weekly_forecast
UNION ALL SELECT 'period_out_of_range', count(*) FILTER (WHERE period_t NOT BETWEEN 1 AND 4)::BIGINT FROM weekly_forecast
UNION ALL SELECT 'missing_products',
    ((SELECT count(DISTINCT product_id) FROM products
      WHERE product_id NOT IN (SELECT product_id FROM weekly_forecast))
   + (SELECT count(DISTINCT product_id) FROM weekly_forecast
      WHERE product_id NOT IN (SELECT product_id FROM products)))::BIGINT
"""

FORECAST_DIFF_BY_CATEGORY_SQL = ACCURACY_CTES + """,
o AS (SELECT m.category, w.period_t, avg(w.safety_stock) AS old_mean_ss
      FROM weekly_forecast w JOIN master m USING (product_id) GROUP BY ALL),
n AS (SELECT m.category, w.period_t, avg(w.safety_stock) AS new_mean_ss
      FROM new_fc w JOIN master m USING (product_id) GROUP BY ALL)
SELECT coalesce(o.category, n.category) AS category, coalesce(o.period_t, n.period_t) AS period_t,
       o.old_mean_ss, n.new_mean_ss
FROM o FULL JOIN n ON o.category = n.category AND o.period_t = n.period_t
"""

STOCK_COVERAGE_SQL = ACCURACY_CTES + """,
per AS (
    SELECT m.product_id, m.initial_stock / a.avg_weekly_demand AS initial_weeks,
           avg(w.safety_stock) / a.avg_weekly_demand AS ss_weeks
    FROM master m JOIN weekly_forecast w USING (product_id) JOIN avg_weekly a USING (product_id)
    WHERE a.avg_weekly_demand > 0
    GROUP BY m.product_id, m.initial_stock, a.avg_weekly_demand
)
SELECT product_id, initial_weeks, ss_weeks, initial_weeks - ss_weeks AS buffer_weeks,
       (SELECT avg(initial_weeks) FROM per) AS mean_initial_weeks,
       (SELECT avg(ss_weeks) FROM per) AS mean_ss_weeks
FROM per
"""
