"""Independent DuckDB statements of what the demand jobs return."""

from restock.plans.ingest_sql import CLEAN_CTES

# Adds the feature table (``features``) and its scaled view (``ratios``).
FEATURE_CTES = CLEAN_CTES + """,
feat_raw AS (
    SELECT date, product_id,
           CAST(regexp_extract(product_id, '(\\d+)', 1) AS BIGINT) AS product_code,
           (isodow(date) - 1)::INTEGER AS day_of_week,
           weekofyear(date)::INTEGER AS week_of_year,
           month(date)::INTEGER AS month, quarter(date)::INTEGER AS quarter,
           CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END::INTEGER AS is_weekend,
           dayofyear(date)::INTEGER AS day_of_year,
           lag(demand, 7) OVER w::DOUBLE AS lag_7,
           lag(demand, 14) OVER w::DOUBLE AS lag_14,
           lag(demand, 28) OVER w::DOUBLE AS lag_28,
           avg(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
           avg(demand) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_mean_28,
           coalesce(stddev_samp(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS rolling_std_7,
           coalesce(stddev_samp(demand) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) AS rolling_std_28,
           demand,
           row_number() OVER w AS rn
    FROM daily
    WINDOW w AS (PARTITION BY product_id ORDER BY date)
),
features AS (
    SELECT * EXCLUDE (rn) FROM feat_raw WHERE rn > 28
),
ratios AS (
    SELECT product_id, date,
           lag_7 / (rolling_mean_28 + 0.000001) AS lag_7_ratio,
           lag_14 / (rolling_mean_28 + 0.000001) AS lag_14_ratio,
           lag_28 / (rolling_mean_28 + 0.000001) AS lag_28_ratio,
           rolling_mean_7 / (rolling_mean_28 + 0.000001) AS rolling_mean_7_ratio,
           rolling_mean_28 / (rolling_mean_28 + 0.000001) AS rolling_mean_28_ratio,
           rolling_std_7 / (rolling_mean_28 + 0.000001) AS rolling_std_7_ratio,
           rolling_std_28 / (rolling_mean_28 + 0.000001) AS rolling_std_28_ratio
    FROM features
),
weekly AS (
    SELECT d.product_id, date_trunc('week', d.date)::DATE AS week, sum(d.demand)::BIGINT AS demand,
           m.name, m.category
    FROM daily d JOIN master m USING (product_id)
    GROUP BY d.product_id, week, m.name, m.category
)
"""

FEATURE_TABLE_SQL = FEATURE_CTES + "SELECT * FROM features"

NORMALIZED_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM ratios"

FEATURE_HISTOGRAMS_SQL = FEATURE_CTES + """,
long AS (
    SELECT m.category, u.feature, u.value, u.calendar
    FROM features f JOIN ratios r USING (product_id, date) JOIN master m USING (product_id),
    LATERAL (VALUES
        ('lag_7_ratio', least(greatest(r.lag_7_ratio, 0), 4), false),
        ('lag_14_ratio', least(greatest(r.lag_14_ratio, 0), 4), false),
        ('lag_28_ratio', least(greatest(r.lag_28_ratio, 0), 4), false),
        ('rolling_mean_7_ratio', least(greatest(r.rolling_mean_7_ratio, 0), 4), false),
        ('rolling_mean_28_ratio', least(greatest(r.rolling_mean_28_ratio, 0), 4), false),
        ('rolling_std_7_ratio', least(greatest(r.rolling_std_7_ratio, 0), 4), false),
        ('rolling_std_28_ratio', least(greatest(r.rolling_std_28_ratio, 0), 4), false),
        ('day_of_week', f.day_of_week::DOUBLE, true),
        ('week_of_year', f.week_of_year::DOUBLE, true),
        ('month', f.month::DOUBLE, true),
        ('is_weekend', f.is_weekend::DOUBLE, true),
        ('day_of_year', f.day_of_year::DOUBLE, true)) AS u(feature, value, calendar)
),
b0 AS (
    SELECT category, feature, min(value) AS lo, max(value) AS hi, count(*) AS n_group,
           count(DISTINCT value) AS n_distinct, bool_or(calendar) AS calendar
    FROM long GROUP BY ALL
),
bounds AS (
    SELECT category, feature, n_group,
           CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo,
           CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS hi,
           CASE WHEN hi = lo THEN 1 WHEN calendar THEN least(40, n_distinct) ELSE 40 END AS n_bins
    FROM b0
),
counts AS (
    SELECT l.category, l.feature,
           least(floor((l.value - b.lo) * b.n_bins / (b.hi - b.lo))::INTEGER + 1, b.n_bins) AS bin,
           count(*) AS n
    FROM long l JOIN bounds b USING (category, feature) GROUP BY ALL
),
grid AS (
    SELECT category, feature, lo, hi, n_bins, n_group, unnest(range(1, n_bins + 1)) AS bin FROM bounds
)
SELECT g.category, g.feature, g.bin::INTEGER AS bin,
       g.lo + (g.bin - 1) * (g.hi - g.lo) / g.n_bins AS lower,
       g.lo + g.bin * (g.hi - g.lo) / g.n_bins AS upper,
       coalesce(c.n, 0)::BIGINT AS n,
       coalesce(c.n, 0) / (g.n_group * (g.hi - g.lo) / g.n_bins) AS density
FROM grid g LEFT JOIN counts c USING (category, feature, bin)
"""

WEEKLY_DEMAND_SQL = FEATURE_CTES + "SELECT product_id, week, demand, name, category FROM weekly"

DEMAND_BOX_STATS_SQL = FEATURE_CTES + """,
q AS (
    SELECT product_id, category,
           quantile_cont(demand::DOUBLE, 0.25) AS q1, quantile_cont(demand::DOUBLE, 0.5) AS median,
           quantile_cont(demand::DOUBLE, 0.75) AS q3
    FROM weekly GROUP BY ALL
)
SELECT q.product_id, q.category, q.q1, q.median, q.q3,
       min(w.demand) FILTER (WHERE w.demand >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS whisker_low,
       max(w.demand) FILTER (WHERE w.demand <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS whisker_high,
       count(*) FILTER (WHERE w.demand < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR w.demand > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_outliers,
       (row_number() OVER (PARTITION BY q.category ORDER BY q.median, q.product_id))::INTEGER AS median_rank
FROM q JOIN weekly w USING (product_id)
GROUP BY q.product_id, q.category, q.q1, q.median, q.q3
"""

WEEKDAY_SEASONALITY_SQL = FEATURE_CTES + """
SELECT m.category, (isodow(d.date) - 1)::INTEGER AS day_of_week, avg(d.demand) AS mean_demand,
       count(*)::BIGINT AS n_rows
FROM daily d JOIN master m USING (product_id) GROUP BY ALL
"""

MONTHLY_SEASONALITY_SQL = FEATURE_CTES + """
SELECT m.category, month(d.date)::INTEGER AS month, avg(d.demand) AS mean_demand,
       count(*)::BIGINT AS n_rows
FROM daily d JOIN master m USING (product_id) GROUP BY ALL
"""

WEEKLY_TOTALS_SQL = FEATURE_CTES + """
SELECT product_id, date_trunc('week', date)::DATE AS week, sum(demand)::BIGINT AS demand
FROM daily GROUP BY ALL
"""
