import os

import pytest

from restock.plans import accuracy as job
from restock.plans import accuracy_sql as q
from tests.oracle import compare, duck

CASES = [
    (job.holdout_scores, q.HOLDOUT_SCORES_SQL),
    (job.quantile_coverage, q.QUANTILE_COVERAGE_SQL),
    (job.pinball_loss, q.PINBALL_LOSS_SQL),
    (job.product_mape, q.PRODUCT_MAPE_SQL),
    (job.weekly_errors, q.WEEKLY_ERRORS_SQL),
    (job.empirical_sigma, q.EMPIRICAL_SIGMA_SQL),
    (job.weekly_rollup, q.WEEKLY_ROLLUP_SQL),
    (job.safety_stock, q.SAFETY_STOCK_SQL),
    (job.accuracy_summary, q.ACCURACY_SUMMARY_SQL),
    (job.mape_by_category, q.MAPE_BY_CATEGORY_SQL),
    (job.representative_backtest, q.REPRESENTATIVE_BACKTEST_SQL),
    (job.safety_stock_adequacy, q.SAFETY_STOCK_ADEQUACY_SQL),
    (job.safety_weeks_profile, q.SAFETY_WEEKS_PROFILE_SQL),
    (job.forecast_diff, q.FORECAST_DIFF_SQL),
    (job.forecast_checks, q.FORECAST_CHECKS_SQL),
    (job.forecast_diff_by_category, q.FORECAST_DIFF_BY_CATEGORY_SQL),
    (job.stock_coverage, q.STOCK_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, folder, fn, sql):
    base = os.path.join(data_root, folder)
    assert compare(fn(spark, base), duck(base), sql) is None
