"""DuckDB statements of what the forecast evaluation jobs return (test-suite checks)."""

from __future__ import annotations

from demandlens.plans.demand_sql import LATEST_CTE, _MF, _MR, with_ctes

STANDIN_CTE = """
split_monthly AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY outlet_id ORDER BY date DESC) <= 6
                 THEN 'test' ELSE 'train' END AS split
  FROM monthly_features
),
standins AS (
  SELECT outlet_id, date, 'lag_1' AS model, split, total_orders AS actual,
         CAST(orders_lag_1m AS DOUBLE) AS prediction FROM split_monthly
  UNION ALL
  SELECT outlet_id, date, 'lag_12', split, total_orders, CAST(orders_lag_12m AS DOUBLE) FROM split_monthly
  UNION ALL
  SELECT outlet_id, date, 'trail_3', split, total_orders, orders_roll3_mean FROM split_monthly
),
metrics AS (
  SELECT outlet_id, model, split, count(*) AS n,
    avg(abs(actual - prediction)) AS mae,
    sqrt(avg((actual - prediction) ^ 2)) AS rmse,
    CASE WHEN sum((actual - mean_y) ^ 2) = 0
         THEN CASE WHEN sum((actual - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((actual - prediction) ^ 2) / sum((actual - mean_y) ^ 2) END AS r2,
    100 * avg(abs(actual - prediction) / abs(actual)) FILTER (WHERE actual <> 0) AS mape,
    count(*) FILTER (WHERE actual = 0) AS n_zero_actual
  FROM (SELECT *, avg(actual) OVER (PARTITION BY outlet_id, model, split) AS mean_y
        FROM standins WHERE prediction IS NOT NULL)
  GROUP BY outlet_id, model, split
),
residuals AS (
  SELECT *, actual - CAST(round_even(prediction, 0) AS BIGINT) AS residual,
         abs(actual - CAST(round_even(prediction, 0) AS BIGINT)) AS abs_residual
  FROM standins
)"""

_S = (*_MF, STANDIN_CTE)

HOLDOUT_SPLIT_SQL = with_ctes(*_S, select="SELECT outlet_id, date, split FROM split_monthly")
STANDIN_PREDICTIONS_SQL = with_ctes(*_S, select="SELECT * FROM standins")
FORECAST_ERROR_METRICS_SQL = with_ctes(*_S, select="SELECT * FROM metrics")

BEST_MODEL_SQL = with_ctes(
    *_S,
    select="""SELECT outlet_id,
  arg_min(model, (mape, CASE model WHEN 'lag_1' THEN 1 WHEN 'lag_12' THEN 2 ELSE 3 END)) AS best_model,
  min(mape) AS best_mape
FROM metrics WHERE split = 'test' AND mape IS NOT NULL GROUP BY outlet_id""",
)

FITTED_HISTORY_SQL = with_ctes(
    *_S,
    select="""SELECT outlet_id, date, model, split, actual,
  CAST(round_even(prediction, 0) AS BIGINT) AS fitted FROM standins""",
)

FORECAST_RESIDUALS_SQL = with_ctes(
    *_S, select="SELECT outlet_id, date, model, split, residual, abs_residual FROM residuals"
)

RESIDUAL_BANDS_SQL = with_ctes(
    *_S,
    select="""SELECT outlet_id, date, model, residual,
  CASE WHEN residual IS NULL THEN NULL WHEN abs(residual) < 300 THEN 'good'
       WHEN abs(residual) < 600 THEN 'warn' ELSE 'bad' END AS band
FROM residuals WHERE split = 'test'""",
)

OVERFIT_GAP_SQL = with_ctes(
    *_S,
    select="""SELECT a.outlet_id, a.model, a.r2 AS r2_train, b.r2 AS r2_test, abs(a.r2 - b.r2) AS gap
FROM metrics a JOIN metrics b ON a.outlet_id = b.outlet_id AND a.model = b.model
WHERE a.split = 'train' AND b.split = 'test'""",
)

MODEL_SCORECARD_SQL = with_ctes(
    *_S,
    select="""SELECT te.outlet_id, te.model, round_even(te.mape, 2) AS mape,
  CAST(round_even(te.mae, 0) AS BIGINT) AS mae, CAST(round_even(te.rmse, 0) AS BIGINT) AS rmse,
  CAST(round_even(tr.mae, 0) AS BIGINT) AS train_mae, round_even(te.r2, 4) AS r2_test,
  round_even(tr.r2, 4) AS r2_train
FROM metrics te LEFT JOIN metrics tr ON tr.outlet_id = te.outlet_id AND tr.model = te.model AND tr.split = 'train'
WHERE te.split = 'test'""",
)

HOLDOUT_BREAKDOWN_SQL = with_ctes(
    *_S,
    select="""SELECT outlet_id, date, max(actual) AS actual,
  max(CAST(round_even(prediction, 0) AS BIGINT)) FILTER (WHERE model = 'lag_1') AS lag_1_pred,
  max(actual - CAST(round_even(prediction, 0) AS BIGINT)) FILTER (WHERE model = 'lag_1') AS lag_1_error,
  max(CAST(round_even(prediction, 0) AS BIGINT)) FILTER (WHERE model = 'lag_12') AS lag_12_pred,
  max(actual - CAST(round_even(prediction, 0) AS BIGINT)) FILTER (WHERE model = 'lag_12') AS lag_12_error,
  max(CAST(round_even(prediction, 0) AS BIGINT)) FILTER (WHERE model = 'trail_3') AS trail_3_pred,
  max(actual - CAST(round_even(prediction, 0) AS BIGINT)) FILTER (WHERE model = 'trail_3') AS trail_3_error
FROM standins WHERE split = 'test' GROUP BY outlet_id, date""",
)

HOLDOUT_FOOTER_SQL = with_ctes(
    *_S,
    select="""SELECT r.outlet_id, r.model, CAST(round(avg(abs(r.residual)), 0) AS BIGINT) AS mae_rounded,
  round_even(any_value(m.mape), 2) AS mape
FROM residuals r LEFT JOIN metrics m ON m.outlet_id = r.outlet_id AND m.model = r.model AND m.split = 'test'
WHERE r.split = 'test' AND r.residual IS NOT NULL
GROUP BY r.outlet_id, r.model""",
)

HOLDOUT_REPORT_LABELS_SQL = with_ctes(
    *_S,
    select="""SELECT outlet_id, date, model, strftime(date, '%b %Y') AS month_label,
  format('{:,}', actual) AS actual_text,
  CASE WHEN residual > 0 THEN '+' || format('{:,}', residual) ELSE format('{:,}', residual) END AS error_text
FROM residuals WHERE split = 'test'""",
)

MEMBERS_CTE = """
members AS (
  SELECT l.outlet_id, s.next_month, CAST(l.last_1 AS DOUBLE) AS lag_1,
         CAST(s.lag_12_next AS DOUBLE) AS lag_12, t.mean_last_3 AS trail_3
  FROM latest_values l JOIN latest_same_month s USING (outlet_id) JOIN tail_means t USING (outlet_id)
),
rounded AS (
  SELECT outlet_id, next_month, CAST(round_even(lag_1, 0) AS BIGINT) AS r1,
         CAST(round_even(lag_12, 0) AS BIGINT) AS r12, CAST(round_even(trail_3, 0) AS BIGINT) AS r3
  FROM members
),
ensemble AS (
  SELECT outlet_id, next_month, r1, r12, r3,
    CAST(round_even((coalesce(r1, 0) + coalesce(r12, 0) + coalesce(r3, 0))
          / nullif((r1 IS NOT NULL)::INT + (r12 IS NOT NULL)::INT + (r3 IS NOT NULL)::INT, 0), 0) AS BIGINT)
      AS ensemble_orders
  FROM rounded
),
forecast_table AS (
  SELECT outlet_id, next_month, 'lag_1' AS model, r1 AS forecast_orders FROM ensemble
  UNION ALL SELECT outlet_id, next_month, 'lag_12', r12 FROM ensemble
  UNION ALL SELECT outlet_id, next_month, 'trail_3', r3 FROM ensemble
  UNION ALL SELECT outlet_id, next_month, 'ensemble', ensemble_orders FROM ensemble
)"""

_E = (*_MR, LATEST_CTE, MEMBERS_CTE)

ENSEMBLE_FORECAST_SQL = with_ctes(*_E, select="SELECT outlet_id, next_month, ensemble_orders FROM ensemble")
FORECAST_TABLE_SQL = with_ctes(*_E, select="SELECT * FROM forecast_table")
REVENUE_PROJECTION_SQL = with_ctes(
    *_E,
    select="""SELECT outlet_id, model, next_month,
  forecast_orders / day(last_day(next_month)) AS orders_per_day, forecast_orders * 440.0 AS projected_revenue
FROM forecast_table""",
)
