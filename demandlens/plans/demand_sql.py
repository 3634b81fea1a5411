"""DuckDB statements of what the demand jobs return, used by the test suite as an
independent second implementation over the same tables (registered as views named after
the tables). Each constant is a complete query; shared steps are CTE fragments.
"""

from __future__ import annotations


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


# Re-sends: latest ingested_at wins; tied copies merged by per-column maxima.
CLEAN_BILLS_CTE = """
bill_latest AS (
  SELECT bill_id, max(ingested_at) AS ingested_at FROM bills GROUP BY bill_id
),
bill_resolved AS (
  SELECT b.bill_id, max(b.outlet_id) AS outlet_id, max(b.guest_id) AS guest_id,
         max(b.opened_at) AS opened_at, max(b.channel) AS channel, max(b.status) AS status,
         max(b.total_amount) AS total_amount, max(b.ingested_at) AS ingested_at
  FROM bills b JOIN bill_latest l ON b.bill_id = l.bill_id AND b.ingested_at = l.ingested_at
  GROUP BY b.bill_id
),
clean_bills AS (
  SELECT bill_id, outlet_id, guest_id, opened_at, CAST(opened_at AS DATE) AS biz_date,
         replace(lower(trim(channel)), '-', '_') AS channel, status, total_amount, ingested_at
  FROM bill_resolved WHERE outlet_id IN (SELECT outlet_id FROM outlets)
)"""

SPINE_CTE = """
spine AS (
  SELECT o.outlet_id, lower(trim(o.city)) AS city_key, o.delivery_launch, o.competitor_opened,
         CAST(g.d AS DATE) AS biz_date
  FROM outlets o,
       LATERAL (SELECT unnest(generate_series(CAST(greatest(o.opened_on, DATE '2020-01-01') AS TIMESTAMP),
                                              TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS d) g
)"""

DAILY_DEMAND_CTE = """
paid_daily AS (
  SELECT outlet_id, biz_date, count(*) AS orders, sum(total_amount) AS revenue,
         avg(total_amount) AS avg_order_value
  FROM clean_bills WHERE status = 'PAID' GROUP BY outlet_id, biz_date
),
daily_demand AS (
  SELECT s.outlet_id, s.biz_date, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
         coalesce(p.revenue, 0.0) AS revenue, p.avg_order_value
  FROM spine s LEFT JOIN paid_daily p ON s.outlet_id = p.outlet_id AND s.biz_date = p.biz_date
)"""

CLEAN_BILLS_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    select="SELECT * FROM clean_bills",
)

DAILY_DEMAND_SQL = with_ctes(
    CLEAN_BILLS_CTE, SPINE_CTE, DAILY_DEMAND_CTE, select="SELECT * FROM daily_demand"
)

CHANNEL_DAILY_SPINE_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    SPINE_CTE,
    """
channels AS (SELECT unnest(['dine_in', 'takeaway', 'delivery']) AS channel),
paid AS (
  SELECT outlet_id, channel, biz_date, count(*) AS orders, sum(total_amount) AS revenue,
         avg(total_amount) AS avg_order_value
  FROM clean_bills WHERE status = 'PAID' GROUP BY ALL
)""",
    select="""
SELECT s.outlet_id, c.channel, s.biz_date, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       coalesce(p.revenue, 0.0) AS revenue, p.avg_order_value
FROM spine s CROSS JOIN channels c
LEFT JOIN paid p ON p.outlet_id = s.outlet_id AND p.channel = c.channel AND p.biz_date = s.biz_date
""",
)

BILL_DATES_CTE = """
bill_dates AS (SELECT DISTINCT CAST(opened_at AS DATE) AS biz_date FROM bills)"""

CALENDAR_PARTS_SQL = with_ctes(
    BILL_DATES_CTE,
    select="""
SELECT biz_date, CAST(year(biz_date) AS INT) AS year, CAST(month(biz_date) AS INT) AS month,
       CAST(day(biz_date) AS INT) AS day, CAST(isodow(biz_date) - 1 AS INT) AS day_of_week,
       CAST(weekofyear(biz_date) AS INT) AS week_of_year, CAST(quarter(biz_date) AS INT) AS quarter
FROM bill_dates""",
)

CALENDAR_FLAGS_SQL = with_ctes(
    BILL_DATES_CTE,
    select="""
SELECT biz_date, CAST(isodow(biz_date) >= 6 AS INT) AS is_weekend,
       CAST(day(biz_date) = 1 AS INT) AS is_month_start,
       CAST(biz_date = last_day(biz_date) AS INT) AS is_month_end
FROM bill_dates""",
)

SEASON_CASE = """CASE WHEN month({d}) IN (3, 4, 5) THEN '{a}Summer{a}'
     WHEN month({d}) IN (6, 7, 8, 9) THEN '{a}Monsoon{a}'
     WHEN month({d}) IN (10, 11) THEN '{a}Post-Monsoon{a}' ELSE '{a}Winter{a}' END"""
SEASON_CODE_CASE = """CASE WHEN month({d}) IN (3, 4, 5) THEN 0 WHEN month({d}) IN (6, 7, 8, 9) THEN 1
     WHEN month({d}) IN (10, 11) THEN 2 ELSE 3 END"""


def season_sql(d: str) -> str:
    return SEASON_CASE.format(d=d, a="")


def season_code_sql(d: str) -> str:
    return SEASON_CODE_CASE.format(d=d)


SEASON_LABELS_SQL = with_ctes(
    BILL_DATES_CTE,
    select=f"""
SELECT biz_date, {season_sql('biz_date')} AS season, CAST({season_code_sql('biz_date')} AS INT) AS season_code
FROM bill_dates""",
)

YEAR_TREND_SQL = with_ctes(
    BILL_DATES_CTE,
    select="SELECT biz_date, 1 + 0.05 * (year(biz_date) - 2020) AS yoy_growth FROM bill_dates",
)

EVENT_FLAGS_CTE = """
ev AS (
  SELECT lower(trim(city)) AS city_key, event_date, lower(trim(kind)) AS kind FROM event_days
),
event_flags AS (
  SELECT s.outlet_id, s.biz_date,
         CAST(EXISTS (SELECT 1 FROM ev WHERE ev.event_date = s.biz_date AND ev.kind = 'festival'
                      AND (ev.city_key IS NULL OR ev.city_key = s.city_key)) AS INT) AS is_festival_day,
         CAST(EXISTS (SELECT 1 FROM ev WHERE ev.event_date = s.biz_date AND ev.kind = 'public_holiday'
                      AND (ev.city_key IS NULL OR ev.city_key = s.city_key)) AS INT) AS is_public_holiday,
         CAST(EXISTS (SELECT 1 FROM ev WHERE ev.kind = 'festival'
                      AND s.biz_date BETWEEN ev.event_date - 2 AND ev.event_date + 2
                      AND (ev.city_key IS NULL OR ev.city_key = s.city_key)) AS INT) AS festival_window
  FROM spine s
)"""

EVENT_FLAGS_SQL = with_ctes(
    SPINE_CTE,
    EVENT_FLAGS_CTE,
    select="SELECT outlet_id, biz_date, is_festival_day, is_public_holiday FROM event_flags",
)

EVENT_WINDOW_SQL = with_ctes(
    SPINE_CTE, EVENT_FLAGS_CTE, select="SELECT outlet_id, biz_date, festival_window FROM event_flags"
)

RESTRICTION_LEVEL_CTE = """
restriction_level AS (
  SELECT s.outlet_id, s.biz_date,
         CAST(coalesce((SELECT r.level FROM restrictions r
                        WHERE s.biz_date BETWEEN r.start_date AND r.end_date
                          AND (r.city IS NULL OR lower(trim(r.city)) = s.city_key)
                        ORDER BY r.announced_at DESC, r.restriction_id DESC LIMIT 1), 0) AS INT)
           AS lockdown_level
  FROM spine s
)"""

RESTRICTION_LEVEL_SQL = with_ctes(
    SPINE_CTE, RESTRICTION_LEVEL_CTE, select="SELECT * FROM restriction_level"
)

HEAVY_RAIN_CTE = """
heavy_rain_flag AS (
  SELECT city, obs_date,
         max(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END) AS temperature_c,
         max(CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END) AS rainfall_mm,
         max(CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END) AS humidity_pct,
         CAST(coalesce(max(CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END) > 30, false) AS INT)
           AS heavy_rain
  FROM weather_daily GROUP BY city, obs_date
)"""

HEAVY_RAIN_FLAG_SQL = with_ctes(HEAVY_RAIN_CTE, select="SELECT * FROM heavy_rain_flag")

OUTLET_FLAGS_CTE = """
outlet_flags AS (
  SELECT outlet_id, biz_date,
         CAST(delivery_launch IS NOT NULL AND biz_date >= delivery_launch AS INT) AS online_delivery_active,
         CAST(competitor_opened IS NOT NULL AND biz_date >= competitor_opened AS INT) AS competitor_nearby,
         CASE WHEN delivery_launch IS NULL THEN 1.0
              ELSE least(1.6, 1 + greatest(0, biz_date - delivery_launch) / 1500.0) END
           AS delivery_growth_factor
  FROM spine
)"""

OUTLET_SINCE_FLAGS_SQL = with_ctes(
    SPINE_CTE,
    OUTLET_FLAGS_CTE,
    select="SELECT outlet_id, biz_date, online_delivery_active, competitor_nearby FROM outlet_flags",
)

DELIVERY_RAMP_SQL = with_ctes(
    SPINE_CTE, OUTLET_FLAGS_CTE, select="SELECT outlet_id, biz_date, delivery_growth_factor FROM outlet_flags"
)

PROMOTION_CTE = """
facts AS (
  SELECT outlet_id, biz_date, max(staff_on_duty) AS staff_on_duty, max(menu_item_count) AS menu_item_count,
         max(google_rating) AS google_rating, max(is_promotion_day) AS is_promotion_day,
         max(discount_pct) AS discount_pct
  FROM outlet_days GROUP BY outlet_id, biz_date
),
promotion_discount AS (
  SELECT s.outlet_id, s.biz_date, f.staff_on_duty, f.menu_item_count, f.google_rating, f.is_promotion_day,
         CASE WHEN f.is_promotion_day = 1 THEN f.discount_pct
              WHEN f.is_promotion_day IS NOT NULL THEN 0.0 END AS discount_pct
  FROM spine s LEFT JOIN facts f ON f.outlet_id = s.outlet_id AND f.biz_date = s.biz_date
)"""

PROMOTION_DISCOUNT_SQL = with_ctes(SPINE_CTE, PROMOTION_CTE, select="SELECT * FROM promotion_discount")

DAILY_HISTORY_CTE = """
daily_history AS (
  SELECT outlet_id, biz_date,
    lag(orders, 1) OVER w AS orders_lag_1,
    lag(orders, 7) OVER w AS orders_lag_7,
    lag(orders, 30) OVER w AS orders_lag_30,
    CASE WHEN count(orders) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(orders) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS orders_roll_7_mean,
    CASE WHEN count(orders) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
         THEN avg(orders) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS orders_roll_30_mean,
    CASE WHEN count(orders) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN stddev_samp(orders) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS orders_roll_7_std
  FROM daily_demand
  WINDOW w AS (PARTITION BY outlet_id ORDER BY biz_date)
)"""

_DD = (CLEAN_BILLS_CTE, SPINE_CTE, DAILY_DEMAND_CTE)

LAG_FEATURES_SQL = with_ctes(
    *_DD, DAILY_HISTORY_CTE,
    select="SELECT outlet_id, biz_date, orders_lag_1, orders_lag_7, orders_lag_30 FROM daily_history",
)
TRAILING_MEANS_SQL = with_ctes(
    *_DD, DAILY_HISTORY_CTE,
    select="SELECT outlet_id, biz_date, orders_roll_7_mean, orders_roll_30_mean FROM daily_history",
)
TRAILING_STD_SQL = with_ctes(
    *_DD, DAILY_HISTORY_CTE, select="SELECT outlet_id, biz_date, orders_roll_7_std FROM daily_history"
)

ORDER_SERIES_SQL = with_ctes(
    *_DD,
    select="""SELECT outlet_id, biz_date,
  CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY biz_date) - 1 AS BIGINT) AS row_index
FROM daily_demand""",
)

SERIES_SUMMARY_SQL = with_ctes(
    *_DD,
    select="""SELECT outlet_id, count(*) AS n_days, min(biz_date) AS first_date, max(biz_date) AS last_date,
  avg(orders) AS mean_orders, min(orders) AS min_orders, max(orders) AS max_orders,
  CAST(sum(orders) AS BIGINT) AS total_orders
FROM daily_demand GROUP BY outlet_id""",
)

WEEKDAY_PROFILE_SQL = with_ctes(
    *_DD,
    select="""SELECT outlet_id, CAST(isodow(biz_date) - 1 AS INT) AS day_of_week,
  dayname(biz_date) AS day_name, avg(orders) AS avg_orders, round_even(avg(orders), 1) AS avg_orders_1dp
FROM daily_demand GROUP BY outlet_id, isodow(biz_date) - 1, dayname(biz_date)""",
)

SEASONAL_STATS_CTE = f"""
seasonal AS (
  SELECT outlet_id, {season_sql('biz_date')} AS season, orders FROM daily_demand
),
quartiles AS (
  SELECT outlet_id, season,
         quantile_cont(orders, 0.25) AS q1, quantile_cont(orders, 0.5) AS med,
         quantile_cont(orders, 0.75) AS q3, min(orders) AS mn, max(orders) AS mx, count(*) AS n
  FROM seasonal GROUP BY outlet_id, season
)"""

SEASONAL_QUARTILES_SQL = with_ctes(
    *_DD,
    SEASONAL_STATS_CTE,
    select="""SELECT outlet_id, season,
  CAST(round_even(q1, 0) AS BIGINT) AS q1, CAST(round_even(med, 0) AS BIGINT) AS median,
  CAST(round_even(q3, 0) AS BIGINT) AS q3,
  CAST(round_even(greatest(mn, q1 - 1.5 * (q3 - q1)), 0) AS BIGINT) AS low,
  CAST(round_even(least(mx, q3 + 1.5 * (q3 - q1)), 0) AS BIGINT) AS high
FROM quartiles""",
)

SEASONAL_OUTLIERS_SQL = with_ctes(
    *_DD,
    SEASONAL_STATS_CTE,
    select="""SELECT q.outlet_id, q.season,
  min(s.orders) FILTER (WHERE s.orders >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(s.orders) FILTER (WHERE s.orders <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE s.orders < q.q1 - 1.5 * (q.q3 - q.q1) OR s.orders > q.q3 + 1.5 * (q.q3 - q.q1))
    AS n_outliers,
  count(*) AS n_days
FROM quartiles q JOIN seasonal s ON s.outlet_id = q.outlet_id AND s.season = q.season
GROUP BY q.outlet_id, q.season""",
)

DAILY_FEATURES_CTE = f"""
{EVENT_FLAGS_CTE.strip()},
{RESTRICTION_LEVEL_CTE.strip()},
{HEAVY_RAIN_CTE.strip()},
{PROMOTION_CTE.strip()},
{OUTLET_FLAGS_CTE.strip()},
{DAILY_HISTORY_CTE.strip()},
daily_features AS (
  SELECT d.outlet_id, d.biz_date, d.orders, d.revenue, d.avg_order_value,
    CAST(year(d.biz_date) AS INT) AS year, CAST(month(d.biz_date) AS INT) AS month,
    CAST(day(d.biz_date) AS INT) AS day, CAST(isodow(d.biz_date) - 1 AS INT) AS day_of_week,
    CAST(weekofyear(d.biz_date) AS INT) AS week_of_year, CAST(quarter(d.biz_date) AS INT) AS quarter,
    CAST(isodow(d.biz_date) >= 6 AS INT) AS is_weekend, CAST(day(d.biz_date) = 1 AS INT) AS is_month_start,
    CAST(d.biz_date = last_day(d.biz_date) AS INT) AS is_month_end,
    {season_sql('d.biz_date')} AS season, CAST({season_code_sql('d.biz_date')} AS INT) AS season_code,
    e.is_festival_day, e.is_public_holiday, e.festival_window, r.lockdown_level,
    w.temperature_c, w.rainfall_mm, w.humidity_pct, w.heavy_rain,
    p.staff_on_duty, p.menu_item_count, p.google_rating, p.is_promotion_day, p.discount_pct,
    f.online_delivery_active, f.competitor_nearby, f.delivery_growth_factor,
    h.orders_lag_1, h.orders_lag_7, h.orders_lag_30, h.orders_roll_7_mean, h.orders_roll_30_mean,
    h.orders_roll_7_std
  FROM daily_demand d
  JOIN spine s ON s.outlet_id = d.outlet_id AND s.biz_date = d.biz_date
  JOIN event_flags e ON e.outlet_id = d.outlet_id AND e.biz_date = d.biz_date
  JOIN restriction_level r ON r.outlet_id = d.outlet_id AND r.biz_date = d.biz_date
  LEFT JOIN heavy_rain_flag w ON lower(trim(w.city)) = s.city_key AND w.obs_date = d.biz_date
  JOIN promotion_discount p ON p.outlet_id = d.outlet_id AND p.biz_date = d.biz_date
  JOIN outlet_flags f ON f.outlet_id = d.outlet_id AND f.biz_date = d.biz_date
  JOIN daily_history h ON h.outlet_id = d.outlet_id AND h.biz_date = d.biz_date
)"""

DAILY_FEATURE_TABLE_SQL = with_ctes(*_DD, DAILY_FEATURES_CTE, select="SELECT * FROM daily_features")

MONTHLY_ROLLUP_CTE = f"""
monthly_rollup AS (
  SELECT outlet_id, CAST(year(biz_date) AS INT) AS year, CAST(month(biz_date) AS INT) AS month,
    CAST(date_trunc('month', biz_date) AS DATE) AS date,
    CAST(sum(orders) AS BIGINT) AS total_orders, avg(orders) AS avg_daily_orders,
    CAST(sum(is_festival_day) AS BIGINT) AS festival_days, CAST(sum(is_public_holiday) AS BIGINT) AS holiday_days,
    CAST(sum(is_promotion_day) AS BIGINT) AS promotion_days, CAST(sum(is_weekend) AS BIGINT) AS weekend_days,
    avg(temperature_c) AS avg_temperature, sum(rainfall_mm) AS total_rainfall, avg(humidity_pct) AS avg_humidity,
    CAST(sum(heavy_rain) AS BIGINT) AS heavy_rain_days, avg(avg_order_value) AS avg_order_value,
    avg(staff_on_duty) AS avg_staff, avg(google_rating) AS avg_google_rating,
    arg_max(menu_item_count, biz_date) FILTER (WHERE menu_item_count IS NOT NULL) AS menu_item_count,
    avg(lockdown_level) AS lockdown_level, max(online_delivery_active) AS online_delivery_active,
    max(competitor_nearby) AS competitor_nearby, avg(delivery_growth_factor) AS delivery_growth,
    arg_min(season_code, biz_date) AS season_code, arg_min(quarter, biz_date) AS quarter
  FROM daily_features GROUP BY outlet_id, year(biz_date), month(biz_date), date_trunc('month', biz_date)
)"""

_MR = (*_DD, DAILY_FEATURES_CTE, MONTHLY_ROLLUP_CTE)

MONTHLY_ROLLUP_SQL = with_ctes(*_MR, select="SELECT * FROM monthly_rollup")

MONTHLY_FEATURES_CTE = """
monthly_history AS (
  SELECT *,
    lag(total_orders, 1) OVER w AS orders_lag_1m, lag(total_orders, 2) OVER w AS orders_lag_2m,
    lag(total_orders, 3) OVER w AS orders_lag_3m, lag(total_orders, 12) OVER w AS orders_lag_12m,
    CASE WHEN count(total_orders) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
         THEN avg(total_orders) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS orders_roll3_mean,
    CASE WHEN count(total_orders) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
         THEN avg(total_orders) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS orders_roll6_mean,
    CASE WHEN lag(total_orders, 1) OVER w <> 0
         THEN total_orders / lag(total_orders, 1) OVER w - 1 END AS pct_change_1m
  FROM monthly_rollup WINDOW w AS (PARTITION BY outlet_id ORDER BY date)
),
monthly_features AS (
  SELECT * FROM monthly_history
  WHERE COLUMNS(*) IS NOT NULL
)"""

_MF = (*_MR, MONTHLY_FEATURES_CTE)

MONTHLY_FEATURE_TABLE_SQL = with_ctes(*_MF, select="SELECT * FROM monthly_features")

PCT_CHANGE_MONTHLY_SQL = with_ctes(
    *_MR,
    select="""SELECT outlet_id, date,
  CASE WHEN lag(total_orders) OVER w <> 0 THEN total_orders / lag(total_orders) OVER w - 1 END AS pct_change_1m
FROM monthly_rollup WINDOW w AS (PARTITION BY outlet_id ORDER BY date)""",
)

LATEST_CTE = """
ranked_months AS (
  SELECT *, row_number() OVER (PARTITION BY outlet_id ORDER BY date DESC) AS rn,
         max(date) OVER (PARTITION BY outlet_id) AS last_month
  FROM monthly_rollup
),
latest_values AS (
  SELECT outlet_id, max(last_month) AS last_month,
         max(total_orders) FILTER (WHERE rn = 1) AS last_1,
         max(total_orders) FILTER (WHERE rn = 2) AS last_2,
         max(total_orders) FILTER (WHERE rn = 3) AS last_3
  FROM ranked_months GROUP BY outlet_id
),
latest_same_month AS (
  SELECT outlet_id, CAST(max(last_month) + INTERVAL 1 MONTH AS DATE) AS next_month,
         arg_max(total_orders, date) FILTER (WHERE month(date) = month(last_month + INTERVAL 1 MONTH))
           AS lag_12_next
  FROM ranked_months GROUP BY outlet_id
),
tail_means AS (
  SELECT outlet_id, avg(total_orders) FILTER (WHERE rn <= 3) AS mean_last_3,
         avg(total_orders) FILTER (WHERE rn <= 6) AS mean_last_6
  FROM ranked_months GROUP BY outlet_id
)"""

LATEST_VALUES_SQL = with_ctes(*_MR, LATEST_CTE, select="SELECT * FROM latest_values")
LATEST_SAME_MONTH_SQL = with_ctes(*_MR, LATEST_CTE, select="SELECT * FROM latest_same_month")
TAIL_MEANS_SQL = with_ctes(*_MR, LATEST_CTE, select="SELECT * FROM tail_means")

MONTH_FIRST_LAST_SQL = with_ctes(
    SPINE_CTE,
    PROMOTION_CTE,
    select="""SELECT outlet_id, CAST(date_trunc('month', biz_date) AS DATE) AS month,
  arg_min(google_rating, biz_date) FILTER (WHERE google_rating IS NOT NULL) AS first_rating,
  arg_max(google_rating, biz_date) FILTER (WHERE google_rating IS NOT NULL) AS last_rating,
  arg_max(menu_item_count, biz_date) FILTER (WHERE menu_item_count IS NOT NULL) AS last_menu_item_count
FROM promotion_discount GROUP BY ALL""",
)

FESTIVAL_UPLIFT_SQL = with_ctes(
    *_DD,
    EVENT_FLAGS_CTE,
    select="""SELECT d.outlet_id,
  count(*) FILTER (WHERE e.festival_window = 1) AS window_days,
  count(*) FILTER (WHERE e.festival_window = 0) AS other_days,
  avg(d.orders) FILTER (WHERE e.festival_window = 1) AS window_mean,
  avg(d.orders) FILTER (WHERE e.festival_window = 0) AS other_mean,
  CASE WHEN avg(d.orders) FILTER (WHERE e.festival_window = 0) <> 0
       THEN avg(d.orders) FILTER (WHERE e.festival_window = 1) / avg(d.orders) FILTER (WHERE e.festival_window = 0)
  END AS uplift
FROM daily_demand d JOIN event_flags e ON e.outlet_id = d.outlet_id AND e.biz_date = d.biz_date
GROUP BY d.outlet_id""",
)

RESTRICTION_IMPACT_SQL = with_ctes(
    *_DD,
    RESTRICTION_LEVEL_CTE,
    select="""SELECT d.outlet_id, r.lockdown_level, count(*) AS days, avg(d.orders) AS mean_orders,
  avg(d.revenue) AS mean_revenue
FROM daily_demand d JOIN restriction_level r ON r.outlet_id = d.outlet_id AND r.biz_date = d.biz_date
GROUP BY ALL""",
)

RAIN_DAY_PROFILE_SQL = with_ctes(
    *_DD,
    HEAVY_RAIN_CTE,
    select="""SELECT d.outlet_id, w.heavy_rain, count(*) AS days, avg(d.orders) AS mean_orders,
  avg(w.rainfall_mm) AS mean_rainfall_mm
FROM daily_demand d JOIN spine s ON s.outlet_id = d.outlet_id AND s.biz_date = d.biz_date
JOIN heavy_rain_flag w ON lower(trim(w.city)) = s.city_key AND w.obs_date = d.biz_date
GROUP BY ALL""",
)

OUTLET_MONTH_KPIS_SQL = with_ctes(
    *_DD,
    """
om AS (
  SELECT outlet_id, CAST(date_trunc('month', biz_date) AS DATE) AS month,
         CAST(sum(orders) AS BIGINT) AS orders, sum(revenue) AS revenue
  FROM daily_demand GROUP BY ALL
)""",
    select="""SELECT a.outlet_id, a.month, a.orders, a.revenue,
  CASE WHEN a.orders <> 0 THEN a.revenue / a.orders END AS avg_bill,
  b.orders AS orders_lag_12m,
  CASE WHEN b.orders <> 0 THEN a.orders / b.orders - 1 END AS yoy_change
FROM om a LEFT JOIN om b ON b.outlet_id = a.outlet_id AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)""",
)

CHANNEL_MIX_MONTHLY_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    SPINE_CTE,
    """
channels AS (SELECT unnest(['dine_in', 'takeaway', 'delivery']) AS channel),
paid AS (
  SELECT outlet_id, channel, biz_date, count(*) AS orders, sum(total_amount) AS revenue
  FROM clean_bills WHERE status = 'PAID' GROUP BY ALL
),
cm AS (
  SELECT s.outlet_id, CAST(date_trunc('month', s.biz_date) AS DATE) AS month, c.channel,
         CAST(sum(coalesce(p.orders, 0)) AS BIGINT) AS orders, sum(coalesce(p.revenue, 0.0)) AS revenue
  FROM spine s CROSS JOIN channels c
  LEFT JOIN paid p ON p.outlet_id = s.outlet_id AND p.channel = c.channel AND p.biz_date = s.biz_date
  GROUP BY ALL
)""",
    select="""SELECT outlet_id, month, channel, orders, revenue,
  CASE WHEN sum(orders) OVER (PARTITION BY outlet_id, month) <> 0
       THEN orders / sum(orders) OVER (PARTITION BY outlet_id, month) END AS share
FROM cm""",
)

ORDER_VALUE_TREND_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    """
ov AS (
  SELECT outlet_id, CAST(date_trunc('month', biz_date) AS DATE) AS month,
         count(*) AS bills, avg(total_amount) AS mean_order_value
  FROM clean_bills WHERE status = 'PAID' AND total_amount IS NOT NULL GROUP BY ALL
)""",
    select="""SELECT a.outlet_id, a.month, a.bills, a.mean_order_value,
  b.mean_order_value AS mean_order_value_lag_12m,
  CASE WHEN b.mean_order_value <> 0 THEN a.mean_order_value / b.mean_order_value - 1 END AS yoy_change
FROM ov a LEFT JOIN ov b ON b.outlet_id = a.outlet_id AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)""",
)

REFUND_RATE_MONTHLY_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    select="""SELECT outlet_id, CAST(date_trunc('month', biz_date) AS DATE) AS month,
  count(*) AS bills,
  count(*) FILTER (WHERE status = 'PAID') AS paid_bills,
  count(*) FILTER (WHERE status = 'VOID') AS void_bills,
  count(*) FILTER (WHERE status = 'REFUND') AS refund_bills,
  coalesce(sum(total_amount) FILTER (WHERE status = 'REFUND'), 0.0) AS refund_amount,
  CAST(count(*) FILTER (WHERE status = 'VOID') AS DOUBLE) / count(*) AS void_share,
  CAST(count(*) FILTER (WHERE status = 'REFUND') AS DOUBLE) / count(*) AS refund_share
FROM clean_bills GROUP BY ALL""",
)

HOURLY_PROFILE_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    SPINE_CTE,
    """
days AS (SELECT outlet_id, isodow(biz_date) - 1 AS day_of_week, count(*) AS n_days FROM spine GROUP BY ALL),
hours AS (SELECT unnest(range(24)) AS hour),
tot AS (
  SELECT c.outlet_id, isodow(c.biz_date) - 1 AS day_of_week, hour(c.opened_at) AS hour, count(*) AS bills
  FROM clean_bills c JOIN spine s ON s.outlet_id = c.outlet_id AND s.biz_date = c.biz_date
  WHERE c.status = 'PAID' GROUP BY ALL
)""",
    select="""SELECT d.outlet_id, CAST(d.day_of_week AS INTEGER) AS day_of_week, CAST(h.hour AS INTEGER) AS hour,
  d.n_days, coalesce(t.bills, 0) AS bills, CAST(coalesce(t.bills, 0) AS DOUBLE) / d.n_days AS avg_bills
FROM days d CROSS JOIN hours h
LEFT JOIN tot t ON t.outlet_id = d.outlet_id AND t.day_of_week = d.day_of_week AND t.hour = h.hour""",
)
