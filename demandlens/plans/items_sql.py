"""DuckDB statements of what the item and guest jobs return (test-suite checks)."""

from __future__ import annotations

from demandlens.plans.demand_sql import CLEAN_BILLS_CTE, season_sql, with_ctes

LIVE_LINES_CTE = """
menu AS (
  SELECT item_code, item_name, is_veg,
    CASE lower(trim(category))
      WHEN 'beverage' THEN 'Beverage' WHEN 'bread' THEN 'Bread' WHEN 'dessert' THEN 'Dessert'
      WHEN 'main course' THEN 'Main Course' WHEN 'side' THEN 'Side' WHEN 'starter' THEN 'Starter'
      WHEN 'thali' THEN 'Thali' ELSE trim(category) END AS category
  FROM menu_items
),
live_lines AS (
  SELECT l.bill_id, b.outlet_id, b.biz_date, m.item_code, l.quantity, l.line_amount
  FROM (SELECT DISTINCT * FROM bill_lines) l
  JOIN clean_bills b ON b.bill_id = l.bill_id AND b.status = 'PAID'
  JOIN menu m ON m.item_code = upper(trim(l.item_code))
  WHERE NOT l.voided
)"""

_L = (CLEAN_BILLS_CTE, LIVE_LINES_CTE)

ITEM_PERFORMANCE_SQL = with_ctes(
    *_L,
    select="""SELECT m.item_code, m.item_name,
  CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS total_quantity,
  coalesce(sum(l.line_amount), 0.0) AS total_revenue,
  count(DISTINCT l.bill_id) AS total_orders,
  CASE WHEN coalesce(sum(l.quantity), 0) <> 0 THEN coalesce(sum(l.line_amount), 0.0) / sum(l.quantity) END
    AS avg_price,
  m.category, m.is_veg
FROM menu m LEFT JOIN live_lines l ON l.item_code = m.item_code
GROUP BY m.item_code, m.item_name, m.category, m.is_veg""",
)

TOP_ITEMS_PER_OUTLET_SQL = with_ctes(
    *_L,
    select="""SELECT outlet_id, CAST(rank AS INT) AS rank, item_code, revenue FROM (
  SELECT outlet_id, item_code, sum(line_amount) AS revenue,
         row_number() OVER (PARTITION BY outlet_id ORDER BY sum(line_amount) DESC, item_code) AS rank
  FROM live_lines GROUP BY outlet_id, item_code
) WHERE rank <= 15""",
)

CATEGORY_SEASON_SHARE_SQL = with_ctes(
    *_L,
    select=f"""SELECT category, season, revenue, quantity,
  CASE WHEN sum(revenue) OVER (PARTITION BY season) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY season) END
    AS share
FROM (
  SELECT m.category, {season_sql('l.biz_date')} AS season, sum(l.line_amount) AS revenue,
         CAST(sum(l.quantity) AS BIGINT) AS quantity
  FROM live_lines l JOIN menu m USING (item_code) GROUP BY ALL
)""",
)

ITEM_MONTHLY_TREND_SQL = with_ctes(
    *_L,
    """
months AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE)
    AS month
),
agg AS (
  SELECT item_code, CAST(date_trunc('month', biz_date) AS DATE) AS month,
         CAST(sum(quantity) AS BIGINT) AS quantity, sum(line_amount) AS revenue
  FROM live_lines GROUP BY ALL
),
filled AS (
  SELECT m.item_code, s.month, CAST(coalesce(a.quantity, 0) AS BIGINT) AS quantity,
         coalesce(a.revenue, 0.0) AS revenue
  FROM menu_items m CROSS JOIN months s
  LEFT JOIN agg a ON a.item_code = m.item_code AND a.month = s.month
)""",
    select="""SELECT item_code, month, quantity, revenue,
  lag(quantity, 12) OVER w AS quantity_lag_12m,
  CASE WHEN lag(quantity, 12) OVER w <> 0 THEN quantity / lag(quantity, 12) OVER w - 1 END AS yoy_change
FROM filled WINDOW w AS (PARTITION BY item_code ORDER BY month)""",
)

DISTINCT_MENU_NAMES_SQL = """SELECT DISTINCT item_name FROM menu_items
WHERE item_code IN (SELECT upper(trim(item_code)) FROM bill_lines) AND item_name IS NOT NULL"""

CATEGORY_CODES_SQL = """SELECT item_name, CAST(row_number() OVER (ORDER BY item_name) - 1 AS INT) AS code
FROM (SELECT DISTINCT item_name FROM menu_items WHERE item_name IS NOT NULL)"""

CUSTOMER_SUMMARY_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    select="""SELECT g.guest_id, min(b.opened_at) AS first_bill_at, max(b.opened_at) AS last_bill_at,
  count(b.bill_id) AS bill_count, coalesce(sum(b.total_amount), 0.0) AS total_spend,
  count(DISTINCT b.outlet_id) AS outlets_visited, g.customer_segment, g.is_loyalty_member
FROM guests g LEFT JOIN clean_bills b ON b.guest_id = g.guest_id AND b.status = 'PAID'
GROUP BY g.guest_id, g.customer_segment, g.is_loyalty_member""",
)

HASH_SPLIT_SQL = """SELECT guest_id,
  CAST(('0x' || substr(md5('42:' || CAST(guest_id AS VARCHAR)), 1, 13))::UBIGINT AS DOUBLE) / 4503599627370496.0 AS u,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(guest_id AS VARCHAR)), 1, 13))::UBIGINT AS DOUBLE)
            / 4503599627370496.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM guests"""

VISIT_PARSE_CTE = r"""
visit_parse AS (
  SELECT guest_id,
    CASE WHEN regexp_full_match(trim(first_visit), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(replace(trim(first_visit), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END
      AS first_visit_at,
    CASE WHEN regexp_full_match(trim(last_visit), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(replace(trim(last_visit), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END
      AS last_visit_at
  FROM guests
)"""

GUEST_VISIT_PARSE_SQL = with_ctes(
    VISIT_PARSE_CTE,
    select="""SELECT guest_id, first_visit_at, last_visit_at,
  first_visit_at IS NOT NULL AND last_visit_at IS NOT NULL AS parse_ok FROM visit_parse""",
)

TENURE_RECENCY_SQL = with_ctes(
    VISIT_PARSE_CTE,
    select="""SELECT guest_id,
  CAST(floor(date_diff('second', first_visit_at, last_visit_at) / 86400.0) AS INT) AS customer_age_days,
  CAST(floor(date_diff('second', last_visit_at, TIMESTAMP '2025-01-01 00:00:00') / 86400.0) AS INT)
    AS days_since_last_visit
FROM visit_parse""",
)

GUEST_COHORT_RETENTION_SQL = with_ctes(
    CLEAN_BILLS_CTE,
    """
active AS (
  SELECT DISTINCT guest_id, CAST(date_trunc('month', biz_date) AS DATE) AS month
  FROM clean_bills WHERE status = 'PAID' AND guest_id IS NOT NULL
),
firsts AS (SELECT guest_id, min(month) AS cohort FROM active GROUP BY guest_id),
sizes AS (SELECT cohort, count(*) AS cohort_guests FROM firsts GROUP BY cohort),
offs AS (SELECT unnest([1, 3, 6]) AS months_since),
ret AS (
  SELECT f.cohort,
         (year(a.month) * 12 + month(a.month)) - (year(f.cohort) * 12 + month(f.cohort)) AS months_since,
         count(*) AS retained
  FROM active a JOIN firsts f USING (guest_id) GROUP BY ALL
),
last AS (SELECT max(month) AS last_month FROM active)""",
    select="""SELECT s.cohort, CAST(o.months_since AS INTEGER) AS months_since, s.cohort_guests,
  coalesce(r.retained, 0) AS retained_guests,
  CASE WHEN CAST(s.cohort + to_months(o.months_since) AS DATE) <= l.last_month
       THEN CAST(coalesce(r.retained, 0) AS DOUBLE) / s.cohort_guests END AS retention
FROM sizes s CROSS JOIN offs o CROSS JOIN last l
LEFT JOIN ret r ON r.cohort = s.cohort AND r.months_since = o.months_since""",
)

CATEGORY_MIX_PER_BILL_SQL = with_ctes(
    *_L,
    """
cat AS (
  SELECT DISTINCT l.bill_id, l.outlet_id, CAST(date_trunc('month', l.biz_date) AS DATE) AS month, m.category
  FROM live_lines l JOIN menu m ON m.item_code = l.item_code
),
tot AS (SELECT outlet_id, month, count(DISTINCT bill_id) AS month_bills FROM cat GROUP BY ALL)""",
    select="""SELECT c.outlet_id, c.month, c.category, count(*) AS bills, t.month_bills,
  CAST(count(*) AS DOUBLE) / t.month_bills AS share
FROM cat c JOIN tot t ON t.outlet_id = c.outlet_id AND t.month = c.month
GROUP BY c.outlet_id, c.month, c.category, t.month_bills""",
)
