"""Declared schemas of the chain's raw feeds and a reader that applies them.

Reading with a declared schema skips inference, fixes the types (timestamps are local
wall-clock time without zone, ids are 64-bit) and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "bills": (
        "bill_id long, outlet_id long, guest_id long, opened_at timestamp_ntz, channel string, "
        "status string, covers int, subtotal double, discount_amt double, tax_amt double, "
        "total_amount double, payment_method string, promo_code string, ingested_at timestamp_ntz"
    ),
    "bill_lines": (
        "bill_id long, line_no int, item_code string, quantity int, unit_price double, "
        "line_amount double, voided boolean, note string"
    ),
    "guests": (
        "guest_id long, gender string, area string, customer_segment string, "
        "is_loyalty_member string, signup_at timestamp_ntz, first_visit string, last_visit string, "
        "visits_recorded int, avg_spend double, estimated_clv double"
    ),
    "outlets": (
        "outlet_id long, outlet_code string, city string, area string, opened_on date, seats int, "
        "delivery_launch date, competitor_opened date"
    ),
    "menu_items": (
        "item_code string, item_name string, category string, is_veg boolean, list_price double, "
        "spice_level int, introduced_on date"
    ),
    "outlet_days": (
        "outlet_id long, biz_date date, staff_on_duty int, menu_item_count int, "
        "google_rating double, is_promotion_day int, discount_pct double"
    ),
    "event_days": "event_date date, kind string, event_name string, city string",
    "restrictions": (
        "restriction_id long, city string, start_date date, end_date date, level int, "
        "announced_at timestamp_ntz"
    ),
    "weather_daily": (
        "city string, obs_date date, temperature_c double, rainfall_mm double, humidity_pct double"
    ),
    "scenarios": (
        "scenario_id long, scenario_name string, promotion_days int, avg_temperature double, "
        "total_rainfall double, avg_humidity double, heavy_rain_days int, avg_order_value double, "
        "avg_staff double, avg_google_rating double, menu_item_count int, lockdown_level double"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one folder.

    >>> t = Tables(spark, "/data/chain")
    >>> t.bills.where("status = 'PAID'")
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
