"""Every query that SQL can state exactly must return the same rows as its SQL statement
run by DuckDB over the same Parquet tables - on the smallest tables and on the copy with
nulls, repeated rows and repeated keys."""

import os

import pytest

from demandlens.plans import (
    demand,
    demand_sql,
    forecasting_sql,
    items,
    items_sql,
    reports,
)
from tests.compare import assert_same
STATEMENTS = (demand_sql, forecasting_sql, items_sql)


def _statement(name):
    for mod in STATEMENTS:
        sql = getattr(mod, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    raise LookupError(name)


def test_csv_export_is_identity(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    back = reports.run_monthly_table_csv_export(spark, root)
    original = demand.run_monthly_feature_table(spark, root)
    assert back.columns == original.columns
    # A CSV read marks every column nullable; names and types must survive.
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in original.schema]
    assert_same(back, root, demand_sql.MONTHLY_FEATURE_TABLE_SQL)
