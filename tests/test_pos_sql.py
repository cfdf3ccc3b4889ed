"""POS jobs against independent DuckDB statements, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_bag, duckdb_rows
from tillflow.plans import audit, pos, products
from tillflow.plans.sql import pos as sql

CASES = [
    (pos.run_item_records, sql.ITEM_RECORDS_SQL, ()),
    (pos.run_promotion_records, sql.PROMOTION_RECORDS_SQL, ()),
    (pos.run_loyalty_records, sql.LOYALTY_RECORDS_SQL, ()),
    (pos.run_billing_records, sql.BILLING_RECORDS_SQL, ()),
    (pos.run_rejected_lines, sql.REJECTED_LINES_SQL, ("reason",)),
    (pos.run_cancel_voids, sql.CANCEL_VOIDS_SQL, ()),
    (pos.run_net_line_amounts, sql.NET_LINE_AMOUNTS_SQL, ()),
    (pos.run_transaction_ids, sql.TRANSACTION_IDS_SQL, ()),
    (pos.run_store_lane_ids, sql.STORE_LANE_IDS_SQL, ()),
    (pos.build_fact, sql.SALES_FACT_SQL, ()),
    (pos.run_store_daily_sales, sql.STORE_DAILY_SALES_SQL, ()),
    (pos.run_loyalty_member_sales, sql.LOYALTY_MEMBER_SALES_SQL, ()),
    (pos.run_late_arrivals, sql.LATE_ARRIVALS_SQL, ()),
    (pos.run_store_open_dates, sql.STORE_OPEN_DATES_SQL, ()),
    (pos.run_extend_product_dimension, sql.ASSIGN_PRODUCT_IDS_SQL, ()),
    (products.run_grow_product_register, sql.PRODUCT_REGISTER_SQL, ()),
    (audit.run_cashier_voids, sql.CASHIER_VOIDS_SQL, ()),
    (pos.run_last_week_sales, sql.LAST_WEEK_SALES_SQL, ()),
]


@pytest.mark.parametrize("job,statement,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_pos_job_matches_sql(spark, request, folder, job, statement, ignore):
    tables = request.getfixturevalue(folder)
    assert_same_bag(job(spark, tables), duckdb_rows(statement, tables), ignore=ignore)
