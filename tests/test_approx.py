"""Approximate reports stay within their stated bounds (checked against exact values)."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duckdb_rows
from tillflow.plans import pos
from tillflow.plans.sql.pos import CANCEL_VOIDS_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_basket_quantiles_within_rank_bounds(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.store_num: r for r in pos.run_approx_basket_quantiles(spark, folder).collect()}
    baskets = duckdb_rows(
        f"""WITH v AS ({CANCEL_VOIDS_SQL})
        SELECT store_num, list(value) AS vals FROM (
          SELECT store_num, sum(amount - discount) AS value FROM v GROUP BY tx_date, store_num, lane, trans_seq)
        GROUP BY store_num""",
        folder,
    )
    assert set(got) == set(baskets.store_num)
    for store, vals in zip(baskets.store_num, baskets.vals):
        vals = list(vals)
        row = got[store]
        assert row.baskets == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            smaller = sum(1 for x in vals if x < v - 1e-9)
            not_above = sum(1 for x in vals if x <= v + 1e-9)
            assert smaller <= (q + 0.01) * len(vals) and not_above >= (q - 0.01) * len(vals)
