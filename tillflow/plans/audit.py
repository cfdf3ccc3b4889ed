"""Questions that auditors ask of the tills, as SQL over named inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.views import sql_steps
from tillflow.plans.pos import item_records, surviving_items
from tillflow.sources.tables import read_table

#: Asked of all items first and of the surviving ones later.
ADDED_BY_CASHIER = """
    SELECT store_num, emp_num, count(*) AS additions, sum(CAST(amount AS DECIMAL(18, 2))) AS amount
    FROM {items} WHERE add_remove_flag = 1 GROUP BY store_num, emp_num"""

CASHIER_VOIDS = """
    WITH cashiers AS (
        SELECT a.store_num, a.emp_num, a.additions, a.additions - coalesce(k.additions, 0) AS voided,
               a.amount - coalesce(k.amount, 0) AS voided_amount
        FROM {added} a LEFT JOIN {kept} k ON a.store_num = k.store_num AND a.emp_num = k.emp_num),
    stores AS (
        SELECT store_num, sum(additions) AS additions, sum(voided) AS voided FROM cashiers GROUP BY store_num)
    SELECT c.store_num, c.emp_num, c.additions, c.voided, CAST(c.voided_amount AS DECIMAL(18, 2)) AS voided_amount,
           c.voided / c.additions AS void_rate, s.voided / s.additions AS store_rate,
           CAST(c.voided AS DECIMAL(15, 0)) * s.additions > :factor * CAST(s.voided AS DECIMAL(15, 0)) * c.additions AS flagged
    FROM cashiers c JOIN stores s ON c.store_num = s.store_num"""

STEPS = (
    ("added", ADDED_BY_CASHIER),
    ("items", "SELECT * FROM {surviving}"),
    ("kept", ADDED_BY_CASHIER),
    ("report", CASHIER_VOIDS),
)


def cashier_voids(log: DataFrame, factor: int | Decimal = 2) -> DataFrame:
    """How often each cashier's additions are voided, and whether that is over ``factor`` times their store's rate."""
    return sql_steps(log.sparkSession, STEPS, {"factor": factor}, items=item_records(log), surviving=surviving_items(log))


def run_cashier_voids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cashier_voids(read_table(spark, tables_dir, "pos_log"))
