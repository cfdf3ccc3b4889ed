"""Linear models of order sales on quantity with Spark ML.

The label is ``sales`` and the single feature ``quantity`` (no scaling).
Fits use the normal-equation solver: one distributed pass builds the small
Gram matrix, so the result is the exact least-squares solution rather than
an early-stopped gradient descent.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators import tables as tb
from tillflow.plans.retail import load_orders_by_day
from tillflow.session import new_work_dir
from tillflow.sources.tables import read_table


def labeled_features(df: DataFrame, label: str = "sales", features: tuple[str, ...] = ("quantity",)) -> DataFrame:
    """``label`` and a dense ``features`` vector; rows with a NULL input are left out."""
    usable = df.select(
        F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in features],
    ).dropna()
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(usable).select(
        "label", "features"
    )


def fit_linear(points: DataFrame, fit_intercept: bool = False) -> LinearRegressionModel:
    """Ordinary least squares (no regularisation) on ``label`` and ``features``."""
    return LinearRegression(
        featuresCol="features",
        labelCol="label",
        fitIntercept=fit_intercept,
        regParam=0.0,
        solver="normal",
        standardization=False,
    ).fit(points)


def predict_linear(model: LinearRegressionModel, points: DataFrame) -> DataFrame:
    return model.transform(points).select("label", "prediction")


def day_sums(orders: DataFrame) -> DataFrame:
    """What each ``order_day`` adds to the line through the origin: its rows and two sums."""
    x, y = F.col("quantity").cast("double"), F.col("sales")
    points = orders.where("order_day IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL")
    return points.groupBy("order_day").agg(F.count("*").alias("rows"), F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"))


def load_days(spark: SparkSession, sums: str, orders: DataFrame, days: list[str]) -> None:
    """Take the orders of ``days`` into the stored table ``sums``, replacing what these days added before.

    Only these days of ``orders`` are read.  The table holds one row per day.
    """
    loaded = F.col("order_day").isin(days)
    tb.rewrite_table(spark, sums, lambda stored: stored.where(~loaded).unionByName(day_sums(orders.where(loaded))))


def lines_by_day(sums: DataFrame) -> DataFrame:
    """For every day, the slope of the least-squares line through the origin over all rows up to it."""
    until = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    slope = F.try_divide(F.sum("xy").over(until), F.sum("xx").over(until))
    return sums.select("order_day", F.sum("rows").over(until).alias("rows"), slope.alias("coefficient"))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_features(read_table(spark, tables_dir, "retail_orders"))


def run_labeled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).select("label", vector_to_array("features").alias("features"))


def run_fit_sales_on_quantity(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit through the origin, save the model for later prediction, report it."""
    model = fit_linear(_points(spark, tables_dir), fit_intercept=False)
    model.write().overwrite().save(model_path or new_work_dir(spark, "fit_sales_on_quantity"))
    return spark.createDataFrame(
        [(float(model.coefficients[0]), int(model.summary.numInstances))],
        "coefficient double, rows bigint",
    )


def run_fit_sales_on_quantity_with_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fit_linear(_points(spark, tables_dir), fit_intercept=True)
    return spark.createDataFrame(
        [(float(model.coefficients[0]), float(model.intercept), int(model.summary.numInstances))],
        "slope double, intercept double, rows bigint",
    )


def run_predict_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _points(spark, tables_dir)
    return predict_linear(fit_linear(points, fit_intercept=False), points)


def run_sales_fit_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line after each order day; the days arrive by quarter, and a quarter reads its own days only."""
    orders, _ = load_orders_by_day(spark, read_table(spark, tables_dir, "retail_orders"))
    sums = tb.new_table_name(spark, "sales_fit_sums")
    tb.save_table(day_sums(spark.table(orders).limit(0)), sums)
    days = tb.partition_values(spark, orders)
    for quarter in sorted({(day[:4], (int(day[5:7]) - 1) // 3) for day in days}):
        load_days(spark, sums, spark.table(orders), [day for day in days if (day[:4], (int(day[5:7]) - 1) // 3) == quarter])
    return lines_by_day(spark.table(sums))
