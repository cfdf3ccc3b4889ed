"""Web-shop access logs: hits per day and status, unique clients, compressed archives.

Lines are in combined log format::

    IP - - [dd/Mon/yyyy:HH:mm:ss +zone] "METHOD PATH HTTP/1.1" STATUS BYTES "-" "AGENT"

A line's day is the text after its first ``[`` up to the next ``:``, kept as
written; the line is readable when that text has the form ``dd/Mon/yyyy``
with an English month abbreviation.  The time zone is not applied.  Every
count is a native aggregate with a map-side partial step, so a hot day or
client is combined before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.scripts import map_reduce_rows, python_command, transform_rows
from tillflow.scripts import script_path
from tillflow.session import new_work_dir, session_conf
from tillflow.sources.tables import read_table

# English month abbreviations in calendar order, as access logs write them.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

DAY_FORM = r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}\z"


def log_day(line: Column) -> Column:
    """The day text of a log line, or NULL when the line is unreadable."""
    day = F.regexp_extract(line, r"^[^\[]*\[([^:]*):", 1)
    return F.when(day.rlike(DAY_FORM), day)


def client_address(line: Column) -> Column:
    """Text before the first space (IPv4 or IPv6 client address)."""
    return F.substring_index(line, " ", 1)


def status_code(line: Column) -> Column:
    """The three digits after the second double quote and one space, else NULL."""
    code = F.regexp_extract(line, r'^[^"]*"[^"]*" ([0-9]{3})', 1)
    return F.when(code != "", code.cast("int"))


def _month_number(day: Column) -> Column:
    numbers = F.create_map(*[x for i, m in enumerate(MONTHS, start=1) for x in (F.lit(m), F.lit(f"{i:02d}"))])
    return F.element_at(numbers, F.substring(day, 4, 3))


def day_folder(day: Column) -> Column:
    """``dd/Mon/yyyy`` rewritten as ``yyyyMMdd`` (text rearrangement, no calendar check)."""
    return F.concat(F.substring(day, 8, 4), _month_number(day), F.substring(day, 1, 2))


#: Time of a request up to the day, its parts after that, and the zone's offset.
REQUEST_TIME = DAY_FORM.removesuffix(r"\z") + r":([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) ([+-])(0[0-9]|1[0-7]|18(?=00))([0-5][0-9])\z"
#: Seconds without a request that end a visit.
VISIT_BREAK = 1800


def request_second(line: Column) -> Column:
    """Seconds from 1970 in UTC to the time in the line's first square brackets; NULL if it isn't a real time."""
    text = F.regexp_extract(line, r"^[^\[]*+\[([^\]]*+)\]", 1)

    def part(group: int) -> Column:
        return F.regexp_extract(text, REQUEST_TIME, group).cast("int")

    day = F.unix_date(F.try_to_date(F.concat_ws("-", F.substring(text, 8, 4), _month_number(text), F.substring(text, 1, 2)), "yyyy-MM-dd"))
    offset = (part(6) * 3600 + part(7) * 60) * F.when(F.regexp_extract(text, REQUEST_TIME, 5) == "-", -1).otherwise(1)
    return F.when(text.rlike(REQUEST_TIME), day * F.lit(86400).cast("bigint") + part(2) * 3600 + part(3) * 60 + part(4) - offset)


def _utc_text(second: Column) -> Column:
    rest = F.pmod(second, F.lit(86400)).cast("int")
    day = F.date_from_unix_date(F.floor(second / 86400).cast("int"))
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"), (rest / 3600).cast("int"), (rest / 60 % 60).cast("int"), rest % 60)


def web_visits(lines: DataFrame) -> DataFrame:
    """Requests of one client without a break of more than half an hour, on all servers together.

    Requests within one half hour of the clock always belong together, so they are
    counted there first: a client then has a row per half hour, however busy it is.
    """
    requests = lines.select(client_address(F.col("line")).alias("client"), request_second(F.col("line")).alias("at"))
    spans = requests.where("client <> '' AND at IS NOT NULL").groupBy("client", F.floor(F.col("at") / VISIT_BREAK).alias("span"))
    spans = spans.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("requests"))
    order = Window.partitionBy("client").orderBy("span")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > VISIT_BREAK, F.lit(True))
    visits = spans.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order)).groupBy("client", "visit")
    visits = visits.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
    return visits.select("client", _utc_text(F.col("first")).alias("started"), _utc_text(F.col("last")).alias("ended"), "requests")


def daily_hits(lines: DataFrame) -> DataFrame:
    """Readable lines per day, every repeat counted."""
    return (
        lines.select(log_day(F.col("line")).alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def hits_by_status(lines: DataFrame) -> DataFrame:
    """Readable lines per day and HTTP status (NULL when the status is not three digits)."""
    return (
        lines.select(log_day(F.col("line")).alias("day"), status_code(F.col("line")).alias("status"))
        .filter(F.col("day").isNotNull())
        .groupBy("day", "status")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def approx_daily_unique_clients(lines: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimate of distinct client addresses per day from mergeable HLL sketches.

    DataSketches HLL keeps exact coupon lists while a day has few clients
    and switches to ``2**lg_config_k`` registers (about 1.6% standard error
    at 12) beyond that.  Sketches merge map-side, so a busy day or a client
    sending a large share of requests costs one small sketch per task.
    """
    return (
        lines.select(log_day(F.col("line")).alias("day"), client_address(F.col("line")).alias("client"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_config_k)).cast("double").alias("clients"))
    )


@dataclass
class DailyHitsRun:
    hits: DataFrame
    unreadable_lines: int


def write_daily_hits(lines: DataFrame, out_path: str) -> DailyHitsRun:
    """Count hits per day, write them as tab-separated text (replacing old output).

    One aggregation yields both the per-day counts and the unreadable-line
    count (the NULL-day group); it is tiny (one row per day) and cached for
    the two uses.
    """
    spark = lines.sparkSession
    counts = (
        lines.select(log_day(F.col("line")).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("hits"))
        .cache()
    )
    counts.filter(F.col("day").isNotNull()).coalesce(1).write.mode("overwrite").csv(out_path, sep="\t")
    bad = counts.filter(F.col("day").isNull()).select("hits").collect()
    counts.unpersist()
    hits = spark.read.schema("day STRING, hits BIGINT").csv(out_path, sep="\t")
    return DailyHitsRun(hits=hits, unreadable_lines=bad[0]["hits"] if bad else 0)


def archive_logs(log: DataFrame, root: str) -> int:
    """Archive readable lines as gzip text under ``day=yyyyMMdd/server=...`` folders.

    Dynamic partition overwrite replaces exactly the (day, server) folders
    present in ``log`` and never appends, so reruns are idempotent and other
    days stay as they were.  Returns the number of unreadable lines left out.
    """
    tagged = log.select(
        "server", "line", log_day(F.col("line")).alias("_day")
    ).withColumn("day", day_folder(F.col("_day")))
    readable = tagged.filter(F.col("_day").isNotNull())
    (
        readable.select(F.col("line").alias("value"), "day", "server")
        .hint("rebalance", "day", "server")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("day", "server")
        .text(root)
    )
    return tagged.filter(F.col("_day").isNull()).count()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived lines with their folder day (text ``yyyyMMdd``) and server."""
    with session_conf(spark, **{"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}):
        archived = spark.read.text(root)
    return archived.select("day", "server", F.col("value").alias("line"))


def map_reduce_daily_hits(lines: DataFrame) -> DataFrame:
    """Daily hits computed by a user mapper and reducer program (with a combiner)."""
    return map_reduce_rows(
        lines,
        mapper=python_command(script_path("hit_day_mapper.py")),
        reducer=python_command(script_path("sum_by_key_reducer.py")),
        columns=["line"],
        key="day",
        map_schema="day STRING, hit_count BIGINT",
        reduce_schema="day STRING, hit_count BIGINT",
    )


def run_daily_web_hits(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Hits per day, stored in ``hits/``, and the number of unreadable lines, in ``unreadable/``."""
    out_path = out_path or new_work_dir(spark, "daily_web_hits")
    run = write_daily_hits(read_table(spark, tables_dir, "access_log"), f"{out_path}/hits")
    report = spark.range(1).select(F.lit(run.unreadable_lines).cast("bigint").alias("unreadable_lines"))
    report.write.mode("overwrite").json(f"{out_path}/unreadable")
    return run.hits


def run_hits_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits_by_status(read_table(spark, tables_dir, "access_log"))


def run_approx_daily_unique_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_unique_clients(read_table(spark, tables_dir, "access_log"))


def run_archive_access_logs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "archive_access_logs")
    archive_logs(read_table(spark, tables_dir, "access_log"), root)
    return read_archive(spark, root)


def run_map_reduce_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_reduce_daily_hits(read_table(spark, tables_dir, "access_log"))


def run_transform_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows streamed through a user program that normalises the order day."""
    orders = read_table(spark, tables_dir, "retail_orders")
    return transform_rows(
        orders,
        python_command(script_path("order_day_mapper.py")),
        ["row_id", "order_id", "order_date"],
        "row_id BIGINT, order_id STRING, order_day STRING",
    )


def run_web_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_visits(read_table(spark, tables_dir, "access_log"))
