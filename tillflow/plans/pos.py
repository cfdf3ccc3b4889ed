"""Point-of-sale till logs: typed records, quarantine, void cancellation and the sales fact.

A till uploads one headerless CSV file per store, lane, day and upload; each
line is stored as ``(source_file, line_no, line)``.  The second field of a
line is a record tag that selects its layout:

=====  =====================================================================
``TT`` item: trans_seq, TT, scan_seq, product_code, amount, discount,
       add_remove_flag, store_num, emp_num, lane, ts  (exactly 11 fields)
``PP`` promotion: trans_seq, PP, promotion_code, store_num, emp_num, lane, ts
``LL`` loyalty card: trans_seq, LL, card_no, store_num, emp_num, lane, ts
``BB`` billing: trans_seq, BB, CASH, total, change | CARD, masked, total, ...
``CC`` cash door, ``PS`` till start, ``PO`` till off: ignored by the fact
=====  =====================================================================

Lines are split on every comma with no quoting or trimming; integer, number
and timestamp fields must be written exactly as such (see
:mod:`tillflow.functions.parsing`).  A line that cannot be typed is never
dropped silently: it lands in the rejects with a reason.

A transaction is ``(date of ts, store_num, lane, trans_seq)``; its 19-digit
``tx_id`` is built from the date, the store's ``store_id``, the lane and the
sequence.

Physical plan of the fact:

1. one scan with a tag pre-filter for all record kinds; copies removed by a hash
   aggregate on the raw columns (map-side partial step, so even a huge group of
   copies collapses before the shuffle);
2. split + type once per line (whole-stage generated), store lookup by
   broadcast (size checked) -> ``tx_id``;
3. hash-partition items on ``tx_id``; void cancellation (one window on
   ``tx_id, product_code``) runs inside that partitioning;
4. product lookup by broadcast; promotion and loyalty lines, shuffled on
   ``tx_id`` only (they are a few percent of the log), join without moving
   the items again;
5. write partitioned by ``tx_date`` after a rebalance, so each task writes
   few dates and AQE sizes the files.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.ids import store_lane_id, transaction_id
from tillflow.functions.parsing import (
    field,
    minute_timestamp,
    strict_double,
    strict_int,
    two_layout_date,
)
from tillflow.operators.ids import dense_ids_in_order
from tillflow.operators.voids import cancel_voids, net_amounts
from tillflow.session import listing_parallelism, new_work_dir, reliable_checkpoint, spread_input
from tillflow.sources.tables import read_table

# Record tags a till writes; any other text in field 2 makes the line unreadable.
KNOWN_TAGS = ["TT", "PP", "LL", "BB", "CC", "PS", "PO"]

LINE_KEY = ["source_file", "line_no", "line"]
TX_KEY = ["tx_date", "store_num", "lane", "trans_seq"]

FACT_COLUMNS = [
    "tx_id",
    "store_id",
    "product_id",
    "loyalty_member_num",
    "promo_code_id",
    "emp_id",
    "discount_amt",
    "qty",
    "tx_date",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("loyalty_member_num", T.LongType()),
        T.StructField("promo_code_id", T.LongType()),
        T.StructField("emp_id", T.IntegerType()),
        T.StructField("discount_amt", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("tx_date", T.StringType()),
    ]
)

REJECT_COLUMNS = ["source_file", "line_no", "line", "reason"]


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------


def _f(i: int) -> Column:
    return field(F.col("_fields"), i)


# Fields that are typed, and the tags of the records that have them there.
INTEGER_FIELDS = {1: "TT PP LL BB", 3: "TT", 5: "PP LL", 6: "PP LL", 7: "TT BB", 8: "BB", 9: "TT", 10: "TT"}
NUMBER_FIELDS = {4: "BB", 5: "TT BB", 6: "TT"}
TIME_FIELDS = {7: "PP LL", 9: "BB", 11: "TT"}


def _typed_candidates() -> Column:
    """Every typed field that the line's record layout needs, parsed once per line; others are NULL."""

    def of(tags: str, value: Column) -> Column:
        return F.when(_f(2).isin(tags.split()), value)

    return F.struct(
        _f(2).alias("_tag"),
        F.size("_fields").alias("_n_fields"),
        *[of(tags, strict_int(_f(i))).alias(f"_i{i}") for i, tags in INTEGER_FIELDS.items()],
        *[of(tags, strict_double(_f(i))).alias(f"_d{i}") for i, tags in NUMBER_FIELDS.items()],
        *[of(tags, minute_timestamp(_f(i)).isNotNull()).alias(f"_t{i}") for i, tags in TIME_FIELDS.items()],
    )


def _present(*names: str) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def _item_reason() -> Column:
    n = F.col("_n_fields")
    return (
        F.when(n != 11, F.lit("item record needs exactly 11 fields"))
        .when(~_present("_i1", "_i3", "_i7", "_i9", "_i10"), F.lit("item integer field unreadable"))
        .when(~_present("_d5", "_d6"), F.lit("item amount or discount unreadable"))
        .when(~F.col("_t11"), F.lit("item timestamp unreadable"))
    )


def _short_record_reason(kind: str) -> Column:
    n = F.col("_n_fields")
    return (
        F.when(n < 7, F.lit(f"{kind} record needs at least 7 fields"))
        .when(~_present("_i1", "_i5", "_i6"), F.lit(f"{kind} integer field unreadable"))
        .when(~F.col("_t7"), F.lit(f"{kind} timestamp unreadable"))
    )


def distinct_lines(log: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """Log rows identical in all three columns, once; optionally only lines of ``tags``.

    A hash aggregate on the three raw columns: copies collapse map-side
    before the shuffle (however many copies a line has), and the shuffle
    spreads the following parse over all tasks.  The tag test is a cheap
    text test on the raw line, applied before the shuffle.
    """
    raw = log.select(*LINE_KEY)
    if tags is not None:
        raw = raw.filter(F.split_part(F.col("line"), F.lit(","), F.lit(2)).isin(tags))
    return raw.dropDuplicates()


def distinct_lines_by_tag(log: DataFrame, *tags: str) -> list[DataFrame]:
    """Distinct lines of each of ``tags``, all from one scan and one shuffle of the log.

    The tag comes out of a one-row generator: filters on it stay above the shuffle,
    which is thus the same for all parts and runs once.
    """
    lines = distinct_lines(log, list(tags))
    tag = F.struct(F.split_part(F.col("line"), F.lit(","), F.lit(2)).alias("_of"))
    tagged = lines.select(*LINE_KEY, F.inline(F.array(tag)))
    return [tagged.filter(F.col("_of") == t).select(*LINE_KEY) for t in tags]


def classify_lines(log: DataFrame, tags: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Distinct lines, split and typed once, with ``_tag``, typed candidates and ``reason``.

    ``reason`` is NULL for lines that are readable (or carry a tag the jobs
    ignore) and a short text for lines to quarantine.  With ``tags``, only
    lines whose second field is one of them are parsed.

    The typed candidates are produced by a one-row generator: filters on
    them (``reason IS NULL``) cannot be pushed beneath it, so Catalyst never
    copies the parse into each predicate.  ``distinct=False`` classifies every
    row where it is read (no shuffle), for callers that keep only a few rows.
    """
    if distinct:
        return typed_lines(distinct_lines(log, tags))
    raw = log.select(*LINE_KEY)
    if tags is not None:
        raw = raw.filter(F.split_part(F.col("line"), F.lit(","), F.lit(2)).isin(tags))
    return typed_lines(spread_input(raw))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Each of ``lines`` split and typed, see :func:`classify_lines`."""
    split = lines.withColumn("_fields", F.split(F.col("line"), ",", -1))
    typed = split.select(*LINE_KEY, "_fields", F.inline(F.array(_typed_candidates())))
    tag = F.col("_tag")
    reason = (
        F.when(tag.isNull() | ~tag.isin(KNOWN_TAGS), F.lit("unknown record tag"))
        .when(tag == "TT", _item_reason())
        .when(tag == "PP", _short_record_reason("promotion"))
        .when(tag == "LL", _short_record_reason("loyalty"))
    )
    return typed.withColumn("reason", reason)


def _readable(classified: DataFrame, tag: str) -> DataFrame:
    return classified.filter((F.col("_tag") == tag) & F.col("reason").isNull())


def _item_values() -> dict[str, Column]:
    return {
        "trans_seq": F.col("_i1"),
        "trans_code": F.col("_tag"),
        "scan_seq": F.col("_i3"),
        "product_code": _f(4),
        "amount": F.col("_d5"),
        "discount": F.col("_d6"),
        "add_remove_flag": F.col("_i7"),
        "store_num": _f(8),
        "emp_num": F.col("_i9"),
        "lane": F.col("_i10"),
        "ts": _f(11),
    }


def _short_record_values(code_name: str, emp_name: str) -> dict[str, Column]:
    return {
        "trans_seq": F.col("_i1"),
        "trans_code": F.col("_tag"),
        code_name: _f(3),
        "store_num": _f(4),
        emp_name: F.col("_i5"),
        "lane": F.col("_i6"),
        "ts": _f(7),
    }


def _typed(classified: DataFrame, tag: str, values: dict[str, Column]) -> DataFrame:
    return _readable(classified, tag).select(*LINE_KEY, *[col.alias(name) for name, col in values.items()])


def _typed_items(classified: DataFrame) -> DataFrame:
    return _typed(classified, "TT", _item_values())


def _typed_promotions(classified: DataFrame) -> DataFrame:
    return _typed(classified, "PP", _short_record_values("promotion_code", "pos_emp_num"))


def _typed_cards(classified: DataFrame) -> DataFrame:
    return _typed(classified, "LL", _short_record_values("loyalty_card_no", "pos_emp_num"))


def item_lines(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed TT records, one row per distinct log row (per log row with ``distinct=False``)."""
    return _typed_items(classify_lines(log, ["TT"], distinct))


def promotion_lines(log: DataFrame) -> DataFrame:
    """Typed PP records; fields after the seventh are ignored."""
    return _typed_promotions(classify_lines(log, ["PP"]))


def loyalty_lines(log: DataFrame) -> DataFrame:
    """Typed LL records; the card number stays text."""
    return _typed_cards(classify_lines(log, ["LL"]))


def _without_line(df: DataFrame) -> DataFrame:
    return df.drop("line")


ITEM_RECORD_COLUMNS = [
    "source_file", "line_no", "trans_seq", "trans_code", "scan_seq", "product_code",
    "amount", "discount", "add_remove_flag", "store_num", "emp_num", "lane", "ts",
]


def item_records(log: DataFrame) -> DataFrame:
    """One row per distinct readable TT line, typed."""
    return _without_line(item_lines(log)).select(*ITEM_RECORD_COLUMNS)


def promotion_records(log: DataFrame) -> DataFrame:
    """One row per distinct readable PP line, typed; several per transaction are kept."""
    return _without_line(promotion_lines(log)).select(
        "source_file", "line_no", "trans_seq", "trans_code", "promotion_code",
        "store_num", "pos_emp_num", "lane", "ts",
    )


def loyalty_records(log: DataFrame) -> DataFrame:
    """One row per distinct readable LL line, typed."""
    return _without_line(loyalty_lines(log)).select(
        "source_file", "line_no", "trans_seq", "trans_code", "loyalty_card_no",
        "store_num", "pos_emp_num", "lane", "ts",
    )


def billing_records(log: DataFrame) -> DataFrame:
    """Typed BB records (cash or card), one row per distinct readable line.

    CASH lines carry total and change; CARD lines a masked card number and the
    total.  Money is ``decimal(12,2)`` rounded half up.  Other BB lines are
    left out (billing lines are informational and never quarantined).
    """
    split = classify_lines(log, ["BB"])
    method = _f(3)
    cash = method == "CASH"
    card = method == "CARD"
    n4, n5 = F.col("_d4"), F.col("_d5")
    ok = (
        (F.col("_n_fields") >= 9)
        & (cash | card)
        & _present("_i1", "_i7", "_i8")
        & F.col("_t9")
        & F.when(cash, n4.isNotNull() & n5.isNotNull()).otherwise(n5.isNotNull())
    )
    money = "decimal(12,2)"
    typed = split.filter(ok).select(
        *LINE_KEY,
        F.col("_i1").alias("trans_seq"),
        method.alias("method"),
        F.when(cash, n4).otherwise(n5).try_cast(money).alias("total"),
        F.when(cash, n5.try_cast(money)).alias("change"),
        F.when(card, _f(4)).alias("masked_card"),
        _f(6).alias("store_num"),
        F.col("_i7").alias("emp_num"),
        F.col("_i8").alias("lane"),
        _f(9).alias("ts"),
    )
    return _without_line(typed)


def rejected_lines(log: DataFrame) -> DataFrame:
    """Quarantine: every distinct line that is unreadable, with a reason.

    Unknown tags (empty lines included) and TT/PP/LL lines breaking their
    record rule.  BB, CC, PS and PO lines are never rejected.  Lines are
    classified where they are read; only the rejected ones are deduplicated,
    so the log itself is never shuffled for the quarantine.
    """
    rejected = classify_lines(log, distinct=False).filter(F.col("reason").isNotNull())
    return rejected.select(*REJECT_COLUMNS).dropDuplicates(LINE_KEY)


# ---------------------------------------------------------------------------
# Transactions, voids and nets
# ---------------------------------------------------------------------------


def _with_tx_date(df: DataFrame) -> DataFrame:
    return df.withColumn("tx_date", F.substring("ts", 1, 10))


def distinct_items_by_transaction(log: DataFrame) -> DataFrame:
    """Readable TT lines (copies removed) with ``tx_date``."""
    return _with_tx_date(item_lines(log)).drop("line")


VOID_ORDER = ["scan_seq", "source_file", "line_no"]


def surviving_items(log: DataFrame) -> DataFrame:
    """Additions left after void cancellation, per transaction and product code."""
    return cancel_voids(
        distinct_items_by_transaction(log),
        keys=[*TX_KEY, "product_code"],
        order=VOID_ORDER,
    )


CANCEL_VOIDS_COLUMNS = [
    "source_file", "line_no", "tx_date", "store_num", "lane", "trans_seq",
    "product_code", "scan_seq", "amount", "discount", "emp_num", "ts",
]


def cancelled_voids_report(log: DataFrame) -> DataFrame:
    """Surviving additions with their own values (see :func:`surviving_items`)."""
    return surviving_items(log).select(*CANCEL_VOIDS_COLUMNS)


def net_line_amounts(log: DataFrame) -> DataFrame:
    """Net money per transaction and product (additions minus removals), positive only."""
    return net_amounts(distinct_items_by_transaction(log), keys=[*TX_KEY, "product_code"])


def _store_keys(store: DataFrame) -> DataFrame:
    return store.select("store_id", "store_num")


def transaction_ids(log: DataFrame, store: DataFrame) -> DataFrame:
    """Every transaction seen on readable TT, PP or LL lines with its 19-digit id.

    One row per transaction and matching store row; ids that do not fit are NULL.
    """
    cls = classify_lines(log, ["TT", "PP", "LL"], distinct=False).filter(F.col("reason").isNull())
    is_item = F.col("_tag") == "TT"
    tx = cls.select(
        F.substring(F.when(is_item, _f(11)).otherwise(_f(7)), 1, 10).alias("tx_date"),
        F.when(is_item, _f(8)).otherwise(_f(4)).alias("store_num"),
        F.when(is_item, F.col("_i10")).otherwise(F.col("_i6")).alias("lane"),
        F.col("_i1").alias("trans_seq"),
    ).distinct()
    return tx.join(_store_keys(store), "store_num").select(
        *TX_KEY,
        "store_id",
        transaction_id(F.col("tx_date"), F.col("store_id"), F.col("lane"), F.col("trans_seq")).alias("tx_id"),
    )


def store_lane_ids(log: DataFrame, store: DataFrame) -> DataFrame:
    """Seven-character store-lane code for every store and lane seen on TT lines."""
    split = classify_lines(log, ["TT"], distinct=False).filter(
        (F.col("_tag") == "TT") & (F.col("_n_fields") == 11)
    )
    pairs = (
        split.select(_f(8).alias("store_num"), F.col("_i10").alias("lane"))
        .filter(F.col("lane") >= 0)
        .distinct()
    )
    return (
        pairs.join(_store_keys(store), "store_num")
        .select(
            "store_id",
            "lane",
            store_lane_id(F.col("store_id"), F.col("lane"), strip_hyphens=False).alias("store_lane_id"),
        )
        .distinct()
    )


# ---------------------------------------------------------------------------
# The sales fact
# ---------------------------------------------------------------------------


def _keyed_by_tx_id(lines: DataFrame, stores: DataFrame) -> DataFrame:
    keyed = _with_tx_date(lines).join(stores, "store_num")
    tx_id = transaction_id(F.col("tx_date"), F.col("store_id"), F.col("lane"), F.col("trans_seq"))
    return keyed.withColumn("tx_id", tx_id).filter(F.col("tx_id").isNotNull())


def _attachments(
    lines: DataFrame, stores: DataFrame, code: str, dim: DataFrame, dim_code: str, dim_id: str
) -> DataFrame:
    keyed = _keyed_by_tx_id(lines, stores).repartition("tx_id")
    lookup = dim.select(F.col(dim_code).alias(code), dim_id)
    return keyed.join(lookup, code).select("tx_id", dim_id)


def lines_mentioning(log: DataFrame, dates: list[str]) -> DataFrame:
    """Log lines that hold one of ``dates`` (``yyyy-MM-dd``) anywhere: all lines of those days, and few others.

    A test on the raw text, made where the log is read, so that a rerun of some
    days doesn't shuffle the others.
    """
    return log.filter(F.col("line").rlike("|".join(dates))) if dates else log.limit(0)


def sales_fact(
    log: DataFrame,
    store: DataFrame,
    product: DataFrame,
    promotion: DataFrame,
    loyalty: DataFrame,
) -> DataFrame:
    """The sales fact: one row per surviving item line and promotion/loyalty match.

    Items (readable TT lines, copies removed) lose the additions their
    removals cancel, resolve ``store_id`` (by ``store_num``) and
    ``product_id`` (by ``product_code``, exact text; unmatched lines drop)
    and get ``tx_id``; lines whose id does not fit drop.  Readable PP and LL
    lines of the same ``tx_id`` attach ``promo_code_id`` and
    ``loyalty_member_num``: each match adds a row, no match leaves NULL.
    """
    stores = _store_keys(store)
    item, promotion_part, card = (typed_lines(lines) for lines in distinct_lines_by_tag(log, "TT", "PP", "LL"))
    items = _keyed_by_tx_id(_typed_items(item), stores).repartition("tx_id")
    survivors = cancel_voids(items, keys=["tx_id", "tx_date", "product_code"], order=VOID_ORDER)
    products = product.select("product_id", "product_code")
    fact = survivors.join(products, "product_code").select(
        "tx_id",
        "store_id",
        "product_id",
        F.col("emp_num").alias("emp_id"),
        F.col("discount").alias("discount_amt"),
        F.col("amount").alias("qty"),
        "tx_date",
    )
    promos = _attachments(
        _typed_promotions(promotion_part), stores, "promotion_code", promotion, "promo_code", "promo_code_id"
    )
    cards = _attachments(
        _typed_cards(card), stores, "loyalty_card_no", loyalty, "card_no", "loyalty_member_num"
    )
    return fact.join(promos, "tx_id", "left").join(cards, "tx_id", "left").select(*FACT_COLUMNS)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by ``tx_date``, replacing only the dates it holds.

    Dynamic partition overwrite makes the write idempotent: a rerun (after a
    failure or for corrections) replaces exactly the partitions it produces
    and leaves every other date untouched.  The rebalance gives each writer
    task few dates and lets AQE split a heavy day into several files.
    """
    (
        fact.hint("rebalance", "tx_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tx_date")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact back with its declared schema (``tx_date`` stays text)."""
    with listing_parallelism(spark):
        return spark.read.schema(FACT_SCHEMA).parquet(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Store rejected lines by the day of their file; days without new files keep theirs.

    They are few, but a full load has one file per day: all cores share these.
    """
    day = F.coalesce(F.get(F.split("source_file", "/"), 1), F.lit("unknown"))
    cores = rejects.sparkSession.sparkContext.defaultParallelism
    dated = rejects.withColumn("file_day", day).repartition(cores, "file_day")
    writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_day").parquet(path)


def replace_fact_dates(spark: SparkSession, fact: DataFrame, path: str, dates: list[str]) -> None:
    """Make the stored fact hold exactly ``fact``'s rows for each of ``dates``.

    Dates with new rows are overwritten through dynamic partition overwrite;
    dates without rows have their old partition folder removed.  All other
    partitions are left byte-for-byte as they were.  The fact is computed once:
    a date whose files are the same after the write has no new rows.
    """
    from tillflow.sources.files import delete_path, file_names

    folders = [f"{path.rstrip('/')}/tx_date={day}" for day in set(dates)]
    before = {folder: file_names(spark, folder) for folder in folders}
    write_fact(fact.filter(F.col("tx_date").isin(dates)), path)
    for folder, files in before.items():
        if files and file_names(spark, folder) == files:
            delete_path(spark, folder)


# ---------------------------------------------------------------------------
# Reports over the fact and the items
# ---------------------------------------------------------------------------


def _cents(c: Column) -> Column:
    return c.try_cast("decimal(18,2)")


def _money_sum(c: Column) -> Column:
    return F.try_sum(_cents(c)).try_cast("decimal(18,2)")


def _per_transaction(fact: DataFrame, keys: list[str], money: dict[str, Column]) -> DataFrame:
    """Fact rows summed per transaction (and ``keys``): row count and cent-rounded sums.

    The fact comes hash-partitioned by ``tx_id``, so this step needs no
    exchange; the report then shuffles one row per transaction instead of
    one per fact row, and counts distinct transactions as plain rows.
    """
    return fact.groupBy("tx_id", *keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.try_sum(_cents(col)).alias(name) for name, col in money.items()],
    )


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Per store and day: fact rows, distinct transactions, gross, discount, net."""
    per_tx = _per_transaction(
        fact, ["store_id", "tx_date"], {"_gross": F.col("qty"), "_discount": F.col("discount_amt")}
    )
    return (
        per_tx.groupBy("store_id", "tx_date")
        .agg(
            F.sum("_rows").alias("lines"),
            F.count(F.lit(1)).alias("transactions"),
            F.try_sum("_gross").try_cast("decimal(18,2)").alias("gross"),
            F.try_sum("_discount").try_cast("decimal(18,2)").alias("discount"),
        )
        .withColumn("net", (F.col("gross") - F.col("discount")).try_cast("decimal(18,2)"))
    )


def loyalty_member_sales(fact: DataFrame) -> DataFrame:
    """Per loyalty member: transactions, fact rows, gross after discount, first and last day."""
    members = fact.filter(F.col("loyalty_member_num").isNotNull())
    per_tx = _per_transaction(
        members, ["loyalty_member_num", "tx_date"], {"_gross": F.col("qty") - F.col("discount_amt")}
    )
    return per_tx.groupBy("loyalty_member_num").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("_rows").alias("lines"),
        F.try_sum("_gross").try_cast("decimal(18,2)").alias("gross"),
        F.min("tx_date").alias("first_date"),
        F.max("tx_date").alias("last_date"),
    )


def till_total_differences(log: DataFrame) -> DataFrame:
    """Transactions whose billed total isn't the sum of their items, or that lack either.

    Item prices are amount less discount, in cents; removals count against them.
    Totals are summed in partial steps, so a busy till doesn't gather its lines.
    """
    line = (_cents(F.col("amount")) - _cents(F.col("discount"))) * F.col("add_remove_flag")
    items = _with_tx_date(item_records(log)).select(*TX_KEY, line.cast("decimal(18,2)").alias("item"), F.lit(None).cast("decimal(18,2)").alias("bill"))
    bills = _with_tx_date(billing_records(log)).filter(F.col("total").isNotNull())
    bills = bills.select(*TX_KEY, F.lit(None).cast("decimal(18,2)").alias("item"), _cents(F.col("total")).cast("decimal(18,2)").alias("bill"))
    totals = items.union(bills).groupBy(*TX_KEY).agg(
        F.sum("item").cast("decimal(18,2)").alias("item_total"), F.sum("bill").cast("decimal(18,2)").alias("billed_total")
    )
    difference = (F.col("billed_total") - F.col("item_total")).cast("decimal(18,2)")
    return totals.withColumn("difference", difference).filter("difference IS NULL OR difference <> 0")


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with the number of baskets and lift.

    Lift compares that number with what chance would give if both sold independently.
    """
    baskets = reliable_checkpoint(fact.select("tx_id", "product_id").distinct())
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("holding"))
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "tx_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in ("product_a", "product_b"):
        pairs = pairs.join(holding.select(F.col("product_id").alias(side), F.col("holding").alias(f"{side}_in")), side)
    total = baskets.select("tx_id").distinct().count()
    lift = F.col("baskets") * F.lit(total).cast("double") / F.col("product_a_in") / F.col("product_b_in")
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Item lines that arrived in a file dated after their transaction date.

    The file date is the second ``/``-separated part of ``source_file``.
    Late lines are a small share of the log, so lines are typed where they
    are read and only the late ones are deduplicated and counted.
    """
    items = _with_tx_date(item_lines(log, distinct=False))
    file_day = F.try_to_date(F.split_part(F.col("source_file"), F.lit("/"), F.lit(2)), "yyyyMMdd")
    late = items.withColumn("_file_day", file_day).filter(
        F.col("_file_day") > F.try_to_date(F.col("tx_date"), "yyyy-MM-dd")
    )
    return (
        late.dropDuplicates(LINE_KEY)
        .groupBy("store_num", "tx_date", F.date_format("_file_day", "yyyy-MM-dd").alias("file_date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.first("_file_day").alias("_file_day"))
        .select(
            "store_num",
            "tx_date",
            "file_date",
            F.datediff(F.col("_file_day"), F.try_to_date(F.col("tx_date"), "yyyy-MM-dd")).alias("days_late"),
            "lines",
        )
    )


def basket_values(log: DataFrame) -> DataFrame:
    """Value of every basket (surviving additions): sum of amount minus discount."""
    return surviving_items(log).groupBy(*TX_KEY).agg(
        F.sum(F.col("amount") - F.col("discount")).alias("basket_value")
    )


def approx_basket_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: exact basket count and approximate median and 90th percentile value.

    ``percentile_approx`` merges mergeable sketches map-side, so a store with
    a large share of the baskets costs no more than any other.  Rank error is
    at most ``1 / accuracy`` of the store's baskets.
    """
    return (
        basket_values(log)
        .groupBy("store_num")
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.percentile_approx("basket_value", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("store_num", "baskets", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
    )


def store_open_dates(store: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Store opening and closing days read from either date layout; open on ``as_of``."""
    close_day = two_layout_date(F.col("close_date"))
    return store.select(
        "store_id",
        "store_num",
        two_layout_date(F.col("open_date")).alias("open_day"),
        close_day.alias("close_day"),
        (close_day.isNull() | (close_day > F.to_date(F.lit(as_of)))).alias("open_now"),
    )


def extend_product_dimension(log: DataFrame, product: DataFrame) -> DataFrame:
    """The product dimension plus a new id for every till code it lacks.

    New ids start after the highest existing id and follow the codes in
    ascending byte order, with no gaps.  Existing rows keep their ids.
    """
    codes = item_lines(log, distinct=False).select("product_code").distinct()
    listed = product.select("product_code")
    new_codes = codes.join(listed, "product_code", "left_anti")
    start = product.select(F.coalesce(F.max("product_id"), F.lit(0)) + 1).scalar()
    new_rows = dense_ids_in_order(new_codes, "product_code", "product_id", start)
    return product.select("product_id", "product_code", F.lit(False).alias("is_new")).unionByName(
        new_rows.select("product_id", "product_code", F.lit(True).alias("is_new"))
    )


def tag_items_with_product_ids(items: DataFrame, extended: DataFrame) -> DataFrame:
    """Attach the (smallest) product id of each item's code from an extended dimension."""
    ids = extended.groupBy("product_code").agg(F.min("product_id").alias("product_id"))
    return items.join(ids, "product_code", "left")


def last_sales_day(log: DataFrame) -> datetime.date | None:
    """The latest transaction day that has items left once voids are cancelled.

    Voids cancel within a day, so that only the last days are looked at: usually one.
    """
    days = _with_tx_date(item_lines(log, distinct=False)).filter("add_remove_flag = 1").select("tx_date").distinct()
    for day in sorted((r["tx_date"] for r in days.collect()), reverse=True):
        if not surviving_items(lines_mentioning(log, [day])).filter(F.col("tx_date") == day).isEmpty():
            return datetime.date.fromisoformat(day)
    return None


def last_week_sales(log: DataFrame, product: DataFrame) -> DataFrame:
    """Sales per product code over the last seven days of surviving item lines.

    The window ends at the latest transaction day among the surviving items.  Only
    the lines of these days are shuffled.
    """
    last = last_sales_day(log)
    days = [(last - datetime.timedelta(i)).isoformat() for i in range(7)] if last else []
    week = surviving_items(lines_mentioning(log, days)).filter(F.col("tx_date").isin(days))
    totals = week.groupBy("product_code").agg(
        _money_sum(F.col("amount")).alias("sales"),
        _money_sum(F.col("discount")).alias("discount"),
        F.count(F.lit(1)).alias("lines"),
    )
    extended = extend_product_dimension(log, product)
    return tag_items_with_product_ids(totals, extended).select(
        "product_id",
        "product_code",
        F.lit(days[-1] if days else None).cast("string").alias("window_start"),
        F.lit(days[0] if days else None).cast("string").alias("window_end"),
        "sales",
        "discount",
        "lines",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def run_item_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_records(read_table(spark, tables_dir, "pos_log"))


def run_promotion_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotion_records(read_table(spark, tables_dir, "pos_log"))


def run_loyalty_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty_records(read_table(spark, tables_dir, "pos_log"))


def run_billing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing_records(read_table(spark, tables_dir, "pos_log"))


def run_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(read_table(spark, tables_dir, "pos_log"))


def run_cancel_voids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancelled_voids_report(read_table(spark, tables_dir, "pos_log"))


def run_net_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_line_amounts(read_table(spark, tables_dir, "pos_log"))


def run_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, store = _tables(spark, tables_dir, "pos_log", "pos_store")
    return transaction_ids(log, store)


def run_store_lane_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, store = _tables(spark, tables_dir, "pos_log", "pos_store")
    return store_lane_ids(log, store)


def build_fact(spark: SparkSession, tables_dir: str, dates: list[str] | None = None) -> DataFrame:
    """The fact as a DataFrame (not stored) from the five POS tables, optionally of some dates alone."""
    log, *dimensions = _tables(
        spark, tables_dir, "pos_log", "pos_store", "pos_product", "pos_promotion", "pos_loyalty"
    )
    if dates is None:
        return sales_fact(log, *dimensions)
    return sales_fact(lines_mentioning(log, dates), *dimensions).filter(F.col("tx_date").isin(dates))


def run_sales_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the fact, quarantine unreadable lines, store both; return the stored fact.

    ``out_dir`` defaults to a fresh folder below the session's checkpoint
    root.  Rerunning into the same ``out_dir`` replaces the dates it writes.
    """
    out_dir = out_dir or new_work_dir(spark, "pos_sales_fact")
    log = read_table(spark, tables_dir, "pos_log")
    write_rejects(rejected_lines(log), f"{out_dir}/rejected")
    write_fact(build_fact(spark, tables_dir), f"{out_dir}/fact")
    return read_fact(spark, f"{out_dir}/fact")


def run_store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_daily_sales(build_fact(spark, tables_dir))


def run_loyalty_member_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty_member_sales(build_fact(spark, tables_dir))


def run_till_total_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return till_total_differences(read_table(spark, tables_dir, "pos_log"))


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(build_fact(spark, tables_dir))


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, tables_dir, "pos_log"))


def run_approx_basket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_basket_quantiles(read_table(spark, tables_dir, "pos_log"))


def run_store_open_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_open_dates(read_table(spark, tables_dir, "pos_store"))


def run_extend_product_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the extended dimension in ``product/`` and all item lines with their product id in ``items/``."""
    out_dir = out_dir or new_work_dir(spark, "assign_product_ids")
    log, product = _tables(spark, tables_dir, "pos_log", "pos_product")
    extend_product_dimension(log, product).write.mode("overwrite").parquet(f"{out_dir}/product")
    extended = spark.read.parquet(f"{out_dir}/product")
    tag_items_with_product_ids(item_records(log), extended).write.mode("overwrite").parquet(f"{out_dir}/items")
    return extended


def run_last_week_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, product = _tables(spark, tables_dir, "pos_log", "pos_product")
    return last_week_sales(log, product)
