from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tillflow.plans import pos
from tillflow.session import new_work_dir
from tillflow.sources.files import file_names, partitions_with
from tillflow.streaming.common import write_batch

# Till lines made up for these tests.
ITEM = "1,TT,2,Green Milk,5.28,0,1,ZFBB6,4,3,2023-01-01 16:10"
PROMOTION = "1,PP,77,ZFBB6,4,3,2023-01-01 16:10"


def test_only_the_fields_of_a_record_are_typed(spark):
    log = spark.createDataFrame([("f", 1, ITEM), ("f", 2, PROMOTION)], "source_file string, line_no long, line string")
    item, promotion = pos.typed_lines(log).orderBy("line_no").collect()
    assert (item["_i3"], item["_i10"], item["_d5"], item["_t11"], item["reason"]) == (2, 3, 5.28, True, None)
    assert (promotion["_i5"], promotion["_i6"], promotion["_t7"], promotion["reason"]) == (4, 3, True, None)
    assert promotion["_i3"] is None and item["_d4"] is None and item["_t7"] is None


def _fact(spark, days):
    rows = [(i, 1, 1, None, None, 1, 0.0, 1.0, day) for i, day in enumerate(days)]
    return spark.createDataFrame(rows, pos.FACT_SCHEMA)


def test_dates_are_replaced_from_one_computation_of_the_fact(spark):
    path = f"{new_work_dir(spark, 'replace_dates')}/fact"
    days = [(datetime.date(2023, 1, 1) + datetime.timedelta(i)).isoformat() for i in range(3)]
    pos.write_fact(_fact(spark, days), path)
    kept = file_names(spark, f"{path}/tx_date={days[0]}")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    new = _fact(spark, [days[1]] * 4).mapInArrow(counted, pos.FACT_SCHEMA)
    pos.replace_fact_dates(spark, new, path, days[1:])
    found = pos.read_fact(spark, path).groupBy("tx_date").count().collect()
    assert dict(map(tuple, found)) == {days[0]: 1, days[1]: 4}
    assert file_names(spark, f"{path}/tx_date={days[0]}") == kept
    assert seen.value == 4


def test_a_batch_has_few_files_for_each_date(spark):
    path = f"{new_work_dir(spark, 'batch')}/land[ing]"
    rows = spark.range(0, 800, 1, 8).select("id", F.concat(F.lit("d"), F.col("id") % 4).alias("day"))
    write_batch(rows, path, 3, within=("day",))
    assert partitions_with(spark, path, "day", "batch_id=3") == ["d0", "d1", "d2", "d3"]
    assert partitions_with(spark, path, "day", "batch_id=4") == []
    files = [name for name in file_names(spark, f"{path}/day=d1/batch_id=3") if name.endswith(".parquet")]
    assert len(files) == 1
