from collections import Counter

from tollgate.sources import csv_lines as cl
from tollgate.sources.storage import BatchTable
from tollgate.streaming import jobs

LINES = "file_name string, line_no int, line string"
HEADER = "date_transaction,row_id,loan_id,currency,funded_amount,paid_amount,status"
# Payments made up for this test, some of them damaged on purpose.
FIRST = [
    ("good.csv", 1, HEADER), ("good.csv", 2, "2024-01-02,1,10,EUR,5,1.5,ok"), ("good.csv", 2, "2024-01-02,1,10,EUR,5,1.5,ok"),
    ("good.csv", 3, "2024-01-02,x,10,EUR,5,1.5,ok"), ("good.csv", 4, ""), ("good.csv", 5, None),
    ("extra.csv", 1, HEADER + ",note"), ("extra.csv", 2, "2024-01-02,2,10,EUR,5,1.5,ok,hm"),
    ("dates.csv", 1, HEADER), ("dates.csv", 2, "1/2/2024,3,10,EUR,5,1.5,ok"),
    ("headless.csv", 2, "2024-01-02,4,10,EUR,5,1.5,ok"), ("nothing.csv", 1, None), ("nothing.csv", 2, "2024-01-02,5,10,EUR,5,1.5,ok"),
    (None, 1, HEADER), (None, 2, "2024-01-02,6,10,EUR,5,1.5,ok"),
]
SECOND = [("late.csv", 1, HEADER + "\r"), ("late.csv", 2, "2024-01-03,7,10,EUR,5,1.5,ok\r"), ("late.csv", 3, "2024-01-03,8")]


def test_files_are_judged_whole_from_three_reads_of_their_lines(spark, tmp_path, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    landed = jobs.file_stream
    monkeypatch.setattr(jobs, "file_stream", lambda *a: landed(*a).mapInArrow(counted, LINES))
    columns = cl.PAYMENT_SCHEMA.fieldNames()[:-1]
    target = BatchTable.create(spark, f"{tmp_path}/target", spark.createDataFrame([], cl.PAYMENT_SCHEMA).select(*columns))
    quarantine = BatchTable(spark, f"{tmp_path}/quarantine")
    for rows in (FIRST, SECOND):
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        jobs.payment_file_stream(spark, f"{tmp_path}/landing", target, quarantine, f"{tmp_path}/checkpoint")
    assert Counter(r["row_id"] for r in target.read().collect()) == {1: 2, 7: 1, None: 1}
    outcomes = {r["file_name"]: tuple(r)[1:] for r in target.ingested().collect()}
    assert outcomes == {
        "good.csv": ("accepted", 2, 1, 2), "extra.csv": ("rejected", 1, 0, 0), "dates.csv": ("rejected", 1, 0, 0), "headless.csv": ("accepted", 0, 0, 0),
        "nothing.csv": ("accepted", 1, 0, 1), None: ("accepted", 0, 0, 0), "late.csv": ("accepted", 1, 1, 1),
    }
    assert sorted(map(tuple, quarantine.read().select("file_name", "line_no", "reason").collect())) == [
        ("good.csv", 3, "bad_number"), ("late.csv", 3, "field_count")]
    assert read.value <= 3 * (len(FIRST) + len(SECOND))
