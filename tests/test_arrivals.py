"""Arrival times of filings from files that land late, twice or damaged."""

import datetime

from quarterlens.plans.store import Store
from quarterlens.streaming.arrivals import FILES, follow_arrivals

SUB = "adsh\tcik\tname\tform\tperiod\tfy\tfiled\taccepted\tcountryba\tstprba\tcountryinc\tstprinc\n"
NUM = "adsh\ttag\tversion\tddate\tqtrs\tuom\tvalue\tsegments\tcoreg\tfootnote\n"
PRE = "adsh\treport\tline\tstmt\tinpth\trfile\ttag\tversion\tplabel\n"


def day(n):
    return datetime.datetime(2023, 5, n)


def land(spark, folder, *files):
    """Files made up for the test: (table, day, text)."""
    rows = [(k, "2023Q2", table, day(n), text) for k, (table, n, text) in enumerate(files)]
    spark.createDataFrame(rows, FILES).coalesce(1).write.mode("append").parquet(folder)


def test_filings_become_ready_with_their_last_row(spark, tmp_path):
    landing, store = f"{tmp_path}/landing", Store(spark, f"file://{tmp_path}/store")
    master = SUB + "a\t1\tA\t10-Q\t20230331\t2023\t20230505\t2023-05-05 10:00:00.0\n"
    fact = "a\tRevenues\tus-gaap/2022\t20230331\t1\tUSD\t{}\t\t\n"
    land(
        spark, landing,
        ("sub", 9, master), ("sub", 2, master + "\n"),
        ("num", 3, NUM + fact.format(5) + "b\tAssets\tus-gaap/2022\t20230331\t0\tUSD\t1\t\t\n"),
        ("pre", 1, "adsh\treport\na\t2\n"),  # lacks columns
    )
    found = {r.filing_id: tuple(r)[2:] for r in follow_arrivals(spark, landing, store).collect()}
    assert found == {"a": (day(2), day(3), None, None, 1, 0), "b": (None, day(3), None, None, 1, 0)}
    late = NUM + fact.format(7) + fact.format(5).replace("Revenues", "Assets")
    land(spark, landing, ("num", 6, late), ("num", 8, late), ("pre", 4, PRE + "a\t2\t1\tIS\t0\tH\tRevenues\tus-gaap/2022\tSales\n"))
    for _ in range(2):  # nothing new lands before the second call
        found = {r.filing_id: tuple(r)[2:] for r in follow_arrivals(spark, landing, store).collect()}
        assert found["a"] == (day(2), day(6), day(4), day(6), 2, 1)
    rejected = store.read("rejected_files").collect()
    assert len(rejected) == 1 and "line_number" in rejected[0].missing_columns
