"""Running totals of ground operations, on made-up records."""

from datetime import datetime

from tarmac.config import list_dir
from tarmac.streaming.jobs import operations_per_airport, operations_per_airport_stream
from tarmac.streaming.sources import run_available


def test_records_that_come_again_count_once_without_state_in_memory(spark, scratch):
    def land(name, *lines):
        rows = [(name, n, datetime(2024, 1, 1), f"{op},{airport},Fuel,FL1,2024-01-01,Ann,123") for n, op, airport in lines]
        df = spark.createDataFrame(rows, "feed_file string, line_no long, received_at timestamp_ntz, record string")
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def totals():
        run_available(operations_per_airport_stream(spark, f"{scratch}/landing", f"{scratch}/target", f"{scratch}/progress", 1))
        return {tuple(r) for r in operations_per_airport(spark, f"{scratch}/target").collect()}

    land("a.csv", (1, "header", "x"), (2, "O1", "AP1"), (3, "O1", " AP1 "), (4, "O2", "AP2"), (4, "O2", "AP2"))
    assert totals() == {("AP1", 2, 1), ("AP2", 1, 1)}
    land("a.csv", (2, "O1", "AP1"), (5, "O3", "AP1"))
    land("b.csv", (2, "O1", "AP1"), (3, "O1", "AP2"))
    assert totals() == {("AP1", 4, 2), ("AP2", 2, 2)}
    assert "state" not in list_dir(spark, f"{scratch}/progress")
