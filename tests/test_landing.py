from tarmac.plans import extract
from tarmac.schemas import BOOKING_KEY


def test_landing_beside_known_bookings_needs_no_join(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/booking_feed.parquet")
    known = extract.new_booking_rows(feed.where("line_no % 2 = 0"))
    fresh = extract.new_booking_rows(feed, known)
    assert "Join" not in fresh._jdf.queryExecution().sparkPlan().toString()
    keys = lambda df: {tuple(r) for r in df.select(*BOOKING_KEY).collect()}
    assert keys(fresh) == keys(extract.new_booking_rows(feed)) - keys(known) and fresh.count() == len(keys(fresh)) > 0
