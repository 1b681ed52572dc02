"""Merging of repeated deliveries. All people are made up for the test."""

from datetime import datetime

from callgate.plans.register import newest_values

ROWS = [
    # submitter, file_id, record_no, member_id, town, phone
    ("Rowing Club", 1, 1, "M-1", "Ulm", "11"),
    ("Rowing Club", 1, 2, " m-1 ", None, "12"),  # the same member again
    ("Rowing Club", 2, 1, "m-1", "Linz", None),  # newer, without a phone
    ("Rowing Club", 3, 1, "M-1", "Graz", "13"),  # older than both
    ("Rowing Club", 1, 3, " ", "Bonn", "14"),
    ("Rowing Club", 1, 4, None, "Bonn", "15"),
    (None, 2, 2, "M-1", None, None),
    (None, 4, 1, "M-1", "Wien", None),  # as new as file 2, with a larger id
    (None, 4, 2, "M-1", "Enns", None),
]
FILES = [(1, datetime(2031, 5, 1)), (2, datetime(2031, 6, 1)), (3, datetime(2031, 4, 1)), (4, datetime(2031, 6, 1)), (5, datetime(2031, 7, 1))]


def test_newest_values_win_and_missing_ones_erase_nothing(spark):
    rows = spark.createDataFrame(ROWS, "submitter string, file_id long, record_no long, member_id string, town string, phone string")
    files = spark.createDataFrame(FILES, "file_id long, modified_at timestamp")
    for some in (rows, rows.orderBy("town")):
        merged = newest_values(some, files, "member_id", ["town", "phone"])
        assert merged.columns == ["submitter", "member_key", "town", "phone", "records", "files"]
        assert set(map(tuple, merged.collect())) == {("Rowing Club", "m-1", "Linz", "12", 4, 3), (None, "m-1", "Enns", None, 3, 2)}
    assert newest_values(rows.limit(0), files, "member_id", ["town"]).collect() == []
