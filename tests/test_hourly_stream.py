"""Hourly crash counts from reports that arrive in any order, with restarts and a repeated batch."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from crashlens.streaming import hourly
from tests.compare import assert_same
from tests.conftest import duck

NOON = datetime(2024, 3, 31, 12, 30)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def run(spark, folder, out, checkpoint, **options):
    hourly.hourly_crashes_stream(hourly.crash_times_stream(spark, f"{folder}/*", 1), out, checkpoint, **options).awaitTermination()
    return sorted(tuple(row) for row in hourly.hourly_crashes_current(spark, out).collect())


def test_late_and_repeated_reports(spark):
    folder, out, checkpoint = scratch(), scratch(), scratch()
    after = lambda hours: NOON + timedelta(hours=hours)
    first = [(1, NOON, after(72)), (1, NOON, after(-5)), (2, NOON, after(72.1)), (3, None, NOON), (4, NOON, None)]
    second = [(1, NOON, after(1)), (2, NOON, after(2)), (2, NOON, after(90)), (2, after(1), after(2)), (None, None, None), (5, after(48), after(500))]
    spark.createDataFrame(first, hourly.TIMES_SCHEMA).write.parquet(f"{folder}/1")
    day = NOON.date()
    assert run(spark, folder, out, checkpoint) == [(day, 12, 1, 1)]
    spark.createDataFrame(second, hourly.TIMES_SCHEMA).coalesce(1).write.parquet(f"{folder}/2")
    expected = [(day, 12, 2, 2), (day, 13, 1, 0), (day + timedelta(days=2), 12, 0, 1)]
    assert run(spark, folder, out, checkpoint) == expected
    assert hourly.stored_reports(spark, out, "untimed").count() == 3
    # A stop before the last batch was confirmed: it runs again, and changes nothing.
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert run(spark, folder, out, checkpoint) == expected
    assert hourly.stored_reports(spark, out, "untimed").count() == 3


def test_before_the_first_batch(spark):
    assert hourly.hourly_crashes_current(spark, scratch() + "/none").count() == 0


def test_all_reports(spark, folder):
    out = scratch()
    if not os.path.exists(f"{folder}/crash_times.parquet"):
        pytest.skip("no crash times here")
    times = hourly.crash_times_stream(spark, f"{folder}/crash_times.parquet*")
    hourly.hourly_crashes_stream(times, out, scratch()).awaitTermination()
    assert_same(hourly.hourly_crashes_current(spark, out), duck(folder), hourly.HOURLY_CRASHES_SQL)
