"""The whole job over CSV extracts gives the same answers as over Parquet."""

import tempfile

import pytest
from crashlens.sources import tables as T
from crashlens.sources.tables import ONE_LINE_RECORDS, MissingColumnError, read_table


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('CRASH_ID,DAMAGED_PROPERTY\n1," FENCE\nAND GATE"\n2,""\n')
    (tmp_path / "b c.csv").write_text("DAMAGED_PROPERTY,CRASH_ID\nPOLE,3\n,4\n")
    (tmp_path / "d.csv").write_text("NOTE,DAMAGED_PROPERTY,CRASH_ID\nseen,NONE,5\n")
    (tmp_path / "only_header.csv").write_text("DAMAGED_PROPERTY,CRASH_ID\n")
    (tmp_path / "empty.csv").write_text("")
    found = read_table(spark, str(tmp_path), "crash_damages", "csv")
    assert dict(found.dtypes) == {"CRASH_ID": "bigint", "DAMAGED_PROPERTY": "string", "NOTE": "string"}
    rows = found.select("CRASH_ID", "DAMAGED_PROPERTY", "NOTE").collect()
    assert sorted(map(tuple, rows)) == [(1, " FENCE\nAND GATE", None), (2, "", None), (3, "POLE", None), (4, None, None), (5, "NONE", "seen")]
    assert read_table(spark, str(tmp_path / "b c.csv"), "crash_damages", "csv").count() == 2


def test_a_file_without_a_column_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CRASH_ID,DAMAGED_PROPERTY\n1,FENCE\n")
    (tmp_path / "b.csv").write_text("CRASH_ID\n2\n")
    with pytest.raises(MissingColumnError, match="crash_damages has no column DAMAGED_PROPERTY"):
        read_table(spark, str(tmp_path), "crash_damages", "csv")


def test_large_files_are_split_on_request(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CRASH_ID,DAMAGED_PROPERTY\n" + "".join(f"{i},FENCE\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        whole, split = (read_table(spark, str(tmp_path), "crash_damages", "csv", options) for options in (None, ONE_LINE_RECORDS))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.distinct().count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [True, False])
def test_large_files_are_split_though_fields_hold_line_breaks(spark, tmp_path, monkeypatch, breaks, line_end):
    # Made-up notes with all that can mislead a search for the ends of records.
    notes = ["FENCE", "", '""', '5" PIPE', '"A ""B"", C"', '" padded "', "é", '"x""y"']
    if breaks:
        notes += ['"ONE\nTWO"', '"\n"', '"A ""\n"" B,\n3,""C"', '"A\r\n\n,"', '"' + "1,long\n" * 5_000 + '"']
    for name in ("a,b.csv", "c d.csv"):
        records = [f"{i},{notes[i % (len(notes) - 1)] if i % 500 else notes[-1]}" for i in range(1, 3_000)]
        (tmp_path / name).write_bytes(line_end.join(["CRASH_ID,DAMAGED_PROPERTY", *records, ""]).encode())
    whole = read_table(spark, str(tmp_path), "crash_damages", "csv")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    monkeypatch.setattr(T, "LARGE_FILE", 1000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    hadoop.set("mapreduce.input.fileinputformat.split.maxsize", "10000")
    try:
        split = read_table(spark, str(tmp_path), "crash_damages", "csv")
        assert split.rdd.getNumPartitions() > 4
        assert split.schema == whole.schema
        assert whole.count() == split.count() == 2 * 2_999
        assert whole.exceptAll(split).isEmpty()
    finally:
        hadoop.unset("mapreduce.input.fileinputformat.split.maxsize")
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
