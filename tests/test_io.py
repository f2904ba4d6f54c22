"""Reading extracts by column name with declared types, and CSV that reads back unchanged."""

import tempfile

import pytest

from crashlens import schemas as S
from crashlens.sources.tables import MissingColumnError, conform, read_table


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_binds_by_name_and_nulls_bad_numbers(spark):
    folder = _scratch()
    path = f"{folder}/damages.csv"
    with open(path, "w") as f:
        # Columns in a different order than declared, an extra column, and a bad number.
        f.write("DAMAGED_PROPERTY,EXTRA,CRASH_ID\n")
        f.write("FENCE,x,12\n")
        f.write("NONE,y,not-a-number\n")
        f.write("  NA  ,z,0034\n")
    df = read_table(spark, path, S.DAMAGES, "csv")
    assert dict(df.dtypes)["CRASH_ID"] == "bigint"
    rows = {r.EXTRA: (r.CRASH_ID, r.DAMAGED_PROPERTY) for r in df.collect()}
    assert rows == {"x": (12, "FENCE"), "y": (None, "NONE"), "z": (34, "  NA  ")}


def test_missing_required_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "CRASH_ID long, OTHER string")
    with pytest.raises(MissingColumnError, match="crash_damages.*DAMAGED_PROPERTY"):
        conform(df, S.DAMAGES)
