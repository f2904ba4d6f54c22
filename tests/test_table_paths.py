"""Extracts with paths of their own, and errors that name a table without data."""

import pytest

from crashlens.__main__ import parse_args, table_paths
from crashlens.schemas import TABLE_NAMES
from crashlens.sources.tables import MissingTableError, load_tables, table_path


def test_own_paths_come_before_the_folder(spark, small_folder):
    args = parse_args(["--extracts", "/none", "--output", "/out", *[x for n in TABLE_NAMES[1:] for x in ("--table", f"{n}={table_path(small_folder, n)}")]])
    tables = load_tables(spark, table_paths(args))
    assert tables.persons.count() == spark.read.parquet(table_path(small_folder, "crash_persons")).count()
    with pytest.raises(MissingTableError, match="crash_units has no data at /none/crash_units.parquet"):
        tables.units


def test_table_without_path_or_name(spark):
    with pytest.raises(MissingTableError, match="crash_units has no path"):
        load_tables(spark, {})
    with pytest.raises(SystemExit):
        parse_args(["--output", "/out", "--table", "cars=/data/cars"])
