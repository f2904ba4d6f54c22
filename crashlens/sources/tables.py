"""Reading the six crash extracts with declared types, matched by column name."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.sources.large_csv import read_large_files

# Reader options that keep CSV text exactly as written: quotes doubled inside
# quoted fields, embedded newlines and outer spaces.  An empty unquoted field
# is NULL and a quoted one ("") is the empty string: the parser hands the
# former over as ``nullValue``, so that must be a text no field holds (NUL)
# rather than the default '', which would turn both into NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Where files are read with a given schema, each one's header must have its names in that order; else the read fails and names the file.
    "enforceSchema": "false",
}

# For extracts without line breaks inside fields: files are then split among tasks without a look at their quotes.
ONE_LINE_RECORDS = {"multiLine": "false"}

# Headers that are read at once.
HEADER_THREADS = 16

# CSV files of more bytes are split among tasks; one task reads a smaller file whole.
LARGE_FILE = 128 << 20


class MissingColumnError(ValueError):
    """A table lacks a column that some analysis reads."""


class MissingTableError(ValueError):
    """A table has no path, or no data there."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared types of ``table`` to ``df`` by column name.

    Known columns are cast with ``try_cast``, so a value that is not a valid
    number of its type becomes NULL; text is never trimmed or re-cased.
    Unknown columns are kept as they are.  A missing required column raises
    ``MissingColumnError`` naming the table and the column.
    """
    present = set(df.columns)
    for column in S.REQUIRED_COLUMNS[table]:
        if column not in present:
            raise MissingColumnError(f"table {table} has no column {column}")
    known = set(S.TABLE_COLUMNS[table])
    dtypes = dict(df.dtypes)
    projected = []
    for column in df.columns:
        if column in known:
            target = S.declared_type(column)
            if dtypes[column] == target.simpleString():
                projected.append(F.col(column))
            else:
                projected.append(F.col(column).try_cast(target).alias(column))
        else:
            projected.append(F.col(column))
    return df.select(*projected)


def table_path(base: str, table: str, fmt: str = "parquet") -> str:
    """Where an extract lives below ``base``: ``<base>/<table>.<fmt>``."""
    return f"{base.rstrip('/')}/{table}.{fmt}"


def files_by_header(spark: SparkSession, path: str, options: dict) -> list[tuple[bool, list[str]]]:
    """The CSV files at ``path``, a file or a folder, in groups with the same header, and whether a group's files are large.

    Only names, lengths and first lines are read.  Files without any line are left out."""
    lengths = dict(map(tuple, spark.read.format("binaryFile").load(path).select("path", "length").collect()))
    files = list(lengths)
    header = lambda file: tuple(spark.read.options(**options).csv(file).columns)
    with ThreadPoolExecutor(HEADER_THREADS) as threads:
        headers = list(threads.map(header, files)) if len(files) > 1 else [("",)] * len(files)
    groups = defaultdict(list)
    for file, names in sorted(zip(files, headers, strict=True)):
        if names:
            groups[names, lengths[file] > LARGE_FILE].append(file)
    return [(large, group) for (_, large), group in groups.items()]


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read one extract and conform it to its declared types.

    CSV is read as text with a header and then cast by name, so no pass over
    the data is spent on type inference.  Each file is bound by its own header:
    files of one extract may have their columns in any order.  Large files are
    split among tasks, unless ``options`` name another form of CSV.
    """
    text_options = CSV_READ_OPTIONS | {"inferSchema": "false"}
    if fmt == "csv":
        options = text_options | (options or {})
    reader = spark.read.format(fmt).options(**(options or {}))
    groups = files_by_header(spark, path, options) if fmt == "csv" else []
    parts = [
        conform(read_large_files(spark, files, options) if large and options == text_options else reader.load(files), table)
        for large, files in groups or [(False, path)]
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


class CrashTables:
    """The six extracts of one data set, as lazy DataFrames.

    Each extract is opened on first use, so a job that reads one table
    touches only that table's files (opening Parquet reads a footer for the
    schema, a small job of its own).
    """

    def __init__(self, frames: dict[str, Callable[[], DataFrame] | DataFrame]):
        self._frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        frame = self._frames[name]
        if callable(frame):
            frame = frame()
            self._frames[name] = frame
        return frame

    @property
    def units(self) -> DataFrame:
        return self.table(S.UNITS)

    @property
    def persons(self) -> DataFrame:
        return self.table(S.PERSONS)

    @property
    def charges(self) -> DataFrame:
        return self.table(S.CHARGES)

    @property
    def damages(self) -> DataFrame:
        return self.table(S.DAMAGES)

    @property
    def endorsements(self) -> DataFrame:
        return self.table(S.ENDORSEMENTS)

    @property
    def restrictions(self) -> DataFrame:
        return self.table(S.RESTRICTIONS)

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in S.TABLE_NAMES}


def load_tables(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet", options: dict | None = None) -> CrashTables:
    """Bind the six extracts to their paths; each is opened when first used.

    A table without a path, or with nothing at its path, raises an error that names it."""
    for name in S.TABLE_NAMES:
        if name not in paths:
            raise MissingTableError(f"table {name} has no path")

    def opener(name: str) -> Callable[[], DataFrame]:
        def opened() -> DataFrame:
            try:
                return read_table(spark, paths[name], name, fmt, options)
            except AnalysisException as error:
                if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise MissingTableError(f"table {name} has no data at {paths[name]}") from error
                raise

        return opened

    return CrashTables({name: opener(name) for name in S.TABLE_NAMES})


def load_folder(spark: SparkSession, base: str, fmt: str = "parquet", options: dict | None = None) -> CrashTables:
    """Load the six extracts stored as ``<base>/<table>.<fmt>``."""
    return load_tables(spark, {name: table_path(base, name, fmt) for name in S.TABLE_NAMES}, fmt, options)


def table_row_counts(tables: CrashTables) -> DataFrame:
    """One row per extract: table_name and row_count, repeated rows counted each time."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.by_name().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
