"""CSV files that several tasks read at once, although fields may hold line breaks.

Whether a line break ends a record depends on all quotes before it.  So each
file is read once in advance.  If no field holds a line break, Spark can split
the file at any line.  Otherwise the first pass tells, for each split, whether
it begins inside a quoted field; then every task can tell its own records.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# A line that begins outside quotes and ends inside them: whole fields, then
# one whose quote stays open.  A quote inside an unquoted field is plain text.
_QUOTED = r'"(?:[^"]++|"")*+'
OPEN_LINE = rf'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}'
_open_line = re.compile(OPEN_LINE)

_HADOOP = "org.apache.hadoop."


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends inside a quoted field, if it begins inside one (``quoted``) or not."""
    if '"' not in line:
        return quoted
    return _open_line.fullmatch('"' + line if quoted else line) is not None


def has_line_breaks(spark: SparkSession, files: list[str]) -> bool:
    """Whether some field may hold a line break, or lines end in another way than by a line feed."""
    line = F.col("value")
    broken = line.contains("\r") | (line.contains('"') & line.rlike(rf"^{OPEN_LINE}\z"))
    return not spark.read.text(files, lineSep="\n").where(broken).isEmpty()


def _lines(spark: SparkSession, files: list[str]) -> RDD:
    """(offset, line) of the files, split by split in their order."""
    paths = ",".join(re.sub(r"([\\,])", r"\\\1", file) for file in files)
    return spark.sparkContext.newAPIHadoopRDD(
        f"{_HADOOP}mapreduce.lib.input.TextInputFormat",
        f"{_HADOOP}io.LongWritable",
        f"{_HADOOP}io.Text",
        conf={"mapreduce.input.fileinputformat.inputdir": paths, "textinputformat.record.delimiter": "\n"},
    )


def _split_state(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[str | None, bool, bool]]:
    """The file's first line, if the split has it, and whether the split ends inside quotes: if it begins outside them, and if inside."""
    first, outside, inside = None, False, True
    for offset, line in lines:
        if offset == 0:
            first = line
        outside, inside = ends_quoted(line, outside), ends_quoted(line, inside)
    yield first, outside, inside


def _rest_of_record(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The lines that belong to a record of an earlier split, and whether it goes on after this one."""
    rest = []
    for _, line in lines:
        rest.append(line)
        if not ends_quoted(line, True):
            yield rest, False
            return
    yield rest, True


def whole_records(spark: SparkSession, files: list[str]) -> RDD:
    """The records of CSV files as texts, without headers and empty lines.

    Where a file's lines end in a carriage return and a line feed, line breaks
    inside fields become line feeds, as when Spark reads such a file whole.
    Only what a split lacks of its last record passes through the driver."""
    lines = _lines(spark, files)
    begins_file, begins_quoted, returns = set(), [], set()
    quoted = in_returns = False
    for split, (first, outside, inside) in enumerate(lines.mapPartitions(_split_state).collect()):
        if first is not None:
            if "\r" in first[:-1]:
                raise ValueError(f"lines end in a carriage return alone, which needs the option lineSep: one of {files}")
            begins_file.add(split)
            quoted, in_returns = False, first.endswith("\r")
        if quoted:
            begins_quoted.append(split)
        if in_returns:
            returns.add(split)
        quoted = inside if quoted else outside
    rests: dict[int, list[str]] = {}
    found = spark.sparkContext.runJob(lines, _rest_of_record, begins_quoted) if begins_quoted else []
    for split, (rest, goes_on) in reversed([*zip(begins_quoted, found, strict=True)]):
        rests[split] = rest + (rests.get(split + 1, []) if goes_on else [])

    def joined(parts: list[str], split: int) -> str:
        text = "\n".join(parts)
        return text.removesuffix("\r").replace("\r\n", "\n") if split in returns else text

    def records(split: int, lines: Iterable[tuple[int, str]]) -> Iterator[str]:
        quoted = split in rests
        passed_over = quoted or split in begins_file  # the first record is an earlier split's, or the header
        parts: list[str] = []
        for _, line in lines:
            parts.append(line)
            quoted = ends_quoted(line, quoted)
            if not quoted:
                record = joined(parts, split)
                parts = []
                if record and not passed_over:
                    yield record
                passed_over = passed_over and not record
        if parts and not passed_over:
            yield joined(parts + rests.get(split + 1, []), split)

    return lines.mapPartitionsWithIndex(records)


def read_large_files(spark: SparkSession, files: list[str], options: dict) -> DataFrame:
    """CSV files with the same header, as text columns, each file split among tasks."""
    reader = spark.read.options(**options | {"lineSep": "\n"})
    if not has_line_breaks(spark, files):
        return reader.option("multiLine", "false").csv(files)
    schema = StructType()
    for name in spark.read.options(**options).csv(files[0]).columns:
        schema.add(name, StringType())
    return reader.option("header", "false").schema(schema).csv(whole_records(spark, files))
