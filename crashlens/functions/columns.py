"""Column expressions shared by the analyses.

All of them are built from Spark's own functions and stay inside generated
code, except ``normal_text``, which needs Unicode NFKC folding and runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schemas as S


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_in(c: str | Column, values: Iterable[str]) -> Column:
    """True when the value is present and none of ``values``; NULL fails."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(list(values))


def contains_any(c: str | Column, texts: Iterable[str]) -> Column:
    """Case-sensitive substring test for any of ``texts``; NULL for NULL input."""
    c = col_of(c)
    return reduce(lambda a, b: a | b, [c.contains(t) for t in texts])


def any_of(columns: Iterable[str | Column], test: Callable[[Column], Column]) -> Column:
    """``test`` ORed across sibling columns; TRUE OR NULL passes."""
    return reduce(lambda a, b: a | b, [test(col_of(c)) for c in columns])


def is_driver(type_col: str | Column = "PRSN_TYPE_ID", marker: str = S.DRIVER_MARKER) -> Column:
    """A person row is a driver's when its type contains ``marker``."""
    return F.coalesce(col_of(type_col).contains(marker), F.lit(False))


def valid_licence(c: str | Column = "DRVR_LIC_TYPE_ID") -> Column:
    return col_of(c).isin(list(S.VALID_LICENCE_TYPES))


def damage_level(c: str | Column) -> Column:
    """The integer right after a leading ``DAMAGED ``; NULL for anything else."""
    digits = F.regexp_extract(col_of(c), r"^DAMAGED ([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def damage_above_as_text(c: str | Column, threshold: str = "DAMAGED 4") -> Column:
    """The extracts' own test for heavy damage: text order, placeholders excluded."""
    c = col_of(c)
    return (c > F.lit(threshold)) & not_in(c, S.DAMAGE_SCALE_SENTINELS)


# Characters a vehicle identification number may hold: digits and capitals without I, O and Q.
VIN_PATTERN = r"^[A-HJ-NPR-Z0-9]{17}\z"


def valid_vin(c: str | Column = "VIN") -> Column:
    """Seventeen allowed characters, not all the same one (so no all-zero placeholder)."""
    c = col_of(c)
    same_char = c == F.repeat(F.substring(c, 1, 1), 17)
    return F.coalesce(c.rlike(VIN_PATTERN) & ~same_char, F.lit(False))


def clean_vin(c: str | Column = "VIN", length: int = 17) -> Column:
    """The VIN without outer spaces, in capitals, with the letters I, O and Q, which no VIN holds, read as 1 and 0.

    NULL unless that gives ``length`` letters and digits, not all the same."""
    text = F.translate(F.upper(F.trim(col_of(c))), "IOQ", "100")
    return F.when(text.rlike(rf"^[A-Z0-9]{{{length}}}\z") & (text != F.repeat(F.substring(text, 1, 1), F.lit(length))), text)


def row_key(df: DataFrame) -> list[Column]:
    """Columns that are equal for equal rows only, far smaller than the rows: grouping by them takes less memory and shuffle.

    Text and whole numbers become one SHA-256 digest, of the fields' lengths (-1 for NULL) and then the fields,
    so that no two rows give the same text.  Columns of other types stay as they are."""
    digested = [c for c, kind in df.dtypes if kind in ("string", "bigint", "int", "smallint", "tinyint", "boolean")]
    texts = [F.col(f"`{c}`").cast("string") for c in digested]
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(text), F.lit(-1)).cast("string") for text in texts])
    digest = F.unhex(F.sha2(F.concat(lengths, F.lit(":"), F.concat_ws("", *texts)), 256))
    return [digest.alias("_row"), *[F.col(f"`{c}`") for c in df.columns if c not in digested]]


def digit_age(c: str | Column = "PRSN_AGE") -> Column:
    """The age when the text is ASCII digits only, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def normal_form(text: str) -> str:
    """NFKC, white-space runs to one space, trimmed, upper-cased."""
    return " ".join(unicodedata.normalize("NFKC", text).split()).upper()


def normal_text(c: str | Column) -> Column:
    """``normal_form`` of a text column, as an Arrow-batched pandas UDF; NULL stays NULL.

    The batch function is built here rather than at module level so that it
    ships to the Python workers by value, with no need for this package to
    be installed on them.
    """

    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        return texts.map(lambda t: " ".join(ud.normalize("NFKC", t).split()).upper(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())(col_of(c))
