"""Quality rules for documents, with the frequency of lines across documents.

Two kinds of rules.  A document fails by itself if it is short or says the
same over and over.  Then lines are compared across documents: a line found
in several of a host's documents is boilerplate, a short one only if it is in
more than a small share of them, as ordinary texts may have it in common.  Such lines
are taken out, and a document of which little is left is rejected.

Every different document counts for a line, but copies of one article count as
one.  Exact copies have the same text.  Slightly changed ones are known by what
is left of them without the lines that others share, edited or not: nothing in
most copies, and a part in the rest, which are told by a shared line that mostly
stands in such copies.  All work is in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.columns import let
from crashlens.llm.stored import stored_table

_SPACE = "[\\x20\\x09-\\x0D]+"
#: A line is boilerplate in so many of its host's documents; a short one in more than this share of them, too.
LINE_SHARE, LINE_DOCUMENTS = 0.01, 10
#: A line of ten words or more is long.
_LONG = "(?:[^\\x20\\x09-\\x0D]++[\\x20\\x09-\\x0D]++){9}[^\\x20\\x09-\\x0D]"
#: Lines with the same smallest hash of so many words in a row are versions of one line.
WINDOW = 5
#: A document with more than this share of its characters in lines of its own is no edited copy.
OWN_SHARE = 0.7
#: A document is depleted if less than this share of its characters is left.
LEAST_LEFT = 0.3


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that the text has twice or more."""

    def covered(windows: Column) -> Column:
        """Sorted by hash, equal windows are neighbours; their places then say which words they cover."""
        again = F.filter(windows, lambda w, k: (w["h"] == F.get(windows, k - 1)["h"]) | (w["h"] == F.get(windows, k + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(placed, covered)).otherwise(0)

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(F.transform(starts, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))), count)


def text_counts(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text.

    A null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(F.array_remove(F.split(text, _SPACE), ""), counts)


def fails_alone(counts: Column) -> Column:
    """Whether a text with these counts is too short, or more than half of it is repeated."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _row_key(host: str) -> list[Column]:
    """Two columns that name a row even where doc_id is null or repeats."""
    return [F.coalesce(F.col("doc_id"), F.lit(-1)).alias("_id"), F.xxhash64("doc_id", host, "text").alias("_row")]


def _version(line: Column) -> Column:
    """The smallest hash of five words in a row, which most small edits of a long line leave as it is."""

    def smallest(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(1)))
        return F.array_min(F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)])))

    return let(F.split(line, _SPACE), smallest)


def boilerplate_lines(documents: DataFrame, host: str = "source", share: float = LINE_SHARE, least: int = LINE_DOCUMENTS) -> DataFrame:
    """(_id, _row, removed, removed_chars) for each row of ``documents`` that has boilerplate lines.

    ``removed`` holds the places of those lines, sorted, from 0.  Lines are
    compared in lower case, without outer spaces; empty ones are never boilerplate.
    Rows without a host form a host of their own."""

    def hashes(line: Column) -> Column:
        compared = F.lower(F.trim(line))
        return F.when(compared != "", F.struct(F.xxhash64(compared).alias("line"), _version(compared).alias("version"), compared.rlike(_LONG).alias("long"), F.length(line).alias("chars")))

    hashed = documents.select(*_row_key(host), F.coalesce(host, F.lit("")).alias("_host"), F.xxhash64("text").alias("_text"), F.transform(F.split("text", "\n"), hashes).alias("_lines"))
    lines = hashed.select("_id", "_row", "_host", "_text", F.posexplode("_lines").alias("place", "_line")).where(F.col("_line").isNotNull())
    placed = stored_table(documents.sparkSession, lines.select("_id", "_row", "_host", "_text", "place", "_line.*"))  # lines are hashed only once
    shared = placed.groupBy("_host", "version", "_text").agg(F.lit(1).alias("_one")).groupBy("_host", "version").agg(F.count("_one").alias("_n")).where(F.col("_n") >= least)
    marked = placed.join(shared.select("_host", "version", F.lit(True).alias("_shared")), ["_host", "version"], "left")
    # What a document has of its own is known by its smallest hash; null if it has nothing.  What it shares, by the first and
    # the last of its shared lines in an order by hash, long ones before short: most copies of an article agree in both.
    is_own, place_in_order = F.col("_shared").isNull(), F.struct(~F.col("long"), "version")
    parted = marked.groupBy("_id", "_row", "_host", "_text").agg(
        F.min(F.when(is_own, F.col("version"))).alias("_own"),
        (F.coalesce(F.sum(F.when(is_own, F.col("chars"))), F.lit(0)) > OWN_SHARE * F.sum("chars")).alias("_apart"),
        F.min(F.when(~is_own, place_in_order))["version"].alias("_first"),
        F.max(F.when(~is_own, F.struct("long", "version")))["version"].alias("_last"),
        F.collect_list(F.when(~is_own, F.struct("place", "line", "long", "chars"))).alias("_lines"),
    )
    parted = stored_table(documents.sparkSession, parted.where(F.size("_lines") > 0))
    ends = parted.groupBy("_host", "_first", "_last", "_own", "_text").agg(F.lit(1).alias("_one"))
    ends = ends.select("_host", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_end"), F.col("_own").isNull().alias("_bare"))
    copied = ends.groupBy("_host", "_end").agg(F.count_if("_bare").alias("_n"), F.count("*").alias("_all")).where("2 * _n > _all").select("_host", "_end", F.lit(True).alias("_copied"))
    told = parted
    for end in ("_first", "_last"):
        told = told.join(copied.select("_host", F.col("_end").alias(end), F.col("_copied").alias(f"{end}_copied")), ["_host", end], "left")
    is_copy = F.col("_own").isNull() | (~F.col("_apart") & F.coalesce("_first_copied", "_last_copied", F.lit(False)))
    counted_as = F.struct(is_copy.alias("copy"), F.when(is_copy, F.col("_first")).otherwise(F.col("_own")).alias("of"))
    candidates = told.select("_id", "_row", "_host", counted_as.alias("_document"), F.explode("_lines").alias("_line")).select("_id", "_row", "_host", "_document", "_line.*")
    by_document = candidates.groupBy("_host", "line", "long", "_document").agg(F.lit(1).alias("_one"))
    sizes = documents.select(F.coalesce(host, F.lit("")).alias("_host"), F.xxhash64("text").alias("_text")).distinct().groupBy("_host").agg(F.count("*").alias("n_host"))
    frequent = by_document.groupBy("_host", "line", "long").agg(F.count("_one").alias("n_documents")).where(F.col("n_documents") >= least).join(sizes, "_host").where(F.col("long") | (F.col("n_documents") > share * F.col("n_host")))
    found = candidates.join(frequent.select("_host", "line"), ["_host", "line"])
    return found.groupBy("_id", "_row", "place").agg(F.first("chars").alias("chars")).groupBy("_id", "_row").agg(F.array_sort(F.collect_list("place")).alias("removed"), F.sum("chars").alias("removed_chars"))


def _is_depleted() -> Column:
    return F.coalesce(F.col("_chars") - F.col("removed_chars") < LEAST_LEFT * F.col("_chars"), F.lit(False))


def judged_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """One row for each row of ``documents``: its counts, base_failed, and whether it is kept.

    Also gives the number of boilerplate lines.  An empty table gives an empty
    result; columns other than doc_id, text and ``host`` are ignored."""
    counted = documents.select(*_row_key(host), "doc_id", F.length("text").alias("_chars"), text_counts(F.col("text")).alias("_counts"))
    judged = counted.join(boilerplate_lines(documents, host), ["_id", "_row"], "left")
    failed = fails_alone(F.col("_counts"))
    return judged.select(
        "doc_id", "_counts.*", failed.alias("base_failed"), (~failed & ~_is_depleted()).alias("kept"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_boilerplate_lines")
    )


def clean_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the rules keep, in their own columns, without their boilerplate lines.

    Columns may have any names; those beside doc_id, text and ``host`` are only passed on."""
    good = documents.where(~let(text_counts(F.col("text")), fails_alone))
    base = good.select(F.struct(*documents.columns).alias("_document"), *_row_key(host), F.length("text").alias("_chars"))
    judged = base.join(boilerplate_lines(documents, host), ["_id", "_row"], "left").where(~_is_depleted())

    def without(lines: Column) -> Column:
        """The lines that stand between the removed ones, and after the last."""
        bounds = F.arrays_zip(F.concat(F.array(F.lit(-1)), "removed").alias("a"), F.concat("removed", F.array(F.size(lines))).alias("b"))
        return F.flatten(F.transform(bounds, lambda x: F.slice(lines, x["a"] + 2, x["b"] - x["a"] - 1)))

    text = F.col("_document.text")
    cleaned = F.when(F.col("removed").isNotNull(), F.array_join(let(F.split(text, "\n"), without), "\n")).otherwise(text)
    return judged.select(*[(cleaned if name == "text" else F.col("_document").getField(name)).alias(name) for name in documents.columns])
