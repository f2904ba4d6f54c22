"""Keyed pseudonyms that keep the format of personal data in texts.

Card, phone and social security numbers, network addresses and dates are
found by pattern and checked: card numbers by their check digit, dates by the
calendar.  Each is then permuted among all values of its format by a Feistel
network whose rounds are keyed digests.  Equal values get equal pseudonyms in
all documents, different ones never the same.  Mail addresses and secrets
have no such format; a keyed digest takes their place.  All work is in
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.columns import let

_OCTET = "(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)"
#: Each kind's pattern, in the order in which they are tried at a place.  Groups that may repeat without
#: a limit are possessive: Java's matcher would otherwise need more stack for each repetition.
PATTERNS = {
    "mail": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?:\b(?i:password|passwd|secret|token|api_?key)\s*[=:]\s*\"?[^\s\"]{6,}\"?)|\bAKIA[0-9A-Z]{16}\b",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
}
#: Digits with at most a space or hyphen between them, up to where another kind begins.  Cards are looked for within.
PATTERNS["card"] = rf"(?<!\d)\d(?:[ -]?(?!{'|'.join(PATTERNS.values())})\d){{12,}}+"
#: How cards are usually written, then any other grouping of 13 to 19 digits.
_CARD_LAYOUTS = [r"\d{13,19}", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}", r"\d{4}([ -])\d{6}\1\d{4,5}"]
_CARD_GROUPINGS = [rf"\d(?:[ -]?\d){{{n - 1}}}" for n in (16, 15, 19, 18, 17, 14, 13)]
_ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: A plus sign and a country's calling code, which is the same in every way to write a number.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Long runs of numbers are searched for cards in blocks of this many characters.
_BLOCK = 512
#: More than a card of 19 spaced digits and another that overlaps it take.
_REACH = 80
_ROUNDS = 8
#: Dates are permuted within spans of this many days from 1950 on: 75 x 487, a hundred years.
_SPAN = (75, 487)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[part.cast("string") for part in parts]), 256)


def permuted(a: Column, b: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """The pair (a, b), with a below ``high`` and b below ``low``, permuted among all such pairs.

    The two take turns: to each is added a keyed digest of the other."""

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.when(even, pair["b"]).otherwise(pair["a"])
        added = F.conv(F.substring(_digest(key, F.lit(kind), high, low, i, other), 1, 14), 16, 10).cast("long")
        return F.struct(
            F.when(even, F.pmod(pair["a"] + added, high)).otherwise(pair["a"]).alias("a"),
            F.when(even, pair["b"]).otherwise(F.pmod(pair["b"] + added, low)).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, turn)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 18 digits, permuted among those of its length."""
    longer, shorter = F.ceil(F.length(digits) / 2).cast("int"), F.floor(F.length(digits) / 2).cast("int")
    high, low = (F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long") for n in (longer, shorter))
    pair = permuted(F.left(digits, longer), F.right(digits, shorter), high, low, key, kind)
    return let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), longer, F.lit("0")), F.lpad(p["b"].cast("string"), shorter, F.lit("0"))))


def _in_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced by ``digits``, in order."""

    def letter(i: Column) -> Column:
        here, place = F.substring(found, i, F.lit(1)), F.length(F.regexp_replace(F.substring(found, F.lit(1), i), "[^0-9]", ""))
        return F.when(here.rlike("[0-9]"), F.substring(digits, place, F.lit(1))).otherwise(here)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), letter), "")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _number(found: Column, key: str, kind: str) -> Column:
    return let(_permuted_digits(_digits(found), key, kind), lambda digits: _in_format(found, digits))


def _phone(found: Column, key: str) -> Column:
    """The country code stays, so a number has one pseudonym in all notations."""
    code = F.regexp_extract(found, _COUNTRY, 0)
    return let(code, lambda code: F.concat(code, _number(F.substring(found, F.length(code) + 1, F.length(found)), key, "phone")))


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(found: Column, key: str) -> Column:
    """Another number whose check digit is right."""
    digits = _digits(found)

    def checked(body: Column) -> Column:
        return F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(body, last.cast("string"))), _luhn), F.lit(0))

    body = _permuted_digits(F.left(digits, F.length(digits) - 1), key, "card")
    return let(let(body, checked), lambda number: _in_format(found, number))


def _valid_cards(text: Column, layouts: list[str]) -> Column:
    """(place, rank, card) of each run of whole numbers in one of the layouts whose check digit is right."""

    def at(i: Column) -> Column:
        here = F.substring(text, i, F.lit(40))
        return F.array(*[F.struct(i.alias("i"), F.lit(rank).alias("rank"), F.regexp_extract(here, rf"^{layout}(?!\d)", 0).alias("card")) for rank, layout in enumerate(layouts)])

    starts = F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)).rlike("\\d") & ((i == 1) | ~F.substring(text, i - 1, F.lit(1)).rlike("\\d")))
    return F.filter(F.flatten(F.transform(starts, at)), lambda x: (x["card"] != "") & _luhn(_digits(x["card"])))


def _cards(found: Column, key: str) -> Column:
    """``found`` with another number for each card number in it.

    A card may stand beside other numbers, such as its expiry date.  Numbers
    with a wrong check digit are no card numbers and stay.  The string is read
    in blocks, each with what stands around it, so that time grows with its length."""

    def with_others(text: Column, usual: Column) -> Column:
        apart = lambda x: ~F.exists(usual, lambda y: (y["i"] < x["i"] + F.length(x["card"])) & (x["i"] < y["i"] + F.length(y["card"])))
        return F.concat(usual, F.filter(_valid_cards(text, _CARD_GROUPINGS), apart))

    def replaced(state: Column, around: Column) -> Column:
        """The state after one more block: from left to right, without the cards that overlap one before."""
        before, size = F.length(around["before"]), F.length(around["block"])
        text = F.concat(around["before"], around["block"], around["after"])
        cards = let(text, lambda text: let(_valid_cards(text, _CARD_LAYOUTS), lambda usual: with_others(text, usual)))
        begun_here = F.filter(cards, lambda x: (x["i"] > before) & (x["i"] <= before + size))

        def step(state: Column, x: Column) -> Column:
            place = x["i"] - before
            done = F.concat(state["done"], F.substring(around["block"], state["next"], place - state["next"]), _card(x["card"], key))
            return F.when(place >= state["next"], F.struct(done.alias("done"), (place + F.length(x["card"])).alias("next"))).otherwise(state)

        def finish(last: Column) -> Column:
            done = F.concat(state["done"], last["done"], F.substring(around["block"], last["next"], size))
            return F.struct(done.alias("done"), F.greatest(last["next"] - size, F.lit(1)).alias("next"))

        return F.aggregate(F.array_sort(begun_here), F.struct(F.lit("").alias("done"), state["next"].alias("next")), step, finish)

    def in_blocks(blocks: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            before, after = (F.coalesce(cut(F.get(blocks, j), F.lit(_REACH)), F.lit("")) for cut, j in ((F.right, i - 1), (F.left, i + 1)))
            around = F.struct(before.alias("before"), F.get(blocks, i).alias("block"), after.alias("after"))
            return let(around, lambda around: replaced(state, around))

        start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(blocks) - 1), start, step, lambda state: state["done"])

    return let(F.regexp_extract_all(found, F.lit(f".{{1,{_BLOCK}}}"), F.lit(0)), in_blocks)


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, "\\."), lambda octet: octet.cast("long"))
    half = lambda octets, i: F.get(octets, F.lit(i)) * 256 + F.get(octets, F.lit(i + 1))
    size = F.lit(65536)
    pair = let(octets, lambda octets: permuted(half(octets, 0), half(octets, 2), size, size, key, "address"))
    return let(pair, lambda p: F.concat_ws(".", *[F.floor(p[x] / d).cast("long") % 256 for x in "ab" for d in (256, 1)]))


def _date(found: Column, key: str) -> Column:
    """Another date, written alike.  What the calendar doesn't have stays.

    With slashes, the day comes first if it can.  Dates where it can't, as the second number is above
    12, are only exchanged among themselves: else two dates could become one text."""
    high, low = _SPAN
    first = F.lit("1950-01-01").cast("date")

    def moved(day: Column) -> Column:
        within = F.pmod(day, F.lit(high * low))
        pair = permuted(F.floor(within / low), within % low, F.lit(high), F.lit(low), key, "date")
        return let(pair, lambda p: (day - within + p["a"] * low + p["b"]).cast("int"))

    def moved_late(day: Column) -> Column:
        """Moved on until the day of the month is above 12 again, which takes two moves or three as a rule."""
        is_late = lambda day: F.dayofmonth(F.date_add(first, day)) > 12
        return F.aggregate(F.sequence(F.lit(1), F.lit(200)), moved(day), lambda now, _: F.when(is_late(now), now).otherwise(moved(now)))

    changed = F.lit(None).cast("string")
    for layout, move in {"MM/dd/yyyy": moved_late, "dd/MM/yyyy": moved, "dd.MM.yyyy": moved, "yyyy-MM-dd": moved}.items():
        day = F.datediff(F.try_to_timestamp(found, F.lit(layout)).cast("date"), first)
        changed = F.when(day.isNotNull(), F.date_format(F.date_add(first, let(day, move)), layout)).otherwise(changed)
    return F.coalesce(changed, found)


def _secret(found: Column, key: str) -> Column:
    """The label and quotes stay; the secret becomes as much of its digest."""
    label = F.regexp_extract(found, r"^(?:AKIA|[^=:]*[=:]\s*\"?)", 0)
    quote = F.regexp_extract(found, '"?$', 0)

    def alias(label: Column) -> Column:
        value = F.rtrim(F.substring(found, F.length(label) + 1, F.length(found)), F.lit('"'))
        digest = F.left(_digest(key, F.lit("secret"), value), F.length(value))
        return F.concat(label, F.when(label == "AKIA", F.upper(digest)).otherwise(digest), quote)

    return let(label, alias)


def _mail(found: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.left(_digest(key, F.lit("mail"), F.lower(found)), F.lit(16)), F.lit("@mail.invalid"))


def pseudonym(found: Column, key: str) -> Column:
    """What takes the place of a string that one of PATTERNS matched."""
    make = {"mail": _mail, "secret": _secret, "address": _address, "date": _date, "phone": _phone}
    make["social"] = lambda found, key: _number(found, key, "social")
    chosen = _cards(found, key)
    for kind in reversed(make):
        chosen = F.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), make[kind](found, key)).otherwise(chosen)
    return chosen


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, in the same columns and rows.

    The same ``key`` gives the same pseudonyms in every run; whoever has it can
    undo the permutations.  Null and empty texts stay as they are."""
    found = documents.select(F.struct(*documents.columns).alias("_document"), F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)).alias("_found"))
    before = F.col("_document.text")
    aliases = F.transform("_found", lambda x: pseudonym(x, key))
    joined = F.array_join(F.zip_with(F.split(before, _ANY, -1), aliases, lambda between, alias: F.concat(between, F.coalesce(alias, F.lit("")))), "")
    text = F.when(F.size("_found") > 0, joined).otherwise(before)
    return found.select(*[(text if name == "text" else F.col("_document").getField(name)).alias(name) for name in documents.columns])


def pseudonymised_texts(documents: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, changed) for every row of ``documents``: its text without personal data."""
    both = documents.select("doc_id", "text", F.col("text").alias("_before"))
    return pseudonymised(both, key).select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("_before"))).alias("changed"))
