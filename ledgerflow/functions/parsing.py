"""Strict parsing of text cells into ledger types.

Nothing is guessed: a value that does not match its format becomes NULL and
is reported by the caller as invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" (the pandas CSV defaults), matched exactly.
MISSING_MARKERS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                   "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

_ISO = (r"^(\d{4})-(\d{2})-(\d{2})"
        r"(?:[ T](\d{2}):(\d{2}):([0-5]\d(?:\.\d{1,6})?))?\z")
_ISO_DATETIME = (r"^(\d{4})-(\d{2})-(\d{2})"
                 r"[ T](\d{2}):(\d{2}):([0-5]\d(?:\.\d{1,6})?)\z")
_PLAIN_DECIMAL = r"^\s*[+-]?\d+(?:\.\d+)?\s*$"
_JSON_NUMBER = r"^\s*-?(?:\d+)(?:\.\d+)?(?:[eE][+-]?\d+)?\s*$"
_NUMBER = r"^[+-]?\d+(?:\.\d+)?$"
TRUE_WORDS = ["true", "t", "yes", "y"]
FALSE_WORDS = ["false", "f", "no", "n"]


def missing_to_null(cell: Column) -> Column:
    """NULL for an empty cell or a missing marker, else the text unchanged."""
    return F.when(cell.isNull() | cell.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(cell)


def _timestamp(cell: Column, pattern: str) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(cell, pattern, i)

    has_time = part(4) != F.lit("")
    return F.when(cell.rlike(pattern), F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        F.when(has_time, part(4).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, part(5).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, part(6).cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)"))))


def parse_iso_timestamp(cell: Column) -> Column:
    """ISO date, or date-time with space or T and an optional fraction; calendar-checked."""
    return _timestamp(cell, _ISO)


def parse_iso_datetime(cell: Column) -> Column:
    """ISO date-time only (space or T, optional fraction up to microseconds)."""
    return _timestamp(cell, _ISO_DATETIME)


def _to_cents(text: Column) -> Column:
    # Whatever follows the third decimal only matters as being more than nothing; "$11" is the first group and a 1.
    short = F.regexp_replace(F.trim(text), r"^([^.eE]*\.\d{3})\d*[1-9]\d*$", "$11")
    exact = F.coalesce(short.try_cast("decimal(38,20)"), short.try_cast("decimal(38,10)"))
    return F.bround(exact, 2).try_cast("decimal(18,2)")


def parse_plain_amount(cell: Column) -> Column:
    """Optional sign, digits, optional point and digits, spaces around; half-even to cents."""
    return F.when(cell.rlike(_PLAIN_DECIMAL), _to_cents(cell))


def parse_json_amount(cell: Column) -> Column:
    """A JSON number or numeric text (exponent allowed); half-even to cents."""
    return F.when(cell.rlike(_JSON_NUMBER) | cell.rlike(_PLAIN_DECIMAL), _to_cents(cell))


def parse_flag(cell: Column) -> Column:
    """true/false, t/f, yes/no, y/n in any case, or a number (non-zero is true)."""
    low = F.lower(F.trim(cell))
    return (F.when(low.isin(*TRUE_WORDS), F.lit(True))
            .when(low.isin(*FALSE_WORDS), F.lit(False))
            .when(low.rlike(_NUMBER), low.try_cast("decimal(38,10)") != 0))


def parse_json_flag(cell: Column) -> Column:
    """A JSON boolean or the text true/false in any case."""
    low = F.lower(cell)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def json_object(text: Column) -> Column:
    """The JSON object that the whole text is, as a variant with exact decimals; NULL for any other text.

    The parser stops at the end of a value.  Inside brackets it has to go on to the end of the text, and finds
    what follows the object: another value, or a stray brace, which makes it invalid.
    """
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first, second = (F.try_variant_get(values, f"$[{i}]", "variant") for i in (0, 1))
    return F.when(F.schema_of_variant(first).startswith("OBJECT") & second.isNull(), first)
