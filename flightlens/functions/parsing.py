"""Turn the raw text of the on-time files into typed values.

Every field of a landed line is text.  A field is missing when it is null or
exactly ``NA`` (the files' null token).  Numbers ignore surrounding ASCII
spaces and must be a plain decimal or exponent numeral, or a NaN / infinity
spelling in any letter case; anything else (``12a``, ``1,024``, a Unicode
minus, empty text) reads as null.  All of this is built from Spark's own
column functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null token of the yearly flight files.
MISSING_TOKEN = "NA"

# Characters of a decimal or exponent numeral.  Text made only of these
# that Spark's cast reads as a double is exactly a signed decimal or
# exponent numeral (7, -4, 1., .5, 1e2, 2.5E-3): forms the cast would also
# take, such as 1d, hex floats or tab padding, need other characters.
NUMERAL_CHARS = "0123456789.eE+-"
# NaN and Infinity spellings (compared in lower case) and their values.
SPECIAL_VALUES = {
    "nan": float("nan"), "+nan": float("nan"), "-nan": float("nan"),
    "infinity": float("inf"), "+infinity": float("inf"), "-infinity": float("-inf"),
}
# Characters of a signed run of digits, parsed without a detour through double.
INTEGER_CHARS = "0123456789+-"
# The 4-digit year in a yearly file name such as ontime/1987.csv.
PERIOD_PATTERN = r"([0-9]{4})\.csv$"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_LIMIT = 2.0**63


def _special_map() -> Column:
    pairs = []
    for spelling, value in SPECIAL_VALUES.items():
        pairs += [F.lit(spelling), F.lit(value)]
    return F.create_map(*pairs)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the field is null or exactly the text NA."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_TOKEN))


def present_text(c: str | Column) -> Column:
    """The field's exact text, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def _only(text: Column, chars: str) -> Column:
    """True when trimming ``chars`` leaves nothing, so the text holds no other character."""
    return F.ltrim(text, F.lit(chars)) == F.lit("")


def parse_double(c: str | Column) -> Column:
    """Text to double under the file rule; NaN and infinities are kept.

    ``NA`` and other text fail the character test and read as null; the
    test trims characters rather than matching a regular expression, which
    keeps the per-field cost low.
    """
    text = F.trim(_col(c))
    plain = _only(text, NUMERAL_CHARS)
    return F.when(plain, text.try_cast("double")).otherwise(F.try_element_at(_special_map(), F.lower(text)))


def is_numeral(c: str | Column) -> Column:
    """True when the space-trimmed text reads as a number."""
    return parse_double(c).isNotNull()


def is_nan_text(c: str | Column) -> Column:
    """True when the trimmed text spells NaN in any letter case."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("nan"), F.lit(False))


# Spark orders NaN above every number, so the range tests below also keep
# NaN out: NaN >= low holds but NaN <= high does not.


def parse_int(c: str | Column) -> Column:
    """Text to int, keeping whole numbers only (1987 and 1.987e3 read 1987)."""
    d = parse_double(c)
    in_range = (d >= F.lit(float(_INT_MIN))) & (d <= F.lit(float(_INT_MAX)))
    return F.when(in_range & (d == F.floor(d)), d.cast("int"))


def parse_long(c: str | Column) -> Column:
    """Text to bigint, keeping whole numbers only.

    Digit strings are cast directly so that values above 2**53 keep every
    digit; other numerals go through double.
    """
    text = F.trim(_col(c))
    d = parse_double(c)
    in_range = (d >= F.lit(-_LONG_LIMIT)) & (d < F.lit(_LONG_LIMIT))
    from_double = F.when(in_range & (d == F.floor(d)), d.cast("bigint"))
    digits_only = _only(text, INTEGER_CHARS)
    return F.coalesce(F.when(digits_only, text.try_cast("bigint")), from_double)


def parse_flag(c: str | Column) -> Column:
    """A flag is the parsed number truncated toward zero: 1.0 reads 1, 2 stays 2."""
    d = parse_double(c)
    return F.when((d > F.lit(float(_INT_MIN) - 1.0)) & (d < F.lit(float(_INT_MAX) + 1.0)), d.cast("int"))


def period_of(source_file: str | Column) -> Column:
    """The file year of a landed line, taken from its file name."""
    year = F.regexp_extract(_col(source_file), PERIOD_PATTERN, 1)
    return F.when(year != "", year.cast("int"))


def parse_numeral(c: str | Column) -> Column:
    """``parse_double`` without the NaN and infinity spellings."""
    text = F.trim(_col(c))
    return F.when(_only(text, NUMERAL_CHARS), text.try_cast("double"))


# The rules below take numbers that are already read (see landing.with_numbers).


def whole_number(number: str | Column) -> Column:
    """The number as an int, or null when it has a fraction or is out of range."""
    d = _col(number)
    return F.when(d.between(float(_INT_MIN), float(_INT_MAX)) & (d == F.floor(d)), d.cast("int"))


def date_of(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date that three numbers name (years 1 to 9999), or null when the calendar has none."""
    y, m, d = (_col(c) for c in (year, month, day))
    whole = (y == F.floor(y)) & (m == F.floor(m)) & (d == F.floor(d))
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    counted = F.date_add(F.make_date(y.cast("int"), m.cast("int"), F.lit(1)), d.cast("int") - 1)
    return F.when(whole & in_range, F.when(F.dayofmonth(counted) == d, counted))


def clock_minutes(number: str | Column) -> Column:
    """Minutes after midnight of an hhmm number (0 to 2400, minutes below 60)."""
    t = whole_number(number)
    return F.when(t.between(0, 2400) & (t % 100 < 60), F.floor(t / 100).cast("int") * 60 + t % 100)
