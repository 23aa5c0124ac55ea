"""Tolerant parsers for text as the feeds type it: years, counts, magnitudes, money, dates.

All parsers are pure column expressions (regular expressions, guarded casts), so
they run inside whole-stage code generation.  Every text-to-number cast is
guarded by a pattern: Spark's cast accepts forms such as ``'5d'`` that are not
numbers, and under ANSI mode an unguarded cast of bad text fails the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number as Python's float() reads it, without 'nan'/'inf': sign, digits with
# an optional point and digits (or a leading point), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Digits with an optional point and digits, nothing else.
DECIMAL_PATTERN = r"^\d+(\.\d+)?$"
# Only digits.
DIGITS_PATTERN = r"^\d+$"
# Numbers written with points between groups of three digits: 1.234.567.
GROUPED_POINTS_PATTERN = r"^\d{1,3}(\.\d{3})+$"
# A decimal comma, optionally with an exponent: 5,5 or 1,37e+09.
DECIMAL_COMMA_PATTERN = r"^\d+,\d{1,2}(e[+-]\d+)?$"
# Digits and points as a valid number (no sign, no exponent).
DIGITS_POINTS_NUMBER = r"^(\d+\.?\d*|\.\d+)$"

MONTHS = ["january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december"]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace column ``name`` by a value that is computed once for each row.

    Spark repeats the expression of an ordinary column in every filter on it,
    which costs more than the rest of a row where the column is read from text.
    It does not repeat what a generator returns.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))


def strip_ws(text: Column) -> Column:
    """Remove white space at both ends (spaces, tabs, newlines)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def to_double(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """``text`` as a double when it matches ``pattern``, else NULL."""
    return F.when(text.rlike(pattern), text.try_cast("double"))


def truncate_int(value: Column) -> Column:
    """A double truncated toward zero to an int; out-of-range values give NULL."""
    return value.try_cast("int")


def year_from_text(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Typed year text to an integer year.

    The text is trimmed; a plain number is truncated toward zero ('2019.7' is
    2019); ranges, words and blanks ('2019-2020', 'unknown', '') give NULL.
    """
    return truncate_int(to_double(strip_ws(text), pattern))


def listing_year(text: Column) -> Column:
    """Year of a breach listing: digits with an optional decimal part, truncated."""
    return year_from_text(text, DECIMAL_PATTERN)


def count_text(text: Column) -> Column:
    """Normalised count text: the first step of :func:`parse_count`.

    Lower-case and trim; drop bracketed footnotes '[..]'; points between groups
    of three digits are thousands marks; 'digits,1-2 digits[exponent]' has a
    decimal comma; otherwise commas are thousands marks; spaces go.
    """
    def with_points(s: Column) -> Column:
        return (F.when(s.rlike(GROUPED_POINTS_PATTERN), F.replace(s, F.lit("."), F.lit("")))
                .when(s.rlike(DECIMAL_COMMA_PATTERN), F.replace(s, F.lit(","), F.lit(".")))
                .otherwise(F.replace(s, F.lit(","), F.lit(""))))

    plain = strip_ws(F.regexp_replace(F.lower(strip_ws(text)), r"\[.*?\]", ""))
    return F.replace(bound(plain, with_points), F.lit(" "), F.lit(""))


def count_from_text(s: Column) -> Column:
    """Number from normalised count text: the second step of :func:`parse_count`.

    A plain number is the value; else a leading number followed by k, m or b is
    multiplied by 1e3, 1e6 or 1e9 (any following word starting with one of these
    letters counts, so '10 breaches' reads as 1e10).  Anything else is NULL.
    """
    lead = F.regexp_extract(s, r"^([\d.]+)", 1)
    unit = F.regexp_extract(s, r"^[\d.]+([kmb]?)", 1)
    mult = (F.when(unit == "k", F.lit(1e3)).when(unit == "m", F.lit(1e6))
            .when(unit == "b", F.lit(1e9)).otherwise(F.lit(1.0)))
    scaled = F.when(lead.rlike(DIGITS_POINTS_NUMBER), lead.try_cast("double") * mult)
    return F.coalesce(to_double(s), scaled)


def parse_count(text: Column) -> Column:
    """Number of records from messy text such as '15,000,000', '1.234.567', '3m'.

    One expression; inside wide projections prefer :func:`with_count`, which
    evaluates the normalised text once.
    """
    return count_from_text(count_text(text))


def with_count(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` = :func:`parse_count` of column ``source``, in two projections."""
    tmp = f"_{target}_text"
    return (df.withColumn(tmp, count_text(F.col(source)))
              .withColumn(target, count_from_text(F.col(tmp))).drop(tmp))


def parse_magnitude(text: Column) -> Column:
    """First number anywhere in the text, times its unit word.

    Commas are dropped first; the first run of digits and points is the number
    (NULL if it is not a valid number such as '1.2.3'); a following 'm', 'b' or
    'k' ending a word, or 'million', 'billion', 'thousand', multiplies it.
    """
    s = F.regexp_replace(F.lower(text), ",", "")
    pattern = r"([\d.]+)\s*(m\b|million|b\b|billion|k\b|thousand)?"

    def value(found: Column) -> Column:
        num, unit = found["num"], found["unit"]
        mult = (F.when(unit.isin("m", "million"), F.lit(1e6))
                .when(unit.isin("b", "billion"), F.lit(1e9))
                .when(unit.isin("k", "thousand"), F.lit(1e3))
                .otherwise(F.lit(1.0)))
        return F.when(num.rlike(DIGITS_POINTS_NUMBER), num.try_cast("double") * mult)

    return bound(s, lambda x: bound(F.struct(F.regexp_extract(x, pattern, 1).alias("num"),
                                             F.regexp_extract(x, pattern, 2).alias("unit")), value))


def with_currency(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` = dollar amount stated in column ``source``.

    The first '$' followed by a digit and more digits, commas and points, then
    optionally white space and million, billion or thousand (any case).  The
    number is read by the count rules and multiplied by 1e6, 1e9 or 1e3; no
    match, or an unreadable number, gives NULL.
    """
    pattern = r"(?i)\$(\d[\d,.]*)\s*(million|billion|thousand)?"
    num, unit = f"_{target}_num", f"_{target}_unit"
    out = (df.withColumn(num, F.regexp_extract(F.col(source), pattern, 1))
             .withColumn(unit, F.lower(F.regexp_extract(F.col(source), pattern, 2))))
    out = with_count(out, num, target)
    mult = (F.when(F.col(unit) == "million", F.lit(1e6))
            .when(F.col(unit) == "billion", F.lit(1e9))
            .when(F.col(unit) == "thousand", F.lit(1e3)).otherwise(F.lit(1.0)))
    return (out.withColumn(target, F.when(F.col(num) != "", F.col(target) * mult))
               .drop(num, unit))


def first_token(text: Column, sep: str = ",") -> Column:
    """Part before the first separator, white space trimmed; NULL stays NULL."""
    return strip_ws(F.substring_index(text, sep, 1))


def blank_to_null(text: Column) -> Column:
    """NULL for the empty string, the text otherwise."""
    return F.when(text != "", text)


def date_parts(text: Column, named: bool = True) -> tuple[Column, Column]:
    """(year, month) of a free-form date; NULLs when it does not read as a date.

    Readable forms after trimming: 'MM/DD/YYYY', 'YYYY-MM-DD' and 'D Month YYYY'
    with an English month name in any case (``named=False`` leaves out the
    last form).  Impossible dates (02/30/2020) are unreadable.
    """
    us = r"^(\d{2})/(\d{2})/(\d{4})$"
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    words = r"^(\d{1,2}) ([A-Za-z]+) (\d{4})$"

    def number(t: Column, pattern: str, group: int) -> Column:
        return F.regexp_extract(t, pattern, group).cast("int")

    def date(year: Column, month: Column, day: Column) -> Column:
        return F.struct(year.alias("year"), month.alias("month"), day.alias("day"))

    def read(t: Column) -> Column:
        found = (F.when(t.rlike(us), date(number(t, us, 3), number(t, us, 1), number(t, us, 2)))
                 .when(t.rlike(iso), date(number(t, iso, 1), number(t, iso, 2), number(t, iso, 3))))
        if named:
            name = F.lower(F.regexp_extract(t, words, 2))
            month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int")  # 0 is no month
            found = found.when(t.rlike(words), date(number(t, words, 3), month, number(t, words, 1)))
        return found

    def possible(d: Column) -> Column:
        moment = F.try_make_timestamp(d["year"], d["month"], d["day"], F.lit(0), F.lit(0), F.lit(0))
        return F.when(moment.isNotNull(), d)

    parts = bound(bound(strip_ws(text), read), possible)
    return parts["year"], parts["month"]
