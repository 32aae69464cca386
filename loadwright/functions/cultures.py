"""Locale-aware parsing of numbers and dates.

A culture (locale) is passed as a struct column so that one expression can parse rows from many sites in a single scan.
"""

import re
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    get,
    instr,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    split,
    struct,
    substring,
    trim,
    try_make_timestamp_ntz,
    upper,
    when,
    zeroifnull,
)

from loadwright.errors import LoadError
from loadwright.functions.arrays import let
from loadwright.functions.typed import parse_double, parse_time


class Culture(NamedTuple):
    """A locale's number and date formats. ``date_form`` gives the day/month/year order and separator (ISO if empty)."""

    decimal_mark: str
    group_marks: str
    date_form: str = ""
    has_am_pm: bool = False
    groups_anywhere: bool = False

    def column(self) -> Column:
        return struct(
            *(lit(value).alias(name) for name, value in self._asdict().items())
        )


_SPACES = "\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE} "
_APOSTROPHES = "'\N{RIGHT SINGLE QUOTATION MARK}"

# Number separators and short date formats for common cultures. All others fall back to the JVM's locale data.
CULTURES = {
    "da-DK": Culture(",", ".", "d.m.y"),
    "de-AT": Culture(",", f".{_SPACES}", "d.m.y"),
    "de-CH": Culture(".", _APOSTROPHES, "d.m.y"),
    "de-DE": Culture(",", ".", "d.m.y"),
    "en-AU": Culture(".", ",", "d/m/y", has_am_pm=True),
    "en-CA": Culture(".", ",", "y-m-d", has_am_pm=True),
    "en-GB": Culture(".", ",", "d/m/y"),
    "en-IE": Culture(".", ",", "d/m/y"),
    "en-IN": Culture(".", ",", "d/m/y", has_am_pm=True),
    "en-US": Culture(".", ",", "m/d/y", has_am_pm=True),
    "es-ES": Culture(",", ".", "d/m/y"),
    "es-MX": Culture(".", ",", "d/m/y"),
    "fi-FI": Culture(",", _SPACES, "d.m.y"),
    "fr-BE": Culture(",", f".{_SPACES}", "d/m/y"),
    "fr-CA": Culture(",", _SPACES, "y-m-d"),
    "fr-FR": Culture(",", _SPACES, "d/m/y"),
    "it-CH": Culture(".", _APOSTROPHES, "d.m.y"),
    "it-IT": Culture(",", ".", "d/m/y"),
    "ja-JP": Culture(".", ",", "y/m/d"),
    "nb-NO": Culture(",", _SPACES, "d.m.y"),
    "nl-BE": Culture(",", ".", "d/m/y"),
    "nl-NL": Culture(",", ".", "d-m-y"),
    "pl-PL": Culture(",", _SPACES, "d.m.y"),
    "pt-BR": Culture(",", ".", "d/m/y"),
    "pt-PT": Culture(",", _SPACES, "d/m/y"),
    "ru-RU": Culture(",", _SPACES, "d.m.y"),
    "sv-SE": Culture(",", _SPACES, "y-m-d"),
    "tr-TR": Culture(",", ".", "d.m.y"),
    "zh-CN": Culture(".", ",", "y/m/d"),
}
# Locale-independent format for machine-generated values: decimal point, commas ignored, ISO timestamps.
INVARIANT = Culture(".", ",", groups_anywhere=True)

_GROUPED_NUMBER_PATTERN = (
    r"\A-?(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{2,3}(?=,))*+,[0-9]{3})(?![0-9])[^,]*+\z"
)
_DATETIME_PATTERN = (
    r"\A *+([0-9]{1,4})([./-])(?:(?<=\.) )?([0-9]{1,2})\2(?:(?<=\.) )?([0-9]{1,4})(?:(?=\.)\2)?"
    r"(?:,? ([0-9]{1,2})[:.]([0-5][0-9])(?:[:.]([0-5][0-9]))?(?:\h([AaPp])[Mm])?)? *+\z"
)


def _get_java_locale(name: str) -> JavaObject:
    jvm = SparkSession.active()._jvm
    locale = jvm.java.util.Locale.forLanguageTag(name)
    is_known = jvm.org.apache.commons.lang3.LocaleUtils.isAvailableLocale(locale)
    if not (
        is_known
        and locale.getCountry()
        and locale.toLanguageTag().lower() == name.lower()
    ):
        raise LoadError(
            f"the culture {name} is not a known language and region, such as fr-FR"
        )
    return locale


@cache
def _build_culture_from_locale(name: str) -> Culture:
    java_text = SparkSession.active()._jvm.java.text
    locale = _get_java_locale(name)
    symbols = java_text.DecimalFormatSymbols.getInstance(locale)
    style = java_text.DateFormat.SHORT
    date_fmt = java_text.DateFormat.getDateInstance(style, locale)
    time_fmt = java_text.DateFormat.getTimeInstance(style, locale)
    if (
        symbols.getZeroDigit() != "0"
        or date_fmt.getCalendar().getCalendarType() != "gregory"
    ):
        raise LoadError(
            f"the culture {name} has digits or a calendar of its own, which cannot be read"
        )
    group_separator = symbols.getGroupingSeparator()
    group_separators = next(
        (chars for chars in (_SPACES, _APOSTROPHES) if group_separator in chars),
        group_separator,
    )
    date_match = re.match(
        r"([dmy])+([./-]) ?([dmy])+\2 ?([dmy])+", date_fmt.toPattern().lower()
    )
    date_form = date_match[2].join(date_match.group(1, 3, 4)) if date_match else ""
    return Culture(
        symbols.getDecimalSeparator(),
        group_separators,
        date_form,
        has_am_pm="a" in time_fmt.toPattern(),
    )


def normalize_culture_name(name: str) -> str:
    """Return the canonical form of a case-insensitive culture name. Raise ``LoadError`` if it is unknown."""
    return {known.lower(): known for known in CULTURES}.get(
        name.lower()
    ) or _get_java_locale(name).toLanguageTag()


def find_culture(culture: str | Culture) -> Culture:
    if isinstance(culture, Culture):
        return culture
    return CULTURES.get(
        name := normalize_culture_name(culture)
    ) or _build_culture_from_locale(name)


def parse_local_number(text: Column, culture: Column) -> Column:
    """Parse a localized number. Misplaced separators yield null, so that ``1,5`` is never misread as 15."""
    group_separators = culture["group_marks"]
    from_chars = concat(
        culture["decimal_mark"], group_separators, lit(".,\N{MINUS SIGN}")
    )
    to_chars = concat(lit("."), repeat(lit(","), length(group_separators)), lit("??-"))
    normalized = call_function("translate", trim(text), from_chars, to_chars)
    return when(
        culture["groups_anywhere"] | normalized.rlike(_GROUPED_NUMBER_PATTERN),
        parse_double(replace(normalized, lit(","))),
    )


def parse_local_time(text: Column, culture: Column) -> Column:
    """Parse a short date with a four-digit year and optional time, or an ISO timestamp. Return null if invalid."""
    date_form = culture["date_form"]

    def build_timestamp(parts: Column) -> Column:
        year, month, day = (
            get(parts, instr(date_form, letter) - 1) for letter in "ymd"
        )
        hour, minute, second = (
            zeroifnull(get(parts, index).try_cast("int")) for index in (5, 6, 7)
        )
        am_pm = upper(get(parts, 8))
        is_valid_12h = culture["has_am_pm"] & hour.between(1, 12)
        hour = when(am_pm == "", hour).when(
            is_valid_12h, hour % 12 + when(am_pm == "P", 12).otherwise(0)
        )
        matches_format = (
            (get(parts, 1) == substring(date_form, 2, 1))
            & year.rlike("(?!0000)....")
            & (length(day) <= 2)
        )
        date_parts = (part.try_cast("int") for part in (year, month, day))
        return when(
            matches_format & (length(month) <= 2),
            try_make_timestamp_ntz(*date_parts, hour, minute, second),
        )

    parts = when(
        text.rlike(_DATETIME_PATTERN),
        split(
            regexp_replace(text, _DATETIME_PATTERN, "$1 $2 $3 $2 $4 $5 $6 $7 $8"), " "
        ),
    )
    return coalesce(let(parts, build_timestamp), parse_time(text))
