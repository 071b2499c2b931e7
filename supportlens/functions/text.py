"""Column expressions that read and clean the raw message export.

Every function maps Column to Column and stays inside Spark's built-in
expression set, so curation runs in whole-stage generated code with no
Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction words of the raw `inbound` column (compared trimmed, lower case).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# ASCII white space as Java's `\s` defines it: space, tab, LF, VT, FF, CR.
WHITE_SPACE_CLASS = r"[ \t\n\x0B\f\r]"

# A web link: the letters 'http' and the run of non-white-space after it; a bare 'http' is a word.
LINK_PATTERN = r"http[^ \t\n\x0B\f\r]+"

# Everything but ASCII letters, digits, '@' and ASCII white space.
SPECIAL_CHAR_PATTERN = r"[^a-zA-Z0-9@ \t\n\x0B\f\r]"

# English month abbreviations accepted in `created_at`.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# 'Www Mmm d HH:mm:ss +hhmm yyyy'; group 1 is everything after the weekday word.
TIME_TEXT_PATTERN = (
    r"^[A-Za-z]+ ((?:" + "|".join(MONTHS) + r") [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})\z"
)
TIME_FORMAT = "MMM d HH:mm:ss Z yyyy"

# Full English names; a time text may also use their first three letters.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _short_or_full(names: tuple[str, ...]) -> str:
    return "|".join(f"{n[:3]}(?:{n[3:]})?" for n in names)


# The same shape with short or full names in any case, and anything but a digit after the year.
# Groups: weekday, month, day and time, offset, year.
WRITTEN_TIME_PATTERN = (
    f"(?i)^({_short_or_full(DAY_NAMES)}) ({_short_or_full(MONTH_NAMES)})"
    r" ([0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})(?:[^0-9]|\z)"
)

# A token is a maximal run of non-white-space characters.
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (Spark's `trim` only drops spaces)."""
    return F.regexp_replace(_col(c), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")


def parse_flag(c: Column | str) -> Column:
    """Direction flag: true/t/yes/y/1 give true, false/f/no/n/0 give false, the rest null.

    Malformed values never fail the job, whatever the session's ANSI setting.
    """
    word = F.lower(trim_white_space(c))
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def flag_is_true(c: Column | str) -> Column:
    """Non-null boolean: the raw direction text means true."""
    return F.coalesce(parse_flag(c), F.lit(False))


def flag_is_false(c: Column | str) -> Column:
    """Non-null boolean: the raw direction text means false (brand to customer)."""
    return F.coalesce(~parse_flag(c), F.lit(False))


def parse_time(c: Column | str) -> Column:
    """Parse 'Tue Mar 03 22:10:47 +0000 2026' into a UTC instant, null when malformed.

    The weekday word is checked only for being letters; the rest must match the
    shape exactly and name a real date. The offset is applied, so one instant
    written with different offsets gives one value.
    """
    body = F.regexp_extract(_col(c), TIME_TEXT_PATTERN, 1)
    in_utc = F.try_to_timestamp(F.regexp_replace(body, "[+-][0-9]{4}", "+0000"), F.lit(TIME_FORMAT))
    return F.when(body != "", _minus_offset(in_utc, F.substring(body, -10, 5)))


def _minus_offset(local: Column, offset: Column) -> Column:
    """The instant of a local time. The offset '+hhmm' is any four digits, so it is applied here and not by the parser."""
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 4, 2).try_cast("int")
    return F.timestamp_add("MINUTE", F.when(offset.startswith("-"), minutes).otherwise(-minutes), local)


def parse_written_time(c: Column | str) -> Column:
    """As `parse_time`, for exports that spell times freely.

    Day and month names may be short or full and in any case, and text after
    the year is ignored. The weekday must be that of the date, else the value
    is null.
    """
    part = [F.regexp_extract(_col(c), WRITTEN_TIME_PATTERN, k) for k in range(6)]
    local = F.try_to_timestamp(
        F.concat(F.initcap(F.substring(part[2], 1, 3)), F.lit(" "), part[3], F.lit(" +0000 "), part[5]), F.lit(TIME_FORMAT)
    )
    short_names = F.lit("".join(d[:3] for d in DAY_NAMES).lower())
    named = (F.position(F.lower(F.substring(part[1], 1, 3)), short_names) - 1) / 3
    return F.when((part[0] != "") & (F.weekday(utc_date(local)) == named), _minus_offset(local, part[4]))


def time_is_unreadable(c: Column | str) -> Column:
    """True for a non-null time text that does not parse."""
    return _col(c).isNotNull() & parse_time(c).isNull()


def strip_links(c: Column | str) -> Column:
    """Delete each 'http' (case-sensitive) that non-white-space follows, together with that run."""
    return F.regexp_replace(_col(c), LINK_PATTERN, "")


def strip_special_characters(c: Column | str) -> Column:
    """Keep only ASCII letters, digits, '@' and ASCII white space; case is kept."""
    return F.regexp_replace(_col(c), SPECIAL_CHAR_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """Lower-case, delete links, then delete special characters, in that order.

    Nothing is trimmed or collapsed and null stays null. Lower-casing first
    means 'HTTP://' links go too. Cleaning is not idempotent ('h.t.t.p.s x'
    becomes 'https x', then ' ').
    """
    return strip_special_characters(strip_links(F.lower(_col(c))))


def tokens(c: Column | str) -> Column:
    """Array of maximal non-white-space runs; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def has_text(c: Column | str) -> Column:
    """Non-null boolean: the value is neither null nor the empty string."""
    return F.coalesce(_col(c) != "", F.lit(False))


def message_id_order(c: Column | str) -> list[Column]:
    """Sort keys for message ids: decimal integers of any length by value first, then the rest by text."""
    c = _col(c)
    is_number = F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))
    digits = F.when(is_number, F.regexp_replace(c, "^0+", ""))
    return [
        F.when(is_number, F.lit(0)).otherwise(F.lit(1)).asc(),
        F.char_length(digits).asc_nulls_last(),
        digits.asc_nulls_last(),
        c.asc_nulls_first(),
    ]


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone.

    Computed from epoch seconds, so a session set to another zone still
    groups by UTC days.
    """
    return F.date_from_unix_date(F.floor(F.unix_timestamp(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of an instant, from epoch seconds."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(_col(ts)) / 3600) * 3600)
