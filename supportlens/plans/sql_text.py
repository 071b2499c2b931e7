"""DuckDB SQL fragments that state the text rules in a second engine.

The query modules build the SQL that states their results from these, so each
rule is written once here and once as Spark expressions in `supportlens.functions`.
Regular expressions spell ASCII white space out, as Java's `\\s` means it.
"""

from __future__ import annotations

from collections.abc import Callable

_WS = r"[ \t\n\x0B\f\r]"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_TIME_RE = (
    r"^[A-Za-z]+ ((" + _MONTHS + r") [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})$"
)

_WRITTEN_TIME_RE = (
    "(?i)^(mon(?:day)?|tue(?:sday)?|wed(?:nesday)?|thu(?:rsday)?|fri(?:day)?|sat(?:urday)?|sun(?:day)?) "
    "(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:tember)?|oct(?:ober)?"
    "|nov(?:ember)?|dec(?:ember)?) "
    r"([0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})(?:[^0-9]|$)"
)


def flag(c: str) -> str:
    """true/t/yes/y/1 true, false/f/no/n/0 false, else null."""
    word = rf"lower(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"
    return (
        f"(CASE WHEN {word} IN ('true','t','yes','y','1') THEN true "
        f"WHEN {word} IN ('false','f','no','n','0') THEN false END)"
    )


def is_true(c: str) -> str:
    return f"coalesce({flag(c)}, false)"


def is_false(c: str) -> str:
    return f"coalesce(NOT {flag(c)}, false)"


def parse_time(c: str) -> str:
    """UTC timestamp of 'Www Mmm d HH:mm:ss +hhmm yyyy', null when malformed."""
    local = (
        f"try_strptime(regexp_extract({c}, '{_TIME_RE}', 1) || ' ' || regexp_extract({c}, '{_TIME_RE}', 6), "
        f"'%b %d %H:%M:%S %Y')"
    )
    minutes = (
        f"(CASE regexp_extract({c}, '{_TIME_RE}', 3) WHEN '-' THEN -1 ELSE 1 END) * "
        f"(CAST(regexp_extract({c}, '{_TIME_RE}', 4) AS INTEGER) * 60 + "
        f"CAST(regexp_extract({c}, '{_TIME_RE}', 5) AS INTEGER))"
    )
    return f"(CASE WHEN regexp_matches({c}, '{_TIME_RE}') THEN {local} - to_minutes({minutes}) END)"


def parse_written_time(c: str) -> str:
    """As `parse_time`, with short or full names in any case, text after the year, and the weekday checked."""
    part = [f"regexp_extract({c}, '{_WRITTEN_TIME_RE}', {k})" for k in range(8)]
    local = f"try_strptime({part[2]}[1:3] || ' ' || {part[3]} || ' ' || {part[7]}, '%b %d %H:%M:%S %Y')"
    minutes = (
        f"(CASE {part[4]} WHEN '-' THEN -1 ELSE 1 END) * "
        f"(CAST({part[5]} AS INTEGER) * 60 + CAST({part[6]} AS INTEGER))"
    )
    return (
        f"(CASE WHEN regexp_matches({c}, '{_WRITTEN_TIME_RE}') AND lower({part[1]}[1:3]) = lower(dayname({local})[1:3]) "
        f"THEN {local} - to_minutes({minutes}) END)"
    )


def strip_links(c: str) -> str:
    return f"regexp_replace({c}, 'http[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"


def strip_special(c: str) -> str:
    return f"regexp_replace({c}, '[^a-zA-Z0-9@ \\t\\n\\x0B\\f\\r]', '', 'g')"


def clean(c: str) -> str:
    return strip_special(strip_links(f"lower({c})"))


def tokens(c: str) -> str:
    """Maximal non-white-space runs; null gives an empty list."""
    return f"coalesce(regexp_extract_all({c}, '[^ \\t\\n\\x0B\\f\\r]+'), [])"


def message_id_order(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN 0 ELSE 1 END), "
        f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN CAST({c} AS DECIMAL(38,0)) END) NULLS LAST, "
        f"{c} NULLS FIRST"
    )


def brands(threshold: int = 5) -> str:
    """Subquery of brand author ids (non-null)."""
    return (
        "(SELECT author_id FROM raw_messages WHERE author_id IS NOT NULL GROUP BY author_id "
        f"HAVING count(*) > {threshold} AND count(*) FILTER (WHERE {is_false('inbound')}) >= 1)"
    )


def curated(parse_time: Callable[[str], str] = parse_time) -> str:
    """Subquery of curated messages with the brand flag."""
    return (
        "(SELECT r.author_id, r.message_id, "
        f"{flag('r.inbound')} AS inbound, {parse_time('r.created_at')} AS created_at, "
        f"r.reply_ids, r.in_reply_to, {clean('r.text')} AS clean_text, "
        "(b.author_id IS NOT NULL) AS is_brand "
        f"FROM raw_messages r LEFT JOIN {brands()} b ON r.author_id = b.author_id "
        f"WHERE {is_true('r.inbound')})"
    )


def keyword_scores(source: str, text_col: str, keep: str) -> str:
    """Long-form seed-term scores: `keep` columns, category, label_order, score, for non-empty text."""
    return (
        f"(SELECT {keep}, c.category, c.label_order, "
        f"CASE WHEN len(c.seed_terms) = 0 THEN 0.5 ELSE "
        f"CAST(len(list_filter({tokens('m.' + text_col)}, lambda t: list_contains(c.seed_terms, t))) AS DOUBLE) END "
        f"AS score FROM {source} m CROSS JOIN category_terms c WHERE coalesce(m.{text_col} <> '', false))"
    )


def keyword_category(text: str) -> str:
    """Scalar subquery: best seed-term category of `text`, 'unknown' when null or empty."""
    score = (
        f"CASE WHEN len(c.seed_terms) = 0 THEN 0.5 ELSE "
        f"len(list_filter({tokens(text)}, lambda t: list_contains(c.seed_terms, t))) END"
    )
    return (
        f"(CASE WHEN coalesce({text} <> '', false) THEN "
        f"(SELECT c.category FROM category_terms c ORDER BY {score} DESC, c.label_order LIMIT 1) "
        f"ELSE 'unknown' END)"
    )
