"""Parsing rules for the feeds' text values.

Instant rule: exactly ``dd/MM/yyyy HH:mm:ss`` (two-digit fields, four-digit year) naming a real
calendar time gives that zone-less timestamp; anything else, surrounding spaces included, is null.

Number rule: an optional ``-``, digits optionally dot-grouped in threes, then optionally ``,`` and
digits. Dots are dropped and the comma is the decimal mark. Anything else (``12.5``, ``n/a``, the
empty string) or a value not exact in ``decimal(18,6)`` is null.

Key rule: the text without surrounding white space, if an optional sign and digits within 64 bits;
otherwise null.

Every rule gives null instead of raising, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portlake.schemas import DECIMAL

INSTANT_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# The fraction may carry any number of trailing zeros but at most six significant digits, so the
# shape alone decides exactness of the fraction; the cast decides the integer part.
NUMBER_SHAPE = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,6}0*)?\z"
WHITE_SPACE = " \t\n\r\f\x0b"
KEY_SHAPE = r"^[+-]?[0-9]+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text to ``timestamp_ntz``; impossible dates give null."""
    c = _c(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(INSTANT_SHAPE),
        F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def parse_number(c: Column | str) -> Column:
    """Decimal-comma text to ``decimal(18,6)``, null unless the text is exact in it."""
    c = _c(c)
    return F.when(c.rlike(NUMBER_SHAPE), F.translate(c, ",.", ".").try_cast(DECIMAL))


def parse_key(c: Column | str) -> Column:
    """Key text to ``bigint``: trimmed, an optional sign and digits that fit in 64 bits."""
    trimmed = F.btrim(_c(c), F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(KEY_SHAPE), trimmed.try_cast("bigint"))


def is_present(c: Column | str) -> Column:
    """True for a value that is neither null nor the empty string."""
    c = _c(c)
    return c.isNotNull() & (c != F.lit(""))


def format_instant(c: Column | str) -> Column:
    """``timestamp_ntz`` to ``dd-MM-yyyy HH:mm:ss`` text, whatever the session time zone."""
    c = _c(c)
    return F.when(
        c.isNotNull(),
        F.format_string(
            "%02d-%02d-%04d %02d:%02d:%02d",
            F.dayofmonth(c), F.month(c), F.year(c), F.hour(c), F.minute(c), F.second(c),
        ),
    )


def url_file_name(c: Column | str) -> Column:
    """The text after a URL's last ``/``, query string included."""
    return F.substring_index(_c(c), "/", -1)


# Independent SQL forms of the three rules in portable SQL (DuckDB dialect), used to check the Spark
# expressions above against an independent engine. ``{0}`` marks the column; fill it in with
# ``rule_sql``.
INSTANT_RULE_SQL = (
    "(CASE WHEN regexp_full_match({0}, '" + INSTANT_SHAPE[1:-2] + "') "
    "THEN try_strptime({0}, '%d/%m/%Y %H:%M:%S') END)"
)
NUMBER_RULE_SQL = (
    "(CASE WHEN regexp_full_match({0}, '-?([0-9]+|[0-9]{1,3}(\\.[0-9]{3})+)(,[0-9]+)?') "
    "AND length(regexp_replace(regexp_extract({0}, ',([0-9]+)$', 1), '0+$', '')) <= 6 "
    "THEN TRY_CAST(replace(replace({0}, '.', ''), ',', '.') AS DECIMAL(18,6)) END)"
)
_TRIMMED_SQL = "trim({0}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
KEY_RULE_SQL = (
    "(CASE WHEN regexp_full_match(" + _TRIMMED_SQL + ", '[+-]?[0-9]+') "
    "THEN TRY_CAST(" + _TRIMMED_SQL + " AS BIGINT) END)"
)


def rule_sql(template: str, column: str) -> str:
    """One of the rule templates above applied to ``column``."""
    return template.replace("{0}", column)
