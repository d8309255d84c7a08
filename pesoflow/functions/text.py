"""Column expressions for feed cells: trimming, quoted CSV cells, numbers, dates and peso text.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
Numbers are parsed with `try_cast` behind a regular expression, since ANSI mode is on and a
plain cast would fail the job on the first dirty cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to keep a feed amount exactly as written until the rules have looked at it;
# money columns are narrowed to decimal(19,2) only on output.
EXACT = "decimal(38,18)"
MONEY = "decimal(19,2)"

_DECIMAL_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_INTEGER_RE = r"^[+-]?[0-9]+$"
# A cell in double quotes, with inner ones doubled. Nothing is tried twice, so long cells take linear time.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL = rf",([ \t]*+{_QUOTED}[ \t]*+(?=,|\z)|[^,]*+)"
_YMD_RE = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})$"
_DMY_RE = r"^([0-9]{2})([-/])([0-9]{2})\2([0-9]{4})$"


def trim_ws(c: Column) -> Column:
    """Trim spaces and tabs at both ends (Spark's `trim` leaves tabs)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def split_quoted(line: Column) -> Column:
    """Cells of a CSV line split at commas, but for commas in a cell that is enclosed in double quotes.

    Each cell is trimmed, loses one pair of enclosing quotes (a doubled quote inside is one quote) and is trimmed
    again; empty gives null. A quote anywhere else is text. The per-cell work runs in a `transform` lambda, so a line
    is split once.
    """
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1)), lambda cell: _unquoted(trim_ws(cell)))


def _unquoted(cell: Column) -> Column:
    inner = F.regexp_replace(F.substring(cell, F.lit(2), F.length(cell) - 2), '""', '"')
    return F.nullif(trim_ws(F.when(cell.rlike(rf"^{_QUOTED}\z"), inner).otherwise(cell)), F.lit(""))


def split_plain(line: Column) -> Column:
    """Cells of a line split at every comma (quotes are ordinary text), trimmed; empty gives null."""
    trimmed = F.transform(F.split(line, ",", -1), trim_ws)
    return F.transform(trimmed, lambda t: F.nullif(t, F.lit("")))


def parse_long(cell: Column) -> Column:
    """A 64-bit integer written as optional sign and digits, else null."""
    return F.when(cell.rlike(_INTEGER_RE), cell.try_cast("bigint"))


def parse_int(cell: Column) -> Column:
    """A 32-bit integer written as optional sign and digits, else null."""
    return F.when(cell.rlike(_INTEGER_RE), cell.try_cast("int"))


def parse_exact_decimal(cell: Column) -> Column:
    """A plain decimal number with optional sign, kept at a wide scale; null when not one."""
    return F.when(cell.rlike(_DECIMAL_RE), cell.try_cast(EXACT))


def to_money(exact: Column) -> Column:
    """Round half up to 2 places as decimal(19,2); null when it does not fit."""
    return F.round(exact, 2).try_cast(MONEY)


def parse_feed_date(cell: Column) -> Column:
    """Date written as yyyy-MM-dd, yyyy/MM/dd, dd-MM-yyyy or dd/MM/yyyy with two-digit day and month.

    One separator per value; impossible dates (month 13, 31/02) and every other form give null.
    `cell` should be a column reference: it is read several times.
    """
    dmy_iso = F.concat(F.substring(cell, 7, 4), F.lit("-"), F.substring(cell, 4, 2), F.lit("-"), F.substring(cell, 1, 2))
    return (
        F.when(cell.rlike(_YMD_RE), F.regexp_replace(cell, "/", "-").try_cast("date"))
        .when(cell.rlike(_DMY_RE), dmy_iso.try_cast("date"))
    )


def peso_text(amount: Column, null_text: str | None = None) -> Column:
    """'$' and the amount rounded half up to whole pesos, '.' between groups of three digits.

    A negative amount puts its minus after the '$' ('$-1.000'). `round` is half up, while
    `format_number` alone would round half even, so round first.
    """
    whole = F.round(amount, 0)
    grouped = F.translate(F.format_number(F.abs(whole), 0), ",", ".")
    text = F.concat(F.lit("$"), F.when(whole < 0, F.lit("-")).otherwise(F.lit("")), grouped)
    if null_text is None:
        return text
    return F.when(amount.isNull(), F.lit(null_text)).otherwise(text)
