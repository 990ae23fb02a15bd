"""Column expressions for text: Unicode-aware trimming, safe names, number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it for str.strip(): ASCII controls 9-13 and
# 28-31, space, NEL, no-break space, Ogham space, the en/em family, line and
# paragraph separators, narrow no-break, medium math and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_text(col: Column) -> Column:
    """Outer white space removed, then lower-cased; inner spaces are kept."""
    return F.lower(strip_ws(col))


def safe_name(col: Column) -> Column:
    """A label as a safe column suffix.

    Runs of characters outside ASCII letters and digits become one ``_``,
    leading and trailing ``_`` are dropped, the result is lower-cased, and an
    empty result becomes ``unknown``.  ``'MISC. TRANS.'`` gives ``misc_trans``.
    """
    s = F.regexp_replace(strip_ws(col), "[^A-Za-z0-9]+", "_")
    s = F.lower(F.regexp_replace(s, "^_+|_+$", ""))
    return F.when(s == "", F.lit("unknown")).otherwise(s)


def department_column(col: Column) -> Column:
    """Feature column name of a department share: ``dept_<safe name>_pct``."""
    return F.concat(F.lit("dept_"), safe_name(col), F.lit("_pct"))


def plain_number(col: Column, digits: int) -> Column:
    """A double rounded half away from zero, in shortest plain decimal form.

    At least one digit follows the point and exponent notation never appears:
    2.0, 0.0012, -3.25.
    """
    fixed = F.round(col, digits).cast(f"decimal(38,{digits})").cast("string")
    if digits == 0:
        return F.concat(fixed, F.lit(".0"))
    trimmed = F.regexp_replace(fixed, "0+$", "")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.regexp_replace(plain, "^-(0\\.0)$", "$1")


def fixed_number(col: Column, digits: int) -> Column:
    """A number in fixed-point form with exactly ``digits`` decimals, halves up."""
    return F.format_string(f"%.{digits}f", col)


def grouped_int(col: Column) -> Column:
    """A whole number with comma thousands separators: 1692 -> '1,692'."""
    return F.format_number(col.cast("long"), 0)
