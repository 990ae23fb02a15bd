"""Finding the numbers a text cites and checking them against a context.

A number is an optional ``-``, digits, optionally ``.`` and digits, then
optionally ``%`` or ``percent``/``pct`` (any case, optional space before it),
with no ASCII letter, digit or ``_`` directly before or after.  It is kept as
its sign, digits and point only: ``'44.3%'`` gives ``'44.3'``, ``'12 PCT'``
gives ``'12'``, and ``'1,692'`` gives ``'1'`` and ``'692'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.text import WHITESPACE_CLASS

# The number token pattern (Java regex, case-insensitive).
NUMBER_PATTERN = (
    r"(?i)(?<![A-Za-z0-9_])-?[0-9]+(?:\.[0-9]+)?(?:%|" + WHITESPACE_CLASS
    + r"*(?:percent|pct))?(?![A-Za-z0-9_])"
)


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def number_tokens(text: Column) -> Column:
    """The numbers of a text in order of appearance, repeats kept; [] for NULL."""
    raw = F.regexp_extract_all(text, F.lit(NUMBER_PATTERN), 0)
    reduced = F.transform(raw, lambda t: F.regexp_replace(t, r"[^0-9.\-]", ""))
    return F.coalesce(reduced, _empty_strings())


def number_values(text: Column) -> Column:
    """The numbers of a text as doubles."""
    return F.transform(number_tokens(text), lambda t: t.cast("double"))


def is_supported(number: Column, context: Column, context_values: Column) -> Column:
    """Whether a cited number is backed by a context.

    Supported when the number occurs in the context as a substring (so ``2`` is
    backed by ``12``), or when a context number ``v`` lies within
    ``max(0.01, 1 % of |v|)`` of it.  A NULL context backs nothing.
    """
    x = number.cast("double")
    near = F.exists(context_values,
                    lambda v: F.abs(x - v) < F.greatest(F.lit(0.01), F.abs(v) * 0.01))
    return F.coalesce(context.contains(number), F.lit(False)) | F.coalesce(near, F.lit(False))


def unsupported_numbers(numbers: Column, context: Column, context_values: Column) -> Column:
    """The numbers, in order and with repeats, that the context does not back."""
    return F.filter(numbers, lambda n: ~is_supported(n, context, context_values))
