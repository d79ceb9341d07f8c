"""Text rules: product-name title case, email shape, price text, blank values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import trim_space

# Runs of Unicode letters and runs of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"
# A whole email: word characters (Unicode letters, digits, underscore), dots or
# hyphens; '@'; the same; a dot; word characters.  \z anchors at the very end.
_EMAIL = r"^[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+\z"
# A plain decimal number, optionally signed.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def title_case(c: Column) -> Column:
    """Trim white space, then capitalise the first letter of every run of letters.

    Digits, spaces and punctuation are kept, so ``two-way t-bar (3-pack) 4k``
    becomes ``Two-Way T-Bar (3-Pack) 4K``.  NULL stays NULL.  Letters whose other
    case takes several characters, such as ``ß``, keep to one character, so that
    applying the rule again changes nothing.
    """
    runs = F.regexp_extract_all(trim_space(c), F.lit(_RUNS), 1)

    def capitalised(run: Column) -> Column:
        first = F.substring(run, 1, 1)
        rest = F.lower(F.translate(F.substring(run, 2, 1 << 30), "İ", "i"))
        return F.concat(F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first), rest)

    cased = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), capitalised(r)).otherwise(r))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def is_valid_email(c: Column) -> Column:
    """False for NULL and for any text that is not a whole, untrimmed email."""
    return F.coalesce(c.rlike(_EMAIL), F.lit(False))


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space (Unicode white space included)."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def parse_price_text(c: Column) -> Column:
    """Price text such as ``"₹1,199.40"`` (quotes included) to a double.

    Every rupee sign, comma and double quote is removed and the rest trimmed; any
    other leftover text, such as ``Rs. 450.00``, gives NULL.
    """
    cleaned = trim_space(F.translate(c, '₹,"', ""))
    return F.when(cleaned.rlike(_DECIMAL), cleaned.try_cast("double"))
