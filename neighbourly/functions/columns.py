"""Column expressions shared by every job.

All of these are plain Spark SQL expressions, so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean rating: optional sign, ASCII digits, optional point followed by digits.
RATING_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# White space trimmed from both ends of titles and rating text: space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(text: Column) -> Column:
    """Remove white space at both ends of a string."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_rating(text: Column) -> Column:
    """Raw rating text to a double, or null when it is not a finite number.

    Double quotes are deleted, the text is trimmed and a decimal comma becomes
    a point. No range check: 0, -1 and 10 are ratings like any other.
    """
    normal = F.translate(strip_space(F.translate(text, '"', "")), ",", ".")
    value = F.when(normal.rlike(RATING_PATTERN), normal.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def label_item_id(label: Column) -> Column:
    """Movie id of a label ``<id>: <title>``: the text before the first colon,
    untrimmed; the whole label when it has no colon."""
    return F.substring_index(label, ":", 1)


def label_title(label: Column) -> Column:
    """Title of a label: the text after the first colon, trimmed; null when the
    label has no colon."""
    rest = F.substring(label, F.instr(label, ":") + 1, F.lit(2**31 - 1))
    return F.when(F.instr(label, ":") > 0, strip_space(rest))


def item_order_key(item_id: Column) -> Column:
    """Sort key for the catalogue order of movie ids.

    Ids made only of ASCII digits come first, by numeric value (compared on
    the digits without leading zeros, so any length is exact) and then as
    text; every other id follows, as text.
    """
    digits = item_id.rlike(r"^[0-9]+$")
    stripped = F.regexp_replace(item_id, r"^0+", "")
    return F.struct(
        F.when(digits, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
        F.when(digits, F.length(stripped)).alias("width"),
        F.when(digits, stripped).alias("digits"),
        item_id.alias("text"),
    )


def round3(value: Column) -> Column:
    """Round to 3 decimals, halves away from zero (Spark's HALF_UP on the
    shortest decimal form of the double)."""
    return F.round(value, 3)


def fold_of(user_id: Column, k: int, seed: int) -> Column:
    """Reproducible fold number of a user: the first 8 hex digits of
    md5('<seed>:<user_id>') read as an unsigned integer, modulo k."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), user_id))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(k)).cast("int")


def similarity_weight(similarity: Column) -> Column:
    """Integer weight of a 3-decimal similarity (thousandths), so that sums of
    weights are exact and a zero sum is detected without rounding error."""
    return F.round(similarity * 1000).cast("long")
