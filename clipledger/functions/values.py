"""String, numeric and array helpers shared across the catalog."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "
SECONDS_PER_HOUR = 3600

# Matches one or more characters allowed in the site's video, playlist and channel ids.
ID_PATTERN = "[A-Za-z0-9_-]+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines an expression into every pushed-down filter, but stops at a generator.
    """
    return F.explode(F.array(expr))


def is_non_empty(text: Column | str) -> Column:
    """Return a filter predicate for strings that are neither null nor empty."""
    return as_column(text) != ""


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def or_default(value: Column | str, default: str | int | float | bool) -> Column:
    """Replace null with a literal default."""
    return F.coalesce(value, F.lit(default))


def or_empty_list(terms: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(terms, F.array())


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a long. Any other input, or 64-bit overflow, returns null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def parse_count(text: Column) -> Column:
    """Parse an API count string, defaulting to 0 because the API omits zero and hidden counts."""
    return parse_integer(or_default(text, "0"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return or_default(F.sum(value), 0)


def total_hours(seconds: Column | str = "length_seconds") -> Column:
    """Sum seconds and convert to hours. Summing integers first keeps the result independent of partitioning."""
    return total(seconds) / SECONDS_PER_HOUR


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def bit_mask(bit_index: Column | str) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the lowest six bits of ``bit_index``."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        as_column(bit_index).bitwiseAND(63).cast("int"),
    )


def join_list(terms: Column | str) -> Column:
    """Join an array into its CSV representation. Null elements are skipped and a null array returns null."""
    return F.array_join(terms, LIST_SEPARATOR)


def split_list(text: Column | str) -> Column:
    """Parse an array from its CSV representation."""
    return F.split(text, LIST_SEPARATOR)


def distinct_terms(terms: Column | str) -> Column:
    """Deduplicate an array and drop null and empty elements."""
    return F.array_except(terms, F.lit(["", None]))


def trimmed_terms(terms: Column | str) -> Column:
    """Trim each element, then apply ``distinct_terms``."""
    return distinct_terms(F.transform(terms, lambda term: F.trim(term)))


def normalized_terms(terms: Column | str) -> Column:
    """Trim and lowercase each element, then apply ``distinct_terms``."""
    return distinct_terms(F.transform(terms, lambda term: F.lower(F.trim(term))))


def base_language(language_code: Column | str) -> Column:
    """Extract the primary language subtag, e.g. ``'en'`` from ``' en-IN'``, or null if the language is unknown."""
    language = F.substring_index(F.lower(F.trim(language_code)), "-", 1)
    return F.when(~language.isin("", "unknown"), language)
