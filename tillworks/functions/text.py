"""Text standardization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    map_from_arrays,
    nullif,
    trim,
    try_element_at,
)

# String values that source systems use for boolean flags.
TRUE_WORDS = ("true", "1", "yes", "y", "active")
FALSE_WORDS = ("false", "0", "no", "n", "inactive")


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null or empty. The result is never null."""
    return coalesce(text, lit("")) == ""


def default_if_blank(text: Column | str, default: str) -> Column:
    """Replace null or empty text with a default value."""
    return coalesce(nullif(text, lit("")), lit(default))


def capitalize_words(text: Column | str) -> Column:
    """Lowercase text, then title-case the first character of each space-separated word (German sharp s becomes Ss)."""
    return initcap(lower(text))


def parse_flag(flag: Column) -> Column:
    """Parse a flag as a boolean, ignoring case and surrounding spaces. Unrecognized values become null."""
    flag_values = dict.fromkeys(TRUE_WORDS, True) | dict.fromkeys(FALSE_WORDS, False)
    lookup_map = map_from_arrays(
        lit(list(flag_values)), lit(list(flag_values.values()))
    )
    return try_element_at(lookup_map, lower(trim(flag.cast("string"))))


def is_email(text: Column) -> Column:
    """Return whether the text contains exactly one '@' with at least one character on each side."""
    return text.rlike(r"\A[^@]+@[^@]+\z")
