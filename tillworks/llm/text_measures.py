"""Measures of a text as built-in column expressions. Words are runs of anything but ASCII white space."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    char_length,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# The marks that menus, tables and decorated spam are made of.
SYMBOLS = "#*$%&|<>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, even where the body uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def count_matching_chars(text: Column, character_class: str) -> Column:
    """The number of code points in a class such as ``[0-9]``."""
    return char_length(
        concat_ws("", regexp_extract_all(text, lit(f"{character_class}+"), 0))
    )


def word_characters(word_list: Column) -> Column:
    return char_length(concat_ws("", word_list))


def count_symbols(text: Column) -> Column:
    return count_matching_chars(text, f"[{SYMBOLS}]")


def non_blank_lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_duplicates(items: Column) -> Column:
    """The number of items that equal an earlier one."""
    return bind(items, lambda each: size(each) - size(array_distinct(each)))


def count_words_in_repeated_windows(word_list: Column, width: int) -> Column:
    """The number of words that lie in a window of ``width`` words which occurs more than once in the text.

    Hashes of the windows clear most texts in linear time. For the rest, sorting the windows themselves brings
    equal ones together, so the count is exact and no text costs more than n log n.
    """

    def count(each: Column) -> Column:
        def window(start: Column) -> Column:
            return struct(
                concat_ws(" ", F.slice(each, start, width)).alias("words"),
                start.alias("start"),
            )

        windows = transform(sequence(lit(1), size(each) - width + 1), window)
        repeated_starts = bind(sort_array(windows), _duplicate_window_starts)
        return (
            when(size(each) <= width, 0)
            .when(count_duplicates(_window_hashes(each, width)) == 0, 0)
            .otherwise(
                bind(
                    sort_array(repeated_starts),
                    lambda starts: _count_covered_positions(starts, width),
                )
            )
        )

    return bind(word_list, count)


def _window_hashes(word_list: Column, width: int) -> Column:
    """A hash of the window from each word on, made from the hashes of its two halves. The last ones are cut short."""
    if width == 1:
        return word_list
    halves = _window_hashes(word_list, (width + 1) // 2)
    return bind(
        halves,
        lambda own: zip_with(own, F.slice(own, width // 2 + 1, size(own)), _hash_pair),
    )


def _hash_pair(first: Column, second: Column) -> Column:
    return xxhash64(first, second)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_repeated(window: Column, place: Column) -> Column:
        before = get(ordered, place - 1)
        after = get(ordered, place + 1)
        return window["words"].eqNullSafe(before["words"]) | window["words"].eqNullSafe(
            after["words"]
        )

    return F.filter(ordered, is_repeated)["start"]


def _count_covered_positions(starts: Column, width: int) -> Column:
    """The places covered by windows at ascending starts: each adds its width, or the gap to the next one."""
    gains = transform(
        starts, lambda start, place: least(get(starts, place + 1) - start, lit(width))
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)
