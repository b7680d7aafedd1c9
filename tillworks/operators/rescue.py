"""Parse JSON lines against a fixed schema and rescue any data that does not match it.

Spark's JSON reader drops unknown fields and can only preserve a corrupt record as a whole. Here an invalid
field is stored with its value in ``_rescued_data``, and the other fields are parsed normally.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    ltrim,
    map_contains_key,
    map_filter,
    map_keys,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillworks.feeds import to_ddl

RESCUED_DATA_COLUMN = "_rescued_data"
RESCUE_COLUMNS = ("rescued_fields", "malformed", RESCUED_DATA_COLUMN)
FIELD_TYPES = ("string", "int", "bigint", "double", "boolean", "timestamp")

# ISO-8601 patterns: the date-time, its optional offset, and rewrites for the basic format and decimal commas.
_ISO_DATE_TIME = r"(?:\d{4}|[+-]\d{4,6})-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_NORMALIZATIONS = {
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)": "$1-$2-$3T$4:$5:$6",
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)": "$1-$2-$3T$4:$5",
    ",": ".",
}

# Match everything up to the next JSON number or boolean outside a string, then the literal itself.
_LITERAL_PREFIX_PATTERN = r"""\G((?:[^"\dtf-]++|"(?:[^"\\]++|\\.)*+")*+)"""
_LITERAL_PATTERN = (
    r"(true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Match the start of a string field in which Spark may have reformatted a number.
_MAYBE_REFORMATTED_PATTERN = r"""\A(?:-?\d+\.\d|-0\z|"-?Infinity|[\[{])"""


def parse_lines(
    lines: DataFrame, fields: Mapping[str, str], allow_non_finite: bool = False
) -> DataFrame:
    """Replace the ``line`` column with typed ``fields`` and three columns describing schema mismatches.

    * ``rescued_fields``: the sorted, comma-separated names of unknown fields and fields with the wrong type.
    * ``malformed``: true if the line is not exactly one JSON object, in which case all its fields are null.
    * ``_rescued_data``: the rescued fields as a JSON object, or the raw line if it is malformed.

    Field names are case-sensitive, JSON nulls are treated as missing and blank lines are skipped. Numbers
    that are rescued or read into a string field keep their original formatting.
    ``allow_non_finite`` accepts NaN and Infinity for doubles, as written by Spark.
    """
    line = F.col("line")
    options = _parser_options(allow_non_finite)
    values = {name: F.col("_values")[name] for name in fields}

    def needs_rescue(name: Column, value: Column) -> Column:
        is_parsed = coalesce(
            *(when(name == field, col.isNotNull()) for field, col in values.items()),
            lit(False),
        )
        return ~is_parsed & value.isNotNull() & ~is_variant_null(value)

    maybe_reformatted = {
        name: values[name].rlike(_MAYBE_REFORMATTED_PATTERN)
        for name in fields
        if fields[name] == "string"
    }
    is_complete = _has_at_most_n_values(
        line, sum(value.isNotNull().cast("int") for value in values.values())
    )
    can_skip_reparse = reduce(
        lambda acc, flag: acc & ~flag.eqNullSafe(True),
        maybe_reformatted.values(),
        is_complete,
    )

    def get_exact_value(name: str) -> Column:
        if name not in maybe_reformatted:
            return values[name]
        original_text = _unquote_literals(F.col("_fields")[name].cast("string"), line)
        return when(maybe_reformatted[name], original_text).otherwise(values[name])

    # The typed parse is sufficient for most lines; only the rest are parsed a second time.
    parsed = (
        lines.filter(has_content(line))
        .withColumn("_values", _parse_known_fields(line, fields, options))
        .withColumn(
            "_values",
            struct(
                *(
                    _convert_field(values[name], fields[name]).alias(name)
                    for name in fields
                )
            ),
        )
        .withColumn("_explained", can_skip_reparse)
        .withColumn(
            "_fields", when(~F.col("_explained"), _parse_all_fields(line, options))
        )
        .withColumn("_misfits", map_filter("_fields", needs_rescue))
        .withColumn("malformed", ~F.col("_explained") & F.col("_misfits").isNull())
    )
    is_malformed = F.col("malformed")
    has_rescued_fields = size("_misfits") > 0
    rescued_names = array_join(sort_array(array_distinct(map_keys("_misfits"))), ",")
    return parsed.select(
        *lines.drop("line").columns,
        *(when(~is_malformed, get_exact_value(name)).alias(name) for name in fields),
        when(has_rescued_fields, rescued_names).alias("rescued_fields"),
        is_malformed,
        when(is_malformed, line)
        .when(has_rescued_fields, _unquote_literals(to_json("_misfits"), line))
        .alias(RESCUED_DATA_COLUMN),
    )


def promote_rescued(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Promote rescued ``fields`` to typed columns, as if they had been in the schema passed to ``parse_lines``."""
    has_rescued_fields = F.col("rescued_fields").isNotNull()
    was_malformed = F.col("_was_malformed")
    lines = df.withColumn(
        "line", when(has_rescued_fields, F.col(RESCUED_DATA_COLUMN)).otherwise("{}")
    )
    lines = lines.withColumnsRenamed(
        {"malformed": "_was_malformed", RESCUED_DATA_COLUMN: "_whole"}
    ).drop("rescued_fields")
    rescued = when(was_malformed, F.col("_whole")).otherwise(F.col(RESCUED_DATA_COLUMN))
    promoted = parse_lines(lines, fields).withColumns(
        {"malformed": was_malformed, RESCUED_DATA_COLUMN: rescued}
    )
    insert_index = df.columns.index("rescued_fields")
    return promoted.select(
        *df.columns[:insert_index], *fields, *df.columns[insert_index:]
    )


def has_content(line: Column) -> Column:
    """Check whether a line contains anything besides spaces and tabs, and so counts as a record."""
    return ltrim(line, lit(" \t")) != ""


def rescued_values() -> Column:
    """Return a parsed row's rescued fields as a map from name to variant, or null if it has none."""
    return when(
        F.col("rescued_fields").isNotNull(),
        from_json(RESCUED_DATA_COLUMN, "map<string, variant>"),
    )


def fit(value: Column, sql_type: str) -> Column:
    """Convert a variant to ``sql_type`` using the rules of ``parse_lines``, returning null on a type mismatch."""
    parsed = _parse_known_fields(
        to_json(struct(value.alias("value"))),
        {"value": sql_type},
        _parser_options(False),
    )
    return _convert_field(parsed["value"], sql_type)


def _parser_options(allow_non_finite: bool) -> dict[str, str]:
    return {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }


def _parse_known_fields(
    line: Column, fields: Mapping[str, str], options: dict[str, str]
) -> Column:
    """Parse the known fields. Timestamps are read as strings, since Spark would also accept numbers and bare dates."""
    read_schema = {
        name: "string" if sql_type == "timestamp" else sql_type
        for name, sql_type in fields.items()
    }
    return from_json(line, to_ddl(read_schema), options)


def _convert_field(value: Column, sql_type: str) -> Column:
    return _parse_iso_timestamp(value) if sql_type == "timestamp" else value


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    normalized = reduce(
        lambda acc, rule: regexp_replace(acc, *rule), _ISO_NORMALIZATIONS.items(), text
    )
    fast_path = when(
        text.rlike(rf"\A{_ISO_DATE_TIME}{_ISO_OFFSET}\z"), text.try_cast("timestamp")
    )
    return coalesce(
        fast_path, transform(array(normalized), _parse_extended_timestamp)[0]
    )


def _parse_extended_timestamp(text: Column) -> Column:
    with_offset = when(text.rlike(rf"\A{_ISO_DATE_TIME}{_ISO_OFFSET}\z"), text).when(
        text.rlike(rf"\A{_ISO_DATE_TIME}\z"), concat(text, lit("Z"))
    )
    # Add missing seconds, because Spark's cast only accepts an offset after them.
    return regexp_replace(with_offset, r"(T\d\d:\d\d)(?!:)", "$1:00").try_cast(
        "timestamp"
    )


def _has_at_most_n_values(line: Column, value_count: Column) -> Column:
    """Run a cheap, conservative check that a line has no more than ``value_count`` non-null values.

    Every value is followed by a comma or the closing brace, so no extra delimiters means no extra values.
    """
    ends_at_first_brace = (
        octet_length(substring_index(line, "}", 1)) == octet_length(line) - 1
    )
    # Splitting is faster than the regex and is sufficient for lines without nulls.
    delimiter_count_matches = size(split(line, ",")) == value_count
    non_null_count_matches = regexp_count(line, lit("[,}](?<!null.)")) == value_count
    return (
        (value_count > 0)
        & ends_at_first_brace
        & (delimiter_count_matches | non_null_count_matches)
    )


def _parse_all_fields(line: Column, options: dict[str, str]) -> Column:
    """Parse all top-level fields into a map from name to variant, or null unless the line is exactly one object.

    Spark ignores text after the first JSON value, so the line is wrapped in an array where it must be
    followed by a marker. The marker is the line's hash, so the line cannot spoof it. Variants reject
    nested objects with duplicate keys; such lines keep their objects and arrays as strings.

    To stop Spark reformatting numbers, numbers and booleans are parsed as strings prefixed with the marker.
    """
    marker = _literal_marker(line)
    quoted = regexp_replace(
        line,
        lit(_LITERAL_PREFIX_PATTERN + _LITERAL_PATTERN),
        concat(lit('$1"'), marker, lit('$2"')),
    )
    wrapped = concat(lit("["), quoted, lit(',{"'), marker, lit('":0}]'))
    objects = coalesce(
        from_json(wrapped, "array<map<string, variant>>", options),
        from_json(wrapped, "array<map<string, string>>", options).cast(
            "array<map<string, variant>>"
        ),
    )

    def extract_single_object(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & map_contains_key(get(parsed, 1), marker),
            get(parsed, 0),
        )

    # Binding the parse result to a lambda argument evaluates it once, however often it is referenced.
    return transform(array(objects), extract_single_object)[0]


def _literal_marker(line: Column) -> Column:
    return concat(lit("#"), F.hex(xxhash64(line)), lit("#"))


def _unquote_literals(json_text: Column, line: Column) -> Column:
    """Remove the quotes and markers that ``_parse_all_fields`` adds to numbers and booleans."""
    return regexp_replace(
        json_text,
        concat(lit(r'(?:\\?")?'), _literal_marker(line), lit(r'([\w.+-]+)(?:\\?")?')),
        "$1",
    )
