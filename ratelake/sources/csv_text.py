"""Parse and format CSV content stored in a string column.

Spark's CSV source assumes one column order for all files and does not number records. This module
resolves columns from each file's header and tracks record order, using only built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    when,
)

from ratelake.functions import ColumnOrName
from ratelake.functions.arrays import drop_first
from ratelake.operators.parsing import with_parsed

# Tokens treated as null when they match an entire field.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"(?:\A\ufeff)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_FIELD_CONTENT_PATTERN = rf'"?((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?,'


def _split_lines(content: ColumnOrName) -> Column:
    """Split CSV content on unquoted line endings, dropping the byte order mark and empty lines."""
    return array_remove(regexp_extract_all(content, lit(_LINE_PATTERN), 1), "")


def _split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes; inner quotes remain escaped."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_VALUE_TOKENS), field)


def format_csv_line(*fields: Column) -> Column:
    """Format fields as a CSV record, quoting where needed. Null becomes an empty field."""

    def format_field(field: Column) -> Column:
        text = coalesce(field.cast("string"), lit(""))
        quoted = format_string('"%s"', replace(text, lit('"'), lit('""')))
        return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, fields))


def format_csv_file(
    header: Sequence[str], lines: Column, line_end: str, prefix: str = ""
) -> Column:
    """Build CSV file content from a header and an array of records."""
    header_line = prefix + ",".join(header) + line_end
    return concat(lit(header_line), array_join(lines, line_end), lit(line_end))


def count_records(content: ColumnOrName) -> Column:
    """Count CSV records, excluding the header and empty lines."""
    return greatest(array_size(_split_lines(content)) - 1, lit(0)).cast("bigint")


def parse_csv_records(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Explode `content` into records with a zero-based `row_seq` and the requested string columns.

    Each column name resolves to its first exact match in the header. Fields missing from the
    header or from a short record are null, as are missing-value tokens.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    positions = (
        array_position("_header", name).cast("int") - 1 for name in column_names
    )
    field_columns = (
        expr(f"""replace(get(_fields, _positions[{index}]), '""', '"')""").alias(name)
        for index, name in enumerate(column_names)
    )
    return (
        files.select(*passthrough_columns, _split_lines("content").alias("_lines"))
        .withColumn("_header", _split_fields(get("_lines", 0)))
        .withColumn("_positions", array(*positions))
        .select("*", posexplode(drop_first(col("_lines"))).alias("row_seq", "_line"))
        .transform(with_parsed, _fields=_split_fields(col("_line")))
        .select(*passthrough_columns, "row_seq", *field_columns)
        .withColumns({name: null_if_missing(col(name)) for name in column_names})
    )
