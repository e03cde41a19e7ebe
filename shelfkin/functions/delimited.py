"""Parsing helpers for the ';'-separated CSV dialect of the catalog and rating files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
QUOTE = '"'
# Strings parsed as null, whether quoted or not: the usual missing-value markers of spreadsheets and pandas.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# A field is quoted only if it starts with a quote. Possessive quantifiers avoid regex stack overflows on long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^;]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quoted field is not properly closed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(SEPARATOR)), F.lit(rf"\G({FIELD_PATTERN});"), 1
    )
    return F.when(~line.contains(QUOTE), F.split(line, SEPARATOR)).when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith(QUOTE), F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    ).otherwise(field)


def text_or_null(field: Column) -> Column:
    return F.when(~field.isin(*NULL_MARKERS), field)


def is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t")) == ""
