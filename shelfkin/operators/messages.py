"""Parsing of broker frames with a `Title{name=value, name=value}` body. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.evaluation import evaluate_once
from shelfkin.functions.numbers import parse_id, parse_rating
from shelfkin.functions.text import strip_white_space
from shelfkin.plans.sizing import ensure_min_parallelism
from shelfkin.sources.tables import NAME_VALUE_PAIRS_TYPE

CATALOG_QUEUE = "element"
ACTIVITY_QUEUE = "activities"
QUEUES = (CATALOG_QUEUE, ACTIVITY_QUEUE)

# Fields are enclosed by the first '{' and the first '}'. A comma is a delimiter only when followed by a space.
BRACES_PATTERN = r"\A[^{}]*+\{([^}]*+)\}"
_KEY_OR_VALUE_PATTERN = r"(?:[^=,}]++|,(?! ))*+"
MESSAGE_PATTERN = rf"\A[^{{}}]*+\{{{_KEY_OR_VALUE_PATTERN}={_KEY_OR_VALUE_PATTERN}(?:, {_KEY_OR_VALUE_PATTERN}={_KEY_OR_VALUE_PATTERN})*+\}}"


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add an `outcome` column and, where it is 'ok', the parsed `title` and `fields`.

    The other outcomes are 'broker_error', 'bad_braces' and 'bad_field' (not exactly one '='). Fields are
    trimmed and sorted by name, and a duplicate name keeps its last value. Quotes do not escape delimiters.
    """
    body = F.col("body")
    outcome = (
        F.when(~F.col("kind").eqNullSafe("message"), "broker_error")
        .when(body.rlike(MESSAGE_PATTERN), "ok")
        .when(body.rlike(BRACES_PATTERN), "bad_field")
        .otherwise("bad_braces")
    )
    is_ok = F.col("outcome") == "ok"

    def extract_field_parts(index: int) -> Column:
        return F.transform(
            "_fields",
            lambda field: strip_white_space(F.substring_index(field, "=", index)),
        )

    return (
        ensure_min_parallelism(frames, "seq")
        .withColumn("outcome", outcome)
        .withColumn(
            "_fields",
            F.when(is_ok, F.split(F.regexp_extract(body, BRACES_PATTERN, 1), ", ")),
        )
        .withColumns(
            {"_names": extract_field_parts(1), "_values": extract_field_parts(-1)}
        )
        .select(
            *frames.columns,
            "outcome",
            F.when(is_ok, F.substring_index(body, "{", 1)).alias("title"),
            _deduplicate_fields("_names", "_values")
            .cast(NAME_VALUE_PAIRS_TYPE)
            .alias("fields"),
        )
    )


def get_valid_messages(frames: DataFrame) -> DataFrame:
    """Decode the frames and keep those that parse successfully."""
    return decode_frames(frames).filter(F.col("outcome") == "ok").drop("outcome")


def get_field_value(name: str) -> Column:
    """Return the value of a decoded message's field by case-sensitive name, or null if it is missing."""
    return F.get("fields.value", F.array_position("fields.name", name).cast("int") - 1)


def to_catalog_rows(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert decoded messages from the catalog queue to catalog rows, passing through `extra_cols`."""
    row = F.struct(
        parse_id(get_field_value("element")).alias("id"),
        get_field_value("name").alias("title"),
        F.btrim(get_field_value("tagsString"), F.lit('"')).alias("tags"),
    )
    return _to_typed_rows(messages, CATALOG_QUEUE, row, extra_cols)


def to_rating_rows(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert decoded messages from the activity queue to rating rows, passing through `extra_cols`."""
    row = F.struct(
        parse_id(get_field_value("element")).alias("book_id"),
        parse_id(get_field_value("userId")).alias("user_id"),
        parse_rating(get_field_value("weight")).alias("rating"),
        F.lit(None).cast("string").alias("status"),
    )
    return _to_typed_rows(messages, ACTIVITY_QUEUE, row, extra_cols)


def _to_typed_rows(
    messages: DataFrame, queue: str, row: Column, extra_cols: tuple[str, ...]
) -> DataFrame:
    return (
        messages.filter(F.col("queue") == queue)
        .withColumn("_row", evaluate_once(row))
        .select("seq", "_row.*", *extra_cols)
    )


def _deduplicate_fields(names_col: str, values_col: str) -> Column:
    """Zip names with their last values and sort by name. Only the rare message with duplicate names needs a search."""
    distinct_names = F.array_distinct(names_col)

    def with_last_value(name: Column) -> Column:
        position_from_end = F.array_position(F.reverse(names_col), name).cast("int")
        return F.struct(
            name.alias(names_col),
            F.element_at(values_col, -position_from_end).alias(values_col),
        )

    pairs = F.when(
        F.size(distinct_names) == F.size(names_col), F.arrays_zip(names_col, values_col)
    )
    return F.sort_array(pairs.otherwise(F.transform(distinct_names, with_last_value)))
