"""Strict number parsing and score rounding."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfkin.functions.text import strip_white_space

# Spark's built-in casts are too lenient: they accept '6d', 'inf', hexadecimal floats and control characters.
ID_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.0)? *+\z"
RATING_PATTERN = (
    r"\A *+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *+\z"
)
FORM_INTEGER_PATTERN = r"\A([+-]?[0-9]++)\z"

# In units of the last decimal place: well above floating-point summation error, far below any real difference.
TIE_TOLERANCE = 1e-8


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast(data_type)


def parse_id(text: Column) -> Column:
    """Parse a book or user id from a file or message. '12.0' parses as 12; invalid input returns null."""
    return _parse(text, ID_PATTERN, "long")


def parse_rating(text: Column) -> Column:
    """Parse a finite decimal number; any other input returns null."""
    return finite_or_null(_parse(text, RATING_PATTERN, "double"))


def parse_form_integer(text: Column) -> Column:
    """Parse a request form field as a 64-bit integer; any other input, including '5.0', returns null."""
    return _parse(strip_white_space(text), FORM_INTEGER_PATTERN, "long")


def finite_or_null(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


@dataclass(frozen=True)
class Rounding:
    """Deterministic rounding that does not depend on floating-point summation order.

    Scores are rounded before ranking so that equal scores compare equal and ties are broken by id.
    """

    decimals: int
    half_up: bool = True

    @property
    def scale(self) -> float:
        return 10.0**self.decimals

    @property
    def offset(self) -> float:
        return 0.5 + (TIE_TOLERANCE if self.half_up else -TIE_TOLERANCE)

    def __call__(self, value: Column) -> Column:
        is_roundable = F.abs(value) < 2.0**52 / self.scale
        return F.when(
            is_roundable, F.floor(value * self.scale + self.offset) / self.scale
        ).otherwise(value)


round_score = Rounding(6)
# Cosine distance (1 - similarity) rounds half up, so the similarity must round half down.
round_rating_cosine = Rounding(6, half_up=False)
