"""Parse numbers and timestamps from untrusted input without failing the job."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

# Match plain decimal numbers only. Spark's cast also accepts 'NaN', '1d', hexadecimal and tab padding.
DECIMAL_NUMBER = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)


def is_decimal_text(text: Column) -> Column:
    """Check whether the text is a plain decimal number, with optional sign, exponent and space padding."""
    return text.rlike(DECIMAL_NUMBER)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_double(text: Column) -> Column:
    """Parse the text as a finite double, returning null if it is invalid."""
    return when(is_decimal_text(text), finite_or_null(text.try_cast("double")))


def parse_degrees(text: Column, max_degrees: int) -> Column:
    """Parse degrees, rounding half away from zero to six decimals; null if invalid or beyond +/- ``max_degrees``.

    Rounding uses the original string. The double is only used to guard the decimal cast against extreme exponents.
    """
    magnitude = F.abs(parse_double(text))
    safe_text = when(magnitude < 1e-7, "0").when(magnitude < max_degrees + 1, text)
    degrees = safe_text.try_cast("decimal(9,6)")
    return when(F.abs(degrees) <= max_degrees, degrees)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark does not re-evaluate it at each reference."""
    return explode(array(expr))


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the system and session time zones."""
    return lit(moment.isoformat()).cast("timestamp_ntz")
