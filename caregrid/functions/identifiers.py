"""National Provider Identifier (NPI) validation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Contribution of the implicit issuer prefix 80840 to every NPI's Luhn sum.
_PREFIX_SUM = 24


def number_status(npi_col: str) -> Column:
    """Classify an NPI as ``ok``, ``not_ten_digits`` or ``wrong_check_digit``, which indicates a typo."""
    digits = [f"int(substr({npi_col}, {position}, 1))" for position in range(1, 11)]
    doubled = [f"2 * {digit} % 10 + {digit} DIV 5" for digit in digits[0::2]]
    luhn_sum = " + ".join([str(_PREFIX_SUM), *doubled, *digits[1::2]])
    return expr(
        rf"""CASE WHEN ({npi_col} RLIKE '\\A[0-9]{{10}}\\z') IS NOT TRUE THEN 'not_ten_digits'
                  WHEN ({luhn_sum}) % 10 != 0 THEN 'wrong_check_digit' ELSE 'ok' END"""
    )
