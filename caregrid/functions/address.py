"""Address standardization, address keys and change detection hashes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    encode,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    sha2,
    substring,
    trim,
)

from caregrid.defaults import HASH_ENCODING
from caregrid.functions.text import or_empty, upper_trimmed

# Punctuation replacements applied by clean_text.
PUNCTUATION = {".": "", ",": "", "#": " "}


def clean_text(text: Column | str) -> Column:
    """Remove '.' and ',', replace '#' with a space, then trim and uppercase. Nulls are preserved."""
    for char, replacement in PUNCTUATION.items():
        text = replace(text, lit(char), lit(replacement))
    return upper_trimmed(text)


def zip5(postal_code: Column | str) -> Column:
    """Return the first five characters of the trimmed postal code."""
    return substring(trim(postal_code), 1, 5)


def house_number(street_line: Column | str) -> Column:
    """Extract the leading digits as a string, or an empty string if there are none."""
    return regexp_extract(street_line, "^[0-9]+", 0)


def standardize_address(hash_encoding: str = HASH_ENCODING) -> dict[str, Column]:
    """Build the silver address columns from ``address_1``, ``address_2``, ``city``, ``state``, ``postal_code``.

    ``address_key`` identifies the location, so it excludes the suite and uses empty strings for null fields.
    ``source_hash`` detects changes to the raw source address and skips null fields.
    """
    key_columns = {
        "addr1": clean_text("address_1"),
        "city": clean_text("city"),
        "state": upper_trimmed("state"),
        "zip5": zip5("postal_code"),
    }
    raw_address = concat_ws(
        "|", "address_1", "address_2", "city", "state", "postal_code"
    )
    return {
        **key_columns,
        "addr2": clean_text("address_2"),
        "address_key": concat_ws("|", *map(or_empty, key_columns.values())),
        "source_hash": sha2(
            (
                raw_address
                if hash_encoding == "UTF-8"
                else encode(raw_address, hash_encoding)
            ),
            256,
        ),
    }


def display_address() -> Column:
    """Format a single-line address from the non-null columns ``addr1``, ``city``, ``state`` and ``zip``."""
    return concat_ws(", ", "addr1", "city", concat_ws(" ", "state", "zip"))


def state_folder(state: Column | str) -> Column:
    """Return a state's partition value: the code if it is two uppercase letters, otherwise a short hash.

    Empty, mixed-case or very long values are not safe as partition directory names.
    """
    valid_code = regexp_substr(state, lit(r"\A[A-Z]{2}\z"))
    return coalesce(
        valid_code, concat(lit("other-"), substring(sha2(state, 256), 1, 8))
    )
