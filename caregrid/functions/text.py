"""Text trimming, case folding and collation.

Loads trim only the space character, for consistency with the tables' other consumers. User input and
display text are stripped of all Unicode whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    trim,
    upper,
)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(*texts: Column | str) -> Column:
    """Return the first non-null value, or an empty string if all are null."""
    return coalesce(*texts, lit(""))


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase a code, such as a state or address purpose, for comparison."""
    return upper(trim(text))


def folded(text: Column | str) -> Column:
    """Normalize text to match a database collation that ignores case and trailing spaces."""
    return lower(rtrim(text))


def alphabetical_sort_key(text: Column | str) -> Column:
    """Return a Unicode-collated sort key that orders by base letter, then accent, then case."""
    return collate(text, "UNICODE")


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name for display. Returns an empty string if both are missing."""
    return strip_whitespace(concat_ws(" ", first_name, last_name))


def search_term(typed: Column | str) -> Column:
    """Strip and lowercase a user's search input. Null becomes an empty string."""
    return lower(strip_whitespace(or_empty(typed)))


def search_text(*fields: Column | str) -> Column:
    """Concatenate fields into one lowercase searchable string. The fields must not be null."""
    return lower(concat_ws(" ", *fields))


def character_ngrams(text: Column | str, length: int) -> Column:
    """Extract the distinct n-grams of ``length`` code points, in time linear in the text length."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1))
