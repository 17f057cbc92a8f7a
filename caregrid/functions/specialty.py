"""Column expressions for identifying a provider's primary specialty."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exists, schema_of_variant, transform, when

from caregrid.defaults import NEUROLOGY_CODE


def has_primary_specialty(
    taxonomies: Column | str = "taxonomies", code: str = NEUROLOGY_CODE
) -> Column:
    """Check whether any taxonomy in the array matches ``code`` and is flagged as primary. Never returns null."""
    has_match = exists(
        taxonomies, lambda taxonomy: (taxonomy["code"] == code) & taxonomy["primary"]
    )
    return has_match.eqNullSafe(True)


def is_primary_specialty(code: str = NEUROLOGY_CODE) -> Column:
    """Check whether a staged taxonomy row matches ``code`` and is flagged as primary. Returns null if unknown."""
    return (col("taxonomy_code") == code) & col("is_primary")


def parse_primary_flags(taxonomies: Column | str) -> Column:
    """Cast each taxonomy's ``primary`` flag from variant to boolean. Anything but a JSON boolean becomes null."""

    def parse_flag(taxonomy: Column) -> Column:
        flag = taxonomy["primary"]
        return taxonomy.withField(
            "primary",
            when(schema_of_variant(flag) == "BOOLEAN", flag.try_cast("boolean")),
        )

    return transform(taxonomies, parse_flag)
