"""Column expressions for names and other display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def client_name() -> Column:
    """Return the investor name, or the institution name if it is null. Empty names are kept."""
    return F.coalesce("investor_name", "institution_name")


def fill_na_text(text: Column) -> Column:
    """Replace null or empty text with ``N/A``. Whitespace is preserved."""
    return F.when(text != "", text).otherwise(NOT_AVAILABLE)


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-space character. Nulls propagate."""
    return F.trim(text) != ""
