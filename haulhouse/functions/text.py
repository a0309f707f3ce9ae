"""String expressions for names, addresses and codes."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName, as_column


def full_name() -> Column:
    """Concatenate a driver's first and last name with a space, without normalizing them."""
    return F.concat("first_name", F.lit(" "), "last_name")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty. A string of spaces is not considered empty."""
    return F.coalesce(text, F.lit("")) == ""


def first_line(text: ColumnOrName) -> Column:
    """Return the text before the first line feed, with surrounding spaces trimmed."""
    return F.trim(F.substring_index(text, "\n", 1))


def format_padded_code(prefix: str, number: ColumnOrName, digits: int) -> Column:
    """Zero-pad a positive number and prepend ``prefix``. Unlike plain ``lpad``, this never truncates."""
    text = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(text, F.greatest(F.length(text), F.lit(digits)), "0")
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and strip accents and extra whitespace.

    Spark has no built-in Unicode normalization, so that step uses an Arrow kernel.
    """

    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    unaccented = F.regexp_replace(decompose(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"[ \t\r\n]+", " "))
