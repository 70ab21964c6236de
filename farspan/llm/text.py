"""Column expressions over documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, as defined by ``words``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def length_prefixed_sha256(*columns: Column | str) -> Column:
    """Return the hex SHA-256 of values, each encoded as ``<bytes>:<value>``, or ``-`` if null."""
    values = [(col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    encoded = [coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values]
    return sha2(concat(*encoded), 256)


def digest(*columns: Column | str) -> Column:
    """Hash ``columns`` to a non-null 128-bit key that distinguishes null from empty values."""
    return unhex(substring(length_prefixed_sha256(*columns), 1, 32))


def wrap_rows_in_struct(docs: DataFrame, **keys: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``keys`` to avoid column name collisions."""
    return docs.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in keys.items())
    )
