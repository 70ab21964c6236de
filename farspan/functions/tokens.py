"""Parsing for the labelled text format: id and label tokens separated by single spaces.

A non-empty token of ASCII digits is an id. Any other token, including the empty one, is a label.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_extract_all, rtrim, split, when

# Patterns for an all-digit token and for the space before one. `$` is avoided because it also
# matches before a trailing newline.
_ID = r"\A[0-9]+\z"
_ID_IN_LINE = r"(?<![^ ])[0-9]++(?![^ ])"
_SPACE_BEFORE_ID = r" (?=[0-9]++(?![^ ]))"


def is_id(token: Column) -> Column:
    """Return whether a token is an id. The range check short-circuits the regex for most labels."""
    return (token >= "0") & (token < ":") & token.rlike(_ID)


def tokens(text: Column) -> Column:
    """Split text into tokens, dropping trailing empty tokens.

    Empty text yields one empty token. Null or space-only text yields null.
    """
    return split(_strip_trailing_spaces(text), " ")


def records(text: Column) -> Column:
    """Split text into records, each containing one id and the labels that follow it.

    The first record has no id if the text starts with a label, and is null if there are no tokens.
    """
    # Most texts are a single record, which `rlike` detects without compiling its pattern per row.
    trimmed = _strip_trailing_spaces(text)
    split_records = when(text.rlike(_SPACE_BEFORE_ID), split(trimmed, _SPACE_BEFORE_ID))
    return split_records.otherwise(array(trimmed))


def extract_id_tokens(text: Column) -> Column:
    """Extract all id tokens from text as raw strings."""
    return regexp_extract_all(text, lit(_ID_IN_LINE), 0)


def _strip_trailing_spaces(text: Column) -> Column:
    trimmed = rtrim(text)
    return when((trimmed != "") | (text == ""), trimmed)
