"""Small synthetic corpora for tests."""

import os
import random
import re
import string
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit

from tests.helpers import make_df

SCHEMA = "doc_id bigint, text string, source string"
# Names that the operators use for internal columns.
CONFLICTING_COLUMNS = (
    "row key node size words lines host blob spans ids sketch views draw label salt n_rows n_copies"
).split() + ["a.b"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def tables(scale="sf0.001"):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_LOWER))


def generate_text(seed, n_words=80, vocabulary=5000):
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def replace_words(text, *positions, prefix="edit"):
    """Replace the words at ``positions`` with ``prefix`` followed by the word's index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else w for i, w in enumerate(split_words(text))
    )


def documents(spark, rows):
    """Create a document DataFrame from ``doc_id, text, source`` rows.

    Includes extra columns whose names conflict with the operators' internal columns.
    """
    conflicting_cols = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    standard_cols = {"lang": lit("en"), "n_chars": length("text").cast("bigint")}
    return make_df(spark, rows, SCHEMA).withColumns(standard_cols | conflicting_cols)


def write_documents_table(spark, data_dir, rows):
    """Write ``rows`` as the documents table in ``data_dir`` and return the directory path."""
    make_df(spark, rows, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


EDGE_CASE_ROWS = [
    (-1, None, "a"),
    (-2, "", None),
    (-3, " \t\n\x0b\x0c\r", ""),
    (-4, "one", "a"),
    (-5, "Ünï\u00a0cödé 字 😀\x00 \u2003x\x1f\x85 İ K", "é"),
    (-6, generate_text("long", 20_000), "a"),
    (-7, "x" * 40_000, "b"),
    (-8, generate_text("repeated row"), "b"),
    (-8, generate_text("repeated row"), "b"),
    (-8, generate_text("repeated id"), "b"),
    (None, generate_text("no id"), None),
    (None, None, None),
]
