"""Parse a text column into labels, records or points, and report malformed lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    get,
    inline,
    lit,
    mode,
    posexplode,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    when,
)

from farspan.functions.geometry import all_finite
from farspan.functions.numbers import (
    is_simple_point_line,
    get_rejection_reason,
    parse_numbers,
)
from farspan.functions.tokens import extract_id_tokens, is_id, records, tokens
from farspan.limits import require_positive
from farspan.points import vector_column

_MAX_INT32 = 2_147_483_647


def class_tokens(
    df: DataFrame, text_col: str = "line_text", numbered: bool = False
) -> DataFrame:
    """Explode the text column into one row per ``label``, dropping id tokens.

    If ``numbered``, add ``pos``, each label's zero-based position among the labels in its text.
    """
    token_array = tokens(col(text_col))
    if numbered:
        labels = posexplode(F.filter(token_array, lambda token: ~is_id(token)))
        return df.select("*", labels.alias("pos", "label")).drop(text_col)
    exploded = df.select("*", explode(token_array).alias("label")).drop(text_col)
    return exploded.filter(~is_id(col("label")))


def labeled_records(
    df: DataFrame, text_col: str = "line_text", strict: bool = False
) -> DataFrame:
    """Explode the text column into one row per label, with the last preceding id as ``record_id``.

    The id defaults to 0. An id that overflows bigint becomes null, or fails the job if ``strict``.
    Splitting the text at its ids forward-fills them in linear time and without a shuffle.
    """
    passthrough_cols = [name for name in df.columns if name != text_col]
    segments = df.select(
        *passthrough_cols, explode(records(col(text_col))).alias("piece")
    )
    first_token = substring_index("piece", " ", 1)
    record_id = when(is_id(first_token), first_token.try_cast("bigint")).otherwise(0)
    if strict:
        overflow_error = raise_error(
            concat(lit("record id overflows bigint: "), first_token)
        )
        segments = segments.filter(coalesce(record_id, overflow_error) >= 0)
    labels = segments.withColumn("record_id", record_id).select(
        *passthrough_cols, "record_id", explode(split("piece", " ")).alias("label")
    )
    return labels.filter(~is_id(col("label")))


def validate_class_lines(
    df: DataFrame, by: Sequence[str], text_col: str = "line_text"
) -> DataFrame:
    """Count each group's lines in total and by format category. Categories may overlap.

    ``n_regular`` lines are one id followed by one label. ``n_no_label`` includes null lines, and
    ``n_many_labels`` lines have two or more labels. ``n_no_id`` lines start with a label, and
    ``n_wide_id`` lines contain an id that overflows a signed 32-bit integer.
    """
    text = col(text_col)
    tokenized = _with_columns_evaluated_once(
        df, words=tokens(text), ids=extract_id_tokens(text)
    )
    n_tokens = coalesce(array_size("words"), lit(0))
    n_labels = n_tokens - coalesce(array_size("ids"), lit(0))
    starts_with_id = is_id(get("words", 0))
    has_id_overflow = exists(
        "ids", lambda id_: coalesce(id_.try_cast("bigint") > _MAX_INT32, lit(True))
    )
    return tokenized.groupBy(*by).agg(
        count("*").alias("n_lines"),
        count_if((n_tokens == 2) & (n_labels == 1) & starts_with_id).alias("n_regular"),
        count_if(n_labels == 0).alias("n_no_label"),
        count_if(n_labels > 1).alias("n_many_labels"),
        count_if(~starts_with_id).alias("n_no_id"),
        count_if(has_id_overflow).alias("n_wide_id"),
    )


def parse_point_lines(
    df: DataFrame, dim: int, text_col: str = "line_text"
) -> DataFrame:
    """Add ``v`` for valid ``dim``-dimensional points and a rejection ``reason`` for other lines."""
    require_positive(dim=dim)
    text, numbers = col(text_col), col("numbers")
    parsed = _with_columns_evaluated_once(df, numbers=parse_numbers(text))
    validated = parsed.withColumn("reason", get_rejection_reason(text, numbers, dim))
    v = vector_column(when(col("reason").isNull(), numbers), dim)
    return validated.select(*df.columns, v, "reason")


def find_invalid_point_lines(
    df: DataFrame, dim: int, text_col: str = "line_text"
) -> DataFrame:
    """Return the rows that ``parse_point_lines`` rejects, without parsing trivially valid lines."""
    require_positive(dim=dim)
    candidates = df.filter(~is_simple_point_line(col(text_col), dim).eqNullSafe(True))
    return (
        parse_point_lines(candidates, dim, text_col)
        .filter(col("reason").isNotNull())
        .drop("v")
    )


def with_rejection_reason(
    df: DataFrame, dim: int, text_col: str = "line_text"
) -> DataFrame:
    """Add the same ``reason`` as ``parse_point_lines``, without parsing trivially valid lines."""
    require_positive(dim=dim)
    text = col(text_col)
    needs_parsing = col("is_doubtful")
    flagged = _with_columns_evaluated_once(
        df, is_doubtful=~is_simple_point_line(text, dim).eqNullSafe(True)
    )
    parsed = _with_columns_evaluated_once(
        flagged, numbers=when(needs_parsing, parse_numbers(text))
    )
    reason = when(needs_parsing, get_rejection_reason(text, col("numbers"), dim))
    return parsed.select(*df.columns, reason.alias("reason"))


def infer_dimension(df: DataFrame, text_col: str = "line_text") -> int:
    """Return the most common field count among all-numeric lines, or 1 if there are none."""
    parsed = _with_columns_evaluated_once(
        df.select(text_col), numbers=parse_numbers(col(text_col))
    )
    numeric_lines = parsed.filter(all_finite(col("numbers")))
    return numeric_lines.agg(mode(size("numbers"), deterministic=True)).first()[0] or 1


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator so that predicate pushdown does not duplicate the expressions."""
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))
