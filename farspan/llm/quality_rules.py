"""Quality rules for documents and for the hosts they come from, in built-in functions only.

Rule failures are counted per host. A beta prior fitted to all hosts shrinks each host's failure
rate, so that a few bad pages don't condemn a small host, and a host that stays bad loses even the
documents that pass the rules themselves.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
)

from farspan.llm.text import WORD_PATTERN, digest, sanitize_text, words
from farspan.plans.cluster import materialize_parquet
from farspan.plans.joins import Lookup

# Bounds on how many documents the prior is worth, for hosts that all differ or are all alike.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """The bounds beyond which a document or a host fails."""

    min_words: int = 50
    #: Share of the words that may lie in repeated three-word windows.
    max_repeated_share: float = 0.5
    #: Characters of ``#*$%&|<>`` per word.
    max_symbols_per_word: float = 0.2
    max_exclamations_per_word: float = 0.5
    #: A host must pass at least this many times as often as the average host.
    min_relative_pass_rate: float = 0.5

    def base_failed(self) -> Column:
        """Whether a measured text is too short or too repetitive."""
        n_words = col("n_words")
        repetitive = col("n_repeat_words") > self.max_repeated_share * n_words
        return (n_words < self.min_words) | repetitive

    def noisy(self) -> Column:
        """Whether a measured text is strewn with symbols or exclamation marks."""
        n_words = col("n_words")
        shouting = col("n_exclamations") > self.max_exclamations_per_word * n_words
        return (col("n_symbols") > self.max_symbols_per_word * n_words) | shouting

    def failed(self) -> Column:
        """Whether a measured text breaks any rule."""
        return self.base_failed() | self.noisy()


def compute_quality_metrics(df: DataFrame, text: Column, *keep: Column) -> DataFrame:
    """The columns ``keep`` and the counts that the rules need, row by row and without a shuffle.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines with a word that equal an
    earlier line, and ``n_repeat_words`` words in three-word windows that occur more than once.
    """
    text_of_row = col("text")
    all_words = col("words")
    lines = col("lines")
    split = df.select(struct(*keep).alias("row"), text.alias("text")).withColumns(
        {
            "words": words(text_of_row),
            "lines": F.filter(
                F.split(text_of_row, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": regexp_count(text_of_row, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("windows")),
        "n_exclamations": regexp_count(text_of_row, lit("!")),
    }
    return split.withColumn("windows", _sorted_trigrams(all_words)).select(
        "row.*", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """``host, n_docs, n_failed, host_rate, host_rejected`` from rows of ``host, failed``.

    ``host_rate`` is the posterior mean of the host's failure rate.
    """
    totals = F.count("*").alias("n_docs"), count_if("failed").alias("n_failed")
    hosts = materialize_parquet(outcomes.groupBy("host").agg(*totals))
    mean, strength = _fit_beta_prior(hosts)
    rate = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    rejected = 1 - rate < rules.min_relative_pass_rate * (1 - mean)
    return hosts.withColumns({"host_rate": rate, "host_rejected": rejected})


def evaluate_documents(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """One row per input row: ``doc_id``, the counts of ``measure`` and the verdicts.

    A document is ``kept`` unless it is ``base_failed`` or ``noisy`` or its host is rejected. Rows
    with a null ``host`` form one host. A null or empty text is too short. Repeated rows all count,
    and all get the same verdict. Texts of any length are measured whole, other columns are
    ignored, and an empty table gives no rows.
    """
    measured = compute_quality_metrics(
        docs, sanitize_text(), col("doc_id"), digest(host).alias("host")
    )
    outcomes = materialize_parquet(measured).withColumn("failed", rules.failed())
    hosts = Lookup.of(evaluate_hosts(outcomes, rules))
    return hosts.attach_to(outcomes, ["host"]).select(
        *measured.drop("host", "n_exclamations").columns,
        rules.base_failed().alias("base_failed"),
        (~col("failed") & ~col("host_rejected")).alias("kept"),
        "n_exclamations",
        rules.noisy().alias("noisy"),
        "host_rate",
        "host_rejected",
    )


def filter_passing_documents(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_documents`` keeps.

    ``docs`` is read once. Texts that fail go at once, and the others meet only the rejected hosts.
    """
    measured = compute_quality_metrics(
        docs, sanitize_text(), struct("*").alias("doc"), digest(host).alias("host")
    )
    passing = when(~col("failed"), col("doc")).alias("doc")
    outcomes = measured.withColumn("failed", rules.failed()).select(
        "host", "failed", passing
    )
    outcomes = materialize_parquet(outcomes)
    rejected = Lookup.of(
        evaluate_hosts(outcomes, rules).filter("host_rejected").select("host")
    )
    return rejected.attach_to(
        outcomes.filter("NOT failed"), ["host"], "left_anti"
    ).select("doc.*")


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the strength (alpha + beta) of the hosts' failure rates, by moments.

    Observed rates vary by chance as well as by host, and only the latter weakens the prior.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, chance = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    if not variance or chance >= 1:
        return mean or 0.0, strongest
    correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    return mean, max(weakest, 1 / max(correlation, 1 / (strongest + 1)) - 1)


def _sorted_trigrams(all_words: Column) -> Column:
    """Every three consecutive words and their place, sorted so that equal windows are adjacent."""
    n_windows = greatest(size(all_words) - 2, lit(0))
    shifted = [
        F.slice(all_words, i + 1, n_windows).alias(name) for i, name in enumerate("abc")
    ]
    places = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("place")
    return sort_array(arrays_zip(*shifted, places))


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        before, after = (
            (window["c"] == other["c"])
            & (window["b"] == other["b"])
            & (window["a"] == other["a"])
            for other in (get(windows, i - 1), get(windows, i + 1))
        )
        return before | after

    repeated = F.filter(windows, is_repeated)
    covered = transform(
        repeated, lambda window: sequence(window["place"], window["place"] + 2)
    )
    return size(array_distinct(flatten(covered)))
