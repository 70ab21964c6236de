"""Allow or block URLs by explicit rules and learned path templates, using only Spark built-ins.

Numbers and IDs in a path are replaced with placeholders. Each host's paths then form a tree of
templates (see ``url_templates``), and a template is blocked if its smoothed bad-page rate is high.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    left,
    length,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from farspan.llm.quality_rules import QualityThresholds, compute_quality_metrics
from farspan.llm.text import ascii_lower, digest, sanitize_text
from farspan.llm.url_templates import TreeSettings, learn_templates
from farspan.plans.arrow import create_local_df
from farspan.plans.cluster import run_concurrently, materialize_parquet
from farspan.plans.joins import Lookup, lookup_join

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches a hash or UUID: a whole segment, or its stem, of 16 or more hex digits and hyphens.
_OPAQUE_ID = r"(?<=/)[0-9a-fA-F-]{16,}+(?![^/.])"
_N_LABELS = "size(split(host, '[.]'))"
_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify rows of ``page_id, url, bad``, where ``bad`` is null for unlabelled pages.

    Returns ``page_id, host, path, rule, verdict, template, purity`` for every row, including
    duplicates. The longest matching rule applies, with block winning ties. If no rule matches, the
    learned template determines the verdict. ``rules`` may be a DataFrame of any size with the
    columns of ``UrlRule``; a null path is treated as empty.

    A URL that is null or has no ``://`` gets an empty host and path. Path depth is unlimited. If no
    page is labelled, every purity is 0.5. Other columns are ignored, and empty input returns no
    rows.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = create_local_df(
            spark, rules, "verdict string, host string, path string"
        )
    normalized_columns = ascii_lower(col("host")).alias("host"), sanitize_text(
        "path"
    ).alias("path")
    rules = rules.select("verdict", *normalized_columns)
    is_invalid = ~col("verdict").isin("allow", "block").eqNullSafe(True)
    n_invalid, max_host_labels = rules.agg(
        count_if(is_invalid), F.max(expr(_N_LABELS))
    ).first()
    if n_invalid:
        raise ValueError("the verdict of a rule must be allow or block")

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, i) for i in (1, 2)
    )
    urls = materialize_parquet(
        pages.select(
            "page_id", ascii_lower(host).alias("host"), path.alias("path"), "bad"
        )
    )
    normalized_path = regexp_replace(
        regexp_replace("path", _OPAQUE_ID, "{id}"), "[0-9]+", "{n}"
    )
    keys = {
        "shape": normalized_path,
        "leaf": digest("host", normalized_path),
        "address": digest("host", "path"),
    }
    urls = urls.withColumns(keys)
    templates, rule_matches = run_concurrently(
        spark,
        lambda: Lookup.store(learn_templates(urls, settings)),
        lambda: Lookup.store(_find_longest_matches(urls, rules, max_host_labels or 1)),
    )

    joined = rule_matches.attach_to(
        templates.attach_to(urls, ["leaf"]), ["address"], "left"
    )
    template_verdict = when(col("purity") > settings.max_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("verdict", template_verdict).alias("verdict")
    return joined.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def label_by_content(
    pages: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Generate a weak label for ``classify_urls`` from each row of ``page_id, url, html``.

    A page is ``bad`` if its visible text is repetitive or noisy. Pages with too few words or no
    HTML get a null label. Pages are never truncated, duplicate rows are kept, other columns are
    ignored, and empty input returns no rows.
    """
    visible_text = regexp_replace(sanitize_text("html"), _MARKUP, " ")
    metrics = compute_quality_metrics(pages, visible_text, col("page_id"), col("url"))
    is_bad = when(col("n_words") >= thresholds.min_words, thresholds.failed())
    return metrics.select("page_id", "url", is_bad.alias("bad"))


def _find_longest_matches(
    urls: DataFrame, rules: DataFrame, max_host_labels: int
) -> DataFrame:
    """Return ``address, rule, verdict`` for the longest rule matching each URL, if any.

    No rule's host may have more than ``max_host_labels`` DNS labels. Join keys are generated for
    each suffix of a URL's host, using only the path prefix lengths found in that suffix's rules.
    This avoids comparing a URL with every rule, or even with every rule for its host.
    """
    rules = rules.dropna()
    host_key = digest("host").alias("site")
    prefix_lengths = rules.groupBy(host_key).agg(
        collect_set(length("path")).alias("lengths")
    )
    depths = f"sequence(1, least({_N_LABELS}, {max_host_labels}))"
    suffixes = expr(f"transform({depths}, n -> substring_index(host, '.', -n))")
    with_suffixes = urls.select(
        "address", explode(suffixes).alias("host"), "path"
    ).select("*", host_key)
    with_lengths = lookup_join(with_suffixes, prefix_lengths, ["site"]).withColumn(
        "n", explode("lengths")
    )
    candidates = with_lengths.select(
        "address", digest("host", left("path", "n")).alias("key")
    )

    priority = struct(length("rule"), "verdict", "rule")
    keyed_rules = rules.select(
        digest("host", "path"), concat("host", "path"), "verdict"
    )
    matches = lookup_join(
        candidates, keyed_rules.toDF("key", "rule", "verdict").distinct(), ["key"]
    )
    longest_matches = matches.groupBy("address").agg(F.max(priority).alias("fit"))
    return longest_matches.select("address", "fit.rule", "fit.verdict")
