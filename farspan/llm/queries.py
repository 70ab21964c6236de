"""Predefined corpus jobs with production settings. Each takes a SparkSession and an input folder.

The accompanying DuckDB queries are reference implementations for the columns SQL can compute.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from farspan.llm.byte_bpe import decode_ids, encode_texts
from farspan.llm.byte_vocabulary import ByteVocabulary
from farspan.llm.hamming_search import find_nearest_codes, encode_sign_bits
from farspan.llm.language_model import fit_language_model
from farspan.llm.mixing import Mix, assign_cyclic_weights, plan_mix
from farspan.llm.near_duplicates import find_duplicate_classes
from farspan.llm.quality_classifier import score_quality
from farspan.llm.quality_rules import evaluate_documents
from farspan.llm.secret_scan import BASE_RULES, scan_secrets
from farspan.llm.simhash import as_hex, find_simhash_components
from farspan.llm.token_counts import PieceVocabulary, count_tokens
from farspan.llm.url_filter import UrlRule, classify_urls, label_by_content
from farspan.plans.cluster import fresh_folder, materialize_parquet, with_default_conf
from farspan.queries.inputs import embeddings

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
CONTEXT_TOKENS = 4096
N_NEIGHBOURS = 10

_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` with its predefined schema."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def plan_default_mix(docs: DataFrame) -> Mix:
    """Plan a mix with a 150% word budget, cyclic source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS
    )


def load_default_vocabulary() -> ByteVocabulary:
    """Load the multilingual byte-level vocabulary used to encode the corpus."""
    return ByteVocabulary.load(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word allocation in the default mix, along with its source's target."""
    return plan_default_mix(read_corpus_table(spark, folder)).report()


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
      FROM documents)
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the content of pages with its template."""
    return classify_urls(
        label_by_content(read_corpus_table(spark, folder, "pages")), URL_RULES
    )


FITTING_RULES_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM urls u LEFT JOIN rules r
  ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY ALL
"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 80% similarity threshold."""
    return find_duplicate_classes(read_corpus_table(spark, folder))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 2."""
    components = find_simhash_components(
        read_corpus_table(spark, folder), radius=2, shingle_words=3
    )
    return components.withColumn("fingerprint", as_hex(col("fingerprint")))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    vocabulary = load_default_vocabulary()
    summary_cols = {
        "n_tokens": size("ids").cast("bigint"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
    }
    encoded = encode_texts(read_corpus_table(spark, folder), vocabulary).withColumns(
        summary_cols
    )
    decoded = decode_ids(encoded, vocabulary, keep=["doc_id", *summary_cols])
    report = decoded.select(
        "doc_id", *summary_cols, sha2("decoded", 256).alias("decoded_sha256")
    )
    # Limit the batch size: each task runs two Python workers (encoder and decoder), and each
    # holds a full batch in memory.
    with with_default_conf(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}):
        return materialize_parquet(report)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    is_training = crc32(col("doc_id").cast("string")) % 10 != 0
    model = fit_language_model(read_corpus_table(spark, folder), is_training)
    return model.scores().select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.size.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance on sign bits."""
    vectors = embeddings(spark, folder)
    queries = vectors.filter(col("id") % 20 == 0)
    neighbours = find_nearest_codes(
        encode_sign_bits(queries), encode_sign_bits(vectors), N_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


NEAREST_SIGNS_SQL = f"""
WITH codes AS (
    SELECT vec_id, array_to_string([(x > 0)::INT FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)
SELECT q.vec_id AS query_id,
       (row_number() OVER (PARTITION BY q.vec_id
                           ORDER BY bit_count(xor(q.code, c.code)), c.vec_id) - 1)::INT AS rnk,
       c.vec_id, bit_count(xor(q.code, c.code))::INT AS distance
FROM codes q, codes c
WHERE q.vec_id % 20 = 0
QUALIFY rnk < {N_NEIGHBOURS}
"""


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document and flag those over the context limit."""
    vocabulary = PieceVocabulary.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = count_tokens(read_corpus_table(spark, folder), vocabulary)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def secret_spans(
    spark: SparkSession, folder: str, *, ledger: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base-rule matches.

    Runs that share a ``ledger`` folder are incremental and skip previously scanned texts.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = ledger or fresh_folder(spark, "ledger")
    return scan_secrets(read_corpus_table(spark, folder), ledger).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len([m FOR m IN regexp_extract_all(t, assign, 2, 'i') IF length(m) >= 8]) AS n_assign,
       len([m FOR m IN regexp_extract_all(t, 'AKIA[A-Z0-9]+') IF length(m) >= 16]) AS n_access,
       len([m FOR m IN regexp_extract_all(t, '[0-9a-f]+') IF length(m) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS t,
             '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)'
             AS assign
      FROM documents)
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of good quality."""
    is_good = (col("quality") == 1).alias("label")
    labels = read_corpus_table(spark, folder, "labels").select("doc_id", is_good)
    scores, _ = score_quality(read_corpus_table(spark, folder), labels)
    return scores.drop("label").withColumn("kept", col("score") >= 0.5)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return evaluate_documents(read_corpus_table(spark, folder))


RULE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)),
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER d || ' ' || lead(word, 2) OVER d AS gram
    FROM placed WINDOW d AS (PARTITION BY doc_id ORDER BY i)),
repeated AS (
    SELECT doc_id, i FROM windows WHERE gram IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
