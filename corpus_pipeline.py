"""Pipeline that turns raw documents into a cleaned, deduplicated, mixed and tokenized corpus.

Each stage takes a Spark session, the output of the previous stage, and the table directory. Every
stage except the last preserves the input columns, including extra columns of any name. All stages
process texts of any length without truncation and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from farspan.llm.byte_bpe import encode_texts
from farspan.llm.mixing import with_training_positions
from farspan.llm.near_duplicates import drop_near_duplicates
from farspan.llm.quality_rules import filter_passing_documents
from farspan.llm.queries import (
    read_corpus_table,
    plan_default_mix,
    load_default_vocabulary,
)
from farspan.llm.secret_scan import redact_secrets
from farspan.plans.cluster import fresh_folder, materialize_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and noisy documents, and any source where most documents fail.

    Null and empty texts count as short. Null sources are grouped as one source. Duplicate rows are
    kept or dropped together.
    """
    return filter_passing_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near duplicates.

    Null texts and texts with no words form one cluster. Duplicate rows are reduced to one, and
    null ids sort last.
    """
    return drop_near_duplicates(docs)


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Mask all secrets, scanning only texts that are not already recorded in ``ledger``.

    All rows are preserved, including duplicates. Null and empty texts are left unchanged.
    """
    return redact_secrets(docs, ledger or fresh_folder(spark, "ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting zero, one or two copies of each.

    Null texts and texts with no words are never sampled. Null counts as its own source, and
    duplicate rows are sampled together.
    """
    return plan_default_mix(docs).take_from(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and verify the token ids by decoding them.

    Returns ``position, doc_id, source, ids, n_tokens``, where ``position`` is the zero-based
    training order of the mix. Duplicate rows are encoded once. Null and empty texts have no ids.
    """
    cols = ["doc_id", "source", "positions"]
    encoded = encode_texts(
        with_training_positions(docs), load_default_vocabulary(), cols, verify=True
    )
    position = explode("positions").alias("position")
    n_tokens = size("ids").cast("bigint")
    return encoded.select(
        position, "doc_id", "source", "ids", n_tokens.alias("n_tokens")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, ledger: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Runs that share a ``ledger`` directory scan each text for secrets only once.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        options = {"ledger": ledger} if stage is mask_secrets else {}
        docs = materialize_parquet(stage(spark, docs, sf_dir, **options))
    return docs
