import base64
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from farspan.llm.byte_bpe import decode_ids, encode_texts
from farspan.llm.byte_vocabulary import SPLIT_PATTERN, ByteVocabulary
from farspan.llm.queries import bpe_round_trip, resolve_tokenizer_path
from farspan.llm.token_counts import PieceVocabulary, count_tokens
from tests.helpers import nulls_last_key, collect_sorted_rows
from tests.llm.by_hand import sha256
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    needs_tokenizers,
)

pytestmark = needs_tokenizers

FRAGMENTS = [
    *"'''sstdm  \n\r\t!7٣é字😀\u00a0\u2003\x1c\x85▁\x00\u0558\u088f\ufffd",
    *["ll", "re", "ve", "'s", " the", "word", "<s>", "<|endoftext|>", "<0x0A>"],
    *[" " * 40, "z" * 40, "'" * 21, "5" * 30],
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


def make_edge_case_rows():
    rng = random.Random(11)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(90))) for _ in range(400)]
    return EDGE_CASE_ROWS + [(i, text, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def ranks():
    return ByteVocabulary.load(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode_whole():
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    mergeable_ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": mergeable_ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary.load(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(12, 12), (29, 13), (32_768, 256)]
)
def test_chunked_encoding_matches_full_text_encoding(
    spark, ranks, encode_whole, chunk_chars, overlap_chars
):
    rows = make_edge_case_rows()
    encoded_df = encode_texts(
        documents(spark, rows), ranks, ["doc_id"], chunk_chars, overlap_chars
    )
    expected = [
        (i, encode_whole(text or ""), (text or "").encode()) for i, text, _ in rows
    ]
    decoded_df = decode_ids(encoded_df, ranks, keep=["doc_id", "ids"])
    assert collect_sorted_rows(decoded_df) == sorted(expected, key=nulls_last_key)


def test_bpe_round_trip_query_hashes_full_text_token_ids(spark, encode_whole, tmp_path):
    encoded = [
        (i, encode_whole(text or ""), text or "") for i, text, _ in EDGE_CASE_ROWS
    ]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(t))
        for i, ids, t in encoded
    ]
    result_df = bpe_round_trip(
        spark, write_documents_table(spark, tmp_path, EDGE_CASE_ROWS)
    )
    assert collect_sorted_rows(result_df) == sorted(expected, key=nulls_last_key)


def test_pretokenization_matches_tiktoken_across_code_points(ranks, encode_whole):
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x34000, 5), sys.maxunicode]
    texts = pa.array(["".join(f"{chr(c)}'s {chr(c)}" for c in code_points)])
    ids = ranks.encode_pieces(texts, ranks.piece_ends(texts))
    assert ids.to_pylist() == [encode_whole(texts[0].as_py())]


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(ranks, encode_whole):
    first_id = encode_whole("\U0010fffd")[0]
    list_type = pa.list_(pa.int32())
    assert ranks.decode(pa.array([[first_id], None, []], list_type)).to_pylist() == [
        b"\xf4",
        b"",
        b"",
    ]
    for invalid_id in (-1, 50_256, None):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            ranks.decode(pa.array([[invalid_id]], list_type))


def test_verify_raises_on_round_trip_mismatch(spark, ranks):
    # Deliberately corrupt the vocabulary by reversing its tokens.
    docs = documents(spark, EDGE_CASE_ROWS[:5])
    reversed_ranks = ranks._replace(tokens=ranks.tokens[::-1])
    assert len(encode_texts(docs, ranks, verify=True).collect()) == 5
    with pytest.raises(Exception, match="does not decode its own ids"):
        encode_texts(docs, reversed_ranks, verify=True).collect()


def test_token_counts_match_sentencepiece(spark, pieces):
    rows = make_edge_case_rows()
    texts = [(i, text or "") for i, text, _ in rows]
    expected = [
        (i, len(text.encode()), len(pieces.model.encode(text))) for i, text in texts
    ]
    counts_df = count_tokens(documents(spark, rows), pieces)
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sorted(
        expected, key=nulls_last_key
    )


@settings(deadline=None, max_examples=150, database=None)
@given(texts=edge_case_texts)
def test_batch_counts_and_ids_match_reference_tokenizers(
    pieces, ranks, encode_whole, texts
):
    batch = pa.array(texts)
    assert pieces.count(batch)[0].tolist() == list(map(len, pieces.model.encode(texts)))
    ids = ranks.encode_pieces(batch, ranks.piece_ends(batch))
    assert ids.to_pylist() == list(map(encode_whole, texts))


def test_whole_tokens_are_counted_without_merging(pieces):
    n_tokens, n_whole = pieces.count(pa.array(["the cat and the dog", "the qzxqzx"]))
    assert n_whole.tolist() == [5, 1] and n_tokens[0] == 5 and n_tokens[1] > 2


def test_invalid_utf8_is_treated_as_replacement_characters(spark, ranks, pieces):
    docs = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(x'61ff') AS text")
    )
    assert (
        decode_ids(encode_texts(docs, ranks), ranks).first().decoded
        == "a\ufffd".encode()
    )
    assert count_tokens(docs, pieces).first().n_tokens == len(
        pieces.model.encode("a\ufffd")
    )


def test_no_documents(spark, ranks, pieces):
    docs = documents(spark, [])
    assert decode_ids(encode_texts(docs, ranks), ranks).isEmpty()
    assert count_tokens(docs, pieces).isEmpty()
