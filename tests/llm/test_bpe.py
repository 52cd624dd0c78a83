import os
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import bpe
from starloom.llm.bpe import SPLIT_PATTERN, Codec, Tokenizer, read_ranks
from starloom.llm.merges import NO_RANK, PairTree, Vocabulary, merge_piece
from starloom.llm.queries import RANK_FILE, token_round_trip
from starloom.operators.frames import create_literal_df
from tests.llm.prose import (
    add_conflicting_columns,
    collect_column,
    documents,
    generate_text,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
RANKS = st.just(NO_RANK) | st.integers(0, 3)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(Vocabulary(ranks), SPLIT_PATTERN)


@pytest.fixture(scope="module")
def expected(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, database=None)
@given(st.lists(RANKS, min_size=1, max_size=20), st.data())
def test_pair_tree_returns_leftmost_minimum(leaves, data):
    tree = PairTree(leaves)
    for _ in range(10):
        candidates = [
            (rank, index) for index, rank in enumerate(leaves) if rank != NO_RANK
        ]
        assert tree.best() == (min(candidates)[1] if candidates else None)
        index = data.draw(st.integers(0, len(leaves) - 1))
        leaves[index] = data.draw(RANKS)
        tree.update(index, leaves[index])


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert merge_piece(b"aaaaa", {**SINGLE_BYTES, b"aa": 256}) == [256, 256, 97]
    assert merge_piece(b"abc", {**SINGLE_BYTES, b"bc": 256, b"ab": 257}) == [97, 256]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=25, unique=True),
    st.text("ab", min_size=70, max_size=70),
)
def test_batch_merge_matches_single_piece_merge_for_all_lengths(tokens, text):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    pieces = [text[start:].encode() for start in range(len(text))]
    merged = Vocabulary(ranks).merge(pa.array(pieces))
    assert merged.to_pylist() == [merge_piece(piece, ranks) for piece in pieces]


def test_codec_cache_is_bounded_and_preserves_token_ids(codec, expected, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 5000)
    fresh_codec = Codec(codec.vocabulary, SPLIT_PATTERN)
    for text in (generate_text(100, seed % 5) for seed in range(10)):
        assert fresh_codec.encode(pa.array([text])).to_pylist() == [expected(text)]
    assert 0 < sum(part.nbytes for part in fresh_codec.remembered) <= 5000


@settings(max_examples=500, deadline=None, database=None)
@given(st.text() | st.text(" \n\t\x1c\x85\xa0'sltd1a."))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, text):
    (result,) = codec.round_trip(pa.array([text])).to_pylist()
    assert result == {"token_ids": expected(text), "decoded": text.encode()}


def test_splitting_matches_tiktoken_across_code_points(codec, expected):
    code_points = [point for point in range(0x34000) if not 0xD800 <= point <= 0xDFFF]
    texts = [
        "".join(f"{chr(point)}'s" for point in code_points[offset::64])
        for offset in range(64)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_handles_edge_case_rows(spark, ranks, expected):
    single_piece = generate_text(8000, 1).replace(" ", "")
    texts = [
        None,
        "",
        "<|endoftext|>",
        "twice 😀",
        "twice 😀",
        single_piece,
        generate_text(300_000, 2),
    ]
    tokenizer = Tokenizer(spark, ranks)
    df = add_conflicting_columns(documents(spark, texts))
    token_ids = tokenizer.encode("text")
    assert collect_column(df, token_ids) == [expected(text or "") for text in texts]
    assert collect_column(df, tokenizer.decode(token_ids)) == [
        (text or "").encode() for text in texts
    ]
    assert collect_column(df.limit(0), token_ids) == []


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [104, 105], [104, 256], [-1], [None]]
    df = create_literal_df(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
    decoded = collect_column(df, Tokenizer(spark, SINGLE_BYTES).decode("ids"))
    assert decoded == [None, b"", b"hi", None, None, None]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(spark, {b"a": 0})


def test_vocabulary_rejects_duplicate_ranks():
    with pytest.raises(ValueError, match="distinct"):
        Vocabulary({**SINGLE_BYTES, b"ab": 7})


def test_report_matches_tiktoken(spark, small_data, expected):
    def make_expected_row(document):
        token_ids = expected(document["text"])
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), document["text"])
        ]
        return document["doc_id"], len(token_ids), *digests

    input_rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    assert sorted(token_round_trip(spark, small_data).collect()) == sorted(
        map(make_expected_row, input_rows)
    )
