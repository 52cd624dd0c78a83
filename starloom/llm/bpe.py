"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

A regex pre-tokenizes each text into pieces, and `merges` tokenizes each distinct piece. Texts are
processed within their input partition: nothing is shuffled, and only the vocabulary is broadcast.
"""

import base64
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from starloom.llm.batches import to_list_array, map_slices
from starloom.llm.columns import sanitize_utf8
from starloom.llm.merges import IDS_TYPE, Vocabulary

# Matches contractions; words, numbers and symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken treats them as symbols when splitting.
NEWER_UNICODE_LETTERS = re.compile(
    r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    r"\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    r"\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)
NEWER_UNICODE_PREFILTER = re.compile(r"[^\x00-\u0557]")

# Size limit of the per-task cache of pieces and their token ids. It holds the first pieces seen,
# which tend to include the frequent ones.
REMEMBERED_BYTES = 8 << 20

ROUND_TRIP_TYPE = pa.struct({"token_ids": IDS_TYPE, "decoded": pa.binary()})


class Codec:
    """Encodes and decodes Arrow arrays within one task."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self.remembered = pa.array([], pa.binary()), pa.array([], IDS_TYPE)

    def split(self, text: str) -> list[str]:
        if not (
            NEWER_UNICODE_PREFILTER.search(text) and NEWER_UNICODE_LETTERS.search(text)
        ):
            # Releasing the GIL on every match would account for a third of the runtime.
            return self.pattern.findall(text, concurrent=False)
        matches = self.pattern.finditer(NEWER_UNICODE_LETTERS.sub("?", text))
        return [text[match.start() : match.end()] for match in matches]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        piece_lists = pa.array(
            [self.split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        pieces = piece_lists.values.cast(pa.binary()).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(piece_lists.offsets), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.vocabulary.tokens))
        )
        tokens = self.vocabulary.tokens.take(pc.if_else(in_vocab, ids, None))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(tokens, lengths), b""),
            None,
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], fields=list(ROUND_TRIP_TYPE)
        )

    def _ids_of(self, distinct_pieces: pa.BinaryArray) -> pa.ListArray:
        cached_pieces, ids = self.remembered
        indices = pc.index_in(distinct_pieces, cached_pieces).fill_null(-1).to_numpy()
        cache_misses = distinct_pieces.filter(indices < 0)
        ids = pa.concat_arrays([ids, self.vocabulary.merge(cache_misses)])
        if cached_pieces.nbytes + cache_misses.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self.remembered = pa.concat_arrays([cached_pieces, cache_misses]), ids
        return ids.take(
            np.where(
                indices < 0, len(cached_pieces) + np.cumsum(indices < 0) - 1, indices
            )
        )


class Tokenizer:
    """BPE column functions for a vocabulary without special tokens.

    Each value is processed whole and independently, so other columns and duplicate rows have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._shared = spark.sparkContext.broadcast((Vocabulary(ranks), pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text gives an empty array."""
        return self._apply(Codec.encode, sanitize_utf8(text), IDS_TYPE)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if the array is null or has an unknown id."""
        return self._apply(Codec.decode, token_ids, pa.binary())

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `token_ids` and `decoded` bytes."""
        return self._apply(Codec.round_trip, sanitize_utf8(text), ROUND_TRIP_TYPE)

    def _apply(
        self, codec_method, values: Column | str, result_type: pa.DataType
    ) -> Column:
        broadcast, codec_cache = self._shared, []

        def process_slice(batch: pa.Array) -> pa.Array:
            # Each task gets its own copy of this closure and creates its codec on the first slice.
            if not codec_cache:
                codec_cache.append(Codec(*broadcast.value))
            return codec_method(codec_cache[0], batch)

        return map_slices(process_slice, values, result_type)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        pairs = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}
