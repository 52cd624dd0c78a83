"""Vectorised hashing of words and shingles. Hashes are deterministic across executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 finaliser.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * MIX_SECOND
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return words.filter(non_empty).dictionary_encode(), text_indices


def hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per sliding window of `length` consecutive hashes."""
    num_shingles = max(len(hashes) - length + 1, 0)
    shingle_hashes = hashes[:num_shingles]
    for offset in range(1, length):
        shingle_hashes = mix64(shingle_hashes) + hashes[offset : offset + num_shingles]
    return shingle_hashes


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))
