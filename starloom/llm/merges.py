"""Apply byte pair encoding (BPE) merges to text pieces using a segment tree over byte positions.

The adjacent token pair whose concatenation has the lowest rank is merged, leftmost first, until no
mergeable pair remains. The root of the tree identifies that pair and each merge updates up to three
leaves, so a piece of n bytes takes O(n log n) time.

Short pieces are numerous, so their trees are packed into arrays and updated in vectorized steps.
Long pieces need many steps and gain little from batching, so plain Python is faster for them.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import to_list_array

# Sentinel rank for pairs that cannot be merged. Greater than every valid rank.
NO_RANK = 1 << 24

# Leaves per tree for each length bucket. A piece of n bytes needs at least n + 1 leaves.
WIDTHS = (8, 16, 32, 64)

IDS_TYPE = pa.list_(pa.int32())


class PairTree:
    """A segment tree over byte positions whose root is the leftmost pair with the lowest rank.

    Each leaf stores `rank * leaves + position` for the pair starting at that position, so taking
    the minimum breaks ties in favor of the leftmost pair.
    """

    __slots__ = ("leaves", "nodes")

    def __init__(self, ranks: list[int]):
        self.leaves = leaves = len(ranks)
        self.nodes = nodes = [0] * leaves
        nodes += [rank * leaves + position for position, rank in enumerate(ranks)]
        for node in range(leaves - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def best(self) -> int | None:
        """Return the start position of the next pair to merge, or None if no pair is mergeable."""
        root = self.nodes[1]
        return root % self.leaves if root < NO_RANK * self.leaves else None

    def update(self, position: int, rank: int) -> None:
        """Update a leaf and its ancestors, stopping at the first unchanged node."""
        nodes = self.nodes
        node = self.leaves + position
        value = rank * self.leaves + position
        while node and nodes[node] != value:
            nodes[node] = value
            if (sibling := nodes[node ^ 1]) < value:
                value = sibling
            node >>= 1


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids of a piece. A piece already in the vocabulary maps to a single token."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Doubly linked list of the current tokens, indexed by the position of their first byte.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size - 1))
    tree = PairTree(
        [ranks.get(piece[i : i + 2], NO_RANK) for i in range(size - 1)] + [NO_RANK]
    )
    while (left := tree.best()) is not None:
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        # Update the merged pair's leaf last: while it is the minimum, the other updates exit early.
        tree.update(right, NO_RANK)
        if left:
            tree.update(prev_pos[left], ranks.get(piece[prev_pos[left] : end], NO_RANK))
        if end < size:
            prev_pos[end] = left
            tree.update(left, ranks.get(piece[left : next_pos[end]], NO_RANK))
        else:
            tree.update(left, NO_RANK)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class PairForest:
    """A batch of `PairTree`s with `width` leaves each (a power of two), in one array per level."""

    def __init__(self, ranks: np.ndarray, width: int):
        self.leaves = len(ranks)
        self.levels = [ranks * self.leaves + np.arange(self.leaves)]
        for _ in range(width.bit_length() - 1):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def best(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the next pair's rank and position per unfinished tree, or None if all are done."""
        roots = self.levels[-1][self.levels[-1] < NO_RANK * self.leaves]
        return np.divmod(roots, self.leaves) if len(roots) else None

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update the given leaves and recompute their ancestors."""
        self.levels[0][positions] = ranks * self.leaves + positions
        for children, parents in pairwise(self.levels):
            parents[positions >> 1] = np.minimum(
                children[positions], children[positions ^ 1]
            )
            positions = positions >> 1


class Vocabulary:
    """A BPE vocabulary: `tokens` indexed by id (their rank), plus each mergeable pair's rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if (
            len(tokens_by_id) < len(ranks)
            or min(tokens_by_id) < 0
            or max(tokens_by_id) >= NO_RANK
        ):
            raise ValueError(f"ranks must be distinct, from 0 and below {NO_RANK}")
        self.ranks = dict(ranks)
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (_pair_key(ranks[token[:split]], ranks[token[split:]]), rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        sentinel = _pair_key(NO_RANK, NO_RANK), NO_RANK
        self.pair_keys, self.pair_ranks = map(np.array, zip(*pairs, sentinel))

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Equivalent to calling `merge_piece` on each one."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        buckets = np.searchsorted(
            WIDTHS, pc.binary_length(pieces).to_numpy(), side="right"
        )
        buckets[vocab_ids >= 0] = -1
        long_pieces = pieces.filter(buckets == len(WIDTHS)).to_pylist()
        ids_by_bucket = [
            to_list_array(
                vocab_ids[vocab_ids >= 0],
                np.ones(np.count_nonzero(vocab_ids >= 0), int),
            ),
            *(
                self._together(pieces.filter(buckets == i), width)
                for i, width in enumerate(WIDTHS)
            ),
            pa.array(
                [merge_piece(piece, self.ranks) for piece in long_pieces], IDS_TYPE
            ),
        ]
        return pa.concat_arrays(ids_by_bucket).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def _together(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        """Encode a batch of pieces under `width` bytes. Padding prevents merges across pieces."""
        byte_mask = (
            np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
        ).ravel()
        ids, ranks = np.full((2, len(byte_mask)), NO_RANK)
        ids[byte_mask] = self.byte_ids[
            np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        ]
        next_pos, prev_pos = [np.roll(np.arange(len(ids)), shift) for shift in (-1, 1)]
        ranks[byte_mask] = self._ranks_of(ids[byte_mask], ids[next_pos[byte_mask]])
        forest = PairForest(ranks, width)
        while best_pairs := forest.best():
            merged_ids, left = best_pairs
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[left] = next_pos[right]
            ids[left], ids[right], prev_pos[after] = merged_ids, NO_RANK, left
            forest.update(right, NO_RANK)
            forest.update(before, self._ranks_of(ids[before], merged_ids))
            forest.update(left, self._ranks_of(merged_ids, ids[after]))
        token_mask = ids != NO_RANK
        return to_list_array(
            ids[token_mask].astype(np.int32), token_mask.reshape(-1, width).sum(axis=1)
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_key(left, right)
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_RANK
        )


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left * (NO_RANK + 1) + right
