"""Byte-pair encoding (BPE) merge loop, using a segment tree over each piece's byte positions.

Tokens form a doubly linked list, each stored at the position of its first byte. A leaf packs the
rank and position of the pair starting there into one integer, and each internal node stores the
minimum of its children. The root therefore identifies the leftmost pair with the lowest rank.
Merging it updates three leaves, each in logarithmic time: those of the left neighbour, the merged
token and the removed token.

Short pieces are common, so NumPy updates thousands of their trees at once. Long pieces would not
amortize the NumPy call overhead, so they use the same algorithm in a plain Python loop.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from geoenrich.llm import arrays
from geoenrich.llm.tokens import TOKEN_ID_DTYPE

_POSITIONS = 1 << 32
_NO_PAIR = 2**63 - 1
_NO_TOKEN = -1
_MAX_SHORT_TREE_HEIGHT = 8
_LEAVES_PER_BATCH = 1 << 16


class PairMerger:
    """Encodes pieces into tokens using BPE merge ranks, which must cover all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merged = {
            _pack_pair(ranks[token[:split]], ranks[token[split:]]): rank * _POSITIONS
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merged), dtype=np.int64)
        self._pair_ranks = np.array([*self._merged.values(), _NO_PAIR])

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids for each piece. Pieces in the vocabulary skip merging."""
        pieces = pieces.cast(pa.binary())
        vocab_ids = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in pieces.to_pylist()]
        )
        piece_indices = [np.flatnonzero(vocab_ids != _NO_TOKEN)]
        ids = [
            arrays.to_binary_array(
                vocab_ids[piece_indices[0]].astype(TOKEN_ID_DTYPE),
                np.arange(len(piece_indices[0]) + 1),
            )
        ]
        # Each tree has one leaf per byte, plus at least one as an end sentinel.
        heights = np.frexp(np.diff(arrays.flatten_binary(pieces)[1]))[1]
        for height in np.unique(heights[vocab_ids == _NO_TOKEN]).tolist():
            group_indices = np.flatnonzero(
                (heights == height) & (vocab_ids == _NO_TOKEN)
            )
            merge = (
                self._merge_together
                if height <= _MAX_SHORT_TREE_HEIGHT
                else self._merge_in_turn
            )
            for block in arrays.blocks(
                np.full(len(group_indices), 1 << height), _LEAVES_PER_BATCH
            ):
                tokens = self._single_bytes(
                    pieces.take(group_indices[block]), 1 << height
                )
                merge(tokens)
                is_token = tokens != _NO_TOKEN
                offsets = arrays.sizes_to_offsets(is_token.sum(axis=1))
                piece_indices.append(group_indices[block])
                ids.append(
                    arrays.to_binary_array(
                        tokens[is_token].astype(TOKEN_ID_DTYPE), offsets
                    )
                )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(piece_indices)))

    def _single_bytes(self, pieces: pa.Array, width: int) -> np.ndarray:
        data, offsets = arrays.flatten_binary(pieces)
        tokens = np.full((len(pieces), width), _NO_TOKEN)
        tokens[arrays.expand_counts(np.diff(offsets))] = self._byte_ids[data]
        return tokens

    def _merge_together(self, pieces: np.ndarray) -> None:
        """Merge all token rows in place, applying one merge per row in each vectorized step."""
        tokens = pieces.ravel()
        positions = np.arange(pieces.size)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pairs = _pack_pair(tokens[pos], tokens[next_pos[pos]])
            return self._pair_ranks[self._pairs.get_indexer(pairs)] | pos

        trees = _SegmentForest(compute_leaves(positions).reshape(pieces.shape))
        active = np.arange(len(pieces))
        while len(active := active[trees.roots(active) != _NO_PAIR]):
            ranks, left = np.divmod(trees.roots(active), _POSITIONS)
            right = next_pos[left]
            tokens[left], tokens[right] = ranks, _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], left, right):
                trees.update(pos, compute_leaves(pos))

    def _merge_in_turn(self, pieces: np.ndarray) -> None:
        for piece in pieces:
            piece[:] = self._merge_one(piece.tolist())

    def _merge_one(self, tokens: list[int]) -> list[int]:
        width = len(tokens)
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = [*range(1, width), 0]

        def compute_leaf(pos: int) -> int:
            return (
                self._merged.get(
                    _pack_pair(tokens[pos], tokens[next_pos[pos]]), _NO_PAIR
                )
                | pos
            )

        tree = _SegmentForest(
            np.fromiter(map(compute_leaf, range(width)), np.int64)[None]
        ).nodes.data
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], _POSITIONS)
            right = next_pos[left]
            tokens[left], tokens[right] = rank, _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (right, prev_pos[left], left):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return tokens


class _SegmentForest:
    """Contiguous segment trees, one per row. Node 1 is the root; n has children 2n and 2n + 1."""

    def __init__(self, leaves: np.ndarray):
        levels = [leaves]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        self._width = leaves.shape[1]
        self._levels = np.arange(len(levels))[:, None]
        self.nodes = np.hstack([levels[-1], *reversed(levels)]).ravel()

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        return self.nodes[2 * self._width * tree_indices + 1]

    def update(self, leaf_indices: np.ndarray, values: np.ndarray) -> None:
        """Set one leaf per tree and recompute its ancestors as a running minimum with siblings."""
        local_indices = leaf_indices & self._width - 1
        path = 2 * (leaf_indices - local_indices) + (
            self._width + local_indices >> self._levels
        )
        leaf_and_siblings = np.concatenate([values[None], self.nodes[path[:-1] ^ 1]])
        self.nodes[path] = np.minimum.accumulate(leaf_and_siblings)


def _pack_pair(left, right):
    """Pack two ids (or id arrays) into one key. Keys with `_NO_TOKEN` never match a valid pair."""
    return left * _POSITIONS + right
