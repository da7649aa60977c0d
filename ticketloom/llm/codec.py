"""Worker-side BPE encoding of pre-tokens to token ids, and decoding back to bytes."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm import text
from ticketloom.llm.vocabulary import Vocabulary

# Longer pre-tokens are rare. They are merged individually in O(n log n) and are not cached.
_SHORT_BYTES = 64
_CACHED_PRETOKENS = 2**18

_NO_TOKEN = 2**31 - 1


class Codec:
    """A BPE encoder and decoder with a bounded cache of encoded pre-tokens.

    Intended to be broadcast: each Python worker deserializes one copy and reuses its cache across
    tasks. Results never depend on the cache contents.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._cache: dict[bytes, bytes] = {}

    def encode(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token."""
        distinct = pretokens.dictionary_encode()
        pieces = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._cache.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        encoded = self._merge_and_remember([pieces[index] for index in cache_misses])
        for index in cache_misses:
            packed_ids[index] = encoded[pieces[index]]
        data, offsets = text.flatten_bytes(pa.array(packed_ids, pa.large_binary()))
        id_lists = pa.LargeListArray.from_arrays(offsets // 4, data.view(np.int32))
        return id_lists.take(distinct.indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping null and unknown ids."""
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        empty_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        data, byte_offsets = text.flatten_bytes(tokens)
        list_offsets = text.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0)
        )
        return text.unflatten_bytes(data, byte_offsets[list_offsets]).cast(pa.binary())

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by id."""
        return np.asarray(pc.binary_length(self._spellings))

    def _merge_and_remember(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Encode each piece as packed int32 ids, caching the results for short pieces."""
        short_pieces = [piece for piece in pieces if len(piece) <= _SHORT_BYTES]
        encoded = dict(
            zip(short_pieces, self._merge_side_by_side(short_pieces), strict=True)
        )
        encoded |= {
            piece: self._merge_long(piece)
            for piece in pieces
            if len(piece) > _SHORT_BYTES
        }
        if self.vocabulary.prefers_whole:
            for piece in encoded.keys() & self.vocabulary.ids.keys():
                encoded[piece] = np.int32(self.vocabulary.ids[piece]).tobytes()
        if len(self._cache) + len(short_pieces) > _CACHED_PRETOKENS:
            self._cache.clear()
        self._cache.update(
            (piece, encoded[piece]) for piece in short_pieces[:_CACHED_PRETOKENS]
        )
        return encoded

    def _merge_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """Apply vectorized BPE, merging the leftmost lowest-rank pair of every piece per pass."""
        if not pieces:
            return []
        data, offsets = text.flatten_bytes(pa.array(pieces, pa.large_binary()))
        ids = np.insert(self._byte_ids[data], offsets[1:], _NO_TOKEN)
        rules = self._find_rules(ids, np.roll(ids, -1))
        while True:
            ends = np.flatnonzero(ids == _NO_TOKEN)
            starts = np.append(0, ends[:-1] + 1)
            sort_keys = self._priorities[rules] << 32 | np.arange(len(ids))
            candidates = np.minimum.reduceat(sort_keys, starts) & 0xFFFFFFFF
            positions = candidates[rules[candidates] >= 0]
            if not len(positions):
                break
            ids[positions] = self.vocabulary.merges[rules[positions], 3]
            rules[positions] = self._find_rules(ids[positions], ids[positions + 2])
            rules[positions - 1] = self._find_rules(ids[positions - 1], ids[positions])
            ids = np.delete(ids, positions + 1)
            rules = np.delete(rules, positions + 1)
        packed_ids = np.delete(ids, ends).astype(np.int32).view(np.uint8)
        ids_by_piece = text.unflatten_bytes(
            packed_ids, 4 * text.lengths_to_offsets(ends - starts)
        )
        return ids_by_piece.to_numpy(zero_copy_only=False).tolist()

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply the same merges to a single piece, using a heap over a linked list of tokens."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), _NO_TOKEN]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            if rule := self._rule_of_pair.get(pair):
                heapq.heappush(heap, (rule[0], pos, pair, rule[1]))

        for pos in range(len(piece)):
            push_candidate(pos)
        while heap:
            _, pos, pair, merged_id = heapq.heappop(heap)
            if pair != ids[pos] << 32 | ids[next_pos[pos]]:
                continue
            ids[pos], ids[next_pos[pos]] = merged_id, _NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(pos)
            if pos:
                push_candidate(prev_pos[pos])
        return np.array(
            [token for token in ids if token != _NO_TOKEN], np.int32
        ).tobytes()

    def _find_rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index in `merges` for each pair of ids, or -1 if it has no rule."""
        return self._pairs.get_indexer(left << 32 | right)

    @cached_property
    def _pairs(self) -> pd.Index:
        merges = self.vocabulary.merges.astype(np.int64)
        return pd.Index(merges[:, 0] << 32 | merges[:, 1])

    @cached_property
    def _priorities(self) -> np.ndarray:
        """The rank of each row of `merges`, with a trailing sentinel for pairs without a rule."""
        return np.append(self.vocabulary.merges[:, 2], _NO_TOKEN).astype(np.int64)

    @cached_property
    def _rule_of_pair(self) -> dict[int, list[int]]:
        return dict(
            zip(
                self._pairs.tolist(),
                self.vocabulary.merges[:, 2:].tolist(),
                strict=True,
            )
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self.vocabulary.ids[bytes([byte])] for byte in range(256)], np.int64
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry."""
        tokens = {token_id: token for token, token_id in self.vocabulary.ids.items()}
        return pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.large_binary()
        )
