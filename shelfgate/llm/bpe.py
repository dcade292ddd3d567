"""Speculative byte-level BPE whose output matches the tokenizers library.

Greedy longest match proposes each word's tokens. A sequence is the correct encoding if and only if
every adjacent pair is compatible, meaning that BPE on the pair's bytes alone yields those two
tokens (Berglund and van der Merwe 2023). All adjacent pairs in a batch are verified at once, and
only words with an incompatible pair fall back to iterative merging.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from shelfgate.llm.columns import record, sanitize_text, with_struct_fields
from shelfgate.llm.pretokenizer import Pretokenizer
from shelfgate.llm.workers import kernel_column, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Vectorized merging is quadratic in word length, so longer words are merged individually.
_MAX_VECTORIZED_WORD_LENGTH = 48
# Sentinel for a token that has been merged into its left neighbour.
_REMOVED = -1


def encode(
    docs: DataFrame, tokenizer_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Add a `token_ids` column. Null or empty text yields an empty array.

    `tokenizer_file` is a tokenizer.json readable from the driver. It defaults to
    `DEFAULT_TOKENIZER` in the TOKENIZER_DIR directory. No special tokens are added, but any that
    appear literally in the text are encoded as their ids.
    """
    ids = _apply_codec(
        docs, tokenizer_file, Codec.encode, sanitize_text(text), "array<int>"
    )
    return with_struct_fields(docs, record(token_ids=ids))


def decode(
    docs: DataFrame, tokenizer_file: str | None = None, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    token_ids = coalesce(col(ids).cast("array<int>"), array())
    decoded = _apply_codec(docs, tokenizer_file, Codec.decode, token_ids, "string")
    return with_struct_fields(docs, record(decoded=decoded))


def round_trip(
    docs: DataFrame, tokenizer_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Apply `encode` then `decode`, using one Python worker per task instead of two."""
    texts = sanitize_text(text)
    ddl = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs, _apply_codec(docs, tokenizer_file, Codec.round_trip, texts, ddl)
    )


def _apply_codec(
    docs: DataFrame,
    tokenizer_file: str | None,
    method: Callable,
    values: Column,
    result_type: str,
) -> Column:
    spark = docs.sparkSession
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    codec = _broadcast_codec(spark.sparkContext, path.read_text("utf-8"))
    return kernel_column(
        spark, lambda batch: method(codec.value, batch), values, result_type
    )


@cache
def _broadcast_codec(context: SparkContext, tokenizer_json: str) -> Broadcast:
    """Build and broadcast the codec once. Its size depends on the vocabulary, not the corpus."""
    return context.broadcast(Codec(json.loads(tokenizer_json)))


class Codec:
    """Encodes and decodes batches with the vocabulary of a byte-level BPE tokenizer.json."""

    def __init__(self, tokenizer: dict):
        _require_plain_byte_level(tokenizer)
        vocabulary = tokenizer["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            n: bytes(map(char_to_byte.get, token)) for token, n in vocabulary.items()
        }
        special_tokens = {
            token["id"]: token["content"] for token in tokenizer["added_tokens"]
        }
        id_to_bytes |= {
            token_id: content.encode() for token_id, content in special_tokens.items()
        }
        # The last entry is the placeholder for all unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )

        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        byte_ids = [
            vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self.merges = MergeTable(merges, byte_ids, len(self._spellings))
        candidate_ids = [*self.merges.reachable_tokens().tolist(), *special_tokens]
        self._trie = _Trie(
            {id_to_bytes[token_id]: token_id for token_id in candidate_ids}
        )
        self._pretokenizer = Pretokenizer(special_tokens.values())

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._pretokenizer.words(texts.to_pylist())
        dict_encoded = words.dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        lists = pa.ListArray.from_arrays(
            sizes_to_offsets(sequences.value_lengths()), token_bytes
        )
        joined = pc.binary_join(lists, pa.scalar(b"")).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokens, word_indices = self._trie.greedy_tokens(words)
        token_counts = np.bincount(word_indices, minlength=len(words))
        proposed = pa.ListArray.from_arrays(sizes_to_offsets(token_counts), tokens)

        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        compatible = self.merges.compatible(
            tokens[pair_starts], tokens[pair_starts + 1]
        )
        failed_indices = np.unique(word_indices[pair_starts[~compatible]])

        fallback = self.merges.merged(words.take(failed_indices))
        take_indices = np.arange(len(words))
        take_indices[failed_indices] = len(words) + np.arange(len(failed_indices))
        return pa.concat_arrays([proposed, fallback]).take(take_indices)


class MergeTable:
    """BPE merge rules (left, right, result) in rank order, used to check pairs and merge words."""

    def __init__(
        self, merges: list[tuple[int, int, int]], byte_ids: list[int], vocab_size: int
    ):
        lefts, rights, results = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        # Per token: the rank of the merge that produces it and its two children; -1 for a byte.
        self._rank, self._left, self._right = np.full((3, vocab_size), -1)
        self._rank[results], self._left[results], self._right[results] = (
            ranks,
            lefts,
            rights,
        )
        max_child_ranks = np.maximum(self._rank[lefts], self._rank[rights])
        if (self._rank[results] != ranks).any() or (max_child_ranks >= ranks).any():
            raise ValueError(
                "every token must come from one merge, ranked after its halves'"
            )
        self._pairs = pd.Index(lefts << 32 | rights)
        self._results = results
        self._byte_ids = np.array(byte_ids, np.int32)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE on the bytes of each pair of reachable tokens reproduces that pair."""
        codes, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
        rank_limit = np.full(len(pairs), len(self._pairs))
        return self._seam_holds(pairs >> 32, pairs & 0xFFFFFFFF, rank_limit)[codes]

    def reachable_tokens(self) -> np.ndarray:
        """Return the tokens whose bytes encode back to themselves. BPE never emits any others."""
        merged_ids = np.flatnonzero(self._rank >= 0)
        reachable = np.zeros(len(self._rank), bool)
        reachable[self._byte_ids] = True
        is_intact = self._seam_holds(
            self._left[merged_ids], self._right[merged_ids], self._rank[merged_ids]
        )
        for token in sorted(merged_ids[is_intact].tolist(), key=self._rank.item):
            reachable[token] = (
                reachable[self._left[token]] and reachable[self._right[token]]
            )
        return np.flatnonzero(reachable)

    def _seam_holds(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked before `rank_limit` crosses the `left`/`right` boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the two
        tokens at the boundary must not have a merge that would precede the one just undone.
        """
        is_intact = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crossed = self._rank_of(left, right) < rank_limit
            is_intact[pair_indices[crossed]] = False
            active = ~crossed & (np.maximum(self._rank[left], self._rank[right]) >= 0)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            # Merges of equal rank are applied from left to right.
            undo_left = self._rank[left] > self._rank[right]
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_intact

    def merged(self, words: pa.Array) -> pa.Array:
        """Encode words with standard BPE: repeatedly merge the leftmost pair of lowest rank."""
        data, offsets = _flatten_word_bytes(words)
        tokens = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
        self._merge_in_step(tokens, starts[is_short], lengths[is_short])
        for start, stop in zip(starts[~is_short], offsets[1:][~is_short]):
            tokens[start:stop] = self._merged_alone(tokens[start:stop].tolist())
        keep_mask = tokens != _REMOVED
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets], tokens[keep_mask]
        )

    def _merge_in_step(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized merges to a batch of short words, in place.

        Active words form the rows of a matrix, padded at both ends. Each iteration shortens them by
        one token, and words of the new length are then appended.
        """
        max_length = lengths.max(initial=0)
        rows = np.empty((0, max_length + 2), np.int32)
        row_starts = starts[:0]
        ranks = np.empty((0, max_length + 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            new_rows = np.full((len(new_starts), width + 2), _REMOVED, np.int32)
            new_rows[:, 1:-1] = tokens[new_starts[:, None] + columns]
            tokens[new_starts[:, None] + columns] = _REMOVED
            rows = np.vstack([rows, new_rows])
            row_starts = np.concatenate([row_starts, new_starts])
            ranks = np.vstack([ranks, self._rank_of(new_rows[:, :-1], new_rows[:, 1:])])

            best = ranks.argmin(axis=1)
            active = ranks[np.arange(len(best)), best] < len(self._results)
            tokens[row_starts[~active, None] + columns] = rows[~active, 1:-1]
            rows = rows[active]
            row_starts = row_starts[active]
            ranks = ranks[active]
            best = best[active]

            row_idx = np.arange(len(best))
            prefix_mask = np.arange(width + 1) <= best[:, None]
            rows = np.where(prefix_mask, rows[:, :-1], rows[:, 1:])
            rows[row_idx, best] = self._results[ranks[row_idx, best]]
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for pos in (best - 1, best):
                ranks[row_idx, pos] = self._rank_of(
                    rows[row_idx, pos], rows[row_idx, pos + 1]
                )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or a value above all ranks if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = (divmod(pair, 2**32) for pair in self._pairs.tolist())
        return dict(zip(pairs, enumerate(self._results.tolist())))

    def _merged_alone(self, byte_ids: list[int]) -> list[int]:
        """Merge a single word of any length using a heap, in O(n log n) for n bytes."""
        tokens = [_REMOVED, *byte_ids, _REMOVED]
        get_merge = self._by_pair.get
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        merges = map(get_merge, zip(tokens, tokens[1:]))
        heap = [(merge, pos) for pos, merge in enumerate(merges) if merge]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            if get_merge((tokens[pos], tokens[right := next_pos[pos]])) is merge:
                tokens[pos], tokens[right] = merge[1], _REMOVED
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if new_merge := get_merge((tokens[left], tokens[next_pos[left]])):
                        heapq.heappush(heap, (new_merge, left))
        return tokens[1:-1]


class _Trie:
    """A prefix tree over the vocabulary that supports vectorized lookups."""

    def __init__(self, tokens: dict[bytes, int]):
        prefixes = {
            token[:size] for token in tokens for size in range(1, len(token) + 1)
        }
        # Single-byte nodes come first, so their node id equals their byte value.
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._edges = pd.Index(
            [nodes.get(prefix[:-1], -1) << 8 | prefix[-1] for prefix in nodes]
        )
        self._tokens = np.array([tokens.get(prefix, -1) for prefix in nodes], np.int32)

    def greedy_tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match, returning the tokens and their word indices."""
        data, offsets = _flatten_word_bytes(words)
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        word_ends = offsets[1:][word_indices]
        tokens, token_ends = self._longest_matches(data, word_ends)
        is_token_start = np.zeros(len(data), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = token_ends[
                positions[token_ends[positions] < word_ends[positions]]
            ]
        return tokens[is_token_start], word_indices[is_token_start]

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts = np.arange(len(data), dtype=np.int32)
        nodes = data.astype(np.int64)
        tokens = self._tokens[nodes]
        token_ends = starts + 1
        ends = starts + 1
        while len(starts):
            in_word = ends < word_ends[starts]
            starts, ends = starts[in_word], ends[in_word]
            nodes = self._edges.get_indexer(nodes[in_word] << 8 | data[ends])
            active = nodes >= 0
            starts = starts[active]
            nodes = nodes[active]
            ends = ends[active] + 1
            is_token = (ids := self._tokens[nodes]) >= 0
            tokens[starts[is_token]], token_ends[starts[is_token]] = (
                ids[is_token],
                ends[is_token],
            )
        return tokens, token_ends


def _flatten_word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and the word offsets."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(b"")
    )
    return np.frombuffer(joined[0].as_py(), np.uint8), sizes_to_offsets(
        pc.binary_length(words)
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are represented by their own code point."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pretokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
