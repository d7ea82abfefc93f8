"""Byte-level BPE encoding and decoding, with merges vectorised across pieces using padded matrices.

Pieces (pre-tokens) are bucketed by length into matrices of byte ids, one piece per row. Each step merges the leftmost
lowest-ranked pair in every row, then drops one column and any finished rows. Pair ranks are looked up in a hash table.
Each task encodes a distinct piece once and caches its ids. Neither encoding nor decoding requires a shuffle.
"""

import base64
import heapq
import json
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from namesake.llm.arrays import (
    BLOCK_BYTES,
    binary_array,
    iter_block_slices,
    get_bytes_and_offsets,
    list_array,
    sizes_to_offsets,
    iter_text_blocks,
)
from namesake.llm.frames import text_or_empty, with_struct_fields
from namesake.llm.pieces import character_classes, split_pieces

# Vectorised merging is quadratic in the matrix width, so longer pieces fall back to an equivalent heap-based merge.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# The amount of text encoded per block, and the size limit of each task's cache of encoded pieces.
ENCODING_BLOCK_BYTES = 1 << 22
CACHE_BYTES = 1 << 24

_PADDING = -1
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE token ids and merge rules. The rank of a merge is the id of the resulting token.

    With ``whole_pieces``, a piece in the vocabulary is encoded as one token even if no merge sequence produces it.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merge_pairs: Iterable[tuple[bytes, bytes]],
        whole_pieces: bool,
    ):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ids]:
            raise ValueError(
                f"a byte-level vocabulary needs all single bytes, but lacks {len(missing)}"
            )
        id_to_token = {token_id: token for token, token_id in ids.items()}
        merges = {
            ids[left] << 32 | ids[right]: ids[left + right]
            for left, right in merge_pairs
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.whole_pieces = self.tokens if whole_pieces else pa.array([], pa.binary())
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.pairs = pd.Index(list(merges), np.int64)
        self.ranks = np.array([*merges.values(), _NO_MERGE], np.int32)
        self.character_classes = character_classes()

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary in which two tokens merge whenever their concatenation is also a token."""
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        return cls(
            ranks,
            (
                (left, right)
                for left, right in splits
                if left in ranks and right in ranks
            ),
            True,
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}
        )

    @classmethod
    def from_tokenizer_file(cls, path: str) -> "Vocabulary":
        """Load a JSON file from the ``tokenizers`` library. Raises ``ValueError`` unless it is plain byte-level BPE."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        config = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        if config != ("BPE", "ByteLevel", False, True) or tokenizer["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        # The file stores visible Latin-1 bytes as is and maps the rest, in order, to code points from U+0100.
        byte_decoder = dict(
            enumerate(
                (
                    byte
                    for byte in range(256)
                    if byte == 32 or not chr(byte).isprintable()
                ),
                256,
            )
        )
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ids = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        merge_pairs = (
            (token_bytes[left], token_bytes[right]) for left, right in merges
        )
        vocabulary = cls(ids, merge_pairs, model.get("ignore_merges", False))
        if (np.diff(vocabulary.ranks) <= 0).any():
            raise ValueError(
                f"{path} doesn't number its tokens in the order of their merges"
            )
        return vocabulary

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of ids. Pairs with padding or without a merge rule rank last."""
        keys = left.astype(np.int64) << 32 | right
        return self.ranks[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text``. Special tokens are treated as ordinary text.

    Null or empty text produces an empty list. Rows are encoded independently, so duplicates are preserved and
    document ids are ignored. Ties between pairs are broken by merging the leftmost first.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            Encoder(broadcast_vocab.value),
            iter_text_blocks(batches, ENCODING_BLOCK_BYTES),
        )

    return documents.withColumn("token_ids", bpe_encode(text_or_empty()))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``. They may contain incomplete UTF-8 sequences.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0)
            yield from (
                decode_ids(id_lists[row_slice], broadcast_vocab.value)
                for row_slice in iter_block_slices(sizes, BLOCK_BYTES)
            )

    return rows.withColumn("decoded", bpe_decode("token_ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, to avoid serialising the ids through Spark in between.

    Adds ``decoded`` and ``ids``. The ids are packed as little-endian uint32 so that training code can memory-map them.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("struct<ids: binary, decoded: binary>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in map(
            Encoder(broadcast_vocab.value),
            iter_text_blocks(batches, ENCODING_BLOCK_BYTES),
        ):
            ids = binary_array(
                id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()
            )
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(id_lists, broadcast_vocab.value)], ["ids", "decoded"]
            )

    return with_struct_fields(documents, bpe_round_trip(text_or_empty()))


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if the list is null or contains an invalid id."""
    ids = id_lists.flatten().fill_null(_PADDING).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(list_array(tokens, offsets), b""), None
    )


class Encoder:
    """Encodes blocks of texts into lists of token ids, caching encoded pieces within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        pieces, text_offsets = split_pieces(texts, self._vocabulary.character_classes)
        # Dictionary encoding orders values by first occurrence, so cached pieces keep their indices.
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        num_cached = len(self._pieces)
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, _encode_pieces(self._pieces[num_cached:], self._vocabulary)]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    whole_piece_ids = (
        pc.index_in(pieces, vocabulary.whole_pieces).fill_null(-1).to_numpy()
    )
    buckets = np.where(
        whole_piece_ids >= 0,
        -1,
        np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces)),
    ).astype(np.int8)
    encoded = [
        list_array(
            whole_piece_ids[whole_piece_ids >= 0],
            np.arange((whole_piece_ids >= 0).sum() + 1),
        )
    ]
    for bucket in np.unique(buckets[buckets >= 0]):
        merge_fn = (
            _merge_vectorised if bucket < len(BUCKET_WIDTHS) else _merge_with_heaps
        )
        encoded += [
            merge_fn(block, vocabulary)
            for block in iter_text_blocks([pieces.filter(buckets == bucket)])
        ]
    return pa.concat_arrays(encoded).take(
        np.argsort(np.argsort(buckets, kind="stable"))
    )


def _merge_vectorised(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(pieces)
    lengths = np.diff(offsets)
    # Pad with one column on each side so that every token has two neighbours.
    ids = np.full((len(pieces), lengths.max() + 2), _PADDING, np.int32)
    merged = ids.copy()
    ids[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = vocabulary.byte_ids[
        data
    ]
    ranks = vocabulary.pair_ranks(ids, np.roll(ids, -1, axis=1))
    active_pieces = np.arange(len(pieces))
    while len(active_pieces):
        width = ids.shape[1]
        column = ranks.argmin(axis=1)
        new_ids = ranks[np.arange(len(ranks)), column]
        is_active = new_ids != _NO_MERGE
        merged[active_pieces[~is_active], :width] = ids[~is_active]
        keep_mask = is_active[:, None] & (np.arange(width) != column[:, None] + 1)
        ids = ids[keep_mask].reshape(-1, width - 1)
        ranks = ranks[keep_mask].reshape(-1, width - 1)
        active_pieces = active_pieces[is_active]
        column = column[is_active]
        new_ids = new_ids[is_active]
        row = np.arange(len(active_pieces))
        ids[row, column] = new_ids
        ranks[row, column - 1] = vocabulary.pair_ranks(ids[row, column - 1], new_ids)
        ranks[row, column] = vocabulary.pair_ranks(new_ids, ids[row, column + 1])
    is_token = merged != _PADDING
    return list_array(merged[is_token], sizes_to_offsets(is_token.sum(axis=1)))


def _merge_with_heaps(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    ranks = dict(
        zip(vocabulary.pairs.tolist(), vocabulary.ranks[:-1].tolist(), strict=True)
    )
    byte_id_lists = (
        vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        for piece in pieces.to_pylist()
    )
    return pa.array(
        [_merge_with_heap(ids, ranks) for ids in byte_id_lists], pa.list_(pa.int32())
    )


def _merge_with_heap(ids: list[int], ranks: Mapping[int, int]) -> list[int]:
    is_token = bytearray(b"\1" * len(ids))

    def get_heap_entry(pos: int) -> int | None:
        """Return the rank of the pair starting at ``pos``, with the position packed into the low bits to break ties."""
        next_pos = is_token.find(1, pos + 1) if pos >= 0 and is_token[pos] else -1
        rank = ranks.get(ids[pos] << 32 | ids[next_pos]) if next_pos >= 0 else None
        return None if rank is None else rank << 32 | pos

    heap = sorted(
        entry for entry in map(get_heap_entry, range(len(ids))) if entry is not None
    )
    while heap:
        entry = heapq.heappop(heap)
        rank, pos = divmod(entry, 1 << 32)
        if entry == get_heap_entry(pos):
            ids[pos], is_token[is_token.find(1, pos + 1)] = rank, 0
            for new_entry in {
                get_heap_entry(is_token.rfind(1, 0, pos)),
                get_heap_entry(pos),
            } - {None}:
                heapq.heappush(heap, new_entry)
    return [token_id for token_id, keep in zip(ids, is_token, strict=True) if keep]
