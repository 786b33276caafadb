"""Byte-level byte-pair encoding and decoding of whole texts with a public rank file.

A text is split by the tokenizer's pattern, and every match is encoded by itself. The distinct
matches of a batch are put into numpy matrices by length, one match per row. In every round
each row merges its leftmost pair of minimum rank, found through a hash table of pairs, and
closes the gap; rows without a mergeable pair leave the matrix. Matches longer than
:data:`LONGEST_ROW` bytes use a heap instead, which stays near linear in their length.

A missing text is encoded as an empty one: no ids.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LONGEST_ROW = 256
#: Matches remembered by a task, and characters of text encoded at once.
REMEMBERED = 300_000
CHUNK_CHARS = 2_000_000
NO_RANK = np.int32(2**31 - 1)


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one ``base64-token rank`` pair per line."""
    with open(path, "rb") as file:
        return file.read()


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(PATTERN)
        pairs = [(self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
                 for token, rank in self.ranks.items() for i in range(1, len(token))
                 if token[:i] in self.ranks and token[i:] in self.ranks]
        self._hash_pairs(np.array([k for k, _ in pairs], dtype=np.int64), np.array([r for _, r in pairs], dtype=np.int32))
        self.known: dict[str, tuple[str, bytes]] = {}

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _hash_pairs(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: a pair lies in the first free slot from its hash onwards."""
        self.bits = max(4, int(len(keys)).bit_length() + 2)
        self.pair_keys = np.full((1 << self.bits) + len(keys) + 1, -1, dtype=np.int64)
        self.pair_ranks = np.full(len(self.pair_keys), NO_RANK, dtype=np.int32)
        at, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.pair_keys[at[left]] < 0
            slots, first = np.unique(at[left[free]], return_index=True)
            placed = left[free][first]
            self.pair_keys[slots], self.pair_ranks[slots] = keys[placed], ranks[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            at[left] += self.pair_keys[at[left]] != keys[left]

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the merged pairs; :data:`NO_RANK` where the vocabulary has none."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        at = self._slots(keys)
        found = self.pair_keys[at]
        ranks = np.where(found == keys, self.pair_ranks[at], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            at[open_] += 1
            found = self.pair_keys[at[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.pair_ranks[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return ranks.reshape(left.shape)

    def merge_matrix(self, ids: np.ndarray) -> list[np.ndarray]:
        """Token ids of each row of byte ids; all rows have the same length."""
        out: list = [None] * len(ids)
        rows = np.arange(len(ids))
        ranks = self.pair_rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if ids.shape[1] > 1:
                best = ranks.argmin(axis=1)
                merged = ranks[np.arange(len(rows)), best]
                ended = merged == NO_RANK
            else:
                ended = np.ones(len(rows), dtype=bool)
            for row, tokens in zip(rows[ended], ids[ended]):
                out[row] = tokens
            going = ~ended
            if not going.any():
                break
            rows, ids, ranks, best, merged = rows[going], ids[going], ranks[going], best[going], merged[going]
            each = np.arange(len(rows))
            ids[each, best] = merged
            keep = np.ones(ids.shape, dtype=bool)
            keep[each, best + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            if ids.shape[1] > 1:
                keep = keep[:, 1:]
                ranks = ranks[keep].reshape(len(rows), -1)
                for near in (best - 1, best):
                    ok = (near >= 0) & (near < ids.shape[1] - 1)
                    r, c = each[ok], near[ok]
                    ranks[r, c] = self.pair_rank(ids[r, c], ids[r, c + 1])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """Token ids of one long match, by a heap of pairs over a linked list of parts."""
        parts, ends = {i: piece[i:i + 1] for i in range(len(piece))}, len(piece)
        after, before = {i: i + 1 for i in parts}, {i: i - 1 for i in parts}
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j < ends and (rank := self.ranks.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (rank, i, len(parts[i]) + len(parts[j])))

        for i in range(ends - 1):
            offer(i)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i] if i in parts else ends
            if j >= ends or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i] += parts.pop(j)
            after[i] = after[j]
            if after[i] < ends:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [self.ranks[parts[i]] for i in sorted(parts)]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each match of the split pattern."""
        out: list = [None] * len(pieces)
        by_length: dict[int, list[int]] = {}
        data = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        for i, piece in enumerate(data):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = [rank]
            elif len(piece) > LONGEST_ROW:
                out[i] = self.merge_long(piece)
            else:
                by_length.setdefault(len(piece), []).append(i)
        for length, where in by_length.items():
            joined = np.frombuffer(b"".join(data[i] for i in where), dtype=np.uint8)
            for i, ids in zip(where, self.merge_matrix(self.byte_ids[joined].reshape(-1, length))):
                out[i] = ids.tolist()
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return [i for ids in self.encode_pieces(self.split.findall(text)) for i in ids]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; matches that were met before are looked up."""
        split = [self.split.findall(text) for text in texts]
        self.learn(split)
        for pieces in split:
            yield np.fromstring(" ".join([self.known[piece][0] for piece in pieces]), dtype=np.int32, sep=" ")

    def learn(self, split: list[list[str]]) -> None:
        """Encodes the matches of some texts that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({piece for pieces in split for piece in pieces} - self.known.keys())
        self.known.update((piece, (" ".join(map(str, ids)), self.decode(ids)))
                          for piece, ids in zip(new, self.encode_pieces(new)))

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text: number of ids, SHA-256 of the ids as text, SHA-256 of the decoded bytes."""
        split = [self.split.findall(text) for text in texts]
        self.learn(split)
        for pieces in split:
            coded = list(map(self.known.__getitem__, pieces))
            ids = " ".join([x[0] for x in coded])
            yield (ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                   hashlib.sha256(b"".join([x[1] for x in coded])).hexdigest())


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> BytePairCodec:
    """The codec of a rank file, built once per Python process."""
    return BytePairCodec(rank_file)


def chunks(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` characters; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def token_digests(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every document."""
    ranks = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = [row for run in chunks(texts) for row in own.digests(run)]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_texts(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the document's text."""
    ranks = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            first = 0
            for run in chunks([text or "" for text in batch.column(1).to_pylist()]):
                ids = pa.array(list(own.encode_all(run)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(run)), ids], ["doc_id", "ids"])
                first += len(run)

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows with token ``ids``, the reverse of :func:`encode_texts`."""
    ranks = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            texts = [own.decode(ids or []).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
