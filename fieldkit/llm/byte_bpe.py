"""Byte-level BPE: texts to token ids and back, with a public vocabulary of ranks.

A text is cut into pre-tokens.  Most of them are tokens themselves: a minimal perfect hash
over the vocabulary gives the only place where such a one can stand, and its bytes are
compared there.  The others start as single bytes in a linked list, and a heap gives the
pair of neighbours that merges next, so a pre-token of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.hashing import hash_strings, mix, positions

# The split pattern that goes with the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 1 << 20  # characters that are split at once, unless one text is longer
REMEMBERED = 1 << 18  # merged pre-tokens that a task keeps for the next slice


class PerfectHash:
    """A different number below n for each of n hashes.

    At each level the hashes fall on twice as many places; those that are alone on theirs
    stay, and the others go on to the next level."""

    def __init__(self, hashes: np.ndarray) -> None:
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two keys have the same hash")
        self.levels: list[np.ndarray] = []
        taken = 0
        while len(hashes):
            at = self._places(hashes, len(self.levels), 2 * len(hashes))
            alone = np.bincount(at, minlength=2 * len(hashes)) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            taken += int(alone.sum())
            hashes = hashes[~alone[at]]

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; for one that was not among the n, any of them or -1."""
        out = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        for level, numbers in enumerate(self.levels):
            out[left] = numbers[self._places(hashes[left], level, len(numbers))]
            left = left[out[left] < 0]
        return out


class BytePairEncoder:
    """Encodes and decodes with ``ranks``: the id of each token, which is also its order of merging."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        tokens = list(ranks)
        lengths = np.array([len(t) for t in tokens])
        data = np.frombuffer(b"".join(tokens), np.uint8)
        hashes = hash_strings(data, lengths)
        self.place = PerfectHash(hashes)
        order = np.argsort(self.place(hashes))
        # Tokens in the order of their places, and where each id's token is among them.
        self.ids = np.array(list(ranks.values()))[order]
        self.lengths = lengths[order]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = data[positions((np.cumsum(lengths) - lengths)[order], self.lengths)]
        self.of_id = np.full(max(ranks.values(), default=-1) + 1, -1)
        self.of_id[self.ids] = np.arange(len(order))

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> BytePairEncoder:
        """Read a file of lines with a token in base 64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}, pattern)

    def __reduce__(self):
        return BytePairEncoder, (self.ranks, self.pattern)

    def whole(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The id of each pre-token that is a token, -1 for the others."""
        place = self.place(hash_strings(data[positions(starts, lengths)], lengths))
        out = np.full(len(lengths), -1)
        at = np.flatnonzero((place >= 0) & (self.lengths[place] == lengths))
        if len(at):
            n = lengths[at]
            same = data[positions(starts[at], n)] == self.data[positions(self.starts[place[at]], n)]
            at = at[np.logical_and.reduceat(same, np.cumsum(n) - n)]
            out[at] = self.ids[place[at]]
        return out

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of a pre-token: the pair of neighbours with the lowest rank merges first, the leftmost of equal ones."""
        n, rank_of = len(piece), self.ranks.get
        ends = list(range(1, n + 1))  # where the part that starts here ends; 0 inside a part
        before = list(range(-1, n))  # where the part before the one that starts here starts
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, at, end = heappop(heap)
            middle = ends[at]
            if not middle or middle == n or ends[middle] != end:
                continue  # one of the two has merged with another part
            ends[at], ends[middle], before[end] = end, 0, at
            if end < n and (rank := rank_of(piece[at:ends[end]])) is not None:
                heappush(heap, (rank, at, ends[end]))
            if at and (rank := rank_of(piece[before[at]:end])) is not None:
                heappush(heap, (rank, before[at], end))
        out, at = [], 0
        while at < n:
            out.append(self.ranks[piece[at:ends[at]]])
            at = ends[at]
        return out

    def encoder(self):
        """A function from a list of texts to their ids in a row and the number of ids of each text."""
        import regex  # needed for encoding alone

        split = regex.compile(self.pattern).findall
        merge = lru_cache(REMEMBERED)(self.merge)

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            pieces: list[str] = []
            ends = [0]
            for text in texts:
                pieces += split(text)
                ends.append(len(pieces))
            if not pieces:
                return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
            # Each different pre-token is looked up once.
            coded = pa.array(pieces, pa.large_string()).dictionary_encode()
            distinct, which = coded.dictionary, coded.indices.to_numpy()
            _, offsets, data = distinct.buffers()
            offsets, data = np.frombuffer(offsets, np.int64)[:len(distinct) + 1], np.frombuffer(data, np.uint8)
            single = self.whole(data, offsets[:-1], np.diff(offsets))
            ids = [[i] if i >= 0 else merge(data[offsets[k]:offsets[k + 1]].tobytes()) for k, i in enumerate(single.tolist())]
            n = np.array([len(x) for x in ids])
            flat = np.array([i for x in ids for i in x])
            out = flat[positions((np.cumsum(n) - n)[which], n[which])]
            return out, np.diff(np.concatenate([[0], np.cumsum(n[which])])[ends])

        return encode

    def decode(self, ids: np.ndarray) -> bytes:
        at = self.of_id[ids]
        return self.data[positions(self.starts[at], self.lengths[at])].tobytes()


def _slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Stretches of the texts of about ``SLICE`` characters, each with where it starts."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= SLICE:
            yield start, texts[start:k + 1]
            start, size = k + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def encode_documents(docs: DataFrame, encoder: BytePairEncoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``ids``, the tokens of its whole text; a null text is an empty one.

    Strings that name special tokens are ordinary text.  Repeated rows are encoded as often as
    they occur; bytes that are no UTF-8 count as U+FFFD."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder.encoder()
        for batch in batches:
            texts = [(t.as_py() or b"").decode("utf-8", "replace") for t in batch["text"].cast(pa.large_binary())]
            for start, part in _slices(texts):
                ids, n = encode_texts(part)
                offsets = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(start, len(part)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))], ["id", "ids"])

    kind = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, f"id {kind}, ids array<int>").select(F.col("id").alias(id_col), "ids")


def decode_documents(tokens: DataFrame, encoder: BytePairEncoder, id_col: str = "doc_id") -> DataFrame:
    """Back from ``ids`` to the UTF-8 bytes of each text, as ``decoded``, with ``n_tokens`` and ``ids_sha256``.

    The digest is that of the ids as little-endian unsigned 32-bit numbers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, decoded = [], [], []
            for row in batch["ids"]:
                ids = row.values.to_numpy()
                n.append(len(ids))
                digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(encoder.decode(ids))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.binary())], ["id", "n_tokens", "ids_sha256", "decoded"])

    rows = tokens.select(F.col(id_col).alias("id"), "ids")
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded binary").withColumnRenamed("id", id_col)
