"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents over the limit are cut into full pieces and a rest.  Pieces are dealt at
random into groups of a few thousand, and each group is packed by bin completion: the
largest piece left opens a sequence, and a branch-and-bound search fills it.  Only
fillings that no other one dominates are tried, best fit first; those that cannot waste
less than the best so far are cut off.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.hashing import positions
from fieldkit.session import materialize

GROUP = 8192  # pieces
END = bytes(4)  # id 0 ends a document
_WORDS_KEPT = 800_000
_AT_ONCE = 1 << 20  # characters
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# A word of such letters, then marks.  An apostrophe or an underscore may belong to the word.
_MARKED = re.compile(f"([{_LETTERS}]+)([!-&(-/:-@[-^`{{-~]*)")


class WordTokenizer:
    """Ids of texts for tokenizers that drop white space, as little-endian 32-bit numbers.

    Such tokenizers treat what stands between white space alike wherever it stands, so
    the ids of each distinct word are kept and joined.  For lower-casing ones, A-Z and
    a-z share an entry."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer  # needed for packing alone

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        upper, lower = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("QUEUE", "queue"))
        self.fold = pc.ascii_lower if upper == lower else pa.array
        self.of_id = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        # How the model sees each letter, if words of letters reach it whole, and marks behind them apart.
        alone = ["".join(self._seen(c)) for c in _LETTERS]
        self.apart = self._seen(_LETTERS + ",") == ["".join(alone), *self._seen(",")]
        self.letters = dict(zip(map(ord, _LETTERS), alone, strict=True))

    def _seen(self, text: str) -> list[str]:
        """The pieces of a text that the tokenizer's model gets."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _learn(self, words: list[str]) -> None:
        """Words of letters go straight to the model, which is several times faster; marks behind them are words of their own."""
        model, of_id, known, others, marked = self.tokenizer.model, self.of_id, self.known, [], []
        for word in words:
            found = _MARKED.fullmatch(word) if self.apart else None
            if not found:
                others.append(word)
                continue
            stem, marks = found.groups()
            ids = known.get(stem)
            if ids is None:
                ids = known[stem] = b"".join([of_id[t.id] for t in model.tokenize(stem.translate(self.letters))])
            if marks:
                marked.append((word, ids, marks))
        others += {marks for _, _, marks in marked} - known.keys()
        for at in range(0, len(others), 300):
            self._learn_by_place(others[at:at + 300])
        for word, ids, marks in marked:
            known[word] = ids + known[marks]

    def _learn_by_place(self, words: list[str]) -> None:
        """Encode a few hundred words in each call and tell them apart by the place of each token in the text."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        self._keep(words, np.array(found.ids, dtype="<u4"), np.searchsorted([a for a, _ in found.offsets], np.cumsum([len(w) + 1 for w in words])))

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        all_ids, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = all_ids[start:end]
            start = end

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; about a million characters are encoded at once."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(text or "")
            if size >= _AT_ONCE:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(self.fold(pa.array(texts, pa.string())))
        words = split.flatten().dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > _WORDS_KEPT:
            self.known.clear()
            new = distinct
        self._learn(new)
        ids = [self.known[w] for w in distinct]
        n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        out = np.frombuffer(b"".join(ids), "<u4")[positions((np.cumsum(n) - n)[which], n[which])]
        ends = np.concatenate([[0], np.cumsum(n[which])])[split.offsets.to_numpy()].tolist()
        for start, end in zip(ends, ends[1:]):
            yield out[start:end].tobytes()


_tokenizers: dict[str, WordTokenizer] = {}


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document.

    ``row`` tells repeated ids apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:  # a worker keeps it for its next tasks
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        encode = _tokenizers[tokenizer_path].encode
        for batch in batches:
            rows = []
            for id_, row, ids in zip(batch["id"].to_pylist(), batch["row"].to_pylist(), encode(t.as_py() for t in batch["text"]), strict=True):
                ids += END
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at:at + 4 * limit]
                    rows.append((id_, row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                             ["id", "row", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text")).mapInArrow(
        cut, "id long, row long, piece int, start long, length long, ids_crc32 long")


def complete_bins(lengths: np.ndarray, limit: int, effort: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``effort`` bounds the search nodes for one sequence; the best filling so far, at
    first the best-fit one, stands when they are used up."""
    by_length: dict[int, list[int]] = {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        by_length.setdefault(int(lengths[i]), []).append(i)
    sizes, left = sorted(by_length), int(lengths.sum())  # lengths that are left, ascending, and the sum over their pieces
    bins, offsets, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while sizes:
        largest = sizes[-1]
        best, waste, nodes = (), limit - largest, 0
        left -= largest
        # Depth first, larger pieces first: the first leaf is the best-fit filling.  An entry
        # stands for all fillings that go on with one of the first ``end`` lengths.
        stack = [((), limit - largest, len(sizes))]
        while stack and waste and nodes < effort:
            chosen, room, end = stack.pop()
            k = min(end, bisect_right(sizes, room)) - 1
            while k >= 0 and len(by_length[sizes[k]]) - (sizes[k] == largest) - chosen.count(sizes[k]) <= 0:
                k -= 1
            # No filling from here on holds more than this.
            if k < 0 or room - min(left - sum(chosen), room // sizes[0] * sizes[k]) >= waste:
                continue
            nodes += 1
            # A filling is dominated if a piece in it could give way to a larger one that is
            # left; with two pieces of half the room or less, it is not.
            if 2 * sizes[0] <= room:
                stack.append((chosen, room, k))
            chosen, room = (*chosen, sizes[k]), room - sizes[k]
            if room < waste:
                best, waste = chosen, room
            stack.append((chosen, room, k + 1))
        at = 0
        for size in (largest, *best):
            i = by_length[size].pop()
            if not by_length[size]:
                del by_length[size]
                del sizes[bisect_right(sizes, size) - 1]
            bins[i], offsets[i] = number, at
            at += size
        left -= sum(best)
        number += 1
    return bins, offsets


def pack_sequences(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece: ``piece``, ``start`` and ``length`` in the document, ``ids_crc32``,
    and its ``sequence_id`` and ``offset`` there.

    Every document ends in id 0, so null and empty texts take one token.  Repeated rows are
    packed each for itself."""
    pieces = materialize(cut_into_pieces(docs, tokenizer_path, limit, id_col, text_col), "token-pieces")
    groups = max(1, round(pieces.where(F.col("length") < limit).count() / GROUP))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        _tokenizers.clear()  # all texts are cut by now, and later stages need the worker's memory
        bins, offsets = complete_bins(group["length"].to_numpy(), limit)
        number = (group["bucket"].to_numpy() << 32) + bins
        return group.drop(columns="bucket").assign(sequence_id=number, offset=offsets)

    rests = pieces.where(F.col("length") < limit).withColumn("bucket", F.pmod(F.xxhash64("id", "row", "piece"), F.lit(groups)))
    packed = rests.groupBy("bucket").applyInPandas(pack, "id long, row long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    # Full pieces are sequences of their own; they get negative numbers.
    full = pieces.where(F.col("length") == limit).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(full).select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
