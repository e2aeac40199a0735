"""Packing gives the documents back token by token, with few sequences."""

import os
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldkit.llm.sequence_packing import WordTokenizer, complete_bins, pack_sequences
from tests.llm.rows import COLUMNS, documents


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_equal_those_of_the_tokenizer(tokenizer_path):
    plain, fast = Tokenizer.from_file(tokenizer_path), WordTokenizer(tokenizer_path)
    texts = ["It's a TEST, isn't it?\n\tYes... \x0b1,234.5 (ÉCOLE) ÄÖ ΣΑΣ", "", "é ́x   a b \x1c c", "#hash | 'S 's <|x|>", "日本語 текст\r\n", None, "İstanbul <|endoftext|>x Straße ÀÉ½×"]
    for text, found in zip(texts, fast.encode(texts), strict=True):
        assert found == struct.pack(f"<{len(ids := plain.encode(text or '', add_special_tokens=False).ids)}I", *ids)


def test_long_texts_are_encoded_a_few_at_a_time(tokenizer_path):
    texts = iter(["word " * 20_000] * 40)
    next(WordTokenizer(tokenizer_path).encode(texts))
    assert len(list(texts)) >= 28


def test_round_trip(spark, tokenizer_path):
    made, to_df = documents(spark, n=60)
    limit, tokenizer = 128, Tokenizer.from_file(tokenizer_path)
    got = pack_sequences(to_df(made), tokenizer_path, limit).collect()
    want = []
    for r in made:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]
        want += [(r[0], at // limit, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))) for at in range(0, len(ids), limit) for part in [ids[at:at + limit]]]
    assert sorted(map(str, ((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got))) == sorted(map(str, want))
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= limit
    assert len(ends) <= 1 + 1.02 * sum(r.length for r in got) / limit


@pytest.mark.parametrize("lengths,fewest", [([5, 4], 1), ([6, 5, 5, 4], 2), ([7, 6, 4, 3], 2), ([10], 1), ([5, 5, 5, 5, 1], 3), ([4, 4, 3, 3, 3, 3], 2), ([], 0)])
def test_few_bins(lengths, fewest):
    bins, _ = complete_bins(np.array(lengths, dtype=np.int64), 10)
    assert len(set(bins.tolist())) == fewest


def test_no_documents(spark, tokenizer_path):
    assert pack_sequences(spark.createDataFrame([], COLUMNS), tokenizer_path).count() == 0
