import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from fieldkit.llm import byte_bpe
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def encoder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.BytePairEncoder.from_file(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_equals_the_library(encoder, library):
    rng = random.Random(4)
    texts = ["", " ", "  a\n\n b's  ", "It's 12½ Ⅷ o'clock…  ", "<|endoftext|>", "a" * 3000, "x\x1cy\x1f z\x85 w", "👩‍👩‍👧 naïve Straße 東京都", "'S 's"]
    texts += ["".join(rng.choice("ab é'st\n\t1東Ω.😀") for _ in range(rng.choice([3, 30, 300]))) for _ in range(300)]
    texts.append("".join(chr(c) for c in range(1, 0x3000)))
    ids, n = encoder.encoder()(texts)
    parts = np.split(ids, np.cumsum(n)[:-1])
    for text, part in zip(texts, parts, strict=True):
        assert part.tolist() == library.encode_ordinary(text), text[:50]
        assert encoder.decode(part) == text.encode()


def test_every_token_has_a_place_of_its_own(encoder):
    assert sorted(encoder.ids) == sorted(encoder.ranks.values())
    tokens = list(encoder.ranks)
    lengths = np.array([len(t) for t in tokens])
    data = np.frombuffer(b"".join(tokens), np.uint8)
    assert encoder.whole(data, np.cumsum(lengths) - lengths, lengths).tolist() == list(encoder.ranks.values())


def test_documents_round_trip(spark, encoder, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE", 500)
    rows, table = documents(spark)
    tokens = byte_bpe.encode_documents(table(rows), encoder)
    assert sorted(map(str, (tuple(r) for r in tokens.collect()))) == sorted(str((r[0], library.encode_ordinary(r[1] or ""))) for r in rows)
    back = byte_bpe.decode_documents(tokens, encoder).collect()
    assert sorted((r.doc_id or -1, bytes(r.decoded)) for r in back) == sorted((r[0] or -1, (r[1] or "").encode()) for r in rows)
    for r in back:
        ids = library.encode_ordinary(bytes(r.decoded).decode())
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest())
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(table([]), encoder), encoder).isEmpty()


def test_reads_a_rank_file(tmp_path):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258}
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(t) + b" " + str(i).encode() for t, i in ranks.items()) + b"\n")
    small = byte_bpe.BytePairEncoder.from_file(str(tmp_path / "ranks"))
    assert small.encoder()(["abcbc", "bcab"])[0].tolist() == [258, 257, 257, 256]
