"""Language of a text, by kernel ridge regression on the n-grams it contains.

Two texts are as alike as the share of character n-grams, of one to three characters,
that both contain: the blended-spectrum presence kernel, |A & B| / sqrt(|A| |B|).  A few
hundred landmark texts stand for all (Nystroem), and each language gets a regression
against the rest.  The kernel is linear in the presence vectors, so landmarks and
regression weights multiply into one matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.text import HELD_OUT_FOLD, fold, uniform

BUCKETS = 1 << 15  # n-grams are hashed into this many
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _presence(text: str | None, out: np.ndarray) -> bool:
    """Mark the text's n-grams in ``out``; false if it has no letter."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # other numerals than digits are left
        return False
    c = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    odd, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - 15)
    gram = c
    for n in (1, 2, 3):
        if n > 1:
            gram = gram[:-1] * np.uint64(0x100000001B3) + c[n - 1:]
        out[((gram + np.uint64(n)) * odd) >> shift] = 1
    return True


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # bucket by language

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang`` and ``score`` (0 to 1) of each text."""
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if self.languages:
            known = np.array(self.languages, dtype=object)
            values = texts.tolist()
            for at in range(0, len(values), 64):
                x = np.zeros((min(64, len(values) - at), BUCKETS), dtype=np.float32)
                lettered = np.array([_presence(t, row) for t, row in zip(values[at:at + 64], x, strict=True)])
                f = (x @ self.weights) / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
                names[at:at + 64] = np.where(lettered, known[f.argmax(axis=1)], UNKNOWN)
                scores[at:at + 64] = np.where(lettered, f.max(axis=1).clip(0, 1), 0)
        return pd.DataFrame({"lang": names, "score": scores})


def fit_languages(docs: DataFrame, max_rows: int = 4000, landmarks: int = 400, ridge: float = 0.01,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from a sample of about ``max_rows`` labelled documents, shared out evenly by language.

    The held-out fold and rows without language or letters are left out.  The sample
    comes to the driver as n-gram bits, four kilobytes a document."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (fold(F.col(id_col)) != HELD_OUT_FOLD))
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col(lang_col) == lang, max_rows / len(counts) / n).otherwise(share)

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                x = np.zeros(BUCKETS, dtype=np.uint8)
                if _presence(text, x):
                    rows.append((lang, np.packbits(x).tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "bits"])

    sample = (labelled.where(uniform(F.col(id_col), F.lit("languages")) < share).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInPandas(bits, "lang string, bits binary").limit(2 * max_rows).toPandas().sort_values(["lang", "bits"], ignore_index=True))
    if sample.empty:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))

    def presence(rows: np.ndarray) -> np.ndarray:
        x = np.unpackbits(np.stack([np.frombuffer(sample["bits"][i], np.uint8) for i in rows]), axis=1).astype(np.float32)
        return x / np.sqrt(x.sum(axis=1, keepdims=True))

    languages = tuple(sorted(set(sample["lang"])))
    y = (sample["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)).astype(np.float64)
    marks = presence(np.random.default_rng(0).permutation(len(sample))[:landmarks])
    # A few texts at a time are unpacked from bits, as all would take half a gigabyte.
    k = np.concatenate([presence(rows) @ marks.T for rows in np.array_split(np.arange(len(sample)), -(-len(sample) // 256))]).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64)
    beta = np.linalg.solve(k.T @ k + ridge * len(sample) * among / len(marks) + 1e-6 * len(sample) * np.eye(len(marks)), k.T @ y)
    return LanguageModel(languages, (marks.T @ beta).astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``; texts that are null or have no letter get ``und`` and 0."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts)

    return predict(text)
