"""Toxicity of whole texts, by two language models.

One model learns how toxic texts spell their words, the other how ordinary ones do.  Both
are Kneser-Ney models over characters: five characters each, backing off to counts of
four that all documents share.  So a rare or new form of an insult still looks like its
relatives.

Most words of a toxic text are ordinary.  So each word of a toxic text is taken to come
from the toxic model once in a hundred times, else from the ordinary one.  A text's score
compares its log-likelihood as a toxic and as an ordinary text, divided by its words, on a
scale that is fitted to labelled texts the models have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.llm.text import HELD_OUT_FOLD, fold, uniform
from fieldkit.session import materialize

ORDER = 5
DISCOUNT = 0.75
TOXIC_SHARE = 0.01  # of the words of a toxic text
PARTS = 4  # each part of the sample is scored by a model of the others, to fit the scale
_WORD = re.compile(r"[^\W\d_]+")
_WORDS_KEPT = 500_000


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _grams(word: str, order: int) -> list[str]:
    padded = " " * (ORDER - 1) + word + " "
    return [padded[i - order:i] for i in range(ORDER, len(padded) + 1)]


def _count_grams(order: int):
    """Count the n-grams of all texts of a partition, by label."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams: dict[int, Counter] = {}
        for batch in batches:
            words: dict[int, Counter] = {}
            for label, text in zip(batch["label"], batch["text"], strict=True):
                words.setdefault(label, Counter()).update(_words(text))
            for label, counts in words.items():
                total = grams.setdefault(label, Counter())
                for word, n in counts.items():
                    for gram in _grams(word, order):
                        total[gram] += n
        for label, counts in grams.items():
            yield pd.DataFrame({"label": label, "gram": list(counts.keys()), "n": list(counts.values())})

    return count


def shared_backoff(docs: DataFrame, text_col: str) -> DataFrame:
    """``gram`` of four characters and ``p``: how likely the last follows the others in any document.

    As Kneser-Ney has it, an n-gram counts as often as different characters precede it, here
    and one level further down.  Nothing but the edge precedes those at the start of a word,
    so they count as often as they occur.  Null and empty texts add nothing, repeated rows
    add to occurrences only."""
    rows = docs.select(F.lit(0).alias("label"), F.col(text_col).alias("text"))
    longer = rows.mapInPandas(_count_grams(ORDER), "label int, gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = longer.groupBy(F.substring("gram", 2, ORDER - 1).alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("preceding"))
    context, tail, middle = (F.substring("gram", a, n) for a, n in ((1, 3), (2, 3), (2, 2)))
    count = F.when(F.col("gram").startswith(" "), F.col("n")).otherwise(F.col("preceding"))
    of_context = Window.partitionBy(context)
    total, followers = F.sum(count).over(of_context), F.count("*").over(of_context)
    of_tail = F.when(tail.startswith(" "), F.col("n")).otherwise(1)
    continued = F.sum(of_tail).over(Window.partitionBy(tail)) / F.sum(of_tail).over(Window.partitionBy(middle))
    return grams.select("gram", ((count - DISCOUNT + DISCOUNT * followers * continued) / total).alias("p"))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of n-grams, and of contexts for n-grams that neither class knows."""

    grams: dict[str, float] = field(default_factory=dict)
    contexts: dict[str, float] = field(default_factory=dict)
    offset: float = -20.0
    slope: float = 0.0

    def word_ratio(self, word: str) -> float:
        grams, contexts = self.grams, self.contexts
        ratio = sum(grams[g] if g in grams else contexts.get(g[:-1], 0.0) for g in _grams(word, ORDER))
        return math.log1p(TOXIC_SHARE * math.expm1(min(ratio, 500.0)))

    def ratios(self, texts: pd.Series) -> pd.Series:
        """Mean log-likelihood ratio of each text's words; 0 for a text without any."""
        known: dict[str, float] = {}

        def ratio(word: str) -> float:
            value = known.get(word)
            if value is None:
                if len(known) > _WORDS_KEPT:
                    known.clear()
                value = known[word] = self.word_ratio(word)
            return value

        means = []
        for text in texts:
            words = _words(text)
            means.append(sum(map(ratio, words)) / max(1, len(words)))
        return pd.Series(means, dtype=float)


def _class_ratios(counts: pd.DataFrame, backoff: pd.Series) -> tuple[dict[str, float], dict[str, float]]:
    """Log-ratios of the toxic to the ordinary model for all n-grams and contexts in ``counts``."""
    n = counts.pivot_table(index="gram", columns="label", values="n", aggfunc="sum", fill_value=0).reindex(columns=[0, 1], fill_value=0)
    context = n.index.str[:-1]
    totals, kinds = n.groupby(context).sum(), (n > 0).groupby(context).sum()
    spare = (DISCOUNT * kinds / totals.where(totals > 0)).fillna(1.0)  # all mass, where a class never saw the context
    p = (n - DISCOUNT).clip(lower=0) / totals.where(totals > 0, 1).loc[context].to_numpy()
    p += spare.loc[context].to_numpy() * backoff.reindex(n.index.str[1:]).fillna(1e-6).to_numpy()[:, None]
    return dict(zip(n.index, np.log(p[1] / p[0]), strict=True)), dict(zip(spare.index, np.log(spare[1] / spare[0]), strict=True))


def _fit_scale(ratios: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic regression with a weak pull to 0, by Newton's method."""
    x, beta = np.stack([np.ones_like(ratios), ratios], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-3 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta = beta + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from about ``max_rows`` labelled documents, half of them toxic if there are enough.

    The held-out fold is left out, and so are labels other than 0 and 1.  An id with several
    labels is toxic if any of them says so, and each row of a repeated id is learned from.
    The shared counts come from every document.  Without labels of both kinds, or without
    documents that have them, every text scores 0."""
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & (fold(F.col(id_col)) != HELD_OUT_FOLD)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if set(sizes) != {0, 1}:
        return ToxicityModel()
    share = F.when(F.col("label") == 1, max_rows / 2 / sizes[1]).otherwise(max_rows / 2 / sizes[0])
    chosen = usable.where(uniform(F.col("id"), F.lit("toxicity")) < share).limit(2 * max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = materialize(texts.join(F.broadcast(chosen), "id").select(
        "label", "text", F.floor(PARTS * uniform(F.col("id"), F.lit("part"))).cast("int").alias("part")), "toxicity-sample")
    # Labels 0 and 1 of part k are counted under 2 * k and 2 * k + 1.
    counts = sample.select((2 * F.col("part") + F.col("label")).alias("label"), "text").mapInPandas(_count_grams(ORDER), "label int, gram string, n long").groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas()
    if set(counts["label"] % 2) != {0, 1}:
        return ToxicityModel()
    # Only what the labelled sample needs of the shared counts comes here.
    needed = docs.sparkSession.createDataFrame(pd.DataFrame({"gram": counts["gram"].str[1:].unique()}))
    backoff = shared_backoff(docs, text_col).join(needed, "gram", "left_semi").toPandas().set_index("gram")["p"]
    part, counts["label"] = counts["label"] // 2, counts["label"] % 2
    seen = pd.concat([
        sample.where(F.col("part") == k).select("label", mean_ratio(F.col("text"), ToxicityModel(*_class_ratios(counts[part != k], backoff))).alias("ratio")).toPandas()
        for k in range(PARTS)], ignore_index=True)
    # The sample holds more toxic texts than the labels do; the weights undo that.
    weight = seen["label"].map(sizes).to_numpy() / seen.groupby("label")["ratio"].transform("size").to_numpy()
    weight *= len(seen) / weight.sum()
    spread = max(seen["ratio"].std(), 1e-9)
    model = ToxicityModel(*_class_ratios(counts, backoff))
    model.offset, slope = _fit_scale(seen["ratio"].to_numpy() / spread, seen["label"].to_numpy().astype(float), weight)
    model.slope = slope / spread
    return model


def mean_ratio(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield model.ratios(texts)

    return ratio(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """0 to 1, higher for texts more likely to be toxic; null and empty texts get what a neutral text gets."""
    x = F.lit(model.offset) + F.lit(model.slope) * mean_ratio(text, model)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), x))))
