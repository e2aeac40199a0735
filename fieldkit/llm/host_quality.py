"""Quality rules for documents, and verdicts on the hosts they come from.

Each text is measured and tested by rules.  Failures are counted by host, and
each host's failure rate is drawn towards the rate of all hosts by a beta prior
that is fitted to them, so a host with few documents is not condemned by one bad
page.  A host whose shrunken rate is too high for any rule takes its documents
with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.text import bind, words
from fieldkit.session import bounded_broadcast, materialize

WINDOW = 5  # words


def _covered_words(starts: Column) -> Column:
    """Words under windows that begin at the given sorted places."""
    reach = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda a, b: a + b)


def repeated_words(tokens: Column) -> Column:
    """Words that lie in five-word windows found twice or more, the first one included.

    Windows are compared by a 64-bit hash."""
    hashes = F.when(F.size(tokens) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW),
        lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>"))

    def starts_of_repeats(h: Column) -> Column:
        in_order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return bind(in_order, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, k: F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                     | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))), lambda e: e["at"])))

    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                .otherwise(bind(starts_of_repeats(h), _covered_words)))


def text_measures(text: Column) -> Column:
    """Struct of counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    by_lines = bind(lines, lambda ls: F.struct(
        F.size(ls).cast("long").alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    return F.struct(by_words.alias("words"), by_lines.alias("lines"), symbols.cast("long").alias("n_symbols"))


# Rules that a document itself must pass, and rules that speak only about its host.
DOCUMENT_RULES = {
    "few_words": "n_words < 10",
    "repeats": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = DOCUMENT_RULES | {
    "symbols": "2 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


def host_rates(measured: DataFrame) -> DataFrame:
    """``host`` and ``host_rate``: its worst failure rate of any rule, after shrinking.

    The prior of each rule is a beta distribution with the mean and variance of the
    hosts' true rates (their spread, less what sampling alone would give).  Hosts that
    do not differ beyond sampling all get the common rate."""
    by_host = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(test)).alias(name) for name, test in HOST_RULES.items()))
    rates = by_host.unpivot(["host", "n"], list(HOST_RULES), "rule", "failed").withColumn("rate", F.col("failed") / F.col("n"))
    mean, n, hosts = F.sum("failed") / F.sum("n"), F.sum("n"), F.count("*")
    spread = F.sum(F.col("n") * F.col("rate") * F.col("rate")) / n - mean * mean - mean * (1 - mean) * hosts / n
    priors = rates.groupBy("rule").agg(
        mean.alias("mean"), (mean * (1 - mean) / F.greatest(spread, F.lit(1e-6)) - 1).alias("strength"))
    shrunk = (F.col("failed") + F.col("mean") * F.greatest("strength", F.lit(1.0))) / (F.col("n") + F.greatest("strength", F.lit(1.0)))
    return rates.join(priors, "rule").groupBy("host").agg(F.max(shrunk).alias("host_rate"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """One row for each document: its counts, ``base_failed`` by its own rules,
    ``host_rate``, and ``kept``.

    A null or empty text has no words and so fails.  A document without a host is
    judged by its own rules alone.  Repeated rows count each for itself."""
    measured = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m"))
        .select("id", "host", "m.words.*", "m.lines.*", "m.n_symbols"), "text-measures")
    failed = F.expr(" or ".join(f"({test})" for test in DOCUMENT_RULES.values()))
    # One number for each host: broadcast if there are few enough, so that a host with many documents isn't one task's.
    judged = measured.join(bounded_broadcast(materialize(host_rates(measured), "host-rates")), "host", "left")
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.coalesce(F.col("host_rate") <= max_host_rate, F.lit(True))).alias("kept"), "host_rate")
