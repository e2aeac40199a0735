"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL, ``host + path``.  The globs are
packed side by side into 64-bit words, one bit for each state, and all of them
advance together with a shift and two masks for each character (Shift-And).
NumPy advances a whole batch of URLs at a time.

Glob syntax: ``?`` is one character other than ``/``; ``*`` any run of such
characters; ``**`` any run at all; everything else stands for itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains, under a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


class GlobAutomaton:
    """Simulates all globs at once over batches of strings."""

    def __init__(self, globs: Sequence[str]):
        steps: list[tuple[str, str]] = []  # (character that enters the state, run allowed in it)
        starts, ends = [], []
        for glob in globs:
            starts.append(len(steps))
            steps.append(("", ""))
            i = 0
            while i < len(glob):
                if glob[i] == "*":
                    run = "**" if glob[i:i + 2] == "**" else "*"
                    # "**" next to "*" allows what the wider of the two allows.
                    steps[-1] = (steps[-1][0], max(steps[-1][1], run))
                    i += len(run)
                else:
                    steps.append((glob[i], ""))
                    i += 1
            ends.append(len(steps) - 1)
        self.n_words = len(steps) // 64 + 1
        letters = sorted({c for c, _ in steps if c not in ("", "?")} | {"/"})
        self.alphabet = np.array([ord(c) for c in letters], dtype=np.uint32)
        # One column of masks for each known letter, and a last one for all others.
        self.enter = np.zeros((len(letters) + 1, self.n_words), dtype=np.uint64)
        self.stay = np.zeros_like(self.enter)
        for bit, (char, run) in enumerate(steps):
            word, mask = bit // 64, np.uint64(1 << (bit % 64))
            for k, letter in enumerate([*letters, ""]):
                if char and (char == letter or char == "?" and letter != "/"):
                    self.enter[k, word] |= mask
                if run == "**" or run == "*" and letter != "/":
                    self.stay[k, word] |= mask
        self.start = np.zeros(self.n_words, dtype=np.uint64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << (bit % 64))
        self.ends = np.array(ends, dtype=np.int64)

    def match(self, strings: Sequence[str]) -> np.ndarray:
        """Boolean matrix: string by glob, true where the whole string matches."""
        codes = [np.frombuffer(s.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for s in strings]
        lengths = np.array([len(c) for c in codes], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        text = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
        offsets = (np.cumsum(lengths) - lengths)[order]
        found = np.searchsorted(self.alphabet, text).clip(max=len(self.alphabet) - 1)
        letter = np.where(self.alphabet[found] == text, found, len(self.alphabet))
        state = np.tile(self.start, (len(codes), 1))
        ascending = np.sort(lengths)
        for at in range(int(lengths.max(initial=0))):
            # Strings are in order of length, so those not yet at their end come first.
            live = len(codes) - int(np.searchsorted(ascending, at, side="right"))
            seen = letter[offsets[:live] + at]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.enter[seen]) | (now & self.stay[seen])
        hit = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        out = np.empty(hit.shape, dtype=bool)
        out[order] = hit.astype(bool)
        return out


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row for each page: its id, ``host``, ``path``, the longest matching
    ``rule`` and the ``verdict``.

    A url that no rule matches gets the default verdict and a null rule.  So does
    a null url or one without ``://``: its host and path are empty.  Of two rules
    of one length, block wins.  Repeated rows are judged each for itself."""
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name))
    automaton = GlobAutomaton([g for r in ranked for g in r.globs])
    names = np.array([*(r.name for r in ranked), None], dtype=object)

    @F.pandas_udf("string")
    def longest_rule(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in urls:
            hits = automaton.match(batch.tolist()).reshape(len(batch), len(ranked), 2).any(axis=2)
            first = np.where(hits.any(axis=1), hits.argmax(axis=1) if len(ranked) else 0, len(ranked))
            yield pd.Series(names[first], dtype=object)

    judged = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = judged.withColumn("rule", longest_rule(F.concat("host", "path")))
    verdict = F.lit(default)
    for rule in reversed(ranked):  # the first one is asked first
        verdict = F.when(F.col("rule") == rule.name, rule.verdict).otherwise(verdict)
    return judged.withColumn("verdict", verdict)
