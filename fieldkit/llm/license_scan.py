"""Find licence notices in texts by comparing them with templates.

Passages and templates are normalised alike and compared by the Dice coefficient
over their sets of word bigrams.  Dice can only reach the threshold if the two sets
are of similar size, so a passage meets only the templates within those bounds.

A notice may also stand inside a longer line.  A run of words that reaches the threshold
lacks at most a fixed share of the template's bigrams, so it holds one of any slightly larger
choice of them.  Where one of these occurs, the words around it are compared, too.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.text import bind

# Notices as authors put them into files, by SPDX id.  Those in "-header" stand at the top of source
# files, and those in "-text" open the full text of a licence.  The full texts of MIT, BSD and ISC
# are found by their grants.  Other licences are not covered.
TEMPLATES = {
    "AGPL-3.0-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "AGPL-3.0-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "Apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD-clauses": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "CC0-1.0-text": "Creative Commons Legal Code CC0 1.0 Universal",
    "GPL-2.0-header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-2.0-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-3.0-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1-header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MIT": "Released under the MIT License.",
    "MIT-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0-text": 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity',
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GAP = r"[^\p{L}\p{N}]+"


def _bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words in lower case; words are runs of letters and digits."""
    tokens = F.array_remove(F.split(F.lower(text), _GAP), "")
    return bind(tokens, lambda w: F.array_distinct(F.transform(
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", F.get(w, i), x))))


def _in_running_text(text: Column, sized: list[tuple[str, list[str]]], min_dice: float) -> Column:
    """Matches of about a template's length around the bigrams that tell of it."""
    signs = {}
    for name, b in sized:
        # With c bigrams in common, 2c >= t (c + |B|), so at most |B| - c of the template's are missing.
        missing = int(len(b) * (1 - min_dice / (2 - min_dice)) + 1e-9)
        signs[name] = sorted(range(len(b)), key=lambda i, b=b: (-len(b[i]), i))[:missing + 1]
    seldom = sorted({b[i] for name, b in sized for i in signs[name]})
    telling, none = F.array(*map(F.lit, seldom)), F.array().cast("array<struct<dice:double,id:string,passage:string>>")
    # Most texts have none of these bigrams, and one pass tells.  Grouping by first letter keeps it short.
    by_letter = "|".join(f"{letter}(?:{'|'.join(x[1:].replace(' ', _GAP) for x in group)})" for letter, group in groupby(seldom, lambda x: x[0]))
    worth_it = F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{by_letter})(?![\p{{L}}\p{{N}}])")

    def around(words: Column) -> Column:
        plain = F.transform(words, lambda w: F.lower(F.regexp_extract(w, r"^[\p{L}\p{N}]+", 0)))
        pairs = bind(plain, lambda w: F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", F.get(w, i), x)))
        return bind(pairs, lambda p: bind(F.array_intersect(p, telling), lambda seen: bind(
            F.filter(F.transform(p, lambda x, i: F.struct(x.alias("pair"), i.alias("at"))), lambda x: F.array_contains(seen, x["pair"])),
            lambda hits: F.flatten(F.array(*(matches(words, p, seen, hits, name, b) for name, b in sized))))))

    def matches(words: Column, pairs: Column, seen: Column, hits: Column, name: str, b: list[str]) -> Column:
        own, places, template = F.array(*(F.lit(b[i]) for i in signs[name])), F.array(*map(F.lit, signs[name])), F.array(*map(F.lit, b))
        starts = F.array_distinct(F.transform(F.filter(hits, lambda h: F.array_contains(own, h["pair"])),
                                              lambda h: F.greatest(h["at"] - F.get(places, (F.array_position(own, h["pair"]) - 1).cast("int")), F.lit(0))))

        def compare(at: Column, n: int) -> Column:
            return bind(F.array_distinct(F.slice(pairs, at + 1, n)), lambda w: F.struct(
                (2 * F.size(F.array_intersect(w, template)) / (F.size(w) + len(b))).alias("dice"), F.lit(name).alias("id"),
                F.regexp_replace(F.array_join(F.slice(words, at + 1, n + 1), ""), r"[^\p{L}\p{N}]+$", "").alias("passage")))

        lengths = sorted({len(b), len(b) + len(b) // 4})
        return F.when(F.arrays_overlap(seen, own), F.flatten(F.transform(starts, lambda at: F.array(*(compare(at, n) for n in lengths))))).otherwise(none)

    found = bind(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)), around)
    return F.when(worth_it, F.filter(found, lambda m: m["dice"] >= min_dice)).otherwise(none)


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, min_dice: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``licenses``, every template found in it with its best
    ``dice`` and the ``passage`` that gave it, and ``license``, the best of all (null if none).

    Passages are the lines, the paragraphs between blank lines, the whole text, and runs of
    words of about a template's length.
    Null and empty texts hold none.  Equal scores go to the first id in order."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(k, v) for k, v in templates.items()], "id string, text string")
    sized = [(r["id"], r["b"]) for r in known.select("id", _bigrams(F.col("text")).alias("b")).collect() if r["b"]]
    # |A| and |B| allow a Dice of t only if t / (2 - t) <= |A| / |B| <= (2 - t) / t.
    low, high = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    least, most = min((len(b) * low for _, b in sized), default=1), max((len(b) * high for _, b in sized), default=0)

    def best_match(passage: Column) -> Column:
        def against(pairs: Column) -> Column:
            return F.array(*(F.when(
                F.size(pairs).between(len(b) * low, len(b) * high),
                F.struct((2 * F.size(F.array_intersect(pairs, F.array(*map(F.lit, b)))) / (F.size(pairs) + len(b))).alias("dice"), F.lit(name).alias("id"), passage.alias("passage")))
                for name, b in sized))
        return bind(_bigrams(passage), against)

    text = F.coalesce(F.col(text_col), F.lit(""))
    passages = F.array_distinct(F.concat(F.split(text, r"\r?\n"), F.split(text, r"\n\s*\n"), F.array(text)))
    # A bigram takes at least four characters of text, and a set of n bigrams n + 1 words, so
    # much shorter passages are out before they are cut into words.
    passages = F.filter(passages, lambda p: F.length(p) >= int(2 * least))
    # Words may repeat, so a long passage can have few bigrams; only the distinct count is bounded.
    found = F.flatten(F.transform(passages, best_match)) if sized else F.array().cast("array<struct<dice:double,id:string,passage:string>>")
    found = F.filter(found, lambda m: m["dice"] >= min_dice)
    if sized:
        # A notice that is only part of a longer one, found at least as well, does not count.
        found = bind(found, lambda lines: bind(_in_running_text(text, sized, min_dice), lambda runs: F.concat(lines, F.filter(
            runs, lambda r: ~F.exists(F.concat(lines, runs), lambda m: (m["id"] != r["id"]) & (m["dice"] >= r["dice"]) & (F.length(m["passage"]) > F.length(r["passage"])) & F.contains(m["passage"], r["passage"]))))))
    in_order = F.array_sort(found, lambda a, b: F.when(a["dice"] != b["dice"], F.when(a["dice"] > b["dice"], -1).otherwise(1)).when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0))
    first_of_each = bind(in_order, lambda ms: F.filter(ms, lambda m, i: F.array_position(F.transform(ms, lambda x: x["id"]), m["id"]) == i + 1))
    return docs.select(F.col(id_col), first_of_each.alias("licenses")).select(
        id_col, F.get("licenses", F.lit(0))["id"].alias("license"), F.get("licenses", F.lit(0))["dice"].alias("dice"), "licenses")
