"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a target number of words.  Dividing it by the source's size
gives how often its documents should be taken, say 1.37 times.  The whole part is
certain; the fraction is rounded by the pivotal method: two documents compete, and
probability moves from one to the other until one is decided (taken once more, or
not).  The other goes on with what is left.  Expected counts stay exact, and since
documents of like size compete, a source's words stay close to its target.

The competition runs as a tree.  Documents are dealt into small groups; each group
leaves one document undecided at most, and these meet in groups of the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.llm.text import uniform, words
from fieldkit.session import materialize

GROUP_BITS = 6  # groups of about 64 documents


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from rows of ``source`` and ``size``.

    Sources take the weights in turn, in code-point order with null last.  None gets
    over ``max_repeats`` times its size; what it can't use goes to the others by weight.
    The windows over all sources see one row for each source."""
    everyone = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumns({"weight": weight, "most": max_repeats * F.col("source_size")})
    # Filling up in order of most / weight: while a source fills, the share of each
    # unit of weight rises, so the highest share seen is the final one.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    words_wanted = min(budget, max_repeats) * F.sum("source_size").over(everyone)
    sources = sources.withColumn("share", (words_wanted - used) / weight_left)
    return sources.withColumn("target", F.least("most", F.max("share").over(everyone) * F.col("weight"))).select(
        "source", "source_size", "target")


def _compete(group: Column, seed: int) -> Column:
    """Struct of ``left`` (one document with its remaining probability) and ``done``."""

    def meet(state: Column, b: Column) -> Column:
        a = state["left"]
        total, luck = a["p"] + b["p"], uniform(a["id"], b["id"], a["size"], b["size"], F.lit(seed))
        a_goes_on = F.when(total < 1, luck * total < a["p"]).otherwise(luck * (2 - total) >= 1 - b["p"])
        rest = F.when(total < 1, total).otherwise(total - 1)
        left = F.when(a_goes_on, a).otherwise(b)
        out = F.when(a_goes_on, b).otherwise(a)
        decided = F.struct(out["id"].alias("id"), out["size"].alias("size"), F.when(total < 1, 0).otherwise(1).alias("extra"))
        return F.struct(
            F.struct(left["rank"].alias("rank"), left["id"].alias("id"), left["size"].alias("size"), rest.alias("p")).alias("left"),
            F.concat(state["done"], F.array(decided)).alias("done"))

    none = F.filter(F.transform(group, lambda x: F.struct(x["id"].alias("id"), x["size"].alias("size"), F.lit(0).alias("extra"))), lambda x: F.lit(False))
    return F.aggregate(F.slice(group, 2, F.size(group)), F.struct(group[0].alias("left"), none.alias("done")), meet)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_repeats: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row for each document: ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` (how often the mix takes it) and ``taken`` = copies * size.

    ``budget`` is the size of the mix as a share of all words.  Choices depend on ids,
    sizes and the seed alone, so another run agrees.  Null sources form one source.
    Documents without words take no part and have no copies."""
    sizes = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words(F.col(text_col))).cast("long").alias("size"))
        .withColumn("kind", F.floor(4 * F.log2(F.greatest(F.col("size"), F.lit(1)))).cast("int")), "mix-sizes")
    kinds = sizes.groupBy("source", "kind").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    targets = source_targets(kinds, weights, budget, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_repeats))).otherwise(0.0)
    groups = F.ceil(F.col("n") / (1 << GROUP_BITS))
    largest_first = Window.partitionBy("source").orderBy(F.desc("kind"))
    plan = materialize(kinds.select("source", "kind", "n").join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumns({
            "ratio": ratio, "groups": groups, "first_group": F.sum(groups).over(largest_first) - groups})
        .withColumns({"whole": F.floor(F.col("ratio") + 1e-9), "source_key": F.xxhash64("source")})
        .withColumn("p", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0))).drop("of", "n"), "mix-plan")
    placed = sizes.join(plan.withColumnsRenamed({"source": "of", "kind": "of_kind"}),
                        F.col("source").eqNullSafe(F.col("of")) & (F.col("kind") == F.col("of_kind")))
    of_source = ["source", "source_size", "target", "whole"]
    in_play = (F.col("size") > 0) & (F.col("p") > 1e-9)
    sure = placed.where(~in_play).select("id", "size", F.lit(0).alias("extra"), *of_source)
    rank = F.struct((-F.col("size")).alias("by_size"), F.xxhash64("id", F.lit(seed)).alias("luck"))
    playing = placed.where(in_play).select(*of_source, (F.col("first_group") + F.pmod(F.xxhash64("id", F.lit(seed)), "groups")).alias("node"),
                                           F.struct(rank.alias("rank"), "id", "size", "p").alias("item"))
    most = plan.agg(F.max(F.col("first_group") + F.col("groups"))).first()[0] or 0
    results = [sure]
    while True:
        level = materialize(playing.groupBy(*of_source, "node").agg(F.sort_array(F.collect_list("item")).alias("group"))
                            .select(*of_source, "node", _compete(F.col("group"), seed).alias("c")).select(*of_source, "node", "c.*"), "mix-level")
        results.append(level.select(F.explode("done").alias("d"), *of_source).select("d.*", *of_source))
        if most <= 1:
            break
        most = (most >> GROUP_BITS) + 1 if most > 1 << GROUP_BITS else 1
        playing = level.select(*of_source, F.shiftright("node", GROUP_BITS).alias("node"), F.col("left").alias("item"))
    last = F.when(uniform(F.col("left.id"), F.lit(seed + 1)) < F.col("left.p"), 1).otherwise(0)
    results.append(level.select("left.id", "left.size", last.alias("extra"), *of_source))
    mixed = results[0]
    for part in results[1:]:
        mixed = mixed.unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0).cast("long")
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
                        copies.alias("copies"), F.col("source").alias(source_col))


def take_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document's row, as often as ``mix_sources`` takes it.

    Ids that repeat in the input are each taken as often as the first of them."""
    chosen = mix_sources(docs, id_col=id_col, **options).where("copies > 0").groupBy(F.col(id_col).alias("_mix_id")).agg(F.max("copies").alias("_mix_copies"))
    rows = docs.select(F.struct("*").alias("doc")).join(chosen, F.col(f"doc.{id_col}").eqNullSafe(F.col("_mix_id")))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("_mix_copies").cast("int")))).select("doc.*")
