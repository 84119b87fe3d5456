"""Mixing sources by temperature.

A source's weight is its share of all tokens to the power of an exponent: 1 keeps the shares, 0 makes
all sources equal. The exponent is the largest that reaches a target entropy, raised where needed until no
source is repeated more often than allowed. The budget is the least for which every document is used
once. A source then runs through whole permutations of its documents, and ends with the first part of
one more, cut where its budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tables import saved
from catalink.llm.token_counts import token_count

BLOCK_TOKENS = 1_000_000


def exponent(sources: DataFrame, entropy: float, max_repeats: float) -> float:
    """The exponent for sources of ``size`` tokens (over 0).

    ``entropy`` is a share of the highest possible one, that of equal weights. Each step evaluates 15 exponents in
    one pass over the sources, which narrows the interval as four bisections would.
    """
    most, least, n = sources.agg(F.max("size"), F.min("size"), F.count("*")).first()
    if n < 2 or most == least:
        return 1.0
    share = F.col("size") / F.lit(float(most))
    low, high = 0.0, 1.0
    for _ in range(6):
        tried = [low + (high - low) * i / 16 for i in range(1, 16)]
        sums = sources.agg(*[x for a in tried for x in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]).first()
        reached = [
            a for a, z, zl in zip(tried, sums[::2], sums[1::2]) if math.log(z) - a * zl / z >= entropy * math.log(n)
        ]  # the entropy falls as the exponent grows
        low, high = (reached[-1] if reached else low), next((a for a in tried if a not in reached), high)
    return max(low, 1 - math.log(max_repeats) / math.log(most / least), 0.0)


def _place(id: str, epoch: Column) -> Column:
    """A document's place in a permutation, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id), epoch), 11) / F.lit(float(2**53))


def source_plan(sizes: DataFrame, entropy: float, max_repeats: float, id: str = "doc_id") -> DataFrame:
    """Per source: ``size``, ``weight``, ``repeats`` (1 or more), and ``cut``: up to which place its last, partial
    permutation is used. ``sizes`` has ``id``, ``source`` and ``n_tokens``."""
    totals = saved(sizes.groupBy("source").agg(F.sum("n_tokens").alias("size")), "sources")
    filled = totals.where("size > 0")
    power = exponent(filled, entropy, max_repeats)
    raised = F.pow(F.col("size").cast("double"), F.lit(power))
    most, norm = filled.agg(F.max("size"), F.sum(raised)).first()
    repeats = F.when(F.col("size") > 0, F.least(F.pow(F.lit(float(most or 1)) / F.col("size"), F.lit(1 - power)), F.lit(float(max_repeats)))).otherwise(1.0)
    plan = totals.select("source", "size", (F.when(F.col("size") > 0, raised).otherwise(0.0) / F.lit(norm or 1.0)).alias("weight"), repeats.alias("repeats"))
    # The cut: sum blocks of places first, then only the block in which the budget runs out.
    part = plan.select("source", "repeats", ((F.col("repeats") % 1) * F.col("size")).alias("budget"), F.ceil(F.col("size") / BLOCK_TOKENS).alias("blocks"))
    placed = sizes.join(part.where("budget > 0"), "source").withColumn("place", _place(id, F.floor("repeats")))
    placed = placed.withColumn("block", F.floor(F.col("place") * F.col("blocks"))).select("source", "block", "place", "n_tokens", "budget")
    by_block = placed.groupBy("source", "budget", "block").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("block")) - F.col("size")
    last = by_block.withColumn("before", before).where("before <= budget AND before + size > budget").select("source", "block", "before")
    spent = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("source", "block").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    cut = placed.join(last, ["source", "block"]).withColumn("spent", spent).where("spent > budget").groupBy("source").agg(F.min("place").alias("cut"))
    return saved(plan.join(cut, "source", "left").fillna(0.0, ["cut"]), "mixture")


def mixed(
    docs: DataFrame, model_file: str, id: str = "doc_id", text: str = "text", source: str = "source",
    entropy: float = 0.95, max_repeats: float = 2.0,
) -> DataFrame:
    """``docs`` mixed to target weights: each row once for every time it is used.

    Adds ``epoch``, the permutation from 0, and ``position``, from 0 to 1: sorted by it, the sources are spread evenly.
    Every row is used at least once; a row without text too, and rows without a source form one. Rows that share an
    id share their place. An empty table gives an empty result. Columns of the two names are replaced.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = saved(docs.select(id, name.alias("source"), token_count(F.col(text), model_file).alias("n_tokens")), "sizes")
    plan = source_plan(sizes, entropy, max_repeats, id).select(F.col("source").alias("_source"), F.col("repeats").alias("_repeats"), F.col("cut").alias("_cut"))
    kept = [c for c in docs.columns if c not in ("epoch", "position")]
    used = docs.select(*kept, name.alias("_name")).join(plan, F.col("_name") == F.col("_source"))
    used = used.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor("_repeats").cast("int")))).withColumn("_place", _place(id, F.col("epoch").cast("bigint")))
    used = used.where((F.col("epoch") < F.floor("_repeats")) | (F.col("_place") < F.col("_cut")))
    return used.select(*kept, "epoch", F.least((F.col("epoch") + F.col("_place")) / F.col("_repeats"), F.lit(1.0)).alias("position"))
