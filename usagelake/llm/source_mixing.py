"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to weight its
documents that meet the target, entropy balancing takes the one closest to
using every document once. Its solution is an exponential tilt: a document of
``size`` words is used at the rate ``exp(tilt * size)``, at most ``most``
times. The tilt solves a convex dual problem, one number per source, by
Newton steps that each aggregate over the documents.

Rates depend only on source and size, so all steps work on the counts of equal
sizes, which are exact and far fewer than the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored
from usagelake.operators.ordinal import global_ordinal

#: Documents of one source and size that are ranked in one group.
RANKED = 50_000

_MAX_STEPS, _TOLERANCE = 60, 1e-4


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """``source``, ``number`` (in code-point order from 0, null last), ``source_size`` and ``target`` words.

    The sources share all words by their weights, which repeat over the
    sources. A target stops at ``most`` times its source's size, and the
    others share the excess by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    numbered = global_ordinal(sources, [F.col("source").asc_nulls_last()], "number").withColumn("number", F.col("number") - 1)
    table = stored(numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))), "sources")
    limit = F.col("source_size") * float(most)
    level, full = 0.0, -1
    while True:
        capped = limit <= F.col("weight") * level
        found = table.agg(F.sum("source_size").alias("all"), F.sum(F.when(capped, limit)).alias("fixed"), F.sum(F.when(~capped, F.col("weight"))).alias("free"), F.count_if(capped).alias("full")).first()
        if found["full"] == full or not found["free"]:
            break
        level, full = (found["all"] - (found["fixed"] or 0.0)) / found["free"], found["full"]
    return table.select("source", "number", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def document_rates(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``number``, ``size``, ``documents`` and ``rate`` of each size class with words."""
    classes = stored(sizes.where("size > 0").join(targets, sizes["source"].eqNullSafe(targets["source"])).select("number", "size", "documents", "source_size", "target"), "size-classes")
    mean = F.sum(F.col("size") * F.col("documents")) / F.sum("documents")
    shortest = F.min("size")
    # At the lower bound every rate is at most target / size of the source, at the upper one it is ``most``.
    state = classes.groupBy("number").agg(
        F.first("target").alias("target"), mean.alias("mean"), F.lit(0.0).alias("tilt"),
        (F.least(F.ln(F.greatest(F.first("target"), F.lit(1e-6)) / F.first("source_size")), F.lit(0.0)) * mean / shortest).alias("low"),
        (F.ln(F.lit(float(most))) * mean / shortest).alias("high"),
    )
    state = stored(state, "tilts")
    power = F.col("tilt") * F.col("size") / F.col("mean")
    rate = F.least(F.exp(F.least(power, F.lit(50.0))), F.lit(float(most)))
    words = F.col("documents") * F.col("size")
    for _ in range(_MAX_STEPS):
        slope = F.when(rate < most, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = classes.select("number", "size", "documents").join(state, "number").groupBy("number", "target", "mean", "tilt", "low", "high").agg((F.sum(words * rate) - F.col("target")).alias("excess"), F.sum(slope).alias("slope"))
        low, high = F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low")), F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high"))
        near = F.abs("excess") <= _TOLERANCE * F.greatest("target", F.lit(1.0))
        step = F.col("tilt") - F.try_divide("excess", "slope")
        moved = F.when(near, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = stored(sums.select("number", "target", "mean", moved.alias("tilt"), low.alias("low"), high.alias("high"), near.alias("near")), "tilts")
        if not state.where("not near").limit(1).count():
            break
        state = state.drop("near")
    return classes.join(state.select("number", "mean", "tilt"), "number").select("number", "size", "documents", "target", rate.alias("rate"))


def class_copies(rates: DataFrame, most: int) -> DataFrame:
    """``number``, ``size``, ``documents`` and the whole ``copies`` that all documents of the class make together.

    Rates are added up from the longest documents to the shortest and rounded
    as they go, so the errors of neighbouring sizes cancel. One copy more or
    less of the size that fits best then evens out most of what remains.
    """
    running = F.sum(F.col("rate") * F.col("documents")).over(Window.partitionBy("number").orderBy(F.desc("size")))
    upto = F.floor(running + 0.5)
    rounded = rates.withColumn("upto", upto).withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(Window.partitionBy("number").orderBy(F.desc("size"))), F.lit(0)))
    rounded = stored(rounded.withColumn("copies", F.least("copies", F.col("documents") * most)), "rounded-copies")
    missing = rounded.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    room = F.when(F.col("missing") > 0, F.col("copies") < F.col("documents") * most).otherwise(F.col("copies") > 0)
    left = F.abs(F.abs("missing") - F.col("size"))
    chosen = rounded.join(missing, "number").where(room & (left < F.abs("missing"))).groupBy("number").agg(F.min(F.struct(left.alias("left"), "size", F.signum("missing").cast("long").alias("more"))).alias("best"))
    changed = chosen.select("number", "best.size", "best.more")
    return rounded.join(changed, ["number", "size"], "left").select("number", "size", "documents", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, weights: list[float], most: int = 3) -> DataFrame:
    """How often to use each document so that the sources meet their target weights.

    ``docs`` needs ``doc_id`` (unique), ``source`` and ``text``; other columns
    are ignored. A size is a number of words (runs of non-white-space; null
    texts have none). ``weights`` go to the sources in code-point order, null
    last, and repeat; together the mix has as many words as the documents.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of
    the source, in words), ``copies`` (0 to ``most``) and ``taken`` (size times
    copies). Texts without words are taken 0 times. Reruns give equal results.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(docs["doc_id"], docs["source"], docs["text"]).select("doc_id", "source", size.alias("size")), "document-sizes")
    sizes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("documents")), "source-sizes")
    targets = stored(source_targets(sizes, weights, most), "source-targets")
    copies = stored(class_copies(document_rates(sizes, targets, most), most), "class-copies")

    # A class gives each of its documents the same copies, and one more to those that rank first by hashed id.
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"]).join(copies, ["number", "size"], "left")
    extra = F.coalesce(F.col("copies") % F.col("documents"), F.lit(0))
    even, uneven = placed.where(extra == 0), placed.where(extra > 0).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / RANKED)))
    keys = ["number", "size", "group"]
    shares = uneven.groupBy(*keys, "documents", "copies").agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("number", "size").orderBy("group"))
    quota = F.floor(extra * upto / F.col("documents")) - F.floor(extra * (upto - F.col("rows")) / F.col("documents"))
    quotas = stored(shares.select(*keys, quota.alias("quota")), "copy-quotas")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    chosen = uneven.withColumn("rank", rank).join(quotas, keys).withColumn("more", (F.col("rank") <= F.col("quota")).cast("long")).drop("group", "rank", "quota")
    used = F.coalesce(F.floor(F.col("copies") / F.col("documents")) + F.col("more"), F.lit(0))
    return even.withColumn("more", F.lit(0).cast("long")).unionByName(chosen).select("doc_id", "source", "size", "source_size", F.col("target").cast("double").alias("target"), used.alias("copies"), (used * F.col("size")).alias("taken"))
