"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is f times its size takes each document f times on
average: floor(f) copies, and one more with probability f - floor(f). Those
probabilities are rounded in pairs. Of two documents one gives words to the
other, in a random direction that keeps both expectations, until one of them is
certain; the other goes on. So the words taken stay constant, and only the last
document of a source, which is rounded to the nearer side, makes a difference. Blocks of documents are rounded in parallel and
their residuals meet in the next level of a tree. Very large documents go first, and the
others' chances make up for what those take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import broadcast_if_small, checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
# Documents rounded in one row's fold; the tree has log(documents) / log(BLOCK) levels.
BLOCK = 128
# Documents above this share of their source's target are rounded before the others.
LARGE = 0.003


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``n_docs``, ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn. They share
    the words of all documents by weight, but none takes over MOST_COPIES times
    its own; the excess is shared by the others, so all of those take the same
    number of words per unit of weight. One row per source goes through one task.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    sources = sources.withColumn("weight", weight).withColumn("most", most)
    # By rising limit per unit of weight: the first source that the rest of the words doesn't fill sets the level.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    common = F.max("level").over(everything)
    return sources.select(
        "source", "source_size", "n_docs",
        F.least(F.col("most"), F.coalesce(common * F.col("weight"), F.col("most"))).alias("target"),
    )


def _chance(key: Column, seed: int) -> Column:
    """A reproducible number from 0 up to 1 for a key."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))


def _settle_pair(state: Column, b: Column, seed: int) -> Column:
    """Move words between the open document and ``b`` until one of them is certain."""
    a = state["open"]
    rise = F.least((1 - a["p"]) * a["words"], b["p"] * b["words"])  # a gains, b loses
    fall = F.least(a["p"] * a["words"], (1 - b["p"]) * b["words"])
    gains = _chance(b["item"], seed) < F.coalesce(fall / F.nullif(rise + fall, F.lit(0.0)), F.lit(0.0))
    a_done = F.when(gains, rise == (1 - a["p"]) * a["words"]).otherwise(fall == a["p"] * a["words"])
    moved = F.when(gains, rise).otherwise(-fall)
    still = F.when(
        a_done, F.struct(b["item"].alias("item"), b["words"].alias("words"), (b["p"] - moved / b["words"]).alias("p"))
    ).otherwise(F.struct(a["item"].alias("item"), a["words"].alias("words"), (a["p"] + moved / a["words"]).alias("p")))
    sure = F.struct(F.when(a_done, a["item"]).otherwise(b["item"]).alias("item"), (a_done == gains).alias("up"))
    return F.when(a.isNull(), F.struct(b.alias("open"), state["done"].alias("done"))).otherwise(
        F.struct(still.alias("open"), F.concat(state["done"], F.array(sure)).alias("done"))
    )


def round_copies(items: DataFrame, seed: int = 0) -> DataFrame:
    """Round the chance ``p`` of each item: ``item``, ``up``.

    ``items`` has ``source``, ``item`` (unique), ``words`` > 0, 0 < ``p`` < 1 and
    ``blocks``, the number of first-level blocks of the source.
    """
    member, one = "struct<item:bigint,words:double,p:double>", "array<struct<item:bigint,up:boolean>>"
    most = items.agg(F.max("blocks")).first()[0] or 0
    left = items.select(
        "source", "blocks", F.pmod(F.xxhash64("item", F.lit(seed)), F.col("blocks")).alias("block"),
        F.struct("item", F.col("words").cast("double").alias("words"), "p").cast(member).alias("one"),
    )
    rounded, level = None, 0
    while most:
        level += 1
        start = F.struct(F.lit(None).cast(member).alias("open"), F.array().cast(one).alias("done"))
        # Long documents first: what is left open at the end is a short one.
        members = F.array_sort(F.collect_list("one"), lambda a, b: F.when(a["words"] != b["words"], F.signum(b["words"] - a["words"])).otherwise(F.when(a["item"] < b["item"], -1).when(a["item"] > b["item"], 1).otherwise(0)).cast("int"))
        folded = left.groupBy("source", "blocks", "block").agg(members.alias("members")).select(
            "source", "blocks", "block", F.aggregate("members", start, lambda s, b: _settle_pair(s, b, seed + level)).alias("state")
        ).checkpoint()
        sure = folded.select(F.explode("state.done").alias("s")).select("s.item", "s.up")
        rounded = sure if rounded is None else rounded.unionAll(sure)
        if most == 1:
            last = folded.select(F.col("state.open.item").alias("item"), (F.col("state.open.p") >= 0.5).alias("up"))
            return rounded.unionAll(last)
        most = -(-most // BLOCK)
        blocks = F.ceil(F.col("blocks") / BLOCK)
        left = folded.select("source", blocks.alias("blocks"), F.pmod("block", blocks).alias("block"), F.col("state.open").alias("one"))
    return items.select("item", F.lit(False).alias("up"))


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``item`` (a hash of the next three), ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (``copies * size``), one row per row of ``docs``. Rows
    that repeat id, source and size are taken equally often. Null texts and texts
    without words have size 0 and as many copies as their source's whole part.
    The same rows and seed give the same mix on any cluster.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", _words().alias("size"))
    sized = sized.withColumn("item", F.xxhash64("doc_id", "source", "size")).checkpoint()
    targets = source_targets(sized, weights).checkpoint()
    times = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    whole = F.floor(times + 1e-9)
    targets = targets.withColumns({"whole": whole, "p": F.greatest(times - whole, F.lit(0.0)), "blocks": F.ceil(F.col("n_docs") / BLOCK)})
    targets = broadcast_if_small(targets)
    by_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    once = sized.filter("size > 0").groupBy("source", "item").agg(F.sum("size").alias("words"))
    items = once.alias("s").join(targets.filter("p > 1e-9").alias("t"), by_source).select(
        "s.source", "s.item", "s.words", "t.p", "t.blocks", (F.col("s.words") > F.col("t.target") * LARGE).alias("large")
    ).checkpoint()
    large = round_copies(items.filter("large").drop("large"), seed).filter("up").select("item").checkpoint()
    # The others make up for what the large documents take above or below their share.
    sums = items.join(large.withColumn("up", F.lit(True)), "item", "left").groupBy("source").agg(
        F.sum(F.col("words") * F.col("p")).alias("wanted"), F.sum(F.when(F.col("up"), F.col("words")).otherwise(0)).alias("got"),
        F.sum(F.when(~F.col("large"), F.col("words"))).alias("rest"),
    )
    chance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("wanted") - F.col("got")) / F.col("rest")))
    sums = broadcast_if_small(sums.select("source", chance.alias("p")).checkpoint())
    small = items.filter("NOT large").drop("p").alias("s").join(sums.alias("t"), by_source).select(
        "s.source", "s.item", "s.words", "s.blocks", "t.p"
    ).checkpoint()
    rounded = round_copies(small.filter("p > 1e-9 AND p < 1 - 1e-9"), seed + 1000).filter("up").select("item")
    sure = small.filter("p >= 1 - 1e-9").select("item")
    extra = large.unionAll(rounded).unionAll(sure).withColumn("extra", F.lit(1)).checkpoint()
    out = sized.join(extra, "item", "left").alias("s")
    out = out.join(targets.alias("t"), by_source)
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return out.select("item", "doc_id", "s.source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))



def take_mixture(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each row as often as ``mix_sources`` takes it."""
    taken = mix_sources(docs, weights, seed).filter("copies > 0").groupBy(F.col("item").alias("_item")).agg(F.max("copies").alias("_copies"))
    item = F.xxhash64(F.col("doc_id").cast("long"), "source", _words())
    rows = docs.withColumn("_item", item).join(taken, "_item")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_item", "_copies", "_copy")
