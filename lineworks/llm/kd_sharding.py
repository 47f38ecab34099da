"""Shards of equal size by a k-d tree over document metadata.

Every node is split at the weighted median of its widest metadata dimension, with
bytes as weights, until a leaf holds the target size. Shards then hold similar
documents (one source, one language, one range of ids), which helps readers that
filter on metadata. All nodes of a level are split together, by histograms that
narrow down on the median; documents move only as narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint_root

# Bits of a coordinate, of the tie-break behind it, and of one histogram.
_BITS, _STEP = 24, 12


def text_coordinate(text: Column) -> Column:
    """A number that orders strings by their first six bytes; null is lowest."""
    start = F.rpad(F.hex(F.substring(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def kd_shards(points: DataFrame, dimensions: list[str], n_shards: int) -> DataFrame:
    """``points`` with ``shard``, from 0 to ``n_shards - 1``, of nearly equal total ``size``.

    ``points`` is a narrow table with ``size``, ``tie`` (a hash of the row's key)
    and the numeric ``dimensions``; null coordinates count as 0. Documents with the
    same coordinate are divided by ``tie``, so one large source or one length that
    very many documents share is still split. Rows equal in all of these stay
    together. A shard is off its share by about one document per level of the tree.
    """
    checkpoint_root(points.sparkSession)
    rows = points.withColumns({"_first": F.lit(0), "_leaves": F.lit(n_shards)} | {d: F.coalesce(F.col(d).cast("double"), F.lit(0.0)) for d in dimensions})
    span = rows.agg(*(F.greatest(F.max(d) - F.min(d), F.lit(1e-9)).alias(d) for d in dimensions)).first()
    leaves = n_shards
    while leaves > 1:
        leaves -= leaves // 2
        rows = rows.checkpoint()
        # A level has fewer nodes than there are shards.
        rows = _split(rows, dimensions, {d: span[d] or 1.0 for d in dimensions}, few_nodes=n_shards <= BROADCAST_ROW_LIMIT)
    return rows.withColumnRenamed("_first", "shard").drop("_leaves")


def _split(rows: DataFrame, dimensions: list[str], span: dict[str, float], few_nodes: bool) -> DataFrame:
    """Split every node with more than one leaf in two; ``few_nodes`` can be broadcast."""
    sent = F.broadcast if few_nodes else lambda nodes: nodes
    low, high = (F.array(*(f(d) for d in dimensions)) for f in (F.min, F.max))
    nodes = rows.filter("_leaves > 1").groupBy("_first", "_leaves").agg(low.alias("low"), high.alias("high"), F.sum("size").alias("bytes"))
    widths = F.array(*((F.col("high")[i] - F.col("low")[i]) / F.lit(span[d]) for i, d in enumerate(dimensions)))
    nodes = nodes.withColumn("widest", F.array_position(widths, F.array_max(widths)).cast("int"))
    nodes = nodes.select(
        "_first", "widest", F.element_at("low", F.col("widest")).alias("low"), F.element_at("high", F.col("widest")).alias("high"),
        (F.col("bytes") * F.floor(F.col("_leaves") / 2) / F.col("_leaves")).alias("need"),
    )
    nodes = nodes.checkpoint()
    at = (F.element_at(F.array(*dimensions), F.col("widest")) - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-9))
    key = F.shiftleft(F.floor(at * ((1 << _BITS) - 1)).cast("long"), _BITS) + F.shiftrightunsigned(F.col("tie"), 64 - _BITS)
    keyed = rows.join(sent(nodes.select("_first", "widest", "low", "high")), "_first").select("_first", "size", key.alias("key"))
    keyed = keyed.groupBy("_first", "key").agg(F.sum("size").alias("size")).checkpoint()
    # Narrow down on the key where the bytes to the left reach what the left side needs.
    cuts = nodes.select("_first", "need", F.lit(0).cast("long").alias("prefix"))
    running = Window.partitionBy("_first").orderBy("prefix")
    for shift in range(2 * _BITS - _STEP, -1, -_STEP):
        bins = keyed.join(sent(cuts), "_first").filter(F.shiftright("key", shift + _STEP) == F.col("prefix"))
        bins = bins.groupBy("_first", "need", F.shiftright("key", shift).alias("prefix")).agg(F.sum("size").alias("own"))
        bins = bins.withColumn("reached", F.sum("own").over(running)).withColumn("last", F.lead("prefix").over(running).isNull())
        reached = bins.filter((F.col("reached") >= F.col("need")) | F.col("last")).groupBy("_first").agg(
            F.min_by(F.struct("need", "reached", "own", "prefix"), "prefix").alias("b")
        )
        cuts = reached.select("_first", (F.col("b.need") - F.col("b.reached") + F.col("b.own")).alias("need"), "b.prefix", "b.own")
    # The document on the border goes where it leaves the smaller error.
    cut = F.col("prefix") - F.when(F.col("need") * 2 < F.col("own"), 1).otherwise(0)
    cuts = sent(nodes.drop("need").join(cuts.select("_first", cut.alias("cut")), "_first").checkpoint())
    left = F.floor(F.col("_leaves") / 2).cast("int")
    goes_left = key <= F.col("cut")
    whole = F.col("cut").isNull()
    return rows.join(cuts, "_first", "left").withColumns({
        "_first": F.when(whole | goes_left, F.col("_first")).otherwise(F.col("_first") + left),
        "_leaves": F.when(whole, F.col("_leaves")).when(goes_left, left).otherwise(F.col("_leaves") - left),
    }).drop("widest", "low", "high", "cut")


def number_within(rows: DataFrame, group: str, key: str, into: str, block: int = 20_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in an order that ``key`` (a hash) fixes.

    Rows are numbered in blocks of about ``block`` by key range, and the blocks'
    sizes give where each begins, so no task sees a whole group. ``rows`` must
    come from a checkpoint or a table if rows share a key.
    """
    blocks = max(1, -(-rows.count() // block))
    cut = F.floor(F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53)) * blocks)
    rows = rows.withColumn("_block", cut)
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_block").count()
    sizes = sizes.select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(key))
    return rows.withColumn("_place", place).join(broadcast_if_small(sizes), [group, "_block"]).withColumn(
        into, F.col("_before") + F.col("_place") - 1
    ).drop("_block", "_before", "_place")


def _tie() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def document_points(docs: DataFrame) -> DataFrame:
    """Size, checksum and metadata coordinates of documents; null texts have size 1."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), text_coordinate(F.col("source")).alias("by_source"),
        text_coordinate(F.col("lang")).alias("by_lang"), F.log1p(F.octet_length(text)).alias("by_length"),
        F.col("doc_id").cast("double").alias("by_id"), _tie().alias("tie"),
    )


DIMENSIONS = ["by_source", "by_lang", "by_length", "by_id"]


def place_documents(docs: DataFrame, n_shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """The points of ``document_points`` with their ``shard``.

    Without ``n_shards`` there are as many shards as keep each at ``target_bytes``
    or less on average.
    """
    checkpoint_root(docs.sparkSession)
    points = document_points(docs).checkpoint()
    if n_shards is None:
        n_shards = max(1, -(-(points.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    return kd_shards(points, DIMENSIONS, n_shards).checkpoint()


def shard_documents(docs: DataFrame, n_shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Shard of each document and its number there, from 0: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``."""
    placed = place_documents(docs, n_shards, target_bytes)
    return number_within(placed, "shard", "tie", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def with_shards(docs: DataFrame, n_shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """``docs`` with a column ``shard``, by which a writer can partition; a column of that name is replaced."""
    # Rows with one key are in one shard, so the join adds no rows.
    shards = place_documents(docs, n_shards, target_bytes).groupBy(F.col("tie").alias("_tie")).agg(F.min("shard").alias("_shard"))
    return docs.withColumn("_tie", _tie()).join(shards, "_tie").withColumn("shard", F.col("_shard")).drop("_tie", "_shard")
