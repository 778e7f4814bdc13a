"""Mix documents of several sources towards given weights, in Spark's own expressions.

The mix is as large as the input. Each source gets its share by weight, at most ``max_repeats`` times
its own size; what it can't take is shared out again among the others. A source's documents are put in
a random but repeatable order, gone through as often as its target asks, and cut into blocks of equal
size. A splitting tree then deals the blocks to output shards: at every node the blocks are halved at
random, so each half's number of blocks per source follows the multivariate hypergeometric law, while
the totals stay exact. Each shard takes its number of blocks from each source, none of them twice, and
its documents are shuffled among themselves.

All choices are hashes of ``doc_id`` and text, so a rerun gives the same mix. A null source is a source of
its own, the last in order. Null and empty texts have size 0. Rows with a null or repeated ``doc_id`` are
documents of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.groups import BROADCAST_GROUPS, placed
from kpiforge.sources.storage import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: The tree has this many levels, for 2**LEVELS shards.
LEVELS = 4
BLOCKS_PER_SHARD = 64
#: Parts of a source whose sizes are added up before single documents are placed.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target``: words that each source gives to the mix.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last, weigh ``weights`` in
    turn. The level at which ``weight * level`` adds up to all words, with full sources at their limit,
    is found in one pass over the sources in the order in which they fill up."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(ordered) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_repeats))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def shard_quotas(targets: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """``source``, ``blocks`` (their number) and ``ends``: for each shard, the number of the source's
    blocks that it and the shards before it take."""
    total = F.sum("target").over(Window.partitionBy())
    blocks = F.greatest(F.lit(1), F.round(F.col("target") / total * (BLOCKS_PER_SHARD << levels))).cast("int")
    quotas = targets.where("target > 0").select("source", blocks.alias("blocks"))
    dealt = quotas.select("source", F.explode(F.sequence(F.lit(1), "blocks")).alias("block")).withColumn("node", F.lit(0))
    for level in range(levels):
        order = F.xxhash64(F.lit(seed), F.lit(level), "source", "block")
        rank = F.row_number().over(Window.partitionBy("node").orderBy(order, "source", "block"))
        dealt = (dealt.withColumns({"rank": rank, "all": F.count("*").over(Window.partitionBy("node"))})
                 .withColumn("node", 2 * F.col("node") + (2 * F.col("rank") > F.col("all")).cast("int")))
    # The sources' blocks don't differ before they are drawn; only how many go to each shard matters.
    per_shard = [F.count_if(F.col("node") <= shard).alias(f"_{shard}") for shard in range(1 << levels)]
    return (dealt.groupBy("source").agg(F.count("*").cast("int").alias("blocks"), *per_shard)
            .select("source", "blocks", F.array(*[f"_{shard}" for shard in range(1 << levels)]).alias("ends")))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """Where each document of ``docs`` (``doc_id``, ``text``, ``source``) goes: ``doc_id``, ``size`` in
    words, ``source_size``, ``target`` and ``places``, an array with the ``shard`` and the random
    ``place`` in it of every copy that the mix takes (empty when it takes none)."""
    return _plan(docs.withColumn("_row", F.monotonically_increasing_id()), weights, max_repeats, levels, seed).drop("_row")


def _plan(rows: DataFrame, weights: Sequence[float], max_repeats: int, levels: int, seed: int) -> DataFrame:
    """The same with the ``_row`` of each document."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = materialize(rows.select("_row", "doc_id", "source", words.alias("size"), order.alias("order"),
                                    F.pmod(order, F.lit(PARTS)).alias("part")))
    targets = materialize(source_targets(sizes, weights, max_repeats))
    few = targets.count() <= BROADCAST_GROUPS
    quotas = shard_quotas(targets, levels, seed).withColumnRenamed("source", "_source")
    sources = targets.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "blocks", "ends")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
              .select(F.col("source").alias("_of"), F.col("part").alias("_part"),
                      F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("part") == F.col("_part")))
              .join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("_source"))))
    # Middle of the document in the first run through its source; later runs follow at equal distance.
    middle = F.col("start") + F.col("within") + F.col("size") / 2
    runs = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda run: middle + run * F.col("source_size"))
    places = F.transform(
        F.filter(runs, lambda at: at < F.col("target")),
        lambda at, run: F.struct(
            F.size(F.filter("ends", lambda end: end <= F.floor(at / F.col("target") * F.col("blocks")))).alias("shard"),
            F.xxhash64(F.lit(seed + 1), "order", "within", run).alias("place")))
    return placed.select("_row", "doc_id", "size", "source_size", "target", places.alias("places"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """The mix itself: the documents with all their columns, each as often as it is taken, in shards
    one after the other and shuffled within each."""
    rows = placed(docs)
    copies = (_plan(rows.select("_row", "doc.doc_id", "doc.text", "doc.source"), weights, max_repeats, levels, seed)
              .select("_row", F.explode("places").alias("place")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["place.shard", "place.place"]
    return rows.join(copies, "_row").repartitionByRange(parts, *order).sortWithinPartitions(*order).select("doc.*")
