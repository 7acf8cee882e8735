"""Interleave sources by target weights with proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of about equal size. With ``n`` of every
``period`` slots due to a source, its block j (from 0) is released at slot
``floor(j * period / n)`` and due by slot ``ceil((j + 1) * period / n)``. Each
slot takes the released block with the earliest deadline. At every slot, each
source has then received its share to within less than one block.

The schedule repeats after one period, so it is worked out once from the weights
alone, and each block finds its slot by arithmetic. The period grows with the number of
sources. Sources with the same number of slots have the same deadlines and take turns, so a slot
compares the few numbers that occur, not all sources. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import free_prefix
from tidemark.session import materialize

#: Slots in a period for each source, on average at least.
SLOTS = 10
#: Each source is ordered in 2 ** SHARD_BITS pieces.
SHARD_BITS = 12


def period_shares(sizes: DataFrame, weights: Mapping[str, float] | None, period: int) -> DataFrame:
    """The slots ``due`` to each source in a ``period``: one row per ``source``, at least one slot each.

    ``sizes`` has one row per source with its ``name`` and ``size``. Without ``weights`` the
    target is the square root of the size, which lifts small sources. Sources
    missing from ``weights`` get the smallest given weight. Slots follow the targets by largest
    remainder. The period is as given or ``SLOTS`` per source, whichever is more.
    """
    if weights:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        target = F.coalesce(F.try_element_at(given, "name"), F.lit(float(min(weights.values()))))
    else:
        target = F.sqrt("size")
    everything = Window.partitionBy(F.lit(1))
    total = lambda column: F.coalesce(F.sum(column).over(everything), F.lit(0))
    slots = sizes.select("source", F.greatest(target.cast("double"), F.lit(1e-9)).alias("target"),
                         F.greatest(F.lit(period), SLOTS * F.count("*").over(everything)).cast("int").alias("period"))
    # A source worth less than one slot is lifted to one, at the cost of those worth two or more.
    slots = slots.withColumn("worth", F.col("target") * F.col("period") / total("target"))
    slots = slots.withColumn("fixed", F.when(F.col("worth") < 2, F.greatest("worth", F.lit(1.0))))
    scaled = (F.col("period") - total("fixed")) * F.col("target") / total(F.when(F.col("fixed").isNull(), F.col("target")))
    slots = slots.withColumn("exact", F.coalesce("fixed", scaled))
    by_rest = everything.orderBy(F.desc(F.col("exact") - F.floor("exact")), "source")
    more = F.row_number().over(by_rest) <= F.col("period") - total(F.floor("exact"))
    return slots.select("source", "period", (F.floor("exact") + more.cast("int")).cast("int").alias("due"))


def _one_period(groups: Column, period: Column) -> Column:
    """For each slot of a period, the group that takes it and how many slots that group had before.

    A group is ``members`` sources with ``due`` slots each. The slots are listed in pieces, as
    adding to one long list would copy it each time.
    """
    def step(state: Column, slot: Column) -> Column:
        def candidate(group: Column, i: Column) -> Column:
            served = F.get(state["served"], i)
            block = F.floor(served / group["members"])
            released = (block < group["due"]) & (F.floor(block * period / group["due"]) <= slot)
            return F.when(released, F.struct(F.ceil((block + 1) * period / group["due"]).alias("deadline"), i.alias("i"), served.alias("served")))

        pick = F.array_min(F.transform(groups, candidate))
        return F.struct(
            F.transform(state["served"], lambda n, i: n + F.when(i == pick["i"], 1).otherwise(0)).alias("served"),
            F.concat(state["slots"], F.array(pick)).alias("slots"))

    pick_type = "array<struct<deadline:bigint,i:int,served:int>>"
    width = F.ceil(F.sqrt(period)).cast("int")

    def piece(state: Column, first: Column) -> Column:
        start = F.struct(state["served"].alias("served"), F.array().cast(pick_type).alias("slots"))
        return F.aggregate(F.sequence(first, F.least(first + width, period) - 1), start, step, lambda s: F.struct(
            s["served"].alias("served"), F.concat(state["slots"], F.array(s["slots"])).alias("slots")))

    start = F.struct(F.transform(groups, lambda g: F.lit(0)).alias("served"), F.array().cast(f"array<{pick_type}>").alias("slots"))
    return F.flatten(F.aggregate(F.sequence(F.lit(0), period - 1, width), start, piece, lambda state: state["slots"]))


def schedule(shares: DataFrame) -> DataFrame:
    """``shares`` with the ``slots`` of each source in one period, in order."""
    alike = Window.partitionBy("due")
    shares = materialize(shares.withColumn("turn", F.row_number().over(alike.orderBy("source")) - 1), "mix-shares")
    groups = (shares.groupBy("period", "due").agg(F.count("*").cast("int").alias("members"))
              .groupBy("period").agg(F.sort_array(F.collect_list(F.struct("due", "members"))).alias("groups")))
    picks = (groups.select("groups", F.posexplode(_one_period(F.col("groups"), F.col("period"))).alias("slot", "pick"))
             .select("slot", "pick.served", F.get("groups", F.col("pick.i")).alias("group")))
    taken = picks.groupBy("group.due", (F.col("served") % F.col("group.members")).alias("turn")).agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    return shares.join(taken, ["due", "turn"]).drop("turn")


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, block_size: int = 65_536, period: int = 1_000,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``mix_block`` (in its source, from 0) and ``mix_slot`` (in the mix).

    Reading by ``mix_slot`` and ``mix_rank`` gives the mix. Within a source the documents come in
    hash order. A block holds the documents that start within ``block_size``
    characters of it. When a source runs out, its slots stay empty and the others go
    on in their proportions, so every row is kept exactly once.

    A null source is a source of its own. Null and empty texts take no room. An empty
    table gives no rows. Existing columns with the added names are replaced.
    """
    own = free_prefix(docs)
    source, shard, size, base = (own + name for name in ("source", "shard", "size", "base"))
    name, rank = F.col(source_col).cast("string"), F.xxhash64(F.col(id_col))
    rows = docs.withColumns({"mix_rank": rank, source: F.coalesce(F.concat(F.lit("="), name), F.lit("")),
                             size: F.coalesce(F.length(text_col), F.lit(0)), shard: F.shiftright(rank, 64 - SHARD_BITS)})
    # Running size over a source in two steps, so that no source is ordered in one task.
    shards = rows.groupBy(source, shard).agg(F.sum(size).alias("size"))
    before = Window.partitionBy(source).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select(source, shard, F.coalesce(F.sum("size").over(before), F.lit(0)).alias(base))
    sizes = shards.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("size")).withColumn("name", F.expr("substring(source, 2)"))
    # As written, so that its size decides how it is joined.
    plan = materialize(schedule(period_shares(sizes, weights, period)), "mix-plan")
    plan = plan.select(*(F.col(c).alias(own + c) for c in plan.columns))
    within = Window.partitionBy(source, shard).orderBy("mix_rank", id_col).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col(base) + F.coalesce(F.sum(size).over(within), F.lit(0))
    due = F.col(own + "due")
    slot = (F.floor(F.col("mix_block") / due) * F.col(own + "period") + F.get(own + "slots", (F.col("mix_block") % due).cast("int")))
    return (rows.join(bases, [source, shard]).withColumn("mix_block", F.floor(start / block_size)).join(plan, source)
            .withColumn("mix_slot", slot).drop(source, shard, size, base, *plan.columns))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, **options) -> DataFrame:
    """``docs`` with its own columns, sorted into the mix; see ``mix``."""
    return mix(docs, weights, **options).orderBy("mix_slot", "mix_rank").select(docs.columns)
