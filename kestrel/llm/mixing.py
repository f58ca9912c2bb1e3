"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.quality import symbols, words
from kestrel.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
BUCKETS = 4096
SEED = 17

# Up to this many sources, their plan is sent to every executor.
FEW_SOURCES = 10_000


def prose_weight(text: Column, size: Column) -> Column:
    """Sampling weight of a text, between 1/3 and 1: less for each symbol such as # or | per word."""
    share = F.least(F.lit(1.0), symbols(text) / F.greatest(size, F.lit(1)))
    return 1 / (1 + 2 * share)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``source``, ``size`` in words and sampling ``key`` of every row.

    The key is u ** (1 / weight) with u drawn from a hash of the id: taking the largest keys first
    samples without replacement in proportion to the weights, and reruns draw the same.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
        F.col(text_col).alias("text"),
    )
    u = (F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return rows.select("id", "source", "size", F.pow(u, 1 / prose_weight(F.col("text"), F.col("size"))).alias("key"))


def source_targets(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, one row per source.

    Sources in code-point order, null last, take the weights in turn and share the words of all
    rows. No target exceeds ``MOST_EPOCHS`` times its source; what that cuts off is shared again by
    weight. So a target is the lesser of that limit and a common level times the weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))))
    limit = (F.col("source_size") * MOST_EPOCHS).cast("double")
    # Sources reach their limits in the order of limit to weight.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levels = sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
    levels = levels.select("*", (left / F.sum("weight").over(rest)).alias("level"))
    # The common level is that of the first source that stays within its limit.
    within = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    open_level = F.min(within).over(everything)["level"]
    target = F.least("limit", F.coalesce(open_level, F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source: size, target, complete ``epochs``, and the key and id down to which one more copy is taken.

    ``rows`` are those of ``measured``. Sizes are summed per bucket of keys first; only the bucket in
    which the target is reached is sorted, so no task orders a whole source.
    """
    targets = source_targets(rows, weights)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    keyed = rows.withColumn("bucket", F.floor((1 - F.col("key")) * BUCKETS))
    sums = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("source").orderBy("bucket")) - F.col("sum")
    sums = sums.withColumn("before", before).withColumnRenamed("source", "of")
    last = sums.join(targets, F.col("of").eqNullSafe(F.col("source"))).where("rest > before and rest <= before + sum")
    last = last.select("of", F.col("bucket").alias("in"), "before", "rest")
    inside = keyed.join(last, F.col("of").eqNullSafe(F.col("source")) & (F.col("in") == F.col("bucket")))
    order = Window.partitionBy("of").orderBy(F.col("key").desc(), "id")
    reached = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    taken = inside.withColumn("reached", reached).where("reached <= rest")
    cut = taken.groupBy("of").agg(F.min(F.struct(F.col("key"), (-F.col("id")).alias("id"))).alias("cut"))
    # Without a row taken in the last bucket, the cut lies at the bucket's start.
    cuts = last.join(cut.withColumnRenamed("of", "by"), F.col("of").eqNullSafe(F.col("by")), "left")
    start = F.struct((1 - F.col("in") / BUCKETS).alias("key"), F.lit(1).cast("long").alias("id"))
    cuts = cuts.select("of", F.coalesce("cut", start).alias("cut"))
    joined = targets.join(cuts, F.col("of").eqNullSafe(F.col("source")), "left")
    return joined.select(F.col("source").alias("of"), "source_size", "target", "epochs", "cut")


def copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` of ``measured`` with ``source_size``, ``target`` and ``times``, how often the mix takes each."""
    drawn = F.struct(F.col("key"), (-F.col("id")).alias("id")) >= F.col("cut")
    times = F.col("epochs") + F.coalesce(drawn.cast("int"), F.lit(0))
    # The plan has one row per source: with few sources every task gets it whole, and no source's rows must meet.
    plan = plan.checkpoint()
    if plan.count() <= FEW_SOURCES:
        plan = F.broadcast(plan)
    joined = rows.join(plan, F.col("of").eqNullSafe(F.col("source")))
    return joined.select("id", "source", "size", "source_size", "target", times.alias("times"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Each row's id, source, size, its source's size and target, and ``times`` it enters the mix.

    Every row enters once per complete epoch of its source; the rest of the target is drawn by
    weight. Ids are integers. Null and empty texts have size zero and weigh nothing in the sums; a
    null source counts as a source of its own. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = measured(docs, id_col, text_col, source_col).checkpoint()
    return copies(rows, plan_mix(rows)).withColumnRenamed("id", id_col)
