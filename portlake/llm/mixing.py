"""Mix sources to target weights.

A corpus of equal size is made in which each source has the share that its weight asks for. Words
are dealt out in blocks of equal size: first to sources, then to the shards of each source, each time to whoever has
the highest quotient (Sainte-Laguë), so quotas are whole blocks and as near to their
shares as such can be. In each shard, blocks are taken from its documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: No source is repeated more often.
MOST_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Words are runs of anything but ASCII white space; null has none."""
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(spaced == "", 0).otherwise(F.size(F.split(spaced, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float = MOST_REPEATS) -> DataFrame:
    """Add each source's target to `sources` (source, source_size).

    Sources in the order of their code points, null last, have the given weights, repeating. Together the targets
    are the size of all sources. A target stops at `most` times its source's size, and
    the others share what is over by weight, until none is above. One row a source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    # Sources stop in the order of size over weight. Where the first i have stopped, the others get `level` for each unit of weight.
    by_stop = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, everything = by_stop.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(so_far), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0.0))
    levels = weighted.withColumns({"level": left / open_weight, "stop": F.row_number().over(by_stop)})
    stops = F.col("level") * F.col("weight") >= most * F.col("source_size")
    level = F.min(F.when(~stops, F.struct("stop", "level"))).over(everything)["level"]
    target = F.when(stops | level.isNull(), most * F.col("source_size")).otherwise(level * F.col("weight"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def apportion(claims: DataFrame, seats: Column, *group: str) -> DataFrame:
    """Deal `seats` whole seats to the rows of each group in proportion to `claim`, by Sainte-Laguë; adds seats.

    Each next seat goes to the highest claim / (2 * seats so far + 1), ties to the smaller `name`.
    No row's seats differ from its exact share by more than its part of half the number of rows, so only quotients in that
    range are ranked, a few for each row.
    """
    everyone, kept = Window.partitionBy(*group), claims.columns
    claims = claims.withColumns({"_all": seats, "_share": F.col("claim") / F.greatest(F.sum("claim").over(everyone), F.lit(1e-300)), "_rows": F.count("*").over(everyone)})
    slack = F.col("_share") * F.col("_rows") / 2 + 2
    sure = F.greatest(F.floor(F.col("_share") * F.col("_all") - slack), F.lit(0)).cast("long")
    reach = F.ceil(F.col("_share") * F.col("_all") + slack).cast("long")
    claims = claims.withColumns({"_sure": sure, "_reach": reach}).withColumn("_open", F.col("_all") - F.sum("_sure").over(everyone))
    quotients = claims.withColumn("_seat", F.explode(F.sequence("_sure", "_reach")))
    ranked = Window.partitionBy(*group).orderBy(F.desc(F.col("claim") / (2 * F.col("_seat") + 1)), F.col("name").asc_nulls_last(), "_seat")
    won = (F.row_number().over(ranked) <= F.col("_open")) & (F.col("claim") > 0)
    return quotients.withColumn("_won", won.cast("long")).groupBy(*kept, "_sure").agg(F.sum("_won").alias("_won")).select(*kept, (F.col("_sure") + F.col("_won")).alias("seats"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), block: int = 64, shard_words: int = 2_000_000, seed: int = 11) -> DataFrame:
    """How many words the mix takes from each row of `docs` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (words of its source in the mix), times (how often
    the whole document is taken), first_words (how many words from its start are taken once more) and
    taken (all of them). A source above its target gives some documents, one below gives all, some
    repeatedly, none more than three times. At most one document of a shard is cut. Taken words
    differ from the target by a block for each source or so.

    Null sources are one source, null texts have no words, and rows with the same doc_id are taken alike. The choice depends on the
    rows and `seed` alone, not on partitions. Other columns are not read.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights)
    blocks = apportion(targets.withColumns({"claim": F.col("target"), "name": F.col("source")}), F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long"))
    # Whole rounds through a source come first; the blocks left over are dealt to its shards.
    words = F.least(F.col("seats") * block, MOST_REPEATS * F.col("source_size"))
    words = F.when(F.col("target") >= MOST_REPEATS * F.col("source_size"), MOST_REPEATS * F.col("source_size")).otherwise(words)
    times = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    quotas = blocks.withColumn("words", words).withColumn("times", times).select(
        F.col("source").alias("_source"), "source_size", "target", "times",
        F.round((F.col("words") - F.col("times") * F.col("source_size")) / block).cast("long").alias("rest"),
        F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).cast("long").alias("shards"),
    ).checkpoint()
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).withColumns({"order": order, "shard": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards")})

    # Documents of one shard with the same place in the order (repeated keys) are one step of the running sum.
    steps = placed.filter("rest > 0").groupBy("_source", "shard", "order").agg(F.sum("size").alias("step"), F.first("rest").alias("rest"))
    claims = steps.groupBy("_source", "shard").agg(F.sum("step").alias("claim"), F.first("rest").alias("rest")).withColumn("name", F.col("shard"))
    shares = apportion(claims, F.col("rest"), "_source").select(F.col("_source").alias("_s"), F.col("shard").alias("_n"), (F.col("seats") * block).alias("quota"))
    running = Window.partitionBy("_source", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = steps.withColumn("until", F.sum("step").over(running)).join(shares, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_n")))
    # Each shard is taken up to one place in its order: `part` of the step at `cut`, nothing after it.
    at = F.struct("order", ((F.col("quota") - F.col("until") + F.col("step")) / F.col("step")).alias("part"))
    cuts = summed.filter("until - step < quota and step > 0").groupBy("_s", "_n").agg(F.max(at).alias("cut")).checkpoint()
    joined = placed.join(cuts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_n")), "left")
    first = F.when(F.col("order") < F.col("cut.order"), F.col("size")).when(F.col("order") == F.col("cut.order"), F.least(F.col("size"), F.round(F.col("size") * F.col("cut.part")).cast("long")))
    first = F.coalesce(first, F.lit(0)).cast("long")
    return joined.select("doc_id", "source", "size", "source_size", "target", "times", first.alias("first_words"), (F.col("size") * F.col("times") + first).alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns: each as often as it is taken, the one cut short up to its last taken word.

    `mix` is what mix_sources returns for `docs`.
    """
    share = mix.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("times").alias("_times"), F.col("first_words").alias("_first")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (word_count() == F.col("_size"))
    pieces = F.split(F.ltrim("text"), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_first").cast("int")), "")
    whole = F.array_repeat(F.col("text"), F.col("_times").cast("int"))
    once_more = F.when(F.col("_first") == 0, F.array().cast("array<string>")).when(F.col("_first") == F.col("_size"), F.array("text")).otherwise(F.array(cut))
    texts = docs.join(share, same).withColumn("_text", F.explode(F.concat(whole, once_more)))
    return texts.withColumn("text", F.col("_text")).select(*docs.columns)
