"""Mix the documents of several sources to target weights.

Each source is cut into blocks of documents in a random but repeatable order, and its
target becomes a quota of blocks.  A splitting tree deals the quotas to the output shards:
every node divides its blocks between two halves by a multivariate hypergeometric draw,
so each shard holds the sources in the proportions of the whole, up to chance.  A shard
takes the next blocks of every source, so no two take the same, and is shuffled within.
Everything is expressed in columns and joins; only tables with a row per source or block
are ever held in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapvault.llm.quality import let
from snapvault.llm.storage import stored
from snapvault.llm.text import WORD
from snapvault.session import bounded_broadcast, read_table

POSITION_BITS = 48
MAX_BLOCKS = 4096
BLOCK_DOCUMENTS = 256
SHARD_BLOCKS = 16


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """Each document with its words, the key of its source and its place in the source's random order."""
    return documents.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "source_key": F.xxhash64("source", F.col("source").isNull()),
        "place": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - POSITION_BITS),
    })


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take from each source.

    ``weights`` go to the sources by name, null last, and start again when used up.  All
    targets add up to ``share`` times all words; none exceeds ``repeats`` times its source,
    and what that leaves over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    following = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("most") * F.col("following") <= F.col("weight") * (F.col("budget") - F.col("before"))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    unit = rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return (
        sizes.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights)))
        .withColumn("most", (repeats * F.col("source_size")).cast("double"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("before", before).withColumn("following", following).withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * unit))
        .drop("most", "budget", "before", "following", "full")
    )


def _part(place: Column, parts: Column) -> Column:
    """Which of ``parts`` equal parts of the order a place lies in."""
    return F.shiftright(place * parts, POSITION_BITS)


def _within(place: Column, parts: Column) -> Column:
    """The place inside that part, on the full scale again."""
    return (place * parts).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _cut(rows: DataFrame, wanted: str, part: str) -> DataFrame:
    """Per source the first ``part`` that ``wanted`` words don't fill, its documents and the words still wanted there."""
    order = Window.partitionBy("source_key").orderBy(part)
    parts = rows.groupBy("source_key", wanted, part).agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
    last = parts.withColumn("rest", F.col(wanted) - F.sum("words").over(order) + F.col("words")).where("rest >= 0")
    return last.groupBy("source_key").agg(F.max_by(F.struct(part, "documents", "rest"), part).alias("cut"))


def _fill(units: Column, wanted: Column) -> Column:
    """Places of the units to take, largest first where they fit, so that their words come close to ``wanted``."""
    start = F.struct(wanted.alias("rest"), F.array().cast("array<long>").alias("taken"))
    step = lambda a, x: F.when(
        x["words"] <= a["rest"],
        F.struct((a["rest"] - x["words"]).alias("rest"), F.array_append(a["taken"], x["place"]).alias("taken")),
    ).otherwise(a)
    return F.aggregate(F.sort_array(units, asc=False), start, step, lambda a: a["taken"])


def _hypergeometric(pool: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked, where ``marked`` of ``pool`` are; ``chance`` is uniform in [0, 1).

    Inverts the distribution, walking from its mode upwards and then downwards with the
    ratios of neighbouring probabilities.
    """
    marked, drawn, pool = marked.cast("double"), drawn.cast("double"), pool.cast("double")
    low, high = F.greatest(F.lit(0.0), drawn + marked - pool), F.least(marked, drawn)
    mode = F.least(high, F.greatest(low, F.floor((drawn + 1) * (marked + 1) / (pool + 2)).cast("double")))
    up = lambda x: (marked - x + 1) * (drawn - x + 1) / (x * (pool - marked - drawn + x))
    down = lambda x: (x + 1) * (pool - marked - drawn + x + 1) / ((marked - x) * (drawn - x))

    def walk(start: Column, middle: Column, steps: Column, sign: int, ratio) -> Column:
        """Go on from ``start``: ``at``, its probability ``p`` and what is ``left`` of the chance; stops below 0."""
        def step(a: Column, i: Column) -> Column:
            x = middle + sign * i
            p = a["p"] * ratio(x)
            return F.when(a["left"] < 0, a).otherwise(F.struct(x.alias("at"), p.alias("p"), (a["left"] - p).alias("left")))
        return F.when(steps > 0, F.aggregate(F.sequence(F.lit(1), steps.cast("int")), start, step)).otherwise(start)

    def both(m: Column, left: Column) -> Column:
        begin = lambda rest: F.struct(m.alias("at"), F.lit(1.0).alias("p"), rest.alias("left"))
        return let(walk(begin(left), m, high - m, 1, up),
                   lambda a: F.when(a["left"] < 0, a).otherwise(walk(begin(a["left"]), m, m - low, -1, down)))

    total = lambda m: 1 + _weight(m, high - m, 1, up) + _weight(m, m - low, -1, down)
    return let(mode, lambda m: both(m, chance * total(m) - 1)["at"]).cast("long")


def _weight(middle: Column, steps: Column, sign: int, ratio) -> Column:
    """Sum of the probabilities on one side of the mode, relative to the mode's."""
    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))
    step = lambda a, i: let(a["p"] * ratio(middle + sign * i), lambda p: F.struct(p.alias("p"), (a["sum"] + p).alias("sum")))
    return F.when(steps > 0, F.aggregate(F.sequence(F.lit(1), steps.cast("int")), start, step, lambda a: a["sum"])).otherwise(0.0)


def deal_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Divide one row's array ``quotas`` among ``2 ** levels`` shards; returns ``shard`` and its ``quotas``."""
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for level in range(levels):
        blocks = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        start = lambda n: F.struct(n.alias("pool"), F.floor(n / 2).alias("drawn"), F.array().cast("array<long>").alias("left"))

        key = F.xxhash64(F.lit(seed), F.lit(level), "shard")

        def draw(a: Column, i: Column, key: Column = key) -> Column:
            marked = F.get("quotas", i)
            chance = F.shiftrightunsigned(F.xxhash64(key, i), 11) / float(1 << 53)
            return let(_hypergeometric(a["pool"], marked, a["drawn"], chance), lambda x: F.struct(
                (a["pool"] - marked).alias("pool"), (a["drawn"] - x).alias("drawn"), F.array_append(a["left"], x).alias("left")))

        index = F.sequence(F.lit(0), F.size("quotas") - 1)
        left = let(blocks, lambda n: F.aggregate(index, start(n), lambda a, i: draw(a, i), lambda a: a["left"]))
        halves = nodes.withColumn("left", left).select("shard", F.posexplode(F.array(
            F.col("left"), F.zip_with("quotas", "left", lambda q, x: q - x))))
        nodes = halves.select((F.col("shard") * 2 + F.col("pos")).alias("shard"), F.col("col").alias("quotas"))
    return nodes


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float, repeats: int, seed: int) -> DataFrame:
    """One row per source: its target, how far each pass over it goes, and the shard of every block drawn."""
    sizes = sized.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                            F.count("*").alias("documents"))
    blocks = F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCKS), F.floor(F.col("documents") / BLOCK_DOCUMENTS)))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(sizes, weights, share, repeats).withColumn("blocks", blocks.cast("long"))
        .withColumn("passes", passes.cast("long"))
        .withColumn("wanted", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets",
    )
    rows = sized.select("source_key", "size", "place").join(
        bounded_broadcast(targets.select("source_key", "blocks", "wanted")), "source_key"
    ).withColumn("block", _part(F.col("place"), F.col("blocks"))).withColumn("inner", _within(F.col("place"), F.col("blocks")))
    first = stored(_cut(rows, "wanted", "block").select(
        "source_key", F.col("cut.block").alias("last_block"), F.col("cut.rest").alias("block_rest"),
        F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCKS), F.floor(F.col("cut.documents") / BLOCK_DOCUMENTS))).alias("pieces"),
    ), "mix-blocks")
    inside = rows.join(bounded_broadcast(first), "source_key").where("block = last_block").withColumn(
        "piece", _part(F.col("inner"), F.col("pieces")))
    second = stored(_cut(inside, "block_rest", "piece").select(
        "source_key", F.col("cut.piece").alias("last_piece"), F.col("cut.rest").alias("piece_rest")), "mix-pieces")
    units = inside.join(bounded_broadcast(second), "source_key").where("piece = last_piece").groupBy(
        "source_key", "piece_rest", "place").agg(F.sum("size").alias("words"))
    third = units.groupBy("source_key", "piece_rest").agg(F.collect_list(F.struct("words", "place")).alias("units")).select(
        "source_key", _fill(F.col("units"), F.col("piece_rest")).alias("extra"))
    plan = stored(targets.join(first, "source_key").join(second, "source_key").join(third, "source_key").withColumn(
        "quota", F.col("passes") * F.col("blocks") + F.col("last_block") + 1), "mix-quotas")
    drawn = plan.agg(F.sum("quota")).first()[0] or 0
    quotas = plan.agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "quota"))), lambda x: x["quota"]).alias("quotas"))
    shards = deal_quotas(quotas, max(0, (drawn // SHARD_BLOCKS).bit_length() - 1), seed).select(
        "shard", F.posexplode("quotas").alias("number", "taken"))
    order = F.sort_array(F.collect_list(F.struct("shard", "taken")))
    per_block = F.flatten(F.transform(order, lambda x: F.array_repeat(x["shard"], x["taken"].cast("int"))))
    return stored(plan.join(shards.groupBy("number").agg(per_block.alias("shard_of")), "number").drop(
        "source", "number", "documents", "wanted", "quota"), "mix-plan")


def draw_mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
             seed: int = 1) -> DataFrame:
    """Every document with its ``size`` in words, its source's size and target, and the ``shards`` that take it.

    A document is taken at most ``repeats`` times and always whole.  Null or empty texts have
    size 0; documents with a null source form a source of their own.  Equal rows are taken
    equally often.  The same documents, parameters and seed give the same mix.
    """
    sized = _sized(documents, seed)
    narrow = stored(sized.select("source", "source_key", "size", "place"), "mix-sizes")
    plan = plan_mix(narrow, weights, share, repeats, seed)
    block, inner = _part(F.col("place"), F.col("blocks")), _within(F.col("place"), F.col("blocks"))
    piece = _part(inner, F.col("pieces"))
    extra = (block < F.col("last_block")) | (block == F.col("last_block")) & (
        (piece < F.col("last_piece")) | (piece == F.col("last_piece")) & F.array_contains("extra", F.col("place")))
    taken = F.filter(F.sequence(F.lit(0).cast("long"), F.col("passes")), lambda n: (n < F.col("passes")) | (n < repeats) & extra)
    shards = F.transform(taken, lambda n: F.get("shard_of", (n * F.col("blocks") + block).cast("int")))
    return sized.join(bounded_broadcast(plan), "source_key").withColumn("shards", shards)


def mix_documents(documents: DataFrame, **parameters) -> DataFrame:
    """The mix itself: documents repeated as often as drawn, one shard after the other, shuffled within each."""
    packed = documents.select("doc_id", "text", "source", F.struct("*").alias("document"))
    drawn = draw_mix(packed, **parameters).select("document", "place", F.posexplode("shards").alias("copy", "shard"))
    return drawn.repartition("shard").sortWithinPartitions("shard", F.xxhash64("place", "copy")).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every row of ``documents``."""
    return draw_mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )
