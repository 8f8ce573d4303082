"""Mix sources to target weights with a weighted fair queue.

Each source's documents wait in a shuffled line. A document's virtual time is the
number of its source's words served by then, divided by the source's target, so all
sources reach their targets at the same virtual time. One global range sort by that
time and a cut at the total budget give the mix. A document can be taken twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.tables import WORD, documents, running_sum, stored

EPOCHS = 2
"""How often a document can be taken at most."""


def source_targets(sizes: DataFrame, budget: float, epochs: int = EPOCHS) -> DataFrame:
    """Share ``budget`` words of all words among sources by weight.

    ``sizes`` has one row per source: ``source``, ``source_size`` and ``weight``. Adds
    ``target``. No target exceeds ``epochs`` times its source's size; what a source
    cannot take is shared again by weight. With sources in order of size per weight,
    those before some point are full and the rest share what is left, so one pass
    finds the point.
    """
    room = F.col("source_size") * epochs
    by = Window.orderBy(room / F.col("weight"), F.asc_nulls_last("source"))
    every = by.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(room).over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(by.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(float(budget)) - full) / weights
    marked = sizes.withColumns({"_room": room, "_level": level})
    open_level = F.when(F.col("_level") < F.col("_room") / F.col("weight"), F.col("_level"))
    shared = F.max(open_level).over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("_room").cast("double"), F.coalesce(shared * F.col("weight"), F.col("_room").cast("double")))
    return marked.withColumn("target", target).drop("_room", "_level")


def cut_time(copies: DataFrame, budget: float) -> float:
    """The virtual time ``time`` up to which ``copies`` hold about ``budget`` words in all.

    The copies are range-sorted once; partition totals show in which partition the
    budget ends, and only that one is summed row by row.
    """
    order = stored(
        copies.repartitionByRange("time").sortWithinPartitions("time").withColumn("part", F.spark_partition_id()),
        "mixing",
    )
    before = F.coalesce(
        F.sum("words").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    parts = order.groupBy("part").agg(F.sum("words").alias("words")).withColumn("before", before)
    last = parts.where(F.col("before") < budget).orderBy(F.desc("part")).first()
    if last is None:
        return 0.0
    served = F.lit(last["before"]) + F.sum("words").over(Window.partitionBy("part").orderBy("time"))
    inside = order.where(F.col("part") == last["part"]).withColumn("served", served)
    return inside.where(F.col("served") - F.col("words") / 2 <= budget).agg(F.max("time")).first()[0] or 0.0


def tickets(seed: int) -> Column:
    """A row's place in the shuffled line: a hash of its id, or of its text where it has none."""
    return F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget: float = 1.5, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    ``budget`` is the mix's size as a share of all words. ``weights`` has ``source`` and
    ``weight``; by default the sources weigh 5, 2, 1, 5, 2, 1 ... in code-point order, a
    null source last. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken``, a whole multiple of the size, and ``ticket``, the place in line.
    The order within a source depends only on ``seed`` and ``doc_id``, or the text of rows
    without an id, so reruns agree. Repeated rows are taken or left together; documents
    without words are never taken. The middle of a document decides whether it is in, so a source misses
    its target by half a document at most, apart from the global cut.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            tickets(seed).alias("ticket"),
        ),
        "mixing",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        sizes = sizes.withColumn("weight", F.get(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), place % 3))
    else:
        named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = stored(source_targets(sizes, budget), "mixing")
    total = targets.agg(F.sum("rows"), F.sum("target")).first()
    line = running_sum(sized, ["source"], "ticket", F.col("size"), total[0] or 0, "served")
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    line = stored(
        line.join(named, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("middle", F.col("served") - F.col("size") / 2)
        .select("doc_id", "source", "size", "source_size", "target", "middle", "ticket"),
        "mixing",
    )
    times = [
        F.when((F.col("size") > 0) & (F.col("target") > 0), (F.col("middle") + F.col("source_size") * e) / F.col("target"))
        for e in range(EPOCHS)
    ]
    copies = line.where((F.col("size") > 0) & (F.col("target") > 0)).select(
        F.explode(F.array(*times)).alias("time"), F.col("size").alias("words")
    )
    end = cut_time(copies, total[1] or 0.0)
    taken = sum((F.when(t <= F.lit(end), F.col("size")).otherwise(0) for t in times), F.lit(0))
    return line.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "ticket")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its size, its source's target and the words the mix takes of it."""
    mix = mix_sources(documents(spark, sf_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def take_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it, columns unchanged, whatever their names."""
    mix = mix_sources(docs, seed=seed).where("taken > 0")
    times = mix.select(
        F.col("ticket").alias("_ticket"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        (F.col("taken") / F.col("size")).cast("int").alias("times"),
    ).distinct()
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    rows = docs.select(F.struct(*docs.columns).alias("row"), tickets(seed).alias("ticket"), "source", words.alias("size"))
    match = (F.col("ticket") == F.col("_ticket")) & (F.col("size") == F.col("_size")) & F.col("source").eqNullSafe(F.col("_source"))
    copies = rows.join(times, match).select("row", F.explode(F.sequence(F.lit(1), "times")))
    return copies.select("row.*")
