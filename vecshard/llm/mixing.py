"""Mix text sources to target shares of words by entropy balancing.

The mix keeps as close as possible, in relative entropy, to the words as they come,
while each source meets its target. The solution tilts every document's rate by
``exp(multiplier of its source)``; the multipliers solve a convex dual problem, here
by Newton's method. Rates are then rounded to whole copies of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.session import checkpoint_dir

MOST_COPIES = 3
NEWTON_STEPS = 80
SIZE_STEPS = 16
SALTS = 32
CORRECTIONS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weight: Column, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source: a share by ``weight``, at most ``most`` times its size.

    ``sizes`` has one row ``source, place, source_size`` per source. What a source
    cannot take goes to the others by weight, until no target is above its limit:
    with sources in order of limit per weight, the level reached is the highest one
    found while the sources before are held at their limits.
    """
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    whole, before = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(whole))
    return rows.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def tilt(size: Column, target: Column, steps: int = NEWTON_STEPS) -> Column:
    """Rate ``exp(x)`` where x minimises the dual ``size * exp(x) - target * x``, by Newton steps from 0."""
    step = lambda x, _: x - F.lit(1.0) + target / size * F.exp(-x)
    return F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step))


def mix_sources(docs: DataFrame, text: Column, source: Column, most: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document a mix takes.

    Returns ``doc_id, size, source_size, target, copies, taken``, one row per input
    row. Sizes count words; a null text has none. Sources in code point order, null
    last, weigh 1, 2, 3, 1, 2, 3, ... Empty documents are never taken. Documents of a
    source are taken at one rate, spread evenly over its range of sizes; a last step
    adds or drops single copies where that brings a source closer to its target. The
    result is the same on every run. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", source.alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    rates = source_targets(sizes, (F.col("place") - 1) % 3 + 1, most)
    rates = rates.withColumn("rate", F.when(F.col("source_size") > 0, tilt(F.col("source_size"), F.col("target"))).otherwise(0.0)).checkpoint()

    keys = ["source", "step", "salt"]
    placed = (rows.withColumn("step", F.when(F.col("size") > 0, F.floor(F.log2("size") * SIZE_STEPS)))
              .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))))
    blocks = placed.groupBy(*keys).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("step", "salt").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.where("step IS NOT NULL").withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = placed.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id")))
    same = lambda a, b, names: [a[k].eqNullSafe(b[k]) for k in names]
    placed = placed.join(blocks.drop("n"), same(placed, blocks, keys), "left").select(placed["*"], "before")
    placed = placed.join(rates, same(placed, rates, ["source"])).select(placed["*"], "source_size", "target", "rate")
    upto = lambda place: F.floor(F.col("rate") * place + 0.5)
    place = F.col("before") + F.col("place")
    copies = F.when(F.col("size") > 0, F.least(upto(place) - upto(place - 1), F.lit(most))).otherwise(0).cast("int")
    taken = placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")).checkpoint()

    for _ in range(CORRECTIONS):
        taken = _corrected(taken, most)
    return taken.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _corrected(taken: DataFrame, most: int) -> DataFrame:
    """Add or drop one copy of the document that brings its source closest to the target."""
    gaps = taken.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    rows = taken.join(gaps, taken["source"].eqNullSafe(gaps["source"])).select(taken["*"], "gap")
    left = F.abs(F.abs("gap") - F.col("size"))
    able = F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0) & (left < F.abs("gap")) & (F.col("size") > 0)
    chosen = (rows.where(able).groupBy("source").agg(F.min(F.struct(left.alias("left"), "doc_id", F.signum("gap").cast("int").alias("change"))).alias("best"))
              .select(F.col("best.doc_id").alias("chosen"), "best.change"))
    return (taken.join(chosen, taken["doc_id"] == chosen["chosen"], "left")
            .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("chosen", "change").checkpoint())


def mixed_documents(docs: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the same columns."""
    copies = mix_sources(docs, F.col("text"), F.col("source"), most).where("copies > 0").select(F.col("doc_id").alias("mixed_id"), "copies")
    joined = docs.join(copies, docs["doc_id"] == copies["mixed_id"])
    # ``docs`` may have a column of any name, so nothing is selected by name after the join.
    return joined.select("*", F.explode(F.sequence(F.lit(1), copies["copies"]))).select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a balanced mix takes from each of the ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(docs, F.col("text"), F.col("source")).drop("copies")
