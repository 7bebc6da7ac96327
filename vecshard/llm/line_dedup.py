"""Delete runs of lines that an earlier text already has, found by winnowed fingerprints.

Repeats of at least 50 words are looked for. In every shortest run of lines with that many words,
the line with the least hash is selected as a fingerprint. Equal runs select equal lines, so a
repeat always shares a fingerprint with its original, and places whose fingerprint occurs only
once are dropped. From the others, the match is extended both ways: all shortest runs that
selected the place are hashed whole and joined with their first occurrence. Together they
cover a longer repeat from its first line to its last. All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.llm.hot_keys import attach
from vecshard.plans.common import written

LEAST_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def fingerprint_places(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``print, place, runs``: every selected line's hash and position, with all shortest runs that selected it.

    These are the shortest runs of ``least_words`` words from each line on and up to each line: ``run,
    doc_id, first, last``, where ``run`` has 128 bits of hashes over all its lines, so that unequal runs do
    not meet in a corpus of any size.
    """
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "pos", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("other"), F.regexp_count("line", F.lit(WORD)).alias("words")).where("words > 0"))
    own = Window.partitionBy("doc_id")
    lines = lines.withColumn("end", F.sum("words").over(own.orderBy("pos"))).withColumn("at", F.col("end") - F.col("words"))
    onward, upward = own.orderBy("at").rangeBetween(0, least_words - 1), own.orderBy("end").rangeBetween(1 - least_words, 0)

    def run(near, enough: Column) -> Column:
        hashes = [F.xxhash64(F.collect_list(c).over(near)) for c in ("hash", "other")]
        return F.when(enough, F.struct(F.min(F.struct("hash", "pos")).over(near).alias("least"), F.array(*hashes).alias("run"),
                                       F.min("pos").over(near).alias("first"), F.max("pos").over(near).alias("last")))

    # A run up to a line that is long enough without it before is not among those from a line on.
    runs = F.array(run(onward, F.sum("words").over(onward) >= least_words), run(upward, F.sum("words").over(upward) - F.col("words") >= least_words))
    found = lines.select("doc_id", runs.alias("runs")).select("doc_id", F.explode(F.array_compact("runs")).alias("found"))
    return found.groupBy("doc_id", "found.least").agg(F.collect_list(F.struct("found.run", "doc_id", "found.first", "found.last")).alias("runs")).select(
        F.col("least.hash").alias("print"), F.struct("doc_id", "least.pos").alias("place"), "runs")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, removed``: first and last positions of stretches of later repeated runs; other documents have no row."""
    places = written(fingerprint_places(docs, least_words), None, "fingerprints")
    shared = written(places.groupBy("print").agg(F.count("*").alias("places")).where("places > 1"), None, "shared-fingerprints")
    runs = written(attach(places, shared, "print", "places").select(F.inline("runs")), None, "extended-matches")
    origin = runs.groupBy("run").agg(F.min(F.struct("doc_id", "first", "last")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    # Overlapping runs of one text, as in a line repeated over and over, are no copies of each other.
    later = attach(runs, written(origin, None, "first-runs"), "run", "n").where("doc_id > origin.doc_id OR first > origin.last")
    own = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("new", F.when(F.col("first") <= reached, 0).otherwise(1)).withColumn("stretch", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("removed")))


def without_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text, n_lines, removed_lines`` with later repeated runs taken out, one row per input row.

    A run counts as repeated after the same lines in a text with a smaller ``doc_id``, or before
    it in the same text without a common line. Lines are equal when all their characters are;
    those without words neither count nor go. Shorter repeats stay, and so does the first copy of
    every line. A null text stays null and has no lines. ``doc_id`` is expected to be unique.
    """
    removed = repeated_lines(docs, least_words)
    lines = F.split("text", "\n")
    inside = lambda i: F.exists("removed", lambda s: (s["first"] <= i) & (i <= s["last"]))
    kept = F.filter(lines, lambda line, i: ~(inside(i) & (F.regexp_count(line, F.lit(WORD)) > 0)))
    found = docs.select("doc_id", "text").join(removed, "doc_id", "left").withColumn("kept", F.when(F.col("removed").isNotNull(), kept))
    return found.select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("long").alias("removed_lines"))


def repeated_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """``documents`` without line runs that earlier ones have."""
    return without_repeated_runs(spark.read.parquet(f"{source_dir}/documents.parquet"))
