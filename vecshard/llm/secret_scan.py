"""Find secrets: known patterns, and strings that look random by a battery of tests.

A long string of one encoding (hex, base32, digits, base64) is tested for an even use of
its alphabet (chi-squared), for runs above and below the middle, and for correlation
between neighbours. Ordinary words and names use few symbols often; how far a string is
from that depends on its length. The chance that plain text looks as even goes through a
false-discovery control over all strings of the corpus. All steps are SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.session import checkpoint_dir

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
PART = 128
KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERIES = 0.01
LEAST_RANDOM = 0.001
#: Encoding: its pattern, alphabet and how uneven plain text uses it (alphabet size times the sum of squared shares, less 1).
ENCODINGS = {
    "digits": (r"^[0-9]+$", "0123456789", 0.5),
    "hex": (r"^[0-9a-f]+$", "0123456789abcdef", 1.0),
    "upper_hex": (r"^[0-9A-F]+$", "0123456789ABCDEF", 1.0),
    "lower": (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.8),
    "base32": (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.2),
    "base64": (r"^[A-Za-z0-9+/_=-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.2),
}
SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, pattern: str, kind: int, least: Column | None = None) -> Column:
    """Leftmost matches that do not overlap, as start, kind and end in code points; ``least`` says which ones count."""
    hits, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    lengths = F.zip_with(F.transform(between, F.length), F.transform(hits, F.length), lambda gap, n: F.struct(gap.alias("gap"), n.alias("n")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    def add(seen, x):
        start = seen["at"] + x["gap"]
        end = start + x["n"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.when(x["n"].isNull(), seen).otherwise(F.struct(end.alias("at"), F.array_append(seen["found"], span).alias("found")))
    # A list is copied whenever it grows, so matches are gathered in short lists first.
    cut = lambda all: F.transform(F.sequence(F.lit(0), F.floor(F.size(all) / PART).cast("int")), lambda i: F.slice(all, i * PART + 1, F.lit(PART)))
    def join(seen, part):
        more = F.aggregate(part, F.struct(seen["at"].alias("at"), F.array().cast(SPAN).alias("found")), add)
        return F.struct(more["at"].alias("at"), F.concat(seen["found"], more["found"]).alias("found"))
    # As an array's only element, the lengths are computed once, not again for each part.
    found = F.transform(F.array(lengths), lambda all: F.aggregate(cut(all), empty, join)["found"])[0]
    if least is not None:
        found = F.transform(F.filter(F.arrays_zip(found.alias("span"), least.alias("counts")), lambda x: x["counts"]), lambda x: x["span"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _written(found: Column) -> Column:
    """``kind:start:end`` of all spans, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def _upper_tail(z: Column) -> Column:
    """Chance of a normal variable above ``z``; polynomial approximation, error below 1e-7."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    factors = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    tail = F.exp(-z * z / 2) / 2.5066282746 * reduce(lambda acc, b: (acc + b) * t, reversed(factors), F.lit(0.0))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(strings: DataFrame) -> DataFrame:
    """Add to column ``string``: ``p_text``, the chance that plain text is as even, and ``p_random``, that a random string is as odd."""
    pick = lambda at: reduce(lambda rest, e: F.when(F.col("string").rlike(e[0]), F.lit(e[at])).otherwise(rest), reversed(ENCODINGS.values()), F.lit(None))
    rows = strings.withColumn("alphabet", pick(1)).withColumn("uneven", pick(2)).withColumn("k", F.length("alphabet"))
    plain = F.translate(F.rtrim(F.translate("string", "=", " ")), "-_", "+/")
    rows = rows.withColumn("codes", F.transform(F.regexp_extract_all(plain, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.col("alphabet"), c) - 1))
    n, k = F.size("codes").cast("double"), F.col("k").cast("double")
    rows = rows.withColumn("n", n).withColumn("mean", F.aggregate("codes", F.lit(0.0), lambda a, x: a + x) / n)
    squares = F.aggregate(F.sequence(F.lit(0), F.col("k") - 1), F.lit(0.0), lambda a, i: a + F.pow(F.size(F.filter("codes", lambda x: x == i)), F.lit(2)))
    rows = rows.withColumn("chi", k * squares / n - n)
    shifted, middle = F.slice("codes", 2, F.size("codes") - 1), (k - 1) / 2
    before = F.slice("codes", 1, F.size("codes") - 1)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    rows = (rows.withColumn("high", F.size(F.filter("codes", lambda x: x > middle)).cast("double"))
            .withColumn("runs", 1 + total(F.zip_with(before, shifted, lambda a, b: ((a > middle) != (b > middle)).cast("double"))))
            .withColumn("around", total(F.transform("codes", lambda x: (x - F.col("mean")) * (x - F.col("mean")))))
            .withColumn("together", total(F.zip_with(before, shifted, lambda a, b: (a - F.col("mean")) * (b - F.col("mean"))))))
    low = n - F.col("high")
    pairs = 2 * F.col("high") * low
    spread = F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))
    z_runs = F.when(spread > 0, (F.col("runs") - 1 - pairs / n) / spread).otherwise(99.0)
    z_serial = F.when(F.col("around") > 0, (F.col("together") / F.col("around") + 1 / n) * F.sqrt(n)).otherwise(99.0)
    z_even = (F.col("chi") - (k - 1)) / F.sqrt(2 * (k - 1))
    shift = n * F.col("uneven")
    odd = F.least(_upper_tail(F.abs(z_runs)) * 2, _upper_tail(F.abs(z_serial)) * 2, _upper_tail(z_even)) * 3
    return rows.select(*strings.columns, _upper_tail((k - 1 + shift - F.col("chi")) / F.sqrt(2 * (k - 1) + 4 * shift)).alias("p_text"), F.least(odd, F.lit(1.0)).alias("p_random"))


def discovery_limit(chances: DataFrame, rate: float = FALSE_DISCOVERIES) -> float:
    """Largest ``p_text`` that keeps false discoveries below ``rate``; -1 if none does.

    Benjamini-Hochberg over a fixed logarithmic scale of at most 6,001 steps, each counted as its upper end.
    """
    step = F.least(F.floor(-F.log10(F.greatest("p_text", F.lit(1e-300))) * 20), F.lit(6000)).alias("step")
    steps = chances.groupBy(step).agg(F.count("*").alias("n"))
    steps = steps.withColumn("rank", F.sum("n").over(Window.orderBy(F.desc("step")))).withColumn("all", F.sum("n").over(Window.partitionBy()))
    found = steps.withColumn("p", F.pow(F.lit(10.0), -F.col("step") / 20)).where(F.col("p") <= rate * F.col("rank") / F.col("all")).agg(F.max("p")).first()[0]
    return -1.0 if found is None else found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text, one row per input row.

    Returns ``doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans``. Pattern
    matches that are too short are dropped without a second try. Random-looking strings
    are added where they overlap no pattern match. Positions count code points, the end
    is exclusive. A null text is empty. ``doc_id`` is expected to be unique.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 6)
    base = F.concat(spans(text, ASSIGN, 0, long_enough), spans(text, ACCESS, 1), spans(text, HEX, 2))
    strings = F.zip_with(spans(text, LONG_STRING, 3), F.when(text.rlike(LONG_STRING), F.regexp_extract_all(text, F.lit(LONG_STRING), F.lit(0))).otherwise(F.array().cast("array<string>")),
                         lambda span, string: F.struct(span.alias("span"), string.alias("string")))
    rows = docs.select("doc_id", base.alias("base"), strings.alias("strings")).checkpoint()
    apart = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["span"]["end"]) & (s["span"]["start"] < b["end"])))
    tested = randomness(rows.select("doc_id", F.explode(apart).alias("s")).select("doc_id", "s.span", "s.string")).checkpoint()
    random = (tested.where((F.col("p_text") <= discovery_limit(tested)) & (F.col("p_random") >= LEAST_RANDOM))
              .groupBy("doc_id").agg(F.collect_list("span").alias("random")))
    count = lambda kind: F.size(F.filter("base", lambda b: b["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    found = F.coalesce("random", F.array().cast(SPAN))
    return rows.join(random, "doc_id", "left").select(
        "doc_id", count(0), count(1), count(2), F.size(found).cast("long").alias("n_random"),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.concat("base", found)).alias("spans"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in ``documents``."""
    return find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
