"""Whole index builds: export lines to dictionary, centroids and one shard per cluster.

A build writes everything under one folder, then marks it complete last:

    <build>/quarantine/    invalid lines with their reason (Parquet)
    <build>/dictionary/    item_id, item_index (Parquet)
    <build>/centroids/     cluster_id, centroid (Parquet, one file)
    <build>/loadings/      PCA components, for reduced builds
    <build>/shards/        cluster_id=<c>/ folders of cluster_size, item_index, vector
    <build>/_BUILD_COMPLETE  JSON with row and cluster counts, written last

The export is read once: invalid lines and current vectors come from the same scan. The
numbered current vectors are checkpointed (the dense numbering needs it anyway), so training
rounds, assignment and writes reuse them. A completion message is appended to the signal
table only after the marker is written.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.functions import vectors as V
from vecshard.operators import centroids as OC
from vecshard.operators import ids as OI
from vecshard.operators import kmeans as OK
from vecshard.operators import lines as OL
from vecshard.operators import pca as OP
from vecshard.operators import signals as OS
from vecshard.operators import tables as OT
from vecshard.plans.common import start_model, written
from vecshard.session import checkpoint_dir, fresh_dir
from vecshard.sources import fs
from vecshard.sources import shards as SH
from vecshard.sources import tables
from vecshard.sources import text as TX

COMPLETE_MARKER = "_BUILD_COMPLETE"
SIGNAL_SCHEMA = "signal_id STRING, ts TIMESTAMP, channel STRING, message STRING"


@dataclass
class BuildOutput:
    """Where a build left its outputs and what it counted."""

    folder: str
    rows: int
    clusters: int

    @property
    def shards(self) -> str:
        return f"{self.folder}/shards"

    @property
    def dictionary(self) -> str:
        return f"{self.folder}/dictionary"

    @property
    def centroids(self) -> str:
        return f"{self.folder}/centroids"


@dataclass
class Prepared:
    """All that a build writes: invalid lines, numbered items, centres and shard rows.

    Shard rows are labelled where the numbered items lie, once to count each cluster and once when they are
    written, so the vectors are not stored a second time in between.
    """

    rejects: DataFrame
    items: DataFrame
    model: OC.Centroids
    shards: DataFrame
    loadings: DataFrame | None = None

    def __post_init__(self):
        self.sizes = {r["cluster_id"]: r["cluster_size"] for r in OT.cluster_sizes(self.shards).collect()}
        self.shards = OT.with_known_size(self.shards.drop("cluster_size"), self.sizes)


def ingest(lines: DataFrame, dim: int = 32) -> tuple[DataFrame, DataFrame]:
    """Invalid lines, and the items' numbered current vectors; the export is read and checked once."""
    settled = written(OL.settled_lines(lines, dim), None, "settled-lines")
    rejects = settled.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")
    return rejects, OI.dense_rank_ids(settled.where("reason IS NULL").select("item_id", "vector"), unique=True)


def prepare(lines: DataFrame, train: Callable[[DataFrame], OC.Centroids], dim: int = 32) -> Prepared:
    """Ingest ``lines``, train on their items and label these with the nearest of the final centres."""
    rejects, items = ingest(lines, dim)
    model = train(items)
    return Prepared(rejects, items, model, OC.assign(items.select("item_index", "vector"), model))


def prepare_reduced(lines: DataFrame, start: OC.Centroids, pca_dim: int = 8, dim: int = 32) -> Prepared:
    """Train and assign in the space of the first principal components; shards keep the original vectors too."""
    rejects, items = ingest(lines, dim)
    pca = OP.fit(items, pca_dim)
    reduced = OP.project(items.select("item_index", "vector"), pca)
    model = OK.lloyd(reduced, OP.project_points(start, pca), vector="reduced").centroids
    shards = OC.assign(reduced, model, vector="reduced")
    return Prepared(rejects, items, model, shards, OP.components_table(items.sparkSession, pca))


def seeded(start: OC.Centroids) -> Callable[[DataFrame], OC.Centroids]:
    return lambda items: OK.lloyd(items, start).centroids


def write_build(build: Prepared, folder: str, fmt: str = "parquet", workers: DataFrame | None = None) -> BuildOutput:
    """Write ``build`` to ``folder`` and mark it complete last.

    With ``fmt='text'``, the dictionary and the centroids are one text file each and shards are CSV.
    With ``workers``, a manifest names the size and the host of every centre.
    """
    spark = build.items.sparkSession
    centres = OC.centroid_frame(spark, build.model)
    outputs = [
        lambda: build.rejects.write.parquet(f"{folder}/quarantine"),
        lambda: TX.write_id_dictionary(build.items, f"{folder}/dictionary", fmt, single_file=fmt == "text"),
        lambda: TX.write_centroids(centres, f"{folder}/centroids", fmt),
        lambda: SH.write_cluster_shards_csv(build.shards, f"{folder}/shards") if fmt == "text"
        else SH.write_cluster_shards_parquet(build.shards, f"{folder}/shards", extra=("reduced",) if build.loadings is not None else ()),
    ]
    if build.loadings is not None:
        outputs.append(lambda: build.loadings.write.parquet(f"{folder}/loadings"))
    if workers is not None:
        sizes = spark.createDataFrame(list(build.sizes.items()), "cluster_id INT, cluster_size BIGINT")
        outputs.append(lambda: OT.shard_manifest(centres, sizes, workers).coalesce(1).write.parquet(f"{folder}/manifest"))
    # None of them reads another, so Spark can run their jobs side by side.
    with ThreadPoolExecutor(len(outputs)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write)) for write in outputs]:
            done.result()
    out = BuildOutput(folder, sum(build.sizes.values()), len(build.sizes))
    fs.write_text_file(spark, f"{folder}/{COMPLETE_MARKER}", json.dumps({"rows": out.rows, "clusters": out.clusters}))
    return out


def repeated_builds(spark: SparkSession, source_dir: str, start: OC.Centroids) -> Callable[[str, str], tuple[int, int]]:
    """A function ``(build id, folder)`` that runs a whole seeded build over the export as it is then.

    While the export's files stay the same, so do its items and the centres trained on them. These
    are then not computed again; every build still writes all of its own outputs.
    """
    known: dict[tuple, Prepared] = {}

    def build(build_id: str, folder: str) -> tuple[int, int]:
        path = tables.table_path(source_dir, "vector_lines")
        files = tuple(fs.list_files(spark, path))
        if files not in known:
            known.clear()
            build = prepare(tables.vector_lines(spark, source_dir), seeded(start))
            known[files] = replace(build, shards=written(build.shards, None, "labelled"))  # many builds read them
        out = write_build(known[files], folder)
        return out.rows, out.clusters

    return build


def publish_completion(spark: SparkSession, signal_dir: str, build_id: str, rows: int, clusters: int,
                       channel: str = OS.COMPLETION_CHANNEL) -> None:
    """Append one completion message naming ``build_id`` to the signal table."""
    if channel == OS.REQUEST_CHANNEL:
        raise ValueError("completions must not be published on the request channel")
    message = json.dumps({"build": build_id, "rows": rows, "clusters": clusters})
    now = dt.datetime.now(dt.timezone.utc)
    row = [(f"c-{uuid.uuid4().hex}", now, channel, message)]
    spark.createDataFrame(row, SIGNAL_SCHEMA).write.mode("append").parquet(signal_dir)


def shards_decoded(spark: SparkSession, out: BuildOutput, extra: tuple[str, ...] = ()) -> DataFrame:
    """Shard rows of a finished build with their ``item_id`` from its dictionary."""
    shards = spark.read.parquet(out.shards)
    dictionary = spark.read.parquet(out.dictionary)
    return shards.join(dictionary, "item_index", "inner").select(
        "item_index", "item_id", "cluster_id", "cluster_size", "vector", *extra
    )


def _announced(spark: SparkSession, build: Prepared, root: str | None, build_id: str | None, **kind) -> BuildOutput:
    base, bid = root or fresh_dir(spark, "builds"), build_id or f"build-{uuid.uuid4().hex[:12]}"
    out = write_build(build, f"{base}/{bid}", **kind)
    publish_completion(spark, f"{base}/signals", bid, out.rows, out.clusters)
    return out


def build_index(spark: SparkSession, source_dir: str, root: str | None = None, build_id: str | None = None,
                k: int = OK.DEFAULT_K, max_iter: int = OK.DEFAULT_MAX_ITER, seed: int = 42) -> DataFrame:
    """The original build: k-means|| start, 10 centres, shards of original vectors; announced on completion."""
    train = lambda items: OK.kmeans_parallel(items, k, max_iter, seed=seed).centroids
    return shards_decoded(spark, _announced(spark, prepare(tables.vector_lines(spark, source_dir), train), root, build_id))


def build_index_seeded(spark: SparkSession, source_dir: str, root: str | None = None,
                       build_id: str | None = None) -> DataFrame:
    """The reproducible build started from the saved start centres."""
    build = prepare(tables.vector_lines(spark, source_dir), seeded(start_model(spark, source_dir)))
    return shards_decoded(spark, _announced(spark, build, root, build_id))


def build_index_reduced(spark: SparkSession, source_dir: str, root: str | None = None,
                        build_id: str | None = None, pca_dim: int = 8) -> DataFrame:
    """Build with PCA to ``pca_dim`` before clustering; shards keep the original vectors."""
    build = prepare_reduced(tables.vector_lines(spark, source_dir), start_model(spark, source_dir), pca_dim)
    return shards_decoded(spark, _announced(spark, build, root, build_id), extra=("reduced",))


def build_index_from_files(spark: SparkSession, export_dir: str, start: OC.Centroids, workers: DataFrame,
                           root: str | None = None, build_id: str | None = None) -> DataFrame:
    """The whole path from a folder of export text files to CSV shards placed on index hosts.

    File names carry the export time, so an item's current line is the one in the greatest file
    name. Writes the text formats that the hosts load, and a manifest of centres, sizes and
    hosts. Returns ``item_index, cluster_id, cluster_size, vector, worker`` as read back.
    """
    build = prepare(TX.scan_vector_lines(spark, export_dir), seeded(start))
    out = _announced(spark, build, root, build_id, fmt="text", workers=workers)
    records = SH.read_csv_shards(spark, out.shards).withColumn("vector", V.parse_vector_text("vector_text"))
    return OT.place_clusters(records, workers).select("item_index", "cluster_id", "cluster_size", "vector", "worker")


def reduce_vectors_job(spark: SparkSession, source_dir: str, out: str | None = None, pca_dim: int = 8) -> DataFrame:
    """Parse, number, fit PCA and write each item's reduced vector; the loadings are saved too."""
    folder = out or fresh_dir(spark, "reduced")
    lines = tables.vector_lines(spark, source_dir)
    indexed = OI.dense_rank_ids(OL.current_vectors(OL.parse_vectors(lines)), unique=True)
    model = OP.fit(indexed, pca_dim)
    OP.components_table(spark, model).write.parquet(f"{folder}/loadings")
    OP.project(indexed, model).select("item_index", "item_id", "reduced").write.parquet(f"{folder}/reduced")
    return spark.read.parquet(f"{folder}/reduced")


def publish_ready(spark: SparkSession, source_dir: str, build_id: str = "build-0", root: str | None = None,
                  signal_dir: str | None = None) -> DataFrame:
    """Assign current vectors to the saved centres, write shards, then announce the build.

    The completion row is appended to the signal table at ``signal_dir`` (by default
    ``<root>/signals``) only after the shard write has committed and the build is marked complete; a
    failed write raises before anything is published. The result is the announced row read back.
    """
    base = root or fresh_dir(spark, "publish")
    signals, model = signal_dir or f"{base}/signals", start_model(spark, source_dir)
    out = write_build(prepare(tables.vector_lines(spark, source_dir), lambda items: model), f"{base}/{build_id}")
    publish_completion(spark, signals, build_id, out.rows, out.clusters)
    announced = OS.parse_completions(spark.read.schema(SIGNAL_SCHEMA).parquet(signals))
    return announced.where(F.col("build") == F.lit(build_id)).select(
        F.col("build").alias("build_id"),
        F.lit(OS.COMPLETION_CHANNEL).alias("channel"),
        "rows",
        "clusters",
    )


def audit(spark: SparkSession, lines: DataFrame, out: BuildOutput) -> DataFrame:
    """Check a finished build against itself and its input; one row of violation counts."""
    checkpoint_dir(spark)
    # Read three times below; checkpointed so the export is parsed once.
    items = (
        OL.current_vectors(OL.parse_vectors(lines))
        .select("item_id", F.col("vector").alias("cur_vector"))
        .checkpoint(eager=True)
        .withColumn("_live", F.lit(True))
    )
    dictionary = spark.read.parquet(out.dictionary)
    shards = spark.read.parquet(out.shards)
    model = OC.collect_centroids(spark.read.parquet(out.centroids))
    n_items = items.count()
    entries = (
        dictionary.withColumn("_ixs", F.count(F.lit(1)).over(Window.partitionBy("item_index")))
        .withColumn("_ids", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
        .where(F.col("item_id").isNotNull() & F.col("item_index").isNotNull())
    )
    bad = (
        F.col("_live").isNull()
        | (F.col("_ids") > 1)
        | (F.col("_ixs") > 1)
        | (F.col("item_index") < 0)
        | (F.col("item_index") >= F.lit(n_items))
    )
    checked = entries.join(items.select("item_id", "_live"), "item_id", "left")
    dict_stats = checked.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(bad, F.lit(1))).alias("bad")).first()
    # One pass over the shards checks the label, the stored cluster size, the item and the vector of each row.
    sizes = shards.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = shards.join(F.broadcast(sizes), "cluster_id", "left")
    relabelled = OC.assign(sized.withColumnRenamed("cluster_id", "_written"), model).select(
        "item_index",
        "vector",
        (F.col("cluster_id") != F.col("_written")).alias("_wrong_cluster"),
        (F.col("_n") != F.col("cluster_size")).alias("_wrong_size"),
    )
    decoded = relabelled.join(dictionary.dropDuplicates(["item_index"]), "item_index", "left")
    same_vector = F.coalesce(F.col("vector") == F.col("cur_vector"), F.lit(False))
    per_item = decoded.join(items, "item_id", "left").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("_live").alias("_live_rows"),
        F.count_if("_wrong_cluster").alias("wrong_cluster"),
        F.count_if("_wrong_size").alias("wrong_size"),
        F.count_if(~same_vector).alias("wrong_vector"),
    )
    shard_stats = per_item.agg(
        F.count_if(F.col("_live_rows") > 0).alias("found"),
        F.count_if(F.col("item_id").isNotNull() & (F.col("_rows") > 1)).alias("repeated"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("wrong_cluster", "wrong_size", "wrong_vector")],
    ).first()
    row = [(n_items, dict_stats["rows"], dict_stats["bad"], n_items - shard_stats["found"], shard_stats["repeated"],
            shard_stats["wrong_cluster"], shard_stats["wrong_size"], shard_stats["wrong_vector"])]
    return spark.createDataFrame(
        row,
        "items BIGINT, dictionary_rows BIGINT, bad_dictionary BIGINT, missing_items BIGINT, repeated_items BIGINT, "
        "wrong_cluster BIGINT, wrong_size BIGINT, wrong_vector BIGINT",
    )


def audit_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the seeded build, then audit its dictionary, centroids and shards."""
    base = root or fresh_dir(spark, "audit")
    lines = tables.vector_lines(spark, source_dir)
    out = write_build(prepare(lines, seeded(start_model(spark, source_dir))), f"{base}/build")
    return audit(spark, lines, out)
