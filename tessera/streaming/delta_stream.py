"""Structured Streaming over the occurrence change feed.

Feed files land in a folder in arrival order and are read as a file stream.

``geocode_new_coordinates`` geocodes only coordinates that upserts bring and
neither the snapshot's point set nor an earlier micro-batch holds. Each
batch anti-joins its distinct coordinates with the snapshot point set and
with the coordinates earlier batches wrote, joins the rest with the static
layer and writes them as its own folder of the match table. A coordinate
that matched nothing writes nothing, so seeing it again changes nothing:
the output equals de-duplicating the stream on the coordinate without
keeping every coordinate ever seen as streaming state. A batch replayed
after a restart overwrites its own folder, so the output is exactly-once.

``maintain_cell_counts`` keeps per-cell record counts current. Its state is
kept by micro-batch id in the shared folder: the winning version of every
record the feed has touched, the counts per cell, and the batch that last
wrote each bucket of record versions. Each batch reads the state before it,
applies its changes (a moved record leaves its old cell and enters its new
one, a delete leaves, stale and repeated changes do nothing) and writes the
counts and the buckets it touched; all other buckets stay where they are.
A batch replayed after a restart has the same id and rewrites the same
tables, so the final counts do not depend on restarts.

Both jobs store what they look up (snapshot point set and match table, or
snapshot and version tables) partitioned by a hash bucket of the key, the
coordinate or the record id. Each batch lists the buckets its keys fall in (at most the
bucket count, a few hundred kilobytes at the largest) and filters the tables
on that list, so partition pruning limits the scan to those buckets instead
of the whole snapshot; the lookup itself joins on (bucket, key). Whether to
broadcast the batch's keys is left to the planner's size estimates and
adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.coords import LAT, LON, is_complete, positive_zero
from tessera.operators.spatial_join import PolygonIndex, index_polygons, spatial_join
from tessera.operators.staging import write_once
from tessera.plans.delta import SNAPSHOT_ARRIVAL

FEED_SCHEMA = T.StructType([
    T.StructField("gbifid", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("datasetkey", T.StringType()), T.StructField("specieskey", T.LongType()),
    T.StructField("countrycode", T.StringType()), T.StructField(LAT, T.DoubleType()),
    T.StructField(LON, T.DoubleType()), T.StructField("eventdate", T.TimestampType()),
    T.StructField("lastinterpreted", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
])

VERSION_COLUMNS = ["gbifid", "_li", "_arr", "_rank", LAT, LON]
BUCKET = "_bucket"
ROWS_PER_BUCKET = 4_000_000   # snapshot rows per id bucket when the bucket count is not given
MAX_BUCKETS = 65_536


def id_bucket(n_buckets: int):
    """Hash bucket of the record id, the partition column of the state tables."""
    return F.pmod(F.xxhash64("gbifid"), F.lit(n_buckets)).cast("int").alias(BUCKET)


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed as a stream, one landing file per micro-batch by default."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


# --- new coordinates --------------------------------------------------------------

def coordinate_bucket(n_buckets: int):
    """Hash bucket of a coordinate (after -0.0 becomes 0.0), the partition column of point tables."""
    return F.pmod(F.xxhash64(LAT, LON), F.lit(n_buckets)).cast("int").alias(BUCKET)


def sized_buckets(df: DataFrame, n_buckets: int | None) -> int:
    """``n_buckets``, or one bucket per ``ROWS_PER_BUCKET`` rows of ``df`` (one footer-only count)."""
    if n_buckets is not None:
        return n_buckets
    return min(MAX_BUCKETS, max(1, -(-df.count() // ROWS_PER_BUCKET)))


def stored_buckets(df: DataFrame, n_buckets: int | None, path: str) -> int:
    """The bucket count stored at ``path``; the first start stores the one that suits ``df``."""
    spark = df.sparkSession
    write_once(spark.createDataFrame([(sized_buckets(df, n_buckets),)], "n_buckets int").coalesce(1), path)
    return spark.read.parquet(path).first()["n_buckets"]


def write_bucketed(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by its bucket column, one file per bucket."""
    df.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


class NewCoordinateGeocoder:
    """The batch function of ``geocode_new_coordinates`` and the tables it reads."""

    def __init__(self, spark: SparkSession, snapshot_points: DataFrame, index: PolygonIndex,
                 output_path: str, id_col: str = "id", n_buckets: int | None = None):
        self.spark, self.index, self.id_col = spark, index, id_col
        self.output_path = output_path.rstrip("/")
        known = snapshot_points.select(positive_zero(LAT).alias(LAT), positive_zero(LON).alias(LON))
        self.output_schema = T.StructType([
            T.StructField(id_col, index.cells.schema[id_col].dataType), T.StructField(LAT, T.DoubleType()),
            T.StructField(LON, T.DoubleType()), T.StructField("batch", T.LongType()),
            T.StructField(BUCKET, T.IntegerType())])
        # Creates the table's folder on the first start and leaves earlier batches alone on a restart.
        (spark.createDataFrame([], self.output_schema).write.mode("ignore")
         .partitionBy("batch", BUCKET).parquet(self.output_path))
        # Bucket count and snapshot points stay those of the first start, whatever the snapshot is by now.
        self.n_buckets = stored_buckets(known, n_buckets, f"{self.output_path}/_buckets")
        known_path = f"{self.output_path}/_snapshot_points"
        write_once(known.select(coordinate_bucket(self.n_buckets), LAT, LON).repartition(BUCKET), known_path, BUCKET)
        self.known = spark.read.schema(f"{LAT} double, {LON} double, {BUCKET} int").parquet(known_path)

    def written_before(self, batch_id: int) -> DataFrame:
        """Matches written by the batches before ``batch_id``."""
        return (self.spark.read.schema(self.output_schema).option("basePath", self.output_path)
                .parquet(self.output_path).where(F.col("batch") < batch_id))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keys = [BUCKET, LAT, LON]
        cand = (batch.where((F.col("op") == "upsert") & is_complete())
                .select(positive_zero(LAT).alias(LAT), positive_zero(LON).alias(LON)).distinct()
                .select(coordinate_bucket(self.n_buckets), LAT, LON))
        buckets = touched_buckets(cand)
        known = self.known.where(F.col(BUCKET).isin(buckets))
        earlier = self.written_before(batch_id).where(F.col(BUCKET).isin(buckets)).select(*keys)
        new = cand.join(known, keys, "left_anti").join(earlier, keys, "left_anti")
        matches = spatial_join(new, self.index).select(self.id_col, LAT, LON, BUCKET)
        write_bucketed(matches, f"{self.output_path}/batch={batch_id}")


def geocode_new_coordinates(feed: DataFrame, snapshot_points: DataFrame,
                            layer: DataFrame | PolygonIndex, output_path: str,
                            checkpoint_path: str, id_col: str = "id",
                            n_buckets: int | None = None) -> StreamingQuery:
    """Start the stream that writes (id, latitude, longitude) for new coordinates.

    The match table at ``output_path`` has one folder per micro-batch
    (``batch=N``) partitioned by coordinate bucket; read it with a schema
    holding ``id_col``, latitude and longitude.
    """
    spark = feed.sparkSession
    index = layer if isinstance(layer, PolygonIndex) else index_polygons(layer.select(id_col, "geometry"))
    geocoder = NewCoordinateGeocoder(spark, snapshot_points, index, output_path, id_col, n_buckets)
    return (feed.writeStream.foreachBatch(geocoder.apply)
            .option("checkpointLocation", checkpoint_path).start())


# --- per-cell counts ------------------------------------------------------------------

def touched_buckets(ids: DataFrame) -> list[int]:
    """Distinct buckets of a batch's ids: no more values than there are buckets."""
    return sorted(r[BUCKET] for r in ids.select(BUCKET).distinct().collect())


def lookup(table: DataFrame, ids: DataFrame, buckets: list[int]) -> DataFrame:
    """Rows of a bucket-partitioned ``table`` whose id is in ``ids``, reading only ``buckets``."""
    return table.where(F.col(BUCKET).isin(buckets)).join(ids, [BUCKET, "gbifid"], "left_semi")


def _versions(df: DataFrame, arrival, rank) -> DataFrame:
    return df.select("gbifid", F.col("lastinterpreted").alias("_li"), arrival.alias("_arr"),
                     rank.alias("_rank"), LAT, LON)


def _winner(df: DataFrame) -> DataFrame:
    v = F.struct("_li", "_arr", "_rank", LAT, LON)
    w = df.groupBy("gbifid").agg(F.max(v).alias("v"))
    return w.select("gbifid", *[F.col("v")[c].alias(c) for c in ("_li", "_arr", "_rank", LAT, LON)])


def _live_points(v: DataFrame, sign: int) -> DataFrame:
    live = v.where((F.col("_rank") == 0) & is_complete())
    return live.groupBy(LAT, LON).agg((F.count(F.lit(1)) * sign).alias("n"))


class CellCountState:
    """Paths of the versioned state tables and the batch function that advances them."""

    def __init__(self, spark: SparkSession, state_dir: str, snapshot: DataFrame,
                 index: PolygonIndex, initial_counts: DataFrame, id_col: str = "id",
                 n_buckets: int | None = None):
        self.spark, self.state_dir, self.index, self.id_col = spark, state_dir.rstrip("/"), index, id_col
        # A restart goes on from the stored snapshot and state, whatever the snapshot is by now.
        self.n_buckets = n_buckets = stored_buckets(snapshot, n_buckets, f"{self.state_dir}/buckets")
        snapshot_path = f"{self.state_dir}/snapshot"
        write_once(snapshot.select(id_bucket(n_buckets), "gbifid", "lastinterpreted", LAT, LON).repartition(BUCKET),
                   snapshot_path, BUCKET)
        self.snapshot = spark.read.parquet(snapshot_path)
        base = self._path("counts", -1)
        write_once(initial_counts.select(id_col, F.col("n_occurrences").cast("long")), base)
        self.version_schema = T.StructType([
            T.StructField(BUCKET, T.IntegerType()), T.StructField("gbifid", T.LongType()),
            T.StructField("_li", T.TimestampType()), T.StructField("_arr", T.LongType()), T.StructField("_rank", T.IntegerType()),
            T.StructField(LAT, T.DoubleType()), T.StructField(LON, T.DoubleType())])
        write_once(spark.createDataFrame([], f"{BUCKET} int, batch long"), self._path("written", -1))

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.state_dir}/{table}/batch={batch_id}"

    def versions(self, buckets: list[int], batch_id: int) -> DataFrame:
        """Record versions in ``buckets`` after ``batch_id``, each bucket from the batch that last wrote it."""
        written = self.spark.read.parquet(self._path("written", batch_id)).where(F.col(BUCKET).isin(buckets)).collect()
        if not written:
            return self.spark.createDataFrame([], self.version_schema)
        return (self.spark.read.schema(self.version_schema).option("basePath", f"{self.state_dir}/versions")
                .parquet(*[f"{self._path('versions', r['batch'])}/{BUCKET}={r[BUCKET]}" for r in written])
                .select(BUCKET, *VERSION_COLUMNS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        feed = batch.distinct()
        prev_counts = spark.read.parquet(self._path("counts", batch_id - 1))
        ids = feed.select(id_bucket(self.n_buckets), "gbifid").distinct()
        buckets = touched_buckets(ids)
        stored = self.versions(buckets, batch_id - 1)
        known = stored.join(ids, [BUCKET, "gbifid"], "left_semi").drop(BUCKET)
        from_snapshot = (lookup(self.snapshot, ids, buckets).drop(BUCKET)
                         .join(known.select("gbifid"), "gbifid", "left_anti"))
        old = known.unionByName(_versions(from_snapshot, F.lit(SNAPSHOT_ARRIVAL), F.lit(0)))
        changes = _versions(feed, F.unix_micros("ingested_at"),
                            F.when(F.col("op") == "delete", 1).otherwise(0))
        new = _winner(old.unionByName(changes))
        contrib = _live_points(new, 1).unionByName(_live_points(old, -1))
        delta = (spatial_join(contrib, self.index).groupBy(self.id_col)
                 .agg(F.sum("n").alias("d")))
        counts = (prev_counts.join(delta, self.id_col, "full_outer")
                  .select(self.id_col, (F.coalesce("n_occurrences", F.lit(0))
                                        + F.coalesce("d", F.lit(0))).alias("n_occurrences"))
                  .where(F.col("n_occurrences") != 0))
        versions = stored.join(ids, [BUCKET, "gbifid"], "left_anti").unionByName(
            new.select(id_bucket(self.n_buckets), *VERSION_COLUMNS))
        written = (spark.read.parquet(self._path("written", batch_id - 1)).where(~F.col(BUCKET).isin(buckets))
                   .unionByName(spark.createDataFrame([(b, batch_id) for b in buckets], f"{BUCKET} int, batch long")))
        counts.write.mode("overwrite").parquet(self._path("counts", batch_id))
        write_bucketed(versions, self._path("versions", batch_id))
        written.coalesce(1).write.mode("overwrite").parquet(self._path("written", batch_id))

    def latest_counts(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self._path("counts", batch_id))


def maintain_cell_counts(feed: DataFrame, state: CellCountState, checkpoint_path: str) -> StreamingQuery:
    """Start the stream that advances ``state`` once per micro-batch."""
    return (feed.writeStream.foreachBatch(state.apply)
            .option("checkpointLocation", checkpoint_path).start())


def last_batch_id(query: StreamingQuery) -> int:
    """Id of the last micro-batch that processed input (-1 when none did)."""
    ids = [p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0]
    return max(ids) if ids else -1
