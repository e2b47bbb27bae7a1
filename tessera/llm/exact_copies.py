"""Exact duplicates, found by a stream whose state never expires.

Documents arrive in micro-batches. State on the executors' disks keeps, for
each digest ever seen, the smallest document id, where that document's
content lies and how many have come. A digest that was seen before is only a
hint: the full texts are compared before a document counts as a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.staging import checkpoint
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

_STORE = "spark.sql.streaming.stateStore"
#: State lies on disk. All stores of an executor share a fixed amount of memory, and without
#: space set aside in advance many small ones stay small on disk.
STATE_SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STORE}.rocksdb.writeBufferSizeMB": "8",
}
FILES_PER_BATCH = 2000
#: Rows of one digest are spread over so many keys while they look for their group, and compared in parts of this size.
SALTS, ROWS_AT_ONCE = 16, 10_000


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _first_seen(spark: SparkSession, arrivals: str, files_per_batch: int) -> DataFrame:
    """Run the stored arrivals through the keyed state; its last word on each digest."""
    schema = spark.read.parquet(arrivals).schema
    updates, progress = fresh_dir(spark, "digest_updates"), fresh_dir(spark, "digest_state")

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")

    earlier = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        seen = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
                .select("digest", F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"),
                                           F.col("_metadata.file_path").alias("file"),
                                           F.col("_metadata.row_index").alias("at")).alias("found"))
                .groupBy("digest").agg(F.min("found").alias("first"), F.count("*").alias("n")))
        query = (seen.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
                 .option("checkpointLocation", progress).start())
        query.awaitTermination()
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    latest = spark.read.schema("digest string, first struct<unnamed: boolean, id: long, file: string, at: long>, "
                               "n long, batch long").parquet(updates)
    # Counts only grow, so the largest belongs to the last update.
    return latest.groupBy("digest").agg(F.max_by("first", "n").alias("first"), F.max("n").alias("n"))


def find_exact_copies(docs: DataFrame, digest=sha256_of, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Decide for each row of ``docs`` whether it stays.

    ``docs`` needs doc_id and text. Texts are equal when identical after each
    run of ASCII white space is replaced by one space; a null text is empty.
    The row with the smallest doc_id stays; a null doc_id comes after all
    others, and of rows that repeat one, one stays. Returns one row per row:
    row (all its columns as a struct), keep_id, group_size, kept and digest.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    typed = docs.select(*[F.col(f"`{c}`").cast("long").alias(c) if c == "doc_id" else F.col(f"`{c}`")
                          for c in docs.columns])
    arrivals = fresh_dir(spark, "arrivals")
    typed.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                 digest(normalised(F.col("text"))).alias("digest")).write.option("compression", "zstd").parquet(arrivals)
    stored = spark.read.parquet(arrivals).select(
        "row", "digest", F.struct(F.col("_metadata.file_path").alias("file"),
                                  F.col("_metadata.row_index").alias("at")).alias("place"))
    if not stored.head(1):
        return stored.select("row", F.col("row.doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                             F.lit(True).alias("kept"), "digest")
    seen = checkpoint(_first_seen(spark, arrivals, files_per_batch), "digests")
    repeated = seen.where("n > 1").select("digest", "n", F.struct("first.file", "first.at").alias("first_place"))

    # Full texts decide: a row that differs from the first of its digest belongs to a group of its own text.
    salt = F.pmod(F.xxhash64("place"), F.lit(SALTS))
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    # Written once, since both sides of the comparison read it: only the rows whose digest came more than once.
    found = checkpoint(
        stored.select("place", "digest", "row.doc_id", "row.text", salt.alias("salt"))
        .join(repeated.withColumn("salt", salts), ["digest", "salt"])
        .withColumn("parts", 1 + F.floor(F.col("n") / ROWS_AT_ONCE))
        .select("place", "digest", "doc_id", normalised(F.col("text")).alias("text"), "first_place", "parts",
                F.pmod(F.xxhash64("place"), F.col("parts")).alias("part")), "repeats")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    firsts = found.where(F.col("place") == F.col("first_place")).select(
        "digest", F.col("text").alias("first_text"), every_part)
    hits = checkpoint(
        found.join(firsts, ["digest", "part"])
        .select("place", "digest", "doc_id", "parts", "part", F.when(F.col("text") == F.col("first_text"), F.lit(""))
                .otherwise(F.concat(F.lit("="), "text")).alias("own")), "hits")
    groups = hits.groupBy("digest", "own").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")).alias("keep"),
        F.count("*").alias("group_size"), F.first("parts").alias("parts"))
    decided = (hits.join(groups.select("digest", "own", "keep", "group_size", every_part), ["digest", "own", "part"])
               .select(F.col("place").alias("of"), "keep", "group_size"))
    return (stored.join(decided, F.col("place") == F.col("of"), "left")
            .select("row", F.when(F.col("of").isNull(), F.col("row.doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("of").isNull() | (F.col("keep.place") == F.col("place"))).alias("kept"), "digest"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_exact_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept",
                                          F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text."""
    return find_exact_copies(docs).where("kept").select("row.*")
