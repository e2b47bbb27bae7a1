"""Staging tables between steps, and cutting long lineages.

Intermediate tables are written as Parquet below the shared checkpoint
folder and read back. A job that reads a staged table restarts from it
after a lost executor instead of recomputing everything upstream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_dir

#: Spark's setting for deleting the shuffle files of a query when it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_table(df: DataFrame, path: str | None = None, name: str = "staged") -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Without ``path`` every call has a folder of its own, so earlier results stay readable.
    """
    spark = df.sparkSession
    target = path or fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Put ``df`` in the place of the table at ``path``, which ``df`` may read.

    The new version is written in full to a folder beside ``path`` and then
    renamed. A write that fails leaves the old table as it was. The old version
    stays beside it under a name that ends in ``.before-`` and the run's id.
    """
    spark = df.sparkSession
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    df.write.parquet(f"{path}.new-{run}")
    jvm = spark.sparkContext._jvm
    now, new, before = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.new-{run}", f"{path}.before-{run}"))
    files = now.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(now) and not files.rename(now, before):
        raise OSError(f"{path} can't be set aside; the new version is in {new}")
    if not files.rename(new, now):
        files.rename(before, now)
        raise OSError(f"{new} can't be renamed to {path}")
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` to ``path`` unless a table is there already.

    The table gets its name when it is complete. So a job that was stopped while it
    wrote starts over, and never takes an unfinished table for a whole one.
    """
    spark = df.sparkSession
    jvm, new = spark.sparkContext._jvm, f"{path}.new-{uuid.uuid4().hex[:12]}"
    target, written = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(new)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    df.write.partitionBy(*partition_by).parquet(new)
    if not files.rename(written, target):
        raise OSError(f"{new} can't be renamed to {path}")


def publish_together(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write several tables as the next version of the set at ``path`` and return them as stored.

    All are written to a folder that nobody reads yet, which is then given its version
    number in one step. A run that is stopped before leaves the version before in
    force, so readers never meet tables of different runs. Earlier versions are kept.
    """
    spark = next(iter(tables.values())).sparkSession
    version, new = latest_version(spark, path) + 1, f"{path}/_new-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{new}/{name}")
    jvm = spark.sparkContext._jvm
    written, target = jvm.org.apache.hadoop.fs.Path(new), jvm.org.apache.hadoop.fs.Path(f"{path}/version={version}")
    if not written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(written, target):
        raise OSError(f"{new} can't be renamed to {target}")
    return {name: published(spark, path, name) for name in tables}


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the version in force at ``path``, 0 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(name.removeprefix("version=")) for name in names if name.startswith("version=")), default=0)


def published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the version in force at ``path``."""
    return spark.read.parquet(f"{path}/version={latest_version(spark, path)}/{name}")


def checkpoint(df: DataFrame, name: str = "checkpoint") -> DataFrame:
    """Cut the lineage: write ``df`` once to a new table in the shared folder.

    One job computes and writes the rows (``Dataset.checkpoint`` would
    compute them a second time to save them); the returned DataFrame reads
    the table, and its row count comes from the Parquet footers.
    What the job shuffled is deleted as soon as the table is written, not when
    the driver next collects garbage, so steps don't add up on the executors' disks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(RELEASE_SHUFFLES) if before is None else spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.parquet(path)
