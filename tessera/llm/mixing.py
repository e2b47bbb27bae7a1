"""Interleave sources so that every stretch of the corpus has the target weights.

Each source is a queue of blocks of equal size. A source with weight w must
have its block k in the window from k / w to (k + 1) / w; serving the earliest
deadline among the released blocks keeps every source within one block of its
share at any time. Weights are whole numbers, so the schedule repeats after as
many slots as their sum and is worked out for one period only. At the slot
where a source runs out, a new phase shares its weight among the others.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.running_totals import with_running_total
from tessera.sources.tables import read_table

BLOCK_BYTES = 1 << 16
#: Weights are exact where whole numbers with a sum up to this state them, else rounded to parts of it.
PERIOD = 1 << 20
#: Without given weights, a source weighs as much as this power of its size: large sources lose, small ones gain.
SIZE_POWER = 0.5


def quotas(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """The weights as whole numbers: blocks of each source in one period, at least one."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    common = math.gcd(*(int(w * scale) for w in exact.values()))
    total = sum(exact.values())
    if total * scale / common <= period:
        return {s: int(w * scale) // common for s, w in exact.items()}
    parts = {s: w / total * period for s, w in exact.items()}
    whole = {s: max(int(x), 1) for s, x in parts.items()}
    for s in sorted(parts, key=lambda s: (int(parts[s]) - parts[s], s))[:max(period - sum(whole.values()), 0)]:
        whole[s] += 1
    return whole


def earliest_deadline_first(blocks: dict[str, int]) -> Iterator[str]:
    """The source of each slot of a period in which each source has so many blocks."""
    period = sum(blocks.values())
    released: list[tuple[int, int, str, int]] = []
    waiting = [(0, s, 0) for s in blocks]
    heapq.heapify(waiting)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(k + 1) * period // blocks[s]), -blocks[s], s, k))
        _, _, s, k = heapq.heappop(released)
        yield s
        if k + 1 < blocks[s]:
            heapq.heappush(waiting, ((k + 1) * period // blocks[s], s, k + 1))


def plan_phases(available: dict[str, int], weights: dict[str, float], period: int = PERIOD) -> list[dict]:
    """Phases of the schedule: their first slots and lengths, and for each source its blocks in a period and in the phase.

    A phase ends at the slot where a source runs out. Sources without a weight follow when all others are done.
    """
    left = {s: n for s, n in available.items() if n > 0}
    phases, first_slot, done = [], 0, {s: 0 for s in left}
    while left:
        blocks = quotas({s: weights[s] for s in left if weights.get(s, 0) > 0} or {s: 1 for s in left}, period)
        turns: dict[str, list[int]] = {s: [] for s in blocks}
        for slot, s in enumerate(earliest_deadline_first(blocks)):
            turns[s].append(slot)
            if len(turns[s]) == left[s]:
                length = slot + 1
                break
        else:
            length = min((left[s] - 1) // n * (slot + 1) + turns[s][(left[s] - 1) % n] + 1 for s, n in blocks.items())
        periods, rest = divmod(length, sum(blocks.values()))
        served = {s: periods * n + bisect_left(turns[s], rest) for s, n in blocks.items()}
        phases.append({"phase": len(phases), "first_slot": first_slot, "length": length, "blocks": blocks,
                       "first_blocks": {s: done[s] for s in blocks}, "served": served})
        first_slot += length
        for s, n in served.items():
            done[s] += n
            left[s] -= n
            if not left[s]:
                del left[s]
    return phases


def _slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for phase, length, sources, counts in zip(frame["phase"], frame["length"], frame["sources"], frame["counts"]):
            order = islice(earliest_deadline_first(dict(zip(sources, counts.tolist()))), length)
            order = pd.DataFrame({"s": list(order)})
            order["k"] = order.groupby("s").cumcount()
            yield pd.DataFrame({"p": phase, "s": order["s"], "k": order["k"], "in_period": range(len(order))})


def schedule_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES,
                     size_power: float = SIZE_POWER, period: int = PERIOD, size: Column | None = None) -> DataFrame:
    """Add to each row of ``docs`` (doc_id, source and text or ``size``) its ``slot`` and its ``place`` in the slot.

    Read by slot and place, any stretch has each source's target share of bytes,
    within one block, for as long as the source lasts. Every row stays, once.
    ``weights`` maps sources to target weights; sources it leaves out follow at
    the end. Without it, weights are a power of the sources' sizes. A null source
    is a source of its own; null and empty texts count one byte. A text longer
    than a block takes the time of several. The driver holds a few numbers for
    each source and phase.
    """
    if not {"slot", "place"}.isdisjoint(docs.columns):
        raise ValueError("docs has a column named slot or place already")
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(F.col("text").cast("string")) if size is None else size, F.lit(0)).cast("long") + 1
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
                        F.col("doc_id").alias("id"), size.alias("size"))
    totals = {r["key"]: r["n"] for r in keyed.groupBy("key").agg(F.sum("size").alias("n")).collect()}
    shares = ({"=" + s: w for s, w in weights.items()} if weights is not None
              else {s: n ** size_power for s, n in totals.items()})
    phases = plan_phases({s: (n - 1) // block_bytes + 1 for s, n in totals.items()}, shares, period)
    spans = spark.createDataFrame(
        [(s, p["phase"], p["first_slot"], sum(p["blocks"].values()), n, p["first_blocks"][s],
          p["first_blocks"][s] + p["served"][s]) for p in phases for s, n in p["blocks"].items()],
        "source_key string, phase int, first_slot long, period long, n long, first_block long, end_block long")
    slots = (spark.createDataFrame(
        [(p["phase"], p["length"], list(p["blocks"]), list(p["blocks"].values())) for p in phases],
        "phase int, length long, sources array<string>, counts array<long>")
        .mapInPandas(_slots, "p int, s string, k long, in_period long"))
    blocks = with_running_total(keyed, "key", ["id", "size"], F.col("size"), "before").withColumn(
        "block", F.floor(F.col("before") / block_bytes))
    placed = blocks.join(spans, (F.col("key") == F.col("source_key")) & (F.col("block") >= F.col("first_block"))
                         & (F.col("block") < F.col("end_block")))
    ahead = F.col("block") - F.col("first_block")
    return (placed.withColumn("turn", ahead % F.col("n"))
            .join(slots, (F.col("phase") == F.col("p")) & (F.col("key") == F.col("s")) & (F.col("turn") == F.col("k")))
            .select("row.*", (F.col("first_slot") + F.floor(ahead / F.col("n")) * F.col("period") + F.col("in_period")).alias("slot"),
                    (F.col("before") % block_bytes).alias("place")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document comes in a corpus that mixes the sources by the square root of their sizes."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.octet_length("text").cast("long").alias("n_bytes"))
    return schedule_sources(docs, size=F.col("n_bytes"))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` in the order of the mixed corpus; its columns may have any names.

    The schedule is made from ids and sizes, so texts move only to meet it and to be sorted.
    Rows with the same doc_id, source and text stay together.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"),
                        F.xxhash64("doc_id", "source", "text").alias("digest"))
    sizes = keyed.groupBy(F.col("id").alias("doc_id"), F.col("digest").alias("text_digest")).agg(
        F.first("row.source").alias("source"), F.sum(F.octet_length("row.text")).alias("size"))
    slots = schedule_sources(sizes, size=F.col("size")).select("doc_id", "text_digest", "slot", "place")
    return (keyed.join(slots, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_digest")))
            .orderBy("slot", "place", "id").select("row.*"))
