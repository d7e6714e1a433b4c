"""Temperature mixing of sources, realised as budgeted permutations of blocks.

A source with the share p of all tokens gets a weight in proportion to p ** exponent.
An exponent of 1 keeps the corpus as it is, 0 makes all sources equal.  The exponent is
bisected so that the weights reach a target entropy, but no source is repeated more often
than a limit.  The budget is chosen so that the least repeated source appears exactly
once: nothing is dropped, smaller sources are repeated.

Each source is dealt into blocks by a hash.  An epoch is a permutation of its blocks; of
the last, partial epoch only as many blocks are taken as the budget allows, the last one
up to a document.  Everything runs on built-in functions, texts are never shuffled, and a
source of any size is spread over all tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystate.session import work_root

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixingGoal:
    """Entropy to reach, as a share of the highest possible, and the most copies of one document."""

    entropy_share: float = 0.98
    max_repeats: float = 3.0
    block_tokens: int = 1_000_000
    seed: int = 17


def mixture(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy share and highest repetition of the mixture that each exponent gives.

    ``sources`` has the column ``share``; the sums are taken in Spark, so any number of
    sources will do.
    """
    share, sums = F.col("share"), []
    for i, x in enumerate(exponents):
        power = F.pow(share, F.lit(x))
        sums += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log(share)).alias(f"l{i}")]
    row = sources.agg(F.count("*").alias("n"), F.max("share").alias("top"), F.min("share").alias("low"), *sums).first()
    most = math.log(row["n"]) if row["n"] > 1 else 1.0
    result = []
    for i, x in enumerate(exponents):
        entropy = math.log(row[f"z{i}"]) - x * row[f"l{i}"] / row[f"z{i}"]
        result.append((entropy / most if row["n"] > 1 else 1.0, (row["top"] / row["low"]) ** (1 - x)))
    return result


def bisect_exponent(sources: DataFrame, goal: MixingGoal, steps: int = 3, grid: int = 16) -> float:
    """The highest exponent that reaches the entropy, or the lowest within the repetition limit.

    Each step looks at ``grid`` exponents in one job and goes on between two of them.
    """
    low, high = 0.0, 1.0
    for _ in range(steps):
        points = [low + (high - low) * i / grid for i in range(grid + 1)]
        enough = [e < goal.entropy_share and r <= goal.max_repeats for e, r in mixture(sources, points)]
        # From 1 downwards the entropy rises and so does repetition: stop where either condition ends.
        i = grid
        while i > 0 and enough[i]:
            i -= 1
        low, high = points[i], points[min(grid, i + 1)]
    return high


def _place(seed: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def _unit(place: Column) -> Column:
    """A hash as a number from 0 to 1."""
    return place.cast("double") / F.lit(2.0**64) + 0.5


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    goal: MixingGoal = MixingGoal(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document and epoch it is used in.

    Columns: the columns named in ``keep``, then doc_id, source, n_tokens (words), epoch,
    block, slot and place.  Reading by (slot, source, block, place) gives the training
    order: at any slot, the part of each source seen so far follows its weight.

    Every document appears at least once.  Rows without a source form a source of their
    own.  A document without words costs nothing and appears in each full epoch.  Repeated
    rows are repeated documents.  An empty table gives an empty result.
    """
    work_root(spark)
    source, tokens = F.coalesce(F.col(source_col).cast("string"), F.lit("")), F.regexp_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORD))
    own = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        source.alias("source_key"),
        tokens.cast("long").alias("n_tokens"),
        _place(goal.seed, F.col(id_col)).alias("place"),
        *own,
    )
    slim = rows.select("source_key", "n_tokens", "place").checkpoint()
    totals = slim.groupBy("source_key").agg(F.sum("n_tokens").alias("tokens"))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    filled = totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(max(1, everything))).checkpoint()
    exponent = bisect_exponent(filled, goal) if everything else 1.0
    top = filled.agg(F.max("share")).first()[0] or 1.0

    plan = totals.join(filled.select("source_key", "share"), "source_key", "left").select(
        "source_key",
        F.greatest(F.lit(1), F.ceil(F.col("tokens") / goal.block_tokens)).alias("blocks"),
        F.coalesce(F.pow(F.lit(top) / F.col("share"), F.lit(1 - exponent)), F.lit(1.0)).alias("repeats"),
        "tokens",
    )
    plan = plan.withColumn("whole", F.floor("repeats")).withColumn(
        "budget", F.floor((F.col("repeats") - F.col("whole")) * F.col("tokens"))
    )
    block = F.pmod(F.shiftright("place", 20), F.col("blocks")).alias("block")

    # The partial epoch: blocks in the order of its permutation, then documents of the block where the budget ends.
    dealt = slim.join(plan, "source_key").select("source_key", "n_tokens", "place", "whole", "budget", block)
    turn = _place(goal.seed, F.col("source_key"), F.col("whole"), F.col("block"))
    of_blocks = dealt.groupBy("source_key", "whole", "budget", "block").agg(F.sum("n_tokens").alias("n")).withColumn("turn", turn)
    running = F.sum("n").over(Window.partitionBy("source_key").orderBy("turn"))
    last = (
        of_blocks.withColumn("upto", running)
        .where("upto > budget")
        .groupBy("source_key")
        .agg(F.min(F.struct("turn", "block", (F.col("budget") - F.col("upto") + F.col("n")).alias("left"))).alias("last"))
        .select("source_key", "last.*")
    )
    inside = dealt.join(last, ["source_key", "block"]).groupBy("source_key", "left", "place").agg(F.sum("n_tokens").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source_key").orderBy("place"))
    fits = inside.withColumn("upto", upto).where("upto <= left").groupBy("source_key").agg(F.max("place").alias("last_place"))
    limits = plan.join(last.select("source_key", F.col("turn").alias("last_turn")), "source_key", "left").join(fits, "source_key", "left")
    limits = limits.select("source_key", "blocks", "repeats", "whole", "last_turn", "last_place").checkpoint()

    placed = rows.join(limits, "source_key").withColumn("block", block)
    taken = (turn < F.col("last_turn")) | ((turn == F.col("last_turn")) & (F.col("place") <= F.col("last_place")))
    extra = taken & (F.col("n_tokens") > 0)
    epochs = F.sequence(F.lit(0).cast("long"), F.col("whole") - F.when(extra, 0).otherwise(1))
    used = placed.withColumn("epoch", F.explode(epochs))
    position = _unit(_place(goal.seed, F.col("source_key"), F.col("epoch"), F.col("block")))
    return used.select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)],
        *[c for c in ("doc_id", "source", "n_tokens", "epoch", "block") if c not in keep],
        F.least(F.lit(1.0), (F.col("epoch") + position) / F.col("repeats")).alias("slot"),
        _place(goal.seed, F.col("epoch"), F.col("place")).alias("place"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes the sources of the ``documents`` table; returns the training order without the texts."""
    return mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"))
