"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight
(Efraimidis-Spirakis), and a source gives its documents in key order until its
word budget is reached.  A budget above the source's own size takes complete
epochs first and samples only the rest.

A source's documents are never sorted in one task: keys fall into ranges, the
range totals give each range its starting word count, and only rows of one
range are ordered together.

Defined results: a null text counts no words; a null source is a source of its
own, ordered last; rows that repeat an id share its key, and so its fate; a
source without words gets the target 0.  Keys depend on ids alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.storage import stored
from supplymart.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
KEY_STEPS = 1024  # ranges for each factor e between keys; none holds over 0.04% of documents of one weight


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: str) -> Column:
    """Share of letters and white space in a text, from 0.05 to 1: clean prose comes near 1."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(1 - other / F.greatest(F.length(text), F.lit(1)), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """``target`` words of each source (columns ``source``, ``source_size``; one row each).

    Targets follow the weights but stop at ``max_epochs`` times the source.
    Filling sources in the order in which they reach that stop gives the same
    targets as handing the excess round again and again.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    fill = Window.orderBy("stop_at", F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.coalesce(F.sum("stop").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
        .withColumn("stop", F.col("source_size") * float(max_epochs))
        .withColumn("stop_at", F.col("stop") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * total_share - left)
                    / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("stop_at") >= F.col("level"), F.struct("stop_at", "level"))).over(every)["level"])
        .select("source", "source_size", F.least("stop", F.coalesce(F.col("weight") * F.col("level"), "stop")).alias("target"))
    )


def sampling_key(id_col: str, quality: Column, seed: int = 42) -> Column:
    """An exponential draw whose rate is the quality weight; it depends on the id and the seed alone."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    return -F.log(chance) / quality


def sized_documents(docs: DataFrame, quality: Column, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = 42) -> DataFrame:
    """``(id, source, size, key)`` of every document, kept in the shared folder."""
    shared_dir(docs.sparkSession)
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        sampling_key(id_col, quality, seed).alias("key"),
    ).checkpoint()


def plan_mix(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target, epochs, last_key)`` of each source.

    The mix holds every document ``epochs`` times, and once more if its key is
    at most ``last_key`` (null: none).
    """
    # On a log scale a weight only shifts the keys, so documents of poor quality spread as evenly as good ones.
    sized = sized.withColumn("range", F.floor(F.log(F.greatest("key", F.lit(1e-300))) * KEY_STEPS))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"), F.max("key").alias("range_key"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, total_share, max_epochs)
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn(
        "extra", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    in_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.withColumn("start", F.coalesce(F.sum("range_size").over(in_source), F.lit(0))).alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("t.*", "range", "start", "range_size", "range_key")
    )
    some = F.col("extra") > 0  # without it, texts of no words would be taken once more than the epochs allow
    fits = F.col("start") + F.col("range_size") <= F.col("extra")
    whole = starts.groupBy("source", "source_size", "target", "epochs").agg(F.max(F.when(some & fits, F.col("range_key"))).alias("last_key"))
    # One range of a source ends the budget; only its documents are put in order.
    split = starts.where(some & ~fits & (F.col("start") <= F.col("extra")))
    in_range = Window.partitionBy("d.source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    last = (
        sized.alias("d").join(split.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range")))
        .select("d.source", "key", (before + F.col("size") / 2 <= F.col("extra")).alias("taken"))
        # At least half of a document must fit, so a source ends as near its target as whole texts allow.
        .where("taken").groupBy("source").agg(F.max("key").alias("split_key"))
    )
    return (
        whole.alias("w").join(last.alias("l"), F.col("w.source").eqNullSafe(F.col("l.source")), "left")
        .select("w.source", "source_size", "target", "epochs", F.greatest("last_key", "split_key").alias("last_key"))
    )


def copies_taken(key: Column, plan: str) -> Column:
    """How often the mix holds a document; ``plan`` names the row or struct of its source's plan."""
    return F.col(f"{plan}.epochs") + F.coalesce(key <= F.col(f"{plan}.last_key"), F.lit(False)).cast("int")


def mix_sources(docs: DataFrame, quality: Column, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """``(id, source, size, source_size, target, copies, taken)`` of every document.

    ``copies`` says how often the mix holds the document and ``taken`` how many
    words that makes.  ``quality`` (above 0) raises the chance to be sampled.
    """
    sized = sized_documents(docs, quality, id_col, text_col, source_col, seed)
    # The plan has a row for each source; stored, it is joined by its true size, so a large source is not gathered.
    plan = stored(plan_mix(sized, weights, total_share, max_epochs), "mix_plan")
    return (
        sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .withColumn("copies", copies_taken(F.col("key"), "p"))
        .select("id", "d.source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def run_source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words the mix takes of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    mix = mix_sources(docs, letter_share("text"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")
