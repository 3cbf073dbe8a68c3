"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that
the one before it kept; its result is written as Parquet and read again as the
next stage's input.  All stages but the last return the columns of documents.
Rows without an id cannot be told apart: they are never removed as copies or
as contaminated, and share one key in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.decontamination import contaminated
from supplymart.llm.quality_rules import fit_quality_rules, quality_verdict
from supplymart.llm.secret_scans import redacted
from supplymart.llm.simhash_duplicates import near_duplicates
from supplymart.llm.source_mixing import copies_taken, letter_share, plan_mix, sampling_key, sized_documents
from supplymart.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    trees = fit_quality_rules(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(quality_verdict("text", trees)["kept"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    copies = stored(near_duplicates(docs).where("id <> component_id").select(F.col("id").alias("doc_id")), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold part of a benchmark passage."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = stored(contaminated(docs, benchmark).select(F.col("id").alias("doc_id")), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces secrets within texts by their kind; every document stays."""
    return docs.withColumn("text", redacted("text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of the training mix; ``mix_copies`` says how often it repeats each of them.

    Whether a document is taken follows from its key and its source's plan, so
    texts never move: only the small plan is joined to them.
    """
    quality = letter_share("text")
    plan = stored(plan_mix(sized_documents(docs, quality)).select(F.struct("*").alias("_plan")), "mix_plan")
    mixed = docs.join(plan, docs["source"].eqNullSafe(plan["_plan.source"])).withColumn(
        "mix_copies", copies_taken(sampling_key("doc_id", quality), "_plan")
    )
    return mixed.where("mix_copies > 0").drop("_plan")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of the documents in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
