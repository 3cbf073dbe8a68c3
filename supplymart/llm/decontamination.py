"""Benchmark decontamination with spaced seeds, in DataFrame operations only.

A document holds part of a passage if 15 neighbouring words of the passage, or
all words of a shorter one, stand in it with at most a fifth of them replaced.
A seed is a hash of some of eight neighbouring words; fixed masks say which
ones.  Wherever the replaced words stand, one mask fits between them, so every
such part shares a seed with the document; the words around it decide.

Words are lower-cased runs of letters and digits, so case and punctuation do
not matter; in scripts written without spaces each character is a word.
Passages of fewer than eight words must stand in a document unchanged, and
those of fewer than five, which any text may hold, must be all of it.

Benchmarks often put one phrase into thousands of items.  Where a seed stands in
many places of the benchmark, a document must also share one of the rarest words
around it.  An overlap lacks at most three of a passage's words, so of its four
rarest one is always there, and no part is missed.

Defined results: null, empty and wordless texts hold nothing, and no text holds
a wordless passage; equal passages are searched once, under their smallest id,
and ``with_equal_items`` adds the others.  Only id and text columns are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.storage import stored
from supplymart.session import shared_dir

TOLERANT_WORDS = 8  # shorter passages allow no replaced words
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
SHORTEST_MASK = min(mask[-1] + 1 for mask in MASKS)
OVERLAP_WORDS = 15
WORDS_BEFORE = OVERLAP_WORDS - SHORTEST_MASK  # an overlap that holds a seed starts at most so far before it
WORDS_AROUND = WORDS_BEFORE + OVERLAP_WORDS
MIN_SHARE = 0.8
PIECE_WORDS = 128  # texts are searched in pieces, so that the rows of a long one stay short
COMMON_PLACES = 32  # a seed in more places of the benchmark is looked up together with a word near it
SEEDS_PER_BLOCK = 250_000  # benchmark seeds broadcast at once: about 50 MB with their words
# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def words_of(text: str) -> Column:
    apart = F.regexp_replace(F.lower(text), f"({UNSPACED})", " $1 ")
    return F.array_remove(F.split(F.when(F.col(text).rlike(UNSPACED), apart).otherwise(F.lower(text)), r"[^\p{L}\p{N}]+"), "")


def seeds_of(words: str) -> Column:
    """Seeds at every word, ``len(MASKS)`` for each; near the end they hash the words that are left.

    The first mask takes words one after another, so a short passage shares
    that seed with all texts that hold it.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    seeds = lambda known: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHORTEST_MASK, F.lit(0))),
        lambda at: F.array(*(F.xxhash64(F.lit(i), *(F.get(known, at + shift) for shift in mask)) for i, mask in enumerate(MASKS))),
    )
    # The word hashes are bound as a lambda variable, so that they are computed once.
    return F.when(F.size(words) > 0, F.flatten(F.flatten(F.transform(F.array(hashes), seeds))))


def pieces_of(words: str) -> Column:
    """Pieces of a text; each overlap lies within one of them."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - OVERLAP_WORDS, F.lit(0)), F.lit(PIECE_WORDS - OVERLAP_WORDS + 1))
    return F.transform(starts, lambda start: F.struct(start.alias("start"), F.slice(words, start + 1, PIECE_WORDS).alias("words")))


def benchmark_seeds(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(seed, item, at, start, around)``: the words around each benchmark seed, for the check of a hit."""
    items = (
        benchmark.select(F.col(id_col).alias("item"), words_of(text_col).alias("item_words"))
        .groupBy("item_words").agg(F.min("item").alias("item"))
    )
    at = F.floor(F.col("place") / len(MASKS)).cast("int")
    start = F.greatest(F.lit(0), F.col("at") - WORDS_BEFORE)
    return (
        items.select("item", "item_words", F.posexplode(seeds_of("item_words")).alias("place", "seed"))
        .withColumn("at", at).withColumn("start", start)
        .select("seed", "item", "at", "start", F.slice("item_words", F.col("start") + 1, F.col("at") - F.col("start") + OVERLAP_WORDS).alias("around"))
    )


def overlap_length() -> Column:
    """Words of an overlap with the passage around a seed."""
    return F.least(F.size("around"), F.lit(OVERLAP_WORDS))


def least_equal(length: Column) -> Column:
    """How many words of an overlap must be the same."""
    return F.when(length < TOLERANT_WORDS, length).otherwise(F.ceil(MIN_SHARE * length)).cast("int")


def near_word(shift: Column, word: Column) -> Column:
    """A seed together with the word that stands ``shift`` words after its place."""
    return F.xxhash64("seed", shift.cast("int"), word)


def near_word_seeds(common: DataFrame) -> DataFrame:
    """Benchmark places of common seeds by ``near``: the rarest words of each possible overlap around them.

    An overlap has one more word here than it may lack, so it always shares one.
    """
    words = common.select("*", F.posexplode("around").alias("i", "word")).withColumn("near", near_word(F.col("start") + F.col("i") - F.col("at"), F.col("word")))
    ranked = (
        words.join(words.groupBy("near").agg(F.count("*").alias("places")), "near")
        .groupBy("seed", "item", "at", "start", "around").agg(F.sort_array(F.collect_list(F.struct("places", "i", "near"))).alias("ranked"))
    )
    length = overlap_length()
    rarest = lambda start: F.slice(F.filter("ranked", lambda w: w["i"].between(start, start + length - 1)), F.lit(1), length - least_equal(length) + 1)
    chosen = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.size("around") - length), rarest))["near"])
    return ranked.select(F.explode(chosen).alias("near"), "item", "at", "start", "around")


def near_word_places(places: DataFrame) -> DataFrame:
    """Document places of common seeds, one row for each word near them, with no more text than a check needs."""
    at = F.floor(F.col("place") / len(MASKS)).cast("int")
    start = F.greatest(F.lit(0), at - WORDS_BEFORE)
    near = F.transform(F.col("words"), lambda word, i: near_word(i + F.col("start") - F.col("doc_at"), word))
    return (
        places.select("id", "seed", (F.col("piece_start") + start).alias("piece_start"), (F.col("place") - start * len(MASKS)).alias("place"),
                      at.alias("doc_at"), start.alias("start"), F.slice("words", start + 1, at - start + OVERLAP_WORDS).alias("words"))
        .select("id", "piece_start", "place", "words", F.explode(near).alias("near"))
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", common_places: int = COMMON_PLACES) -> DataFrame:
    """``(id, items, n_overlaps)`` of each document that holds part of a benchmark passage.

    The benchmark is searched in blocks of at most ``SEEDS_PER_BLOCK`` seeds, so
    what is broadcast stays bounded however many passages there are.  Seeds in
    more than ``common_places`` places of it, if any, take one more pass.
    """
    shared_dir(docs.sparkSession)
    all_seeds = benchmark_seeds(benchmark, item_id_col, item_text_col).checkpoint()
    common = stored(all_seeds.groupBy("seed").count().where(F.col("count") > common_places).select("seed"), "common_seeds")
    seeds = all_seeds.join(common, "seed", "left_anti")
    n_blocks = max(1, -(-seeds.count() // SEEDS_PER_BLOCK))
    texts = docs.select(F.col(id_col).alias("id"), words_of(text_col).alias("words"))
    pieces = texts.select("id", F.explode_outer(pieces_of("words")).alias("piece")).select("id", "piece.*")
    places = pieces.select("id", "start", "words", seeds_of("words").alias("seeds")).select(
        # The outer form: for the other one Spark would test the seeds' size in the scan, and so compute them twice.
        "id", F.col("start").alias("piece_start"), "words", F.posexplode_outer("seeds").alias("place", "seed")
    )
    first = F.floor(F.col("place") / len(MASKS)).cast("int") - F.col("at") + F.col("start")
    equal = lambda i: F.coalesce(F.get("around", i) == F.get("words", first + i), F.lit(False)).cast("int")
    length = overlap_length()
    least = least_equal(length)
    # Plain comparisons, word by word, so that this first check is compiled together with the join.
    enough = reduce(Column.__add__, [equal(F.lit(i)) for i in range(WORDS_AROUND)]) >= least
    overlaps = F.exists(
        F.sequence(F.lit(0), F.size("around") - length),
        lambda start: F.aggregate(F.sequence(start, start + length - 1), F.lit(0), lambda same, i: same + equal(i)) >= least,
    )
    candidates = [places.join(F.broadcast(seeds.where(F.pmod("seed", F.lit(n_blocks)) == block)), "seed") for block in range(n_blocks)]
    if not common.isEmpty():
        near_seeds = stored(near_word_seeds(all_seeds.join(common, "seed")), "near_word_seeds")
        candidates.append(near_word_places(places.join(common, "seed")).join(near_seeds, "near"))
    hits = [
        found.where(enough).select("id", "item", (F.col("piece_start") + first - F.col("start")).alias("offset"), overlaps.alias("overlaps"))
        for found in candidates
    ]
    return (
        reduce(DataFrame.union, hits)
        .groupBy("id", "item", "offset").agg(F.bool_or("overlaps").alias("overlaps")).where("overlaps")
        .groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"), F.count("*").alias("n_overlaps"))
    )


def with_equal_items(found: DataFrame, benchmark: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``contaminated`` with the ids of all items that have the same words as those found."""
    equal = (
        benchmark.select(F.col(item_id_col).alias("item"), words_of(item_text_col).alias("item_words"))
        .groupBy("item_words").agg(F.min("item").alias("item"), F.collect_set("item").alias("equal"))
        .where(F.size("equal") > 1).select("item", "equal")
    )
    return (
        found.select("id", "n_overlaps", F.explode_outer("items").alias("item")).join(equal, "item", "left")
        .groupBy("id", "n_overlaps")
        .agg(F.sort_array(F.flatten(F.collect_list(F.coalesce("equal", F.array_compact(F.array("item")))))).alias("items"))
        .select("id", "items", "n_overlaps")
    )


def run_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages' ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = with_equal_items(contaminated(docs, benchmark), benchmark)
    return found.select(F.col("id").alias("doc_id"), F.col("items").alias("item_ids"), "n_overlaps")
