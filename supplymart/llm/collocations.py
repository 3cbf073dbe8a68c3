"""Collocations: phrases whose words stand together more often than their parts suggest.

Every task counts the word sequences of its texts in a shallow trie over word
ids.  Sequences share one hash table until it is full; the words with most
entries then burst out into tables of their own.  When a trie holds too much,
its largest subtrees leave as sorted runs, cut into prefix partitions by their
first two words.  Each prefix partition merges its runs; frequent sequences
alone are scored, with exact whole-number arithmetic.

Defined results: null and empty texts hold no words; texts without a language
count under ``und``; repeated rows count each; equal scores rank by frequency,
then by the phrase's bytes; empty tables give no rows.  Only the text and
language columns are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.storage import stored

LEAST_COUNT = 10
HELD_SHARE = 50  # percent of a phrase's occurrences within one longer phrase that make it redundant
BEST = 2000
NO_LANGUAGE = "und"

ID_BITS = 21  # three word ids fit a 64-bit key
ID_MASK = (1 << ID_BITS) - 1
BURST_ENTRIES = 1 << 17
MAX_ENTRIES = 1 << 21  # held by a task's tries: 32 MB, and a few times that while they leave
SLICE_BYTES = 1 << 21  # of text, counted at once
WORDS_PER_PARTITION = 1 << 20
RUN_ENTRIES = 1 << 16
MERGED_AT_ONCE = 1 << 20

# All characters that end a piece become a full stop, which no word can hold.
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
BREAK = b"."
COUNTED = pa.schema([("first", pa.binary()), ("second", pa.binary()), ("third", pa.binary()), ("n", pa.int64())])


def marked_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with a full stop wherever a piece ends."""
    return text.lower().translate(BREAKS).replace(BREAK, b" . ").split()


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their total counts, by hashing."""
    codes, distinct = pd.factorize(keys)
    return distinct, np.bincount(codes, counts, len(distinct)).astype(np.int64)


class Node:
    """Counts of packed word sequences: one hash container, and a node for each first word that burst out of it."""

    def __init__(self, shift: int):
        self.shift = shift  # of the word that tells this node's children apart
        self.added: list[tuple[np.ndarray, np.ndarray]] = []  # keys and counts, hashed together once there are many
        self.children: dict[int, Node] = {}
        self.n_added = 0
        self.limit = BURST_ENTRIES

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Adds distinct sorted keys."""
        if self.children:
            words = (keys >> self.shift) & ID_MASK
            own = np.ones(len(keys), bool)
            known = np.fromiter(self.children, np.int64, len(self.children))
            starts, ends = np.searchsorted(words, known), np.searchsorted(words, known, "right")
            for i in np.flatnonzero(ends > starts).tolist():
                span = slice(starts[i], ends[i])
                self.children[int(known[i])].add(keys[span].copy(), counts[span].copy())
                own[span] = False
            keys, counts = keys[own], counts[own]
        self.added.append((keys, counts))
        self.n_added += len(keys)
        if self.n_added > self.limit:
            self.burst()

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys of this node's own container."""
        if len(self.added) != 1:
            empty = np.zeros(0, np.int64)
            self.added = [summed(*map(np.concatenate, zip((empty, empty), *self.added)))]
            self.n_added = len(self.added[0][0])
        return self.added[0]

    def burst(self) -> None:
        """Gives words with many entries nodes of their own."""
        keys, counts = self.entries()
        if self.shift and len(keys) > BURST_ENTRIES // 2:
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            starts = np.flatnonzero(np.diff((keys >> self.shift) & ID_MASK, prepend=-1))
            ends = np.append(starts[1:], len(keys))
            stay = np.ones(len(keys), bool)
            for i in np.flatnonzero(ends - starts >= BURST_ENTRIES >> 5).tolist():
                span = slice(starts[i], ends[i])
                child = self.children[int(keys[starts[i]] >> self.shift) & ID_MASK] = Node(self.shift - ID_BITS)
                child.add(keys[span].copy(), counts[span].copy())
                stay[span] = False
            self.added = [(keys[stay], counts[stay])]
            self.n_added = int(stay.sum())
        self.limit = BURST_ENTRIES + 2 * self.n_added

    def size(self) -> int:
        return self.n_added + sum(child.size() for child in self.children.values())

    def containers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield self.entries()
        for child in self.children.values():
            yield from child.containers()


class PhraseCounter:
    """Counts the sequences of one to three words of a task's texts, language by language."""

    def __init__(self, n_partitions: int):
        self.n_partitions = n_partitions
        self.reset()

    def reset(self) -> None:
        self.ids: dict[bytes, int] = defaultdict(count().__next__)
        self.ids[BREAK]  # has the id 0, which also stands for "no further word"
        self.roots: dict[str, Node] = {}

    def add(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Counts a text; yields the runs that have to leave for it."""
        words = marked_words(text)
        step = ID_MASK >> 1
        for at in range(0, len(words), step):
            part = words[at : at + step + 2]  # a sequence belongs to the part in which it starts
            if len(self.ids) + len(part) > ID_MASK:
                yield from self.spill(0)
                self.reset()
            ids = np.fromiter(map(self.ids.__getitem__, part), np.int64, len(part))
            first, second, third = ids, np.append(ids[1:], 0), np.append(ids[2:], (0, 0))[: len(ids)]
            first, second, third = first[:step], second[:step], third[:step]
            third = np.where(second > 0, third, 0)
            one = first << 2 * ID_BITS
            two = one | second << ID_BITS
            keys = np.concatenate((one[first > 0], two[(first > 0) & (second > 0)], (two | third)[(first > 0) & (third > 0)]))
            self.roots.setdefault(lang, Node(2 * ID_BITS)).add(*np.unique(keys, return_counts=True))
        if sum(root.size() for root in self.roots.values()) > MAX_ENTRIES:
            yield from self.spill(MAX_ENTRIES // 2)

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Writes out whole subtrees, the largest first, until at most ``keep`` entries are left."""
        left = sum(root.size() for root in self.roots.values())
        subtrees = [(child.size(), lang, word) for lang, root in self.roots.items() for word, child in root.children.items()]
        leaving: dict[str, list[Node]] = defaultdict(list)
        for size, lang, word in sorted(subtrees, reverse=True):
            if left > keep:
                leaving[lang].append(self.roots[lang].children.pop(word))
                left -= size
        for lang in sorted(self.roots, key=lambda name: -self.roots[name].size()):
            if left > keep:
                left -= self.roots[lang].size()
                leaving[lang].append(self.roots.pop(lang))
        words = pa.array(self.ids, pa.binary())
        digests = np.fromiter(map(crc32, self.ids), np.uint64, len(self.ids))
        for lang, nodes in leaving.items():
            containers = [container for node in nodes for container in node.containers()]
            yield from self.runs(lang, *map(np.concatenate, zip(*containers)), words, digests)

    def runs(self, lang: str, keys: np.ndarray, counts: np.ndarray, words: pa.Array, digests: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The entries in order, a compressed run for each prefix partition."""
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        partition = digests[keys >> 2 * ID_BITS] * np.uint64(0x9E3779B97F4A7C15) + digests[(keys >> ID_BITS) & ID_MASK]
        partition = (partition * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)) % np.uint64(self.n_partitions)
        partition = partition.astype(np.min_scalar_type(self.n_partitions))
        order = np.argsort(partition, kind="stable")
        edges = np.searchsorted(partition[order], np.arange(self.n_partitions + 1))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            for at in range(edges[number], edges[number + 1], RUN_ENTRIES):
                entries = order[at : min(at + RUN_ENTRIES, edges[number + 1])]
                ids = [(keys[entries] >> shift) & ID_MASK for shift in (2 * ID_BITS, ID_BITS, 0)]
                columns = [words.take(pa.array(word, mask=word == 0)) for word in ids]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, COUNTED, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(pa.RecordBatch.from_arrays([*columns, pa.array(counts[entries])], schema=COUNTED))
                run = [pa.array([number], pa.int32()), pa.array([lang], pa.string()), pa.array([sink.getvalue().to_pybytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(run, names=["partition", "lang", "run"])


def slices(texts: list[bytes]) -> Iterator[bytes]:
    """Texts joined to slices of bounded size; long ones are cut where a piece ends."""
    waiting, size = [], 0
    for text in texts:
        while len(text) > SLICE_BYTES:
            cuts = [at for mark in b".,;:!?\n" if (at := text.rfind(mark, 0, SLICE_BYTES)) > 0]
            if not cuts:
                break
            yield text[: max(cuts)]
            text = text[max(cuts) :]
        waiting.append(text)
        size += len(text)
        if size > SLICE_BYTES:
            yield BREAK.join(waiting)
            waiting, size = [], 0
    if waiting:
        yield BREAK.join(waiting)


def _merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sums the runs of each prefix partition and language, which arrive one after another."""
    waiting, size, current = [], 0, None

    def total() -> pa.Table:
        table = pa.concat_tables(waiting).group_by(["first", "second", "third"]).aggregate([("n", "sum")])
        return table.rename_columns([*table.column_names[:-1], "n"]).select(COUNTED.names)

    def frequent() -> Iterator[pa.RecordBatch]:
        table = total()
        table = table.filter(pa.compute.greater_equal(table["n"], least))
        for batch in table.append_column("lang", pa.array([current[1]] * len(table), pa.string())).to_batches():
            yield batch

    for batch in batches:
        for partition, lang, run in zip(*(batch[name] for name in ("partition", "lang", "run"))):
            key = partition.as_py(), lang.as_py()
            if key != current:
                if waiting:
                    yield from frequent()
                waiting, size, current = [], 0, key
            waiting.append(pa.ipc.open_stream(run.as_buffer()).read_all())
            size += len(waiting[-1])
            if size > MERGED_AT_ONCE:
                waiting = [total()]
                size = len(waiting[0]) // 2  # the next merge waits for as many new entries again
    if waiting:
        yield from frequent()


def phrase_counts(docs: DataFrame, least: int, n_words: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, first, second, third, n)`` of all sequences of up to three words found ``least`` times.

    ``n_words``, the size of all texts, decides into how many prefix partitions the counts are cut.
    """
    n_partitions = max(1, -(-n_words // WORDS_PER_PARTITION))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(n_partitions)
        for batch in batches:
            by_lang: dict[str, list[bytes]] = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                for text in slices(texts):
                    yield from counter.add(lang, text)
        yield from counter.spill(0)

    texts = docs.where(F.col(text_col) != "").select(
        F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    runs = texts.mapInArrow(counted, "partition int, lang string, run binary")
    dealt = runs.repartition(n_partitions, "partition").sortWithinPartitions("partition", "lang")
    words = dealt.mapInArrow(lambda batches: _merged(batches, least), "first binary, second binary, third binary, n long, lang string")
    return words.select("lang", *(F.col(c).cast("string").alias(c) for c in ("first", "second", "third")), "n")


def word_totals(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, n)``: all words of each language."""

    @F.pandas_udf("long")
    def n_words(texts):
        return texts.map(lambda text: len(bytes(text).translate(BREAKS).replace(BREAK, b" ").split()))

    lang = F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang")
    return docs.where(F.col(text_col) != "").groupBy(lang).agg(F.sum(n_words(F.col(text_col).cast("binary"))).alias("n"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``best`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language.
    """
    totals = stored(word_totals(docs, text_col, lang_col), "word_totals")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    counts = stored(phrase_counts(docs, least, n_words, text_col, lang_col), "phrase_counts")
    phrase = lambda *words: F.concat_ws(" ", *words)
    named = counts.select("lang", phrase("first", "second", "third").alias("phrase"), "n")
    found = counts.where("second is not null").withColumn("phrase", phrase("first", "second", "third"))

    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    cuts = F.when(F.col("third").isNull(), F.array(cut(1, F.col("first"), F.col("second")))).otherwise(
        F.array(cut(1, F.col("first"), phrase("second", "third")), cut(2, phrase("first", "second"), F.col("third")))
    )
    parts = found.select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = lambda side, name: named.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    # A part is at least as frequent as the phrase, so it always has a count.
    scored = parts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("cast(1000000 as decimal(38, 0)) * a * a div (cast(l as decimal(38, 0)) * r)")
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))

    held = F.explode(F.array(phrase("first", "second"), phrase("second", "third")))
    longer = found.where("third is not null").select("lang", held.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(f"longest is null or 100 * longest < {HELD_SHARE} * a")
    order = [F.desc("weakest.score"), F.desc("a"), "phrase"]
    # The best of each bucket first, so that no task ranks all phrases of a language.
    place = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = kept.withColumn("place", place).where(F.col("place") <= best).withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
