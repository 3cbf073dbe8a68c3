"""Near duplicates by SimHash: fingerprints linked at a small Hamming distance.

A fingerprint holds the majority bits of the hashes of a text's word shingles.
Two fingerprints that differ in at most ``k`` bits agree on two of ``k + 2``
equal bit blocks, so the distinct fingerprints are dealt out by each pair of
block values, and every task joins its share with itself by walking a binary
trie: pairs of nodes go down together, and a pair is left as soon as its
prefixes differ in more bits than allowed.

Where very many fingerprints share a pair of block values, at most ``k`` of the
other bits differ, so of ``k + 1`` equal parts of those one agrees: such a group
is dealt out once more by each part.  A group is then bounded by the bits left.

Defined results: a null, empty or blank text has the fingerprint zero, which
links like any other; repeated rows share their fingerprint and component; a
row without an id names no component but takes that of equal fingerprints.
Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.components import connected_components
from supplymart.llm.storage import stored
from supplymart.session import shared_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
CROWDED = 50_000  # fingerprints that share two block values beyond which their group is split
PRINTS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the hashes of all word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: str | Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64), index=texts.index)

    return prints(text)


def close_pairs(prints: np.ndarray, group: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group that differ in at most ``max_distance`` bits.

    ``prints`` (unsigned) must be sorted within each group and distinct there.
    A trie node is a range of positions that share a prefix; all pairs of a
    level go down one bit at once.
    """
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))) if len(group) else np.zeros(1, int)
    lo, hi = edges[:-1], edges[1:]
    # A pair is (start, end) of one node, (start, end) of the other, differing bits so far.
    pairs = np.column_stack((lo, hi, lo, hi, np.zeros_like(lo)))
    pairs = pairs[hi - lo > 1]
    found = []
    for bit in range(63, -1, -1):
        if not len(pairs):
            break
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a, a_end, b, b_end, differ = pairs.T
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        cross = a != b
        pairs = np.concatenate((
            np.column_stack((a, a_mid, b, b_mid, differ)),
            np.column_stack((a_mid, a_end, b_mid, b_end, differ)),
            np.column_stack((a, a_mid, b_mid, b_end, differ + 1)),
            np.column_stack((a_mid, a_end, b, b_mid, differ + 1))[cross],
        ))
        a, a_end, b, b_end, differ = pairs.T
        alive = (a_end > a) & (b_end > b) & (differ <= max_distance) & ((a != b) | (a_end - a > 1))
        pairs = pairs[alive]
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        left, right = pairs[single, 0], pairs[single, 2]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_distance
        found.append((left[near], right[near]))
        pairs = pairs[~single]
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def lowest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position linked to each of ``n`` positions."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def signed_mask(bits: list[int]) -> Column:
    """A mask of the given bit positions as a signed 64-bit literal."""
    return F.lit(int(np.array(sum(1 << bit for bit in bits), dtype=np.uint64).view(np.int64))).cast("long")


def dealt_fingerprints(prints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """``(block, node, print)``: every two close fingerprints share a block."""
    n_blocks = max_distance + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    keys = []
    for pair in combinations(range(n_blocks), 2):
        same = [bit for i in pair for bit in range(edges[i], edges[i + 1])]
        rest = [bit for bit in range(64) if bit not in same]
        block = F.xxhash64(F.lit(str(pair)), F.col("print").bitwiseAND(signed_mask(same)))
        parts = [rest[i :: max_distance + 1] for i in range(max_distance + 1)]
        finer = [F.xxhash64(block, F.lit(i), F.col("print").bitwiseAND(signed_mask(part))) for i, part in enumerate(parts)]
        keys.append(F.struct(block.alias("block"), F.array(*finer).alias("finer")))
    dealt = prints.select(F.explode(F.array(*keys)).alias("key"), "node", "print").select("key.*", "node", "print")
    # Stored, the few crowded blocks are joined by their true size.
    full = stored(dealt.groupBy("block").count().where(F.col("count") > crowded).select("block", F.lit(True).alias("split")), "crowded_blocks")
    if full.isEmpty():
        return dealt.select("block", "node", "print")
    return dealt.join(full, "block", "left").select(
        F.explode(F.when(F.col("split"), F.col("finer")).otherwise(F.array("block"))).alias("block"), "node", "print"
    )


def whole_blocks(batches: Iterator[pa.RecordBatch], at_once: int = PRINTS_AT_ONCE) -> Iterator[pa.Table]:
    """Rows sorted by block in tables of about ``at_once`` rows that keep each block together."""
    waiting, n_rows = [], 0
    for batch in batches:
        if not len(batch):
            continue
        block = batch.column("block").to_numpy()
        if n_rows >= at_once:
            end = int(np.searchsorted(block, waiting[-1].column("block")[-1].as_py(), side="right"))
            if end < len(batch):
                yield pa.Table.from_batches([*waiting, batch.slice(0, end)])
                waiting, n_rows, batch = [], 0, batch.slice(end)
        waiting.append(batch)
        n_rows += len(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between the nodes of close fingerprints (columns ``node``, ``print``; prints distinct).

    A node is linked to the lowest node it reaches within its block, so a
    cluster gives as many rows as it has members, and no link is lost.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            block, node, bits = (table[name].to_numpy() for name in ("block", "node", "print"))
            order = np.lexsort((bits.view(np.uint64), block))
            block, node, bits = block[order], node[order], bits[order].view(np.uint64)
            left, right = close_pairs(bits, block, max_distance)
            lowest = lowest_reachable(len(node), left, right)
            linked = np.flatnonzero(lowest != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[lowest[linked]])], names=["a", "b"])

    return dealt_fingerprints(prints, max_distance, crowded).repartition("block").sortWithinPartitions("block").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id, print, component_id)`` of every document; a component is named by its smallest id."""
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), simhash(text_col, width).alias("print")).checkpoint()
    distinct = prints.where("id is not null").groupBy("print").agg(F.min("id").alias("node"))
    components = connected_components(link_fingerprints(distinct, max_distance))
    named = distinct.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print", "left").select("id", "print", "component_id")


def run_simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
