"""Repeated passages: removes text that an earlier document already holds.

A byte goes when it lies in a 50-byte string that also starts in a document
with a smaller id.  Strings are judged on the input, never on what is left.

Comparing every string of a corpus with every other is avoided in two steps.
The smallest hashed 16-byte piece within a 50-byte string is its anchor; equal
strings have equal anchors, and neighbours mostly share theirs, so a corpus
has few anchors for its size.  Only passages under anchors that several
documents hold are compared, exactly: each task builds the suffix array of its
distinct passages, ordered by the first 50 bytes, in which equal strings are
neighbours.

Documents that equal an earlier one are settled first, by digest.  Within a
batch of the others, all but the first holder of an anchor or passage are
settled at once.  So a passage that a third of all documents hold sends one row
for each batch, not one for each document, to the task that owns it.

Defined results: a null text has no bytes; texts under 50 bytes stay whole; a
row without an id keeps its text.  An id stands for one text: rows that repeat
both are treated alike, and none counts as earlier than the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 50
PIECE = 16
BYTES_AT_ONCE = 1 << 20  # passages compared in one suffix array
TEXT_AT_ONCE = 1 << 23  # bytes of whole texts that a task takes apart together


def scramble(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one anchor: the anchor, first string start and number of strings."""
    n = len(data) - WINDOW + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    pieces = len(data) - PIECE + 1
    smallest = scramble(scramble(words[:pieces]) ^ words[PIECE - 8 : PIECE - 8 + pieces])
    reach, wanted = 1, WINDOW - PIECE + 1
    while reach < wanted:  # the minimum over twice as many pieces each time
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    starts = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    return smallest[starts], starts, np.diff(np.append(starts, n))


def pack(*columns: np.ndarray) -> bytes:
    """Whole-number columns as one value, byte by byte, so that leading zeros compress away."""
    return b"".join(np.ascontiguousarray(c.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns)


def unpack(values: list[bytes], n_columns: int) -> np.ndarray:
    """The columns of all packed values, one below the other."""
    parts = [np.frombuffer(v, np.uint8).reshape(n_columns, 8, -1).transpose(0, 2, 1).copy().view("<i8")[..., 0] for v in values]
    return np.concatenate(parts, axis=1) if parts else np.zeros((n_columns, 0), np.int64)


def first_holder(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the smallest document with its key, and whether several documents have it."""
    first, several = np.empty_like(doc), np.empty(len(doc), dtype=bool)
    if len(doc):
        order = np.lexsort((doc, keys))
        leads = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
        group, lowest = np.cumsum(leads) - 1, doc[order][leads]
        highest = doc[order][np.append(np.flatnonzero(leads)[1:], len(doc)) - 1]
        first[order], several[order] = lowest[group], (lowest != highest)[group]
    return first, several


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``TEXT_AT_ONCE`` bytes of text, so that long texts need no more memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=np.iinfo(np.int64).max))
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)


def anchor_rows(batches: Iterator[pa.RecordBatch], n_slots: int) -> Iterator[pa.RecordBatch]:
    """Packed ``(anchor, doc, start)`` entries by slot; ``settled`` ones are known to be shared and go anywhere."""
    for batch in portions(batches):
        found = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            if doc is not None and text.is_valid:
                anchor, start, _ = anchors(text.as_py().encode("utf-8", "surrogatepass"))
                found.append((anchor.view(np.int64), np.full(len(anchor), doc), start))
        entries = np.array([np.concatenate(c) for c in zip(*found)], dtype=np.int64).reshape(3, -1)
        first, several = first_holder(entries[0], entries[1])
        slots, settled, packed = [], [], []
        for known, part in ((False, entries[:, entries[1] == first]), (True, entries[:, several])):
            slot = part[0] % n_slots if not known else np.full(part.shape[1], part[:2].sum() % n_slots)
            order = np.lexsort((part[0], slot))
            part, slot = part[:, order], slot[order]
            cuts = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1], [True]))) if len(slot) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                slots.append(int(slot[a]))
                settled.append(known)
                packed.append(pack(*part[:, a:b]))
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(settled, pa.bool_()), pa.array(packed, pa.binary())],
                                         names=["slot", "settled", "entries"])


def shared_anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, start)`` of the entries whose anchor several documents hold."""
    open_entries, names = [], ["doc_id", "start"]
    for batch in batches:
        settled, values = batch.column("settled").to_pylist(), batch.column("entries").to_pylist()
        open_entries += [v for v, known in zip(values, settled) if not known]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, unpack([v for v, known in zip(values, settled) if known], 3)[1:])), names=names)
    entries = unpack(open_entries, 3)
    entries = entries[:, first_holder(entries[0], entries[1])[1]]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, entries[1:])), names=names)


def passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under each shared anchor; a span without text is settled: an earlier document of the batch holds it."""
    for batch in portions(batches):
        first: dict[bytes, int] = {}
        found = []
        for doc, text, marks in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("marks")):
            if not marks.is_valid or not len(marks):
                continue
            data = text.as_py().encode("utf-8", "surrogatepass")
            anchor, start, count = anchors(data)
            marked = np.isin(start, marks.values.to_numpy(zero_copy_only=False))
            stops = start + count + WINDOW - 1
            for a, s, stop in zip(anchor[marked].view(np.int64).tolist(), start[marked].tolist(), stops[marked].tolist()):
                passage = data[s:stop]
                found.append((a, doc, s, stop, passage))
                if first.setdefault(passage, doc) > doc:
                    first[passage] = doc
        rows = [(a, doc, s, None, p) if first[p] == doc else (s ^ doc, doc, s, stop, None) for a, doc, s, stop, p in found]
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "doc_id", "start", "stop", "passage"])


def ranked(high: np.ndarray, low: np.ndarray | None = None) -> np.ndarray:
    """The rank of each number, or pair of numbers, among the distinct ones.

    Where number and position fit into 64 bits together, they are sorted as one
    plain number, which is several times faster than sorting positions by number.
    """
    key, bits = high.astype(np.uint64), int(high.max(initial=0)).bit_length()
    if low is not None:
        low_bits = int(low.max(initial=0)).bit_length()
        key, bits = key << np.uint64(low_bits) | low.astype(np.uint64), bits + low_bits
    place_bits = np.uint64(len(key).bit_length())
    if bits + place_bits <= 64:
        key = np.sort(key << place_bits | np.arange(len(key), dtype=np.uint64))
        order = (key & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        key >>= place_bits
    else:
        order = np.argsort(key)
        key = key[order]
    rank = np.empty(len(key), dtype=np.int64)
    rank[order] = np.cumsum(np.concatenate(([False], key[1:] != key[:-1]))[: len(key)])
    return rank


def order_by_window(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The rank of the 50 bytes from each start among all of them: a suffix array's order cut off at that depth."""
    padded = np.concatenate((text, np.zeros(WINDOW, np.uint8))).tobytes()
    depth = 5
    rank = ranked(np.ndarray((len(text),), dtype=">u8", buffer=padded, strides=(1,)) >> np.uint64(64 - 8 * depth))
    while 2 * depth < WINDOW:
        rank = ranked(rank[:-depth], rank[depth:])
        depth *= 2
    return ranked(rank[starts], rank[starts + WINDOW - depth])


def repeated_spans(doc: np.ndarray, start: np.ndarray, passages: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc, start, stop)`` of the bytes in 50-byte strings that a smaller document's passage holds too."""
    size = np.array([len(p) for p in passages], dtype=np.int64)
    offset = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(passages)), size - WINDOW + 1)
    n_before = np.cumsum(size - WINDOW + 1) - (size - WINDOW + 1)
    place = np.arange(len(owner)) - n_before[owner]
    rank = order_by_window(np.frombuffer(b"".join(passages), np.uint8), offset[owner] + place)
    lowest = np.full(len(rank), np.iinfo(np.int64).max)
    np.minimum.at(lowest, rank, doc[owner])
    held = lowest[rank] < doc[owner]
    owner, place = owner[held], place[held]
    breaks = np.concatenate(([True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))) if len(owner) else np.zeros(0, bool)
    lead = np.flatnonzero(breaks)
    end = np.append(lead[1:], len(owner))[: len(lead)] - 1
    return doc[owner[lead]], start[owner[lead]] + place[lead], start[owner[lead]] + place[end] + WINDOW


def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, cut so that no anchor's rows are apart; only an unfinished anchor is kept waiting."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        anchor = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1]))  # where the anchor begins that the next batch may continue
        if last or (waiting and waiting[-1].column("anchor")[-1].as_py() != anchor[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the passages in one partition, which holds all passages of its anchors, sorted by anchor."""
    names, held, size = ["doc_id", "start", "stop"], [], 0
    for rows in whole_anchors(batches):
        settled = rows.filter(pc.is_null(rows["passage"]))
        yield from settled.select(names).to_batches()
        rest = rows.filter(pc.is_valid(rows["passage"]))
        by_anchor: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
        for anchor, doc, start, passage in zip(*(rest[n].to_pylist() for n in ("anchor", "doc_id", "start", "passage"))):
            by_anchor.setdefault(anchor, {}).setdefault(passage, []).append((doc, start))
        done: list[tuple[int, int, int]] = []
        for alike in by_anchor.values():
            for passage, holders in alike.items():
                first = min(holders)[0]
                done += [(doc, start, start + len(passage)) for doc, start in holders if doc > first]
                if len(alike) > 1:  # strings may be shared by passages that differ elsewhere
                    own = [(doc, start, passage) for doc, start in holders if doc == first]
                    held += own
                    size += len(own) * len(passage)
            if size > BYTES_AT_ONCE:
                yield _as_batch(held, names)
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*done) if done else [[]] * 3)], names=names)
    yield _as_batch(held, names)


def _as_batch(held: list[tuple[int, int, bytes]], names: list[str]) -> pa.RecordBatch:
    doc, start, passages = zip(*held) if held else ([], [], [])
    spans = repeated_spans(np.array(doc, dtype=np.int64), np.array(start, dtype=np.int64), list(passages)) if held else [np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays(list(map(pa.array, spans)), names=names)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted, disjoint ``(start, stop)`` rows that cover the same bytes; touching ones become one."""
    merged: list[list[int]] = []
    for start, stop in sorted(spans.tolist()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return np.array(merged, dtype=np.int64).reshape(-1, 2)


def whole_copies(texts: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes)`` of the documents that equal one with a smaller id, and so repeat it throughout."""
    digests = texts.select("doc_id", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")).where(
        f"doc_id is not null and n_bytes >= {WINDOW}"
    )
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return digests.join(firsts, "digest").where("doc_id > first_id").select("doc_id", "n_bytes")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, spans)``: each document with the byte spans that earlier documents hold."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    n_slots = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = whole_copies(texts)
    entries = texts.join(copies, "doc_id", "left_anti").mapInArrow(
        lambda batches: anchor_rows(batches, n_slots), "slot long, settled boolean, entries binary"
    )
    marks = (
        entries.repartition("slot").mapInArrow(shared_anchor_rows, "doc_id long, start long")
        .groupBy("doc_id").agg(F.collect_list("start").alias("marks"))
    )
    # All joins keep the texts as they are on their side, so that Spark deals them out once for all.
    passages = texts.join(marks, "doc_id", "left").mapInArrow(passage_rows, "anchor long, doc_id long, start long, stop long, passage binary")
    spans = (
        passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(span_rows, "doc_id long, start long, stop long")
        .union(copies.select("doc_id", F.lit(0), "n_bytes"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left")


def remove_spans(text: str | None, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    """Bytes of the text, bytes removed, number of removed runs, and what is left."""
    data = (text or "").encode("utf-8", "surrogatepass")
    merged = merge_spans(spans)
    edges = [0, *merged.ravel().tolist(), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(data), len(data) - len(kept), len(merged), kept


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses to earlier ones, and a digest of the rest."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    types = [pa.int64()] * 4 + [pa.string()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans")):
                found = np.column_stack([f.to_numpy(zero_copy_only=False) for f in spans.values.flatten()]) if spans.is_valid else np.zeros((0, 2), int)
                *counts, kept = remove_spans(text.as_py(), found)
                rows.append((doc, *counts, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_repeats(docs).mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
