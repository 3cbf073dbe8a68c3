import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from supplymart.llm import repeated_passages as repeats
from supplymart.llm.components import connected_components
from supplymart.llm.simhash_duplicates import close_pairs, dealt_fingerprints, fingerprint, link_fingerprints, near_duplicates, whole_blocks


def lowest_label(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_of_short_and_repeated_words():
    one = lambda s: xxhash.xxh64_intdigest(s.encode(), 42)
    assert fingerprint(None) == fingerprint(" \n\t") == 0
    assert fingerprint("Two\tWORDS") == one("two words")
    assert fingerprint("É a a\x0b a a") == sum(
        1 << b for b in range(64) if 2 * sum(one(s) >> b & 1 for s in ("É a a", "a a a", "a a a")) > 3
    )


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = [s ^ np.uint64(1 << a) ^ np.uint64(1 << b) for s in seeds for a, b in rng.integers(0, 63, (30, 2))]
    prints = np.unique(np.array([0, *seeds, *near], dtype=np.uint64))
    for distance in (0, 1, 2, 3):
        left, right = close_pairs(prints, np.zeros(len(prints), int), distance)
        expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (int(prints[i]) ^ int(prints[j])).bit_count() <= distance}
        found = [tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())]
        assert set(found) == expected and len(found) == len(expected)


def test_links_join_what_lies_within_the_distance(spark):
    rng = np.random.default_rng(4)
    prints = np.unique(np.concatenate([s ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for s in rng.integers(0, 1 << 63, 6, dtype=np.uint64)]))
    frame = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "node long, print long")
    links = [tuple(r) for r in link_fingerprints(frame, 2).collect()]
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2]
    assert lowest_label(len(prints), links) == lowest_label(len(prints), close)


def test_fingerprints_that_agree_in_half_their_bits_spread_out(spark):
    rng = np.random.default_rng(8)
    low = rng.integers(0, 1 << 32, 1500, dtype=np.uint64)
    low = np.concatenate([low, *(low[:500] ^ (np.uint64(1) << np.uint64(a)) ^ (np.uint64(1) << np.uint64(b)) for a, b in ((0, 31), (7, 7), (12, 13)))])
    prints = np.unique(low | np.uint64(0xA5A5F00F << 32))
    frame = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "node long, print long")
    sizes = {limit: [r["count"] for r in dealt_fingerprints(frame, 2, limit).groupBy("block").count().collect()] for limit in (10_000, 100)}
    assert max(sizes[10_000]) == len(prints) and max(sizes[100]) < 100
    links = [tuple(r) for r in link_fingerprints(frame, 2, crowded=100).collect()]
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1)).tolist()
    assert len(near) >= 1000 and lowest_label(len(prints), links) == lowest_label(len(prints), near)


def test_blocks_stay_whole_in_portions():
    blocks = np.repeat([1, 2, 5, 9, 12], [3, 1, 7, 2, 4])
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], names=["block"]) for part in np.split(blocks, [2, 2, 5, 9, 12, 16])]
    found = [t["block"].to_pylist() for t in whole_blocks(iter(batches), at_once=3)]
    assert found == [[1] * 3 + [2] + [5] * 7, [9] * 2 + [12] * 4]
    assert list(whole_blocks(iter([]))) == []


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(70, 90)] + [(5, 5), (3, 4), (4, 3), (3, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 20 for i in range(20, 61)} | {i: 70 for i in (*range(70, 90), 100)} | {3: 3, 4: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_with_odd_rows(spark):
    rows = [(7, None, "x"), (3, "", "x"), (9, "some text here", None), (9, "some text here", None), (11, "SOME text\there", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted((r.id, r.component_id) for r in near_duplicates(docs).collect()) == [(3, 3), (7, 3), (9, 9), (9, 9), (11, 9)]
    assert near_duplicates(docs.limit(0)).count() == 0


def brute_kept(docs):
    seen, kept = {}, {}
    for i, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 49):
            if seen.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = True
        kept[i] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def test_repeats_match_brute_force(spark):
    rng = np.random.default_rng(5)
    letters = np.array(list("abcdé \n"))
    make = lambda n: "".join(rng.choice(letters, n))
    shared = [make(n) for n in (49, 50, 51, 120, 900)]
    docs = {i: make(rng.integers(0, 200)) + shared[i % 5] + make(rng.integers(0, 60)) + shared[(i * 7) % 5] for i in range(60)}
    docs |= {100: None, 101: "", 102: "a" * 500, 103: "b" + "a" * 300, 104: docs[3], 105: docs[3], 106: "x" * 49, 107: "x" * 49, -4: docs[9]}
    frame = spark.createDataFrame([(i, t, "z") for i, t in docs.items()], "doc_id long, text string, spans string").repartition(7)
    found = repeats.find_repeats(frame).collect()
    expected = brute_kept(docs)
    assert len(found) == len(docs)
    for row in found:
        spans = np.array([tuple(s) for s in row.spans or []], dtype=np.int64).reshape(-1, 2)
        assert repeats.remove_spans(row.text, spans)[3] == expected[row.doc_id], row.doc_id
    assert repeats.find_repeats(frame.limit(0)).count() == 0


def test_removed_digest_on_generated_texts(spark, sf_small):
    docs = pd.read_parquet(f"{sf_small}/documents.parquet")
    expected = brute_kept(dict(zip(docs.doc_id, docs.text)))
    got = {r.doc_id: r.kept_sha256 for r in repeats.run_repeated_passages(spark, sf_small).collect()}
    assert got == {i: hashlib.sha256(k).hexdigest() for i, k in expected.items()}


def test_windows_are_ranked_by_their_bytes():
    text = np.random.default_rng(3).integers(0, 2, 900).astype(np.uint8)
    text[500:800] = text[100:400]
    starts = np.arange(0, 900 - repeats.WINDOW + 1, 3)
    windows = [text[s : s + repeats.WINDOW].tobytes() for s in starts]
    places = {window: i for i, window in enumerate(sorted(set(windows)))}
    assert repeats.order_by_window(text, starts).tolist() == [places[w] for w in windows]
    # Numbers too large to be sorted together with their positions keep their order as well.
    assert repeats.ranked(np.array([2**63, 5, 2**63, 7], dtype=np.uint64)).tolist() == [2, 0, 2, 1]
