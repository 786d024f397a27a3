"""Near-duplicate groups, fingerprints and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from sightline.llm import document_fingerprints, near_duplicates, substring_dedup

ODD = {900: None, 901: "", 902: " \t\n ", 903: "Word", 904: "word"}


def made_up_texts(seed=1, n=60):
    """Invented prose with copies, edited copies and shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 5 else f"W{i}," for i in range(400)]
    prose = lambda k: [rng.choice(words) for _ in range(k)]
    shared, texts = prose(60), []
    for i in range(n):
        if i % 4 == 1:
            texts.append(list(texts[-1]))
        elif i % 4 == 2:
            texts.append(prose(30) + shared[i % 20:] + prose(10))
        else:
            texts.append(prose(rng.choice([5, 40, 200])))
    texts.append(["again", "and"] * 40)
    return {i: " ".join(t) for i, t in enumerate(texts)} | ODD


def simhash(text):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(documents):
    texts = made_up_texts()
    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:  # as many rounds as the longest chain could need
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    found = near_duplicates.group_near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        i: (prints[i], group[i]) for i in texts}


def test_split_buckets_lose_no_link(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) & ~0xFFF | rng.getrandbits(12) for _ in range(20)}
    base = rng.getrandbits(64)
    values |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(120)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")

    def groups(bucket):
        links = [tuple(r) for r in near_duplicates.fingerprint_links(table, 3, bucket).collect()]
        label = {v: v for v in signed}
        for _ in signed:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(8) == groups(10_000)


def test_masks_cover_every_three_bits():
    masks = near_duplicates.covering_masks(3)
    rng = random.Random(0)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def test_repeated_windows_are_cut_everywhere(documents):
    texts = made_up_texts(2)
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    length = 35
    places = Counter(tuple(w[i:i + length]) for w in words.values() for i in range(len(w) - length + 1))
    expected = {}
    for i, w in words.items():
        keep = [True] * len(w)
        for j in range(len(w) - length + 1):
            if places[tuple(w[j:j + length])] > 1:
                keep[j:j + length] = [False] * length
        expected[i] = (len(w), len(w) - sum(keep), b" ".join(x for x, k in zip(w, keep, strict=True) if k).decode())
    found = substring_dedup.remove_repeats(documents(texts), keep_layout=False).select("_row.doc_id", "*").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 0


def test_layout_and_clashing_columns_stay(spark, documents):
    docs = documents({1: "a  b\nc", 2: None}).withColumn("_id", F.lit("x")).withColumn("spans", F.lit(5))
    rows = substring_dedup.remove_repeats(docs).select("_row.*", "text").orderBy("doc_id").collect()
    assert [(r.doc_id, r._id, r.spans, r.text) for r in rows] == [(1, "x", 5, "a  b\nc"), (2, "x", 5, "")]


def test_empty_tables_give_empty_results(documents, spark):
    none = documents({0: "x"}).where("false")
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert document_fingerprints.fingerprint_texts(none, ["doc_id"]).count() == 0


def test_lookup_finds_all_near_fingerprints(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(63) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rng.sample(range(63), k)) for v in values for k in (1, 3, 4)] + values[:3]
    index = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    wanted = index.limit(10)
    found = {(r.fingerprint, r.similar): r.documents for r in document_fingerprints.find_similar(wanted, index).collect()}
    assert found == {(a, b): values.count(b) for a in {r.fingerprint for r in wanted.collect()}
                     for b in values if (a ^ b).bit_count() <= 3}


def test_each_text_is_edited_with_the_next_ones_start(documents):
    texts = {3: "abcdefgh", 5: "xy", 9: "12345678"}
    docs = documents(texts).select("doc_id", "text")
    edited = document_fingerprints.with_edited_text(docs, document_fingerprints.followers(docs)).collect()
    assert {r.doc_id: r.edited for r in edited} == {3: "abcdefxy", 5: "xy", 9: "123456ab"}
