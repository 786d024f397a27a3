"""Packing as an exact round trip, and the learned models on held-out texts."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm import language_id, lm_scoring, packing, quality
from sightline.llm.samples import held_out, labelled_sample


def test_packed_pieces_make_up_every_document(documents):
    rng = random.Random(0)
    odd = ["It's  <|endoftext|> naïve", "ÀÉÎ é İstanbul ΣΑΣ", "日本語 テスト 12,5%", "a b\x1cc\r\nd", "x" * 30_000, "", None]
    texts = dict(enumerate(odd + [" ".join(rng.choice(["the", "Cat.", "été,", "x1"]) for _ in range(rng.randrange(9000)))
                                  for _ in range(12)]))
    rows = packing.pack_documents(documents(texts)).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    packed = rows.groupby("doc_id")["ids"].apply(lambda x: np.concatenate(list(x)).tolist())
    assert packed.to_dict() == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 4096
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]


def test_cut_lengths_waste_little():
    for n in range(1, 9000, 7):
        pieces = packing.cut_lengths(n, 4096)
        assert sum(pieces) == n and all((4096 // p) * p >= 0.98 * 4096 for p in pieces)


LANGUAGES = {"en": ["the", "cat", "with", "house", "three"], "de": ["der", "und", "straße", "schön", "nicht"]}


def test_languages_of_held_out_texts(documents):
    rng = random.Random(1)
    lang = {i: rng.choice(["en", "de"]) for i in range(200)}
    texts = {i: " ".join(rng.choices(LANGUAGES[v], k=8)) for i, v in lang.items()}
    texts |= {900: None, 901: "", 902: "12 + 3!"}
    docs = documents(texts, lang)
    rows = language_id.identify_languages(docs, language_id.train(docs)).withColumn("out", held_out()).collect()
    assert all(r.lang_pred == lang[r.doc_id] and r.score > 0.5 for r in rows if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in rows if r.doc_id >= 900} == {("und", 0.0)}
    assert sum(r.out for r in rows) > 20


def plain_code_length(samples, text):
    """Bits of ``text`` by counting anew for every byte what followed its context in the samples."""
    samples, data, bits = [b"\n\n\n" + s.encode() for s in samples], b"\n\n\n" + text.encode(), 0.0
    stream = b"".join(samples)
    for i in range(3, len(data)):
        for depth in (3, 2, 1, 0):
            context = data[i - depth:i]
            after = [stream[j + depth] for j in range(len(stream) - depth) if stream[j:j + depth] == context]
            kinds, seen = len(set(after)), after.count(data[i])
            if after:
                bits -= np.log2((seen or kinds) / (len(after) + kinds))
            if seen:
                break
        else:
            bits += 8
    return bits


def test_code_lengths_match_counting_by_hand():
    samples = {"en": ["the cat", "the hat", ""], "ru": ["это кот", "тот"]}
    trees = language_id.ContextTrees(samples)
    for text in ("the hat", "tah eht", "", "кот это", "naïve 猫", "the cat " * 30):
        expected = [plain_code_length(samples[k], text) for k in ("en", "ru")]
        assert np.allclose(trees.code_lengths(text), expected)


def test_code_lengths_are_a_code():
    trees = language_id.ContextTrees({"en": ["the cat", "the hat"], "ru": ["это кот"]})
    for context in (b"the", b" ha", b"xyz", "эт".encode()[:3], b"\n\n\n"):
        after = int.from_bytes(context, "big") * 256 + np.arange(256, dtype=np.uint32)
        assert (np.exp2(-trees._costs(after.astype(np.uint32), 3)).sum(0) <= 1 + 1e-9).all()
    assert trees.code_lengths("the hat")[0] < trees.code_lengths("tah eht")[0]


def test_the_end_of_long_texts_tells_labels_apart(spark, documents):
    rng = random.Random(3)
    opening = " ".join(rng.choice(LANGUAGES["en"]) for _ in range(4_000))
    good = {i: i % 2 for i in range(120)}
    docs = documents({i: opening + (" and so it ends" if g else " $$$ $$$ $$$ $$$") * 40 for i, g in good.items()})
    labels = spark.createDataFrame(list(good.items()), "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.train(docs, labels)).select("_row.doc_id", "score").where(held_out()).collect()
    assert len(rows) > 15 and all((r.score >= quality.ACCEPT) == bool(good[r.doc_id]) for r in rows)


def test_a_label_gives_no_more_rows_than_asked_for(spark, documents):
    docs = documents({i: str(i) for i in range(4_000)})
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 20, "rare").otherwise("hot").alias("label"))
    found = labelled_sample(docs, labels, 50)
    assert found["label"].value_counts().to_dict()["hot"] == 50
    assert 10 <= (found["label"] == "rare").sum() <= 20
    assert found.equals(labelled_sample(docs.repartition(7), labels, 50))


def test_quality_of_held_out_texts(spark, documents):
    rng = random.Random(2)
    good = {i: rng.random() < 0.6 for i in range(300)}
    texts = {i: " ".join(rng.choice(LANGUAGES["en"]) + ("" if g else "$$$") for _ in range(rng.randrange(5, 80)))
             for i, g in good.items()} | {900: None, 901: ""}
    docs = documents(texts).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()] + [(5000, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.train(docs, labels)).select("_row.doc_id", "score").where(held_out()).collect()
    right = [(r.score >= quality.ACCEPT) == good[r.doc_id] for r in rows if r.doc_id < 900]
    assert len(right) > 40 and np.mean(right) > 0.95
    assert quality.score_quality(docs.where("text is null or text = ''"), quality.ByteNetwork()).count() == 2


def test_scores_do_not_depend_on_neighbours():
    network = quality.ByteNetwork(1)
    network.p["out"][:] = np.linspace(-1, 1, len(network.p["out"]))
    texts = [b"", b"one", b"two " * 200, b"three" * 31]
    alone = [network.scores([t])[0] for t in texts]
    assert np.allclose(network.scores(texts), alone, atol=1e-5)


def test_losses_match_counting_by_hand(spark, documents, monkeypatch):
    monkeypatch.setattr(lm_scoring, "RANGE_WORDS", 3)
    docs = documents({1: "a b a b", 2: "b a", 3: None, 4: "c"})
    target = spark.createDataFrame([("A b",), (None,)], "text string")
    rows = {r.doc_id: r for r in lm_scoring.score_texts(docs, target).collect()}

    def loss(texts, scale, scored):
        pairs, size = np.zeros((4, 4)), {"a": 1, "b": 2, "c": 3}
        code = lambda t: [0, *(size[w] for w in t.split())]
        for t in texts:
            for x, y in zip(code(t), code(t)[1:], strict=False):
                pairs[x, y] += scale
        single = (pairs.sum(0) + 1) / (pairs.sum() + 4)
        p = (pairs + lm_scoring.PRIOR * single) / (pairs.sum(1, keepdims=True) + lm_scoring.PRIOR)
        return np.mean([-np.log2(p[x, y]) for x, y in zip(code(scored), code(scored)[1:], strict=False)])

    for i, text in ((1, "a b a b"), (2, "b a"), (4, "c")):
        assert np.isclose(rows[i].target_loss, loss(["a b"], 1, text), atol=1e-5)
        assert np.isclose(rows[i].background_loss, loss(["a b a b", "b a", "c"], 2 / 7, text), atol=1e-5)
    assert rows[3].target_loss is None and rows[3].n_tokens == 0


def test_rare_words_tell_texts_apart(spark, documents):
    common = " ".join(f"w{i} w{i}" for i in range(3000))
    docs = documents({1: common, 2: "zebra", 3: "quagga"})
    rows = {r.doc_id: r for r in lm_scoring.score_texts(docs, spark.createDataFrame([("zebra",)], "text string")).collect()}
    assert rows[2].difference < rows[3].difference
