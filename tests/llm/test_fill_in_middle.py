"""Fill-in-the-middle examples against cuts of a plain token list, and back to the text."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sightline.llm.fill_in_middle import fill_in_middle, original_text
from sightline.llm.token_chunks import ChunkCounts, ChunkedText

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc_id, text, seed=1):
    text = text or ""
    tokens = TOKEN.findall(text)
    digits = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if draws[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(4)
    alphabet = "abcXYZ  \n.,1é語😀<>"
    prose = lambda n: "".join(rng.choice(alphabet) for _ in range(n))
    shared = prose(5_000)
    texts = [None, "", "a", "é", " ", "has <P> in it", "<S", "word" * 20_000, prose(300_000)]
    texts += [prose(rng.choice([3, 50, 4_000])) + shared[rng.randrange(2_000):] * (i % 2) for i in range(80)]
    return dict(enumerate(texts)) | {500: shared, 501: shared}


def test_cuts_forms_and_way_back(documents):
    texts = made_up_texts()
    examples = fill_in_middle(documents(texts))
    back = original_text(F.col("text"), F.col("form")).alias("back")
    rows = examples.select("_row.doc_id", "n_tokens", "form", "prefix_chars", "middle_chars", "text", back).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id]), r.doc_id
        assert r.back == (texts[r.doc_id] or "")


def test_any_chunks_give_the_same_cuts():
    rng = random.Random(6)
    counts = ChunkCounts(limit=50)  # forgets often
    for _ in range(300):
        text = "".join(rng.choice("ab é.") for _ in range(rng.randint(1, 40)))
        data = text.encode()
        edges = sorted({0, len(data), *(rng.randrange(len(data)) for _ in range(5))})
        chunked = ChunkedText([data[a:b] for a, b in zip(edges, edges[1:])], counts)
        tokens = TOKEN.findall(text)
        assert chunked.n_tokens == len(tokens)
        assert [chunked.cut(i) for i in range(len(tokens) + 1)] == [
            len("".join(tokens[:i]).encode()) for i in range(len(tokens) + 1)]


@pytest.mark.parametrize("n", [0, 2])
def test_other_columns_pass_through(spark, n):
    rows = [(None, "one two three", "x", 1), (None, "one two three", None, 2)][:n]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cut1 int")
    found = fill_in_middle(docs).select("_row.*", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(i, a, b, expected(i, t)[-1]) for i, t, a, b in rows], key=str)
