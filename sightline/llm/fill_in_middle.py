"""Turn texts into fill-in-the-middle examples: prefix and suffix first, the middle to be predicted last."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.substring_dedup import others_type
from sightline.llm.token_chunks import ChunkCounts, ChunkedText, chunk_ends
from sightline.llm.words import text_blocks
from sightline.session import ship_package
from sightline.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts left as they are, and of the others, percent that start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32-bit random value of a row, fixed by its id."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Cut every row's text between two tokens, twice, and put the middle last.

    A token is a run of the letters A-Z and a-z, or any other single character;
    each place between tokens, and both ends, is as likely a cut.  Cuts and
    forms depend on ``seed`` and ``doc_id`` alone, so a rerun gives the same.

    Returns ``_row`` (a struct of the other columns), ``n_tokens``, ``form``
    (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle;
    ``plain``: as it was), ``prefix_chars``, ``middle_chars`` (null if plain)
    and ``text``.

    Null and empty texts, and texts that hold one of the markers, stay plain;
    null gives an empty ``text``.  Rows without an id draw as if their id were
    an empty string.  Repeated rows give equal results.  An empty table gives an
    empty result.  Other columns, under any name, pass through in ``_row``.
    """
    ship_package(docs.sparkSession)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            cuts = np.stack([batch["cut1"].to_numpy(), batch["cut2"].to_numpy()])
            forms = batch["form"].to_pylist()
            for first, data, offsets in text_blocks(batch["text"]):
                ends = chunk_ends(data, offsets)
                whole, out = data.tobytes(), []
                bounds = np.searchsorted(ends, offsets, "right")
                for i in range(len(offsets) - 1):
                    edges = [int(offsets[i]), *ends[bounds[i]:bounds[i + 1]].tolist()]
                    text = ChunkedText([whole[a:b] for a, b in zip(edges, edges[1:])], counts)
                    out.append(_arrange(whole[edges[0]:edges[-1]], text, cuts[:, first + i], forms[first + i]))
                n_tokens, prefix_chars, middle_chars, texts = zip(*out)
                rows = slice(first, first + len(out))
                yield pa.RecordBatch.from_arrays(
                    [batch["_row"][rows], pa.array(n_tokens, pa.int64()), batch["form"][rows],
                     pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["_row", "n_tokens", "form", "prefix_chars", "middle_chars", "text"])

    text = F.coalesce("text", F.lit(""))
    marked = F.greatest(*[F.contains(text, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = (F.when((text == "") | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent), "plain")
            .when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    schema = (f"_row {others_type(docs)}, n_tokens long, form string, prefix_chars long, middle_chars long, text string")
    return docs.select(others, text.alias("text"), form.alias("form"), _draw(seed, 0).alias("cut1"),
                       _draw(seed, 1).alias("cut2")).mapInArrow(transform, schema)


def _arrange(whole: bytes, text: ChunkedText, draws: np.ndarray, form: str) -> tuple[int, int | None, int | None, bytes]:
    """Tokens of a text, characters of its prefix and middle, and its parts in the order of ``form``."""
    if form == "plain":
        return text.n_tokens, None, None, whole
    a, b = (text.cut(int(c)) for c in np.sort(draws % (text.n_tokens + 1)))
    prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    out = p + prefix + s + suffix if form == "psm" else s + suffix + p + prefix
    return text.n_tokens, len(prefix.decode()), len(middle.decode()), out + m + middle


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output alone."""
    part = lambda i: F.get(F.split(text, "<[PSM]>", -1), F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(
        form == "spm", F.concat(part(2), part(3), part(1))).otherwise(text)


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, with checksums of the example and of the text rebuilt from it."""
    examples = fill_in_middle(read_table(spark, root, "documents", ["doc_id", "text"]))
    return examples.select(
        "_row.doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
