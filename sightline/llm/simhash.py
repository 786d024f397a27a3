"""SimHash fingerprints from built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PAIR = 0x0000000100000001  # bit 0 of both halves of a 64-bit value


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; plain ASCII texts take Spark's faster ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def space_words(text: Column) -> Column:
    """Runs of anything but ASCII white space, as an array (empty for a text without words)."""
    trimmed = F.regexp_replace(text, r"^[ \t-\r]+|[ \t-\r]+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def fingerprints(rows: DataFrame, key: Sequence[str], words: str, size: int,
                 weight: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(*key, fingerprint)``: the 64-bit SimHash of each row's word array.

    Terms are all runs of ``size`` consecutive words joined by spaces, repeats
    included; a shorter text is one term and an empty one has fingerprint 0.
    Each term's XXH64 votes on every bit with the term's ``weight`` (1 unless
    given), and a bit is set if more than half of all weight votes for it.

    Two bits share one 64-bit sum, 32 bits each, so a text takes 32 sums.  They
    are exact while the weights of a text add up to less than 2**31, which
    holds for every text Spark can store if no weight exceeds the term's bytes.
    """
    last = F.greatest(F.size(words) - F.lit(size), F.lit(0))
    at = rows.select(*key, words, F.explode(F.sequence(F.lit(0), last)).alias("_i"))
    term = F.concat_ws(" ", *[F.get(F.col(words), F.col("_i") + k) for k in range(size)])
    terms = at.select(*key, F.when(F.size(words) > 0, F.xxhash64(term)).alias("_h"),
                      (weight(term) if weight else F.lit(1)).cast("long").alias("_w"))
    share = lambda i: F.shiftrightunsigned("_h", i).bitwiseAND(F.lit(_PAIR))
    votes = terms.groupBy(*key).agg(
        F.sum(F.when(F.col("_h").isNotNull(), F.col("_w"))).alias("_all"),
        *[F.sum(share(i) * F.col("_w") if weight else share(i)).alias(f"_v{i}") for i in range(32)])
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{i}", 32)
        for votes_for, bit in ((low, i), (high, i + 32)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("_all"), F.lit(value).cast("long")).otherwise(F.lit(0)))
    return votes.select(*key, bits.alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)
