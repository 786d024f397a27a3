"""Find license notices in texts by voting on diagonals.

Every pair of neighbouring words of a text is joined to the pairs of known
notices.  A shared pair votes for the diagonal ``position in text - position in
notice``; a notice that stands in the text gathers its votes on one diagonal,
or on neighbouring ones if words were added or left out.  Neighbouring
diagonals are merged.  A span is checked for its words: enough of the notice must
stand in it, and few others.  Where spans of several notices overlap, the one
with the most words of its notice wins, so a longer name such as
"Attribution-ShareAlike" is not taken for the shorter one inside it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.grams import passage_grams, with_grams
from sightline.llm.tables import KEY, keyed, original_id
from sightline.sources.tables import read_table

#: Phrases that must stand word for word: (label, phrase).
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
#: Notices that may differ in a few words: (label, notice).  Those without a label only look like one.
WORDED_NOTICES = [
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "Creative Commons Zero"),
    ("cc0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "all rights reserved"),
    (None, "not all rights reserved"),
]
#: Restrictions of Creative Commons licenses: code and spellings.
RESTRICTIONS = {
    "nc": ["NonCommercial", "Non Commercial"],
    "nd": ["NoDerivatives", "NoDerivs", "No Derivatives"],
    "sa": ["ShareAlike", "Share Alike"],
}
VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def creative_commons_notices() -> list[tuple[str, str]]:
    """The six licenses by full name and by code with version."""
    notices = []
    for codes in ([], ["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]):
        label = "-".join(["cc", "by", *codes])
        notices += [(label, " ".join(["Creative Commons Attribution", *names]))
                    for names in product(*[RESTRICTIONS[c] for c in codes])]
        notices += [(label, f"{label} {version}") for version in VERSIONS]
    return notices


NOTICES = WORDED_NOTICES + creative_commons_notices()
#: Words by which a notice may be longer or shorter in the text.
SLACK = 2
#: Share of a notice's word pairs that must stand in a span.
SUPPORT = 0.8


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str | None, str]] = NOTICES) -> DataFrame:
    """License labels of every document, with the places of the word-for-word phrases.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z equal a-z.  Returns ``_id``, ``_hash``, ``n_words``, ``n_base``
    (places of all phrases), ``first_word`` and ``last_word`` (least and
    greatest start of one, else null), ``base_labels``, ``labels`` (both
    distinct, sorted and comma-joined, empty if none) and ``score`` (the best
    span's share of its notice, 0 without any).

    Null and empty texts have no words and no labels.  Rows that repeat both id
    and text count as one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(i, label, exact, text) for i, (label, exact, text) in enumerate(
            [(*p, ) for p in ((a, True, b) for a, b in phrases)] + [(a, False, b) for a, b in notices])],
        "notice int, label string, exact boolean, text string")
    grams = with_grams(keyed(docs), KEY, 2).select(*KEY, "n_words", F.posexplode_outer("grams").alias("at", "gram"))
    # The first pair of each text stays without a match too, so that every text has a row.
    votes = (grams.join(passage_grams(known, ["notice", "label", "exact"], 2), "gram", "left")
             .where("notice is not null or at is null or at = 0"))
    diagonals = (votes.groupBy(*KEY, "n_words", "notice", "label", "exact", "passage_words",
                               (F.col("at") - F.col("passage_at")).alias("start"))
                 .agg(F.collect_set("passage_at").alias("pairs")))
    # Exact phrases keep to one diagonal; a notice's diagonals within SLACK of each other are one span.
    by_start = Window.partitionBy(*KEY, "notice").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(by_start) > SLACK)
    last_pair = F.col("start") + F.array_max("pairs")
    spans = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*KEY, "n_words", "notice", "label", "exact", "passage_words", "span")
             .agg(F.min("start").alias("start"), F.min(F.col("start") + F.array_min("pairs")).alias("first"),
                  F.max(last_pair).alias("last"), F.size(F.array_distinct(F.flatten(F.collect_list("pairs")))).alias("_n"))
             .withColumn("share", F.col("_n") / (F.col("passage_words") - 1)))
    # A span from the first to the last shared pair may hold no more than SLACK words besides the notice's.
    right_words = (F.col("share") >= SUPPORT) & (F.col("last") - F.col("first") + 2 <= F.col("passage_words") + SLACK)
    spans = spans.withColumn("_found", F.when(F.col("exact"), F.col("share") == 1).otherwise(right_words))
    # Overlapping spans of notices are one place, which belongs to the notice with the most words there.
    rival = F.coalesce(F.col("_found") & ~F.col("exact"), F.lit(False))
    by_place = Window.partitionBy(*KEY, rival).orderBy("first", "last", "notice")
    reach = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    best = Window.partitionBy(*KEY, rival, "_place").orderBy(F.desc("_n"), F.desc("share"), "notice")
    spans = (spans.withColumn("_opens", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
             .withColumn("_place", F.sum("_opens").over(by_place))
             .withColumn("_wins", ~rival | (F.row_number().over(best) == 1)))
    found = F.col("_found") & F.col("_wins") & F.col("label").isNotNull()
    base = found & F.col("exact")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy(*KEY, "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = scan_licenses(docs)
    return found.select(original_id(docs), *[c for c in found.columns if c not in KEY])
