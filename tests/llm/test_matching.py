"""License phrases, benchmark items and quotations in small texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sightline.llm import decontaminate, license_scan, quoted_replies


def test_license_places_and_labels(documents):
    texts = {1: "The MIT License, mit-license!", 2: "GNU General Public License and Apache License.",
             3: "mit the license", 4: None, 5: "", 6: "Licensed under really CC BY-NC 4.0",
             7: "general general public license"}
    rows = {r._id: r for r in license_scan.scan_licenses(documents(texts)).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in rows.items()} == {
        1: (5, 2, 1, 3, "mit"), 2: (7, 2, 1, 5, "apache,gpl"), 3: (3, 0, None, None, ""), 4: (0, 0, None, None, ""),
        5: (0, 0, None, None, ""), 6: (8, 0, None, None, ""), 7: (4, 1, 1, 1, "gpl")}
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_a_notice_with_an_added_word_is_found(documents):
    notice = "redistribution and use in source and binary forms, with or without any modification, are permitted"
    (row,) = license_scan.scan_licenses(documents({1: notice})).collect()
    assert (row.labels, row.base_labels) == ("bsd", "")


#: Notices as they stand in texts, and the label each must get.
STATED = {
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivs 2.0": "cc-by-nc-nd",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY 4.0": "cc-by",
    "see CC BY-NC-SA 4.0 for terms": "cc-by-nc-sa",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software)": "mit",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "gpl,lgpl",
    "Copyright 2020. All rights reserved.": "all-rights-reserved",
    "Not all rights reserved here": "",
    "all the rights of a reserved seat": "",
    "Please cc me by mail": "",
    "CC BY 4.0 for texts, CC BY-SA 4.0 for images": "cc-by,cc-by-sa",
}


def test_the_best_notice_names_the_license(documents):
    texts = dict(enumerate(STATED))
    rows = license_scan.scan_licenses(documents(texts)).collect()
    assert {texts[r._id]: r.labels for r in rows} == STATED
    assert license_scan.scan_licenses(documents(texts).limit(0)).count() == 0


def test_reordered_and_recased_items_are_leaks(spark, documents):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(60)]
    item = " ".join(words[:30])
    moved = " ".join(words[15:30] + ["so"] + words[:15]).upper()
    half = " ".join(words[:15])
    rng.shuffle(words)
    docs = documents({1: f"before {item}, after", 2: moved, 3: half, 4: " ".join(words), 5: None, 6: ""})
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert {(r._id, r.item_id, r.coverage, r.tiles) for r in found} == {(1, 7, 1.0, 1), (2, 7, 1.0, 2)}


def test_tiles_do_not_overlap():
    # A text of ten equal words matches an item of six only once.
    assert decontaminate.tile(np.full(9, 3), np.full(5, 3), 2) == [6]


def plain_tiles(text, item, size):
    """Tiles by comparing all places of two word lists."""
    text, item, tiles = list(text), list(item), []
    while True:
        best = (size - 1, 0, 0)
        for d in range(1 - len(item), len(text)):  # place in the text less place in the item
            run = 0
            for i in range(max(0, d), min(len(text), len(item) + d)):
                run = run + 1 if text[i] is not None and text[i] == item[i - d] else 0
                if run > best[0]:
                    best = (run, i - run + 1, i - run + 1 - d)
        length, a, b = best
        if length < size:
            return tiles
        tiles.append(length)
        text[a:a + length] = item[b:b + length] = [None] * length


def test_tiles_match_a_plain_search():
    rng = random.Random(7)
    seeds = lambda words: np.array([hash(tuple(words[i:i + 3])) for i in range(len(words) - 2)], np.int64)
    for _ in range(150):
        item = [rng.randrange(rng.choice([1, 2, 4, 40])) for _ in range(rng.randrange(3, 30))]
        cut = rng.randrange(len(item))
        text = [rng.randrange(4) for _ in range(rng.randrange(20))] + item[cut:] + [9] * rng.randrange(3) + item[:cut]
        assert decontaminate.tile(seeds(text), seeds(item), 3) == plain_tiles(text, item, 3), (text, item)


def test_repetitive_texts_and_short_items(spark, documents):
    docs = documents({1: "same " * 100_000, 2: "Now press the red, button!", 3: "press the big red button", 4: None, 5: ""})
    docs = docs.union(docs).withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(1, "same " * 800), (2, "Press the red button"), (3, None), (4, "...")],
                                      "item_id long, text string")
    found = decontaminate.contaminated(docs, benchmark)
    assert sorted((r._id, r.item_id, r.coverage, r.longest, r.tiles) for r in found.collect()) == [
        (1, 1, 1.0, 800, 1), (2, 2, 1.0, 4, 1)]
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


#: Made-up mail for the test.
MAIL = [
    (1, 1, "user", "Where is it?\nI looked."),
    (1, 2, "assistant", "On the shelf.\n> Where is it?\n> I looked."),
    (1, 3, "user", "Thanks!\n> On the shelf.\n>> Where is it?"),
    (1, 4, "user", "No, in the box.\n>  where IS it"),
    (1, 5, "user", "> Never said by anyone\nHello"),
    (1, 6, None, None),
    (2, 3, "user", "> On the shelf.\nOther mailbox"),
]


def test_replies_follow_their_quotes(spark):
    mail = spark.createDataFrame(MAIL + MAIL[:1], "scope long, message_id long, role string, text string")
    rows = quoted_replies.link_quotations(mail.withColumn("depth", F.lit("clash"))).collect()
    assert {(r.scope, r.message_id): (r.thread_id, r.depth, r.parent_id, r.text) for r in rows} == {
        (1, 1): (1, 0, None, "Where is it?\nI looked."), (1, 2): (1, 1, 1, "On the shelf."), (1, 3): (1, 2, 2, "Thanks!"),
        (1, 4): (1, 1, 1, "No, in the box."), (1, 5): (5, 0, None, "Hello"), (1, 6): (6, 0, None, ""),
        (2, 3): (3, 0, None, "Other mailbox")}
    assert len(rows) == len(MAIL)


def test_shared_lines_and_nested_quotes_find_their_parent(spark):
    # Made-up mail for the test.
    sign = "\nBest regards, Anna Smith"
    mail = [(1, 1, "The report is late." + sign), (1, 2, "Which report?"), (1, 3, "OK." + sign),
            (1, 4, "Fine.\n> OK.\n> Best regards, Anna Smith"), (1, 5, "See you on Monday." + sign),
            (1, 6, "Which one?\n> The report is late.\n> Best regards, Anna Smith\n> PS"),
            (1, 7, "Well?\n> > Which report?"), (1, 8, "Me too.\n> Best regards, Anna Smith")]
    rows = quoted_replies.find_parents(spark.createDataFrame(mail, "scope long, message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {4: 3, 6: 1, 7: 2, 8: 5}
