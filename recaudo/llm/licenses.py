"""Licence scans: phrases that name a licence, and text blocks that hold a licence notice.

Notices are found by an exact set-similarity join between blocks of words and templates. A
block matches when it contains at least ``threshold`` of a template's distinct words. Template
words are ordered from the rarest to the most frequent over all documents, and three filters
skip texts and blocks that cannot match:

* prefix: of the rarest words of a template, a match must have some, since it may lack only
  ``size - needed`` of all;
* position: the words missing among these already bound the overlap that is left;
* length: a text of fewer distinct words than needed cannot match.

The templates are few and short, so every task holds them as literals and no text is
shuffled. Only Spark's own functions are used.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Label and text of common licence notices, short ones and the openings of long ones.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc", "Licensed under CC BY"),
    ("cc", "CC BY 4.0"),
    ("cc", "CC BY 3.0"),
    ("cc", "CC BY SA"),
    ("cc", "CC BY NC"),
    ("cc", "CC BY ND"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a template's rare end that are looked up beyond the least number.
EXTRA_PREFIX = 2
BLOCKS = "array<struct<label:string,first_word:int,share:double>>"


def words_of(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def _plain(text: Column) -> Column:
    """``text`` in lower case with one space between words, and none around them."""
    # The Kelvin sign is the one character beyond ASCII that would turn into a plain letter.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.btrim(F.regexp_replace(lower, BETWEEN_WORDS, " "))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def word_order(texts: DataFrame, notices: list[tuple[str, str]]) -> list[str]:
    """All notice words, from the one in the fewest documents to the one in the most."""
    known = sorted({w for _, notice in notices for w in words_of(notice)})
    found = texts.select(F.explode(F.array_intersect("words", _literal(known))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


class Notice:
    """A notice as the join needs it: its words from the rarest on, and how many may be missing."""

    def __init__(self, label: str, text: str, order: list[str], threshold: float):
        self.label, self.length = label, len(words_of(text))
        self.terms = sorted(set(words_of(text)), key=order.index)
        size = len(self.terms)
        self.needed = next(k for k in range(size + 1) if k / size >= threshold)
        self.prefix = self.terms[:size - self.needed + 1 + EXTRA_PREFIX]
        self.least_in_prefix = len(self.prefix) - (size - self.needed)

    def possible(self, words: Column) -> Column:
        return F.size(F.array_intersect(words, _literal(self.prefix))) >= self.least_in_prefix

    def blocks(self, rare: Column, words: Column, threshold: float) -> Column:
        """(label, first_word, share) of the blocks in ``words`` that match.

        ``rare`` has the words of all prefixes that the text holds. Blocks are twice as long as the
        notice and start at every place of one of its words, so words put into it do not hide it.
        """
        def measured(start: Column) -> Column:
            block = F.slice(words, start + 1, F.lit(2 * self.length))
            shared = F.when(self.possible(block), F.size(F.array_intersect(block, _literal(self.terms)))).otherwise(0)
            return F.struct(F.lit(self.label).alias("label"), start.alias("first_word"), (shared / len(self.terms)).alias("share"))

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda k: F.array_contains(_literal(self.terms), F.get(words, k)))
        found = F.filter(F.transform(starts, measured), lambda b: b["share"] >= threshold)
        return F.when((F.size(words) >= self.needed) & self.possible(rare), found).otherwise(F.array().cast(BLOCKS))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  threshold: float = 0.9) -> DataFrame:
    """What every row of ``docs`` says about licences.

    ``n_words`` counts words of letters, digits and characters beyond ASCII; ``n_base`` the
    places where a phrase's words stand in a row, ``first_word`` and ``last_word`` their first
    and last start, NULL without any. ``base_labels`` come from phrases alone, ``labels`` from
    notices too, which ``blocks`` lists. ``score`` is 1 where a phrase names a licence, else
    the largest share of a notice in a matching block, else 0. NULL counts as an empty text,
    and repeated rows get equal results.
    """
    texts = docs.select(docs["doc_id"], _plain(docs["text"]).alias("plain")).withColumn("words", F.split("plain", " "))
    order = word_order(texts, notices)
    known = [Notice(label, text, order, threshold) for label, text in notices]
    named = reduce(or_, [F.contains("plain", F.lit(p)) for p in phrases])
    # Every word with a space of its own on both sides, so that neighbouring phrases do not overlap.
    padded = F.when(named, F.concat(F.lit(" "), F.replace("plain", F.lit(" "), F.lit("  ")), F.lit(" "))).otherwise("")
    rows = texts.withColumns({
        "padded": padded, "n_words": F.when(F.col("plain") == "", 0).otherwise(F.size("words")).cast("long"),
        "rare": F.array_intersect("words", _literal(sorted({w for n in known for w in n.prefix})))})
    spaced = {p: f" {p.replace(' ', '  ')} " for p in phrases}
    places = [((F.octet_length("padded") - F.octet_length(F.replace("padded", F.lit(x), F.lit("")))) / len(x)).cast("int") for x in spaced.values()]
    rows = rows.withColumn("places", F.array(*places))
    firsts, lasts, labels = [], [], []
    for k, (phrase, x) in enumerate(spaced.items()):
        here = F.get("places", F.lit(k)) > 0
        firsts.append(F.when(here, _spaces(F.substring_index("padded", x, 1)) / 2))
        lasts.append(F.when(here, F.col("n_words") - _spaces(F.substring_index("padded", x, -1)) / 2 - len(phrase.split())))
        labels.append(F.when(here, F.lit(phrases[phrase])))
    rows = rows.select(
        "doc_id", "n_words", F.aggregate("places", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min(F.array(*firsts)).cast("long").alias("first_word"), F.array_max(F.array(*lasts)).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("named"),
        F.concat(*[n.blocks(F.col("rare"), F.col("words"), threshold) for n in known]).alias("blocks"))
    both = F.array_sort(F.array_union("named", F.transform("blocks", lambda b: b["label"])))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0)))
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("named", ",").alias("base_labels"),
                       F.array_join(both, ",").alias("labels"), score.alias("score"), "blocks")
