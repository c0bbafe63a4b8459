"""Quality rules for single texts, among them repetition found with a suffix array.

The suffixes of a text's words are sorted by prefix doubling; neighbours in that order share
the longest common prefixes. Every maximal repeated substring is an interval of suffixes with
such a prefix, so the longest prefix that a suffix shares with either neighbour is the longest
repeat that starts at its word. The union of these spans is the repeated part of the text.

Whole texts are handled, many at a time: a word of one text never equals a word of another,
so one array serves a batch and no repeat crosses texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
#: Words in one suffix array, unless a single text has more.
BATCH_WORDS = 1 << 18


@dataclass(frozen=True)
class Rules:
    """A text fails with fewer than ``least_words``, with more than ``most_windows`` of its
    words in repeated windows of ``window`` words, with more than ``most_covered`` of them in
    repeats of at least ``repeat`` words, or with one repeat longer than both ``longest``
    words and ``most_longest`` of the text."""
    least_words: int = 20
    window: int = 8
    most_windows: float = 0.3
    repeat: int = 5
    most_covered: float = 0.3
    longest: int = 50
    most_longest: float = 0.1


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each place in ``words`` (integers), the length of the longest repeat starting there."""
    n = len(words)
    _, group, sizes = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[group].astype(np.int32)
    levels, open_, step = [], np.flatnonzero(sizes[group] > 1), 1
    # ``rank`` is the place of a suffix's group in the sorted order of the first ``step`` words;
    # only suffixes that still share their group are sorted further.
    while len(open_):
        levels.append(rank)
        ahead = open_ + step
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
        key = (rank[open_].astype(np.int64) << 32) + following + 1
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        first, old = _starts(key), _starts(key >> 32)
        rank = rank.copy()
        rank[open_] += (first - old).astype(np.int32)
        counts = np.bincount(first, minlength=len(first))
        open_, step = open_[counts[first] > 1], step * 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.flatnonzero(np.maximum(i, j) < n)
        same = inside[levels[level][i[inside]] == levels[level][j[inside]]]
        common[same] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    """For each place of a sorted array, the first place with the same value."""
    new = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    edges = np.zeros(len(longest) + 1, np.int64)
    start = np.flatnonzero(longest >= least)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + longest[start], -1)
    return np.cumsum(edges[:-1]) > 0


def _measured(texts: list[bytes], rules: Rules) -> dict[str, np.ndarray]:
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(sizes)
    codes, known = pd.factorize(np.array([w for words in split for w in words] or [b""], object))
    codes = codes[:ends[-1]]
    longest = longest_repeats(np.repeat(np.arange(len(split)), sizes) * len(known) + codes)

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[ends] - total[ends - sizes]

    solid = [b"".join(words) for words in split]
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    most = np.zeros(len(split), np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        most[filled] = np.maximum.reduceat(longest, (ends - sizes)[filled])
    return {
        "n_words": sizes,
        "word_chars": np.array([len(s.decode("utf-8", "replace")) for s in solid]),
        "n_symbols": np.array([len(s) - len(s.translate(None, SYMBOLS)) for s in solid]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": per_text(covered(longest, rules.window)),
        "covered_words": per_text(covered(longest, rules.repeat)),
        "longest_repeat": most,
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]


def quality_report(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Counts and verdict of every row of ``docs``, all of them over the whole text.

    ``word_chars`` and ``n_symbols`` count characters in words, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` words in repeated windows, first ones
    included, ``covered_words`` words in repeats and ``longest_repeat`` the longest one.
    ``base_failed`` tells that a text is too short or has too many repeated windows; ``kept``
    that neither this nor the rules on repeats speak against it. NULL counts as empty, and
    empty texts fail. Repeated rows get equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            # A word takes a byte and a space at least, so this bounds the words of a part.
            sizes = np.cumsum(np.asarray(pa.compute.binary_length(texts).fill_null(0))) // (2 * BATCH_WORDS)
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    found = _measured(texts[a:b].to_pylist(), rules)
                    yield pa.RecordBatch.from_arrays(
                        [ids[a:b], *[pa.array(found[c].astype(np.int64)) for c in COUNTS]], ["doc_id", *COUNTS])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    found = rows.mapInArrow(run, ", ".join(["doc_id long", *[f"{c} long" for c in COUNTS]]))
    words, longest = F.col("n_words"), F.col("longest_repeat")
    failed = (words < rules.least_words) | (F.col("n_repeat_words") > rules.most_windows * words)
    repeats = (F.col("covered_words") > rules.most_covered * words) | (longest > rules.longest) & (longest > rules.most_longest * words)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", *COUNTS[5:])
