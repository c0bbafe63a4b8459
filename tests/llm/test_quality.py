import random
import re
from collections import Counter

import numpy as np

from recaudo.llm.quality import covered, longest_repeats, quality_report

from .conftest import ODD


def test_longest_repeats_equal_brute_force():
    draw = random.Random(2)
    for n, letters in [(1, 1), (2, 1), (40, 1), (60, 2), (120, 5), (200, 60)]:
        words = [draw.randint(0, letters - 1) for _ in range(n)]

        def common(i, j):
            return next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), n)

        expected = [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        assert longest_repeats(np.array(words)).tolist() == expected


def test_covered_is_the_union_of_spans():
    assert covered(np.array([3, 2, 1, 0, 2, 2, 0]), 2).tolist() == [True] * 3 + [False] + [True] * 3
    assert not covered(np.zeros(4, int), 1).any()


def test_counts_equal_a_plain_count(docs_of, prose):
    part = prose(12)
    texts = [prose(200), f"{part} {prose(30)}\n{part}\nx\nx\n \n \n", "#a $b\n" * 30, "a b " * 300, "ü 漢字 <b>", ""]
    for r in quality_report(docs_of(list(enumerate(texts)))).collect():
        words = texts[r.doc_id].split()
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + i for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for i in range(8)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_one_long_repeat_fails_a_text(docs_of, prose):
    part, rest = prose(80), prose(600)
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_report(docs_of([(1, f"{part} {rest} {part}"), (2, rest)])).collect()}
    assert found == {1: (False, False), 2: (False, True)}


def test_odd_rows(docs_of):
    assert [r.kept for r in quality_report(docs_of(ODD).withColumnRenamed("lang", "kept")).collect()] == [False] * len(ODD)
    assert quality_report(docs_of(ODD).limit(0)).count() == 0
