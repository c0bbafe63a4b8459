import random
import re

from recaudo.llm.licenses import NOTICES, PHRASES, scan_licenses, words_of

from .conftest import ODD

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text):
    """Counts and labels by looking at every place and every block."""
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    shares = {}
    for label, notice in NOTICES:
        terms, n = set(words_of(notice)), len(words_of(notice))
        shares[label] = max([shares.get(label, 0), *(len(terms & set(words[k:k + 2 * n])) / len(terms) for k in range(len(words)))])
    base = {label for _, label in places}
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {k for k, v in shares.items() if v >= 0.9})))


def test_equals_a_plain_scan(docs_of, prose):
    draw = random.Random(1)
    texts = ["MIT License, MIT-License mit license", "the GNU general\npublic license; Apache (License)", "mit licenses", "\u212a mit license\u212a wor\u212a", ""]
    for _ in range(150):
        parts = [draw.choice([prose(draw.randint(0, 40)), draw.choice(NOTICES)[1].upper(), "Apache License 2", "public license"]) for _ in range(3)]
        words = " ".join(parts).split(" ")
        if draw.random() < 0.5 and len(words) > 3:
            words.pop(draw.randrange(len(words)))
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    found = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(docs_of(rows)).collect()}
    assert found == {k: plain_scan(t) for k, t in rows}


def test_short_creative_commons_notices(docs_of, prose):
    forms = ["Licensed under CC BY-NC 4.0.", "licensed under CC BY", "CC BY 4.0", "CC-BY-SA", "(CC BY-ND 3.0)", "CC BY-NC-SA 4.0", "CC BY-NC-ND"]
    rows = [(k, f"{prose(k)} {form} {prose(9)}") for k, form in enumerate(forms)]
    assert {r.labels for r in scan_licenses(docs_of([*rows])).collect()} == {"cc"}


def test_inserted_words_hide_no_notice(docs_of, prose):
    notice = "This work is licensed here and now under a very fine Creative Commons Attribution and International License"
    rows = [(k, f"{prose(k)} {notice} {prose(30)}") for k in range(24)]
    assert {r.labels for r in scan_licenses(docs_of(rows)).collect()} == {"cc"}


def test_odd_rows(docs_of):
    found = scan_licenses(docs_of(ODD).withColumnsRenamed({"lang": "plain", "source": "n_words"})).collect()
    assert len(found) == len(ODD) and all(r.labels == "" and r.score == 0 and r.first_word is None for r in found)
    assert scan_licenses(docs_of(ODD).limit(0)).count() == 0


def test_runs_on_spark_functions_alone(docs_of):
    plan = scan_licenses(docs_of(ODD))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
