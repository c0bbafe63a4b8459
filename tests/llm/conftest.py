import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build


@pytest.fixture()
def prose():
    """A function that makes up ``n`` words from a small vocabulary."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(400)]
    return lambda n: " ".join(draw.choices(words, k=n))


#: Rows that every operator must take: missing ids and texts, repeats, blanks, other alphabets.
ODD = [(None, "no id here at all"), (1, None), (2, ""), (3, " \n\t "), (4, "Straße ÀÉ 漢字 🙂"), (4, "Straße ÀÉ 漢字 🙂"),
       (5, "same id"), (5, "another text"), (-7, "x" * 50_000), (None, None)]
