import random
import re

from recaudo.llm.passages import drop_repeated_lines, repeated_lines

from .conftest import ODD


def expected(rows, window=3):
    """The texts left over, by a plain walk through all windows in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        full = [(k, x.strip()) for k, x in enumerate(lines) if x.strip()]
        own, gone = {}, set()
        for k in range(len(full) - window + 1):
            run = tuple(x for _, x in full[k:k + window])
            first, last = full[k][0], full[k + window - 1][0]
            if run in seen:
                gone |= set(range(first, last + 1))
            elif run in own:
                gone |= set(range(max(first, own[run] + 1), last + 1))
            else:
                own[run] = last
        seen |= set(own)
        out[doc_id] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_equals_a_walk_through_all_windows(docs_of):
    draw = random.Random(3)
    rows = [(k, "\n".join(draw.choice(["a", "b", " c ", "d", "", "e"]) for _ in range(draw.randint(0, 14)))) for k in range(80)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs_of(rows)).collect()}
    assert found == expected(rows)


def test_one_copy_of_a_passage_stays(docs_of):
    rows = [(1, "x\np1\np2\np3\np4"), (2, "y\np1\np2\np3\np4\nz"), (3, "q\nq\nq\nq\nq")]
    found = {r.doc_id: (r.text, r.gone) for r in drop_repeated_lines(docs_of(rows), removed="gone").collect()}
    assert found == {1: (rows[0][1], []), 2: ("y\nz", [1, 2, 3, 4]), 3: ("q\nq\nq", [3, 4])}


def test_passages_within_long_lines_are_found(docs_of):
    passage = "The river rose at night. Nobody in town had seen it so high! Was the bridge still open?"
    rows = [(1, f"First text here. {passage} It was."), (2, f"Another start.\n{passage} Another end.\nlast"), (3, passage),
            (4, "Mr. J. R. R. Ray met Mr. J. R. R. Ray"), (5, "昨日は雨でした。今日は晴れです。明日は雪です。"), (6, "はい。昨日は雨でした。今日は晴れです。明日は雪です。")]
    found = {r.doc_id: (r.text, r.gone) for r in drop_repeated_lines(docs_of(rows), removed="gone").collect()}
    assert found == {1: (rows[0][1], []), 2: ("Another start.\n Another end.\nlast", [1]), 3: ("", [0]), 4: (rows[3][1], []),
                     5: (rows[4][1], []), 6: ("はい。", [0])}


def test_a_text_of_many_lines_is_cut_once(docs_of):
    text = "\n".join(f"line {k}" for k in range(30_000))
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs_of([(1, text), (2, f"{text}\nnew")])).collect()}
    assert found == {1: text, 2: "new"}


def test_odd_rows_and_clashing_columns_stay(docs_of):
    docs = docs_of(ODD).withColumnsRenamed({"lang": "_id", "source": "_gone"})
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_on_spark_functions_alone(docs_of):
    plan = drop_repeated_lines(docs_of(ODD))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_sentences_equal_a_walk_through_all_windows(docs_of):
    draw = random.Random(8)
    sentences = ["Rain fell all day.", "Who was there?", "Nobody knew!", "The end came.", "It was late."]
    rows = [(k, "\n".join(" ".join(draw.choices(sentences, k=draw.randint(0, 5))) for _ in range(draw.randint(1, 4)))) for k in range(60)]

    def units(text):
        return [(n, unit) for n, line in enumerate(text.split("\n")) for unit in re.split(r"(?<=[.?!])(?= )", line)]

    # One unit a line makes this the case of ``expected``; the numbers tell which units are left.
    cut = {k: units(text) for k, text in rows}
    marked = {k: left.split("\n") for k, left in expected([(k, "\n".join(u.strip() for _, u in cut[k])) for k, _ in rows]).items()}
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs_of(rows)).collect()}
    for k, text in rows:
        assert [u.strip() for _, u in units(found[k]) if u.strip()] == [u for u in marked[k] if u]


def test_a_hot_passage_is_split(spark, docs_of):
    rows = [(k, f"start {k}\nhot one\nhot two\nhot three\nend {k}") for k in range(6000)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        spans = repeated_lines(docs_of(rows).repartition(12))
        assert len(spans.collect()) == 5999
        assert "skew=true" in spans._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
