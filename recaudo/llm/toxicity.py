"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only positive labels are trusted, so the classifiers are trained by non-negative
positive-unlabelled learning. With the class prior p, the loss of calling a text clean is
measured on the unlabelled texts and corrected by what the toxic ones among them must add;
a correction that would make this part negative is a sign of overfitting and is undone by a
step in the opposite direction.

A text's features are the sets of its words and of their first letters, which catch endings
that no training text had. Training runs in Spark tasks on a sample of bounded size; every
text is scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

WORDS = re.compile(r"[^\W\d_]+")
STEM = 4


@dataclass(frozen=True)
class Limits:
    """Bounds of the training sample and of the model.

    ``toxic`` and ``unlabelled`` are the expected numbers of sampled texts, ``features`` the
    most features and ``significance`` their least z-score, and ``models`` the number of
    classifiers, each trained on a share of the sample of its own.
    """
    toxic: int = 12_000
    unlabelled: int = 30_000
    features: int = 4_096
    significance: float = 4.0
    models: int = 3


def features(text: str | None) -> set[str]:
    """The distinct words of ``text`` in lower case, and ``word*`` for their first letters."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {f"{w[:STEM]}*" for w in words}


def _near(n: int, total: int):
    """A filter that keeps about ``n`` of ``total`` rows, the same ones in every run."""
    return F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) < int(min(1.0, n / max(total, 1)) * (1 << 30))


def training_sample(docs: DataFrame, toxic_ids: DataFrame, limits: Limits) -> DataFrame:
    """(text, toxic, unlabelled, model): texts of ``toxic_ids`` and a sample of all ``docs``.

    The ids are sampled before they are broadcast, so their number is bounded.
    """
    ids = toxic_ids.select("doc_id").distinct()
    ids = ids.filter(_near(limits.toxic, ids.count()))
    rows = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("toxic", F.lit(True))), "doc_id", "left")
    rows = rows.select("text", F.coalesce("toxic", F.lit(False)).alias("toxic"), _near(limits.unlabelled, docs.count()).alias("unlabelled"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(limits.models)).alias("model"))
    return rows.filter(F.col("toxic") | F.coalesce("unlabelled", F.lit(False)))


def vocabulary(sample: DataFrame, limits: Limits) -> list[str]:
    """The features whose shares of toxic and of unlabelled texts differ beyond chance, by their z-score."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            toxic, other = Counter(), Counter()
            for text, is_toxic, is_other in zip(frame["text"], frame["toxic"], frame["unlabelled"]):
                found = features(text)
                if is_toxic:
                    toxic.update(found)
                if is_other:
                    other.update(found)
            if names := list(toxic | other):
                yield pd.DataFrame({"feature": names, "p": [toxic[x] for x in names], "u": [other[x] for x in names]})

    sizes = sample.agg(F.count_if("toxic"), F.count_if("unlabelled")).first()
    counts = sample.select("text", "toxic", "unlabelled").mapInPandas(count, "feature string, p long, u long")
    counts = counts.groupBy("feature").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
    n, m = (max(x, 1) for x in sizes)
    both = (F.col("p") + F.col("u")) / (n + m)
    spread = F.sqrt(both * (1 - both) * (1 / n + 1 / m)) + 1e-9
    counts = counts.withColumn("z", F.abs(F.col("p") / n - F.col("u") / m) / spread)
    best = counts.filter(F.col("z") >= limits.significance).orderBy(F.col("z").desc(), "feature").limit(limits.features)
    return sorted(r["feature"] for r in best.select("feature").collect())


def train(rows: list[np.ndarray], toxic: np.ndarray, unlabelled: np.ndarray, size: int, prior: float,
          steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear classifier over sets of feature numbers, the bias last.

    Minimises p * R+(toxic) + max(0, R-(unlabelled) - p * R-(toxic)) with the logistic loss,
    by Adam on the whole sample.
    """
    lengths = np.array([len(r) for r in rows])
    at, column = np.repeat(np.arange(len(rows)), lengths), np.concatenate([*rows, np.empty(0, int)]).astype(int)
    p, u = toxic / max(toxic.sum(), 1), unlabelled / max(unlabelled.sum(), 1)
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        score = np.bincount(at, w[column], len(rows)) + w[-1]
        chance = 1 / (1 + np.exp(-score))
        clean = np.logaddexp(0, score)
        clean_risk = u @ clean - prior * (p @ clean)
        pull = (u - prior * p) * chance
        slope = prior * p * (chance - 1) + pull if clean_risk >= 0 else -pull
        grad = np.append(np.bincount(column, slope[at], size), slope.sum()) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def fit(docs: DataFrame, toxic_ids: DataFrame, prior: float, limits: Limits = Limits()) -> dict[str, float]:
    """Train on ``docs``, of which ``toxic_ids`` (doc_id) are known to be toxic.

    ``prior`` is the share of toxic texts. Returns the mean weight of every feature, and the
    mean bias under ''. Without any toxic text the model is the prior alone.
    """
    stored = work_dir(docs.sparkSession, "toxicity")
    sample = training_sample(docs, toxic_ids, limits)
    sample.write.parquet(stored)
    sample = docs.sparkSession.read.schema(sample.schema).parquet(stored)
    prior = min(max(prior, 1e-4), 0.9)
    names = vocabulary(sample, limits)
    number = {name: k for k, name in enumerate(names)}

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        rows = [np.array(sorted(number[x] for x in features(t) if x in number), int) for t in frame["text"]]
        toxic, other = (frame[c].fillna(False).to_numpy(float) for c in ("toxic", "unlabelled"))
        if not toxic.any() or not other.any():
            return pd.DataFrame({"weights": pd.Series([], dtype=object)})
        return pd.DataFrame({"weights": [train(rows, toxic, other, len(number), prior)]})

    found = [r["weights"] for r in sample.groupBy("model").applyInPandas(run, "weights array<double>").collect()]
    if not found:
        return {"": float(np.log(prior / (1 - prior)))}
    return dict(zip([*names, ""], np.mean(found, axis=0).tolist()))


def scorer(model: dict[str, float]) -> Callable:
    """A column function: the chance, from 0 to 1, that a text is toxic; NULL counts as empty."""
    bias = model.get("", 0.0)
    whole = {k: v for k, v in model.items() if k and k[-1] != "*"}
    stems = {k[:-1]: v for k, v in model.items() if k[-1:] == "*"}

    def total(text: str | None) -> float:
        words = set(WORDS.findall((text or "").lower()))
        found = sum([whole[w] for w in words & whole.keys()])
        return found + sum([stems[s] for s in {w[:STEM] for w in words} & stems.keys()])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([total(t) for t in texts], float) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -700, 700))))

    return score


def held_out(doc_id):
    """Whether a document is kept apart from all training: one id in five, by its CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_labels(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> dict[str, float]:
    """Train on the documents that are not held out; their labels also give the prior."""
    known = labels.filter(~held_out(labels["doc_id"]) & labels["doc_id"].isNotNull() & labels["toxic"].isNotNull())
    prior = known.agg(F.avg(F.when(F.col("toxic") == 1, 1.0).otherwise(0.0))).first()[0] or 0.0
    rows = docs.filter(~held_out(docs["doc_id"]) & docs["doc_id"].isNotNull())
    return fit(rows, known.filter("toxic = 1"), prior, limits)


def toxicity_scores(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    NULL and empty texts are scored by the prior and bias alone; repeated rows score alike.
    """
    score = scorer(fit_labels(docs, labels, limits))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limits: Limits = Limits(), threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, in their own columns."""
    return docs.filter(scorer(fit_labels(docs, labels, limits))(docs["text"]) < threshold)
