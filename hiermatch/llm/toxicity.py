"""Toxicity scores learned from confirmed toxic texts and unlabelled ones only.

Labelling finds some toxic texts; the rest of a corpus is mostly clean, yet holds more of them. The
classifier therefore treats it as unlabelled: the risk of calling it toxic is estimated on the
unlabelled texts and corrected by what the known share of toxic texts (the class prior) contributes.
Where that corrected risk turns negative, which only overfitting can do, the step is reversed
(the non-negative positive-unlabelled estimator).

Training runs in numpy on a bounded sample; scoring runs over every text in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.tables import texts

MAX_CONFIRMED = 2_000
MAX_UNLABELLED = 4_000
MAX_FEATURES = 1_024
MIN_TEXTS = 3
PUNCTUATION = ".,;:!?\"'()[]{}|*#"


def features(text: str) -> set[str]:
    """The text's distinct words and their stems of four and five letters, which inflected forms share."""
    words = {w.strip(PUNCTUATION) for w in set(text.lower().split())} - {""}
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        z = self.bias + sum(self.weights[w] for w in sorted(features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> pa.Table:
    """Features of at most ``most`` of the documents ``ids`` names, chosen by a hash of the id."""
    some = ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"features": pa.array([sorted(features(t.as_py())) for t in batch.column("text")],
                                                     pa.list_(pa.string()))})

    rows = docs.join(F.broadcast(some), "doc_id", "left_semi").select("text").distinct()  # copies would make any word look telling
    return rows.mapInArrow(split, "features array<string>").toArrow()


def train(docs: DataFrame, confirmed: DataFrame, unlabelled: DataFrame, prior: float,
          max_confirmed: int = MAX_CONFIRMED, max_unlabelled: int = MAX_UNLABELLED,
          max_features: int = MAX_FEATURES, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit the classifier on the texts of ``docs`` whose ids ``confirmed`` and ``unlabelled`` (doc_id) name.

    ``max_confirmed``, ``max_unlabelled`` and ``max_features`` bound what is gathered for training.
    ``prior`` is the share of toxic texts among all. Without a confirmed text every score is the prior.
    """
    prior = float(np.clip(prior, 1e-4, 1 - 1e-4))
    base = float(np.log(prior / (1 - prior)))
    docs = texts(docs)
    toxic, rest = _sample(docs, confirmed, max_confirmed), _sample(docs, unlabelled, max_unlabelled)
    if not len(toxic) or not len(rest):
        return ToxicityModel({}, base)
    lists = pa.concat_tables([toxic, rest]).column("features").combine_chunks()
    words = pc.dictionary_encode(lists.flatten())
    row, word = pc.list_parent_indices(lists).to_numpy(), words.indices.to_numpy()
    n_toxic, size = len(toxic), len(words.dictionary)
    in_toxic = np.bincount(word[row < n_toxic], minlength=size)
    in_rest = np.bincount(word[row >= n_toxic], minlength=size)
    p, u = in_toxic / n_toxic, in_rest / len(rest)
    spread = np.sqrt((u + 1 / len(rest)) / len(rest) + (p + 1 / n_toxic) / n_toxic)
    usable = (in_toxic + in_rest >= MIN_TEXTS) & (p >= 2 * u)  # at least twice as common in toxic texts
    rank = np.where(usable, (p - u) / spread, 0)
    chosen = np.argsort(-rank, kind="stable")[:max_features]
    chosen = chosen[rank[chosen] > 2.5]  # standard errors apart
    names = words.dictionary.take(pa.array(chosen)).to_pylist()
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(lists), len(chosen)), np.float32)
    hit = column[word] >= 0
    x[row[hit], column[word[hit]]] = 1
    w, b = fit_positive_unlabelled(x[:n_toxic], x[n_toxic:], prior, base, steps, rate, decay)
    return ToxicityModel(dict(zip(names, w.tolist())), b)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, bias: float, steps: int,
                            rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Linear weights and bias that minimise the non-negative positive-unlabelled logistic risk."""
    theta = np.zeros(positive.shape[1] + 1)
    theta[-1] = bias
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    slope = lambda x, d: np.append(d @ x, d.sum()) / len(x)
    for step in range(1, steps + 1):
        zp, zu = positive @ theta[:-1] + theta[-1], unlabelled @ theta[:-1] + theta[-1]
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_slope = slope(unlabelled, sigmoid(zu)) - prior * slope(positive, sigmoid(zp))
        toxic_slope = prior * slope(positive, sigmoid(zp) - 1)
        gradient = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, text_sha256, score`` for every row: 0 to 1, higher for texts more likely toxic; empty texts too."""
    rows = texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text")
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped.value
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_sha256": batch.column("text_sha256"),
                                   "score": pa.array([own.score(t.as_py()) for t in batch.column("text")], pa.float64())})

    return rows.mapInArrow(scored, f"doc_id {dict(rows.dtypes)['doc_id']}, text_sha256 string, score double")


def held_out(doc_id="doc_id"):
    """A fifth of all documents, by the checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labels outside the held-out fifth; the class prior is the toxic share of those labels."""
    seen = labels.where(~held_out() & F.col("toxic").isNotNull())
    share = seen.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    # the same documents without their labels serve as unlabelled texts, so that the prior holds for them
    return train(docs, seen.where("toxic = 1").select("doc_id"), seen.select("doc_id"), share or 0.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, held_out, score, predicted`` for every document.

    Null texts count as empty; repeated rows are scored each; labels without a document, null labels and
    documents without a label are all fine. An empty table gives no rows.
    """
    return score(docs, toxicity_model(docs, labels)).select(
        "doc_id", "text_sha256", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mark_toxic(docs: DataFrame, labels: DataFrame, name: str = "toxic") -> DataFrame:
    """``docs`` with all its rows and columns and a column ``name``: whether the score is 0.5 or more."""
    shipped = docs.sparkSession.sparkContext.broadcast(toxicity_model(docs, labels))

    @F.pandas_udf("boolean")
    def toxic(text: pd.Series) -> pd.Series:
        return text.fillna("").map(lambda t: shipped.value.score(t) >= 0.5).astype(bool)

    return docs.withColumn(name, toxic("text"))
