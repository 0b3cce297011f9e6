"""Quality scores from random-indexing word vectors and a small network.

Random indexing gives each word a sparse random index vector and sums, over
the whole corpus, the index vectors of its neighbours; words used alike get
similar vectors without any matrix factorisation.  Words share a fixed
number of rows by hash, so the table is of one size for any corpus and every
task adds up its own part before the sums meet.  Runs of marks count as words,
which is how layout debris gets vectors of its own.

The vectors of a document's words are averaged.  A network of two layers
tells good from poor on labelled documents, and a temperature fitted on
documents it has not seen corrects its confidence.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.labelled import held_out, training_documents
from viewscope.session import ship_by_value

#: Rows of the word table and length of a vector.
ROWS, SIZE = 1 << 14, 32
WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
#: Words read before they are added up, and words whose row is remembered.
TOGETHER, REMEMBERED = 1 << 20, 1 << 19
SEED = 7


class WordRows(dict):
    """The row of each word in the table; forgets all when it gets large."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        row = self[word] = crc32(word.encode("utf-8", "replace")) % ROWS
        return row


def index_places() -> tuple[np.ndarray, np.ndarray]:
    """For each row the place of the +1 and of the -1 in its index vector."""
    random = np.random.default_rng(SEED)
    plus = random.integers(0, SIZE, ROWS)
    return plus, (plus + random.integers(1, SIZE, ROWS)) % SIZE


def read_rows(texts: list[str], known: WordRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word rows of many texts in turn, with the number of words of each text."""
    rows, sizes = [], []
    for text in texts:
        own = list(map(known.__getitem__, WORD.findall(text))) if text else []
        rows.extend(own)
        sizes.append(len(own))
        if len(rows) > TOGETHER:
            yield np.array(rows, dtype=np.int64), np.array(sizes)
            rows, sizes = [], []
    if sizes:
        yield np.array(rows, dtype=np.int64), np.array(sizes)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word table over all texts: a unit vector per row, scaled down for common words."""
    plus, minus = index_places()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total, seen = WordRows(), np.zeros(ROWS * SIZE), np.zeros(ROWS)
        for batch in batches:
            for rows, sizes in read_rows(list(batch["text"]), known):
                seen += np.bincount(rows, minlength=ROWS)
                joined = np.ones(max(0, len(rows) - 1), dtype=bool)
                ends = np.cumsum(sizes)[:-1]
                joined[ends[(ends > 0) & (ends < len(rows))] - 1] = False
                left, right = rows[:-1][joined], rows[1:][joined]
                for word, other in ((left, right), (right, left)):
                    total += np.bincount(word * SIZE + plus[other], minlength=ROWS * SIZE)
                    total -= np.bincount(word * SIZE + minus[other], minlength=ROWS * SIZE)
        used = np.flatnonzero(seen)
        table = pd.DataFrame(total.reshape(ROWS, SIZE)[used], columns=[f"v{i}" for i in range(SIZE)])
        yield table.assign(word=used, seen=seen[used])

    columns = [*[f"v{i}" for i in range(SIZE)], "word", "seen"]
    parts = docs.select("text").mapInPandas(
        gather, ", ".join(f"{c} {'long' if c == 'word' else 'double'}" for c in columns))
    summed = parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns if c != "word"]).toPandas()
    table = np.zeros((ROWS, SIZE))
    values = summed[[f"v{i}" for i in range(SIZE)]].to_numpy()
    length = np.sqrt((values ** 2).sum(axis=1, keepdims=True))
    share = summed["seen"].to_numpy()[:, None] / max(1.0, summed["seen"].sum())
    table[summed["word"].to_numpy(dtype=int)] = values / np.maximum(length, 1e-9) * 1e-3 / (1e-3 + share)
    return table.astype(np.float32)


def pool(texts: list[str], table: np.ndarray, known: WordRows) -> np.ndarray:
    """The mean word vector of each text; zero for one without words."""
    means = []
    for rows, sizes in read_rows(texts, known):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        sums = np.stack([np.bincount(owner, weights=table[rows, i], minlength=len(sizes))
                         for i in range(table.shape[1])], axis=1)
        means.append(sums / np.maximum(sizes, 1)[:, None])
    return np.concatenate(means) if means else np.zeros((0, table.shape[1]))


def forward(net: dict, inputs: np.ndarray) -> np.ndarray:
    """The network's log odds of label 1."""
    hidden = np.tanh((inputs - net["mean"]) / net["spread"] @ net["w1"] + net["b1"])
    return hidden @ net["w2"] + net["b2"]


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, rounds: int = 1500) -> dict:
    """Fit two layers by Adam on four fifths of the rows and the temperature on the rest."""
    random = np.random.default_rng(SEED)
    rest = random.random(len(labels)) < 0.2
    x, y = inputs[~rest], labels[~rest].astype(float)
    net = {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 1e-9,
           "w1": random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), "b1": np.zeros(hidden),
           "w2": random.normal(0, hidden ** -0.5, hidden), "b2": np.zeros(1)}
    scaled = (x - net["mean"]) / net["spread"]
    names = ("w1", "b1", "w2", "b2")
    first, second = ({k: np.zeros_like(net[k]) for k in names} for _ in range(2))
    for step in range(1, rounds + 1):
        own = random.integers(0, len(y), 1024)
        active = np.tanh(scaled[own] @ net["w1"] + net["b1"])
        error = (1 / (1 + np.exp(-(active @ net["w2"] + net["b2"]))) - y[own]) / len(own)
        back = error[:, None] * net["w2"] * (1 - active ** 2)
        slopes = {"w2": active.T @ error + 1e-4 * net["w2"], "b2": error.sum(keepdims=True),
                  "w1": scaled[own].T @ back + 1e-4 * net["w1"], "b1": back.sum(axis=0)}
        for k in names:
            first[k] = 0.9 * first[k] + 0.1 * slopes[k]
            second[k] = 0.999 * second[k] + 0.001 * slopes[k] ** 2
            net[k] = net[k] - 0.005 * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    odds, truth = forward(net, inputs[rest]), labels[rest]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -odds, odds) / t).mean()
    net["temperature"] = min(np.geomspace(0.25, 8, 60), key=loss) if rest.any() else 1.0
    return net


def fit(docs: DataFrame, training: DataFrame) -> tuple[np.ndarray, dict | float]:
    """Word table over all of ``docs`` and the network, or the one score if the labels do not differ."""
    table = word_vectors(docs)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordRows()
        for batch in batches:
            yield pd.DataFrame({"vector": pool(list(batch["text"]), table, known).tolist(),
                                "label": batch["label"]})

    found = training.mapInPandas(vectors, "vector array<double>, label int").toPandas()
    if found["label"].nunique() < 2:
        return table, float(found["label"].mean()) if len(found) else 1.0
    return table, train_network(np.stack(found["vector"]), found["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
                  threshold: float = 0.3, most_training: int = 12_000) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) for quality.

    Word vectors come from all texts, the network from at most
    ``most_training`` documents labelled in ``labels`` (``doc_id``, ``quality``)
    outside fold ``fold``.  Returns one row per input row: ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``
    on).  Null and empty texts have the zero vector and are scored like
    others; if all labels agree every score is that label, without labels it is
    1; repeated rows score alike; an empty table gives an empty result.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"),
                         quality_score(docs, labels, folds, fold, most_training)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_score(docs: DataFrame, labels: DataFrame, folds: int, fold: int, most_training: int):
    """A column function from text to score, trained on ``docs`` and ``labels``."""
    ship_by_value(sys.modules[__name__])
    table, net = fit(docs, training_documents(docs, labels, "quality", folds, fold, most_training))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordRows()
        for texts in batches:
            if isinstance(net, float):
                yield pd.Series(np.full(len(texts), net))
                continue
            odds = forward(net, pool(list(texts), table, known)) / net["temperature"]
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return score


def drop_poor_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
                        threshold: float = 0.3, most_training: int = 12_000) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more."""
    score = quality_score(docs, labels, folds, fold, most_training)
    return docs.filter(score("text") >= threshold)
