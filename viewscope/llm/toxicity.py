"""Toxicity scores from a subsequence string kernel.

Insults are often inflected, or disguised by inserted and doubled characters.
The gap-weighted subsequence kernel compares two words by the letter sequences
they share in order, each weighted down by the gaps it spans, so a disguised
word stays close to the plain one.  Words begin with a mark of their own,
which makes a shared beginning count more than a shared middle.

1. Landmarks are the word beginnings that best tell toxic from clean training
   texts.
2. The kernel against the landmarks (the Nyström method) turns a word into a
   short vector; a sentence or a longer text is the average of its words,
   drawn towards zero if it is short.
3. A linear support vector machine is trained on labelled texts, and its
   margin is mapped to a probability.

A word is compared with a landmark only if it has all its letters, which a
bit mask tells for all words at once; otherwise it counts as unlike.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.labelled import held_out, training_documents
from viewscope.session import ship_by_value

#: Length of the shared subsequences, and the weight of each character they span.
ORDER, DECAY = 4, 0.7
#: The mark before every word.
START = "^"
#: Words of no meaning that every text has besides its own.
REST = 50
#: Longer words are read in overlapping pieces of this length.
PIECE = 24
#: Lengths of the word beginnings that may become landmarks.
BEGINNINGS = (5, 6, 7)
#: Documents whose words are compared together.
TOGETHER = 1000
#: Characters that stand for letters in disguised words; other marks are skipped.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
PLAIN = str.maketrans(LOOKALIKES | {c: None for c in "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~2689"})
SPELLED = re.compile(r"\b(?:\w\s){3,}\w\b")


def words_of(text: str) -> list[str]:
    """The words: lower case, look-alikes replaced, marks removed, spelled words joined."""
    plain = text.lower().translate(PLAIN)
    words = plain.split()
    if len(max(words, key=len, default="")) > PIECE:
        words = [w[i:i + PIECE] for w in words
                 for i in range(0, max(1, len(w) - PIECE // 2), PIECE // 2)]
    return words + [re.sub(r"\s", "", m) for m in SPELLED.findall(plain)]


def subsequence_kernel(codes: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """The gap-weighted subsequence kernel of each row of letters with one landmark.

    ``prefix[i]`` holds, for every prefix of the landmark, the weight of
    common subsequences of length ``i`` up to the current letter.
    """
    size = len(landmark)
    steps = np.arange(size)
    fade = np.where(steps >= steps[:, None], DECAY ** np.maximum(steps - steps[:, None], 0.0), 0.0)
    fade = fade.astype(np.float32)
    prefix = [np.zeros((len(codes), size + 1), np.float32) for _ in range(ORDER)]
    prefix[0][:] = 1
    total = np.zeros(len(codes), np.float32)
    for letter in codes.T:
        same = (letter[:, None] == landmark) * np.float32(DECAY * DECAY)
        total += (same * prefix[-1][:, :-1]).sum(axis=1)
        for i in range(ORDER - 1, 0, -1):
            new = (same * prefix[i - 1][:, :-1]) @ fade
            prefix[i] *= DECAY
            prefix[i][:, 1:] += new
    return total


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Square of the kernel of every word with every landmark, relative to the landmark's own.

    A square of a kernel is one too; it lets the many words of slight likeness
    weigh little beside a disguised insult.
    """
    result = np.zeros((len(words), len(landmarks)), np.float32)
    if not words:
        return result
    lines = START + f"\n{START}".join(words) + "\n"
    codes = np.frombuffer(lines.encode("utf-32-le", "replace"), dtype="<u4")
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    bits = np.where(codes == 10, 0, 1 << (codes & 31)).astype(np.uint32)
    masks = np.bitwise_or.reduceat(bits, starts)
    for k, landmark in enumerate(landmarks):
        own = np.frombuffer((START + landmark).encode("utf-32-le"), dtype="<u4")
        mask = np.bitwise_or.reduce(1 << (own & 31)).astype(np.uint32)
        like = np.flatnonzero((masks & mask) == mask)
        if not len(like):
            continue
        place = starts[like][:, None] + np.arange((ends - starts)[like].max())
        letters = np.where(place < ends[like][:, None], codes[np.minimum(place, len(codes) - 1)], 0)
        near = subsequence_kernel(letters, own) / subsequence_kernel(own[None, :], own)
        result[like, k] = np.minimum(near, 1) ** 2
    return result


def choose_landmarks(training: DataFrame, most: int) -> list[str]:
    """The word beginnings most surely tied to toxic texts.

    A text counts for a beginning that it uses often for its length; the lower
    bound of the toxic share of those texts ranks the beginnings.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                words = words_of(text)
                used = Counter(w[:n] for w in words for n in BEGINNINGS
                               if len(w) >= n or (n == BEGINNINGS[0] and len(w) == ORDER))
                often = (len(words) + REST) / (4 * REST)
                seen[int(label > 0)].update(w for w, n in used.items() if n >= often)
            words = list(seen[0] | seen[1])
            yield pd.DataFrame({"word": words, "toxic": [seen[1][w] for w in words],
                                "clean": [seen[0][w] for w in words]})

    counts = (training.dropDuplicates(["text"]).mapInPandas(count, "word string, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    n = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / n
    surely = (share + 2 / n - 2 * F.sqrt(share * (1 - share) / n + 1 / (n * n))) / (1 + 4 / n)
    best = counts.withColumn("surely", surely).filter("surely > 0.5").orderBy(F.desc("surely"), "word")
    chosen: list[str] = []
    found = [r["word"] for r in best.limit(len(BEGINNINGS) * most).collect()]
    for word in found:
        if not any(word.startswith(other) for other in found if other != word):
            chosen.append(word)
    return chosen[:most]


def text_vectors(texts: list[str], landmarks: list[str], weights: np.ndarray | None = None) -> np.ndarray:
    """The average word of each text as similarities with the landmarks, or their weighted sum."""
    result = np.zeros((len(texts), len(landmarks) if weights is None else 1))
    for first in range(0, len(texts), TOGETHER):
        each = [words_of(t) if t else [] for t in texts[first:first + TOGETHER]]
        distinct = [set(words) for words in each]
        words = list(set().union(*distinct))
        near = similarities(words, landmarks)
        near = near if weights is None else (near @ weights)[:, None]
        known = {words[i]: near[i] for i in np.flatnonzero(near.any(axis=1))}
        for i, own in enumerate(distinct):
            for word in own.intersection(known):
                result[first + i] += known[word] * each[i].count(word)
            result[first + i] *= REST / (len(each[i]) + REST)
    return result


def train_machine(vectors: np.ndarray, labels: np.ndarray, landmarks: list[str]) -> dict:
    """A linear support vector machine on Nyström features, with Platt's probabilities."""
    own = similarities(landmarks, landmarks).astype(float)
    values, axes = np.linalg.eigh((own + own.T) / 2 + 1e-6 * np.eye(len(landmarks)))
    whiten = axes / np.sqrt(np.maximum(values, 1e-3)) @ axes.T
    inputs, sign = vectors @ whiten, np.where(labels > 0, 1.0, -1.0)
    weights, offset = np.zeros(inputs.shape[1]), 0.0
    balance = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum()))
    for step in range(1, 2001):
        wrong = balance * sign * (sign * (inputs @ weights + offset) < 1)
        rate = 2.0 / step ** 0.5
        weights += rate * (wrong @ inputs - 1e-3 * weights)
        offset += rate * wrong.sum()
    margin = inputs @ weights + offset
    slope, shift = 1.0, 0.0
    for _ in range(3000):
        error = (labels > 0) - 1 / (1 + np.exp(-(slope * margin + shift)))
        slope, shift = slope + 0.5 * (error * margin).mean(), shift + 0.5 * error.mean()
    return {"landmarks": landmarks, "weights": slope * (whiten @ weights),
            "offset": float(slope * offset + shift)}


def fit(training: DataFrame, most_landmarks: int = 32) -> dict:
    """Train on documents with ``text`` and ``label``; without toxic ones all score the same."""
    landmarks = choose_landmarks(training, most_landmarks)
    if not landmarks:
        rate = training.agg(F.avg("label")).first()[0] or 0.01
        rate = min(max(rate, 0.01), 0.99)
        return {"landmarks": [], "weights": np.zeros(0), "offset": float(np.log(rate / (1 - rate)))}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vector": text_vectors(list(batch["text"]), landmarks).tolist(),
                                "label": batch["label"]})

    found = training.mapInPandas(vectors, "vector array<double>, label int").toPandas()
    return train_machine(np.stack(found["vector"]), found["label"].to_numpy(), landmarks)


def score_texts(texts: list[str], model: dict) -> np.ndarray:
    """Probability that each text is toxic."""
    odds = model["offset"] + text_vectors(texts, model["landmarks"], model["weights"])[:, 0]
    return 1 / (1 + np.exp(-odds))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1,
                   threshold: float = 0.7, most_training: int = 12_000) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) for toxicity.

    Trains on at most ``most_training`` documents labelled in ``labels``
    (``doc_id``, ``toxic``) outside fold ``fold``.  Returns one row per input
    row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on).  Null and empty texts score as texts without toxic
    words; repeated rows score alike; an empty table gives an empty result.
    """
    ship_by_value(sys.modules[__name__])
    model = fit(training_documents(docs, labels, "toxic", folds, fold, most_training))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(list(texts), model))

    scored = docs.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"),
                         score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
