"""Code lengths against a context tree in plain Python."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from viewscope.llm import language_model


def tree_scores(texts, learns, depth):
    """Log10 probabilities by recursion over a dictionary of contexts."""
    def steps(text):
        data = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                node = (1 << k) + (data[i] >> 8 - k)
                yield data[i - depth:i], node, data[i] >> 7 - k & 1

    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in [t for t, learn in zip(texts, learns) if learn]:
        for context, node, bit in steps(text):
            for length in range(depth + 1):
                own = context[depth - length:]
                counts[own, node][bit] += 1
                if length:
                    children[own[1:], node].add(own)
    coded = {}

    def alone(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def code(context, node):
        if (context, node) not in coded:
            own = alone(*counts[context, node])
            coded[context, node] = own if len(context) == depth else np.logaddexp(
                own, sum(code(c, node) for c in children[context, node])) - math.log(2)
        return coded[context, node]

    def one(context, node, length):
        own = context[depth - length:]
        a, b = counts.get((own, node), (0, 0))
        estimate = (b + .5) / (a + b + 1)
        if length == depth or (context[depth - length - 1:], node) not in counts:
            return estimate
        trust = math.exp(alone(a, b) - code(own, node)) / 2
        return trust * estimate + (1 - trust) * one(context, node, length + 1)

    return [sum(math.log10(p if bit else 1 - p) for c, n, bit in steps(t) for p in [one(c, n, 0)]) for t in texts]


@pytest.fixture(scope="module")
def scored(spark):
    random = np.random.default_rng(6)
    words = ["the", "river", "Old", "ÉTÉ", "bank", "of", "a\x1cb", "\x00"]
    rows = [(i, "".join(w + str(random.choice([" ", "\t", "\r\n", "  "])) for w in random.choice(words, i % 17)))
            for i in range(60)]
    rows += [(60, None), (61, ""), (61, ""), (None, "the river"), (62, "unseen Zq " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return rows, docs, language_model.score_texts(docs, depth=3).collect()


def test_scores_equal_a_plain_tree(scored):
    rows, _, got = scored
    data = [(i, (t or "").encode().translate(language_model.LOWER)) for i, t in rows]
    learns = [zlib.crc32(b"" if i is None else str(i).encode()) % 7 != 2 for i, _ in rows]
    want = tree_scores([t for _, t in data], learns, 3)
    key = lambda r: (str(r[0]), round(r[1], 6))
    assert sorted(((r["doc_id"], r["score"]) for r in got), key=key) == [
        (i, pytest.approx(s, abs=1e-6)) for i, s in sorted(((i, s) for (i, _), s in zip(data, want)), key=key)]


def test_base_scores_follow_the_word_counts(scored):
    rows, _, got = scored
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None]
              for i, t in rows}
    learns = {i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 != 2 for i in tokens}
    counts = Counter(t for i, _ in rows if learns[i] for t in tokens[i])
    total = sum(counts.values())
    for r in got:
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            not learns[r["doc_id"]], len(own), sum(counts[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(
            sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))


def test_without_training_texts_every_bit_is_even(spark, scored):
    alone = spark.createDataFrame([(i, "ab") for i in range(40) if zlib.crc32(str(i).encode()) % 7 == 2][:1],
                                  "doc_id long, text string")
    got = language_model.score_texts(alone).first()
    assert got["bits_per_byte"] == pytest.approx(8) and got["n_known"] == got["train_tokens"] == 0
    assert language_model.score_texts(scored[1].limit(0)).count() == 0


def test_stored_texts_are_packed_tightly(docs, spark, tmp_path, monkeypatch):
    monkeypatch.setattr("viewscope.session.checkpoint_dir", lambda spark: str(tmp_path))
    language_model.score_texts(docs, depth=1)
    files = [f for f in tmp_path.glob("*/part-*.parquet")]
    assert {f.parent.name.rsplit("-", 1)[0] for f in files} >= {"model-texts", "bundle-counts", "corpus-counts"}
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files
            if pq.read_metadata(f).num_row_groups} == {"ZSTD"}
