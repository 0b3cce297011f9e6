"""Ranked documents against the scores of all documents in plain Python."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from viewscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, best):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    N, L = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    result = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in terms_of(text)}
        scores = []
        for doc, own in counts:
            m = 50 + 50 * own.total() * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in terms if own[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        result += [(item, r + 1, None if none else d, -s) for r, (s, none, d) in enumerate(sorted(scores)[:best])]
    return result


@pytest.mark.parametrize("slice_documents", [4096, 7])
def test_ranks_equal_those_of_scoring_everything(spark, monkeypatch, slice_documents):
    monkeypatch.setattr(lexical_search, "SLICE_DOCUMENTS", slice_documents)
    random = np.random.default_rng(7)
    words = ["the", "The", "river", "ÉTÉ", "été", "x1", "naïve", "bank_of", "a\x7fb", "€", "stone's", "日本"]
    words += [f"rare{i}" for i in range(60)]
    shares = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(random.choice(words, n, p=shares / shares.sum()))
    docs = [(i, text(random.integers(0, 40))) for i in range(250)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(3, docs[3][1]), (2000, None), (None, docs[7][1]), (2001, " .. ")]
    items = [(i, text(12)) for i in range(12)] + [(4, "river rare3"), (50, None), (51, "absent"), (None, "river bank")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    got = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), best=10)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(ranked(docs, items, 10), key=key)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


class OneTask:
    """In place of documents: gives the step that a task runs."""
    dtypes = [("doc_id", "bigint")]

    def mapInArrow(self, step, schema):
        return step


def test_reading_texts_takes_bounded_memory():
    texts = [f"{i} river stones ".encode() * 200 for i in range(1200)]
    batch = pa.RecordBatch.from_pydict({"row": range(1200), "doc_id": range(1200), "text": texts})
    read = lexical_search.invert(OneTask(), ["river", "stones"])
    tracemalloc.start()
    found = list(read(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0]["times"][1].as_py() == [200] * 1200
    assert most < 30 * sum(map(len, texts))
