"""Alike spellings and overlapping audiences against all pairs in plain Python."""

import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from viewscope.operators import overlap, spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).replace("đ", "d")


def test_better_spellings_equal_all_pairs(spark):
    random = np.random.default_rng(8)
    words = {"".join(random.choice(list("abđáa\u0301ệ "), random.integers(1, 9))) for _ in range(700)}
    long = "phim hay " * 3000
    words |= {long, long + "x", long[:500] + long[501:], long[:500] + "z" + long[501:], long[1:] + "yy", "phim😀hay", "phim hay"}
    counts = {w: int(random.integers(1, 40)) for w in sorted(words)}
    want, alike = {}, defaultdict(list)
    for a, b in combinations(counts, 2):
        x, y = plain(a), plain(b)
        if x == y or (min(len(x), len(y)) >= 5 and one_edit(x, y)):
            alike[a].append(b)
            alike[b].append(a)
    for word, others in alike.items():
        best = min(others, key=lambda o: (-counts[o], o))
        if counts[best] > counts[word]:
            want[word] = (counts[word], best, counts[best])
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r[0]: tuple(r)[1:] for r in spelling.better_spellings(frame, "word", "n").collect()}
    assert len(want) > 150 and got == want


@pytest.mark.parametrize("busy", [3, 12, 1000])
def test_overlaps_equal_all_pairs(spark, busy):
    random = np.random.default_rng(9)
    rows = [(f"t{int(random.zipf(1.4)) % 60}", f"u{i % 90}") for i in range(900)]
    rows += [(f"t{i}", "everything") for i in range(60)] + [(f"t{i}", "half") for i in range(0, 60, 2)]
    rows += [("alone", "nobody else"), (None, "u1"), ("t1", None)]
    viewers = defaultdict(set)
    for title, user in rows:
        if title and user:
            viewers[title].add(user)
    want = []
    for a in viewers:
        near = sorted((-len(viewers[a] & viewers[b]) / len(viewers[a] | viewers[b]), b)
                      for b in viewers if b != a and viewers[a] & viewers[b])
        want += [(a, i + 1, b, len(viewers[a] & viewers[b]), -s) for i, (s, b) in enumerate(near[:10])]
    frame = spark.createDataFrame(rows, "title string, user string")
    found = overlap.most_overlapping(frame, "title", "user", busy=busy, splits=3)
    assert sorted(map(tuple, found.collect())) == sorted(want)
