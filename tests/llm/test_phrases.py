"""Phrases against a count of all runs of words in plain Python."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from viewscope.llm import fingerprints, phrases


def all_phrases(rows, longest, least, covered, best):
    """The definition, word for word, over all runs at once."""
    found = []
    for lang in {r[1] or "und" for r in rows}:
        seen, n = Counter(), 0
        for text in [r[0] for r in rows if (r[1] or "und") == lang and r[0]]:
            lower = "".join(c.lower() if c.isascii() else c for c in text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                seen.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            if any(100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in often.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                 for k in range(1, len(p)))
            found.append((lang, -score, -a, " ".join(p).encode(), l, r, n))
    result, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            result.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_phrases_equal_a_count_of_all_runs(spark):
    random = np.random.default_rng(4)
    words = ["the", "Old", "river", "é x", "ÀB", "bank", "of", "a\x1cb", "stone", "\x00", "\x00\x00"]
    shares = np.arange(len(words), 0, -1) / 66
    rows = [("".join(w + str(random.choice([" ", "  ", "\t", ". ", "\r\n", " "], p=[.6, .1, .1, .1, .05, .05]))
                     for w in random.choice(words, random.integers(0, 60), p=shares)),
             str(random.choice(["en", "de"])), "x") for _ in range(300)]
    rows += [(None, "en", "x"), ("", None, "x"), ("lone words", None, None), (" \t ", "fr", "x")]
    rows += [("New York of the old bank " * 40, None, "x")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string").withColumn("doc_id", F.lit(None))
    got = phrases.mine_phrases(docs, least=6, covered_percent=60, best=40)
    want = all_phrases(rows, 4, 6, 60, 40)
    assert len(want) > 80 and rows_of(got) == want
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_texts_longer_than_a_stretch_are_read_whole(spark):
    rows = [("x y z. " * 200_000, "en"), ("w" * 1_500_000 + " x y", "en"), (" " * 1_200_000, "en")]
    got = phrases.mine_phrases(spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, lang string"))
    assert rows_of(got) == [("en", 1, "x y z", 200_000, 200_001, 200_000, 600_003, 999_997)]


def test_a_fingerprint_tells_ranges_apart():
    values = np.random.default_rng(5).integers(0, 4, 5000).astype(np.uint64) + np.uint64(1)
    starts = np.repeat(np.arange(4990), 8)
    ends = starts + np.tile(np.arange(1, 9), 4990)
    hashes = fingerprints.Polynomial(fingerprints.BASES[0]).hashes(values, starts, ends)
    texts = [values[a:b].tobytes() for a, b in zip(starts, ends)]
    assert len(set(zip(texts, hashes))) == len(set(texts)) == len(set(hashes))


def test_counting_runs_takes_little_memory():
    """What a task holds beside its texts does not grow with their number."""
    text = " ".join(f"w{i * 7919 % 9973}" for i in range(2000)).encode()
    batch = pd.DataFrame({"text": [text] * 400, "text_key": range(400), "lang_key": 0})
    tracemalloc.start()
    try:
        counted = sum(int(part["occurrences"].sum()) for part in phrases.runs_of_batches(iter([batch]), range(1, 3)))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 400 * (2000 + 1999)
    assert most < 60 << 20
