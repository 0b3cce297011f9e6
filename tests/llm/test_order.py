import re

import numpy as np
from pyspark.sql import functions as F

from viewscope.llm import mixing, shards, token_lengths


def test_curve_visits_neighbours_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = shards.hilbert_index(cells, 3)
    path = cells[np.argsort(order)]
    assert sorted(order) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_differ_by_one_row(docs):
    got = shards.hilbert_shards(docs, shards=5, carry=("key",))
    per = got.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"),
                                   F.count_distinct("slot").alias("slots")).collect()
    assert sum(r["n"] for r in per) == 67 and {r["n"] for r in per} == {13, 14}
    assert all(r["last"] + 1 == r["n"] == r["slots"] for r in per)
    assert shards.hilbert_shards(docs.limit(0)).count() == 0


def test_every_stretch_of_a_cycle_is_fair():
    shares = mixing.whole_shares({"a": 5.0, "b": 3.0, "c": 0.5, "d": 0.1}, 200)
    seen = dict.fromkeys(shares, 0)
    for turn, block in enumerate(mixing.fair_cycle(shares)):
        seen[block["key"]] += 1
        assert block["release"] <= turn < block["deadline"]
        assert all(abs(seen[k] - (turn + 1) * n / 200) < 1 for k, n in shares.items())
    assert seen == shares


def test_turns_follow_the_weights():
    assert mixing.whole_shares({"a": 0.9, "b": 0.1}, 1000) == {"a": 900, "b": 100}
    weights = {"large": 0.5} | {f"small{i}": 0.001 for i in range(500)}
    turns = mixing.cycle_turns(weights, 1000)
    shares = mixing.whole_shares(weights, turns)
    assert abs(shares["large"] / turns - 0.5) < 0.001 and min(shares.values()) >= 1
    assert sum(shares.values()) == turns


def test_mix_places_every_document_once(docs):
    got = mixing.mix_sources(docs, {"=s0": 2.0, "=s1": 1.0}, block_rows=2, turns=10)
    assert got.count() == 67 and got.select("turn", "row").distinct().count() == 67
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns and mixed.count() == 67


def test_ten_thousand_sources_keep_within_a_block_of_their_shares(spark):
    frame = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 20_000, "large").otherwise(
            F.concat(F.lit("small"), F.col("id") % 10_000)).alias("source"))
    got = mixing.mix_sources(frame, block_rows=1).toPandas().sort_values(["turn", "row"])
    assert len(got) == 60_000 and not got.duplicated(["turn", "row"]).any()
    # Weights are square roots of the counts: 141 for the large source, 2 for each small one.
    total = 20_000 ** 0.5 + 10_000 * 2
    large = got[got["source"] == "large"].head(250)
    assert (abs(np.arange(1, 251) - (large["turn"] + 1) * 20_000 ** 0.5 / total) < 1.2).all()
    small = got[(got["source"] != "large")]
    assert (abs(small["block"] + 0.5 - (small["turn"] + 0.5) * 2 / total) < 1).all()


def test_length_histogram_answers_every_limit(docs):
    lengths = [r[0] for r in docs.select(token_lengths.encoded_length(F.col("text"))).collect()]
    table = token_lengths.length_histogram(docs)
    for r in table.collect():
        assert r["truncated_tokens"] == sum(min(n, r["length"]) for n in lengths)
        assert r["longer_documents"] == sum(n > r["length"] for n in lengths)
    limits = {r[0]: r["truncated_tokens"] for r in token_lengths.truncated_totals(table, [1, 50, 10 ** 6]).collect()}
    assert limits == {k: sum(min(n, k) for n in lengths) for k in (1, 50, 10 ** 6)}


def test_long_white_space_is_counted_like_short(spark, monkeypatch):
    def lengths(texts):
        frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
        return [r[1] for r in frame.select("i", token_lengths.encoded_length(F.col("text"))).orderBy("i").collect()]

    random = np.random.default_rng(10)
    texts = ["".join(random.choice(list("ab1. \n\t\x1c\u3000é'"), random.integers(0, 40))) for _ in range(2000)]
    whole = lengths(texts)
    monkeypatch.setattr(token_lengths, "LONG_SPACE", re.compile(token_lengths.LONG_SPACE.pattern.replace("10000", "2")))
    assert lengths(texts) == whole
    monkeypatch.undo()
    one, spaces, both = lengths(["a", " " * 999_999, "a" + " " * 1_000_000 + "a"])
    assert both == one + spaces + lengths([" a"])[0]
