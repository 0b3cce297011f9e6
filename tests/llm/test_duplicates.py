import numpy as np
from pyspark.sql import functions as F

from viewscope.llm import exact_dedup, near_dedup


def test_exact_copies(docs):
    got = {r["doc_id"]: r for r in exact_dedup.find_exact_copies(docs, bucket_capacity=4).collect()}
    assert len(got) == 66 and got[0]["keep_id"] == 100 and not got[0]["kept"] and got[100]["kept"]
    assert got[102]["keep_id"] == 102 and got[103]["group_size"] == 2 and got[None]["kept"]
    assert exact_dedup.find_exact_copies(docs.limit(0)).count() == 0


def test_different_texts_with_one_hash_are_chained(spark):
    same = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "a", 1)], "doc_id long, content string, points int")
    index = exact_dedup.build_index(same.withColumn("key", F.lit(7).cast("long")), capacity=1)
    assert sorted(r["group_size"] for r in index.collect()) == [1, 2]


def test_directory_doubles_until_buckets_fit(spark):
    keys = spark.range(500).select(F.xxhash64("id").alias("key"))
    directory, depth = exact_dedup.build_directory(keys, 10)
    slot = exact_dedup._slot(F.col("key"), depth).alias("slot")
    held = keys.select(slot).join(directory, "slot").groupBy("bucket").count()
    assert held.agg(F.max("count")).first()[0] <= 10 and held.agg(F.sum("count")).first()[0] == 500


def test_trees_lose_no_link(spark):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in random.choice(64, random.integers(0, 5), replace=False)) for _ in range(1600)]
    points = np.unique(np.concatenate([centres, np.tile(centres, 4) ^ np.array(flips, dtype=np.uint64)]))
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    near_dedup.ship_by_value(near_dedup)
    links = near_dedup.similar_fingerprints(frame, 3, sample=300, shard_points=100).collect()

    def groups(pairs):
        root = {int(p): int(p) for p in points}
        def find(p):
            while root[p] != p:
                p = root[p]
            return p
        for a, b in pairs:
            root[find(a)] = find(b)
        found = {}
        for p in root:
            found.setdefault(find(p), set()).add(p)
        return sorted(map(sorted, found.values()))

    exact = [(int(a), int(b)) for i, a in enumerate(points)
             for b in points[i + 1:][np.bitwise_count(points[i + 1:] ^ a) <= 3]]
    unsigned = [(a % (1 << 64), b % (1 << 64)) for a, b in links]
    assert groups(unsigned) == groups(exact)


def test_one_of_each_group_stays(docs):
    found = near_dedup.find_near_copies(docs)
    assert found.count() == docs.count()
    kept = near_dedup.keep_one_of_each_group(docs)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) == found.select("group_key").distinct().count()
    assert None in ids and 0 in ids and 100 not in ids and near_dedup.find_near_copies(docs.limit(0)).count() == 0


def test_fingerprints_of_a_batch_that_ends_with_a_full_group(spark):
    """Texts are counted in groups of 2048; nothing may be left over for a last one."""
    docs = spark.range(2048).coalesce(1).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("a b c "), "id").alias("text"))
    found = docs.select(near_dedup.fingerprint(F.col("text"), 3).alias("f")).agg(
        F.count("f"), F.count_distinct("f")).first()
    assert tuple(found) == (2048, 2048)


def test_one_of_each_group_stays_where_a_long_text_ends_a_batch(spark, monkeypatch):
    """The text that fills a group of hashes may be the last one of its batch."""
    monkeypatch.setattr(near_dedup, "HASHES_AT_ONCE", 100)
    texts = ["short text", " ".join(f"w{i}" for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert near_dedup.keep_one_of_each_group(docs).count() == 2
