"""Personal data, credentials and insults in these tests are made up."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from viewscope.llm import credentials, decontamination, personal_data, quality, toxicity


def passage(number, words=12):
    """Made-up words, different ones for each number."""
    letters = "abcdefghij"
    return " ".join("x" + "".join(letters[int(d)] for d in f"{number * 100 + i:05d}") for i in range(words))


def test_copies_are_no_evidence(spark):
    rows = [(1, "Zephyrine +1 555 010 9999 " + passage(1)), (2, "+1 555 010 9999 Zephyrine " + passage(2)),
            (3, "Quillon +1 555 010 8888 " + passage(3, 60))] + [(i, passage(i)) for i in range(4, 80)]
    copies = [(100 + i, rows[2][1] + " " * i) for i in range(20)] + [(200 + i, rows[2][1] + f" end {i}") for i in range(20)]
    copies += [(300 + i, rows[0][1]) for i in range(20)]

    def spans(table):
        frame = spark.createDataFrame(table, "doc_id long, text string")
        return {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame).collect()}

    once, repeated = spans(rows), spans(rows + copies)
    assert once[1] == "phone:10:25,remove:0:9" and once[3] == "phone:8:23"
    assert {k: repeated[k] for k in once} == once


def test_patterns_and_revealing_words(spark):
    text = "é call Zephyrine at +1 (555) 010-9999 or a@b.co_x@d.ef, card 4111 1111 1111 1111, ip 1.2.3.4.5.6.7.999"
    rows = [(1, text), (2, "then Zephyrine rang +1 (555) 010-9999 again"), (3, None), (4, "plain words")]
    rows += [(i, f"call then again {passage(i)}") for i in range(5, 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(frame).collect()}
    assert [got[1][c] for c in ("n_email", "n_ip", "n_card", "n_phone")] == [2, 1, 1, 1]
    assert "email:41:47,email:47:54" in got[1]["spans"] and f"remove:{text.index('Zeph')}:16" in got[1]["spans"]
    assert got[3]["spans"] == got[4]["spans"] == "" and len(got) == 59
    masked = personal_data.find_personal_data(frame).join(frame, "doc_id").filter("doc_id = 2").select(
        personal_data.masked_text(F.col("text"), F.col("found"))).first()[0]
    assert masked == "then  rang [PHONE] again"


def test_revealing_words_are_marked_wherever_they_stand(spark):
    rows = [(1, f"Zephyrine wrote {passage(1, 80)} +1 555 010 9999"), (2, f"+1 555 010 9999 {passage(2, 80)} ZEPHYRINE"),
            (3, "so zephyrine, not Zephyrines, was here")]
    rows += [(i, f"so was here {passage(i)}") for i in range(4, 80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame).collect()}
    end = len(rows[1][1])
    assert got[1].endswith(",word:0:9") and got[2].endswith(f",word:{end - 9}:{end}")
    assert got[3] == "word:3:12" and got[4] == ""


def test_words_at_the_ends_of_a_text_are_marked(spark):
    rows = [(1, "Zephyrine +1 555 010 9999"), (2, f"Zephyrine +1 555 010 9999 {passage(2)}"),
            (3, "+1 555 010 8888 Quillon"), (4, f"{passage(4)} +1 555 010 8888 Quillon")]
    rows += [(i, passage(i)) for i in range(5, 80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame).collect()}
    assert got[1] == "phone:10:25,remove:0:9" and got[3] == "phone:0:15,remove:16:23"


def test_tagger_finds_planted_secrets_and_its_cut_is_exact():
    random = np.random.default_rng(1)
    plain = [" ".join(random.choice(["the", "River", "over", "it.", "stone,", "1987", "walks", "and"], 80))
             for _ in range(120)]
    model = credentials.train(plain[:80])
    hits = total = 0
    for text in plain[80:]:
        whole, places = credentials.planted(text, random)
        tokens = credentials.Tokens(whole)
        found = credentials.model_spans(tokens, model)
        hits += sum(any(a < e and s < b for a, b, _ in found) for s, e in places)
        total += len(places)
        everything = np.arange(len(tokens.starts))
        tags = credentials.decode(everything, credentials.emissions(
            tokens.features(everything), model["weights"]), model["steps"])
        inside = np.array([any(a < e and s < b for a, b, _ in found)
                           for s, e in zip(tokens.starts, tokens.ends)])
        assert (inside == (tags != credentials.OUTSIDE)).all()
        assert credentials.all_spans(text, model) == ([], [])
    assert hits >= 0.95 * total


def test_exchanged_values_are_recognised_and_mixed_ones_not(spark):
    item = "Tom buys 12 apples and 30 pears then Tom sells 12 apples while walking along the river"
    docs = spark.createDataFrame([
        (1, "before " + item + " after"), (2, item.replace("Tom", "Ann").replace("12", "75")),
        (3, "Eve buys 1 apples and 2 pears then Bob sells 3 apples while walking along the river"),
        (4, None), (5, "nothing of it"), (1, "another text with the same id")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    got = {r["doc_id"]: r["altered"] for r in decontamination.find_benchmark_texts(docs, benchmark).collect()}
    assert got == {1: False, 2: True}
    assert decontamination.drop_benchmark_texts(docs, benchmark).count() == 4


def test_number_series_match_only_with_their_own_values(spark):
    series = [str(i * 7919 % 10_007) for i in range(100_000)]
    items = spark.createDataFrame([(1, " ".join(series[500:560])), (2, "add " + " ".join(series[:9]) + " up at once now")],
                                  "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, " ".join(series)), (2, " ".join(reversed(series[:5000]))), (None, " ".join(series[490:600])),
         (3, "add " + " ".join(series[70:79]) + " up at once now")], "doc_id long, text string")
    got = decontamination.find_benchmark_texts(docs, items)
    assert {(r["doc_id"], r["item_id"], r["altered"]) for r in got.collect()} == {
        (1, 1, False), (None, 1, False), (3, 2, True)}


def test_copies_in_other_letter_case_are_recognised(spark):
    item = "Tom meets Ann and Eve in Rome where Tom buys 12 apples for Ann and 30 pears for Eve"
    docs = spark.createDataFrame([(1, item.upper()), (2, item.lower()), (3, item.title()),
                                  (4, item.upper().replace("12", "75"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r["doc_id"]: (r["share"], r["altered"])
           for r in decontamination.find_benchmark_texts(docs, benchmark).collect()}
    assert got == {1: (1.0, False), 2: (1.0, False), 3: (1.0, False), 4: (1.0, True)}


def test_a_word_is_hashed_once_unless_it_is_a_name(monkeypatch):
    hashed, digest = [], xxhash.xxh64_intdigest
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda data: hashed.append(data) or digest(data))
    known = decontamination.WordHashes()
    hashed.clear()
    found = decontamination.window_hashes("the river and the Stone run by the stone".split(), known, 2)
    assert len(hashed) == 7
    assert found[0, 3] != found[1, 3] and found[1, 3] == found[1, 7]


@pytest.fixture(scope="module")
def labelled(spark):
    random = np.random.default_rng(2)
    words = ["river", "stone", "walks", "green", "evening", "over", "table", "quietly"]
    rows = []
    for i in range(900):
        text, toxic, good = list(random.choice(words, 30)), int(i % 4 == 0), int(i % 3 > 0)
        text[5::12] = ["blorgface" if toxic else "over"] * len(text[5::12])
        rows.append((i, (" " if good else " %%% ").join(text), good, toxic))
    rows.append((1000, None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_scores_hold_on_documents_not_learnt_from(labelled, label):
    score = toxicity.score_toxicity if label == "toxic" else quality.score_quality
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality", "toxic")
    got = score(docs, labels)
    right = got.filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert got.count() == 901 and right > 0.95
    assert score(docs, labels.limit(0)).filter("score IS NULL").count() == 0
    assert score(docs.limit(0), labels).count() == 0


def test_disguised_words_stay_close():
    near = toxicity.similarities(["blorgface", "bloorgface", "blorxgface", "river"], ["blorgfa"])[:, 0]
    assert near[0] > 0.999 and near[1] > 0.9 and near[2] > 0.4 and near[3] == 0
    apart = toxicity.similarities(["ixdixot", "idoit", "idot", "lxosxer"], ["idiot", "loser"]).max(axis=1)
    assert (apart > 0.1).all() and apart[0] > 0.25 and apart[3] > 0.25
    assert toxicity.words_of("B.l.o.r.g! 1d10t b l o r g") [:2] == ["blorg", "idiot"]


@pytest.mark.parametrize("label", [0, 1])
def test_labels_of_one_kind_give_that_score(docs, label):
    labels = docs.select("doc_id", F.lit(label).alias("quality"))
    assert {r["score"] for r in quality.score_quality(docs, labels).collect()} == {float(label)}
