import pytest

from viewscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="viewscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents with nulls, empty texts, repeated rows and a clashing column."""
    words = [f"w{i * 7919 % 9973}" for i in range(4000)]
    texts = [" ".join(words[i * 40:i * 40 + 40]) for i in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), "x") for i, t in enumerate(texts)]
    rows += [(100, texts[0] + "  \t", "en", "s0", 1, "x"), (101, texts[1] + " more", "de", None, 1, "x"),
             (102, None, None, None, None, None), (103, "", "en", "s1", 0, "x"), (None, "lone text", "en", "s1", 9, "x"),
             (104, "word " * 50_000, "en", "s2", 250_000, "x"), (5, texts[5], "en", "s2", 5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long, key string")
