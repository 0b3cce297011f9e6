"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Removing those alone may not protect a person: a rare word that
shares document after document with one phone number identifies it.  So the
corpus is asked how much each word reveals about an entity: the share of the
documents containing the word that hold the entity, and the bits of
information (pointwise mutual information) the word gives about it.  Words
beyond the disclosure thresholds are marked wherever they stand, in documents
without the entity too; a word that nearly always means the entity is to be
removed, others are to be generalised.

Copies of a text say the same thing once.  So only one text of each group of
copies and near copies counts as evidence, told by sketches of the five-word
runs; the words found are marked in all documents.

Words and pairs are counted in each task before they are shuffled.  Entities
and words too rare or too common to pass the thresholds are left out first,
which changes no result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.session import store

#: A match may start where the last one ended or where no run of its first characters is under way.
AT_RUN_START = r"(?:\G|(?<![{0}]))"
EMAIL = (AT_RUN_START.format("A-Za-z0-9._%+-")
         + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = AT_RUN_START.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
NO_LETTERS = r"[^\p{L}]+"
#: Shortest word that may reveal an entity.
LEAST_LETTERS = 3
KINDS = ("email", "ip", "card", "phone")
#: Orders of the run hashes; the first run in each is a sketch, alike in two texts as often as they are similar.
SKETCHES = (0, -1, 0x5A5A5A5A5A5A5A5A, 0x3C3C3C3C3C3C3C3C, 0x6666666666666666, 0x0F0F0F0F0F0F0F0F)
#: Texts that agree in so many sketches are taken for copies (a similarity of about 0.8).
ALIKE = 4
#: Tables of up to so many rows are sent to every task, larger ones are joined by a shuffle.
SENT_ROWS = 1 << 18


def spans_of(text: Column, pattern: Column) -> Column:
    """All matches of a Java pattern: ``start``, ``end`` (code points) and ``value``.

    The matches and the pieces between them are read in turn, adding up
    their lengths.
    """
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    kind = "array<struct<start:int,end:int,value:string>>"

    def add(done: Column, row: Column) -> Column:
        start = done["at"] + F.length(row["before"])
        end = start + F.coalesce(F.length(row["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), row["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(row["value"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span)).cast(kind)).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    return F.aggregate(rows, nothing, add, lambda done: done["spans"])


def passes_luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the end counts double."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def entities(text: Column) -> Column:
    """The personal data of a text: spans with ``kind``, in the order of ``KINDS``."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    card = lambda s: F.when(F.length(digits(s)).between(16, 19), passes_luhn(digits(s))).otherwise(False)
    rules = {
        "email": (EMAIL, F.contains(text, F.lit("@")), lambda s: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]"),
               lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": (CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), card),
        "phone": (PHONE, F.contains(text, F.lit("+")), lambda s: F.length(digits(s)).between(8, 15)),
    }
    found = []
    for kind in KINDS:
        pattern, possible, valid = rules[kind]
        spans = F.transform(F.filter(spans_of(text, F.lit(pattern)), valid), lambda s: F.struct(
            F.lit(kind).alias("kind"), *[s[c].alias(c) for c in ("start", "end", "value")]))
        found.append(F.when(possible, spans).otherwise(F.array().cast(
            "array<struct<kind:string,start:int,end:int,value:string>>")))
    return F.concat(*found)


def words_of(text: Column) -> Column:
    """The distinct words of a text as they are written."""
    return F.filter(F.array_distinct(F.split(text, NO_LETTERS)), lambda w: F.length(w) >= LEAST_LETTERS)


def _sent(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def independent_texts(read: DataFrame) -> DataFrame:
    """The rows (column ``row``) of ``read`` whose text is no copy or near copy of another one's.

    Of texts that are alike the one with the smallest hash stays, so repeating
    documents changes nothing.  Only hashes are shuffled.
    """
    runs = F.flatten(F.transform(F.array(F.split(F.lower("text"), r"\s+")), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, 5)))))
    sketches = F.transform(F.array(runs), lambda own: F.array(*[
        F.array_min(F.transform(own, lambda run: run.bitwiseXOR(F.lit(order)))) for order in SKETCHES]))
    hashed = store(read.select("row", F.xxhash64("text").alias("text_key"), sketches[0].alias("sketches")),
                   "text-sketches")
    groups = F.array(*[F.xxhash64(F.lit(n), *[F.col("sketches")[i] for i in chosen])
                       for n, chosen in enumerate(combinations(range(len(SKETCHES)), ALIKE))])
    own = F.struct("text_key", "row")
    dealt = hashed.select(own.alias("own"), F.explode(groups).alias("group"))
    first = dealt.groupBy("group").agg(F.min("own").alias("first"))
    # A text stays if it comes first in each of its groups.
    return (first.groupBy("first").agg(F.count(F.lit(1)).alias("led"))
            .filter(F.col("led") == len(list(combinations(SKETCHES, ALIKE)))).select("first.row"))


def revealing_words(read: DataFrame, documents: int, reveal_share: float, reveal_bits: float,
                    least_documents: int) -> DataFrame:
    """Each ``word`` beyond the disclosure thresholds for some entity, with its highest ``share``.

    ``read`` has the ``text`` and ``entities`` of the documents that count.  Neither a word
    nor an entity gives ``reveal_bits`` if more than ``most`` documents have it.
    """
    most = documents / 2 ** reveal_bits
    words = F.array_distinct(F.transform(words_of(F.col("text")), F.lower))
    spread = store(read.select(F.explode(words).alias("word")).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("containing")), "word-documents")
    held = read.filter(F.size("entities") > 0).select(
        "text", F.explode(F.array_distinct(F.transform("entities", lambda e: e["value"]))).alias("entity"))
    holding = store(held.groupBy("entity").agg(F.count(F.lit(1)).alias("holding"))
                    .filter(F.col("holding").between(least_documents, most)), "entity-documents")
    common = spread.filter(F.col("containing") > most).select("word")
    pairs = (held.join(_sent(holding.select("entity")), "entity")
             .select("entity", F.explode(words).alias("word")).join(_sent(common), "word", "left_anti")
             .groupBy("entity", "word").agg(F.count(F.lit(1)).alias("both"))
             .filter(F.col("both") >= least_documents))
    share = F.col("both") / F.col("containing")
    return (pairs.join(holding, "entity").join(spread, "word").withColumn("share", share)
            .filter((share >= reveal_share)
                    & (F.log2(share * documents / F.col("holding")) >= reveal_bits))
            .groupBy("word").agg(F.max("share").alias("share")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       reveal_share: float = 0.5, reveal_bits: float = 4.0,
                       remove_share: float = 0.9, least_documents: int = 2) -> DataFrame:
    """Find personal data and revealing words in every text.

    A word is marked in all documents if it shares ``least_documents`` or more
    with an entity, at least ``reveal_share`` of all documents with the word are
    among those, and it gives ``reveal_bits`` of information about the entity;
    from ``remove_share`` on it is to be removed (``remove``), below to be
    generalised (``word``).  Copies and near copies count as one document there.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_sha256`` (of the list of pattern spans), ``spans`` (all
    spans as ``kind:start:end``) and ``found`` (them as structs).  Offsets are
    code points, the end is exclusive.  A null text is an empty one, repeated
    rows are documents of their own, an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    read = store(texts.select("doc_id", "text", entities(F.col("text")).alias("entities"))
                 .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    apart = store(independent_texts(read), "independent-texts")
    revealing = store(revealing_words(read.join(_sent(apart), "row", "left_semi"), apart.count(), reveal_share,
                                      reveal_bits, least_documents), "revealing-words")
    forms = (read.select("row", F.explode(words_of(F.col("text"))).alias("form"))
             .withColumn("word", F.lower("form")).join(_sent(revealing), "word"))
    removed = F.when(F.col("share") >= remove_share, F.col("form"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("forms", "|"), F.lit(r")(?!\p{L})"))
    marked = store(forms.groupBy("row").agg(F.collect_list("form").alias("forms"),
                                            F.collect_list(removed).alias("removed")), "marked-documents")
    words = (read.select("row", "text").join(_sent(marked), "row")
             .select("row", F.transform(spans_of(F.col("text"), pattern), lambda w: F.struct(
                 F.when(F.array_contains("removed", w["value"]), "remove").otherwise("word").alias("kind"),
                 w["start"].alias("start"), w["end"].alias("end"))).alias("words")))
    base = F.transform("entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"),
                                                      e["end"].alias("end")))
    apart = F.filter(F.coalesce("words", F.array().cast("array<struct<kind:string,start:int,end:int>>")),
                     lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    kinds = F.transform("base", lambda b: b["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in KINDS]
    counts = [(F.size("base") - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, counts)]
    found = F.concat("base", F.array_sort(apart))
    return (read.drop("text").withColumn("base", base).join(words, "row", "left")
            .select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                    _listed(found).alias("spans"), found.alias("found")))


def masked_text(text: Column, found: Column) -> Column:
    """The text with each span of ``found`` replaced: ``[EMAIL]``, ..., ``[WORD]``, or nothing."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def add(done: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        label = F.when(span["kind"] == "remove", "").otherwise(
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        kept = F.substring(text, done["at"] + 1, start - done["at"])
        new = F.struct(end.alias("at"), F.concat(done["text"], kept, label).alias("text"))
        return F.when(start >= done["at"], new).otherwise(done)

    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                       lambda done: F.concat(done["text"], F.substring(
                           text, done["at"] + 1, F.length(text))))
