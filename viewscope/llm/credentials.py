"""Secrets in texts: known patterns, and a conditional random field for the rest.

Patterns find assignments to password-like names, access keys and long hex
strings.  Other secrets are found by a linear-chain conditional random field
that tags each token as the beginning of a secret, its inside, or outside.
It sees the token's shape, its neighbours and what kind of file it is in.

The field is trained on texts of the corpus with made-up credentials planted
in them, and decoded by Viterbi.  Most tokens are plainly outside: where that
tag leads by more than transitions and neighbouring words could recover, the
best path passes through it.  A table says so from a token's length, shape and
surroundings alone.  Cutting there is exact and leaves short stretches to
describe in full and decode.
"""

from __future__ import annotations

import re
import string
import sys
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.session import ship_by_value

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""(?P<value>[A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: One bit for each class of Latin-1 characters that tokens are made of; 0 between tokens.
LOWER, UPPER, DIGIT, MARK = 1, 2, 4, 8
#: The shape of a word whose first letter alone is a capital.
CAPITALISED = 16
CLASSES = np.array([LOWER if c.islower() else UPPER if c.isupper() else DIGIT if c in string.digits
                    else MARK if c in "+/_-" else 0 for c in map(chr, range(256))], dtype=np.uint8)
#: Characters around a token that matter: quotes, and the signs of an assignment.
SIGNS = np.array([1 if c in "\"'" else 2 if c in "=:" else 0 for c in map(chr, range(256))])
#: Category of a length, by half powers of two.
LENGTHS = np.minimum(np.log2(np.maximum(np.arange(256), 1)) * 2, 11).astype(np.int64)
#: Hashed neighbouring words.
WORDS = 1 << 12
#: Categories of each feature: length, shape, class changes, digit share, gap before, gap after,
#: word before, word before that, file kind.
SIZES = (12, 17, 8, 6, 9, 3, WORDS, WORDS, 6)
#: How strongly training holds back the weights of neighbouring words, against 0.5 for others: a
#: word alone should not make a secret of its neighbour.
WORD_PENALTY = 30.0
#: Shares of assignment signs in a text that tell kinds of files apart.
FILE_KINDS = (0.001, 0.005, 0.02, 0.05, 0.1)


class Tokens:
    """The tokens of a text: ``starts``, ``ends`` and what is cheap to know of each.

    Characters beyond Latin-1 stand between tokens.
    """

    def __init__(self, text: str):
        self.codes = np.frombuffer(b"  " + text.encode("latin-1", "replace") + b"  ", dtype=np.uint8)
        self.classes = CLASSES[self.codes]
        inside = self.classes != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        first, last = edges[::2], edges[1::2]
        self.starts, self.ends = first - 2, last - 2
        self.file_kind = int(np.searchsorted(FILE_KINDS, (text.count("=") + text.count(":")) / len(text)))
        self.length = LENGTHS[np.minimum(last - first, 255)]
        rest = self.classes.copy()
        rest[first] = 0
        rest = (np.bitwise_or.reduceat(rest, first) if len(first) else first).astype(np.int64)
        initial = self.classes[first]
        self.shape = np.where((initial == UPPER) & (rest == LOWER), CAPITALISED, rest | initial)
        self.before = SIGNS[self.codes[first - 1]] * 3 + SIGNS[self.codes[first - 2]]
        self.after = SIGNS[self.codes[last]]

    def word(self, i: int) -> int:
        """The category of a neighbouring word; 0 where there is none."""
        if i < 0:
            return 0
        own = self.codes[self.starts[i] + 2:self.ends[i] + 2].tobytes().lower()
        return crc32(own) % (WORDS - 1) + 1

    def features(self, chosen: np.ndarray) -> np.ndarray:
        """All features of the chosen tokens, one row each."""
        rows = []
        for i in chosen:
            own = self.classes[self.starts[i] + 2:self.ends[i] + 2]
            changes = np.count_nonzero(own[1:] != own[:-1])
            rows.append((self.length[i], self.shape[i], min(changes * 16 // (len(own) + 8), SIZES[2] - 1),
                         np.count_nonzero(own == DIGIT) * 5 // len(own), self.before[i], self.after[i],
                         self.word(i - 1), self.word(i - 2), self.file_kind))
        return np.array(rows, dtype=np.int64).reshape(-1, len(SIZES))


def pattern_spans(text: str, tokens: Tokens) -> list[tuple[int, int, str]]:
    """Spans of the known patterns: start, end, kind, in order of start, then of ``KINDS``."""
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m["value"]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for i in np.flatnonzero(tokens.ends - tokens.starts >= 24):
        found += [(*m.span(), 2) for m in HEX.finditer(text, int(tokens.starts[i]), int(tokens.ends[i]))]
    return [(start, end, KINDS[k]) for start, end, k in sorted(found, key=lambda s: (s[0], s[2]))]


def emissions(features: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Score of each tag for each token."""
    return sum(w[features[..., i]] for i, w in enumerate(weights))


def plain_tokens(weights: list[np.ndarray], steps: np.ndarray) -> np.ndarray:
    """Tokens that are outside unless a neighbour is not plain.

    By file kind, length, shape, gap before and gap after.  The share of
    digits and the class changes follow from some shapes; otherwise, and for
    the neighbouring words, the most suspicious case is assumed.  The lead of
    ``OUTSIDE`` has to outweigh half of what two transitions can gain: then a
    run of two or more plain tokens scores best outside, and so does a single
    one among tokens outside.
    """
    tags = [BEGIN, INSIDE]
    entering = (steps[:, tags] - steps[:, [OUTSIDE]]).max()
    leaving = (steps[tags] - steps[OUTSIDE]).max()
    staying = max(0.0, steps[np.ix_(tags, tags)].max() - steps[OUTSIDE, OUTSIDE])
    alone = (steps[OUTSIDE, tags] + steps[tags, OUTSIDE]).max() - 2 * steps[OUTSIDE, OUTSIDE]
    needed = max((entering + leaving) / 2 + staying, alone)
    shapes = np.arange(SIZES[1])
    plain = np.ones((SIZES[8], SIZES[0], SIZES[1], SIZES[4], SIZES[5]), dtype=bool)
    for tag in tags:
        gain = [w[:, tag] - w[:, OUTSIDE] for w in weights]
        changes = np.where(np.bitwise_count(shapes) == 1, gain[2][0], gain[2].max())
        changes[CAPITALISED] = gain[2][:2].max()
        digits = np.where(shapes & DIGIT == 0, gain[3][0], np.where(shapes == DIGIT, gain[3][5], gain[3].max()))
        most = (gain[8][:, None, None, None, None] + gain[0][:, None, None, None]
                + (gain[1] + changes + digits)[:, None, None] + gain[4][:, None] + gain[5])
        plain &= most + gain[6].max() + gain[7].max() + needed < 0
    return plain


def decode(places: np.ndarray, scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best tags by Viterbi of the tokens at ``places``; those between are outside."""
    tags = np.zeros(len(places), dtype=np.int8)
    for stretch in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > 1) + 1):
        best, back = scores[stretch[0]] + steps[OUTSIDE], []
        for i in stretch[1:]:
            paths = best[:, None] + steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + scores[i]
        tag = int((best + steps[:, OUTSIDE]).argmax())
        for i, last in zip(stretch[::-1], [*back[::-1], None]):
            tags[i] = tag
            tag = int(last[tag]) if last is not None else tag
    return tags


def model_spans(tokens: Tokens, model: dict) -> list[tuple[int, int, str]]:
    """Secrets that the field finds in a text, as spans of kind ``model``."""
    odd = ~model["plain"][tokens.file_kind, tokens.length, tokens.shape, tokens.before, tokens.after]
    near = odd.copy()
    near[1:] |= odd[:-1]
    near[:-1] |= odd[1:]
    places = np.flatnonzero(near)
    if not len(places):
        return []
    tags = decode(places, emissions(tokens.features(places), model["weights"]), model["steps"])
    result: list[tuple[int, int, str]] = []
    last = -2
    for i, tag in zip(places, tags):
        if tag == INSIDE and last == i - 1:
            result[-1] = (result[-1][0], int(tokens.ends[i]), "model")
        elif tag != OUTSIDE:
            result.append((int(tokens.starts[i]), int(tokens.ends[i]), "model"))
        last = i if tag != OUTSIDE else last
    return result


def made_up_secret(random: np.random.Generator) -> str:
    """An invented credential in one of the usual forms."""
    pick = lambda letters, n: "".join(random.choice(list(letters), n))
    mixed, n = string.ascii_letters + string.digits, int(random.integers(16, 48))
    return [lambda: pick(string.digits + "abcdef", random.choice([32, 40, 64])),
            lambda: "AKIA" + pick(string.ascii_uppercase + string.digits, 16),
            lambda: pick(mixed + "+/", 40), lambda: "ghp_" + pick(mixed, 36),
            lambda: "sk-" + pick(mixed, n), lambda: pick(mixed, n),
            lambda: ".".join(pick(mixed + "_-", k) for k in (20, 40, 43))][random.integers(0, 7)]()


def planted(text: str, random: np.random.Generator) -> tuple[str, list[tuple[int, int]]]:
    """A text with made-up credentials at some of its gaps, and all its secrets' places."""
    cues = ("token = \"{}\"", "password: {}", "api_key={}", "secret = '{}'", "Authorization: Bearer {}",
            "key {}", "{}", "export ACCESS_KEY={}", "credential: \"{}\"")
    gaps = [m.start() for m in re.finditer(" ", text)] or [len(text)]
    pieces, spans, last, size = [], [], 0, 0
    for gap in sorted(random.choice(gaps, min(len(gaps), 3), replace=False)):
        head, tail = str(random.choice(cues)).split("{}")
        secret = made_up_secret(random)
        pieces += [text[last:gap], " ", head, secret, tail]
        size += gap - last + 1 + len(head)
        spans.append((size, size + len(secret)))
        size, last = size + len(secret) + len(tail), int(gap)
    whole = "".join(pieces) + text[last:]
    for start, end, kind in pattern_spans(whole, Tokens(whole)):
        value = ASSIGN.match(whole, start) if kind == "assign" else None
        spans.append(value.span("value") if value else (start, end))
    return whole, spans


def train(texts: list[str], window: int = 24, rounds: int = 100, seed: int = 5) -> dict:
    """Fit the field by gradient ascent on its likelihood over windows of tokens."""
    random = np.random.default_rng(seed)
    inputs, truth = [], []
    for text in texts or ["no text at all was given here"]:
        whole, spans = planted(text, random)
        tokens = Tokens(whole)
        starts, ends = tokens.starts, tokens.ends
        features = tokens.features(np.arange(len(starts)))
        tags = np.zeros(len(starts) + window, dtype=np.int64)
        for a, b in spans:
            inside = np.flatnonzero((starts < b) & (ends > a))
            tags[inside] = INSIDE
            tags[inside[:1]] = BEGIN
        features = np.concatenate([features, np.zeros((window, len(SIZES)), np.int64)])
        near = {max(0, int(i) - int(random.integers(2, window - 4))) for i in np.flatnonzero(tags == BEGIN)}
        near |= {int(i) for i in random.integers(0, len(starts) + 1, 4)}
        for i in sorted(near):
            inputs.append(features[i:i + window])
            truth.append(tags[i:i + window])
    x, y = np.stack(inputs), np.stack(truth)
    weights = [np.zeros((n, 3)) for n in SIZES]
    steps = np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = -4.0
    squares = [np.full_like(w, 1e-6) for w in [*weights, steps]]
    gold = np.eye(3)[y]
    moves = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    for _ in range(rounds):
        scores = emissions(x, weights)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, window):
            forward[:, t] = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
        for t in range(window - 2, -1, -1):
            ahead = scores[:, t + 1] + backward[:, t + 1]
            backward[:, t] = np.logaddexp.reduce(steps + ahead[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        error = gold - np.exp(forward + backward - total[..., None])
        slopes = [np.stack([np.bincount(x[..., i].ravel(), error[..., k].ravel(), minlength=n)
                            for k in range(3)], axis=1) for i, n in enumerate(SIZES)]
        pairs = forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None, :]
        slopes.append(moves - np.exp(pairs - total[..., None, None]).sum(axis=(0, 1)))
        for w, slope, square in zip([*weights, steps], slopes, squares):
            slope = slope - (WORD_PENALTY if len(w) == WORDS else 0.5) * w
            square += slope ** 2
            w += 0.3 * slope / np.sqrt(square)
    return {"weights": weights, "steps": steps, "plain": plain_tokens(weights, steps)}


def all_spans(text: str, model: dict) -> tuple[list, list]:
    """Spans of the patterns, and all spans in order of their start."""
    if not text:
        return [], []
    tokens = Tokens(text)
    base = pattern_spans(text, tokens)
    more = [s for s in model_spans(tokens, model) if not any(s[0] < b[1] and b[0] < s[1] for b in base)]
    return base, sorted(base + more, key=lambda s: s[0])


def find_secrets(docs: DataFrame, most_training: int = 300, longest_training: int = 20_000) -> DataFrame:
    """Find secrets in every text of ``docs`` (``doc_id``, ``text``).

    The field is trained on ``most_training`` texts of up to
    ``longest_training`` characters, chosen by the hash of their id, with
    made-up credentials planted in them; it is applied to all texts in full.
    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the list of pattern spans) and ``spans`` (those
    and the field's, as ``kind:start:end``).  Offsets are code points, the end is
    exclusive.  Where the field's span overlaps a pattern's, the latter stays.
    A null text is an empty one; repeated rows give equal results.
    """
    from hashlib import sha256
    ship_by_value(sys.modules[__name__])
    chosen = (docs.filter(F.length("text") <= longest_training).select("doc_id").filter("doc_id IS NOT NULL")
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_training))
    texts = (docs.join(F.broadcast(chosen), "doc_id").filter(F.length("text") <= longest_training)
             .dropDuplicates(["doc_id"]).orderBy("doc_id").select("text"))
    model = train([r["text"] for r in texts.collect()])
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = all_spans(text, model)
            kinds = [kind for _, _, kind in base]
            rows.append((*map(kinds.count, KINDS), sha256(listed(base).encode()).hexdigest(),
                         listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", find("text").alias("f")).select("doc_id", "f.*")
