"""Finding credentials in texts: patterns, and a trained sequence tagger.

Patterns find the common forms.  A linear-chain conditional random field
(Lafferty et al., 2001) adds what they miss: it tags every word as outside a
secret, as its first word or as a further one, from the shape of the word,
the words beside it and what kind of file it is in, and the best sequence of
tags is found by Viterbi's algorithm.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from touchline.llm.texts import Compute, col, map_texts, sample_stretches

Span = tuple[int, int, str]  # start and end in code points, and kind

KINDS = ("assign", "access", "hex", "tagged")
REPLACEMENT = "[secret]"
CLEAN = "__clean_text"  # no column of a table
OUTSIDE, BEGIN, INSIDE = range(3)

# An assignment to a name that tells of a secret; letters of the name in either case.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WORD = re.compile(r"[^ \t-\r]+")


def pattern_spans(text: str) -> list[Span]:
    """Secrets found by the patterns, in order of start, then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# Names that values are given, and the letters and digits of a word as a, A and 0.
NAMES = (b"password", b"passwd", b"token", b"secret", b"key", b"auth", b"credential", b"bearer")
SHAPES = bytes(48 if 48 <= c < 58 else 65 if 65 <= c < 91 else 97 if 97 <= c < 123 or c > 127 else c
               for c in range(256))


def look(raw: bytes) -> list[bytes]:
    """What the tagger sees of each word: its shape, but the word itself if it has
    digits or names a value.  So a few thousand looks stand for all words."""
    words, shapes = raw.split(), raw.translate(SHAPES).split()
    lower = raw.lower()
    if any(name in lower for name in NAMES):
        named = {w for w in set(words) if any(name in w.lower() for name in NAMES)}
        return [w if b"0" in s or w in named else s for w, s in zip(words, shapes, strict=True)]
    return [w if b"0" in s else s for w, s in zip(words, shapes, strict=True)]


def features(seen: bytes) -> tuple[list[str], list[str]]:
    """Features of a word for its own tag, and those for the tags of its neighbours."""
    bare = seen.strip(b"\"'`,;()[]{}<>")
    shapes = bare.translate(SHAPES)
    runs = 1 + sum(map(int.__ne__, shapes, shapes[1:]))
    digits = shapes.count(b"0")
    kind = ("hex" if digits and re.fullmatch(rb"[0-9a-fA-F]+", bare) and digits < len(bare) else
            "digits" if digits and digits == len(bare) else
            "key" if digits and re.fullmatch(rb"[A-Za-z0-9+/_=-]+", bare) else
            "letters" if shapes.isalpha() else "mail" if b"@" in bare else "other")
    size = min(len(bare) // 4, 10)
    own = [f"kind={kind}", f"size={size}", f"kind={kind},size={size}", f"runs={min(runs, 12)}",
           f"many={runs >= 6},kind={kind}"]
    name = next((n.decode() for n in NAMES if n in bare.lower()), "none")
    return own, [f"name={name}", f"kind={kind}", f"end={seen[-1:]!r}"]


def file_feature(raw: bytes, words: int) -> str:
    """What kind of file a text is: how many of its words set a value."""
    return f"file={min(10 * raw.count(b'=') // max(words, 1), 3)}"


@dataclass
class Tagger:
    """Weights of the random field, three per feature, and of each pair of neighbouring tags."""

    weights: dict[str, np.ndarray]
    moves: np.ndarray
    known: dict[bytes, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((1024, 3, 3)))

    def learn(self, seen: bytes) -> int:
        """The row of ``scores`` that holds what a word adds to its own tag and its neighbours'."""
        row = self.known[seen] = len(self.known)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        own, beside = features(seen)
        none = np.zeros(3)
        for part, prefix, names in ((0, "", own), (1, "before:", beside), (2, "after:", beside)):
            self.scores[row, part] = sum((self.weights.get(prefix + n, none) for n in names), none)
        return row

    def tags(self, seen: list[bytes], file: str) -> np.ndarray:
        """The best sequence of tags.

        Making a tag "outside" costs at most ``slack`` in the scores of tag
        pairs.  A word that prefers "outside" by more than that is outside in
        the best sequence, so only the stretches between such words are searched.
        """
        if len(self.known) > 300_000:
            self.known = {}
        known = self.known
        rows = np.array([known[w] if w in known else self.learn(w) for w in seen], np.int64)
        score = self.scores[rows, 0] + self.weights.get(file, np.zeros(3))
        score[1:] += self.scores[rows[:-1], 1]
        score[:-1] += self.scores[rows[1:], 2]
        m = self.moves
        slack = max(m[a, x] + m[x, b] - m[a, OUTSIDE] - m[OUTSIDE, b]
                    for a in range(3) for b in range(3) for x in (BEGIN, INSIDE))
        tags = np.zeros(len(seen), np.int64)
        open_words = np.flatnonzero(score[:, 1:].max(axis=1) - score[:, OUTSIDE] >= -slack)
        if len(open_words):
            for run in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1):
                tags[run] = viterbi(score[run], m)
        return tags


def viterbi(score: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tags of a stretch of words with an outside word before and after it."""
    best, back = moves[OUTSIDE] + score[0], []
    for s in score[1:]:
        total = best[:, None] + moves
        back.append(total.argmax(axis=0))
        best = total.max(axis=0) + s
    tag = int((best + moves[:, OUTSIDE]).argmax())
    tags = [tag]
    for choice in reversed(back):
        tag = int(choice[tag])
        tags.append(tag)
    return np.array(tags[::-1])


def tagged_spans(raw: bytes, text: str, tagger: Tagger) -> list[Span]:
    """Secrets found by the tagger in ``text``, whose UTF-8 bytes are ``raw``."""
    seen = look(raw)
    if not seen:
        return []
    tags = tagger.tags(seen, file_feature(raw, len(seen)))
    if not tags.any():
        return []
    found: list[Span] = []
    for tag, m in zip(tags.tolist(), WORD.finditer(text), strict=True):
        if tag == INSIDE and found and text[found[-1][1]:m.start()].isspace():
            found[-1] = (found[-1][0], m.end(), "tagged")
        elif tag != OUTSIDE:
            found.append((*m.span(), "tagged"))
    return found


def secret_spans(raw: bytes, tagger: Tagger) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans: those and the tagged ones that overlap none of them."""
    text = raw.decode("utf-8", "replace")
    base = pattern_spans(text)
    starts, reach = [b[0] for b in base], list(accumulate((b[1] for b in base), max))

    def apart(t: Span) -> bool:
        before = bisect_left(starts, t[1])  # pattern spans that begin before t ends
        return not before or reach[before - 1] <= t[0]
    return base, in_order(base + [t for t in tagged_spans(raw, text, tagger) if apart(t)])


def example(words: list[str], rng: random.Random) -> tuple[list[str], list[int]]:
    """A stretch of corpus words with a made-up credential put in half the time, and its tags."""
    hexed, mixed, capital = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTabcdefghijkmnopqrst0123456789+/", "ABCDEFGHIJKLMNOP234567"

    def made(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    words = [w for w in words if not pattern_spans(w)]
    tags = [OUTSIDE] * len(words)
    if rng.random() < 0.5:
        value = rng.choice([made(hexed, 24, 64), made(mixed, 20, 60), "AKIA" + made(capital, 16, 16)])
        name = rng.choice(["password", "token", "secret", "api_key", "auth", "key", "credential", "bearer"])
        lead = rng.choice([[], [], [name, "="], [name + ":"], [name, ":"]])
        secret = [rng.choice(['"{}"', "{}", "{}", "'{}'"]).format(value)]
        if rng.random() < 0.2:  # a key block over several words
            secret += [made(mixed, 40, 64) for _ in range(rng.randint(1, 3))]
        at = rng.randint(0, len(words))
        words[at:at] = lead + secret
        tags[at:at] = [OUTSIDE] * len(lead) + [BEGIN] + [INSIDE] * (len(secret) - 1)
    elif rng.random() < 0.5:  # things that only look like one
        at = rng.randint(0, len(words))
        words[at:at] = [rng.choice([made("0123456789", 8, 19), f"https://{made(hexed[10:], 5, 9)}.example/{made(hexed[10:], 4, 20)}",
                                    f"{made(hexed[10:], 4, 9)}@{made(hexed[10:], 4, 9)}.example", made("abcdefghij", 15, 30),
                                    f"{made('0123456789', 3, 4)}-{made('0123456789', 3, 4)}",
                             f"{made('0123456789', 1, 3)}.{made('0123456789', 1, 3)}.{made('0123456789', 1, 3)}.1"])]
        tags[at:at] = [OUTSIDE]
    return words, tags


def train(texts: list[str], examples: int = 1500, length: int = 14, steps: int = 80,
          rate: float = 0.2, penalty: float = 1e-3, seed: int = 3) -> Tagger:
    """A tagger fitted to stretches of ``texts`` with made-up credentials in them.

    Maximises the conditional likelihood; all examples have ``length`` words,
    so the forward and backward sums run over all of them at once.
    """
    rng = random.Random(seed)
    pool = [(words, file_feature(t.encode("utf-8", "replace"), len(words))) for t in texts
            if len(words := WORD.findall(t)) >= length] or [(["text"] * length, file_feature(b"text", 1))]
    index: dict[str, int] = {}
    feats, gold = [], []
    for _ in range(examples):
        source, file = rng.choice(pool)
        start = rng.randint(0, len(source) - length)
        words, tags = example(source[start:start + length], rng)
        words = (words + ["."] * length)[:length]
        tags = (tags + [OUTSIDE] * length)[:length]
        both = [features(w) for w in look(" ".join(words).encode())]
        for i in range(length):
            names = [*both[i][0], file]
            names += ["before:" + n for n in both[i - 1][1]] if i else []
            names += ["after:" + n for n in both[i + 1][1]] if i + 1 < length else []
            feats.append([index.setdefault(n, len(index) + 1) for n in names])
        gold.append(tags)
    most = max(map(len, feats))
    ids = np.array([f + [0] * (most - len(f)) for f in feats]).reshape(examples, length, most)
    truth = np.eye(3)[np.array(gold)]
    weights, moves = np.zeros((len(index) + 1, 3)), np.zeros((3, 3))
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    for _ in range(steps):
        score = weights[ids].sum(axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
            s = length - 1 - t
            behind[:, s] = np.logaddexp.reduce(moves + (score[:, s + 1] + behind[:, s + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        slope = np.zeros_like(weights)
        np.add.at(slope, ids, (truth - np.exp(ahead + behind - total))[:, :, None])
        slope[0] = 0
        expected = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None] - total[..., None])
        for value, grad, square in ((weights, slope, squares[0]), (moves, pairs - expected.sum(axis=(0, 1)), squares[1])):
            grad = grad / examples - penalty * value
            square += grad ** 2
            value += rate * grad / np.sqrt(square)
    return Tagger({name: weights[i] for name, i in index.items()}, moves)


def fit_tagger(docs: DataFrame, sample: int = 400, window: int = 800, key: str = "doc_id",
               text: str = "text") -> Tagger:
    """A tagger trained on stretches of up to ``window`` characters from ``sample``
    documents, chosen by a hash of their ids."""
    return train(sample_stretches(docs, sample, window, key, text))


def scan(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``spans`` for every row of ``docs``: the secrets found by
    patterns and all secrets, as arrays of start, end and kind.

    Places count code points, the end is exclusive.  NULL and empty texts have
    no secrets; repeated rows are scanned one by one.
    """
    def start() -> Compute:
        def compute(texts: list[bytes | None]) -> list:
            found = [secret_spans(t or b"", tagger) for t in texts]
            return [[[dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans[i]] for spans in found]
                    for i in range(2)]
        return compute
    span = "array<struct<start: bigint, end: bigint, kind: string>>"
    return map_texts(docs, [key], f"base {span}, spans {span}", start, text)


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by a placeholder; NULL texts stay NULL."""
    def start() -> Compute:
        def clean(raw: bytes | None) -> str | None:
            if raw is None:
                return None
            whole, out, at = raw.decode("utf-8", "replace"), [], 0
            for begin, end, _ in secret_spans(raw, tagger)[1]:
                if begin >= at:
                    out += [whole[at:begin], REPLACEMENT]
                at = max(at, end)
            return "".join(out) + whole[at:]
        return lambda texts: [[clean(t) for t in texts]]
    names = docs.columns
    cleaned = map_texts(docs, [c for c in names if c != text], f"{CLEAN} string", start, text)
    return cleaned.select(*[col(CLEAN).alias(c) if c == text else col(c) for c in names])
