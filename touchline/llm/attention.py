"""A small causal self-attention language model in numpy.

Counts of neighbouring subword ids give each id a probability after the one
before it.  One attention layer and one hidden layer see the whole window and
correct that: they raise or lower classes of ids (Goodman, 2001), so that scoring does
not pay for the whole vocabulary at every position.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

Weights = dict[str, np.ndarray]

BLOCKED = np.float32(-1e9)
# Scoring holds attention and class scores within these bounds, so that no exponential overflows.
BOUNDS = np.float32(-60), np.float32(60)


@dataclass
class Shape:
    """Sizes of the model.  ``window`` inputs are seen at once; the first ``overlap``
    of them, at most half, are context that the window before has already scored."""

    vocabulary: int = 49_408
    start: int = 49_406
    end: int = 49_407
    width: int = 16
    hidden: int = 32
    classes: int = 64
    window: int = 32
    overlap: int = 8


class Windows:
    """Texts cut into overlapping windows, in which each id is a target exactly once.

    A text's inputs are a start id and its ids; its targets are its ids and an end id.
    Only the windows asked for are laid out, so that a very long text needs little more
    than its ids.
    """

    def __init__(self, texts: list[np.ndarray], shape: Shape):
        self.shape, step = shape, shape.window - shape.overlap
        self.sizes = np.array([len(t) + 1 for t in texts])
        self.begins = np.cumsum(self.sizes) - self.sizes
        # One row of ids serves as inputs and, one place further on, as targets.
        self.ids = np.concatenate([part for t in texts for part in ([shape.start], t)] + [[shape.end]]).astype(np.int32)
        counts = -(-self.sizes // step)
        self.of = np.repeat(np.arange(len(texts)), counts)
        self.first = (np.arange(len(self.of)) - np.repeat(np.cumsum(counts) - counts, counts)) * step - shape.overlap

    def __len__(self) -> int:
        return len(self.of)

    def take(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per window its inputs, which of them belong to the text, the targets after the
        overlap, and which of them count."""
        of = self.of[rows]
        place = self.first[rows][:, None] + np.arange(self.shape.window)
        inside = (place >= 0) & (place < self.sizes[of][:, None])
        at = np.where(inside, place + self.begins[of][:, None], 0)
        ahead = slice(self.shape.overlap, None)
        last = place[:, ahead] == self.sizes[of][:, None] - 1
        return self.ids[at], inside, np.where(last, self.shape.end, self.ids[at[:, ahead] + 1]), inside[:, ahead]


@dataclass
class PairCounts:
    """How often ids follow each other: ``seen`` per id, and ``counts`` of the frequent pairs, whose
    ``codes`` (first id * vocabulary + second id) are in order.  What the other pairs of an id make up,
    and ``unseen`` more, is shared out by how frequent the second id is."""

    seen: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    unseen: float = 3.0

    @cached_property
    def share(self) -> np.ndarray:
        """The share of each id in all text."""
        return (self.seen + 0.5) / (self.seen + 0.5).sum()

    @cached_property
    def rest(self) -> tuple[np.ndarray, np.ndarray]:
        """Per first id the share of what is not a frequent pair, and the weight of one pair."""
        first = self.codes // len(self.seen)
        frequent = np.bincount(first, self.counts, minlength=len(self.seen))
        whole = np.maximum(self.seen, frequent) + self.unseen
        return (whole - frequent) / whole, 1 / whole

    def probability(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The probability of each of ``ids`` after the one ``before`` it."""
        others, one = self.rest
        found = others[before] * self.share[ids]
        if len(self.codes):
            code = before.astype(np.int64) * len(self.seen) + ids
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            found += np.where(self.codes[at] == code, self.counts[at], 0) * one[before]
        return found

    def of_classes(self, class_of: np.ndarray, classes: int, block: int = 4096) -> np.ndarray:
        """The probability of each class of ids (columns) after each id (rows), summed for ``block`` rows at a time."""
        (others, one), size = self.rest, len(self.seen)
        share, found = np.bincount(class_of, self.share, minlength=classes), np.empty((size, classes), np.float32)
        for start in range(0, size, block):
            rows = slice(start, min(start + block, size))
            of = slice(*np.searchsorted(self.codes, [rows.start * size, rows.stop * size]))
            first, second = np.divmod(self.codes[of], size)
            sums = np.bincount((first - start) * classes + class_of[second], self.counts[of] * one[first],
                               minlength=(rows.stop - start) * classes).reshape(-1, classes)
            found[rows] = sums + others[rows, None] * share
        return found


def flat(m: np.ndarray) -> np.ndarray:
    """A row per position of every window."""
    return m.reshape(-1, m.shape[-1])


def times(m: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``m @ w`` as one product for all windows, not one for each."""
    return (flat(m) @ w).reshape(*m.shape[:-1], w.shape[-1])


def attend(q: np.ndarray, k: np.ndarray, inside: np.ndarray, skip: int) -> np.ndarray:
    """How much each input but the first ``skip`` looks at those up to itself, for scaled queries."""
    a = q @ k.transpose(0, 2, 1)
    np.exp(np.clip(a, *BOUNDS, out=a), out=a)
    a *= np.tri(k.shape[1], dtype=np.float32)[skip:]
    # Only a text's first window begins before the text.  What lies past its end is
    # seen from there alone, where nothing counts.
    a[~inside[:, 0], :, :skip] = 0
    return a


def forward(w: Weights, x: np.ndarray, inside: np.ndarray, skip: int) -> tuple[np.ndarray, tuple]:
    """Class scores after each input but the first ``skip``, and what the backward pass needs."""
    h = w["ids"].take(x, axis=0)
    h += w["places"]
    own = np.ascontiguousarray(h[:, skip:])
    q, k, v = times(own, w["q"] * np.float32(w["q"].shape[0] ** -0.5)), times(h, w["k"]), times(h, w["v"])
    a = attend(q, k, inside, skip)
    a /= times(a, np.ones((x.shape[1], 1), np.float32))
    mixed = a @ v
    z = times(mixed, w["o"])
    z += own
    r = times(z, w["in"])
    r += w["in_bias"]
    np.maximum(r, 0, out=r)
    u = times(r, w["out"])
    u += z
    scores = times(u, w["classes"])
    scores += w["class_bias"]
    return scores, (h, own, q, k, v, a, mixed, z, r, u)


def slopes(w: Weights, x: np.ndarray, kept: tuple, d: np.ndarray) -> tuple[Weights, np.ndarray]:
    """The gradient of the weights, given that of the class scores; of ``ids`` only the rows returned with it."""
    h, own, q, k, v, a, mixed, z, r, u = kept

    def total(m: np.ndarray) -> np.ndarray:
        return np.ones(len(m), np.float32) @ m

    g = {"classes": flat(u).T @ flat(d), "class_bias": total(flat(d))}
    du = times(d, w["classes"].T)
    g["out"] = flat(r).T @ flat(du)
    dr = times(du, w["out"].T)
    dr *= r > 0
    g["in"], g["in_bias"] = flat(z).T @ flat(dr), total(flat(dr))
    dz = times(dr, w["in"].T)
    dz += du
    g["o"] = flat(mixed).T @ flat(dz)
    dmixed = times(dz, w["o"].T)
    dv = a.transpose(0, 2, 1) @ dmixed
    ds = dmixed @ v.transpose(0, 2, 1)
    ds -= np.einsum("ijk,ijk->ij", dmixed, mixed)[..., None]  # the mean of each row, weighed by ``a``
    ds *= a
    scale = np.float32(w["q"].shape[0] ** -0.5)
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q  # ``q`` is scaled already
    dq *= scale
    g["q"], g["k"], g["v"] = flat(own).T @ flat(dq), flat(h).T @ flat(dk), flat(h).T @ flat(dv)
    dh = times(dk, w["k"].T)
    dh += times(dv, w["v"].T)
    dz += times(dq, w["q"].T)
    dh[:, h.shape[1] - own.shape[1]:] += dz
    g["places"] = total(dh.reshape(len(dh), -1)).reshape(dh.shape[1:])
    # Only the ids in use have a slope: the sums of their places, side by side once sorted.
    order = np.argsort(x, axis=None, kind="stable")
    used, begins = np.unique(x.ravel()[order], return_index=True)
    return g | {"ids": np.add.reduceat(flat(dh)[order], begins)}, used


@dataclass
class LanguageModel:
    """A trained model: about four megabytes, and twelve bytes for each frequent pair."""

    shape: Shape
    weights: Weights
    class_of: np.ndarray
    pairs: PairCounts

    @cached_property
    def expected(self) -> np.ndarray:
        """The probability of each class after each id by the pair counts alone."""
        return self.pairs.of_classes(self.class_of, self.shape.classes)

    @cached_property
    def first_layer(self) -> tuple[np.ndarray, np.ndarray]:
        """Each id and each place as the attention layer sees it: itself, its query, its key
        and its value, side by side.  All four are linear, so that those of an input are a sum of
        two rows, and scoring multiplies no matrices for them."""
        w = self.weights
        d = w["q"].shape[0]
        views = np.hstack([np.eye(d, dtype=np.float32), w["q"] * np.float32(d ** -0.5), w["k"], w["v"] @ w["o"]])
        return w["ids"] @ views, w["places"] @ views

    def class_scores(self, x: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """What ``forward`` returns first, one row per position after the overlap, without the rest."""
        w, skip, (ids, places) = self.weights, self.shape.overlap, self.first_layer
        h = ids.take(x, axis=0)
        h += places
        own, q, k, v = np.split(h, 4, axis=2)
        a = attend(q[:, skip:], k, inside, skip)
        z = a @ v
        z /= a @ np.ones((x.shape[1], 1), np.float32)
        z += own[:, skip:]
        z = z.reshape(-1, z.shape[2])
        r = z @ w["in"]
        r += w["in_bias"]
        z += np.maximum(r, 0, out=r) @ w["out"]
        scores = z @ w["classes"]
        scores += w["class_bias"]
        return scores

    def score(self, texts: list[np.ndarray], batch: int = 256) -> np.ndarray:
        """The log10 probability of each text, given as subword ids; its end counts too."""
        total = np.zeros(len(texts))
        if not texts:
            return total
        cut = Windows(texts, self.shape)
        for i in range(0, len(cut), batch):
            part = slice(i, i + batch)
            x, inside, y, counted = cut.take(part)
            scores = self.class_scores(x, inside)
            np.clip(scores, *BOUNDS, out=scores)
            before, ids = x[:, self.shape.overlap:].ravel(), y.ravel()
            found = scores[np.arange(len(ids)), self.class_of[ids]]
            found -= np.log(np.einsum("ij,ij->i", np.exp(scores, out=scores), self.expected[before]))
            found = found + np.log(self.pairs.probability(before, ids))
            found = np.where(counted, found.reshape(y.shape), 0).sum(axis=1, dtype=np.float64)
            total += np.bincount(cut.of[part], found, minlength=len(texts))
        return total / np.log(10)


class Trainer:
    """Fits the weights of a model in place, with Adam."""

    def __init__(self, model: LanguageModel):
        self.model, self.steps = model, 0
        self.first, self.second = ({n: np.zeros_like(v) for n, v in model.weights.items()} for _ in range(2))

    def step(self, x: np.ndarray, inside: np.ndarray, y: np.ndarray, counted: np.ndarray, pace: float) -> None:
        """One step down the slope of some windows."""
        w, self.steps = self.model.weights, self.steps + 1
        scores, kept = forward(w, x, inside, self.model.shape.overlap)
        wrong = np.exp(np.clip(scores, *BOUNDS, out=scores), out=scores)
        wrong *= self.model.expected.take(x[:, self.model.shape.overlap:], axis=0)
        weight = counted / np.float32(max(counted.sum(), 1))
        wrong *= weight[..., None] / times(wrong, np.ones((wrong.shape[2], 1), np.float32))
        flat(wrong)[np.arange(y.size), self.model.class_of[y.ravel()]] -= weight.ravel()
        found, used = slopes(w, x, kept, wrong)
        for name, slope in found.items():
            rows = used if name == "ids" else slice(None)
            first = self.first[name][rows] * np.float32(0.9) + np.float32(0.1) * slope
            second = self.second[name][rows] * np.float32(0.99) + np.float32(0.01) * slope ** 2
            self.first[name][rows], self.second[name][rows] = first, second
            w[name][rows] -= (pace * first / (1 - 0.9 ** self.steps)
                              / (np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)

    def read(self, texts: list[np.ndarray], rng: np.random.Generator, pace: float, batch: int = 512) -> int:
        """Learn from every window of ``texts`` once, in random order; returns how many there were."""
        cut = Windows(texts, self.model.shape)
        order = rng.permutation(len(cut))
        for i in range(0, len(cut), batch):
            rows = order[i:i + batch]
            self.step(*cut.take(rows), pace * len(rows) / batch)
        return len(cut)


def count_pairs(texts: list[np.ndarray], shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the pairs of neighbouring ids in ``texts``, starts and ends included, and how often each occurs."""
    ids = np.concatenate([part for t in texts for part in ([shape.start], t, [shape.end])] or [[]]).astype(np.int64)
    codes = ids[:-1] * shape.vocabulary + ids[1:]
    within = np.ones(len(codes), bool)
    within[np.cumsum([len(t) + 2 for t in texts], dtype=np.int64)[:-1] - 1] = False
    return np.unique(codes[within], return_counts=True)


def train(texts: list[np.ndarray], shape: Shape | None = None, steps: int = 400, batch: int = 64,
          rate: float = 0.01, seed: int = 1, pairs: PairCounts | None = None) -> LanguageModel:
    """A model fitted to ``texts`` (subword ids) with Adam.  Without texts it knows only the pairs.

    ``pairs`` are the counts of all text there is to learn from, if ``texts`` are only a part of it."""
    shape = shape or Shape()
    rng = np.random.default_rng(seed)
    if pairs is None:
        codes, counts = count_pairs(texts, shape)
        seen = np.bincount(codes // shape.vocabulary, counts, minlength=shape.vocabulary)
        pairs = PairCounts(seen + np.bincount([shape.end], [len(texts)], shape.vocabulary), codes, counts)
    # Classes of about equal weight, from the most frequent ids to the rarest.
    order = np.argsort(-pairs.share, kind="stable")
    weight = np.sqrt(pairs.share[order])
    class_of = np.empty(shape.vocabulary, np.int64)
    class_of[order] = np.minimum(np.cumsum(weight) / weight.sum() * shape.classes, shape.classes - 1).astype(np.int64)
    d, inner = shape.width, shape.hidden
    sizes = {"ids": (shape.vocabulary, d), "places": (shape.window, d), "q": (d, d), "k": (d, d), "v": (d, d),
             "o": (d, d), "in": (d, inner), "out": (inner, d)}
    w = {name: rng.normal(0, 0.1 if name in ("ids", "places") else size[0] ** -0.5, size).astype(np.float32)
         for name, size in sizes.items()}
    # The network starts without a say, so that training only improves on the pairs.
    w |= {"in_bias": np.zeros(inner, np.float32), "classes": np.zeros((d, shape.classes), np.float32),
          "class_bias": np.zeros(shape.classes, np.float32)}
    model = LanguageModel(shape, w, class_of, pairs)
    if not texts:
        return model
    cut = Windows(texts, shape)
    trainer = Trainer(model)
    for step in range(1, steps + 1):
        trainer.step(*cut.take(rng.integers(0, len(cut), batch)), rate * min(1, 2 - 2 * step / (steps + 1)))
    return model
