"""Packing token sequences into as few training sequences of fixed capacity as possible.

The lengths of all pieces form a histogram with at most ``capacity`` bars, so
the plan is made for lengths, not for pieces, and costs the same for any size
of corpus.  A configuration is one way to fill a sequence.  The linear program
that covers the histogram with the fewest configurations is solved over
classes of similar lengths by multiplicative weights: in each round a knapsack
dynamic program finds the configuration worth most, and the classes it covers
lose worth (Plotkin, Shmoys and Tardos, 1995).  The solution is rounded to
whole sequences of real lengths.  The pieces left over are packed best-fit,
largest first: into the gaps of those sequences, then into new ones.

Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.texts import Compute, col, map_batches, map_texts, stored
from touchline.llm.tokens import cached_tokenizer, pack

RANK_BITS = 48  # room for the number of a piece among those of its length

Pattern = tuple[dict[int, int], int]  # pieces per length, and how many sequences are filled this way


def best_fill(lengths: np.ndarray, worth: np.ndarray, most: np.ndarray, capacity: int) -> dict[int, int]:
    """The pieces per length that fit into ``capacity`` and are worth most: a knapsack
    with up to ``most`` pieces of each of the ``lengths``, each piece worth ``worth``.

    Pieces of a length are taken in bundles of 1, 2, 4 and so on, and what is left
    to ``most``, which make up every number of them.  Of equal fills, the one with the
    lengths named first is found."""
    best = np.zeros(capacity + 1)
    items, taken = [], []
    for length, value, n in zip(lengths.tolist(), worth.tolist(), most.tolist(), strict=True):
        bundle = 1
        while n:
            bundle = min(bundle, n)
            items.append((length, bundle))
            n -= bundle
            size = bundle * length
            with_it = best[:-size] + bundle * value
            better = with_it > best[size:]
            best[size:][better] = with_it[better]
            taken.append(better)
            bundle *= 2
    found: dict[int, int] = {}
    room = capacity
    for (length, bundle), better in zip(items[::-1], taken[::-1], strict=True):
        size = bundle * length
        if room >= size and better[room - size]:
            found[length] = found.get(length, 0) + bundle
            room -= size
    return found


def length_classes(demand: np.ndarray, most: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The lengths in use, in up to ``most`` classes of neighbours with about equally many tokens:
    the smallest and the largest length of each class."""
    lengths = np.flatnonzero(demand)
    tokens = (demand[lengths] * lengths).astype(float)
    group = ((np.cumsum(tokens) - tokens / 2) / tokens.sum() * most).astype(int)
    last = np.flatnonzero(np.r_[np.diff(group) > 0, True])
    return lengths[np.r_[0, last[:-1] + 1]], lengths[last]


def configurations(demand: np.ndarray, low: np.ndarray, high: np.ndarray, step: float = 0.03,
                   rate: float = 15.0) -> dict[tuple[tuple[int, int], ...], float]:
    """An approximate solution of the covering program over the classes of lengths from ``low`` to
    ``high``: configurations, as the pieces of each class, largest first, and how often each is used.

    A piece counts with the mean length of its class.  Every round prices all classes and
    uses the best configuration until one of its classes is covered by ``step`` more.  The worth
    of a class falls exponentially, by ``rate``, with the share of it that is covered, so classes
    that are hard to combine are not left for the end.  With a ``rate`` of 0 they are.
    """
    capacity = len(demand) - 1
    pieces = np.array([demand[a:b + 1].sum() for a, b in zip(low, high, strict=True)], float)
    tokens = np.array([demand[a:b + 1] @ np.arange(a, b + 1) for a, b in zip(low, high, strict=True)])
    size, covered, used = np.ceil(tokens / pieces).astype(int), np.zeros(len(low)), {}
    while covered.min() < 1:
        worth = np.where(covered < 1, np.exp(-rate * covered) / pieces, 0)
        worth /= worth.max()
        priced = np.flatnonzero(worth > 1e-9)[::-1]
        fill = best_fill(size[priced], worth[priced], capacity // size[priced], capacity)
        of, n = np.searchsorted(size, list(fill)), np.array(list(fill.values()))
        times = step * (pieces[of] / n).min()
        covered[of] += times * n / pieces[of]
        configuration = tuple(sorted(zip(of.tolist(), n.tolist(), strict=True), reverse=True))
        used[configuration] = used.get(configuration, 0) + times
    return used


def rounded(demand: np.ndarray, used: dict[tuple[tuple[int, int], ...], float], low: np.ndarray,
            high: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """The configurations ``used`` in whole numbers and with real lengths, and the histogram of the pieces left.

    Each class gives its largest pieces that leave room for the smallest ones of the classes after
    it, so that the last pieces make up for the lengths of the first."""
    left, found = demand.copy(), []
    for configuration, times in sorted(used.items(), reverse=True):
        wanted = round(times)
        while wanted and (fill := real_lengths(left, configuration, low, high)):
            filled = take(left, fill, wanted)
            found.append((fill, filled))
            wanted -= filled
    return found, left


def real_lengths(left: np.ndarray, configuration: tuple[tuple[int, int], ...], low: np.ndarray,
                 high: np.ndarray) -> dict[int, int]:
    """Pieces of ``left`` for one sequence of ``configuration``; none if a class has too few that fit."""
    fill: dict[int, int] = {}
    spare = len(left) - 1 - sum(int(low[of]) * n for of, n in configuration)  # beyond the smallest pieces
    for of, n in configuration:
        least, longest = int(low[of]), int(high[of])
        while n:
            present = np.flatnonzero(left[least:min(longest, least + spare) + 1])
            if spare < 0 or not len(present):
                return {}
            more = int(present[-1])
            fill[least + more] = min(n, int(left[least + more]), spare // more if more else n)
            n -= fill[least + more]
            spare -= more * fill[least + more]
            longest = least + more - 1
    return fill


def take(left: np.ndarray, fill: dict[int, int], most: int | None = None) -> int:
    """Take the pieces of ``fill`` out of ``left`` as often as they last, at most ``most`` times; returns how often."""
    times = min(int(left[length]) // n for length, n in fill.items())
    times = times if most is None else min(times, most)
    for length, n in fill.items():
        left[length] -= times * n
    return times


def largest_first(left: np.ndarray, room: int) -> dict[int, int]:
    """Pieces of ``left`` for ``room`` tokens: the largest that fits, next to it the largest that still fits, and so on."""
    # The largest length present up to each size.
    fitting = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
    fill, longest = {}, room
    while length := int(fitting[min(room, longest)]):
        fill[length] = min(room // length, int(left[length]))
        room -= fill[length] * length
        longest = length - 1
    return fill


def best_fit(left: np.ndarray, begun: list[Pattern] | None = None) -> list[Pattern]:
    """The sequences ``begun`` and all pieces of the histogram ``left``, packed largest
    first: into the gaps of those sequences, the narrowest first, then into new ones."""
    left, capacity, out = left.copy(), len(left) - 1, []
    gaps = [(capacity - sum(length * n for length, n in fill.items()), fill, times) for fill, times in begun or []]
    for room, fill, times in sorted(gaps, key=lambda g: g[0]):
        while times and (more := largest_first(left, room)):
            filled = take(left, more, times)
            out.append(({length: fill.get(length, 0) + more.get(length, 0) for length in fill | more}, filled))
            times -= filled
        if times:
            out.append((fill, times))
    while left.any():
        fill = largest_first(left, capacity)
        out.append((fill, take(left, fill)))
    return out


def plan(demand: np.ndarray, rate: float = 15.0) -> list[Pattern]:
    """How to pack ``demand[l]`` pieces of each length l into sequences of ``len(demand) - 1`` tokens.

    For histograms with pieces for every gap, best fit alone can need fewer sequences than
    the program, which knows only classes of lengths; the better of both plans is taken."""
    return min(program_plan(demand, rate), best_fit(demand), key=sequences)


def program_plan(demand: np.ndarray, rate: float = 15.0) -> list[Pattern]:
    """The plan of the covering program alone; best fit only fills its gaps and packs what rounding left."""
    if not demand.any():
        return []
    low, high = length_classes(demand)
    begun, left = rounded(demand, configurations(demand, low, high, rate=rate), low, high)
    return best_fit(left, begun)


def sequences(patterns: list[Pattern]) -> int:
    """How many sequences a plan needs."""
    return sum(times for _, times in patterns)


def places(patterns: list[Pattern]) -> np.ndarray:
    """The plan as runs of pieces of one length: columns are the length and number of the
    run's first piece (as one sortable key), pieces per sequence, first sequence, and offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for fill, times in patterns:
        offset = 0
        for length, n in fill.items():
            rows.append(((length << RANK_BITS) + used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document: its tokens and an end id, cut every ``capacity`` ids."""
    def start() -> Compute:
        encoder, last = cached_tokenizer(tokenizer), pack([end])

        def cut(doc: bytes | None) -> list[dict]:
            ids = encoder.encode(doc) + last
            return [{"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                    for i in range(-(-len(ids) // (4 * capacity)))
                    for part in [ids[4 * capacity * i:4 * capacity * (i + 1)]]]
        return lambda texts: [[cut(t) for t in texts]]

    fields = "pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
    return map_texts(docs, [key], fields, start, text).select(col(key), F.inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int, part_rows: int = 10_000) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``."""
    pieces = stored(pieces, "token-pieces")
    rows = pieces.count()
    # Pieces are numbered within parts of each length, so that a very common length is no single task.
    identity = [col(c) for c in pieces.columns]
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(*identity), F.lit(-(-rows // part_rows) or 1)))
    counts = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(*identity)) - 1
    ranked = (parted.withColumn("number", number)
              .join(counts.select("length", "part", before.alias("before")), ["length", "part"])
              .select(*identity, (F.col("before") + F.col("number")).alias("number")))

    demand = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        demand[r["length"]] = r["count"]
    runs = places(plan(demand))
    width = len(pieces.columns)
    at = pieces.columns.index("length")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length = np.asarray(b.column(at))
            piece = (length << RANK_BITS) + np.asarray(b.column(width))
            run = runs[np.searchsorted(runs[:, 0], piece, side="right") - 1]
            sequence, slot = np.divmod(piece - run[:, 0], run[:, 1])
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:width], pa.array(run[:, 2] + sequence), pa.array(run[:, 3] + slot * length)],
                names=schema.names)

    return map_batches(ranked, place, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as pieces with their places in packed sequences.

    Columns: ``key``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset``.  Only documents with over
    ``capacity`` ids, the ``end`` id included, are cut.  NULL and empty texts
    are one end id; repeated rows are packed one by one; only ``key`` and the
    text are read.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end, key, text), capacity)
