"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Fingerprints link if at most ``radius`` of their 64 bits differ.  They are
compared in tiles with numpy: exclusive-or, then a bit count.  A tile is named
by the population counts of the bytes of a fingerprint.  One differing bit
changes one count by one, so a pair can only link if its counts differ by at
most the radius in total; all other pairs of tiles are never brought together.
Each fingerprint is sent to its own tile and those half the radius away, where
it meets every possible partner.

A tile with too many fingerprints is divided by the counts of single bits
instead of bytes.  There a tile holds at most 65 fingerprints for a radius of
2, so groups of near copies of any size stay cheap, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.texts import FILE, ROW, Compute, col, map_batches, map_texts, repeated, stored, with_places

SEED = 42
BITS = 64
CHUNK = 1 << 15  # shingles whose bits are unpacked at once
# Masks that keep every other field of 1, 2 and 4 bits.
FIELDS = {1: 0x5555555555555555, 2: 0x3333333333333333, 4: 0x0F0F0F0F0F0F0F0F}


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a text, unsigned: a bit is set if it is set in over half of
    the hashes of the text's shingles.  A-Z count as lower case.  A text of
    fewer words is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    shingles = zip(*[words[i:] for i in range(shingle)], strict=False) if n > 1 or len(words) == shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in map(b" ".join, shingles)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        part = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, keep: list[str], shingle: int = 3, text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` plus ``fingerprint``, the 64 bits as a signed bigint."""
    def start() -> Compute:
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]
    return map_texts(docs, keep, "fingerprint bigint", start, text)


def part_counts(prints: np.ndarray, width: int) -> np.ndarray:
    """The population count of every ``width`` bits (1, 2, 4 or 8), in place of those bits."""
    for half, mask in FIELDS.items():
        if half < width:
            prints = (prints & np.uint64(mask)) + ((prints >> np.uint64(half)) & np.uint64(mask))
    return prints


def tiles_near(prints: np.ndarray, width: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and tiles whose counts differ by at most ``reach`` from theirs."""
    at, tiles = np.arange(len(prints)), part_counts(prints, width)
    for _ in range(reach):
        found = [(at, tiles)]
        for shift in range(0, BITS, width):
            one = np.uint64(1 << shift)
            count = (tiles >> np.uint64(shift)) & np.uint64((1 << width) - 1)
            found += [(at[count < width], (tiles + one)[count < width]), (at[count > 0], (tiles - one)[count > 0])]
        both = np.unique(np.column_stack([np.concatenate([a for a, _ in found]).astype(np.uint64),
                                          np.concatenate([t for _, t in found])]), axis=0)
        at, tiles = both[:, 0].astype(np.int64), both[:, 1]
    return at, tiles


def links_within(tiles: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each tile like all pairs within ``radius`` do.

    ``tiles`` is sorted.  Row i is compared with row i + 1, i + 2 and so on
    while both lie in one tile; of the pairs found, a spanning star per
    component is returned.
    """
    root, found, left, step = np.arange(len(prints)), [], np.arange(len(prints)), 1
    while len(left):
        left = left[left + step < len(prints)]
        left = left[tiles[left] == tiles[left + step]]
        close = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= radius]
        found.append(np.column_stack([close, close + step]))
        step += 1
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    while len(pairs):
        before = root.copy()
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        np.minimum.at(root, root[pairs[:, 0]], low)
        np.minimum.at(root, root[pairs[:, 1]], low)
        root = root[root]
        if np.array_equal(before, root):
            break
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def compare_tiles(prints: DataFrame, radius: int, width: int, most: int | None) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints ``prints``.

    Fingerprints of a tile with over ``most`` members come back with a NULL
    ``b`` instead, to be compared in finer tiles.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = np.asarray(b.column(0)).view(np.uint64)
            at, tiles = tiles_near(own, width, -(-radius // 2))
            yield pa.RecordBatch.from_pydict({"tile": tiles.view(np.int64), "fingerprint": own[at].view(np.int64)})

    def links(tiles: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]])
        sizes = np.diff(np.r_[starts, len(tiles)])
        full = np.repeat(sizes > (most or len(tiles)), sizes)
        a, b = links_within(tiles[~full], own[~full], radius)
        rest = np.unique(own[full])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[a, rest].view(np.int64)),
             pa.array(np.r_[b, rest].view(np.int64), mask=np.r_[np.zeros(len(a), bool), np.ones(len(rest), bool)])],
            names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for b in batches:
            tiles = np.r_[tiles, np.asarray(b.column(0))]
            own = np.r_[own, np.asarray(b.column(1)).view(np.uint64)]
            whole = np.searchsorted(tiles, tiles[-1]) if len(tiles) else 0  # the last tile may go on
            if whole:
                yield links(tiles[:whole], own[:whole])
                tiles, own = tiles[whole:], own[whole:]
        if len(tiles):
            yield links(tiles, own)

    placed = map_batches(prints, place, "tile bigint, fingerprint bigint")
    return map_batches(placed.repartition("tile").sortWithinPartitions("tile"), compare, "a bigint, b bigint")


def linked_fingerprints(prints: DataFrame, first: Column, radius: int, most_in_tile: int) -> DataFrame:
    """``fingerprint``, ``root`` and ``first`` for each distinct fingerprint of ``prints``.

    ``root`` is the same for all fingerprints reachable over links of at most
    ``radius`` bits; ``first`` aggregates the rows of the fingerprint.
    """
    nodes = prints.groupBy("fingerprint").agg(first.alias("first"))
    found = stored(compare_tiles(nodes.select("fingerprint"), radius, 8, most_in_tile), "tile-links")
    crowded = found.where("b IS NULL").select(F.col("a").alias("fingerprint")).distinct()
    links = found.where("b IS NOT NULL").union(compare_tiles(crowded, radius, 1, None))
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    return nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, most_in_tile: int = 512,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links between
    fingerprints at most ``radius`` bits apart, the row's own included.  NULL
    and empty texts have fingerprint 0 and link like any other.  Repeated rows
    share a component; rows with a NULL key belong to the component of their
    fingerprint, whose id is NULL if it has no other key.  Only ``key`` and
    the text are read.
    """
    prints = stored(with_fingerprints(docs, [key], shingle, text), "fingerprints")
    nodes = linked_fingerprints(prints, F.min(col(key)), radius, most_in_tile)
    lowest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    component = nodes.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(col(key), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, most_in_tile: int = 512,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest key.

    Rows are told apart by where they are stored, so keys may be NULL or shared by
    different texts.  A row with a NULL key stays only if its group has no other.
    An empty table gives an empty one; other columns stay as they are.
    """
    rows = with_places(docs)
    prints = stored(with_fingerprints(rows, [key, FILE, ROW], shingle, text), "fingerprints")
    first = F.min(F.struct(col(key).isNull().alias("unnamed"), col(key).alias("key"), F.col(FILE), F.col(ROW)))
    nodes = linked_fingerprints(prints, first, radius, most_in_tile)
    kept = nodes.groupBy("root").agg(F.min("first").alias("first"))
    return repeated(rows, kept.select(F.col("first")[FILE].alias(FILE), F.col("first")[ROW].alias(ROW), F.lit(1).alias("copies")))
