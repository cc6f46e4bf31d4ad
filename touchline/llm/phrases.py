"""Phrases whose words occur together far more often than apart.

Only the longest windows of words are counted: each word leads one, of up to four
words, padded where its piece of text ends.  Counts of all shorter phrases are sums
over windows that begin alike, which ROLLUP takes prefix by prefix.

Most windows are unique, and would fill the shuffle.  A word, or two or three words in
a row, that are rarer than the phrases looked for cannot be inside one, so windows are
also padded there.  Frequent ones are marked in bitmaps of fixed size, by hash: those
that share a mark by chance are counted in vain, and no phrase is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.texts import col, map_batches, stored

LONGEST = 4
MARK_BITS = 26       # the bitmap has 2^26 bits: 8 MB
CHUNK = 2_000_000    # words that a task counts at once
PAGE = 32_768        # bits in a value of bitmap_construct_agg

BREAK = b"\xff"      # never part of UTF-8 text
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + BREAK * 10)


class Words(dict):
    """A number per word, from 1 on in order of appearance; breaks between pieces are 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """The words of each language as numbers, a chunk at a time, from batches of (language, text)."""
    vocabularies, numbers, held = {}, {}, 0

    def counted() -> Iterator[tuple[str, Words, np.ndarray]]:
        for lang in list(numbers):
            yield lang, vocabularies.pop(lang), np.concatenate([*numbers.pop(lang), np.zeros(LONGEST, np.uint32)])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").translate(_LETTERS).replace(BREAK, b" \xff ").split()
            if words:
                words.append(BREAK)
                known = vocabularies.setdefault(lang, Words())
                numbers.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                held += len(words)
            if held >= CHUNK:
                yield from counted()
                held = 0
    yield from counted()


def hashes(lang: str, words: Words) -> np.ndarray:
    """A 64-bit hash per word of a language, by number."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair of hashes."""
    found = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def short(found: np.ndarray) -> np.ndarray:
    """The upper 32 bits of hashes, under which they are counted."""
    return (found >> np.uint64(32)).astype(np.int64)


def packed(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return (upper.astype(np.uint64) << np.uint64(32)) | lower.astype(np.uint64)


def unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> np.uint64(32), packed & np.uint64(0xFFFFFFFF)


def marked(marks: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set."""
    at = short(found) % (8 * len(marks))
    return (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def counts_of(found: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(short(found)), pa.array(counts)], names=["hash", "n"])


def pairs_of(numbers: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbouring words, packed into 64 bits, their counts and hashes."""
    pairs, counts = np.unique(packed(numbers[:-1], numbers[1:])[(numbers[:-1] > 0) & (numbers[1:] > 0)],
                              return_counts=True)
    first, second = unpack(pairs)
    return pairs, counts, mixed(of_word[first], of_word[second])


def places(own: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted ``known``, and whether it is there at all."""
    if not len(known):
        return np.zeros(len(own), np.int64), np.zeros(len(own), bool)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return at, known[at] == own


def triples_of(numbers: np.ndarray, of_word: np.ndarray, marks: np.ndarray):
    """Where a frequent pair begins, the triple of words at each place, and of the distinct
    triples made of two such pairs: the triples, their counts and hashes."""
    pairs, _, hashed = pairs_of(numbers, of_word)
    frequent = marked(marks, hashed)
    pairs, hashed = pairs[frequent], hashed[frequent]
    at, joined = places(packed(numbers[:-1], numbers[1:]), pairs)
    own = packed(at[:-1], numbers[2:])
    triples, counts = np.unique(own[joined[:-1] & joined[1:]], return_counts=True)
    pair, third = unpack(triples)
    return joined, own, triples, counts, mixed(hashed[pair], of_word[third]) if len(triples) else triples


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of words, and of pairs of neighbouring ones, with their counts."""
    for lang, words, numbers in spans(batches):
        of_word = hashes(lang, words)
        _, counts, hashed = pairs_of(numbers, of_word)
        single = np.bincount(numbers, minlength=len(words))
        yield counts_of(np.append(of_word[1:], hashed), np.append(single[1:], counts))


def windows_of(numbers: np.ndarray, joined: np.ndarray, tripled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows, a row each, with their counts, padded with 0 where a piece or a frequent
    phrase ends: ``joined`` and ``tripled`` tell where two and three frequent words begin."""
    size = len(numbers) - LONGEST
    columns = [numbers[:size], np.where(joined[:size], numbers[1:size + 1], 0)]
    for i in range(2, LONGEST):
        columns.append(np.where((columns[-1] > 0) & tripled[i - 2:i - 2 + size], numbers[i:i + size], 0))
    lead = columns[0] > 0
    halves = [packed(a[lead], b[lead]) for a, b in (columns[:2], columns[2:])]
    (first, at_first), (second, at_second) = (np.unique(h, return_inverse=True) for h in halves)
    both, counts = np.unique(packed(at_first, at_second), return_counts=True)
    first_at, second_at = unpack(both)
    return np.stack([*unpack(first[first_at]), *unpack(second[second_at])], axis=1), counts


def frequent_marks(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of 2^MARK_BITS bits with those set whose ``hash`` is counted ``least`` times or more."""
    slots = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(
        F.pmod("hash", F.lit(1 << MARK_BITS)).alias("slot"))
    pages = slots.groupBy(F.floor(F.col("slot") / PAGE).alias("page")).agg(
        F.expr(f"bitmap_construct_agg(slot % {PAGE})").alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for page in pages.toLocalIterator():
        marks[page["page"] * PAGE // 8:][:PAGE // 8] = np.frombuffer(page["bits"], np.uint8)
    return marks


def ngram_counts(docs: DataFrame, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n``: how often each phrase of 1 to 4 words occurs, if it does so
    at least ``least`` times.  ``size`` 0 counts all words of the language."""
    source = docs.select(F.coalesce(col(lang).cast("string"), F.lit("und")).alias("lang"), col(text).cast("binary"))
    context = docs.sparkSession.sparkContext
    pairs = context.broadcast(frequent_marks(map_batches(source, count_pairs, "hash bigint, n bigint"), least))

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in spans(batches):
            *_, counts, hashed = triples_of(numbers, hashes(lang, words), pairs.value)
            yield counts_of(hashed, counts)

    triples = context.broadcast(frequent_marks(map_batches(source, count_triples, "hash bigint, n bigint"), least))

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in spans(batches):
            of_word = hashes(lang, words)
            joined, own, known, _, hashed = triples_of(numbers, of_word, pairs.value)
            tripled = places(own, known[marked(triples.value, hashed)])[1] & joined[:-1] & joined[1:]
            windows, counts = windows_of(numbers, joined, tripled)
            # Windows of a rare word count for the language only, so they are one.
            lone = (windows[:, 1] == 0) & ~marked(pairs.value, of_word)[windows[:, 0]]
            windows = np.concatenate([windows[~lone], np.zeros((1, LONGEST), np.uint64)])
            counts = np.append(counts[~lone], counts[lone].sum())
            texts = pa.array([None, *list(words)[1:]], pa.binary())
            columns = [texts.take(pa.array(column)).cast(pa.string()) for column in windows.T]
            for start in range(0, len(counts), 100_000):
                part = [c.slice(start, 100_000) for c in [*columns, pa.array(counts)]]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part[0]), pa.string()), *part],
                                                 names=["lang", *lead, "n"])

    lead = [f"w{i}" for i in range(1, LONGEST + 1)]
    windows = map_batches(source, count_windows, f"lang string, {', '.join(f'{w} string' for w in lead)}, n bigint")
    # A padded window has no phrase longer than its words: the sums of longer prefixes repeat shorter ones.
    rolled = windows.rollup("lang", *lead).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    words = sum((F.col(w).isNotNull().cast("int") for w in lead), F.lit(0))
    return (rolled.withColumn("size", LONGEST - F.bit_count("rolled")).where(F.col("size") == words)
            .where((F.col("size") == 0) | (F.col("n") >= least))
            .select("lang", "size", F.concat_ws(" ", *lead).alias("phrase"), "n"))


def exact(number: Column | str) -> Column:
    """A whole number with room for products beyond 64 bits."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)")


def phrase_part(start: int | Column, words: int | Column) -> Column:
    return F.array_join(F.slice("words", start, words), " ")


def collocations(docs: DataFrame, least: int = 30, first: int = 2000, scale: int = 2_000_000,
                 covered: int = 80, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``first`` phrases of each language whose words belong together most.

    Phrases are 2 to 4 words within a piece of text (between marks of punctuation and
    line breaks), with A-Z in lower case, that occur ``least`` times or more.  Columns:
    ``lang``, ``rank`` (from 1), ``phrase``, ``a`` its count, ``l`` and ``r`` the counts of its two parts, ``n``
    all words of the language and ``score``, ``scale`` * a / (l + r) rounded down.  Of all ways to cut a
    phrase in two, the one with the lowest score counts, and of equal ones the first.
    A phrase is left out if a longer one that holds it occurs at least ``covered`` percent as
    often.  Order: score and count descending, then the phrase by its bytes.

    A NULL language counts as ``und``, a NULL text as empty.  Repeated rows count each time;
    texts are read whole, whatever their length.  An empty table gives an empty result.
    """
    grams = stored(ngram_counts(docs, least, lang, text), "phrase-counts")
    words = F.split("phrase", " ").alias("words")
    phrases = grams.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), words)

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: phrase_part(i, m))))
    longest = (phrases.where("size > 2").select("lang", "a", F.explode(F.array_distinct(inner)).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    own = phrases.join(longest, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (exact("within") * 100 < exact("a") * covered))

    part = grams.where("size >= 1").select("lang", F.col("phrase").alias("part"), "n")
    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", phrase_part(1, F.col("k")).alias("head"),
                       phrase_part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "head", "n": "l"}), ["lang", "head"])
            .join(part.withColumnsRenamed({"part": "rest", "n": "r"}), ["lang", "rest"]))
    score = F.call_function("div", exact("a") * scale, exact("l") + exact("r"))
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    total = grams.where("size = 0").select("lang", "n")
    return top.join(total, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
