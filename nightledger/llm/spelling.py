"""Groups spelling variants of the words of a corpus.

Two words are near if one edit apart: a letter inserted, deleted or replaced. A
rare word with a near word that is far more frequent is taken for a variant of
it, which finds typing errors and errors of text recognition without a lexicon.

All edits of all words would be far too many to join with the vocabulary. So
they are made and probed in memory: a task holds Bloom filters of the
vocabulary, one for each length, in which a word sets bits of a single block.
Edits that pass, nearly all of them words, are joined with the vocabulary, which
removes the false ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.words import SPACED, hash_runs, mix, pieces
from nightledger.session import new_work_dir

#: Words are runs of the letters of western European languages. Only A-Z are lower-cased.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
LEAST_LETTERS, LEAST_COUNT, TIMES = 7, 2, 10
#: Words in the filters at once, at about four bytes a word. A larger vocabulary is probed slice by slice.
SLICE_WORDS = 1 << 24
#: Edits made at once.
EDITS = 1 << 21
PIECE_BYTES = 12 << 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_VALUES = np.random.default_rng(61_803).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xBF58476D1CE4E5B9


def _piece_counts(texts: pa.Array, least: int) -> tuple[list[bytes], np.ndarray]:
    """Different words of at least so many letters in some texts, and how often each occurs."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, buffer = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if at[-1] == at[0]:
        return [], np.empty(0, np.int64)
    data = _FOLD[np.frombuffer(buffer, np.uint8)[at[0] : at[-1]]]
    lead = data == 0xC3  # the first byte of U+00C0 to U+00FF
    inside = _ASCII_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    data[~inside] = 32
    edge = np.append(inside, False) & ~np.append(False, inside)
    stop = np.append(False, inside) & ~np.append(inside, False)
    joints = (at - at[0])[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    touching = joints[inside[joints] & inside[joints - 1]]
    edge[touching] = stop[touching] = True
    start, end = np.flatnonzero(edge), np.flatnonzero(stop)
    if not len(start):
        return [], np.empty(0, np.int64)
    leads = np.append(0, np.cumsum(lead))
    long = np.flatnonzero(end - start - leads[end] + leads[start] >= least)
    _, shown, count = np.unique(hash_runs(data, start, SPACED.values)[long], return_index=True, return_counts=True)
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(start[long[shown]].tolist(), end[long[shown]].tolist())], count


def word_counts(docs: DataFrame, column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for all words of the texts with enough letters and occurrences; nulls have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                words, count = _piece_counts(piece.column("text"), least_letters)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(count, pa.int64())], ["word", "n"])

    parts = docs.select(F.col(column).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class _Powers:
    def __init__(self, size: int):
        self.up = np.full(size + 1, _BASE, np.uint64)
        self.up[0] = 1
        self.up = np.cumprod(self.up, dtype=np.uint64)
        self.inverse = np.uint64(pow(_BASE, -1, 1 << 64))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, letters) of words of one length each; letters are code points, a row for each word."""
    texts = words.to_pylist()
    size = np.array([len(x) for x in texts], np.int64)
    for length in np.unique(size).tolist():
        rows = np.flatnonzero(size == length)
        step = max(1, EDITS // (length * len(LETTERS)))
        for k in range(0, len(rows), step):
            some = rows[k : k + step]
            yield some, np.frombuffer("".join(texts[i] for i in some.tolist()).encode("latin-1"), np.uint8).reshape(len(some), length)


class Filters:
    """Blocked Bloom filters for words of each length, in one array of 64-bit blocks."""

    def __init__(self, count_of_length: dict[int, int]):
        self.lengths = np.array(sorted(count_of_length), np.int64)
        self.blocks = np.array([count_of_length[k] // 2 + 1 for k in self.lengths.tolist()], np.int64)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(0, np.uint64)

    def slots(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length, given by hashes, the block and the bits in it."""
        k = int(np.searchsorted(self.lengths, length))
        drawn = mix(hashes)
        slot = ((drawn >> np.uint64(32)) * np.uint64(self.blocks[k]) >> np.uint64(32)).astype(np.int64) + self.first[k]
        bits = np.uint64(1) << (drawn & np.uint64(63))
        for shift in (6, 12, 18, 24):
            bits |= np.uint64(1) << (drawn >> np.uint64(shift) & np.uint64(63))
        return slot, bits

    def passes(self, hashes: np.ndarray, length: int) -> np.ndarray:
        k = int(np.searchsorted(self.lengths, length))
        if k == len(self.lengths) or self.lengths[k] != length:
            return np.zeros(hashes.shape, bool)
        slot, bits = self.slots(hashes, length)
        return self.bits[slot] & bits == bits


def _word_hashes(letters: np.ndarray, powers: _Powers) -> np.ndarray:
    return (_VALUES[letters] * powers.up[: letters.shape[1]]).sum(axis=1, dtype=np.uint64)


def _passing_edits(letters: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Rows, and an edit of each that passes the filters.

    A pair of near words is found from one side: from the longer one, or from
    the one whose letter comes first.
    """
    length = letters.shape[1]
    powers = _Powers(length)
    terms = _VALUES[letters] * powers.up[:length]
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = upto[:, -1:]
    shorter = upto - terms + (whole - upto) * powers.inverse
    found = filters.passes(shorter, length - 1)
    found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # deleting either of two equal letters gives the same word
    row, place = np.nonzero(found)
    yield row, [np.delete(letters[r], k).tobytes().decode("latin-1") for r, k in zip(row.tolist(), place.tolist())]
    new = np.array(LETTERS, np.uint8)
    other = whole[:, :, None] + (_VALUES[new] - _VALUES[letters][:, :, None]) * powers.up[:length][None, :, None]
    row, place, which = np.nonzero(filters.passes(other, length) & (new > letters[:, :, None]))
    edited = letters[row]
    edited[np.arange(len(row)), place] = new[which]
    yield row, [x.tobytes().decode("latin-1") for x in edited]


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of near words, each once.

    ``vocabulary`` holds different words of the letters above, with their counts ``n``.
    The filters of a slice of the vocabulary are built by Spark and sent to all
    tasks; they take 64 MB at most, and every word is probed against every slice.
    """
    spark = vocabulary.sparkSession
    total = vocabulary.count()
    slices = -(-total // SLICE_WORDS) or 1
    found = None
    for k in range(slices):
        part = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(slices)) == k)
        sizes = {r[0]: r[1] for r in part.groupBy(F.length("word")).count().collect()}
        filters = Filters(sizes)

        def fill(batches: Iterator[pa.RecordBatch], filters: Filters = filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, letters in _by_length(batch.column(0)):
                    slot, bits = filters.slots(_word_hashes(letters, _Powers(letters.shape[1])), letters.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(bits.view(np.int64))], ["slot", "bits"])

        blocks = part.select("word").mapInArrow(fill, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        filters.bits = np.zeros(int(filters.blocks.sum()), np.uint64)
        filters.bits[blocks.column("slot").to_numpy()] = blocks.column("bits").to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(filters)

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, letters in _by_length(batch.column("word")):
                    for row, edits in _passing_edits(letters, shared.value):
                        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows[row])).columns, pa.array(edits, pa.string())], ["word", "n", "near"])

        edits = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        pairs = edits.join(part.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")
        found = pairs if found is None else found.unionByName(pairs)
    return found


def spelling_forms(docs: DataFrame, column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts with enough letters and occurrences.

    ``n_near`` counts a word's near words. ``form`` is the most frequent of them,
    of equals the first in the order of code points, if it is at least ``times``
    as frequent as the word, and null otherwise. ``root`` is where forms lead in
    the end. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vocabulary = stored(word_counts(docs, column, least_letters, least_count), "vocabulary")
    both = F.explode(F.array(
        F.struct(F.col("word").alias("word"), F.col("near").alias("near"), F.col("near_n").alias("near_n")),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")
    best = near_pairs(vocabulary).select(both).select("pair.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= times * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n")), "words")
    # Counts grow by ``times`` from form to form, which bounds the chains. Each turn doubles the steps taken.
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most / least_count) / math.log(times))) if most > least_count else 1
    for turn in range(math.ceil(math.log2(steps)) + 1 if steps > 1 else 0):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"links-{turn}")
    return words.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
