"""Passages that repeat across texts, also with a few changed words.

Two passages of fifty words match where their aligned five-word runs have a Jaccard
similarity of 0.8. So either forty-five successive words are equal, or all but one,
and twenty-five equal words stand on one side of that. Matching passages thus share
any mark that is chosen from twenty-five words by these alone: the stretch of thirteen
words with the least hash. Shared passages stand anywhere in a text, so marks don't
depend on line breaks.

Each text is compared with the first one that has a mark of it. Texts that don't match
that one there meet by equal stretches of forty-five words, or by equal words around a
changed one. All texts of such a group match, so no group is compared pair by pair.
Matches that overlap are one passage, and passages linked by matches, directly or not,
form a cluster, of which one stays and the others can go.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.centres import beside_centres
from nightledger.llm.words import LETTERS, Stretches, Words, mix, pieces, shingles
from nightledger.operators.graph import component_labels
from nightledger.session import new_work_dir

RUN_WORDS = 5
#: Words in the shortest passage that is reported.
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Runs in such a passage, and how many of them must be equal: with k equal ones of n, the similarity is k / (2n - k).
WIDTH = PASSAGE_WORDS - RUN_WORDS + 1
ENOUGH = math.ceil(2 * WIDTH * SIMILARITY / (1 + SIMILARITY) - 1e-9)
#: The others part the equal runs into this many stretches at most, the longest of which has this many runs at least.
GAPS = WIDTH - ENOUGH + 1
ANCHOR = math.ceil(ENOUGH / GAPS)
#: Successive words that are equal in matching passages, unless one word within is changed; others may differ at the ends.
CORE = ENOUGH + RUN_WORDS - 1
ENDS = PASSAGE_WORDS - CORE
#: Equal words on the longer side of a changed one, and those of them that make a mark.
SIDE = PASSAGE_WORDS // 2
MARK_WORDS = 13
#: Tells changed words after a stretch from those before it.
AFTER = np.uint64(0x5851F42D4C957F2D)
#: Pairs of equal stretches that are held at once, about.
PAIRS = 1 << 21


def _marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, mark, its first word) of some texts: of each twenty-five successive words, the least stretch.

    A mark that stays the least, as in repeated lines, is given once.
    """
    n, size = len(words.start) - SIDE + 1, SIDE - MARK_WORDS + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    stretches = Stretches(words)(np.arange(n + size - 1), MARK_WORDS)
    least, width = stretches, 1
    while width * 2 <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[size - width :][:n])
    text = words.text_of
    inside = np.flatnonzero(text[:n] == text[SIDE - 1 :])
    least, text = least[inside], text[inside]
    new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))[: len(least)])
    first = inside[new]
    return text[new], least[new], first + np.argmin(stretches[first[:, None] + np.arange(size)], axis=1)


def _of_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Values told apart by their text."""
    return values ^ mix(text.astype(np.uint64) + np.uint64(1))


def _within(words: Words, size: int) -> np.ndarray:
    """Where stretches of ``size`` words begin that lie within a text."""
    text = words.text_of
    return np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1 :])


def _wanted_marks(words: Words, stretches: Stretches, text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where wanted marks of their text begin."""
    at = _within(words, MARK_WORDS)
    return at[np.isin(_of_text(stretches(at, MARK_WORDS), words.text_of[at]), _of_text(wanted, text))]


def _surroundings(words: Words, text: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, mark, hash of all passages of fifty words that hold it) for wanted marks of their text."""
    stretches = Stretches(words)
    at = _wanted_marks(words, stretches, text, wanted)
    of = words.text_of[at]
    begin = np.maximum(words.first[of], at + MARK_WORDS - PASSAGE_WORDS)
    size = np.minimum(words.first[of + 1], at + PASSAGE_WORDS) - begin
    room = size >= PASSAGE_WORDS
    return of[room], stretches(at[room], MARK_WORDS), stretches(begin[room], size[room])


def _beside_changes(words: Words, stretches: Stretches, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, hash) of words that can be changed ones: after and then before twenty-five words from ``side`` on, with five on the other side."""
    text = words.text_of[side]
    for tag, changed, other in ((AFTER, side + SIDE, side + SIDE + 1), (np.uint64(0), side - 1, side - 1 - RUN_WORDS)):
        room = (other >= words.first[text]) & (other + RUN_WORDS <= words.first[text + 1])
        yield changed[room], mix(stretches(side[room], SIDE)) ^ stretches(other[room], RUN_WORDS) ^ tag


def _equal_stretches(words: Words, text: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, word, is at an end) of stretches that hold a wanted mark of their text.

    Those of forty-five words have no ``word`` (0). Texts that share one match, but where
    it begins one text and ends the other there may be no room for fifty words, so these
    are also told apart by the words to be added before. The others stand around
    ``word``, which can be a changed one: twenty-five words on one side of it and five on the other.
    """
    stretches, of, first = Stretches(words), words.text_of, words.first
    held = np.zeros(len(of) + 1, np.int64)
    held[_wanted_marks(words, stretches, text, wanted) + 1] = 1
    held = np.cumsum(held)
    holding = lambda size: (lambda x: x[held[x + size - MARK_WORDS + 1] > held[x]])(_within(words, size))

    core = holding(CORE)
    before, after = core - first[of[core]], first[of[core] + 1] - core - CORE
    core, before, after = (x[before + after >= ENDS] for x in (core, before, after))
    hashes, end = stretches(core, CORE), np.minimum(before, after) < ENDS
    found = [(of[core], hashes, np.zeros(len(core), np.uint64), end)]
    for k in range(ENDS + 1):
        room = end & (before >= k) & (after >= ENDS - k)
        found.append((of[core[room]], mix(hashes[room] + np.uint64(k + 1)), np.zeros(room.sum(), np.uint64), end[room]))
    hashes_of_words = words.hashes()
    for changed, around in _beside_changes(words, stretches, holding(SIDE)):
        found.append((of[changed], around, hashes_of_words[changed] | np.uint64(1), np.zeros(len(changed), bool)))
    of, hashes, word, end = (np.concatenate(x) for x in zip(*found))
    _, some = np.unique(_of_text(hashes, of) ^ mix(word), return_index=True)
    return of[some], hashes[some], word[some], end[some]


def _around_changes(words: Words, text: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the passages of fifty words but for one, around which wanted words of their text stand."""
    stretches, of, first = Stretches(words), words.text_of, words.first
    wanted, found = _of_text(wanted, text), [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    lengths = range(SIDE, PASSAGE_WORDS - RUN_WORDS), range(RUN_WORDS, SIDE)
    for (changed, around), lengths_before in zip(_beside_changes(words, stretches, _within(words, SIDE)), lengths):
        changed = changed[np.isin(_of_text(around, of[changed]), wanted)]
        for before in lengths_before:
            at = changed[(changed - before >= first[of[changed]]) & (changed - before + PASSAGE_WORDS <= first[of[changed] + 1])]
            found.append((of[at], mix(stretches(at - before, before)) ^ stretches(at + 1, PASSAGE_WORDS - 1 - before)))
    of, hashes = (np.concatenate(x) for x in zip(*found))
    _, some = np.unique(_of_text(hashes, of), return_index=True)
    return of[some], hashes[some]


def _joined(runs: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` successive runs."""
    n, width = max(0, len(runs) - size + 1), 1
    while width * 2 <= size:
        runs = mix(runs[:-width]) ^ runs[width:]
        width *= 2
    return mix(runs[:n]) ^ runs[size - width : size - width + n]


class Passages:
    """A text's runs of five words, and where to look for passages of it in other texts.

    ``first`` is, for each passage of fifty words, the first one with the same words.
    Only these are looked for, so a line that fills a text costs no more than a few.
    """

    def __init__(self, runs: np.ndarray):
        self.runs = runs
        _, first, same = np.unique(_joined(runs, WIDTH), return_index=True, return_inverse=True)
        self.first = first[same]
        edges = np.zeros(len(runs) + 1, np.int64)
        edges[first] += 1
        edges[first + WIDTH - ANCHOR + 1] -= 1
        self.at = np.flatnonzero(np.cumsum(edges))
        self.anchors = _joined(runs, ANCHOR)[self.at]

    @cached_property
    def by_anchor(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.anchors, kind="stable")
        return self.anchors[order], self.at[order]


def _matching(known: Passages, own: Passages, start: np.ndarray, length: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Rows as of :func:`_aligned`, for passages within stretches of ``own``."""
    of = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(of)) + np.repeat(start - np.cumsum(length) + length, length)
    equal = np.append(0, np.cumsum(own.runs[at] == known.runs[at + shift[of]]))
    good = np.flatnonzero((equal[WIDTH:] - equal[:-WIDTH] >= ENOUGH) & (of[: max(0, len(of) - WIDTH + 1)] == of[WIDTH - 1 :]))
    new = np.append(True, np.diff(good) > 1)[: len(good)]
    last = np.append(new[1:], True)[: len(good)]
    return np.stack([at[good[new]], at[good[last]], shift[of[good[new]]]], axis=1)


def _aligned(known: Passages, own: Passages) -> Iterator[np.ndarray]:
    """Rows (first, last, shift) of successive passages of ``own`` that match those ``shift`` words further on in ``known``."""
    anchors, places = known.by_anchor
    low = np.searchsorted(anchors, own.anchors)
    n = np.searchsorted(anchors, own.anchors, "right") - low
    there = np.flatnonzero(n)
    low, n, at = low[there], n[there], own.at[there]
    stride = len(own.runs) + WIDTH + 1
    for a, b in _blocks(n):
        b = np.searchsorted(at, at[b - 1] + WIDTH)  # passages that begin in this block end in it
        count = n[a:b]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        here = np.repeat(at[a:b], count)
        pairs = np.sort((places[np.repeat(low[a:b], count) + nth] - here + len(own.runs)) * stride + here)
        breaks = np.flatnonzero(np.diff(pairs) > WIDTH) + 1
        begin, end = np.append(0, breaks), np.append(breaks, len(pairs))
        many = end - begin >= ENOUGH - (ANCHOR - 1) * GAPS
        x, y = pairs[begin[many]], pairs[end[many] - 1]
        shift = x // stride - len(own.runs)
        start = np.maximum(np.maximum(0, -shift), x % stride - WIDTH)
        length = np.maximum(0, np.minimum(np.minimum(len(own.runs), len(known.runs) - shift), y % stride + ANCHOR + WIDTH) - start)
        for c, d in _blocks(length):
            yield _matching(known, own, start[c:d], length[c:d], shift[c:d])


def _blocks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of successive items whose sizes add up to about PAIRS."""
    if len(sizes):
        edges = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1
        yield from zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)])


def matches(known: Passages, own: Passages) -> list[tuple[int, int, int, int]]:
    """(first word, end word, first word in ``known``, end word in ``known``) of passages that match.

    Matching passages that overlap are one, and each is linked with all that it matches, directly or by others.
    """
    direct = np.concatenate([np.empty((0, 3), np.int64), *_aligned(known, own)])
    if not len(direct):
        return []
    sides = own, known
    # For each passage of fifty words, one of the other text that matches it.
    partner = [np.full(len(x.first), -1) for x in sides]
    first, count, shift = direct[:, 0], direct[:, 1] - direct[:, 0] + 1, direct[:, 2]
    for a, b in _blocks(count):
        here = np.arange(count[a:b].sum()) + np.repeat(first[a:b] - np.cumsum(count[a:b]) + count[a:b], count[a:b])
        there = here + np.repeat(shift[a:b], count[a:b])
        partner[0][here], partner[1][there] = there, here
    partner = [np.where(x < 0, x[side.first], x) for x, side in zip(partner, sides)]
    good = [np.flatnonzero(x >= 0) for x in partner]
    breaks = [np.flatnonzero(np.diff(x) >= PASSAGE_WORDS) for x in good]
    begin = [x[np.append(0, y + 1)] for x, y in zip(good, breaks)]
    end = [x[np.append(y, len(x) - 1)] + PASSAGE_WORDS for x, y in zip(good, breaks)]
    mine = np.concatenate([direct[:, 0], good[0], partner[1][good[1]]])
    other = np.concatenate([direct[:, 0] + direct[:, 2], partner[0][good[0]], good[1]])
    links = np.unique(np.stack([np.searchsorted(x, y, "right") - 1 for x, y in zip(begin, (mine, other))]), axis=1)
    return [(int(begin[0][a]), int(end[0][a]), int(begin[1][b]), int(end[1][b])) for a, b in links.T.tolist()]


def repeated_passages(docs: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """A row for each passage that other texts have too: where it is, its cluster, and whether it stays.

    ``start`` and ``end`` count characters. ``cluster`` is the key and start of the
    cluster's first passage, which stays. Texts without repeated passages have no
    row, as null, empty and short ones. Rows with equal keys count as one text, and
    rows without a key are left out.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "passages")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text")).where(F.col("key").isNotNull())
    kind = rows.schema["key"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"), LETTERS)
                text, marks, at = _marks(words)
                characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
                place = characters[words.start[at]] - characters[words.text_at[text]]
                yield pa.RecordBatch.from_arrays([piece.column("key").take(pa.array(text)), pa.array(marks.view(np.int64)), pa.array(place)], ["key", "mark", "place"])

    marks = kept(rows.mapInArrow(mark, f"key {kind}, mark long, place long"), "marks")
    groups = marks.groupBy("mark").agg(F.min("key").alias("centre"), F.max("key").alias("last")).where("centre != last").select("mark", "centre")
    members = kept(marks.join(groups, "mark").where("key != centre"), "members")
    pairs = members.select(F.col("key").alias("member"), "centre").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, known, places = None, None, None
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"), LETTERS)
                hashes = words.hashes()
                characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
                found = []
                for k, (centre, part, place, member) in enumerate(zip(*(piece.column(x).to_pylist() for x in ("centre", "part", "place", "key")))):
                    own = slice(words.first[k], words.first[k + 1])
                    runs, _ = shingles(hashes[own], np.array([0, words.count[k]]), RUN_WORDS)
                    begin = characters[words.text_at[k]]
                    spans = characters[words.start[own]] - begin, characters[words.end[own]] - begin
                    if len(runs) < WIDTH:
                        continue
                    if place == 0:
                        at, known, places = (centre, part), Passages(runs), spans
                    elif at == (centre, part):
                        for a, b, c, d in matches(known, Passages(runs)):
                            found.append((member, int(spans[0][a]), int(spans[1][b - 1]), centre, int(places[0][c]), int(places[1][d - 1])))
                columns = [*zip(*found)] or [()] * 6
                types = (piece.schema.field("key").type, pa.int64(), pa.int64()) * 2
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["key", "start", "end", "other", "other_start", "other_end"])

    def compared(pairs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
        return kept(beside_centres(pairs, texts, "key", "text").mapInArrow(compare, f"key {kind}, start long, end long, other {kind}, other_start long, other_end long"), name)

    links = compared(pairs, rows, "links")

    # The first text with a mark may hold too little of a passage that others share. Where one of them isn't linked with it at the
    # mark, texts meet by equal stretches around the mark.
    at_place = links.select(F.col("key").alias("linked"), F.col("other").alias("with"), F.col("start").alias("from"), F.col("end").alias("to"))
    alone = members.join(at_place, (F.col("key") == F.col("linked")) & (F.col("centre") == F.col("with")) & F.col("place").between(F.col("from"), F.col("to") - 1), "left_anti")
    several = members.groupBy("mark").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most").select("mark")
    left = members.join(alone.select("mark").distinct().join(several, "mark"), "mark").groupBy("key").agg(F.collect_set("mark").alias("wanted"))
    texts = kept(rows.join(left.hint("merge"), "key"), "texts")

    def found_by(find: Callable[..., tuple[np.ndarray, ...]], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, "text"):
                    wanted = piece.column("wanted")
                    text = np.repeat(np.arange(len(wanted)), np.asarray(wanted.value_lengths()))
                    text, *values = find(Words(piece.column("text"), LETTERS), text, np.asarray(wanted.flatten()).view(np.uint64))
                    values = [pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in values]
                    yield pa.RecordBatch.from_arrays([piece.column("key").take(pa.array(text)), *values], ["key", *names])

        return run

    # Texts with equal words all around a mark match, and one of them stands for them in the search for others.
    around = kept(texts.mapInArrow(found_by(_surroundings, ["mark", "around"]), f"key {kind}, mark long, around long"), "around")
    same = around.groupBy("mark", "around").agg(F.min("key").alias("centre"))
    equal_around = around.join(same, ["mark", "around"]).where("key != centre").select(F.col("key").alias("member"), "centre")
    wanted = same.groupBy(F.col("centre").alias("key")).agg(F.collect_set("mark").alias("wanted"))
    texts_alone = texts.drop("wanted")
    stretches = kept(texts_alone.join(wanted.hint("merge"), "key").mapInArrow(found_by(_equal_stretches, ["stretch", "word", "at_end"]), f"key {kind}, stretch long, word long, at_end boolean"), "stretches")
    # Only where different words stand between equal ones can there be a changed one.
    beside = stretches.where("word != 0")
    parting = beside.groupBy("stretch").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("key", "word") for f in (F.min, F.max)))
    parting = beside.join(parting.where("min_key != max_key AND min_word != max_word").select("stretch"), "stretch")
    wanted = parting.groupBy("key").agg(F.collect_set("stretch").alias("wanted"))
    changed = texts_alone.join(wanted.hint("merge"), "key").mapInArrow(found_by(_around_changes, ["stretch"]), f"key {kind}, stretch long")
    equal = stretches.where("word = 0").select("key", "stretch", "at_end").union(kept(changed, "changed").withColumn("at_end", F.lit(False)))
    # A text with room on both sides of a stretch matches all others that have it.
    first = equal.groupBy("stretch").agg(F.min(F.when(~F.col("at_end"), F.col("key"))).alias("roomy"), F.min("key").alias("least"), F.max("key").alias("most"))
    first = first.where("least != most").select("stretch", F.coalesce("roomy", "least").alias("centre"))
    more = equal.join(first, "stretch").where("key != centre").select(F.col("key").alias("member"), "centre").union(equal_around).distinct()
    more = kept(more.join(pairs, ["member", "centre"], "left_anti"), "more_pairs")
    links = links.union(compared(more, texts, "more_links"))

    # Spans of a text that overlap are one passage.
    spans = links.select("key", "start", "end").union(links.select("other", "other_start", "other_end")).groupBy("key", "start").agg(F.max("end").alias("end"))
    by_start = Window.partitionBy("key").orderBy("start")
    begins = F.coalesce(F.col("start") > F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = spans.withColumn("begins", begins).withColumn("number", F.sum(F.col("begins").cast("int")).over(by_start))
    first = F.min("start").over(Window.partitionBy("key", "number"))
    placed = kept(numbered.select("key", "start", "end", first.alias("passage")), "spans")

    own = placed.select("key", "start", F.struct("key", F.col("passage").alias("start")).alias("a"))
    other = placed.select(F.col("key").alias("other"), F.col("start").alias("other_start"), F.struct("key", F.col("passage").alias("start")).alias("b"))
    edges = links.select("key", "start", "other", "other_start").distinct().join(own, ["key", "start"]).join(other, ["other", "other_start"]).select("a", "b")
    labels = component_labels(edges, "a", "b")
    passages = placed.groupBy("key", F.col("passage").alias("start")).agg(F.max("end").alias("end")).withColumn("node", F.struct("key", "start"))
    return passages.join(labels, "node", "left").select(
        F.col("key").alias(key), "start", "end", F.coalesce("label", "node").alias("cluster"), F.col("label").isNull().alias("stays"))
