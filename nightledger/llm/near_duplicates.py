"""Near-duplicate texts by weighted MinHash over multisets of word runs.

A text is the multiset of its runs of five words. For each run, Poisson processes
over its weight scatter points in time and over the places of a signature, and
each place keeps its earliest point. The weight axis is cut into blocks of
doubling width with a process each, so a run that occurs a thousand times costs
ten processes, and two texts agree in a place with exactly their weighted Jaccard
similarity. Most processes stop at once, when no place can get an earlier point.

Texts that agree in all places of a band are candidates. Equal texts are folded
into one first. In each group of candidates, all are compared with the text that
collides most, which links most groups of copies at once. Where a group still falls
into several classes, all its texts of different classes are compared, in blocks
against blocks. Every link is verified on the multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.centres import beside_centres
from nightledger.llm.words import LETTERS, Words, mix, pieces, shingles
from nightledger.operators.graph import component_labels
from nightledger.session import new_work_dir

RUN_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, a pair shares one of 16 bands of 4 places with a chance of 0.9998.
BANDS, ROWS = 16, 4
#: Texts, and runs of words, in one of the two blocks that a task compares, about.
BLOCK_TEXTS, BLOCK_RUNS = 300, 1_000_000
#: Columns of the table of texts and runs that are multiplied at once.
TABLE_RUNS = 4096


def multisets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's number, the run and its count, for each different run of five words of each text.

    A text of fewer words, but not none, has one run with all of them.
    """
    words = Words(texts, LETTERS)
    hashes = words.hashes()
    runs, at = shingles(hashes, words.first, RUN_WORDS)
    text = words.text_of[at]
    short = np.flatnonzero((words.count > 0) & (words.count < RUN_WORDS))
    if len(short):
        whole = [mix(np.array([hash(tuple(hashes[words.first[k] : words.first[k + 1]].tolist())) & (2**63 - 1)], np.uint64))[0] for k in short]
        runs, text = np.append(runs, np.array(whole, np.uint64)), np.append(text, short)
    _, at, count = np.unique(runs ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return text[at], runs[at], count


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(text: np.ndarray, runs: np.ndarray, count: np.ndarray, texts: int, places: int) -> np.ndarray:
    """A row of ``places`` times for each text; infinite for a text without runs."""
    blocks = np.ceil(np.log2(count)).astype(np.int64) + 1
    source = np.repeat(np.arange(len(runs)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block > 0, 2.0 ** (block - 1), 0)
    width = np.maximum(low, 1)
    share = np.minimum((count[source] - low) / width, 1)  # of the block that the weight reaches
    state = mix(runs[source] + block.astype(np.uint64))
    text, time = text[source], np.zeros(len(source))
    out = np.full(texts * places, np.inf)
    while len(state):
        state = mix(state + np.uint64(1))
        time = time - np.log(_uniform(state)) / (width * places)
        draw = mix(state ^ np.uint64(0x5851F42D4C957F2D))
        counts = _uniform(mix(draw)) < share
        np.minimum.at(out, text[counts] * places + (draw[counts] % np.uint64(places)).astype(np.int64), time[counts])
        going = time < out.reshape(texts, places).max(axis=1)[text]
        state, time, text, width, share = (x[going] for x in (state, time, text, width, share))
    return out.reshape(texts, places)


def sketch_texts(docs: DataFrame, key: str, column: str) -> DataFrame:
    """(key, copy, size, bands) for each text with words: ``copy`` is equal for equal multisets of ``size`` runs, ``bands`` are the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                n = piece.num_rows
                text, runs, count = multisets(piece.column("text"))
                signature = signatures(text, runs, count, n, BANDS * ROWS)
                copy = np.zeros(n, np.uint64)
                np.add.at(copy, text, mix(runs) * (2 * count.astype(np.uint64) + np.uint64(1)))
                size = np.bincount(text, count, n).astype(np.int64)
                bands = np.zeros((n, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + signature.view(np.uint64).reshape(n, BANDS, ROWS)[:, :, k])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                filled = np.flatnonzero(np.isfinite(signature[:, 0]))
                keys = pa.FixedSizeListArray.from_arrays(pa.array(bands[filled].view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([piece.column("key").take(pa.array(filled)), pa.array(copy[filled].view(np.int64)), pa.array(size[filled]), keys], ["key", "copy", "size", "bands"])

    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text")).where(F.col("key").isNotNull())
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, copy long, size long, bands array<long>")


def verified_links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The (member, centre) pairs whose multisets have the weighted Jaccard similarity or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, known = None, None
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, runs, count = multisets(piece.column("text"))
                order = np.argsort(text, kind="stable")
                runs, count = runs[order], count[order]
                first = np.searchsorted(text[order], np.arange(piece.num_rows + 1))
                good = []
                for k, (centre, part, place) in enumerate(zip(*(piece.column(x).to_pylist() for x in ("centre", "part", "place")))):
                    own = runs[first[k] : first[k + 1]], count[first[k] : first[k + 1]]
                    if place == 0:
                        at, known = (centre, part), own
                    elif at == (centre, part):
                        _, a, b = np.intersect1d(*(x[0] for x in (known, own)), assume_unique=True, return_indices=True)
                        both = int(np.minimum(known[1][a], own[1][b]).sum())
                        if both and both >= similarity * (int(known[1].sum()) + int(own[1].sum()) - both):
                            good.append(k)
                out = piece.take(pa.array(good, pa.int64()))
                yield pa.RecordBatch.from_arrays([out.column("key"), out.column("centre")], ["member", "centre"])

    kind = pairs.schema["centre"].dataType.simpleString()
    return beside_centres(pairs, texts, "key", "text").mapInArrow(run, f"member {kind}, centre {kind}")


def common_runs(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """How many runs each two texts have in common, counting repeats, and how many each has."""
    rows, runs, done = [], [], 0
    for chunk in texts.chunks:
        for piece in pieces(pa.record_batch([chunk], ["text"]), "text"):
            text, run, count = multisets(piece.column("text"))
            # The second occurrence of a run in a text is a run of its own, and so on.
            nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            rows.append(np.repeat(text, count) + done)
            runs.append(mix(np.repeat(run, count) + nth.astype(np.uint64)))
            done += piece.num_rows
    row, run = np.concatenate(rows), np.concatenate(runs)
    size = np.bincount(row, minlength=done)
    _, column, held = np.unique(run, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = row[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((done, done))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, TABLE_RUNS):
        part = slice(*np.searchsorted(column, (low, low + TABLE_RUNS)))
        table = np.zeros((done, TABLE_RUNS), np.float32)
        table[row[part], column[part] - low] = 1
        both += table @ table.T
    return both, size


def links_between_classes(near: np.ndarray, classes: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links in ``near`` to join all classes that it links, directly or not."""
    near = near | (classes[:, None] == classes[None, :])
    left, out = np.ones(len(near), bool), []
    for first in range(len(near)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            k = queue.pop()
            found = np.flatnonzero(near[k] & left)
            left[found] = False
            queue += found.tolist()
            out += [(k, x) for x in found.tolist() if classes[k] != classes[x]]
    return out


def links_within_groups(places: DataFrame, labels: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Verified (member, centre) pairs that join classes within the groups of ``places`` which fall into several.

    A group's largest class needs no comparison with itself. The other texts, in
    blocks, meet each other and the blocks of the largest class.
    """
    classed = places.join(labels.withColumnRenamed("node", "key"), "key", "left").select("band", "key", "size", F.coalesce("label", "key").alias("class"))
    sizes = classed.groupBy("band", "class").agg(F.count("*").alias("n"), F.sum("size").alias("runs"))
    blocks = lambda n, runs: F.ceil(F.greatest(n / BLOCK_TEXTS, runs / BLOCK_RUNS)).cast("int")
    largest = F.max_by(F.struct("class", "n", "runs"), F.struct("n", "class"))
    groups = sizes.groupBy("band").agg(F.count("*").alias("classes"), F.sum("n").alias("n"), F.sum("runs").alias("runs"), largest.alias("top")).where("classes > 1").select(
        "band", F.col("top.class").alias("main"), blocks(F.col("n") - F.col("top.n"), F.col("runs") - F.col("top.runs")).alias("others"), blocks(F.col("top.n"), F.col("top.runs")).alias("mains"))

    is_main, drawn = F.col("class") == F.col("main"), F.xxhash64("key", "band")
    own = F.when(is_main, F.col("others") + F.pmod(drawn, F.col("mains"))).otherwise(F.pmod(drawn, F.col("others"))).cast("int")
    met = F.sequence(F.lit(0), F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    cells = classed.join(groups, "band").select("band", "key", "class", own.alias("own"), F.explode(met).alias("met")).select(
        "band", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"), "key", "class")

    def compare(cell: pa.Table) -> pa.Table:
        both, size = common_runs(cell.column("text"))
        near = (both > 0) & (both >= similarity * (size[:, None] + size[None, :] - both))
        classes = np.asarray(cell.column("class").combine_chunks().dictionary_encode().indices)
        found = np.array(links_between_classes(near, classes), np.int64).reshape(-1, 2)
        keys = cell.column("key")
        return pa.table({"member": keys.take(pa.array(found[:, 0])), "centre": keys.take(pa.array(found[:, 1]))})

    kind = places.schema["key"].dataType.simpleString()
    return cells.join(texts, "key").groupBy("band", "a", "b").applyInArrow(compare, f"member {kind}, centre {kind}")


def duplicate_classes(docs: DataFrame, key: str = "doc_id", column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(key, class) for each text: the least key among those linked to it by near-duplicates.

    Texts are linked from ``similarity`` on, and links carry over. A text without
    words, as a null one, is alone in its class. Rows with equal keys count as one
    text, and rows without a key are left out.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near_duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = kept(sketch_texts(docs, key, column), "sketches")
    texts = sketches.groupBy("copy").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    places = texts.select("key", "size", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    places = places.join(shared, "band")
    weight = places.groupBy("key").agg(F.sum("n").alias("weight"))
    places = kept(places.join(weight, "key").select("band", "key", "size", "weight"), "places")

    best = places.groupBy("band").agg(F.max_by("key", F.struct("weight", "key")).alias("centre"))
    pairs = kept(places.join(best, "band").where("key != centre").select(F.col("key").alias("member"), "centre").distinct(), "pairs")
    # All comparisons read the few texts that share a band from here, and only this join moves all texts.
    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"))
    candidates = kept(rows.join(places.select("key").distinct().hint("merge"), "key", "left_semi"), "candidates")
    links = kept(verified_links(pairs, candidates, similarity), "links")
    labels = component_labels(links, "member", "centre")
    links = links.union(kept(links_within_groups(places, labels, candidates, similarity), "more_links"))

    copies = sketches.join(texts.select("copy", F.col("key").alias("first")), "copy").where("key != first").select("key", "first")
    labels = component_labels(links.select(F.col("member").alias("key"), F.col("centre").alias("first")).union(copies), "key", "first")
    keys = docs.select(F.col(key).alias("node")).where(F.col("node").isNotNull()).distinct()
    return keys.join(labels, "node", "left").select(F.col("node").alias(key), F.coalesce("label", "node").alias("class"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows that stand for their class of near-duplicates, with all their columns.

    Where keys are missing or repeat, rows are told apart by a number of their own,
    so every text counts and one of several equal rows stays. Texts without words stay.
    """
    rows, keys = docs.agg(F.count("*"), F.count_distinct(key)).first()
    spare = "_row"
    while spare in docs.columns:
        spare += "_"
    if rows != keys:
        path = f"{new_work_dir(docs.sparkSession, 'numbered')}/rows"
        docs.withColumn(spare, F.monotonically_increasing_id()).write.parquet(path)
        numbered = docs.sparkSession.read.parquet(path)
        return drop_near_duplicates(numbered, spare, column, similarity).drop(spare)
    gone = duplicate_classes(docs, key, column, similarity).where(F.col(key) != F.col("class")).select(F.col(key).alias(spare))
    # Keys that fit a broadcast today may not tomorrow, so the join is the same at every size.
    return docs.join(gone.hint("merge"), docs[key] == gone[spare], "left_anti")
