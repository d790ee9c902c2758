"""Benchmark decontamination with an Aho-Corasick automaton.

Test items and texts are normalised alike: A-Z become a-z, and words, the runs
of letters, digits and other non-ASCII characters, are joined by single spaces.
Every run of ten item words is a pattern. The automaton of all patterns reads a
text once, and each match is carried back to the words of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.words import LETTERS

WINDOW_WORDS = 10
#: Characters of items in one automaton, which takes some 500 times as many bytes; more items make more automata.
BLOCK_CHARS = 300_000

#: Lower-cases A-Z and blanks what is no part of a word; the length stays, and so do all offsets.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if LETTERS.is_word[b] else 32 for b in range(256))


def normalise(text: str | None) -> list[str]:
    """The text's words. Each character of a word stands for one byte of its UTF-8 form."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).decode("latin-1").split(" ")


def item_windows(text: str | None, window: int = WINDOW_WORDS) -> list[str]:
    """The patterns of an item: its runs of ``window`` words, or all its words if they are fewer."""
    words = [w for w in normalise(text) if w]
    return [" ".join(words[k : k + window]) for k in range(max(1, len(words) - window + 1))] if words else []


@lru_cache(4)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int) -> ahocorasick.Automaton:
    patterns: dict[str, set[str | None]] = {}
    for name, text in items:
        for pattern in item_windows(text, window):
            patterns.setdefault(f" {pattern} ", set()).add(name)
    machine = ahocorasick.Automaton()
    for pattern, names in patterns.items():
        machine.add_word(pattern, (pattern.count(" ") - 1, frozenset(names)))
    if patterns:
        machine.make_automaton()
    return machine


def find_items(text: str | None, items: tuple[tuple[str | None, str], ...], window: int = WINDOW_WORDS) -> tuple[int, list[tuple[int, int, str | None]]]:
    """The number of words, and (first word, end word, item) for each match, in one pass over the text."""
    words = [w for w in normalise(text) if w]
    machine = _automaton(items, window)
    if not words or not len(machine):
        return len(words), []
    line = f" {' '.join(words)} "
    found = [(end, size, names) for end, (size, names) in machine.iter(line)]
    if not found:
        return len(words), []
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    upto = np.searchsorted(gaps, [end for end, _, _ in found]).tolist()
    return len(words), [(end - size, end, name) for end, (_, size, names) in zip(upto, found) for name in names]


def character_spans(text: str, spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans of a text's words as spans of its characters."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate(([False], LETTERS.is_word[data], [False]))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return [{"start": int(characters[starts[x["start"]]]), "end": int(characters[ends[x["end"] - 1]])} for x in spans]


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for x in sorted(spans, key=lambda x: x["start"]):
        if out and x["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(x["end"], out[-1]["end"])
        else:
            out.append(dict(x))
    return out


def _blocks(items: DataFrame, item_key: str, column: str, limit: int) -> list[tuple[tuple[str | None, str], ...]]:
    """The items in blocks of at most ``limit`` characters, or of one item."""
    blocks, size = [[]], 0
    rows = items.select(F.col(item_key).cast("string"), F.col(column).cast("string")).where(F.col(column).isNotNull()).distinct()
    for name, text in rows.toLocalIterator():
        if blocks[-1] and size + len(text) > limit:
            blocks.append([])
            size = 0
        blocks[-1].append((name, text))
        size += len(text)
    return [tuple(sorted(block, key=lambda x: (x[0] or "", x[1]))) for block in blocks]


def mark_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", column: str = "text", item_key: str = "item_id",
                       item_column: str = "text", window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per text: the words, those within test items, the items found, and the character spans of the hits.

    The test items are the stated query set. They are read in blocks of bounded
    size, each with an automaton of its own, and every text meets every block.
    A null text or item has no words. Repeated items count once, and an item
    without an id marks words but isn't named.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"),
                       F.expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)").alias("hits"),
                       F.expr("CAST(array() AS array<string>)").alias("items"))
    kind = rows.schema["key"].dataType.simpleString()
    spans = "array<struct<start: bigint, end: bigint>>"
    blocks = _blocks(items, item_key, item_column, block_chars)
    for k, block in enumerate(blocks):
        shared, last = docs.sparkSession.sparkContext.broadcast(block), k == len(blocks) - 1

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, hits, names = (batch.column(x).to_pylist() for x in ("text", "hits", "items"))
                sizes = []
                for i, text in enumerate(texts):
                    n, matches = find_items(text, shared.value, window)
                    sizes.append(n)
                    if matches:
                        hits[i] = _merged([*hits[i], *({"start": a, "end": b} for a, b, _ in matches)])
                        names[i] = sorted({*names[i], *(x for _, _, x in matches if x is not None)})
                named = pa.array(names, pa.list_(pa.string()))
                if last:
                    n_hit = [sum(x["end"] - x["start"] for x in found) for found in hits]
                    inside = [character_spans(text, found) if found else [] for text, found in zip(texts, hits)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(inside, pa.list_(span)), named],
                        ["key", "n_words", "n_hit", "spans", "items"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key"), batch.column("text"), pa.array(hits, pa.list_(span)), named], ["key", "text", "hits", "items"])

        rows = rows.mapInArrow(scan, f"key {kind}, n_words long, n_hit long, spans {spans}, items array<string>" if last else f"key {kind}, text string, hits {spans}, items array<string>")
    return rows.withColumnRenamed("key", key)


def drop_contaminated(docs: DataFrame, items: DataFrame, column: str = "text", item_key: str = "item_id", item_column: str = "text",
                      window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows whose text holds no passage of a test item, with all their columns; null and empty texts stay."""
    position = docs.columns.index(column)
    out = docs
    for block in _blocks(items, item_key, item_column, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not find_items(x.as_py(), shared.value, window)[1] for x in batch.column(position)], pa.bool_()))

        out = out.mapInArrow(keep, docs.schema)
    return out
