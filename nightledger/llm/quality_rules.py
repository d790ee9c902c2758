"""Quality rules as a short-circuit cascade.

A text is rejected as soon as one rule rejects it, and later rules never see it.
What each rule costs and how many texts it rejects is measured on a sample;
the rules then run in the order of texts rejected per second, so that cheap and
selective rules spare the others most of their work. The order changes the
running time only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.words import SPACED, Words, hash_runs, mix, pieces, shingles

#: Texts on which the rules are measured, about. The verdicts cover all texts.
SAMPLE_TEXTS = 2_000
WINDOW_WORDS = 5
RECENT_WORDS = 100
SYMBOLS = b"#*$%&|<>"


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _CAPITAL, _SMALL, _STRESS = (_among(x) for x in (SYMBOLS, bytes(range(65, 91)), bytes(range(97, 123)), b"!?"))
_LINE_VALUES = SPACED.raw.copy()
_LINE_VALUES[10] = 0


class TextStatistics(Words):
    """Statistics of a piece of a batch; each is computed when first asked for."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, SPACED)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points within words."""
        return self.per_text(SPACED.is_word[self.data] & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.per_text(_SYMBOL[self.data])

    @cached_property
    def n_stress(self) -> np.ndarray:
        """Exclamation and question marks."""
        return self.per_text(_STRESS[self.data])

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.per_text(_CAPITAL[self.data])

    @cached_property
    def n_small(self) -> np.ndarray:
        return self.per_text(_SMALL[self.data])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """For each line that holds a word, its text's number and its hash."""
        starts = np.union1d(np.flatnonzero(self.data == 10) + 1, self.text_at[:-1])
        starts = starts[starts < len(self.data)]
        if not len(starts):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        filled = np.diff(np.searchsorted(self.start, np.append(starts, len(self.data)))) > 0
        text = np.searchsorted(self.text_at, starts, "right") - 1
        return text[filled], hash_runs(self.data, starts, _LINE_VALUES)[filled]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines that hold a word."""
        return np.bincount(self._lines[0], minlength=len(self.count))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that are equal to an earlier line of the text."""
        text, line = self._lines
        _, at = np.unique(line ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
        return self.n_lines - np.bincount(text[at], minlength=len(self.count))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes()

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words within runs of five words that the text has twice or more."""
        runs, at = shingles(self.word_hashes, self.first, WINDOW_WORDS)
        runs ^= mix(self.text_of[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        again = at[order[np.append(same, False) | np.append(False, same)]] if len(runs) else at
        edge = np.zeros(len(self.start) + 1, np.int64)
        edge[again] += 1
        np.subtract.at(edge, again + WINDOW_WORDS, 1)
        covered = np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))
        return covered[self.first[1:]] - covered[self.first[:-1]]

    @cached_property
    def n_new_words(self) -> np.ndarray:
        """Words that are none of the hundred before them. Its share doesn't depend on a text's length."""
        order = np.argsort(self.word_hashes ^ mix(self.text_of.astype(np.uint64) + np.uint64(1)), kind="stable")
        hashes, text = self.word_hashes[order], self.text_of[order]
        recent = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]) & (np.diff(order) <= RECENT_WORDS)
        return self.count - np.bincount(text[1:][recent], minlength=len(self.count))

    @cached_property
    def n_unspaced(self) -> np.ndarray:
        """Characters of scripts that put no spaces between words: Chinese, Japanese, Thai, Lao, Tibetan, Burmese and Khmer."""
        lead, after = self.data, np.append(self.data[1:], 0)
        return self.per_text(
            (lead == 0xE0) & (after >= 0xB8) | (lead == 0xE1) & ((after <= 0x82) | (after == 0x9E) | (after == 0x9F))
            | (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xF0) & (after >= 0xA0))

    @cached_property
    def size(self) -> np.ndarray:
        """Words, of which two characters make one where none are told apart by spaces."""
        return self.count + self.n_unspaced // 2


@dataclass(frozen=True)
class Rule:
    """``rejects`` gives a truth value for each text of a :class:`TextStatistics`."""

    name: str
    rejects: Callable[[TextStatistics], np.ndarray]


#: The limits leave prose in any language and of any length alone: it has hardly any symbols, few capitals and few repeats.
RULES = (
    Rule("too_few_words", lambda t: t.size < 10),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 20 * t.count),
    Rule("many_symbols", lambda t: 10 * t.n_symbols > 3 * t.size),
    Rule("mostly_capitals", lambda t: 2 * t.n_capitals > t.n_capitals + t.n_small),
    Rule("many_exclamations", lambda t: 10 * t.n_stress > 5 * t.size),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 4 * t.n_lines),
    Rule("odd_word_length", lambda t: (t.word_chars < 2 * t.count) | (t.word_chars - t.n_unspaced > 25 * t.count)),
    Rule("few_different_words", lambda t: 100 * t.n_new_words < 12 * t.count),
)


def rejected_by_cascade(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Whether any rule rejects each text; a rule sees only what the ones before it let pass."""
    left = np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        left = left[~rule.rejects(TextStatistics(texts.take(pa.array(left))))]
    out = np.ones(len(texts), bool)
    out[left] = False
    return out


def measure_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, column: str = "text", sample_texts: int = SAMPLE_TEXTS) -> list[tuple[str, float, float]]:
    """For each rule, its seconds and the share of texts that it rejects, on a sample of about ``sample_texts``."""
    total = docs.count()
    sample = docs.select(F.col(column).cast("string").alias("text")).sample(min(1.0, sample_texts / max(total, 1)), 7)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = []
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule.rejects(TextStatistics(piece.column("text"))).sum())
                    rows.append({"rule": k, "seconds": time.perf_counter() - began, "rejected": rejected, "texts": piece.num_rows})
                yield pa.RecordBatch.from_pylist(rows)

    found = sample.mapInArrow(measure, "rule long, seconds double, rejected long, texts long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), (F.sum("rejected") / F.sum("texts")).alias("share"))
    by_rule = {r["rule"]: r for r in found.collect()}
    return [(rule.name, by_rule[k]["seconds"], by_rule[k]["share"]) if k in by_rule else (rule.name, 1.0, 0.0) for k, rule in enumerate(rules)]


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, column: str = "text", sample_texts: int = SAMPLE_TEXTS) -> list[Rule]:
    """The rules, those that reject most texts per second first."""
    gain = {name: share / max(seconds, 1e-9) for name, seconds, share in measure_rules(docs, rules, column, sample_texts)}
    return sorted(rules, key=lambda rule: (-gain[rule.name], rule.name))


def keep_good_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, column: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with all their columns.

    A null or empty text has no words and goes. Each row is judged by itself, so
    repeated rows all stay or all go, and an empty table gives an empty one.
    """
    ordered = order_rules(docs, rules, column)
    position = docs.columns.index(column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.rename_columns([str(k) for k in range(batch.num_columns)])
            for piece in pieces(named, str(position)):
                good = ~rejected_by_cascade(piece.column(position), ordered)
                yield piece.filter(pa.array(good)).rename_columns(batch.schema.names)

    return docs.mapInArrow(keep, docs.schema)


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per text: its statistics, whether it fails the base limits, and whether it is kept.

    A null text has no words. ``base_failed`` is true below ten words or where
    over a fifth of the words stand in repeated runs of five.
    """
    ordered = order_rules(docs, rules, column)
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                t = TextStatistics(piece.column("text"))
                failed = (t.count < 10) | (100 * t.n_repeat_words > 20 * t.count)
                passed = np.flatnonzero(~failed)
                kept = np.zeros(piece.num_rows, bool)
                kept[passed] = ~rejected_by_cascade(piece.column("text").take(pa.array(passed)), ordered)
                counts = (t.count, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("key"), *(pa.array(x, pa.int64()) for x in counts), pa.array(failed), pa.array(kept)],
                    ["key", *fields, "base_failed", "kept"])

    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{x} long" for x in fields) + ", base_failed boolean, kept boolean"
    return rows.mapInArrow(judge, schema).withColumnRenamed("key", key)
