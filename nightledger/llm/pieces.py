"""SentencePiece encoding with seeded merge-dropout, and decoding.

A byte-pair vocabulary joins the pair of neighbouring pieces with the best
score, again and again. With dropout, a keyed hash of the word, the place and
the pair decides which candidate merges are skipped: the text is cut in another
way for another seed, in the same way for the same seed, and always decodes to
itself. Models see varied cuts of frequent words, which makes them robust.

A merge never spans the space before a word. Each occurrence of a word draws one of
many variants of the seed, and a batch cuts each word once for each variant drawn. Words are cut together, a merge of each at a time, by array
operations; very long ones by an agenda of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from nightledger.llm.words import SPACED, hash_runs, mix, pieces

DROPOUT = 0.1
#: Each occurrence of a word draws one of so many variants of the seed. More would hardly add cuts: at a dropout of 0.1,
#: most variants leave a word in its plain form or skip a single merge.
VARIANTS = 64
LONG_WORD = 48
SLOT_BITS = 18
NEVER = np.int32(2**31 - 1)


class Vocabulary:
    """Tables of a byte-pair vocabulary with byte fallback and no other normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        names = [processor.id_to_piece(k) for k in range(size)]
        plain = [not (processor.is_byte(k) or processor.is_control(k) or processor.is_unknown(k)) for k in range(size)]
        self.bytes_at = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.text = [x.replace("▁", " ").encode() if ok else b"" for x, ok in zip(names, plain)]
        for b, k in enumerate(self.bytes_at.tolist()):
            self.text[k] = bytes([b])
        ids = {x: k for k, (x, ok) in enumerate(zip(names, plain)) if ok}
        #: For each code point its piece; a negative number stands for one that has none.
        self.of_char = -1 - np.arange(0x110000, dtype=np.int32)
        self.of_char[:128] = self.bytes_at[:128]
        for x, k in ids.items():
            if len(x) == 1:
                self.of_char[32 if x == "▁" else ord(x)] = k
        order = np.argsort([-processor.get_score(k) for k in range(size)], kind="stable")
        rank = np.empty(size, np.int32)
        rank[order] = np.arange(size)
        pairs = {(ids[x[:i]] << 32) + ids[x[i:]]: k for x, k in ids.items() for i in range(1, len(x)) if x[:i] in ids and x[i:] in ids}
        self.by_rank = order.astype(np.int32)
        keys = np.array(sorted(pairs), np.int64)
        ranks = rank[[pairs[x] for x in keys.tolist()]]
        # Most pairs are found, or known to make no piece, at their slot; pairs whose slot was taken stand in a sorted list.
        self.slot_keys, self.slot_ranks = np.full(1 << SLOT_BITS, -1, np.int64), np.full(1 << SLOT_BITS, NEVER)
        slots, at = np.unique(self._slot(keys), return_index=True)
        self.slot_keys[slots], self.slot_ranks[slots] = keys[at], ranks[at]
        rest = np.setdiff1d(np.arange(len(keys)), at)
        self.rest_keys, self.rest_ranks = np.append(keys[rest], 1 << 62), np.append(ranks[rest], NEVER)

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return ((key * np.int64(0x1E3779B97F4A7C15)) >> np.int64(20)) & np.int64((1 << SLOT_BITS) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair, the rank of the piece it makes, or NEVER."""
        key = (left.astype(np.int64) << 32) + right
        slot = self._slot(key)
        there = self.slot_keys[slot]
        out = np.where(there == key, self.slot_ranks[slot], NEVER)
        other = np.flatnonzero((there != key) & (there >= 0))
        at = np.searchsorted(self.rest_keys, key[other])
        at[at == len(self.rest_keys)] = 0
        found = self.rest_keys[at] == key[other]
        out[other[found]] = self.rest_ranks[at[found]]
        out[(left < 0) | (right < 0)] = NEVER
        return out


@lru_cache(2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _skipped(word: np.ndarray, place: np.ndarray, rank: np.ndarray, dropout: float) -> np.ndarray:
    """The keyed choice of merges to skip; ``word`` holds the seed. ``place`` is the first character of the pair."""
    drawn = mix(word ^ mix((place.astype(np.uint64) << np.uint64(32)) + rank.astype(np.uint64)))
    return drawn < np.uint64(min(dropout, 1) * (2**64 - 2**11))


def cut_with_agenda(symbols: np.ndarray, word: np.uint64, vocabulary: Vocabulary, dropout: float) -> np.ndarray:
    """Cut one word, its characters given as pieces, by a queue of candidate merges."""
    ids = symbols.tolist()
    after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
    agenda: list[tuple[int, int, int, int]] = []

    def offer(lefts: list[int]) -> None:
        left = np.array([ids[k] for k in lefts], np.int32)
        right = np.array([ids[after[k]] for k in lefts], np.int32)
        ranks = vocabulary.ranks(left, right)
        if dropout:
            ranks[_skipped(word, np.array(lefts), ranks, dropout)] = NEVER
        for k, rank in zip(lefts, ranks.tolist()):
            if rank != NEVER:
                heapq.heappush(agenda, (rank, k, ids[k], ids[after[k]]))

    offer([*range(len(ids) - 1)])
    while agenda:
        rank, k, left, right = heapq.heappop(agenda)
        if ids[k] != left or after[k] < 0 or ids[after[k]] != right:
            continue
        gone = after[k]
        ids[k], after[k], ids[gone] = int(vocabulary.by_rank[rank]), after[gone], None
        if after[k] >= 0:
            before[after[k]] = k
        offer([x for x in (before[k], k) if x >= 0 and after[x] >= 0])
    return np.array([x for x in ids if x is not None], np.int32)


def _cut_together(ids: np.ndarray, words: np.ndarray, vocabulary: Vocabulary, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Cut words of one length, a row each. Returns the pieces, row by row, and how many each row has."""
    n, width = ids.shape
    place = np.tile(np.arange(width, dtype=np.int8), (n, 1))

    def ranks(row: np.ndarray, k: np.ndarray) -> np.ndarray:
        found = vocabulary.ranks(ids[row, k], ids[row, k + 1])
        if dropout:
            some = np.flatnonzero(found != NEVER)
            skip = _skipped(words[row[some]], place[row[some], k[some]], found[some], dropout)
            found[some[skip]] = NEVER
        return found

    best = np.full((n, width), NEVER)
    row, k = (x.ravel() for x in np.indices((n, width - 1)))
    best[:, : width - 1] = ranks(row, k).reshape(n, width - 1)
    size = np.full(n, width)
    live = np.arange(n)
    columns = np.arange(width)
    while len(live):
        at = best[live].argmin(axis=1)
        rank = best[live, at]
        going = rank != NEVER
        live, at, rank = live[going], at[going], rank[going]
        if not len(live):
            break
        ids[live, at] = vocabulary.by_rank[rank]
        moves = columns[:-1] > at[:, None]
        for table in (ids, place, best):
            rows = table[live]
            rows[:, :-1] = np.where(moves, rows[:, 1:], rows[:, :-1])
            table[live] = rows
        size[live] -= 1
        best[live, size[live] - 1] = NEVER
        for side in (at, at - 1):
            ok = (side >= 0) & (side + 1 < size[live])
            best[live[ok], side[ok]] = ranks(live[ok], side[ok])
    return ids[columns < size[:, None]], size


def _cut_words(characters: np.ndarray, first: np.ndarray, words: np.ndarray, vocabulary: Vocabulary, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Cut words given as runs of code points. Returns their pieces, and where each word's begin."""
    symbols, width = vocabulary.of_char[characters], np.diff(first)
    size = width.copy()
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        if w > LONG_WORD:
            found = [cut_with_agenda(symbols[first[k] : first[k + 1]], words[k], vocabulary, dropout) for k in rows.tolist()]
            size[rows] = [len(x) for x in found]
            parts.append((rows, np.concatenate(found)))
        else:
            table = symbols[first[rows][:, None] + np.arange(w)]
            out, size[rows] = _cut_together(table, words[rows], vocabulary, dropout) if w > 1 else (table.ravel(), 1)
            parts.append((rows, out))
    begins = np.append(0, np.cumsum(size))
    out = np.empty(begins[-1], np.int32)
    for rows, found in parts:
        out[_runs(begins[rows], size[rows])] = found
    rare = out < 0
    if rare.any():  # characters without a piece become the pieces of their bytes
        codes = [vocabulary.bytes_at[list(chr(-1 - x).encode("utf-8", "surrogatepass"))] for x in out[rare].tolist()]
        repeats = np.ones(len(out), np.int64)
        repeats[rare] = [len(x) for x in codes]
        begins = np.append(0, np.cumsum(repeats))[begins]
        spread = np.repeat(rare, repeats)
        out = np.repeat(out, repeats)
        out[spread] = np.concatenate(codes)
    return out, begins


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each run, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))


def encode(texts: pa.Array, vocabulary: Vocabulary, seed: int, dropout: float = DROPOUT) -> pa.ListArray:
    """The piece numbers of each text. A null or empty text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    empty = np.asarray(pc.equal(texts, b""))
    texts = pc.if_else(pc.equal(texts, b""), texts, pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts, pa.scalar(b"", pa.large_binary())))
    _, offsets, buffer = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.empty(0, np.uint8)
    at = at - at[0]
    if not len(data):
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(empty) + 1, np.int32)), pa.array([], pa.int32()))
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[at[:-1][~empty]] = True
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, len(data)))
    first = np.searchsorted(start, at)
    # A word is told by its bytes and its variant, which the text's length and the word's place decide.
    drawn = np.zeros(len(start), np.uint64)
    if dropout:
        drawn = mix(np.repeat(mix(np.diff(at).astype(np.uint64)) - at[:-1].astype(np.uint64), np.diff(first)) + start.astype(np.uint64)) % np.uint64(VARIANTS)
    keys = hash_runs(data, start, SPACED.raw) ^ mix(np.uint64(seed) * np.uint64(VARIANTS) + drawn + np.uint64(1))
    words, shown, which = np.unique(keys, return_index=True, return_inverse=True)
    content = data[_runs(start[shown], length[shown])]
    leads = np.append(0, np.cumsum((content & 0xC0) != 0x80))
    characters = np.frombuffer(content.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    ids, begin = _cut_words(characters, leads[np.append(0, np.cumsum(length[shown]))], words, vocabulary, dropout)
    size = np.diff(begin)[which]
    out = ids[_runs(begin[which], size)]
    edges = np.append(0, np.cumsum(size))[first]
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(out, pa.int32()))


def decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The texts that pieces stand for."""
    edges, flat, text = ids.offsets.to_pylist(), ids.values.to_numpy().tolist(), vocabulary.text
    return pa.array([b"".join(map(text.__getitem__, flat[a:b]))[1:] for a, b in zip(edges, edges[1:])], pa.binary())


def encode_batches(
    batches: Iterable[pa.RecordBatch], position: int, names: list[str], vocabulary: Vocabulary, seed: int, dropout: float = DROPOUT, check: bool = False
) -> Iterator[pa.RecordBatch]:
    """The batches, under new names, with the pieces of the column at ``position`` and, with ``check``, whether these decode to it.

    Encoding takes some forty bytes for each byte of text, so a batch goes on in slices.
    """
    for batch in batches:
        for piece in pieces(batch.rename_columns([str(k) for k in range(batch.num_columns)]), str(position)):
            texts = piece.column(position)
            ids = encode(texts, vocabulary, seed, dropout)
            more = [ids]
            if check:
                more.append(pc.equal(decode(ids, vocabulary), texts.cast(pa.binary()).fill_null(b"")))
            yield pa.RecordBatch.from_arrays([*piece.columns, *more], names)


def encode_texts(docs: DataFrame, model: bytes, seed: int = 0, dropout: float = DROPOUT, column: str = "text", to: str = "pieces", check: str | None = None) -> DataFrame:
    """The table with the pieces of ``column`` in a further column ``to``.

    ``model`` is the content of a SentencePiece model file of the byte-pair
    kind with byte fallback. Equal texts are cut alike. A null or empty text has
    no pieces. With ``check``, a column of that name says whether the pieces
    decode to the text again. The new columns must not have names in use.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("*").schema.add(to, ArrayType(IntegerType()))
    if check:
        schema = schema.add(check, "boolean")
    position = docs.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, position, schema.fieldNames(), _vocabulary(shared.value), seed, dropout, check is not None)

    return docs.mapInArrow(run, schema)


def decode_pieces(rows: DataFrame, model: bytes, column: str = "pieces", to: str = "text") -> DataFrame:
    """The table with the text of the pieces in ``column`` in a further column ``to``; null pieces give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = rows.select("*").schema.add(to, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = _vocabulary(shared.value).text
        for batch in batches:
            ids = batch.column(batch.schema.names.index(column))
            texts = [b"".join(text[k] for k in x or ())[1:].decode("utf-8", "replace") for x in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.fieldNames())

    return rows.mapInArrow(run, schema)
