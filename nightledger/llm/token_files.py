"""Texts as token numbers in compressed binary files with access to single texts.

A folder of token files holds

- ``dictionary``: one zstandard dictionary, trained on token numbers of a sample of texts and shared by all files;
- ``files``: binary files, each with a run of texts in ascending order of their keys;
- ``manifest``: one row per file, with its first and last key and its numbers of texts and tokens.

A file is a row of records, each followed by a newline, which is how Spark's own
writer puts them on any storage and commits them whole:

1. a zstandard frame for each text, of its token numbers as little-endian integers of 2 or 4 bytes;
2. the index, an Arrow stream with the columns ``key``, ``end`` (where the text's frame ends) and ``n_tokens``;
3. a trailer of fixed size: the dictionary's SHA-256, the bytes of a number, the file's place among all, and the size of the index.

A reader that wants one short text reads trailer, index and one frame.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightledger.llm.words import SPACED_FOLDED, hash_runs, pieces

#: Text in a file, in bytes; its tokens take about half of that. A task sorts the text of a file, and a reader holds a file
#: as one row, so that larger files need larger executors.
FILE_BYTES = 24 << 20
#: The dictionary learns from about this many texts, and from no more than this many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 2_000, 4_000
DICTIONARY_BYTES = 112 << 10
#: Parts of texts whose tokens a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Texts are encoded in pieces of this many bytes, and their new parts so many at a time.
PIECE_BYTES, NEW_PARTS = 1 << 20, 10_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRAILER = struct.Struct("<32sBQQ")

#: White space, letters, digits, other ASCII characters, and those that may belong with what stands beside them.
_SPACE, _LETTER, _DIGIT, _MARK, _OPEN = range(5)
_KIND = np.full(256, _OPEN, np.uint8)
_KIND[:128] = _MARK
_KIND[ord("'")] = _OPEN
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[~SPACED_FOLDED.is_word] = _SPACE


class Encoder:
    """Encodes with a vocabulary that drops white space and the case of letters, and splits at marks and digits.

    No token spans such a boundary, so each different part of the texts is
    encoded once and remembered.
    """

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.control = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.size, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.uint32)

    def _tokens(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for k in range(0, len(texts), NEW_PARTS):
            found += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts[k : k + NEW_PARTS], add_special_tokens=False)]
        return found

    def _learn(self, keys: np.ndarray, parts: list[str]) -> None:
        found = self._tokens(parts)
        size = np.array([len(x) for x in found], np.int32)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *found])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.size = np.insert(self.keys, place, keys), np.insert(self.at, place, at), np.insert(self.size, place, size)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token numbers of each text; a null has none."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, buffer = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(buffer, np.uint8)[edges[0] : edges[-1]] if edges[-1] > edges[0] else np.empty(0, np.uint8)
        edges = edges - edges[0]
        kind = _KIND[data]
        before, after = kind[:-1], kind[1:]
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = (before != after) & (before != _OPEN) & (after != _OPEN) | (before == _SPACE) & (after == _OPEN) | (before == _DIGIT) & (after == _DIGIT)
        splits[edges] = True
        start = np.flatnonzero(splits[:-1] & (np.append(kind, _SPACE) != _SPACE)[: len(data)]) if len(data) else np.empty(0, np.int64)
        if not len(start):
            return [np.empty(0, np.uint32)] * len(texts)
        first = np.searchsorted(start, edges)
        keys, shown, which = np.unique(hash_runs(data, start, SPACED_FOLDED.values), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        near = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[near] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            ends = np.append(start[1:], len(data))
            self._learn(keys[new], [data[start[k] : ends[k]].tobytes().decode("utf-8", "replace") for k in shown[new].tolist()])
        place = np.searchsorted(self.keys, keys)[which]
        size = self.size[place]
        upto = np.append(0, np.cumsum(size))
        flat = self.ids[np.repeat(self.at[place] - upto[:-1], size) + np.arange(upto[-1])]
        out = [flat[a:b] for a, b in zip(upto[first[:-1]].tolist(), upto[first[1:]].tolist())]
        for token in self.control:  # a control token's own string may hold marks and letters
            for k in np.flatnonzero(pc.match_substring(texts, token)).tolist():
                out[k] = self._tokens([texts[k].as_py().decode("utf-8", "replace")])[0]
        return out


@lru_cache(2)
def _encoder(vocabulary: bytes) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Encoder(vocabulary)


def _serialise(ids: np.ndarray, end_id: int, width: int) -> bytes:
    return np.append(ids, end_id).astype(f"<u{width}").tobytes()


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for serialised token numbers; samples that are too few to learn from are taken as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size].ljust(8, b"\0")


def _trailer(dictionary: bytes, width: int, place: int, index: int) -> bytes:
    return TRAILER.pack(sha256(dictionary).digest(), width, place, index)


class TokenFile:
    """One token file, given by its bytes or a memory map. Texts are read one by one."""

    def __init__(self, data: bytes, dictionary: bytes):
        self.data = memoryview(data)
        digest, self.width, self.place, size = TRAILER.unpack(self.data[-1 - TRAILER.size : -1])
        if digest != sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        stop = len(self.data) - TRAILER.size - 2
        self.index = pa.ipc.open_stream(self.data[stop - size : stop]).read_all()
        self.ends = self.index.column("end").to_numpy()
        self.reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def __len__(self) -> int:
        return len(self.ends)

    def tokens(self, k: int) -> np.ndarray:
        """The token numbers of the file's text ``k``, with the end token."""
        start = int(self.ends[k - 1]) + 1 if k else 0
        return np.frombuffer(self.reader.decompress(self.data[start : int(self.ends[k])]), f"<u{self.width}")


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Spark hands texts to Python in batches of bounded size, which both sides hold whole."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(4 * PIECE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def write_token_files(docs: DataFrame, folder: str, vocabulary: bytes, end_id: int, key: str = "doc_id", column: str = "text", file_bytes: int = FILE_BYTES) -> None:
    """Encode all texts and write them to a new folder, in ascending order of ``key``.

    ``vocabulary`` is the content of a tokenizers file of the kind that
    ``Encoder`` describes. Each text ends in ``end_id``; a null or empty text is
    that token alone. Null keys come first, and repeated keys stand in a fixed
    order. A table without rows gives a folder without texts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"))
    order = ["key", F.xxhash64("text")]
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()
    drawn = F.pmod(F.xxhash64("key", "text"), F.lit(max(1, count // SAMPLE_TEXTS))) == 0
    sample = rows.where(drawn).select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).limit(2 * SAMPLE_TEXTS).toArrow()
    encoder = Encoder(vocabulary)
    dictionary = train_dictionary([_serialise(x, end_id, encoder.width) for x in encoder.encode(sample.column("text").combine_chunks())])
    spark.createDataFrame([(sha256(dictionary).hexdigest(), bytearray(dictionary))], "sha256 string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast((vocabulary, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, dictionary = shared.value
        encoder = _encoder(vocabulary)
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        keys, ends, counts, at = [], [], [], 0
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                found = encoder.encode(piece.column("text"))
                frames = [writer.compress(_serialise(x, end_id, encoder.width)) for x in found]
                stops = at + np.cumsum([len(x) + 1 for x in frames])
                at = int(stops[-1])
                keys.append(piece.column("key"))
                ends.append(stops - 1)
                counts.append([len(x) + 1 for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["record"])
        if keys:
            index = pa.record_batch([pa.concat_arrays(keys), pa.array(np.concatenate(ends)), pa.array(np.concatenate(counts))], ["key", "end", "n_tokens"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as stream:
                stream.write_batch(index)
            tail = _trailer(dictionary, encoder.width, TaskContext.get().partitionId(), sink.tell())
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes(), tail], pa.binary())], ["record"])

    runs = rows.repartitionByRange(-(-size // file_bytes) or 1, *order).sortWithinPartitions(*order, "text")
    records = runs.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    with _small_batches(spark):
        records.write.options(compression="none", lineSep="\n", maxRecordsPerFile=0).text(f"{folder}/files")
    _describe(spark, folder, dictionary, docs.select(key).schema[0].dataType.simpleString()).write.parquet(f"{folder}/manifest")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/files").where(F.col("length") > TRAILER.size)


def _describe(spark: SparkSession, folder: str, dictionary: bytes, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                file = TokenFile(content.as_buffer(), dictionary)
                keys = file.index.column("key")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.place]), pa.array([path.as_py()]), keys[:1].combine_chunks(), keys[-1:].combine_chunks(), pa.array([len(file)]), pa.array([pc.sum(file.index.column("n_tokens")).as_py()])],
                    ["place", "path", "first_key", "last_key", "n_texts", "n_tokens"])

    return _files(spark, folder).select("path", "content").mapInArrow(run, f"place long, path string, first_key {kind}, last_key {kind}, n_texts long, n_tokens long")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, n_tokens, ids) of all texts in a folder of token files.

    ``start`` is the number of tokens of all texts before, and ``ids`` holds the
    token numbers as little-endian integers of four bytes. The driver holds one
    number for each file.
    """
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["content"])
    manifest = spark.read.parquet(f"{folder}/manifest")
    kind = manifest.schema["first_key"].dataType.simpleString()
    sizes = manifest.select("place", "n_tokens").toArrow().sort_by("place")
    places, sizes = sizes.column("place").to_numpy(), sizes.column("n_tokens").to_numpy()
    shared = spark.sparkContext.broadcast((dictionary, places, np.cumsum(sizes) - sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, places, starts = shared.value
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer(), dictionary)
                keys, counts = file.index.column("key").combine_chunks(), file.index.column("n_tokens").to_numpy()
                start = starts[np.searchsorted(places, file.place)] + np.cumsum(counts) - counts
                edges = np.flatnonzero(np.diff((np.cumsum(counts) - counts) >> 20, prepend=-1)).tolist()
                for a, b in zip(edges, [*edges[1:], len(file)]):
                    ids = pa.array([file.tokens(k).astype("<u4").tobytes() for k in range(a, b)], pa.binary())
                    yield pa.RecordBatch.from_arrays([keys[a:b], pa.array(start[a:b]), pa.array(counts[a:b]), ids], ["key", "start", "n_tokens", "ids"])

    return _files(spark, folder).select("content").mapInArrow(run, f"key {kind}, start long, n_tokens long, ids binary")
