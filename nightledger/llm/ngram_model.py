"""Language-model scoring with compressed tries of word pairs.

Every text is scored by a model of word pairs, smoothed towards single words:

    P(w | u) = (c(u, w) + M * P(w)) / (c(u) + M),   P(w) = (c(w) + 1) / (N + V + 1)

where c counts in the training texts, N is the number of tokens and V that of
different ones. A text's end is a token too.

The model grows with the corpus, so no machine holds it whole. Tokens are dealt
by their word to shards. A task builds the trie of its shard: words, and under each
the words that came before it, reached by Elias-Fano coded pointers, with
quantised probabilities, in memory-mapped levels. It then looks up the tokens of all
texts that fell to the shard, and sends back a sum for each text. Very frequent
words are spread over all shards by the word before.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.words import SPACED_FOLDED, Words, mix, pieces
from nightledger.session import new_work_dir

#: M in the formula.
SMOOTHING = 20.0
#: Tokens in a shard, about; a task needs some 60 bytes for each.
SHARD_TOKENS = 2_500_000
#: Even a small corpus is dealt to so many shards, to have work for many cores. A text gets a partial sum from each
#: shard that has tokens of it, so the sums are never more than the tokens.
LEAST_SHARDS = 64
#: No word that isn't spread has a larger share of a shard than a quarter, while there are at most so many spread ones.
SPREAD_WORDS = 100_000
START, END = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC949C7DEC2F24E35)
#: Bits that tell the words before a word apart.
CONTEXT_BITS = 40
#: Words are counted in larger pieces than elsewhere, since more of them are alike.
COUNT_BYTES = 12 << 20


class MonotonePointers:
    """A non-decreasing sequence by Elias and Fano: low bits as they are, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray):
        spread = int(values[-1]) // max(1, len(values)) if len(values) else 0
        self.low_bits = max(0, spread.bit_length() - 1)
        self.low = (values & ((1 << self.low_bits) - 1)).astype(np.uint8 if self.low_bits <= 8 else np.uint32)
        ones = (values >> self.low_bits) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64 if len(values) else 64, np.uint8)
        bits[ones] = 1
        self.high = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.append(0, np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)))

    def __getitem__(self, k: np.ndarray) -> np.ndarray:
        step = 1 << 16
        return np.concatenate([self._at(k[a : a + step]) for a in range(0, len(k), step)]) if len(k) else k

    def _at(self, k: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, k, "right") - 1
        ones = np.cumsum(np.unpackbits(self.high[block], axis=1, bitorder="little"), axis=1, dtype=np.uint8)
        place = (ones <= (k - self.before[block])[:, None]).sum(axis=1)
        return ((block * 64 + place - k) << self.low_bits) + self.low[k]


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file, which goes with the array."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class PairTrie:
    """The words of a shard and, below each, the words before it with log10 of c(u, w) + M * P(w)."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, children: np.ndarray, contexts: np.ndarray, pair_counts: np.ndarray, normaliser: float):
        """``words`` ascend; ``contexts`` do within the ``children`` of each word."""
        self.words, self.counts, self.normaliser = _mapped(words), _mapped(counts), normaliser
        ends = np.append(0, np.cumsum(children))
        self.pointers = MonotonePointers(ends)
        self.contexts_high, self.contexts_low = _mapped((contexts >> np.uint64(8)).astype(np.uint32)), _mapped(contexts.astype(np.uint8))
        weight = np.log10(pair_counts + SMOOTHING * (np.repeat(counts, children) + 1) / normaliser)
        self.floor = float(weight.min()) if len(weight) else 0.0
        self.step = (float(weight.max()) - self.floor) / 65535 if len(weight) else 0.0
        self.codes = _mapped(np.round((weight - self.floor) / (self.step or 1.0)).astype(np.uint16))

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place and count; -1 and 0 for words that the training texts lack."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, at, -1), np.where(known, self.counts[at], 0)

    def weights(self, place: np.ndarray, count: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """log10 of c(u, w) + M * P(w) for words at ``place`` after ``contexts``."""
        out = np.log10(SMOOTHING * (count + 1) / self.normaliser)
        known = np.flatnonzero(place >= 0)
        asked, which = np.unique(place[known], return_inverse=True)
        low, end = self.pointers[asked][which], self.pointers[asked + 1][which]
        high, wanted, live = end.copy(), contexts[known], np.arange(len(known))
        while len(live):  # the first context from the wanted one on, among those of the word
            middle = (low[live] + high[live]) >> 1
            below = (self.contexts_high[middle].astype(np.uint64) << np.uint64(8)) + self.contexts_low[middle] < wanted[live]
            low[live[below]], high[live[~below]] = middle[below] + 1, middle[~below]
            live = live[low[live] < high[live]]
        inside = np.flatnonzero(low < end)
        at = low[inside]
        same = (self.contexts_high[at].astype(np.uint64) << np.uint64(8)) + self.contexts_low[at] == wanted[inside]
        out[known[inside[same]]] = self.floor + self.codes[at[same]] * self.step
        return out


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token, the one before, and its text's number."""
    words = Words(texts, SPACED_FOLDED)
    n = len(words.count)
    text = np.repeat(np.arange(n), words.count + 1)
    tokens = np.full(len(text), END)
    tokens[np.arange(len(words.start)) + words.text_of] = words.hashes()
    before = np.append(START, tokens[:-1])
    before[words.first[:-1] + np.arange(n)] = START
    return tokens, before, text


def _planes(values: np.ndarray) -> bytes:
    """The bytes of all values by their place, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def word_counts(rows: DataFrame) -> DataFrame:
    """(word, n) over the texts with ``trains``, words being given by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", COUNT_BYTES):
                words, n = np.unique(_tokens(piece.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return rows.where("trains").select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, trains: str, key: str = "doc_id", column: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per key with its log10 probability, learning from the rows where the column ``trains`` is true.

    ``n_tokens`` counts words and the end, ``n_known`` those that the training
    texts have; ``base_score`` is the sum of log10 P(w), and ``score`` that of log10
    P(w | u). A null text is an empty one, which has an end. Rows with equal keys
    give one row with the probability of all their texts. Without training texts, all words are unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"), F.coalesce(F.col(trains), F.lit(False)).alias("trains"))
    kind = rows.schema["key"].dataType.simpleString()
    path = f"{new_work_dir(spark, 'language_model')}/words"
    word_counts(rows).write.parquet(path)
    words = spark.read.parquet(path)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") > max(shard_tokens / 4, total / SPREAD_WORDS)).orderBy("word").collect()
    ends = words.where(F.col("word") == int(END.view(np.int64))).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    normaliser = float(total + distinct + 1)
    shards = int(max(LEAST_SHARDS, -(-total // shard_tokens)))
    spread = sorted((int(np.int64(r["word"]).view(np.uint64)), r["n"]) for r in frequent)
    shared = spark.sparkContext.broadcast((np.array([w for w, _ in spread], np.uint64), np.array([n for _, n in spread], np.int64)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens, before, text = _tokens(piece.column("text"))
                route = np.where(np.isin(tokens, shared.value[0]), mix(tokens ^ before), tokens)
                shard = (((route >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(tokens)
                order = order[np.argsort(shard[order], kind="stable")]
                tokens, text, contexts = tokens[order], text[order], mix(before[order]) >> np.uint64(64 - CONTEXT_BITS)
                edges = np.searchsorted(shard[order], np.arange(shards + 1))
                flags = piece.column("trains")
                out = []
                for k in np.flatnonzero(np.diff(edges)).tolist():
                    part = slice(edges[k], edges[k + 1])
                    own, first = np.unique(tokens[part], return_index=True)
                    held, number = np.unique(text[part], return_inverse=True)
                    at = pa.array(held)
                    out.append({
                        "shard": k, "words": own.tobytes(), "first": _planes(first.astype(np.uint32)), "contexts_high": (contexts[part] >> np.uint64(8)).astype(np.uint32).tobytes(),
                        "contexts_low": contexts[part].astype(np.uint8).tobytes(), "texts": _planes(number.astype(np.uint32)), "keys": piece.column("key").take(at), "trains": flags.take(at)})
                names = ["shard", "words", "first", "contexts_high", "contexts_low", "texts"]
                lists = []
                for name in ("keys", "trains"):
                    sizes = np.append(0, np.cumsum([len(x[name]) for x in out]))
                    lists.append(pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.concat_arrays([x[name] for x in out])))
                yield pa.RecordBatch.from_arrays([pa.array([x["shard"] for x in out], pa.int32()), *(pa.array([x[name] for x in out], pa.binary()) for name in names[1:]), *lists], [*names, "keys", "trains"])

    def score(shard: pa.Table) -> pa.Table:
        held = [len(x) for x in shard.column("keys")]
        begin = np.append(0, np.cumsum(held))
        tokens, contexts, text = [], [], []
        for k in range(shard.num_rows):
            words, first, high, low, number = (shard.column(x)[k].as_py() for x in ("words", "first", "contexts_high", "contexts_low", "texts"))
            number = _from_planes(number, np.uint32)
            tokens.append(np.repeat(np.frombuffer(words, np.uint64), np.diff(np.append(_from_planes(first, np.uint32), len(number)).astype(np.int64))))
            contexts.append((np.frombuffer(high, np.uint32).astype(np.uint64) << np.uint64(8)) + np.frombuffer(low, np.uint8))
            text.append(number.astype(np.int64) + begin[k])
        tokens, contexts, text = np.concatenate(tokens), np.concatenate(contexts), np.concatenate(text)
        order = np.lexsort((contexts, tokens))
        tokens, contexts, text = tokens[order], contexts[order], text[order]
        keys, flags = (pa.concat_arrays([x.flatten() for x in shard.column(name).chunks]) for name in ("keys", "trains"))
        learnt = np.asarray(flags)[text]

        new = np.append(True, (tokens[1:] != tokens[:-1]) | (contexts[1:] != contexts[:-1]))
        pair = np.flatnonzero(new)
        n = np.add.reduceat(learnt.astype(np.int64), pair)
        seen = pair[n > 0]
        known, first = np.unique(tokens[seen], return_index=True)
        children = np.diff(np.append(first, len(seen)))
        counts = np.add.reduceat(n[n > 0], first) if len(first) else np.empty(0, np.int64)
        heavy, heavy_counts = shared.value
        at = np.searchsorted(known, heavy)
        there = np.flatnonzero(at < len(known))
        there = there[known[at[there]] == heavy[there]]
        counts[at[there]] = heavy_counts[there]
        trie = PairTrie(known, counts, children, contexts[seen], n[n > 0], normaliser)

        place, count = trie.count(tokens[pair])
        # A frequent word may have no training pair in this shard.
        if len(heavy):
            spot = np.minimum(np.searchsorted(heavy, tokens[pair]), len(heavy) - 1)
            count = np.where(heavy[spot] == tokens[pair], heavy_counts[spot], count)
        base = np.log10((count + 1) / normaliser)
        as_context = np.where(tokens[pair] == END, 0.0, np.log10(count + SMOOTHING))
        weight = trie.weights(place, count, contexts[pair]) - as_context
        of = np.cumsum(new) - 1
        size = len(keys)
        sums = [np.bincount(text[tokens == END], minlength=size), np.bincount(text, minlength=size), np.bincount(text, (count > 0)[of], size).astype(np.int64), np.bincount(text, base[of], size), np.bincount(text, weight[of], size)]
        return pa.Table.from_arrays([keys, *map(pa.array, sums)], ["key", "n_texts", "n_tokens", "n_known", "base_score", "score"])

    dealt = rows.mapInArrow(deal, f"shard int, words binary, first binary, contexts_high binary, contexts_low binary, texts binary, keys array<{kind}>, trains array<boolean>")
    parts = dealt.groupBy("shard").applyInArrow(score, f"key {kind}, n_texts long, n_tokens long, n_known long, base_score double, score double")
    texts = parts.groupBy("key").agg(*(F.sum(x).alias(x) for x in ("n_texts", "n_tokens", "n_known", "base_score", "score")))
    # The first word of each text follows its start, which the training texts have as often as an end.
    return texts.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score",
                        (F.col("score") - F.col("n_texts") * float(np.log10(ends + SMOOTHING))).alias("score"))
