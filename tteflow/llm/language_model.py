"""Score texts with an interpolated n-gram model.

A token's probability mixes three estimates: its share after the previous word,
its share in the corpus, and an even share for every known word.  How much each
counts depends on how often the previous word was seen.  These weights come
from deleted interpolation: expectation-maximisation over a held-out part of
the corpus, from whose counts each token itself is taken away.

Every word and every pair of words is counted.  Tasks know the frequent words and
the common pairs.  For all others a chunk of texts asks for the counts it needs:
each key goes, once per chunk, to the bucket that adds up its occurrences, and
the sums come back to the chunk.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tteflow.llm.text import text_bytes
from tteflow.session import write_stage

#: Ends every text.  No word is equal to it, as it is white space.
END = b"\n"
#: A word is frequent with more than 1 / FREQUENT of all tokens, so there are fewer than FREQUENT.
FREQUENT = 1 << 20
#: Tasks know pairs of the CORE most frequent words above 1 / PAIRS of all tokens; other pairs are asked for.
CORE, PAIRS = 8192, 1 << 21
#: Context buckets by powers of four of the context's count; bucket 0 is for contexts never seen.
BUCKETS = 24
CHUNK = 400_000
#: Distinct words a task counts before it passes them on.
HELD_WORDS = 250_000
#: Fewest buckets that add up counts, and tokens per bucket in a large corpus.
SUMS, SUM_TOKENS = 512, 1 << 23
#: Makes one key of the hashes of two words.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: What a chunk keeps of each text.
TEXT = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("held_out", "?"), ("length", "<i8")])
ROWS = "chunk long, tuning boolean, bucket int, keys binary, n binary, texts binary"


@dataclass
class Tables:
    """What every task knows: frequent words with hashes and counts, and counts of common pairs."""

    ids: dict[bytes, int]
    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    pairs: np.ndarray
    pair_counts: np.ndarray


def _hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers below 2**32; low and high bytes stand apart, which packs better."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _unpack_all(parts) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(_unpack, parts)])


def _chunks(texts, ids: dict[bytes, int]) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Texts in chunks: their numbers, words, word ids (-1 if not frequent) and lengths."""
    words, lengths, first = [], [], 0
    last = len(texts) - 1
    for i, text in enumerate(texts):
        before = len(words)
        words += text_bytes(text).lower().split()
        words.append(END)
        lengths.append(len(words) - before)
        if len(words) >= CHUNK or i == last:
            known = np.fromiter(map(ids.get, words, repeat(-1)), np.int64, len(words))
            yield np.arange(first, i + 1), words, known, np.array(lengths)
            words, lengths, first = [], [], i + 1


def count_words(docs: DataFrame) -> DataFrame:
    """Number of times ``n`` that each ``word`` occurs in all texts, ends included."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            counts[END] += len(batch)
            for text in batch["text"]:
                counts.update(text_bytes(text).lower().split())
                if len(counts) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    found = docs.select("text").mapInPandas(run, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _count_pairs(docs: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """Counts of the pairs of core words."""
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, words, _ in _chunks(batch["text"], shared.value):
                before = np.roll(words, 1)  # the chunk's last token is an end, as is the one before its first
                core = (np.minimum(before, words) >= 0) & (np.maximum(before, words) < CORE)
                pairs, n = np.unique((before * CORE + words)[core], return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    found = docs.select("text").mapInPandas(run, "pair long, n long")
    return found.groupBy("pair").agg(F.sum("n").alias("n"))


def build_tables(training: DataFrame, counts: DataFrame) -> Tables:
    """Gather what every task needs from the word ``counts`` of the ``training`` texts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    frequent = counts.where(F.col("n") * FREQUENT > total["n"]).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    ids = {bytes(w): i for i, w in enumerate(frequent["word"])}
    pairs = _count_pairs(training, ids).where(F.col("n") * PAIRS > total["n"]).toPandas().sort_values("pair")
    return Tables(ids, _hashes(ids), frequent["n"].to_numpy(np.int64), total["n"], total["v"],
                  pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64))


class Chunk:
    """The tokens of some texts, and the keys whose counts must be asked for.

    ``words`` numbers the frequent words as in ``known``, then the chunk's
    ``rare`` words, which are given by their hashes.
    """

    def __init__(self, words: np.ndarray, rare: np.ndarray, known: Tables, sums: int):
        self.words, self.rare, self.known = words, rare, known
        self.before = np.roll(self.words, 1)
        hashes = np.concatenate([known.hashes, rare])
        pairs, self.pair = np.unique(self.before * len(hashes) + self.words, return_inverse=True)
        first, second = np.divmod(pairs, len(hashes))
        self.pair_counts = np.zeros(len(pairs), np.int64)
        self.open = np.ones(len(pairs), bool)
        if len(known.pairs):
            code = first * CORE + second
            at = np.minimum(np.searchsorted(known.pairs, code), len(known.pairs) - 1)
            self.open = (known.pairs[at] != code) | (np.maximum(first, second) >= CORE)
            self.pair_counts = np.where(self.open, 0, known.pair_counts[at])
        self.keys = np.concatenate([rare, hashes[first[self.open]] * MIX + hashes[second[self.open]]])
        bucket = (self.keys % np.uint64(sums)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.buckets, self.starts = np.unique(bucket[self.order], return_index=True)

    def questions(self, training: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """Per bucket its keys and how often the ``training`` tokens of this chunk have them."""
        words = np.bincount(self.words[training], minlength=len(self.known.hashes) + len(self.rare))
        pairs = np.bincount(self.pair[training], minlength=len(self.open))
        n = np.concatenate([words[len(self.known.hashes):], pairs[self.open]])[self.order]
        keys = self.keys[self.order]
        for bucket, low, high in zip(self.buckets.tolist(), self.starts, [*self.starts[1:], len(keys)]):
            yield bucket, keys[low:high].tobytes(), _pack(n[low:high])

    def shares(self, answers: np.ndarray, deleted: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token its corpus count, context bucket, share after the previous word and corpus share.

        ``answers`` holds the sums of all buckets in order.  ``deleted`` is taken
        from every count.
        """
        sums = np.empty(len(self.keys), np.int64)
        sums[self.order] = answers
        counts = np.concatenate([self.known.counts, sums[:len(self.rare)]])
        self.pair_counts[self.open] = sums[len(self.rare):]
        seen, context = counts[self.words], counts[self.before] - deleted
        after = (self.pair_counts[self.pair] - deleted) / np.maximum(1, context)
        bucket = 1 + np.minimum(BUCKETS - 2, np.floor(np.log2(context + 0.5) / 2)).astype(np.int64)
        return seen, bucket, after, (seen - deleted) / max(1, self.known.tokens - deleted)


def _number_words(docs: DataFrame, tables) -> DataFrame:
    """Texts in chunks (bucket -1) with their words as numbers; ``tables`` is broadcast."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, number = tables.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for tuning, part in batch.groupby("tuning"):
                for docs_of, words, ids, lengths in _chunks(part["text"], known.ids):
                    at = np.flatnonzero(ids < 0)
                    rare, place = np.unique(_hashes([words[i] for i in at.tolist()]), return_inverse=True)
                    ids[at] = len(known.hashes) + place
                    texts = np.empty(len(lengths), TEXT)
                    texts["length"] = lengths
                    for name in ("doc_id", "no_id", "held_out"):
                        texts[name] = part[name].to_numpy()[docs_of]
                    yield pd.DataFrame({
                        "chunk": [number], "tuning": bool(tuning), "bucket": -1, "keys": [rare.tobytes()],
                        "n": [_pack(ids)], "texts": [texts.tobytes()]})
                    number += 1

    return write_stage(docs.mapInPandas(run, ROWS), "numbered_words")


def _read_chunk(row, tables, sums: int) -> tuple[Chunk, np.ndarray]:
    words, rare = _unpack(row.n), np.frombuffer(row.keys, np.uint64)
    return Chunk(words, rare, tables.value, sums), np.frombuffer(row.texts, TEXT)


def _ask(chunks: DataFrame, tables, sums: int) -> DataFrame:
    """The questions of all chunks to the buckets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk, texts = _read_chunk(row, tables, sums)
                found = chunk.questions(np.repeat(~texts["held_out"], texts["length"]))
                yield pd.DataFrame(found, columns=["bucket", "keys", "n"]).assign(
                    chunk=row.chunk, tuning=row.tuning, texts=None)

    return chunks.mapInPandas(run, ROWS)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer the questions to one bucket: the sum over all chunks for every key."""
    keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
    _, place = np.unique(keys, return_inverse=True)
    sums = np.bincount(place, _unpack_all(rows["n"]))[place]
    ends = np.cumsum([len(k) // 8 for k in rows["keys"]])
    return rows.assign(keys=None, n=[_pack(part) for part in np.split(sums, ends[:-1])])


def _per_chunk(rows: DataFrame, tables, sums: int, use: Callable, shape: str) -> DataFrame:
    """Apply ``use`` to every chunk with its texts and the answers it got."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        return use(*_read_chunk(next(rows.itertuples()), tables, sums), _unpack_all(rows["n"].iloc[1:]))

    return rows.groupBy("chunk").applyInPandas(run, shape)


def _tuning_events(chunk: Chunk, texts: np.ndarray, answers: np.ndarray) -> pd.DataFrame:
    """How often tuning texts have each combination of bucket and (rounded) shares."""
    _, bucket, after, overall = chunk.shares(answers, deleted=1)
    with np.errstate(divide="ignore"):
        steps = [np.maximum(-400, np.round(8 * np.log(p))).astype(np.int64) for p in (after, overall)]
    events = pd.DataFrame({"bucket": bucket, "after": steps[0], "overall": steps[1]})
    return events.value_counts().rename("n").reset_index()


def mixture_weights(events: pd.DataFrame, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights (after, overall, even) per context bucket, by expectation-maximisation."""
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    if events.empty:
        return np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    bucket, n = events["bucket"].to_numpy(), events["n"].to_numpy(float)
    shares = np.stack([
        *(np.where(events[c] > -400, np.exp(events[c].to_numpy(float) / 8), 0.0) for c in ("after", "overall")),
        np.full(len(events), 1.0 / (distinct + 1))], axis=1)
    for _ in range(rounds):
        parts = weights[bucket] * shares
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, p, BUCKETS) for p in parts.T], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0, 0] = 0  # nothing follows a context never seen
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """Log10 probability of every text under a model of the rows that are not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; ``tuning`` marks the training rows
    on which mixture weights are learned.  Texts are lower-cased (A-Z) and end
    in one end token.  Returns per row ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one word model) and ``score``.  Null and empty texts have their end
    only; repeated rows count and are scored each; without training rows every
    token is unknown.
    """
    doc_id, held_out = F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False))
    tuning = F.coalesce(tuning, F.lit(False))
    rows = docs.select(
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("no_id"),
        held_out.alias("held_out"), (tuning & ~held_out).alias("tuning"), "text")
    training = rows.where(~F.col("held_out"))
    known = build_tables(training, write_stage(count_words(training), "word_counts"))
    tables = docs.sparkSession.sparkContext.broadcast(known)
    sums = max(SUMS, known.tokens // SUM_TOKENS)
    texts = _number_words(rows, tables)
    answers = _ask(texts, tables, sums).groupBy("bucket").applyInPandas(_add_up, ROWS)
    chunks = texts.union(write_stage(answers, "count_answers"))
    events = _per_chunk(
        chunks.where("tuning"), tables, sums, _tuning_events, "bucket int, after int, overall int, n long")
    events = events.groupBy("bucket", "after", "overall").agg(F.sum("n").alias("n")).toPandas()
    weights = mixture_weights(events, known.distinct)
    if not known.tokens:
        weights = np.tile([0.0, 0.0, 1.0], (BUCKETS, 1))
    even = 1.0 / (known.distinct + 1)
    slots = float(known.tokens + known.distinct + 1)

    def score(chunk: Chunk, texts: np.ndarray, answers: np.ndarray) -> pd.DataFrame:
        seen, bucket, after, overall = chunk.shares(answers)
        w = weights[bucket]
        chance = np.log10(w[:, 0] * after + w[:, 1] * overall + w[:, 2] * even)
        owner = np.repeat(np.arange(len(texts)), texts["length"])
        sums = [np.bincount(owner, v, len(texts)) for v in (seen > 0, np.log10((seen + 1) / slots), chance)]
        return pd.DataFrame({
            "doc_id": texts["doc_id"], "no_id": texts["no_id"], "held_out": texts["held_out"],
            "n_tokens": texts["length"], "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})

    shape = "doc_id long, no_id boolean, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return _per_chunk(chunks, tables, sums, score, shape).select(
        F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "held_out", "n_tokens", "n_known",
        F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")
