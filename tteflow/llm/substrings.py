"""Find passages that repeat across documents, by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the smallest
hash among its short word runs.  Neighbouring windows mostly share a minimiser,
so they travel as one packed string (a super-k-mer) to the bucket of that
minimiser, where all equal windows meet.  Sorting the bucket's windows finds
the first document of each.  Only buckets that can hold a repeat are filled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tteflow.llm.text import text_bytes
from tteflow.session import write_stage

#: Words per run whose hash can be a minimiser.
RUN = 8
#: Size of the filters that tell which minimisers occur in several documents.
FILTER_BITS = 27
#: Super-k-mers per bucket; windows of larger buckets are counted by digest instead.
BUCKET = 20_000
#: Words handled at once inside a task.
CHUNK = 400_000


def _minimisers(texts: list[bytes], window: int) -> Iterator[tuple]:
    """Super-k-mers of ``texts`` in chunks.

    Yields the words of a chunk, and per super-k-mer: its text's index, the
    chunk position of its first word, the position within the text, its number
    of windows and its minimiser.
    """
    words, owner, offset = [], [], []
    for i, text in enumerate([*texts, None]):
        if text is not None:
            split = text.split()
            if len(split) >= window:
                words += split
                owner.append(i)
                offset.append(len(split))
        if words and (text is None or len(words) >= CHUNK):
            yield words, *_super_kmers(words, np.array(owner), np.array(offset), window)
            words, owner, offset = [], [], []


def _super_kmers(words, owner, lengths, window):
    run = min(RUN, window)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - run + 1
    grams = np.zeros(n, np.uint64)
    for i in range(run):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)

    # Smallest run hash of every window, by doubling the width covered.
    width, span, least = 1, window - run + 1, grams
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])

    begins = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(owner)), lengths)[:len(least)]
    inside = np.arange(len(least)) + window <= (begins + lengths)[text]
    at = np.flatnonzero(inside)
    new = np.r_[True, (np.diff(at) > 1) | (np.diff(text[at]) > 0) | (least[at][1:] != least[at][:-1])]
    first = np.flatnonzero(new)
    start = at[first]
    count = np.diff(np.append(first, len(at)))
    return owner[text[start]], start, start - begins[text[start]], count, least[start].view(np.int64)


def _shared_minimisers(docs: DataFrame, window: int) -> DataFrame:
    """Minimisers that occur in more than one document, with their number of super-k-mers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for _, owner, _, _, _, least in _minimisers([text_bytes(t) for t in batch["text"]], window):
                seen = pd.DataFrame({"m": least, "id": ids[owner]}).groupby("m")["id"].agg(["min", "max", "size"])
                yield seen.reset_index()

    found = docs.select("doc_id", "text").mapInPandas(run, "m long, min long, max long, size long")
    totals = found.groupBy("m").agg(F.min("min").alias("lo"), F.max("max").alias("hi"), F.sum("size").alias("n"))
    return write_stage(totals.where("lo < hi").select("m", "n"), "minimisers")


def _filter(minimisers: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit per hashed minimiser; its size is fixed, however many there are.

    Minimisers may share a bit.  That only lets some super-k-mers travel that
    could have stayed; it never leaves one out.
    """
    place = F.col("m").bitwiseAND(F.lit((1 << bits) - 1))
    one = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = minimisers.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(one).alias("set")).toPandas()
    words = np.zeros(1 << (bits - 6), np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["set"].to_numpy(np.int64)
    return words.view(np.uint64)


def _in_filter(words: np.ndarray, minimisers: np.ndarray) -> np.ndarray:
    place = minimisers.view(np.uint64) & np.uint64(64 * len(words) - 1)
    return (words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bucket_repeats(doc: np.ndarray, packed: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Repeated stretches in one bucket: row, first window and last window.

    A window repeats when an equal one belongs to a smaller document id.
    """
    order = np.argsort(doc, kind="stable").tolist()
    kinds: dict[bytes, list[int]] = {}
    for r in order:
        kinds.setdefault(packed[r], []).append(r)
    entries, counts = [], []
    for kind, (text, rows) in enumerate(kinds.items()):
        ends = [0, *(i + 1 for i, c in enumerate(text) if c == 32), len(text) + 1]
        n = len(ends) - window
        counts.append(n)
        if len(kinds) > 1:
            smallest = int(doc[rows[0]])
            entries += [(text[ends[i]:ends[i + window] - 1], smallest, kind, i) for i in range(n)]
    first = [np.full(n, doc[rows[0]]) for n, rows in zip(counts, kinds.values())]
    entries.sort()
    last = None
    for words, smallest, kind, i in entries:
        if words != last:
            last, owner = words, smallest
        first[kind][i] = owner
    found = []
    for owners, rows in zip(first, kinds.values()):
        for r in rows:
            repeats = owners < doc[r]
            if repeats.all():
                found.append((r, 0, len(owners) - 1))
            elif repeats.any():
                edges = np.flatnonzero(np.diff(np.r_[False, repeats, False]))
                found += [(r, int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]
    return found


def _repeats_in_buckets(window: int):
    """Partition function over super-k-mers sorted by minimiser."""

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        doc, packed, m = (rows[c].to_numpy() for c in ("doc_id", "packed", "m"))
        starts = np.flatnonzero(np.r_[True, m[1:] != m[:-1]])
        found = []
        for a, b in zip(starts, np.append(starts[1:], len(m))):
            if b - a > 1 and doc[a:b].min() < doc[a:b].max():
                found += [(a + r, x, y) for r, x, y in _bucket_repeats(doc[a:b], packed[a:b], window)]
        at = np.array(found, np.int64).reshape(-1, 3)
        begin = rows["start"].to_numpy()[at[:, 0]]
        return pd.DataFrame({
            "doc_id": doc[at[:, 0]], "row": rows["row"].to_numpy()[at[:, 0]],
            "from": begin + at[:, 1], "to": begin + at[:, 2] + window})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            m = rows["m"].to_numpy()
            cut = int(np.flatnonzero(m != m[-1])[-1]) + 1 if len(m) and (m != m[-1]).any() else 0
            if cut:
                yield repeats(rows.iloc[:cut])
            waiting = rows.iloc[cut:].reset_index(drop=True)
        if waiting is not None and len(waiting):
            yield repeats(waiting)

    return run


def _super_kmer_rows(spark: SparkSession, docs: DataFrame, window: int, shared: np.ndarray, large: np.ndarray):
    """Packed super-k-mers of ordinary buckets, and single window digests of large ones."""
    filters = spark.sparkContext.broadcast((shared, large))

    def chunks(batches: Iterator[pd.DataFrame], of_large: bool):
        in_shared, in_large = filters.value
        for batch in batches:
            ids, rows = batch["doc_id"].to_numpy(), batch["row"].to_numpy()
            for words, owner, at, start, count, least in _minimisers([text_bytes(t) for t in batch["text"]], window):
                keep = _in_filter(in_shared, least) & (_in_filter(in_large, least) == of_large)
                yield words, at[keep], count[keep], {
                    "doc_id": ids[owner[keep]], "row": rows[owner[keep]], "start": start[keep], "m": least[keep]}

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, at, count, columns in chunks(batches, False):
            ends = (at + count + window - 1).tolist()
            yield pd.DataFrame(columns | {"packed": [b" ".join(words[a:b]) for a, b in zip(at.tolist(), ends)]})

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, at, count, columns in chunks(batches, True):
            ahead = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            first = (np.repeat(at, count) + ahead).tolist()
            each = {c: np.repeat(v, count) for c, v in columns.items() if c != "m"}
            digest = [xxhash.xxh3_128_digest(b" ".join(words[a:a + window])) for a in first]
            yield pd.DataFrame(each | {"start": each["start"] + ahead, "digest": digest})

    keys = "doc_id long, row long, start long"
    return (
        docs.mapInPandas(packed, f"{keys}, m long, packed binary"),
        docs.mapInPandas(digests, f"{keys}, digest binary") if large.any() else None,
    )


def repeated_spans(docs: DataFrame, window: int = 50, bucket: int = BUCKET) -> DataFrame:
    """Add ``spans``: the word ranges of each text that repeat an earlier document.

    ``docs`` needs ``doc_id`` and ``text``.  A word lies in a span when some
    ``window`` of consecutive words around it also stands in a document with a
    smaller id.  Spans count words from 0, exclude their end and may overlap;
    null means none.  Texts shorter than a window, null texts and rows without
    an id neither have spans nor cause any; rows that share an id never repeat
    each other.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("row", F.xxhash64("text"))
    known = rows.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "row", "text")
    minimisers = _shared_minimisers(known, window)
    shared, large = _filter(minimisers), _filter(minimisers.where(F.col("n") > bucket))
    packed, digests = _super_kmer_rows(spark, known, window, shared, large)
    spans = packed.repartition("m").sortWithinPartitions("m").mapInPandas(
        _repeats_in_buckets(window), "doc_id long, row long, from long, to long")
    if digests is not None:
        first = digests.groupBy("digest").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
        again = digests.join(first.where("lo < hi"), "digest").where("doc_id > lo")
        spans = spans.union(again.select("doc_id", "row", "start", F.col("start") + window))
    by_text = spans.groupBy("doc_id", "row").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    return rows.join(by_text, ["doc_id", "row"], "left").drop("row")


def kept_words(text: str | None, spans) -> tuple[int, list[bytes]]:
    """Number of words of ``text``, and those outside all ``spans``."""
    words = text_bytes(text).split()
    if spans is None or not len(spans):
        return len(words), words
    change = np.zeros(len(words) + 1, np.int64)
    for s in spans:
        change[s["from"]] += 1
        change[s["to"]] -= 1
    keep = np.cumsum(change[:-1]) == 0
    return len(words), [words[i] for i in np.flatnonzero(keep)]


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document with ``spans``: its words, how many go, and a digest of the rest."""

    def run(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, spans):
            n, kept = kept_words(text, ranges)
            out.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256"])

    digest = F.pandas_udf(run, "n_words long, n_removed long, kept_sha256 string")
    return docs.select("doc_id", digest("text", "spans").alias("d")).select("doc_id", "d.*")
