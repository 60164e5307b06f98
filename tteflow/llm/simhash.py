"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Each text becomes a 64-bit fingerprint.  Two fingerprints that differ in few
bits agree on some whole blocks of bits, so candidates meet in buckets keyed
by those blocks.  Inside a bucket the fingerprints are stored as vertical bit
planes: one machine word holds the same bit of 64 fingerprints, and bitwise
carry-save counters add up 64 distances at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tteflow.llm.components import connected_components
from tteflow.llm.text import text_bytes, text_key
from tteflow.session import write_stage

BITS = 64
SEED = 42
ALL = np.uint64(2**64 - 1)

#: Fingerprints compared in one piece; larger buckets are split into pairs of pieces.
PIECE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned number.

    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        joined = iter([b" ".join(words)])
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    total = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, total, 1 << 16):
        n = min(1 << 16, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED, n)), np.uint64, n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed 64-bit column."""

    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.withColumn(name, F.pandas_udf(simhash, "long")(F.col("text")))


def _near(prints: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of fingerprints within ``radius``, as words of 64 answers.

    ``starts`` marks the first row of each group in ``prints``.  Returns, for
    every row and word of later rows in its group that holds a hit: the row,
    the word's place in the group and the hits as bits.
    """
    n = len(prints)
    sizes = np.diff(np.append(starts, n))
    place = np.arange(n) - np.repeat(starts, sizes)
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    word_of = np.repeat(first_word, sizes) + place // 64
    lane = (place % 64).astype(np.uint64)
    begins = np.flatnonzero(np.diff(word_of, prepend=-1))
    planes = [np.bitwise_or.reduceat((prints >> np.uint64(b) & np.uint64(1)) << lane, begins) for b in range(BITS)]
    filled = np.bitwise_or.reduceat(np.uint64(1) << lane, begins)

    # A row is compared with its own word (later lanes only) and all later words.
    spans = np.repeat(words, sizes) - place // 64
    found = []
    ends = np.cumsum(spans)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + (1 << 16), "right")))
        span = spans[low:high]
        row = np.repeat(np.arange(low, high), span)
        ahead = np.arange(len(row)) - np.repeat(np.cumsum(span) - span, span)
        word = word_of[row] + ahead
        later = np.where(ahead == 0, ALL << lane[row] << np.uint64(1), ALL)
        found.append(_count_block(prints, planes, row, word, filled[word] & later, ahead + place[row] // 64, radius))
        low = high
    return tuple(np.concatenate(x) for x in zip(*found))


def _count_block(prints, planes, row, word, open_lanes, at, radius):
    """Add up distances plane by plane; drop words in which every distance exceeds ``radius``."""
    digits = max(1, radius.bit_length())
    preset = 2**digits - 1 - radius  # a counter then overflows at radius + 1
    keep = open_lanes != 0
    row, word, open_lanes, at = row[keep], word[keep], open_lanes[keep], at[keep]
    counter = [np.full(len(row), ALL if preset >> d & 1 else 0, np.uint64) for d in range(digits)]
    for b, plane in enumerate(planes):
        bit = prints[row] >> np.uint64(b) & np.uint64(1)
        carry = plane[word] ^ (np.uint64(0) - bit)
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        open_lanes = open_lanes & ~carry
        if b % 8 == 7:
            keep = open_lanes != 0
            row, word, open_lanes, at = row[keep], word[keep], open_lanes[keep], at[keep]
            counter = [c[keep] for c in counter]
    return row, at, open_lanes


def group_links(prints: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the near pairs inside each group: fewer links than rows."""
    row, at, hits = _near(prints, starts, radius)
    order = np.lexsort((at, row))
    base = starts[np.searchsorted(starts, row[order], "right") - 1]
    root: dict[int, int] = {}
    members: dict[int, int] = {}
    links = []

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for r, start, k, bits in zip(row[order].tolist(), base.tolist(), at[order].tolist(), hits[order].tolist()):
        bits <<= 64 * k
        top = find(r)
        bits &= ~members.setdefault(top, 1 << (r - start))
        while bits:
            other = start + (bits & -bits).bit_length() - 1
            links.append((r, other))
            old = find(other)
            root[old] = top
            members[top] |= members.pop(old, 1 << (old - start))
            bits &= ~members[top]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _bucket_links(radius: int):
    """Partition function: link near fingerprints of each bucket, sorted by bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            keys = rows[["t", "key", "i", "j"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            a, b = group_links(rows["fp"].to_numpy().view(np.uint64), starts, radius)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            keys = rows[["t", "key", "i", "j"]].to_numpy()
            last = np.flatnonzero((keys != keys[-1]).any(axis=1)) if len(rows) else []
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield links(rows.iloc[:cut])
            waiting = rows.iloc[cut:].reset_index(drop=True)
        if waiting is not None and len(waiting):
            yield links(waiting)

    return run


def near_fingerprints(prints: DataFrame, radius: int = 3, piece: int = PIECE) -> DataFrame:
    """Links that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints in ``fp``.  With ``radius + 2`` blocks
    of bits, two such fingerprints agree on at least two blocks, so every pair
    of blocks keys a bucket.  A bucket of more than ``piece`` fingerprints is
    split, and each pair of its pieces is compared by itself.  Links that
    follow from others are left out.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [(x | y) - (1 << BITS if (x | y) >> (BITS - 1) else 0) for x, y in combinations(blocks, 2)]
    buckets = F.array(*[
        F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("key"))
        for t, m in enumerate(masks)])
    keys = prints.select("fp", F.explode(buckets).alias("k")).select("fp", "k.t", "k.key")
    shared = keys.groupBy("t", "key").count().where("count > 1")
    pieces = F.ceil(F.col("count") / piece).cast("int")
    rows = keys.join(shared, ["t", "key"]).withColumn("_pieces", pieces)
    mine = F.pmod(F.xxhash64("fp"), F.col("_pieces")).cast("int")
    rows = rows.withColumn("_mine", mine).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    rows = rows.select(
        "fp", "t", "key", F.least("_mine", "_other").alias("i"), F.greatest("_mine", "_other").alias("j"))
    dealt = rows.repartition("t", "key", "i", "j").sortWithinPartitions("t", "key", "i", "j", "fp")
    return dealt.mapInPandas(_bucket_links(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group near-duplicate documents by chains of close fingerprints.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest
    id of the group; null only if no row of it has one), ``component_print``
    (a key of the group that is never null) and ``text_key``.  Null and empty
    texts have fingerprint zero and are grouped like any others; repeated rows
    stay; an empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    rows = write_stage(with_fingerprints(keyed, shingle, "fp").drop("text"), "simhash_prints")
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(prints.select("fp"), radius))
    linked = prints.join(roots.toDF("fp", "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    linked = write_stage(linked, "simhash_groups")
    first = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(first, "root").select("fp", "component_id", F.col("root").alias("component_print"))
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
        "component_id", "component_print", "text_key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep exactly one row of ``docs`` from each group of near-duplicates.

    The row with the smallest ``doc_id`` stays (rows without an id come last),
    with all its columns.
    """
    groups = near_duplicates(docs, shingle, radius)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    kept = groups.groupBy("component_print").agg(F.min(order).alias("r"))
    kept = kept.select(F.struct("r.doc_id", "r.text_key").alias("_row"))
    rows = docs.withColumn("_row", F.struct("doc_id", text_key(F.col("text")).alias("text_key")))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
