"""Find documents that contain items of a benchmark.

The items form an inverted index with BM25 impacts.  Every passage of every
document is a query against it.  Items stand in blocks, and the largest impact
of each term in a block bounds what any item of the block can score; only
blocks whose bound reaches the threshold are scored.  Items above their
threshold count as leaked if the passage also overlaps their question and
answer.
"""

from __future__ import annotations

import math
import string
import sys
import unicodedata
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tteflow.llm.text import refuse_taken, text_bytes

#: Items per index; a larger benchmark is searched in several passes.
INDEX_ITEMS = 20_000
#: Punctuation and symbols, in ASCII and beyond.
MARKS = string.punctuation.encode()
OTHER_MARKS = frozenset(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c)[0] in "PS")
K1, B = 1.2, 0.75
#: Words handled at once inside a task.
CHUNK = 400_000


def normal_words(text: str | None) -> list[bytes]:
    """Words of ``text`` without regard to case, punctuation and symbols."""
    if isinstance(text, str):
        text = text.casefold()
        if not text.isascii():
            for mark in OTHER_MARKS.intersection(text):
                text = text.replace(mark, "")
    return text_bytes(text).translate(None, MARKS).split()


def shingles(words: list, size: int = 5) -> set[tuple]:
    """Word runs of ``size``; a shorter list is one run."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class ItemIndex:
    """BM25 index of benchmark items.

    ``items`` are (id, question, answer) with texts; a null answer is taken from
    the last quarter of the question's words; it may miss one word if the whole
    item's word runs are found.  ``share`` of an item's score
    against itself is its threshold.
    """

    def __init__(self, items: list[tuple], share: float = 0.5, block: int = 8, overlap: float = 0.8):
        self.overlap, self.block = overlap, block
        self.ids, self.questions, self.answers, self.wholes, terms = [], [], [], [], []
        for item_id, question, answer in items:
            q, a = normal_words(question), normal_words(answer)
            if not q and not a:
                continue
            cut = len(q) if a else math.ceil(len(q) * 0.75)
            self.ids.append(item_id)
            self.questions.append(shingles(q[:cut]))
            self.answers.append(set(a or q[cut:]))
            self.wholes.append(set() if a else shingles(q))
            terms.append(Counter(q + a))
        lengths = [sum(t.values()) for t in terms]
        mean = sum(lengths) / len(lengths) if lengths else 1.0
        self.longest = max(lengths, default=1)
        found_in = Counter(w for t in terms for w in t)
        self.vocabulary = {w: i for i, w in enumerate(found_in)}
        self.impacts, self.thresholds, bounds = [], np.zeros(len(terms)), defaultdict(float)
        needed = np.full(-(-len(terms) // block), np.inf)
        for i, (counts, length) in enumerate(zip(terms, lengths)):
            norm = K1 * (1 - B + B * length / mean)
            impact = {
                self.vocabulary[w]: math.log(1 + (len(terms) - found_in[w] + 0.5) / (found_in[w] + 0.5))
                * c * (K1 + 1) / (c + norm) for w, c in counts.items()}
            self.impacts.append(impact)
            total = sum(impact.values())
            self.thresholds[i] = share * total
            # Frequent terms are left out of the first bound; their whole sum is allowed for.
            essential, rest = {}, total
            for term, value in sorted(impact.items(), key=lambda x: -x[1]):
                if rest <= 0.4 * share * total:
                    break
                essential[term] = value
                rest -= value
            needed[i // block] = min(needed[i // block], self.thresholds[i] - rest)
            for term, value in essential.items():
                bounds[term, i // block] = max(bounds[term, i // block], value)
        self.needed = needed - 1e-9
        postings = sorted((t, b, v) for (t, b), v in bounds.items())
        term = np.array([p[0] for p in postings], np.int64)
        self.posting_block = np.array([p[1] for p in postings], np.int64)
        self.posting_bound = np.array([p[2] for p in postings])
        self.first = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))

    def _open_blocks(self, terms: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of passage and block whose bound reaches the block's lowest threshold.

        A passage covers its own cell of words and the next one.
        """
        known = np.flatnonzero(terms >= 0)
        t = terms[known]
        count = self.first[t + 1] - self.first[t]
        posting = np.repeat(self.first[t], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        blocks = max(1, len(self.needed))
        cell = np.repeat(passage[known], count) * blocks + self.posting_block[posting]
        both = np.concatenate([cell, cell - blocks])
        pairs, place = np.unique(both, return_inverse=True)
        bound = np.bincount(place, np.tile(self.posting_bound[posting], 2), len(pairs))
        pairs = pairs[(bound >= self.needed[pairs % blocks]) & (pairs >= 0)]
        return pairs // blocks, pairs % blocks

    def leaks(self, texts: list[str | None]) -> list[list[tuple]]:
        """Leaked items per text: id, BM25 score and share of the question found."""
        found: list[dict] = [{} for _ in texts]
        words, owner, cells = [], [], []
        for i, text in enumerate([*texts, None]):
            if i < len(texts):
                split = normal_words(text)
                if split and self.ids:
                    words += split
                    owner.append(i)
                    cells.append(len(split))
            if words and (i == len(texts) or len(words) >= CHUNK):
                self._search(words, owner, np.array(cells), found)
                words, owner, cells = [], [], []
        return [[(item, *hit) for item, hit in sorted(hits.items())] for hits in found]

    def _search(self, words: list[bytes], owner: list[int], lengths: np.ndarray, found: list[dict]) -> None:
        terms = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        begins = np.cumsum(lengths) - lengths
        text = np.repeat(np.arange(len(lengths)), lengths)
        spare = -(-lengths // self.longest) + 1  # one empty cell keeps texts apart
        first_cell = np.cumsum(spare) - spare + 1
        inside = np.arange(len(words)) - begins[text]
        passages, blocks = self._open_blocks(terms, first_cell[text] + inside // self.longest)
        for passage, block in zip(passages.tolist(), blocks.tolist()):
            t = int(np.searchsorted(first_cell, passage + 1, "right")) - 1
            low = max(0, passage - int(first_cell[t])) * self.longest + int(begins[t])
            high = min(low + 2 * self.longest, int(begins[t] + lengths[t]))
            self._score(words[low:high], set(terms[low:high].tolist()), block, found[owner[t]])

    @staticmethod
    def _found(wanted: set[tuple], runs: dict[int, set[tuple]]) -> float:
        """Share of the ``wanted`` word runs that are among ``runs``."""
        return len(wanted & runs[len(next(iter(wanted)))]) / len(wanted) if wanted else 1.0

    def _score(self, passage: list[bytes], terms: set[int], block: int, hits: dict) -> None:
        runs = None
        for i in range(block * self.block, min((block + 1) * self.block, len(self.ids))):
            score = sum(v for term, v in self.impacts[i].items() if term in terms)
            if score < self.thresholds[i] - 1e-9:
                continue
            runs = runs or {size: shingles(passage, size) for size in range(1, 6)}
            asked = self._found(self.questions[i], runs)
            answer = self.answers[i]
            missed = len(answer.difference(passage))
            answered = missed <= (1 - self.overlap) * len(answer) + 1e-9 or (
                missed == 1 and bool(self.wholes[i]) and self._found(self.wholes[i], runs) >= self.overlap)
            if asked >= self.overlap and answered:
                hits[self.ids[i]] = max(hits.get(self.ids[i], (0.0, 0.0)), (score, asked))


def _indexes(items: DataFrame, most: int = INDEX_ITEMS):
    """One index per part of the benchmark, each of about ``most`` items."""
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    question = F.col("question") if "question" in items.columns else F.col("text")
    table = items.select("item_id", question.alias("question"), answer.alias("answer")).where("item_id is not null")
    parts = max(1, -(-table.count() // most))
    for part in range(parts):
        rows = table.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "question")
        yield ItemIndex([tuple(r) for r in rows.collect()])


def _search_column(index: ItemIndex) -> Column:
    """The items of one index that ``text`` contains."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(index.leaks(texts.tolist()), dtype=object)

    return F.pandas_udf(run, "array<struct<item_id:long,score:double,overlap:double>>")(F.col("text"))


def with_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``leaks``: the benchmark items each text contains.

    ``items`` has ``item_id`` and either ``text`` or ``question`` and
    ``answer``.  At least 0.8 of the question's five-word runs and of the
    answer's words must stand in one passage, whatever their case and marks.  Null and empty texts contain
    nothing; items without words are never found.
    """
    refuse_taken(docs, "leaks")
    found = [_search_column(index) for index in _indexes(items)]
    return docs.withColumn("leaks", F.concat(*found))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item of the benchmark."""
    return with_leaks(docs, items).where(F.size("leaks") == 0).drop("leaks")
