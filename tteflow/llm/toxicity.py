"""Find toxic documents and the sentences that make them so.

Only documents are labelled, not sentences.  A sentence gets a probability
from its words; a document is toxic if at least one sentence is, which is the
noisy-or of the sentence probabilities.  Training pushes that combined
probability towards the document labels and so learns which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = ".,;:!?\"'()[]"
#: Beginnings of words of these lengths are features beside the word itself, as stems.
STEMS = (4, 5, 6)


def word_features(word: str) -> list[str]:
    """The word and its beginnings, each marked by a dash."""
    word = word.strip(EDGES)
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)] if word else []


class SentenceModel(dict):
    """Weight of every word in a sentence's log-odds, worked out on first use.

    ``weights`` maps features to weights.  At most ``remember`` words are kept.
    """

    def __init__(self, weights: dict[str, float], bias: float, remember: int = 200_000):
        super().__init__()
        self.weights, self.bias, self.remember = weights, bias, remember

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias, self.remember)

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < self.remember:
            self[word] = weight
        return weight

    def log_odds(self, text: str | None) -> np.ndarray:
        """Log-odds of every sentence of ``text`` to be toxic."""
        lowered = text.lower() if isinstance(text, str) else ""
        words = self.__getitem__
        return self.bias + np.array([sum(map(words, s.split())) for s in SENTENCE.findall(lowered)])

    def score(self, text: str | None) -> float:
        """Probability that at least one sentence is toxic; 0 without sentences."""
        return float(-np.expm1(-np.logaddexp(0.0, self.log_odds(text)).sum()))

    def offending(self, text: str | None, threshold: float = 0.5) -> list[tuple[int, int, float]]:
        """Start, end and probability of the sentences at or above ``threshold``."""
        if not isinstance(text, str):
            return []
        found = []
        for sentence in SENTENCE.finditer(text):
            odds = self.bias + sum(map(self.__getitem__, sentence[0].lower().split()))
            chance = float(np.exp(-np.logaddexp(0.0, -odds)))
            if chance >= threshold:
                found.append((sentence.start(), sentence.end(), chance))
        return found


def _choose_features(texts: list[str], toxic: np.ndarray, most: int) -> list[str]:
    """The features whose presence differs most between toxic and other documents."""
    with_it = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        with_it[int(label)].update({f for w in set(text.lower().split()) for f in word_features(w)})
    names = [f for f in with_it[0].keys() | with_it[1].keys() if with_it[0][f] + with_it[1][f] >= 3]
    if not names:
        return []
    clean, bad = (np.array([side[f] for f in names], float) for side in with_it)
    n, n_bad = len(texts), toxic.sum()
    expected = (clean + bad) * n_bad / n
    chi = (bad - expected) ** 2 / np.maximum(expected * (1 - (clean + bad) / n) * (1 - n_bad / n), 1e-9)
    order = sorted(range(len(names)), key=lambda i: (-chi[i], names[i]))
    return [names[i] for i in order[:most]]


def train(texts: list[str], toxic: np.ndarray, most_features: int = 1024, steps: int = 300) -> SentenceModel:
    """Fit sentence weights to document labels through the noisy-or."""
    toxic = np.asarray(toxic, float)
    if not len(toxic) or toxic.min() == toxic.max():
        return SentenceModel({}, 40.0 if len(toxic) and toxic[0] else -40.0)
    names = _choose_features(texts, toxic, most_features)
    index = {f: i for i, f in enumerate(names)}
    feature, sentence, document = [], [], []
    for d, text in enumerate(texts):
        for s in SENTENCE.findall(text.lower()):
            known = [index[f] for w in s.split() for f in word_features(w) if f in index]
            feature.extend(known)
            sentence.extend([len(document)] * len(known))
            document.append(d)
    feature, sentence, document = (np.array(x, np.int64) for x in (feature, sentence, document))
    weights, moment, scale = (np.zeros(len(names) + 1) for _ in range(3))
    weights[-1] = -6.0
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(sentence, weights[feature], len(document))
        none = -np.bincount(document, np.logaddexp(0.0, odds), len(texts))  # log P(no sentence is toxic)
        none = np.minimum(none, -1e-12)
        pull = np.where(toxic == 1, 1.0 / np.expm1(np.minimum(-none, 700.0)), -1.0)
        slope = -pull[document] * np.exp(-np.logaddexp(0.0, -odds)) / len(texts)
        gradient = np.append(np.bincount(feature, slope[sentence], len(names)), slope.sum())
        gradient[:-1] += 1e-6 * weights[:-1]
        moment += 0.1 * (gradient - moment)
        scale += 0.001 * (gradient**2 - scale)
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8000, longest: int = 1 << 16) -> SentenceModel:
    """Train on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored, and of
    several labels the largest counts).  The sample holds the ``sample`` labelled
    ids with the smallest hashes; texts over ``longest`` bytes are not learned
    from.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = 0.7) -> DataFrame:
    """Add ``toxic_score``, ``toxic`` and the offending sentences to every document.

    ``toxic_spans`` lists start, end (code points) and probability of sentences
    more likely toxic than not, in documents at or above ``threshold``.  Null and
    empty texts have score 0; repeated rows are scored alike.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores = np.array([model.score(t) for t in texts])
            spans = [model.offending(t) if s >= threshold else [] for t, s in zip(texts, scores)]
            yield pd.DataFrame({"score": scores, "spans": spans})

    shape = "score double, spans array<struct<start:int,end:int,chance:double>>"
    scored = docs.withColumn("_found", F.pandas_udf(run, shape)(F.col("text")))
    return scored.withColumns({
        "toxic_score": F.col("_found.score"),
        "toxic": (F.col("_found.score") >= threshold).cast("int"),
        "toxic_spans": F.col("_found.spans"),
    }).drop("_found")


def drop_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their own columns only."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.where(F.pandas_udf(run, "double")(F.col("text")) < threshold)
