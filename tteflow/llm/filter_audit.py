"""How quality filters interact: what each removes when it runs after others.

Every filter has one table of the ids that fail it.  For a filter that runs after some
others, an anti join of its table with theirs gives what it still removes, and a semi
join what they had removed before it.  One pair of joins covers all sets of earlier
filters at once: each id appears once for every set it matters to.  All orders of the
filters are then read from these counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tteflow.llm.text import WORD, text_key
from tteflow.session import write_stage

COUNTS = ["removed", "redundant", "good_lost", "toxic_lost"]


def text_rules(text: Column) -> dict[str, Column]:
    """Failing conditions that look at one text: short, repetitive, shouting, full of symbols.

    Their letters are A (under 200 words), B (under half of the words distinct), C (over
    3% capitals A-Z) and D (any of ``#$%&*|``).
    """
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n < 200,
        "B": 100 * distinct < 50 * n,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Ids with their language, and one written table of failing ids for each filter.

    Filters are those of ``text_rules`` and E: a document with a smaller id has the same
    text.  ``docs`` needs ``doc_id``, ``text`` and ``lang``; null texts are empty.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    rules = text_rules(whole)
    ids = write_stage(docs.select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), text_key(whole).alias("text"),
        *[rule.alias(name) for name, rule in rules.items()]), "filter_flags")
    tables = {name: ids.where(name).select("id", "part") for name in rules}
    # The smallest id of a text passes; every other row with that text fails.
    first = ids.groupBy("text").agg(F.min("id").alias("id"))
    tables["E"] = ids.join(first.hint("merge"), ["text", "id"], "left_anti").where("id is not null").select("id", "part")
    return ids.select("id", "part"), {name: write_stage(t, f"fails_{name}") for name, t in tables.items()}


def _sets(names: list[str]) -> list[str]:
    return ["".join(s) for size in range(len(names) + 1) for s in combinations(names, size)]


def _losses(tables: Mapping[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Per part, filter and set of earlier filters (``before``): the counts of ``COUNTS``."""
    names = sorted(tables)
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))

    def sets(name: str, inside: bool) -> Column:
        return F.array(*[F.lit(s) for s in _sets(names) if (name in s) == inside])

    # Lists of ids grow with the corpus, and Spark takes exploded ones for small: merge, never broadcast.
    failing = reduce(DataFrame.union, [t.withColumn("filter", F.lit(name)) for name, t in tables.items()])
    failing = failing.join(marked.hint("merge"), "id", "left").fillna(0, ["good", "toxic"]).withColumn(
        "before", F.explode(F.coalesce(*[F.when(F.col("filter") == name, sets(name, False)) for name in names])))
    earlier = reduce(DataFrame.union, [
        t.select("id", F.explode(sets(name, True)).alias("before")) for name, t in tables.items()]).hint("merge")
    failing, none = write_stage(failing, "filter_failures"), F.lit(0).cast("long")
    removed = failing.join(earlier, ["id", "before"], "left_anti").select(
        "part", "filter", "before", F.lit(1).alias("removed"), none.alias("redundant"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"))
    redundant = failing.join(earlier, ["id", "before"], "left_semi").select(
        "part", "filter", "before", none, F.lit(1), none, none)
    return removed.union(redundant).groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit(ids: DataFrame, tables: Mapping[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Effect of every filter in every order, for each part of the corpus.

    ``ids`` lists all documents (``id``, ``part``) and ``tables`` maps a one-letter filter to
    the ids that fail it, in the same columns.  One row per part, order and step: documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), labelled documents lost (``good_lost``,
    ``toxic_lost``), and ``shapley``: what the filter removes, summed over all orders.
    Steps that remove nothing have zeros.  Rows that share an id share their verdicts;
    an empty table gives no rows.
    """
    names = sorted(tables)
    losses = write_stage(_losses(tables, labels), "filter_losses")
    others, n = F.length("before"), len(names)
    orders_with = reduce(lambda rest, k: F.when(others == k, math.factorial(k) * math.factorial(n - 1 - k)).otherwise(rest),
                         range(n), F.lit(0))
    per_filter = losses.groupBy("part", "filter").agg(
        F.sum(F.when(others == n - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders_with).alias("shapley"))

    orders = F.array(*[F.lit("".join(p)) for p in permutations(names)])
    steps = ids.groupBy("part").agg(F.count(F.lit(1)).alias("documents")).withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    letters = F.split(F.expr("left(filter_order, step - 1)"), "")
    steps = steps.withColumns({
        "filter": F.substring("filter_order", F.col("step"), F.lit(1)), "before": F.array_join(F.array_sort(letters), "")})
    found = steps.join(losses, ["part", "filter", "before"], "left").join(per_filter, ["part", "filter"], "left").fillna(0)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return found.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
