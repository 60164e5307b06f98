"""Mix sources to target weights by random keys, prefix sums and exact cuts.

Every document gets a random key by hashing.  Within a source, documents are
taken in key order until the source's budget is met; a source whose budget
exceeds its size is first taken whole, once per epoch.  The cut is found from
prefix sums over key ranges, so no task ever sorts a whole source, and the
final decision is a comparison of each row with one small row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tteflow.llm.text import word_count
from tteflow.operators.windows import split_row_number
from tteflow.session import write_stage

#: Key ranges per source whose word counts are summed first: 2 ** RANGE_BITS.
RANGE_BITS = 16


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with its number of words ``_size`` and random key ``_key``."""
    sized = docs.withColumn("_size", word_count(F.col("text")))
    return sized.withColumn("_key", F.xxhash64(F.lit("mix"), "doc_id", "_size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words to take per source: its share by weight, at most ``max_epochs`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code point order (null last) take the ``weights`` in turn and share the sum
    of all sizes.  What a source cannot take is shared among the others by
    weight until none is above its limit; each round of that is one small
    aggregation.  Adds ``target``.
    """
    named = sizes.withColumns({
        "_none": F.col("source").isNull(), "_name": F.coalesce(F.col("source"), F.lit(""))})
    ranked = split_row_number(named, [], ["_none", "_name"], "_rank")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int") + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
    table = write_stage(ranked.select("source", "source_size", weight.alias("_weight")), "source_weights")
    limit = F.col("source_size") * float(max_epochs)
    per_weight, full_before = 0.0, None
    while True:
        full = F.col("_weight") * F.lit(per_weight) >= limit
        row = table.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("open"),
            F.sum(full.cast("long")).alias("full"),
        ).first()
        if row["full"] == full_before or not row["open"]:
            break
        full_before = row["full"]
        per_weight = (row["total"] - row["given"]) / row["open"]
    return table.select(
        "source", "source_size",
        F.least(limit, F.col("_weight") * F.lit(per_weight)).alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, the key at which the last epoch ends, and that key's share."""
    size = F.col("source_size")
    epochs = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long")
    wanted = targets.withColumn("_epochs", epochs).withColumn(
        "_rest", F.round(F.col("target") - F.col("_epochs") * size).cast("long"))
    key_range = F.shiftright(F.col("_key"), 64 - RANGE_BITS)
    by_range = sized.groupBy("source", key_range.alias("_range")).agg(F.sum("_size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = by_range.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    open_sources = wanted.where("_rest > 0").select(F.col("source").alias("_of"), "_rest")
    crossing = ranges.join(open_sources, F.col("source").eqNullSafe(F.col("_of"))).where(
        (F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_words")))
    crossing = crossing.select("_of", F.col("_range").alias("_at"), "_before", "_rest")
    inside = sized.select("source", "_size", "_key").join(
        crossing, F.col("source").eqNullSafe(F.col("_of")) & (key_range == F.col("_at")))
    keys = inside.groupBy("_of", "_key", "_before", "_rest").agg(F.sum("_size").alias("_words"))
    up_to = Window.partitionBy("_of").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_rest") - F.col("_before") - F.coalesce(F.sum("_words").over(up_to), F.lit(0))
    cut = keys.withColumn("_left", left).where("_left > 0 and _left <= _words").select(
        "_of", F.col("_key").alias("_cut"), (F.col("_left") / F.col("_words")).alias("_share"))
    return wanted.join(cut, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_epochs", "_cut", "_share")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """How many words of every document a mix to source weights takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per
    input row: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    The document at which a source's budget ends gives only its missing words,
    so each source meets its target to the word.  Null and empty texts have no
    words; a null source is a source of its own; repeated rows share one key
    and so one fate; an empty table gives an empty result.
    """
    sized = write_stage(_sized(docs).select("doc_id", "source", "_size", "_key"), "mix_sizes")
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    cuts = write_stage(_cuts(sized, source_targets(sizes, weights, max_epochs)), "mix_cuts")
    size, key = F.col("_size"), F.col("_key")
    last = F.when(key < F.col("_cut"), size).when(
        key == F.col("_cut"), F.round(size * F.col("_share")).cast("long")).otherwise(F.lit(0))
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", size.alias("size"), "source_size", "target",
        (F.col("_epochs") * size + last).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated once per epoch that takes them.

    Follows the same keys and cuts as ``plan_mix``, but keeps documents whole:
    the one at which a source's budget ends stays if at least half of it fits.
    All columns of ``docs`` are returned unchanged.
    """
    columns = docs.columns
    small = write_stage(_sized(docs).select("source", "_size", "_key"), "mix_sizes")
    sizes = small.groupBy("source").agg(F.sum("_size").alias("source_size"))
    cuts = write_stage(_cuts(small, source_targets(sizes, weights, max_epochs)), "mix_cuts")
    key, cut = F.col("_key"), F.col("_cut")
    last = F.when((key < cut) | ((key == cut) & (F.col("_share") >= 0.5)), 1).otherwise(0)
    taken = _sized(docs).join(
        cuts.select("_source", "_epochs", "_cut", "_share"), F.col("source").eqNullSafe(F.col("_source")))
    copies = taken.withColumn("_copies", (F.col("_epochs") + last).cast("int")).where("_copies > 0")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*columns)
