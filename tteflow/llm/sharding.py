"""Shard documents so that equal texts stand together.

Documents with equal texts are linked.  Every linked document starts with a label of its
own (a hash of its id, as a shard number).  Then, round by round, groups take over the
label that most of their members have, as long as its shard has room for all of them:
*label propagation* under quotas.  All members of a group are neighbours, so one count per
group and label stands for all their links.  A group that agreed on a label keeps it, so
links between shards never become more.  Documents without copies fill the shards up at
the end, and row counts differ by one at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tteflow.llm.text import refuse_taken, text_key
from tteflow.operators.windows import running_sums, split_row_number
from tteflow.session import write_stage


def propagate(held: DataFrame, room: list[int]) -> DataFrame:
    """One round: the groups that agree on a label, as ``text_key``, ``shard`` and ``size``.

    ``held`` has ``text_key``, ``shard`` and the number ``n`` of the group's documents with that
    label, and ``room`` the free places of every shard.  A group wants the most common label
    of its members among shards that could take it whole.  Where several want one
    shard, the largest go first, as they end most links per place.
    """
    here = [F.coalesce(F.sum(F.when(F.col("shard") == s, F.col("n"))), F.lit(0)) for s in range(len(room))]
    groups = held.groupBy("text_key").agg(F.sum("n").alias("size"), F.array(*here).alias("here"))
    choices = F.array(*[
        F.when(F.col("size") <= free, F.struct(
            F.col("here")[s].alias("members"), F.xxhash64("text_key", F.lit(s)).alias("tie"), F.lit(s).alias("shard")))
        for s, free in enumerate(room)])
    wanted = groups.select("text_key", "size", (-F.col("size")).alias("rank"), F.array_max(choices)["shard"].alias("shard"))
    wanted = running_sums(wanted.where("shard is not null"), ["shard"], ["rank", "text_key"], {"taken": F.col("size")})
    fits = _chain([(F.col("shard") == s, F.col("taken") <= free) for s, free in enumerate(room)], F.lit(False))
    return write_stage(wanted.where(fits).select("text_key", "shard", "size"), "shard_moves")


def label_copies(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """``text_key`` of every text that stands in several rows, with its ``shard``.

    Rounds go on until no shard has room for a group that is left.  Such a group has a null
    shard, and its rows keep their first labels.
    """
    held = rows.groupBy("text_key", F.col("first_label").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    copied = rows.groupBy("text_key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("text_key")
    held = write_stage(held.join(copied, "text_key", "left_semi"), "shard_labels")
    room, agreed = list(quotas), []
    while True:
        moves = propagate(held, room)
        taken = {r[0]: r[1] for r in moves.groupBy("shard").agg(F.sum("size")).collect()}
        if not taken:
            break
        room = [free - taken.get(s, 0) for s, free in enumerate(room)]
        agreed.append(moves.select("text_key", "shard"))
        held = write_stage(held.join(moves, "text_key", "left_anti"), "shard_labels")
    left = held.select("text_key", F.lit(None).cast("int").alias("shard")).distinct()
    return reduce(DataFrame.union, agreed, left).withColumn("linked", F.lit(True))


def _chain(cases: list[tuple[Column, Column]], default: Column) -> Column:
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), default)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Give every row of ``docs`` a shard and a slot; row counts differ by one at most.

    ``docs`` needs ``doc_id`` and ``text``.  Equal texts are kept together
    as far as a shard has room; a group larger than a shard is spread.  Columns named
    like those it adds are an error.
    Returns the other columns of ``docs`` with ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``text_key``, ``shard`` and ``slot`` (gapless from 0 within
    the shard).  Null texts count as empty, rows with a null id or repeated rows
    are placed like any others, and an empty table gives an empty result.
    """
    refuse_taken(docs, "size", "text_crc32", "text_key", "shard", "slot", "first_label")
    whole = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.withColumns({
        "first_label": F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"),
        "size": (F.octet_length(whole) + 1).cast("long"),
        "text_crc32": F.crc32(F.encode(whole, "UTF-8")),
        "text_key": text_key(F.col("text")),
    }).drop("text")
    rows = write_stage(rows, "shard_rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    labels = label_copies(rows, quotas)
    first = F.when(F.col("linked"), F.col("first_label"))
    placed = rows.join(labels, "text_key", "left").withColumn("_group", F.coalesce("shard", first, F.lit(-1)))
    placed = placed.drop("shard", "linked", "first_label").withColumns({
        "_id": F.coalesce(F.col("doc_id"), F.lit(-1)), "_a": F.col("text_key.a")})
    numbered = write_stage(
        split_row_number(placed, ["_group"], ["_a", "_id"], "_number").drop("_a", "_id"), "shard_numbers")
    sizes = {r["_group"]: r["count"] for r in numbered.groupBy("_group").count().collect()}

    # Rows beyond a shard's quota and rows without links fill the free slots in one order.
    kept = [min(sizes.get(s, 0), quotas[s]) for s in range(shards)]
    group, index = F.col("_group"), F.col("_number").cast("long") - 1
    fill, cases = sizes.get(-1, 0), [(group == -1, index)]
    for s in range(shards):
        cases.append((group == s, index - quotas[s] + fill))
        fill += sizes.get(s, 0) - kept[s]
    stays = _chain([(group == s, index < kept[s]) for s in range(shards)], F.lit(False))
    filled = numbered.withColumn("_stays", stays).withColumn("_fill", _chain(cases, F.lit(0)))
    shard_cases, slot_cases, start = [], [], 0
    for s in range(shards):
        end = start + quotas[s] - kept[s]
        shard_cases.append((F.col("_fill") < end, F.lit(s)))
        slot_cases.append((F.col("_fill") < end, F.col("_fill") - start + kept[s]))
        start = end
    return filled.withColumns({
        "shard": F.when(F.col("_stays"), group).otherwise(_chain(shard_cases, F.lit(shards - 1))).cast("int"),
        "slot": F.when(F.col("_stays"), index).otherwise(_chain(slot_cases, F.lit(0))).cast("long"),
    }).drop("_group", "_number", "_stays", "_fill")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with their texts and the columns of ``assign_shards``.

    Shards are assigned without the texts; each different text is then joined
    back once by its key.
    """
    placed = assign_shards(docs, shards)
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text").where("text is not null")
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    return placed.join(texts, "text_key", "left").drop("text_key")
