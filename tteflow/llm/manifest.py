"""Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows of one group (a source, say) form a tree over their digests, and the roots of
all groups form one more tree.  Every ``FANOUT`` neighbours are hashed into their
parent until one node is left.  Only every ``LEVELS``-th level is written.  Proofs go
from the root down: each aligned subtree between two written levels is grown again
from its stored nodes, hands every one of them its siblings, and is dropped.  No task
holds more than ``FANOUT ** LEVELS`` nodes at a time, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tteflow.operators.windows import split_row_number
from tteflow.session import write_stage

FANOUT = 3
#: Levels between two written ones.
LEVELS = 4

FOUND = ("subroot", "root", "proof")


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (hex) of a row: every value as text after its UTF-8 length and a colon, ``-`` for null.

    The lengths keep values apart, so no two different rows are hashed from one text.
    """
    values = [c.cast("string") for c in columns]
    return _hash(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _parents(nodes: Column) -> Column:
    """Digests of every ``FANOUT`` neighbours in an array; the last few may be fewer."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: _hash(
        F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), "")))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees over stored nodes: ``key``, ``number``, their ``nodes`` in order and all
    levels ``l0``, ``l1``, ... of which the first ``steps + 1`` count.

    A subtree that holds its whole group ends at the group's root, any other one after
    ``LEVELS`` steps.
    """
    span = FANOUT ** LEVELS
    grown = nodes.groupBy("key", F.expr(f"number div {span}").alias("number")).agg(
        F.array_sort(F.collect_list(F.struct("number", "digest", *[c for c in nodes.columns if c == "row"]))).alias("nodes"))
    size = F.size("nodes")
    short = sum((size > FANOUT ** level).cast("int") for level in range(LEVELS))
    grown = grown.withColumns({
        "steps": F.when(F.col("number") == 0, short).otherwise(F.lit(LEVELS)), "l0": F.col("nodes.digest")})
    for level in range(LEVELS):
        grown = grown.withColumn(f"l{level + 1}", _parents(F.col(f"l{level}")))
    return grown


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every ``LEVELS``-th level above them, up to one node for each key."""
    stored = [leaves]
    while len(stored) == 1 or stored[-1].agg(F.max("number")).first()[0]:
        tops = F.array(*[F.col(f"l{level}")[0] for level in range(LEVELS + 1)])
        level = _subtrees(stored[-1]).select("key", "number", F.element_at(tops, F.col("steps") + 1).alias("digest"))
        stored.append(write_stage(level, "manifest_level"))
    return stored


def _siblings(index: Column, level: int) -> Column:
    """Place of a node's ancestor at ``level`` within its run, and the run's other nodes."""
    at = F.floor(index / FANOUT ** level).cast("int")
    place = at % FANOUT
    run = F.slice(F.col(f"l{level}"), at - place + 1, F.lit(FANOUT))
    others = F.concat(F.slice(run, F.lit(1), place), F.slice(run, place + 2, F.lit(FANOUT)))
    return F.struct(place.alias("place"), others.alias("siblings"))


def _prove(stored: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand proofs down from the top nodes to the leaves.

    ``tops`` has ``key``, ``number`` (0), the ``proof`` above the key's root and columns that
    every leaf of the key receives.
    """
    handed = [c for c in tops.columns if c not in ("key", "number", "proof")]
    for nodes in reversed(stored[:-1]):
        row = ["node.row"] if "row" in nodes.columns else []
        steps = F.transform(F.col("nodes"), lambda node, i: F.struct(node.alias("node"), F.filter(
            F.array(*[F.when(F.col("steps") > level, _siblings(i, level)) for level in range(LEVELS)]),
            lambda step: step.isNotNull()).alias("steps")))
        found = _subtrees(nodes).join(tops, ["key", "number"]).select("key", "proof", *handed, F.inline(steps))
        tops = found.select("key", "node.number", *row, F.concat("steps", "proof").alias("proof"), *handed)
    return tops


def with_proofs(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and a ``proof``.

    ``digest`` names the column of row digests (see ``row_digest``), ``group`` that of
    groups and ``order`` that of positions within a group; equal positions follow their
    digests.  Groups are taken in bytewise order of their text, null first and apart from
    the empty text.  A proof lists, from the row up to the root, the ``place`` of the
    node among its siblings and the ``siblings``; ``folded_root`` turns it back into the
    root.  Repeated rows are leaves of their own, and an empty table gives no rows.
    Keep large columns out of ``rows``: what it holds is written and shuffled.
    """
    taken = [c for c in FOUND if c in rows.columns]
    if taken:
        raise ValueError(f"rows already have columns named {taken}")
    # One letter in front keeps null apart from the empty text and puts it first.
    key = F.coalesce(F.concat(F.lit("t"), F.col(group).cast("string")), F.lit("n"))
    leaves = rows.select(key.alias("key"), F.col(order).alias("position"), F.col(digest).alias("digest"),
                         F.struct("*").alias("row"))
    leaves = split_row_number(write_stage(leaves, "manifest_rows"), ["key"], ["position", "digest"], "number")
    leaves = leaves.select("key", (F.col("number") - 1).alias("number"), "digest", "row")
    stored = _stored_levels(write_stage(leaves, "manifest_leaves"))

    groups = split_row_number(stored[-1].select(F.col("key").alias("group"), "digest"), [], ["group"], "number")
    groups = groups.select(F.lit("").alias("key"), (F.col("number") - 1).alias("number"), "digest",
                           F.struct("group", F.col("digest").alias("subroot")).alias("row"))
    above = _stored_levels(write_stage(groups, "manifest_groups"))
    none = F.array().cast("array<struct<place: int, siblings: array<string>>>")
    tops = _prove(above, above[-1].select("key", "number", none.alias("proof"), F.col("digest").alias("root")))
    tops = tops.select(F.col("row.group").alias("key"), F.lit(0).cast("long").alias("number"), "proof",
                       "row.subroot", "root")
    return _prove(stored, write_stage(tops, "manifest_roots")).select("row.*", *FOUND)


def proof_siblings(proof: Column) -> Column:
    """All siblings of a proof in one array, from the row up to the root."""
    return F.flatten(F.transform(proof, lambda step: step["siblings"]))


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a row digest and its proof; it equals the root if the row is unchanged."""
    def parent(node: Column, step: Column) -> Column:
        siblings, place = step["siblings"], step["place"]
        return _hash(F.concat(F.array_join(F.slice(siblings, F.lit(1), place), ""), node,
                              F.array_join(F.slice(siblings, place + 1, F.lit(FANOUT)), "")))

    return F.aggregate(proof, digest, parent)
