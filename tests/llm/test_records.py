"""Manifest, filter audit and personal identifiers against brute force.

All texts and identifiers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tteflow.llm import filter_audit, identifiers, manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_roots_and_proofs_match_brute_force(spark):
    sizes = {None: 1, "": 2, "a": 3, "b": 81, "c": 82, "d": 250, "é": 10}
    rows = [(i, s, f"text {s} {i}") for s, n in sizes.items() for i in range(n)]
    rows += [(3, "b", "text b 3"), (None, "c", None)]  # a repeated row and one without an id
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "number long, key string, text string")
    docs = docs.withColumn("leaf", manifest.row_digest([F.col(c) for c in docs.columns])).drop("text")
    got = manifest.with_proofs(docs, "leaf", "key", "number").withColumns({
        "folded": manifest.folded_root(F.col("leaf"), F.col("proof")),
        "forged": manifest.folded_root(F.sha2("leaf", 256), F.col("proof"))}).collect()

    groups = defaultdict(list)
    for number, key, text in rows:
        leaf = sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (number, key, text)])
        groups[key].append((number is not None, number or 0, leaf))
    subroots = {k: grow([leaf for *_, leaf in sorted(g)]) for k, g in groups.items()}
    root = grow([subroots[k] for k in sorted(groups, key=lambda k: (k is not None, (k or "").encode()))])
    assert Counter((r["key"], r["leaf"]) for r in got) == Counter((k, g[2]) for k in groups for g in groups[k])
    assert all(r["subroot"] == subroots[r["key"]] and r["root"] == r["folded"] == root != r["forged"] for r in got)


def test_manifest_of_one_row_no_rows_and_taken_names(spark):
    one = spark.createDataFrame([(1, "s", "ab")], "id long, source string, leaf string")
    got = manifest.with_proofs(one, "leaf", "source", "id").first()
    assert (got["subroot"], got["root"], got["proof"]) == ("ab", "ab", [])
    assert manifest.with_proofs(one.where("id = 2"), "leaf", "source", "id").count() == 0
    with pytest.raises(ValueError, match="root"):
        manifest.with_proofs(one.withColumn("root", F.lit(1)), "leaf", "source", "id")


def failing(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text)}
    return "".join(name for name, fails in tests.items() if fails)


def test_every_order_of_filters_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"{rng.choice('wW')}{i}" for i in range(rng.choice([50, 900]))], k=rng.choice([60, 240])))
             + rng.choice(["", "", " #"]) for _ in range(60)]
    rows = [(i, rng.choice([*texts[:20], text]), rng.choice(["en", None, ""])) for i, text in enumerate(texts)]
    rows += [(60, None, "de"), (61, "", "de"), (62, " \t", "de")]
    labels = [(i, int(rng.random() < 0.5), rng.choice([0, 1, None])) for i in range(0, 62, 2)] + [(None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids, tables = filter_audit.failing_ids(docs)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(ids, tables, marks).collect()}

    first, known = {}, {i: (q == 1, t == 1) for i, q, t in labels}
    for i, text, _ in rows:
        first.setdefault(text or "", i)
    fails = [(lang or "", failing(text or "") + ("E" if first[text or ""] < i else ""), *known.get(i, (0, 0)))
             for i, text, lang in rows]
    want = {}
    for part in ("", "de"):
        mine, total = [f for f in fails if f[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, start=1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                total[name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f[1] for f in mine) - len(gone), sum(f[1] == name for f in mine),
                    sum(f[2] for f in gone), sum(f[3] for f in gone))
        want |= {k: (*v, total[k[1][k[2] - 1]]) for k, v in want.items() if k[0] == part}
    want |= {k: got[k] for k in got if k[0] == "en"}
    assert got == want
    assert filter_audit.audit(ids.limit(0), tables, marks).count() == 0


def test_lists_of_failing_documents_are_not_broadcast(spark):
    tables = {name: spark.createDataFrame([(1, "en"), (2, "en")], "id long, part string") for name in "AB"}
    losses = filter_audit._losses(tables, spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"))
    plan = losses._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            right = {"email": True, "ip": all(re.fullmatch("0*(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])", p) for p in m.group().split(".")),
                     "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if right:
                found.append((m.start(), rank, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_identifiers_by_form_match_plain_patterns(spark):
    rng = random.Random(3)
    pieces = ["a@b.c", "x_d@e-f.g.h", "@", "a@b", ".", "-", " ", "+", "%", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "é", "(", ")",
              "4111 1111-1111 1111", "4111111111111111", "+1 (555) 010-9999", "+44", "7", "1234567", "😀", "\n", "_"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "1" * 2000, "a" * 2000 + "@", "1." * 500, "a@" + "b." * 500 + "b", "+" + "(" * 500]
    docs = spark.createDataFrame([(i if i % 50 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    docs = docs.union(docs.where("doc_id = 1"))
    got = identifiers.find_identifiers(docs)
    assert got.columns == ["doc_id", "id", "identifiers"]
    spans = Counter((r["doc_id"], tuple(
        (s["start"], s["end"], s["kind"]) for s in r["identifiers"] if not s["discovered"])) for r in got.collect())
    want = Counter((i if i % 50 else None, tuple(plain_spans(t or ""))) for i, t in enumerate(texts))
    want[1, tuple(plain_spans(texts[1]))] += 1
    assert spans == want


def test_very_long_runs_are_searched_in_linear_time(spark):
    texts = ["1" * 10**6, "a" * 10**6 + "@", "1." * 10**5, "a@" + "b." * 10**5 + "b", "+" + "(" * 10**6]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = identifiers.find_identifiers(docs).select("doc_id", F.size("identifiers")).collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 0), (2, 25_000), (3, 1), (4, 0)]


def card(rng: random.Random) -> str:
    body = "".join(rng.choices("0123456789", k=15))
    return next(body + c for c in "0123456789" if luhn(body + c))


def test_contexts_reveal_identifiers_that_plain_patterns_miss(spark):
    rng = random.Random(4)
    texts = [f"Paid by {card(rng)} today." for _ in range(30)]
    texts += [f"Call +1 (555) 010-{rng.randint(1000, 9999)} now." for _ in range(30)]
    twice = f"Paid by {card(rng)} {card(rng)} today."
    texts += [twice, "Call (555) 010-1234 now.", "Paid by 4111111111111112 today.", "Order 2023-04-17 of version 1.2.3 came."]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["identifiers"] if s["discovered"]]
           for r in identifiers.find_identifiers(docs).collect()}
    assert got.pop(60) == [("card", v) for v in twice.split()[2:4]]
    assert got.pop(61) == [("phone", "(555) 010-1234")]
    assert not any(got.values())
    assert identifiers.find_identifiers(docs.limit(0)).count() == 0
