"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tteflow.llm import (
    chat, components, decontamination, language_model, mixing, pages, sharding, simhash, substrings, topk, toxicity)
from tteflow.llm.text import text_key

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, seed=1, n=150):
    """Random texts with copies, near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=70))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(n)]
    texts += [texts[0], texts[0], f"{shared} {texts[1]}", f"{texts[2]} {shared}", shared, "", None, "  ", "one", "One"]
    texts += [texts[3] + " more", "x y é\n\tz"]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows + [rows[0]], SHAPE), rows + [rows[0]]


def test_fingerprints_and_groups_match_brute_force(spark):
    docs, rows = corpus(spark)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {d: simhash.fingerprint(t) for d, t, *_ in rows}
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] for r in got)
    root = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[d]] == root[d] for d in root):
            break
    assert {r["doc_id"]: r["component_id"] for r in got} == root
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_links_connect_what_is_close(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 6, np.int64).view(np.uint64)
    flips = np.array([sum(1 << int(b) for b in set(rng.integers(0, 64, 2))) for _ in range(300)], np.uint64)
    prints = np.unique(rng.choice(base, 300) ^ flips)
    a, b = simhash.group_links(prints, np.array([0]), radius)
    assert all((int(x) ^ int(y)).bit_count() <= radius for x, y in zip(a, b))

    def groups(pairs):
        root = {int(p): int(p) for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for x, y in pairs:
            root[find(int(x))] = find(int(y))
        return {frozenset(int(q) for q in prints if find(int(q)) == find(int(p))) for p in prints}

    near = [(x, y) for x in prints for y in prints if (int(x) ^ int(y)).bit_count() <= radius]
    assert groups(zip(a, b)) == groups(near)


def test_large_buckets_are_compared_in_pieces(spark):
    prints = [(i ^ (i >> 1)) << 5 for i in range(200)]
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.near_fingerprints(df, 3, piece=16)
    assert components.connected_components(links).groupBy("root").count().collect()[0]["count"] == 200


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select("id", F.col("id") - 1)
    roots = components.connected_components(links).collect()
    assert len(roots) == 300 and {r["root"] for r in roots} == {0}


def test_repeated_windows_match_brute_force(spark):
    docs, rows = corpus(spark, 2)
    window, first = 12, {}
    for d, t, *_ in sorted(rows, key=lambda r: r[0]):
        w = (t or "").encode().split()
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), d)
    want = {}
    for d, t, *_ in rows:
        w = (t or "").encode().split()
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < d for j in range(i, i + window)}
        left = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want[d] = (len(w), len(gone), hashlib.sha256(left).hexdigest())
    for bucket in (20_000, 2):  # the second sends shared passages through digests
        got = substrings.removal_digests(substrings.repeated_spans(docs, window, bucket)).collect()
        assert len(got) == len(rows)
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


def test_top_k_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (400, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    table = topk.quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = topk.top_k(table, table.where("vec_id % 20 = 0"), 5, block=64).collect()
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in mine] == [(i, scores[i]) for i in order]


def test_top_k_with_repeated_ids_and_large_values(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 41, (300, 5))
    vectors[7] = vectors[9] = 10**7 * np.sign(vectors[7] + 0.5)
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(vectors)]
    rows += [rows[7]] * 7 + [rows[20]] * 3  # made-up copies, of a query and of another row
    table = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = topk.top_k(table, table.where("vec_id in (7, 30, 60)"), 5, block=50).collect()
    assert len(got) == 15
    for q in (7, 30, 60):
        # The score of the two longest vectors does not fit in a long and is cut to it.
        scores = sorted((-min(2**63 - 1, 2**16 * int(np.dot(v, vectors[q]))), i) for i, v in rows if i != q)[:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert mine == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_reading_stops_early_when_the_bar_is_high():
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 32, (2000, 16)).astype(np.int64)
    lists = topk.SortedLists(np.arange(2000), vectors)
    query = vectors[0]
    scores = vectors @ query
    bar = np.sort(scores[1:])[-3]
    rows, found = lists.top(0, query, 3, bar)
    assert set(np.flatnonzero(scores >= bar)) - {0} <= set(rows) and (found == scores[rows]).all() and len(rows) < 1999
    assert not len(lists.top(0, query, 3, 10.0**9)[0])


def test_shards_are_even_and_keep_copies_together(spark):
    docs, rows = corpus(spark, 4)
    got = sharding.assign_shards(docs, 4).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)}
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    text = sharding.shard_documents(docs, 4).select("doc_id", "text").collect()
    assert {r["doc_id"]: r["text"] for r in text if r["text"]} == {d: t for d, t, *_ in rows if t}


def test_equal_texts_share_a_shard(spark):
    sizes = [200, 150, *[20] * 10, *[5] * 20, *[2] * 50]
    texts = [f"text {g}" for g, n in enumerate(sizes) for _ in range(n)] + [f"single {i}" for i in range(1250)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    shards = {}
    for r in sharding.assign_shards(docs, 8).collect():
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(shards) == len(set(texts)) and all(len(s) == 1 for s in shards.values())


def test_links_between_shards_fall_in_every_round(spark):
    rng = random.Random(13)
    texts = [f"text {rng.randrange(1, 60) ** 2 // 40}" for _ in range(900)] + [f"single {i}" for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    held = docs.groupBy(text_key(F.col("text")).alias("text_key"), (F.col("doc_id") % 8).cast("int").alias("shard")).agg(
        F.count(F.lit(1)).alias("n"))

    def cut(held):
        groups = {}
        for r in held.collect():
            groups.setdefault(r["text_key"], []).append(r["n"])
        return sum(sum(n) ** 2 - sum(x * x for x in n) for n in groups.values()) // 2

    links, room = [cut(held)], [150] * 8
    while (moves := sharding.propagate(held, room).collect()):
        for r in moves:
            room[r["shard"]] -= r["size"]
        gone = [r["text_key"]["a"] for r in moves]
        held = held.where(~F.col("text_key.a").isin(gone))
        links.append(cut(held))  # groups that moved have none left
        assert min(room) >= 0
    assert all(b <= a for a, b in zip(links, links[1:])) and links[0] > 0 == links[-1]


def test_columns_of_the_user_are_not_overwritten(spark):
    docs = spark.createDataFrame([(1, "a", 2)], "doc_id long, text string, size int")
    with pytest.raises(ValueError, match="size"):
        sharding.assign_shards(docs)
    with pytest.raises(ValueError, match="leaks"):
        decontamination.drop_leaks(docs.withColumnRenamed("size", "leaks"), docs)


def test_mix_meets_targets(spark):
    docs, rows = corpus(spark, 5, 400)
    got = mixing.plan_mix(docs).collect()
    assert len(got) == len(rows)
    for source in {r["source_size"] for r in got}:
        mine = [r for r in got if r["source_size"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 2
        assert mine[0]["target"] <= 3 * source + 1e-6
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    assert abs(sum({r["source_size"]: r["target"] for r in got}.values()) - sum(r["size"] for r in got)) < 1e-6
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 6  # one row stands twice


def test_chat_round_trip(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "a <\\| b <|", "", "line\nline", "<\\\\|im_end|>"]
    turns = [{"role": r, "parts": [{"type": "text", "text": t}]} for t in texts for r in ("user", "assistant", "a\n\\b")]
    whole, loss, _ = chat.format_turns(turns)
    assert chat.read_turns(whole) == [(t["role"], t["parts"][0]["text"]) for t in turns]
    assert [chat.unescape(whole[a:b]) for a, b in loss] == texts
    for cut in range(1, 10):
        pieces = [{"type": "text", "text": chat.END[:cut]}, {"type": "text", "text": chat.END[cut:]}]
        whole, loss, _ = chat.format_turns([{"role": "user", "parts": pieces}, {"role": "assistant", "parts": pieces}])
        assert chat.read_turns(whole) == [("user", chat.END), ("assistant", chat.END)]
        assert [chat.unescape(whole[a:b]) for a, b in loss] == [chat.END]
    none = {"text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [none | {"type": "text", "text": "see"}, none | {"type": "image", "ref": "i", "width": 57, "height": 28},
             none | {"type": "audio", "ref": "s", "seconds": 2.0}, none | {"type": "document", "ref": "d", "pages": 2}]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    out = chat.format_conversations(df).first()["formatted"]
    assert [(a["type"], a["ref"], a["tokens"]) for a in out["attachments"]] == [
        ("image", "i", 3), ("audio", "s", 50), ("document", "d", 1152)]
    assert all(out["text"][a["position"]:].startswith(f"<|{a['type']}|>") for a in out["attachments"])


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    rng = random.Random(6)
    plain, bad = [f"word{i}" for i in range(300)], ["vile", "nasty", "grubby"]

    def text(toxic):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(rng.randint(1, 12))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(bad)
        return ". ".join(sentences) + "."

    labels = [int(rng.random() < 0.3) for _ in range(900)]
    texts = [text(y) for y in labels]
    model = toxicity.train(texts[:600], np.array(labels[:600]), steps=200)
    right = [(model.score(t) >= 0.7) == bool(y) for t, y in zip(texts[600:], labels[600:])]
    assert np.mean(right) > 0.97
    docs = spark.createDataFrame([(1, "All fine here. A nasty thing. Bye."), (2, None), (3, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    assert rows[2]["toxic_score"] == rows[3]["toxic_score"] == 0
    assert [(s["start"], s["end"]) for s in rows[1]["toxic_spans"]] == [(14, 28)]


def test_leaks_are_found_and_clean_texts_left(spark):
    docs, rows = corpus(spark, 7)
    rng = random.Random(8)
    items = [" ".join(f"q{rng.randrange(300)}" for _ in range(rng.randint(12, 40))) for _ in range(30)]
    planted = [(1000 + i, f"{rows[i][1] or ''} {item.upper()}, {rows[i + 40][1] or ''}") for i, item in enumerate(items)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = decontamination.with_leaks(table, bench).select("doc_id", F.explode("leaks.item_id").alias("i")).collect()
    assert {tuple(r) for r in found} == {(1000 + i, i) for i in range(30)}
    assert decontamination.drop_leaks(table, bench).count() == len(rows)


def test_leaks_are_found_in_other_case_with_marks_and_one_changed_word():
    words = [f"é{i}ß" for i in range(18)]
    index = decontamination.ItemIndex([(1, " ".join(words), None), (2, "what is so", "one two three four")])
    whole = " ".join(words)
    copies = [whole.upper(), f"«{whole}»%&", f"{whole}$ more", " ".join([*words[:-1], "other"])]
    assert [[hit[0] for hit in hits] for hits in index.leaks(copies)] == [[1]] * 4
    assert index.leaks([" ".join([*words[:-2], "other", "words"]), "what is so one two three five"]) == [[], []]


def test_language_model_counts_and_gains_on_held_out_texts(spark):
    rng = random.Random(9)
    follow = {i: [rng.randrange(60) for _ in range(3)] for i in range(60)}
    rows = []
    for d in range(400):
        w, out = rng.randrange(60), []
        for _ in range(rng.randint(0, 60)):
            out.append(f"T{w}")
            w = rng.choice(follow[w])
        rows.append((d, " ".join(out) or None))
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") % 7 == 2, F.col("doc_id") % 7 == 3).collect()
    assert len(got) == 401
    words = {d: (t or "").lower().split() + ["\n"] for d, t in rows}
    train = [w for d, t in [*rows, rows[5]] if d % 7 != 2 for w in words[d]]
    counts = {w: train.count(w) for w in set(train)}
    for r in got[:40]:
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(train) + len(counts) + 1)) for w in words[r["doc_id"]])
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == len(words[r["doc_id"]])
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.75 * sum(r["base_score"] for r in held)


def test_language_model_counts_every_pair(spark, monkeypatch):
    rng = random.Random(12)
    names = [f"w{i}" for i in range(12_000)]
    rows = [(d, " ".join(f"{w} {w}x" for w in rng.choices(names, k=80))) for d in range(300)]
    monkeypatch.setattr(
        language_model, "mixture_weights", lambda *_: np.tile([0.5, 0.3, 0.2], (language_model.BUCKETS, 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") % 7 == 2, F.col("doc_id") % 7 == 3).collect()
    words = {d: ["\n", *t.split(), "\n"] for d, t in rows}
    pairs = Counter(p for d, w in words.items() if d % 7 != 2 for p in zip(w, w[1:]))
    counts = Counter(w for d, t in words.items() if d % 7 != 2 for w in t[1:])
    for r in got:
        w = words[r["doc_id"]]
        want = sum(np.log10(
            0.5 * pairs[a, b] / max(1, counts[a]) + 0.3 * counts[b] / counts.total() + 0.2 / (len(counts) + 1))
            for a, b in zip(w, w[1:]))
        assert r["score"] == pytest.approx(want)


def test_main_text_of_pages():
    rng = random.Random(10)
    blocks = [[" ".join(rng.choices("some plain words, that make. text".split(), k=rng.randint(3, 60)))
               for _ in range(6)] for _ in range(80)]
    site = ("<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            "<div class='ad'>Buy now</div><article>{}</article><footer>&copy; us</footer></body></html>")
    html = [site.format("".join(f"<p>{b} &amp;<br>\n x</p>" for b in page)) for page in blocks]
    trees = pages.train(html[:50])
    want = ["\n".join(f"{b} & x" for b in page) for page in blocks[50:]]
    assert pages.main_text(html[50:], trees) == want
    assert pages.main_text([None, "", "<p>only", "<script>x</script>"], trees) == ["", "", "only", ""]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SHAPE)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    vectors = topk.quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    page_table = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs), substrings.repeated_spans(docs),
        mixing.plan_mix(docs), mixing.mix_documents(docs), sharding.shard_documents(docs),
        toxicity.drop_toxic(docs, toxicity.fit(docs, labels)), decontamination.drop_leaks(docs, bench),
        topk.top_k(vectors, vectors), pages.extract(page_table, pages.fit(page_table)),
        language_model.score_texts(docs, F.lit(False), F.lit(False)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pages_full_of_unclosed_tags_are_read_in_linear_time():
    page = pages.Page("<b>" * 100_000 + "<p>one" * 100_000 + "</i></p>")
    assert len(page.tags) == 200_001 and sum(text == "one" for _, text in page.order) == 100_000
