"""Personal identifiers in texts: by their form, and by the company they keep.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers.  They miss
some: a card number written twice in a row reads as one long number, and a phone number
may lack its country code.  The contexts of what was found help out.  Each found
identifier supports *lexical patterns*: the word before it, the word after it, and its
own layout.  Patterns that mostly hold identifiers of one kind then vouch for other
candidates, which in turn support further patterns.  A candidate must still be valid for
its kind (a card number needs its check digit).

Everything runs as Spark expressions and joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tteflow.session import write_stage

#: Kinds in the order in which spans of one start are listed.
KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and a check of the character before a match keep the search linear:
# a run of characters that fails from its start also fails from any later one.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates: a number after an area code in brackets, or a run with a digit or an at sign.
CANDIDATE = (r"\([0-9]{2,5}\)[\x20-]?[0-9]++(?:[\x20.-][0-9]++)*+"
             r"|(?<![A-Za-z0-9@._%+-])[A-Za-z._%+-]*+[0-9@][A-Za-z0-9@._%+-]*+")

#: Characters beside a match in which its neighbour words are looked for.
CONTEXT = 40
#: Fewest digits of a phone number without its country code.
SHORTEST_PHONE = 7
#: Copies of each pattern or accepted value, so that a very common one meets its rows in several tasks.
SALTS = 16


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    backwards = F.split(F.reverse(digits), "")

    def add(total: Column, place: Column) -> Column:
        digit = F.element_at(backwards, place + 1).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def valid(kind: Column, value: Column, shortest_phone: int = 9) -> Column:
    """Whether ``value`` can be an identifier of its kind."""
    n = F.length(_digits(value))
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)"
    return (
        F.when(kind == "email", value.rlike(rf"^{_LOCAL}+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z0-9-]$"))
        .when(kind == "ip", value.rlike(rf"^(?:{part}\.){{3}}{part}$") & value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"))
        .when(kind == "card", F.when(value.rlike("^[0-9 -]+$") & n.between(12, 19), _luhn(_digits(value))).otherwise(False))
        .when(kind == "phone", value.rlike(r"^[+(0-9][0-9 ().-]*$") & n.between(shortest_phone, 15))
        .otherwise(False))


def _described(gaps: Column, matches: Column, kind: str) -> Column:
    """Matches with their number, the length of the text since the last one and the words around them."""
    def describe(value: Column, i: Column) -> Column:
        before, after = F.element_at(gaps, i + 1), F.element_at(gaps, i + 2)
        return F.struct(
            F.lit(kind).alias("kind"), i.alias("number"), F.char_length(before).alias("gap"), value.alias("value"),
            F.lower(F.regexp_extract(F.right(before, F.lit(CONTEXT)), r"(\S+)\s*$", 1)).alias("left"),
            F.lower(F.regexp_extract(F.left(after, F.lit(CONTEXT)), r"^\s*(\S+)", 1)).alias("right"))

    return F.transform(matches, describe)


def _row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"id": F.col("doc_id"), "text_hash": F.xxhash64(F.coalesce("text", F.lit("")))})


def mentions(docs: DataFrame) -> DataFrame:
    """Every match of a pattern or of ``CANDIDATE`` in the texts, with its place.

    Returns ``id``, ``text_hash``, ``kind`` ("" for candidates), ``start`` and ``end`` in
    characters, ``value`` and its neighbour words ``left`` and ``right``.  Matches that are
    not valid for their kind, and candidates that touch a match of a kind, are left out.
    """
    text = F.col("text")
    # A text without the one character that a kind needs is not searched.
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\."), "card": text.rlike("[0-9]"),
             "phone": text.contains("+"), "": text.rlike("[0-9@]")}
    patterns = PATTERNS | {"": CANDIDATE}
    none = F.array().cast("array<string>")
    rows = _row_key(docs.where(text.rlike("[0-9@]"))).select("id", "text_hash", *[
        F.when(needs[kind], values).otherwise(none).alias(f"{name}_{kind}") for kind, pattern in patterns.items()
        for name, values in (("gaps", F.split(text, pattern, -1)),
                             ("matches", F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))])
    found = [_described(F.col(f"gaps_{kind}"), F.col(f"matches_{kind}"), kind) for kind in patterns]
    rows = rows.select("id", "text_hash", F.inline(F.concat(*found)))
    # Repeated rows of the table give the same matches; they are counted once and meet their rows again later.
    rows = rows.repartition("id", "text_hash").dropDuplicates(["id", "text_hash", "kind", "number"])
    order = Window.partitionBy("id", "text_hash", "kind").orderBy("number")
    size = F.char_length("value")
    rows = rows.withColumn("end", F.sum(F.col("gap") + size).over(order)).withColumn("start", F.col("end") - size)
    rows = rows.where((F.col("kind") == "") | valid(F.col("kind"), F.col("value")))

    # Two running windows: a frame that looks ahead would read all later rows again for each one.
    base, doc = F.col("kind") != "", Window.partitionBy("id", "text_hash")
    onwards, backwards = doc.orderBy("start", F.desc("kind")), doc.orderBy(F.desc("start"), "kind")
    so_far = (Window.unboundedPreceding, -1)
    reached = F.max(F.when(base, F.col("end"))).over(onwards.rowsBetween(*so_far))
    upcoming = F.min(F.when(base, F.col("start"))).over(backwards.rowsBetween(*so_far))
    touches = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(upcoming < F.col("end"), F.lit(False))
    return rows.withColumn("touches", touches).where(base | ~F.col("touches")).select(
        "id", "text_hash", "kind", "start", "end", "value", "left", "right")


def _lexical_patterns(value: Column, left: Column, right: Column) -> Column:
    """The word before, the word after and the layout of a value.

    Layouts leave out a country code, name digit groups of up to three digits alike and
    take letters together.
    """
    sort = F.when(value.contains("@"), "@").otherwise("9")
    layout = F.regexp_replace(value, r"^\+[0-9]+[ -]?", "")
    layout = F.regexp_replace(F.regexp_replace(layout, "[A-Za-z]+", "a"), "(?<![0-9])[0-9]{1,3}(?![0-9])", "d")
    layout = F.regexp_replace(layout, "[0-9]", "9")
    return F.array_compact(F.array(
        F.when(left != "", F.concat(F.lit("before "), sort, F.lit(" "), left)),
        F.when(right != "", F.concat(F.lit("after "), sort, F.lit(" "), right)),
        F.concat(F.lit("layout "), layout)))


def _salted_join(rows: DataFrame, few: DataFrame, on: str, spread: Column) -> DataFrame:
    """Inner join in which a very common ``on`` is dealt over several tasks by ``spread``."""
    copies = few.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).join(copies, [on, "salt"]).drop("salt")


def discover(found: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """Candidate values that patterns vouch for: ``value`` and ``kind``.

    ``found`` comes from ``mentions``.  A pattern counts for a kind once at least ``support``
    different values of that kind stand in it and they make up ``confidence`` of all its
    values that are valid for the kind.  A candidate is accepted when the patterns it stands in, taken as independent
    witnesses, leave a doubt of at most ``1 - confidence``, and it is valid for the kind.
    Accepted values count as known in the next round.
    """
    known = found.groupBy("value").agg(*[F.max((F.col("kind") == kind).cast("int")).alias(kind) for kind in KINDS])
    fits = [valid(F.lit(kind), F.col("value"), SHORTEST_PHONE).cast("int") for kind in KINDS]
    known = write_stage(known.withColumns({f"fits_{kind}": fit for kind, fit in zip(KINDS, fits)}), "identifier_values")
    links = found.select("value", F.explode(_lexical_patterns(F.col("value"), F.col("left"), F.col("right"))).alias("pattern"))
    links = write_stage(links.distinct(), "identifier_patterns")
    accepted = None
    for _ in range(rounds):
        sums = links.join(known, "value").groupBy("pattern").agg(
            *[F.sum(c).alias(c) for kind in KINDS for c in (kind, f"fits_{kind}")])
        shares = F.array(*[
            F.struct(F.lit(kind).alias("kind"), (F.col(kind) / (F.col(f"fits_{kind}") + 1)).alias("share"), F.col(kind).alias("n"))
            for kind in KINDS])
        good = sums.select("pattern", F.inline(shares)).where((F.col("n") >= support) & (F.col("share") >= confidence))
        good = write_stage(good.drop("n"), "trusted_patterns")
        new = known.where(" + ".join(KINDS) + " = 0").select("value")
        doubt = _salted_join(links.join(new, "value", "left_semi"), good, "pattern", F.col("value")).groupBy("value", "kind").agg(
            F.exp(F.sum(F.log(1 - F.col("share")))).alias("doubt"))
        sure = doubt.where((F.col("doubt") <= 1 - confidence) & valid(F.col("kind"), F.col("value"), SHORTEST_PHONE))
        sure = sure.groupBy("value").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("kind"))
        sure = write_stage(sure, "discovered_identifiers")
        accepted = sure if accepted is None else accepted.union(sure)
        if sure.isEmpty():
            break
        gained = sure.select("value", F.col("kind").alias("gained"))
        known = write_stage(known.join(gained, "value", "left").withColumns({
            kind: F.when(F.col("gained") == kind, 1).otherwise(F.col(kind)) for kind in KINDS}).drop("gained"), "identifier_values")
    return accepted


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Personal identifiers of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns come back unchanged but the text.
    Adds ``identifiers``: an array of ``start``, ``end``, ``kind``, ``value`` and
    ``discovered`` (found by context only), ordered by start and kind.  Places are
    in characters, ends exclusive.  Null and empty texts have none, repeated rows get equal
    arrays, and an empty table gives no rows.
    """
    if "identifiers" in docs.columns:
        raise ValueError("docs already have a column named 'identifiers'")
    found = write_stage(mentions(docs), "identifier_mentions")
    base = found.where("kind <> ''").withColumn("discovered", F.lit(False))
    more = _salted_join(found.where("kind = ''").drop("kind"), discover(found), "value", F.col("id"))
    spans = base.unionByName(more.withColumn("discovered", F.lit(True)), allowMissingColumns=True)
    rank = reduce(lambda rest, i: F.when(F.col("kind") == KINDS[i], i).otherwise(rest), range(len(KINDS)), F.lit(-1))
    span = F.struct(F.col("start").alias("start"), rank.alias("rank"), "end", "kind", "value", "discovered")
    per_doc = spans.groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    ordered = F.transform(F.col("spans"), lambda s: F.struct(
        *[s[c].cast("int").alias(c) for c in ("start", "end")], *[s[c].alias(c) for c in ("kind", "value", "discovered")]))
    none = F.array().cast("array<struct<start: int, end: int, kind: string, value: string, discovered: boolean>>")
    per_doc = per_doc.select("id", F.col("text_hash").alias("hash"), ordered.alias("identifiers"))
    rows = _row_key(docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")).drop("text")
    joined = rows.join(per_doc, rows["id"].eqNullSafe(per_doc["id"]) & (rows["text_hash"] == per_doc["hash"]), "left")
    return joined.select("row.*", F.coalesce("identifiers", none).alias("identifiers"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kinds(spans: Column) -> Mapping[str, Column]:
    """Number of spans of each kind."""
    kinds = F.transform(spans, lambda s: s["kind"])
    return {kind: (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in KINDS}
