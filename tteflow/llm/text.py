"""Words and identities of texts, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.  ``bytes.split()``
#: cuts UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def refuse_taken(docs: DataFrame, *names: str) -> None:
    """Raise an error if ``docs`` has columns with names that an operator is about to add."""
    taken = [name for name in names if name in docs.columns]
    if taken:
        raise ValueError(f"the table already has columns named {taken}; rename them first")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of ``text``; a null text is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def text_key(text: Column) -> Column:
    """A key that equal texts share: two independent 64-bit hashes and the length.

    Null and empty texts count as equal.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.struct(
        F.xxhash64(whole).alias("a"),
        F.xxhash64(F.lit(1), whole).alias("b"),
        F.octet_length(whole).alias("n"),
    )
