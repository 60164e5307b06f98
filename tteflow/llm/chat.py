"""Format conversations for chat training, with attachments and a loss mask.

A message is a list of typed content parts.  A visitor turns each part into
its place in the text: text is escaped, and an image, a sound or a document
becomes a placeholder whose reference and expanded token count are recorded.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
FORMATTED = (
    "text string, loss array<struct<start:long,end:long>>, "
    "attachments array<struct<type:string,ref:string,position:long,tokens:long>>"
)


#: Part types that become placeholders; all others are text.
ATTACHMENTS = ("image", "audio", "document")


def escape(text: str) -> str:
    """Make control strings in ``text`` harmless: ``<|`` gets one more backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class PartVisitor:
    """Flattens content parts into text and records what the placeholders stand for.

    The token counts say how many positions an attachment takes once a model
    expands its placeholder.
    """

    def __init__(self, patch: int = 28, tokens_per_second: float = 25.0, tokens_per_page: int = 576):
        self.patch = patch
        self.tokens_per_second = tokens_per_second
        self.tokens_per_page = tokens_per_page
        self.pieces: list[str] = []
        self.length = 0
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part) -> None:
        """Send a part to the method for its type; an unknown type counts as text."""
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part) -> None:
        self.add(escape(part["text"] or ""))

    def visit_image(self, part) -> None:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * self.tokens_per_second))

    def visit_document(self, part) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.tokens_per_page)

    def attach(self, kind: str, part, tokens: int) -> None:
        self.attachments.append((kind, part["ref"], self.length, tokens))
        self.add(f"<|{kind}|>")


def _joined_texts(parts: Iterable) -> Iterable:
    """Parts with neighbouring texts in one, so that no control string can hide between two of them."""
    for is_text, run in groupby(parts, lambda part: part["type"] not in ATTACHMENTS):
        yield from [{"type": "text", "text": "".join(part["text"] or "" for part in run)}] if is_text else run


def format_turns(turns: Iterable, trained: str = "assistant", **sizes) -> tuple[str, list, list]:
    """One conversation as text, with the spans to train on and its attachments.

    ``turns`` yield a ``role`` and ``parts``.  Spans and positions count code
    points of the formatted text.
    """
    out, loss = PartVisitor(**sizes), []
    for turn in turns:
        role = turn["role"] or ""
        out.add(f"{START}{_escape_role(role)}\n")
        begin = out.length
        for part in _joined_texts(turn["parts"] if turn["parts"] is not None else ()):
            out.visit(part)
        if role == trained:
            loss.append((begin, out.length))
        out.add(f"{END}\n")
    return "".join(out.pieces), loss, out.attachments


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for body in formatted.split(START)[1:]:
        role, _, text = body.removesuffix(f"{END}\n").partition("\n")
        turns.append((_unescape_role(role), unescape(text)))
    return turns


def text_part(text: Column) -> Column:
    """A message that is only text, as a list of one content part."""
    none = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), *[F.lit(None).cast(t).alias(n) for n, t in none.items()]))


def format_conversations(messages: DataFrame, trained: str = "assistant", **sizes) -> DataFrame:
    """One formatted row per conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see
    ``PARTS``).  Returns ``conv_id`` and ``formatted`` with ``text``, ``loss``
    (spans of code points to train on, only what ``trained`` says) and
    ``attachments``.  Turns stand in order of ``turn``, nulls first; repeated
    rows stay, next to each other; a null role or text is empty; rows with a
    null ``conv_id`` form one conversation.
    """

    def run(turns: pd.Series) -> pd.DataFrame:
        rows = [format_turns(t, trained, **sizes) for t in turns]
        return pd.DataFrame(rows, columns=["text", "loss", "attachments"])

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "parts")))
    gathered = messages.groupBy("conv_id").agg(turns.alias("turns"))
    return gathered.select("conv_id", F.pandas_udf(run, FORMATTED)("turns").alias("formatted"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and describe their turns and trained text by digests."""

    def run(text: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, spans in zip(text, loss):
            turns = read_turns(whole)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            learned = "".join(unescape(whole[s["start"]:s["end"]]) for s in spans)
            rows.append((
                len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                hashlib.sha256(learned.encode()).hexdigest(), len(whole)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pd.DataFrame(rows, columns=names)

    shape = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    digest = F.pandas_udf(run, shape)("formatted.text", "formatted.loss")
    return formatted.select("conv_id", digest.alias("d")).select("conv_id", "d.*")
