"""Formatting of conversations with a chat template, and where each turn ends up.

A template is any function from a list of (role, text) turns to one string. It
is used as a black box: successive prefixes of a conversation are rendered, and
what a turn adds to the output is its span. A template that changes what it
wrote before, when a turn is added, is detected. The place of the text inside
its span is found by rendering the same prefix with probe texts in its place.

Turns are read in order as a stream, one conversation after another. Every
prefix starts at the first turn, as a template may look at the whole history, so
a conversation is held in memory and its time grows with the square of its
length. For templates that format each turn alone, ``turns_alone`` keeps the time
in proportion: after ``PREFIX_TURNS`` turns a new prefix starts from the last two.
The whole conversation is then rendered once at its end, and a template whose
output is not what the turns added up to is an error.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
PREFIX_TURNS = 16

# Strings that tokenizers of chat models may read as control tokens.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_CODES = {text: "\\" + chr(ord("a") + i) for i, text in enumerate(CONTROL)} | {"\\": "\\\\", "\n": "\\n"}
_TEXTS = {code: text for text, code in _CODES.items()}
_ANY_CONTROL = re.compile("|".join(map(re.escape, ("\\", *CONTROL))))


def escape(text: str) -> str:
    """Replace control strings by a backslash and a letter, and double backslashes."""
    return _ANY_CONTROL.sub(lambda m: _CODES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: _TEXTS[m[0]], text)


def tagged_turns(turns: list[Turn]) -> str:
    """The default template: ``<s>role``, a line break, the text and ``</s>``."""
    return "".join("<s>" + escape(role).replace("\n", "\\n") + "\n" + escape(text) + "</s>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns in an output of :func:`tagged_turns`."""
    return [(unescape(role), unescape(text)) for role, text in re.findall(r"<s>(.*?)\n(.*?)</s>\n", formatted, re.DOTALL)]


def _common(a: str, b: str) -> int:
    """Length of the common start, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Spans:
    """Renders one conversation turn by turn."""

    def __init__(self, template: Callable[[list[Turn]], str], turns_alone: bool = False):
        self.template, self.turns_alone = template, turns_alone
        self.turns: list[Turn] = []
        self.before = ""
        self.all_turns: list[Turn] = []
        self.written = hashlib.sha256()

    def add(self, turn: Turn) -> tuple[str, int, bool]:
        """What the turn adds, where that starts in the prefix, and whether earlier output changed."""
        if self.turns_alone and len(self.turns) > PREFIX_TURNS:
            self.turns = self.turns[-2:]
            self.before = self.template(self.turns)
        self.turns.append(turn)
        after = self.template(self.turns.copy())
        start = len(self.before) if after.startswith(self.before) else _common(self.before, after)
        rewritten = start < len(self.before)
        self.before = after
        if self.turns_alone:
            self.all_turns.append(turn)
            self.written.update(after[start:].encode())
        return after[start:], start, rewritten

    def finish(self) -> None:
        """Check a conversation put together from several prefixes against the template's own output."""
        if len(self.all_turns) > len(self.turns) and hashlib.sha256(self.template(self.all_turns).encode()).digest() != self.written.digest():
            raise ValueError("the template doesn't format each turn alone; use it without turns_alone")

    def text_place(self, start: int) -> tuple[int, int]:
        """Where the text of the last turn lies in what it added from ``start`` on."""
        role, text = self.turns[-1]
        # Probes are as long as the text, as a frame may state its length.
        a, b = (self.template([*self.turns[:-1], (role, probe * max(1, len(text)))]) for probe in "AB")
        head = _common(a, b)
        tail = _common(a[head:][::-1], b[head:][::-1])
        low = min(max(head, start), len(self.before))
        return low - start, max(low, len(self.before) - tail) - start


def format_conversations(turns: DataFrame, template: Callable[[list[Turn]], str] = tagged_turns, loss_role: str = "assistant",
                         conv_col: str = "conv_id", turns_alone: bool = False) -> DataFrame:
    """One row per turn with the output it adds; a conversation's rows follow each other in order.

    ``turns`` has ``conv_col``, turn, role and text. Turns with equal numbers
    are ordered by role and text; a null role or text counts as empty, a null
    number comes first, and rows without a conversation id form one
    conversation. Columns: conv_id, position (from 0), formatted, start (of
    ``formatted`` in the conversation's output), loss_start and loss_end (the
    text of ``loss_role`` turns inside ``formatted``, else null) and
    rewrites_history. Set ``turns_alone`` only for a template whose output for a
    turn depends on no other turn, such as :func:`tagged_turns`; others raise.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, spans, position, start = object(), None, 0, 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3)), strict=True):
                if conv != current:
                    if spans:
                        spans.finish()
                    current, spans, position, start = conv, Spans(template, turns_alone), 0, 0
                added, place, rewritten = spans.add((role, text))
                low, high = spans.text_place(place) if role == loss_role else (None, None)
                out.append((conv, position, added, start, low, high, rewritten))
                position, start = position + 1, start + len(added)
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*out, strict=True), _FORMATTED, strict=True)],
                                  schema=_FORMATTED) if out else pa.RecordBatch.from_pylist([], _FORMATTED)
        if spans:
            spans.finish()

    return ordered.mapInArrow(render, "conv_id long, position long, formatted string, start long, loss_start long, "
                                      "loss_end long, rewrites_history boolean")


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()), ("start", pa.int64()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("rewrites_history", pa.bool_())])
_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from the output of the default template.

    ``formatted`` comes straight from :func:`format_conversations`, whose row
    order is used. turns_sha256 covers role, line break, text and line break of
    every turn, loss_sha256 the texts under the loss mask one after another.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    if state:
                        done.append(summary(current, state))
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    text = unescape(row["formatted"][row["loss_start"]:row["loss_end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist(done, _SUMMARY)
        if state:
            yield pa.RecordBatch.from_pylist([summary(current, state)], _SUMMARY)

    def summary(conv, state) -> dict:
        return dict(zip(_SUMMARY.names, (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]), strict=True))

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                      "formatted_chars long")
