"""Conversations as training windows of a token budget.

Turns are marked by a template; control strings inside texts are escaped, so a
window can be read back exactly.  Prefix sums of the turns' tokens choose spans
that end between turns.  Every window repeats the system turn and a limited
history, and only new assistant texts bear loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices
from shelfwise.llm.bpe import shared_bpe

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that chat models read as control tokens; none may appear inside a text.
CONTROL = (OPEN, CLOSE, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
WINDOWS = ("conv_id long, window long, text string, loss array<struct<start:int,end:int>>, repeated int, "
           "turns int, tokens long")

_CONTROL = re.compile("|".join(map(re.escape, sorted(CONTROL, key=len, reverse=True))))
_ESCAPED = re.compile(r"\\([\\.n])")
#: Rows are handed on once their texts hold this many characters.
_BATCH_CHARS = 8 << 20
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + r"\n", re.DOTALL)
_PLAIN = {"\\": "\\", ".": "", "n": "\n"}


def escape(text: str) -> str:
    """Double backslashes, and part each control string after its first character."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\." + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text) if "\\" in text else text


@dataclass(frozen=True)
class Budget:
    """Tokens per window, and how many of them may repeat earlier turns."""

    tokens: int = 2048
    history: int = 512


def spans(tokens: np.ndarray, start: int, fixed: int, budget: Budget) -> Iterator[tuple[int, int, int]]:
    """(first repeated turn, first new turn, end) of each window from turn ``start`` on.

    ``fixed`` tokens are taken in every window.  Of the history, as many of the
    latest turns are repeated as fit beside them and the next turn.  A turn that
    does not fit itself is its window's only one, without history, over the budget.
    """
    sums = np.concatenate([[0], np.cumsum(tokens)])
    while start < len(tokens):
        room = min(budget.history, budget.tokens - fixed - int(tokens[start]))
        since = int(np.searchsorted(sums, sums[start] - max(room, 0), side="left"))
        stop = max(int(np.searchsorted(sums, sums[since] + budget.tokens - fixed, side="right")) - 1, start + 1)
        yield since, start, stop
        start = stop


class Conversation:
    """The turns of one conversation that still matter, and the windows made of them."""

    def __init__(self, conv_id: int | None, budget: Budget):
        self.conv_id, self.budget = conv_id, budget
        self.system: list[tuple[str, str, int]] = []  # one turn at most
        self.turns: list[tuple[str, str, int]] = []  # (role, formatted turn, tokens)
        self.new = self.windows = 0

    def add(self, turn: tuple[str, str, int]) -> None:
        self.turns.append(turn)

    def take(self, last: bool) -> Iterator[tuple]:
        """Windows that no later turn can change; with ``last``, all."""
        if not self.windows and self.turns and not self.system and self.turns[0][0] == "system":
            self.system = [self.turns.pop(0)]
        fixed = sum(t[2] for t in self.system)
        found = list(spans(np.array([t[2] for t in self.turns], dtype=np.int64), self.new, fixed, self.budget))
        if last and not found and self.system and not self.windows:
            found = [(0, 0, 0)]
        for since, start, stop in found if last else found[:-1]:
            yield self._window(since, start, stop)
        if found and not last:
            since, start, _ = found[-1]
            self.turns, self.new = self.turns[since:], start - since

    def _window(self, since: int, start: int, stop: int) -> tuple:
        turns = self.system + self.turns[since:stop]
        repeated = start - since + (len(self.system) if self.windows else 0)
        at, loss = 0, []
        for k, (role, turn, _) in enumerate(turns):
            # In the first window the system turn is new, and stands before the history, of which there is none.
            if role == "assistant" and k >= repeated:
                loss.append({"start": at + turn.index("\n") + 1, "end": at + len(turn) - len(CLOSE) - 1})
            at += len(turn)
        self.windows += 1
        return (self.conv_id, self.windows - 1, "".join(t[1] for t in turns), loss, repeated,
                len(turns) - repeated, sum(t[2] for t in turns))


def chat_windows(turns: DataFrame, tokenizer_json: str, budget: Budget = Budget()) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) as windows; see ``WINDOWS``.

    ``loss`` holds the character spans of the new assistant texts, ``repeated``
    how many leading turns earlier windows have had.  Conversations stream
    through their task turn by turn, so memory holds a few windows of one.

    * Turns are ordered by ``turn`` (null first), then role and text; repeated rows are turns of their own.
    * A null text or role counts as empty; null ids are one conversation.
    * A leading system turn is in every window, however long; where it and the next turn exceed the budget, the
      window holds just those two.
    * Other columns are ignored; an empty input gives an empty result.
    """
    rows = (turns.select(F.col("conv_id").isNull().cast("int").alias("none"),
                         F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("id"), F.col("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("none", "id").sortWithinPartitions("none", "id", "turn", "role", "text")
            .select("none", "id", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        ("repeated", pa.int32()), ("turns", pa.int32()), ("tokens", pa.int64())])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bpe = shared_bpe(tokenizer_json)
        own, current = None, None
        for batch in batches:
            for part in slices(batch, 3, 2 << 20):
                none, ids, roles, texts = (c.to_pylist() for c in part.columns)
                marked = [f"{OPEN}{escape(r).replace(chr(10), chr(92) + 'n')}\n{escape(t)}{CLOSE}\n"
                          for r, t in zip(roles, texts, strict=True)]
                counts = np.diff(bpe.encode(marked)[1]).tolist()
                for key, role, turn, tokens in zip(zip(none, ids, strict=True), roles, marked, counts, strict=True):
                    if key != own:
                        if current:
                            yield from current.take(last=True)
                        own, current = key, Conversation(None if key[0] else key[1], budget)
                    current.add((role, turn, tokens))
                    if len(current.turns) >= 1000:
                        yield from current.take(last=False)
        if current:
            yield from current.take(last=True)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chars = [], 0
        for row in windows(batches):
            out.append(row)
            chars += len(row[2])
            if chars >= _BATCH_CHARS:
                yield _windows(out, schema)
                out, chars = [], 0
        yield _windows(out, schema)

    return rows.mapInArrow(build, WINDOWS)


def _windows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def parse_window(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """The (role, text) turns of a window, without its first ``repeated`` ones."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)][repeated:]


class Digests:
    """What one conversation's windows hold, taken in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learned, self.chars = conv_id, 0, 0, 0
        self.all_texts, self.loss_texts = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: list[dict], repeated: int) -> None:
        self.chars += len(text)
        for role, said in parse_window(text, repeated):
            self.turns += 1
            self.all_texts.update(f"{role}\n{said}\n".encode())
        for span in loss:
            said = unescape(text[span["start"]:span["end"]])
            self.learned += len(said)
            self.loss_texts.update(said.encode())

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all_texts.hexdigest(),
                "loss_chars": self.learned, "loss_sha256": self.loss_texts.hexdigest(), "formatted_chars": self.chars}


def window_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: per conversation its turns' and loss-bearing texts' sizes and digests."""
    rows = (windows.select(F.col("conv_id").isNull().cast("int").alias("none"),
                           F.coalesce("conv_id", F.lit(0)).alias("id"), "window", "text", "loss", "repeated")
            .repartition("none", "id").sortWithinPartitions("none", "id", "window"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, current = None, None
        for batch in batches:
            out = []
            for none, conv_id, _, text, loss, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (none, conv_id) != own:
                    if current:
                        out.append(current.row())
                    own, current = (none, conv_id), Digests(None if none else conv_id)
                current.add(text, loss, repeated)
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return rows.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
