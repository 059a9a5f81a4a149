"""Format chats as token ids with a loss mask, turn by turn.

A turn is ``[INST]role[/INST]text</s>``. The marks are reserved ids past the vocabulary;
role and text are encoded separately and the marks spliced in between, so no text can merge
with a mark. Where a text itself contains a mark, a backslash after its first character keeps
it ordinary text, and reading back removes it. The loss mask is the running sum of +1 where
an assistant's text starts and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.bpe import Bpe, load
from faresight.llm.frames import map_batches

OPEN, CLOSE, END = MARKS = ("[INST]", "[/INST]", "</s>")
LEARNED = "assistant"


class Template:
    """Formats turns with one vocabulary and reads them back."""

    def __init__(self, bpe: Bpe):
        self.bpe = bpe
        after_last = max(bpe.text) + 1
        self.mark_id = {mark: after_last + i for i, mark in enumerate(MARKS)}
        self.mark_text = {i: mark for mark, i in self.mark_id.items()}
        controls = [*MARKS, *bpe.special]
        tails = "|".join(re.escape(c[0]) + r"(\\*)" + re.escape(c[1:]) for c in controls)
        self.control = re.compile(tails)

    def escape(self, text: str) -> str:
        """One more backslash in everything that looks like a control string, escaped or not."""
        return self.control.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self.control.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)

    def format(self, turns: list[tuple[str | None, str | None]]) -> Iterator[tuple[bytes, bytes]]:
        """Packed ids (unsigned 32-bit) and mask (one byte for each id) of every turn."""
        pieces = self.bpe.encode([self.escape(part or "") for turn in turns for part in turn])
        mark = {m: i.to_bytes(4, "little") for m, i in self.mark_id.items()}
        for (role, _), role_ids, text_ids in zip(turns, pieces[::2], pieces[1::2]):
            ids = b"".join((mark[OPEN], role_ids, mark[CLOSE], text_ids, mark[END]))
            steps = np.zeros(len(ids) // 4 + 1, np.int8)
            if role == LEARNED:
                start = len(role_ids) // 4 + 2
                steps[start] += 1
                steps[start + len(text_ids) // 4] -= 1
            yield ids, steps.cumsum(dtype=np.int8)[:-1].tobytes()

    def text_of(self, ids: np.ndarray) -> str:
        """The formatted text of ids, marks included."""
        text = self.bpe.text
        return b"".join(text[i] if i in text else self.mark_text[i].encode() for i in ids.tolist()).decode("utf-8", "replace")

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, _, text = formatted.removeprefix(OPEN).removesuffix(END).partition(CLOSE)
        return self.unescape(role), self.unescape(text)


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id``, ``turn``, ``ids`` and ``loss`` of every turn; a chat is its turns in order.

    A null role or text is empty. Turns are formatted one by one, so a chat of any length is
    spread over many tasks. Repeated rows are repeated turns.
    """

    def run(batch: pa.RecordBatch) -> dict:
        turns = list(zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()))
        ids, loss = zip(*Template(load(vocabulary)).format(turns))
        return {"conv_id": batch.column("conv_id"), "turn": batch.column("turn"),
                "ids": pa.array(ids, pa.binary()), "loss": pa.array(loss, pa.binary())}

    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return map_batches(rows, run, "conv_id long, turn long, ids binary, loss binary")


def read_back(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of every chat, read from its ids and mask alone.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` the
    unescaped text under the mask. Rows stream through in order, so a long chat never has to
    fit into memory.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, now = Template(load(vocabulary)), None
        pack = lambda chats: pa.RecordBatch.from_pydict(
            dict(zip(names, zip(*((c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]) for c in chats)))), schema)
        for batch in batches:
            done = []
            for chat, ids, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss"))):
                if now is None or now[0] != chat:
                    if now:
                        done.append(now)
                    now = [chat, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(ids, "<u4")
                written = template.text_of(ids)
                learned = template.unescape(template.text_of(ids[np.frombuffer(loss, np.int8) > 0]))
                now[1] += 1
                now[2].update("{}\n{}\n".format(*template.read(written)).encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(written)
            if done:
                yield pack(done)
        if now:
            yield pack([now])

    kinds = {"turns_sha256": pa.string(), "loss_sha256": pa.string()}
    schema = pa.schema([(n, kinds.get(n, pa.int64())) for n in names])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
