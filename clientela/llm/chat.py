"""Chat formatting: conversations of typed content parts as one marked-up text with a loss mask.

Each turn becomes ``<|im_start|>role``, a line feed, its content, ``<|im_end|>`` and a line feed.
A visitor flattens the content parts: text is escaped, and an image, audio clip or document leaves a
placeholder and is recorded as an attachment with the tokens it will expand to.  Turns are formatted
one by one, so a conversation of any length never has to fit into one task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)
#: Tokens that one part takes once its encoder has expanded the placeholder.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART = "struct<type:string,text:string,ref:string>"
FORMATTED = (
    "conv_id long, turn long, formatted string, loss_start int, loss_end int, "
    "attachments array<struct<type:string,ref:string,position:int>>, expanded_tokens int"
)


def escape(text: str) -> str:
    """Put a backslash into everything that looks like the opening of a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class Flattened:
    """What a visit of a turn's content parts gathers, in their order."""

    content: str = ""
    attachments: list[dict] = field(default_factory=list)
    expanded_tokens: int = 0

    def visit_text(self, text: str) -> None:
        self.content += escape(text)

    def visit_attachment(self, part: dict) -> None:
        kind = part["type"]
        self.attachments.append({"type": kind, "ref": part["ref"], "position": len(self.content)})
        self.content += f"<|{kind if kind in EXPANDED_TOKENS else 'attachment'}|>"
        self.expanded_tokens += EXPANDED_TOKENS.get(kind, 0)


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    flat = Flattened()
    # Neighbouring texts are escaped as one, as a control string could lie across them.
    for is_text, some in groupby(parts or [], key=lambda part: part["type"] in (None, "text")):
        if is_text:
            flat.visit_text("".join(part["text"] or "" for part in some))
        else:
            for part in some:
                flat.visit_attachment(part)
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    head, content = f"{START}{name}\n", flat.content
    learned = role == "assistant"
    return {
        "formatted": f"{head}{content}{END}\n",
        "loss_start": len(head) if learned else 0,
        "loss_end": len(head) + len(content) if learned else 0,
        "attachments": flat.attachments,
        "expanded_tokens": flat.expanded_tokens,
    }


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments stay in the text."""
    role, content = TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(content)


def as_parts(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column as turns of one text part; null text is empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"))
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every row of ``turns(conv_id, turn, role, parts)``, with ``parts`` an array of typed parts.

    Joined in the order of ``turn``, the ``formatted`` texts are the conversation.  ``loss_start``
    and ``loss_end`` mark the characters to learn from: the content of assistant turns.  Null parts
    are empty content and a null role is an empty one.  A part of an unknown type is an attachment
    without expanded tokens.  Repeated rows are repeated turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turn(r["role"], r["parts"]) for r in batch.select(["role", "parts"]).to_pylist()]
            columns = {"conv_id": batch["conv_id"], "turn": batch["turn"]}
            columns["formatted"] = pa.array([r["formatted"] for r in rows], pa.string())
            for name in ("loss_start", "loss_end", "expanded_tokens"):
                columns[name] = pa.array([r[name] for r in rows], pa.int32())
            attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("position", pa.int32())])
            columns["attachments"] = pa.array([r["attachments"] for r in rows], pa.list_(attachment))
            names = ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments", "expanded_tokens"]
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation: turns, learned text and total length.

    The digests run over the turns in order, so a task streams through its sorted turns and holds
    one batch of them at a time.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []

        def close() -> None:
            _, n, turns, chars, loss, length = current
            out.append((current[0], n, turns.hexdigest(), chars, loss.hexdigest(), length))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    if current is not None:
                        close()
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                role, content = read_turn(text)
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode())
                learned = unescape(text[row["loss_start"] : row["loss_end"]])
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(text)
            if out:
                yield batch_of(out)
                out.clear()
        if current is not None:
            close()
            yield batch_of(out)

    turns = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return in_order.mapInArrow(run, schema)
