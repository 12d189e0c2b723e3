"""Chat formatting that is proved by reading the result back.

A conversation is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each turn. A small deterministic
parser reads it back; where the turns it finds differ from the source, the texts and roles that hold
control strings are escaped, and the parser is asked again until both are identical. Escaping puts a backslash
after the first character of a control string (and one more if some are there), so no control string
of common chat templates survives in a text, and reading takes one backslash out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of chat templates in common use; each starts with its only ``<`` or ``[``.
CONTROLS = (START, MIDDLE, END, "<s>", "</s>", "<|endoftext|>", "<|startoftext|>", "[INST]", "[/INST]")
LEARNED_ROLE = "assistant"

_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)
_ESCAPABLE = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\*(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\+(?={re.escape(c[1:])})" for c in CONTROLS))

Turn = tuple[str, str]


def escape(text: str) -> str:
    """The text with every control string broken by a backslash."""
    return _ESCAPABLE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and the start and end of the text in ``formatted``, of each turn; None if it isn't well formed."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m or _CONTROL.search(m[1]) or _CONTROL.search(m[2]):
            return None
        turns.append((unescape(m[1]), unescape(m[2]), *m.span(2)))
        at = m.end()
    return turns


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of its assistant texts: those that a model learns from."""
    written = list(turns)
    while True:
        formatted = "".join(f"{START}{role}{MIDDLE}{text}{END}" for role, text in written)
        found = parse(formatted)
        if found is not None and [t[:2] for t in found] == turns:
            return formatted, [t[2:] for t in found if t[0] == LEARNED_ROLE]
        for k, turn in enumerate(turns):
            alone = parse(f"{START}{written[k][0]}{MIDDLE}{written[k][1]}{END}")
            if alone is None or [t[:2] for t in alone] != [turn]:
                written[k] = escape(turn[0]), escape(turn[1])


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text for each conversation of rows (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` and ``learned``, the spans (start, end; code points) of the assistant
    texts. Turns are in order of ``turn``; equal ones in order of role, then text, each kept. Nulls come first,
    and a null role or text counts as empty. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in learned] for _, learned in done], kind)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), spans],
                                             ["conv_id", "formatted", "learned"])

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(write, f"conv_id {id_type}, formatted string, learned array<struct<start:long,end:long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``formatted``, ``turns`` (role, text) and ``learned_text``.

    ``learned_text`` is all text under the loss mask, unescaped, with nothing between the parts. A text that is
    not well formed has null turns.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, turns, learned = batch.column("formatted").to_pylist(), [], []
            for text, spans in zip(texts, batch.column("learned").to_pylist(), strict=True):
                found = parse(text)
                turns.append(None if found is None else [{"role": t[0], "text": t[1]} for t in found])
                learned.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("formatted"), pa.array(turns, kind), pa.array(learned, pa.string())],
                                             ["conv_id", "formatted", "turns", "learned_text"])

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {id_type}, formatted string, turns array<struct<role:string,text:string>>, learned_text string")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and describe what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_conversations(format_conversations(rows)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
