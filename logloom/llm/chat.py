"""Conversations as single training texts that can be read back exactly.

Turns are written between control strings. A small deterministic parser reads the text again, and
where a turn does not come back as it went in, its control strings are escaped. The grammar:

    chat      = { turn }
    turn      = "[INST] " text " [/INST]"                       user
              | "[SYS] " text " [/SYS]"                         system
              | "[ANS] " text " </s>"                           assistant
              | "[TURN] " role " [TEXT] " text " [/TURN]"       anyone else

A control string with backslashes before it belongs to a text, which has one backslash fewer there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAMES = {"user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]"), "assistant": ("[ANS]", "</s>")}
OTHER, TEXT, OTHER_END = "[TURN]", "[TEXT]", "[/TURN]"
_ROLES = {opening: role for role, (opening, _) in FRAMES.items()}
_CONTROLS = [c for frame in FRAMES.values() for c in frame] + [OTHER, TEXT, OTHER_END]
_CONTROL = re.compile(r"(\\*)(" + "|".join(map(re.escape, _CONTROLS)) + ")")


def escape(text: str) -> str:
    """``text`` with one more backslash before each control string."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def render(role: str, text: str) -> str:
    """One turn between its control strings; role and text are taken as they are."""
    if role in FRAMES:
        opening, end = FRAMES[role]
        return f"{opening} {text} {end}"
    return f"{OTHER} {role} {TEXT} {text} {OTHER_END}"


def parse(chat: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and where the escaped text stands, for every turn; None if it breaks the grammar."""
    marks = [m for m in _CONTROL.finditer(chat) if not m[1]]
    turns, at, i = [], 0, 0
    while i < len(marks):
        opening = marks[i][2]
        expected = [OTHER, TEXT, OTHER_END] if opening == OTHER else [opening, FRAMES[_ROLES[opening]][1]] if opening in _ROLES else []
        own = marks[i : i + len(expected)]
        if not expected or [m[2] for m in own] != expected or own[0].start() != at:
            return None
        # Each field has a space of its own at both ends.
        fields = [(x.end() + 1, y.start() - 1) for x, y in zip(own, own[1:])]
        if any(first > last or chat[first - 1] != " " or chat[last] != " " for first, last in fields):
            return None
        role = _ROLES.get(opening) or unescape(chat[slice(*fields[0])])
        turns.append((role, unescape(chat[slice(*fields[-1])]), *fields[-1]))
        at, i = own[-1].end(), i + len(expected)
    return turns if at == len(chat) else None


def render_chat(turns: list[tuple[str, str]]) -> str:
    """All turns in one text from which ``parse`` recovers exactly these turns.

    Turns that conflict with the grammar are escaped, the others stay as they are.
    """
    written = list(turns)
    while True:
        chat = "".join(render(*turn) for turn in written)
        if [turn[:2] for turn in parse(chat) or []] == turns:
            return chat
        for i, turn in enumerate(turns):
            if [found[:2] for found in parse(render(*written[i])) or []] != [turn]:
                written[i] = (escape(turn[0]), escape(turn[1]))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    stand in order of ``turn``, then role and text; rows that repeat stay. A null role or text is
    empty, a null ``turn`` comes first, and rows without ``conv_id`` form one conversation. Returns
    ``conv_id``, ``formatted`` and ``loss``, the parts to learn from: ``start`` and ``end`` (in
    characters) of what the assistant says. A conversation must fit into one task, as must its text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for rows in batch.column("turns").to_pylist():
                chat = render_chat([(row["role"], row["text"]) for row in rows])
                texts.append(chat)
                spans.append([{"start": first, "end": last} for role, _, first, last in parse(chat) if role == "assistant"])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss"])

    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy(F.col("conv_id").cast("bigint")).agg(F.sort_array(F.collect_list(filled)).alias("turns"))
    return chats.mapInArrow(write, "conv_id bigint, formatted string, loss array<struct<start: bigint, end: bigint>>")


def read_chats(formatted: DataFrame) -> DataFrame:
    """What ``format_chats`` was given, recovered from its texts.

    Returns ``conv_id``, ``turns`` (array of role and text), ``learned``, the texts under the loss
    mask in order, and ``chars``, the length of the text read. A text that breaks the grammar, or
    is null, gives nulls.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for chat, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                found = None if chat is None else parse(chat)
                turns.append(found and [{"role": turn[0], "text": turn[1]} for turn in found])
                learned.append(None if found is None else [unescape(chat[span["start"] : span["end"]]) for span in loss or []])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.list_(pa.string())), batch.column("chars")]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "learned", "chars"])

    schema = "conv_id bigint, turns array<struct<role: string, text: string>>, learned array<string>, chars bigint"
    chars = F.length("formatted").cast("bigint").alias("chars")
    return formatted.select("conv_id", "formatted", "loss", chars).mapInArrow(read, schema)


def checksums(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what each text gives back, to compare with other copies.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` all
    text to learn from.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_chats(formatted).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
