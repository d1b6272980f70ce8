"""Chat formatting of conversations made of typed content parts.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens them in order: text stays text, everything else becomes a numbered
placeholder, with a record of the attachment it stands for and of the tokens
that it expands to. Turns are joined by control strings:

    <|turn|>ROLE<|content|>CONTENT<|end|>

Control strings inside a role or a text, and those of other common templates,
get a backslash after their first character, one more if there are some already,
so that they can't be mistaken and can be restored. Neighbouring text parts are
escaped as one text, as a control string may be spread over them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
# Inside a text: `<|`, `<s>`, `</s>`, `[INST]` and `[/INST]`, with any number of backslashes after the first character.
CONTROL = re.compile(r"(<)(?=\\*(?:\||/?s>))|(\[)(?=\\*/?INST\])")
ESCAPED = re.compile(r"(<)\\(?=\\*(?:\||/?s>))|(\[)\\(?=\\*/?INST\])")
TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(CONTENT) + "(.*?)" + re.escape(END), re.DOTALL)

PART_TYPE = "struct<type: string, text: string, uri: string, units: int>"
# Tokens per unit: an image's tiles, an audio's seconds, a document's pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}


def escape(text: str) -> str:
    return CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda found: found[0][0], text)


class PartFlattener:
    """Visits content parts and collects the attachments of one conversation."""

    def __init__(self):
        self.attachments: list[dict] = []

    def flatten(self, parts: Iterable[dict]) -> str:
        pieces = []
        for kind, run in groupby(parts, key=lambda part: part["type"] or "text"):
            if kind == "text":
                pieces.append(escape("".join(part["text"] or "" for part in run)))
            else:
                pieces += map(getattr(self, f"visit_{kind}", self.visit_document), run)
        return "".join(pieces)

    def visit_image(self, part: dict) -> str:
        return self._placeholder("image", part)

    def visit_audio(self, part: dict) -> str:
        return self._placeholder("audio", part)

    def visit_document(self, part: dict) -> str:
        return self._placeholder("document", part)

    def _placeholder(self, kind: str, part: dict) -> str:
        number = len(self.attachments) + 1
        units = part["units"]
        tokens = TOKENS_PER_UNIT[kind] * (1 if units is None or pd.isna(units) else int(units))
        self.attachments.append({"number": number, "kind": kind, "uri": part["uri"], "tokens": tokens})
        return f"<|{kind}:{number}|>"


def format_turns(turns: Iterable[dict], learned_role: str = "assistant") -> dict:
    """formatted, loss_spans (start, end of each learned_role content), attachments and expanded_tokens."""
    flattener, pieces, spans, length = PartFlattener(), [], [], 0
    for turn in turns:
        head = TURN + escape(turn["role"] or "") + CONTENT
        parts = turn["parts"]
        content = flattener.flatten(parts if parts is not None else ())
        start = length + len(head)
        if turn["role"] == learned_role:
            spans.append({"start": start, "end": start + len(content)})
        pieces.append(head + content + END)
        length = start + len(content) + len(END)
    return {
        "formatted": "".join(pieces),
        "loss_spans": spans,
        "attachments": flattener.attachments,
        "expanded_tokens": sum(a["tokens"] for a in flattener.attachments),
    }


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, content) of each turn, restored; placeholders stay in the content."""
    return [(unescape(role), unescape(content)) for role, content in TURNS.findall(formatted)]


def read_loss_text(formatted: str, loss_spans: Iterable[dict]) -> str:
    """All text under the loss mask, restored, without anything between the spans."""
    return "".join(unescape(formatted[span["start"] : span["end"]]) for span in loss_spans)


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, formatted, loss_spans, attachments and expanded_tokens.

    turns has the conversation's id, turn (the order), role and parts (an array
    of PART_TYPE). Loss spans are in characters and cover the contents of
    learned_role. Null roles, parts and texts count as empty, parts of an unknown
    type as documents, and missing units as one. Turns with the same number are
    ordered by role and content, repeated rows stay repeated, each row without an id
    is a conversation of its own, and an empty table gives an empty result.
    """

    @F.pandas_udf(
        "formatted string, loss_spans array<struct<start: int, end: int>>, "
        "attachments array<struct<number: int, kind: string, uri: string, tokens: int>>, expanded_tokens long"
    )
    def render(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [format_turns(c, learned_role) for c in conversations],
            columns=["formatted", "loss_spans", "attachments", "expanded_tokens"],
        )

    one_turn = F.struct("turn", "role", F.col("parts").cast(f"array<{PART_TYPE}>").alias("parts"))
    apart = F.when(F.col(conversation_col).isNull(), F.monotonically_increasing_id()).alias("_apart")
    whole = turns.groupBy(conversation_col, apart).agg(F.sort_array(F.collect_list(one_turn)).alias("turns"))
    return whole.select(conversation_col, render("turns").alias("out")).select(conversation_col, "out.*")


def text_turns(turns: DataFrame, text_col: str = "text") -> DataFrame:
    """Turns whose content is one text, as turns of parts."""
    part = F.struct(
        F.lit("text").alias("type"), F.col(text_col).alias("text"),
        F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("units"),
    )
    return turns.withColumn("parts", F.array(part))
