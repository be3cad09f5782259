"""One chat template for records of many layouts, recognised by their fields."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Layouts as sets of field paths, and how each becomes turns: a role, or the path of one, with the path of a text.
#: Paths below ``[]`` are read once per element.
LAYOUTS: dict[tuple[str, ...], list[tuple[str, str]]] = {
    ("messages[].content", "messages[].role"): [("$messages[].role", "messages[].content")],
    ("conversations[].from", "conversations[].value"): [("$conversations[].from", "conversations[].value")],
    ("completion", "prompt"): [("user", "prompt"), ("assistant", "completion")],
    ("prompt", "response"): [("user", "prompt"), ("assistant", "response")],
    ("instruction", "output"): [("user", "instruction"), ("assistant", "output")],
    ("input", "instruction", "output"): [("user", "instruction"), ("user", "input"), ("assistant", "output")],
    ("question", "answer"): [("user", "question"), ("assistant", "answer")],
    ("system", "prompt", "response"): [("system", "system"), ("user", "prompt"), ("assistant", "response")],
}

#: What layouts with a ``from`` field call the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, at: str = "", known: dict[str, set[str]] | None = None) -> set[str]:
    """Paths of all leaves; the elements of a list share one path.

    In objects whose path is in ``known``, only the keys listed there count.
    """
    if isinstance(value, dict):
        keys = value.keys() & known[at] if known and at in known else value.keys()
        return {p for key in keys for p in field_paths(value[key], f"{at}.{key}" if at else key, known)} or {at}
    if isinstance(value, list) and value:
        return {p for inner in value for p in field_paths(inner, f"{at}[]", known)}
    return {at}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """A hash of field paths that doesn't depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def known_keys(layouts: Iterable[tuple[str, ...]]) -> dict[str, set[str]]:
    """The keys that any layout has, by the path of the object that holds them."""
    keys: dict[str, set[str]] = {}
    for path in (p for paths in layouts for p in paths):
        at = ""
        for step in path.split("."):
            keys.setdefault(at, set()).add(step.removesuffix("[]"))
            at = f"{at}.{step}" if at else step
    return keys


KNOWN_KEYS = known_keys(LAYOUTS)


def layout_of(record: dict, mappings: dict[str, list[tuple[str, str]]] = MAPPINGS) -> str:
    """The hash of the record's fields, without those that no layout has if the others make up a known layout."""
    whole = fingerprint(field_paths(record))
    if whole in mappings:
        return whole
    part = fingerprint(field_paths(record, known=KNOWN_KEYS))
    return part if part in mappings else whole


def _values(record: object, path: str) -> list[object]:
    found = [record]
    for step in re.findall(r"\[\]|[^.\[\]]+", path):
        if step == "[]":
            found = [x for value in found for x in (value or [])]
        else:
            found = [value.get(step) for value in found]
    return found


def turns_of(record: dict, mappings: dict[str, list[tuple[str, str]]] = MAPPINGS) -> list[tuple[str, str]] | None:
    """The record's turns as role and text, or None for a layout without a mapping.  A null text or role is empty."""
    mapping = mappings.get(layout_of(record, mappings))
    if mapping is None:
        return None
    turns = []
    for role, path in mapping:
        texts = _values(record, path)
        roles = _values(record, role[1:]) if role.startswith("$") else [role] * len(texts)
        aliases = ROLES if role.endswith(".from") else {}
        turns += [(aliases.get(str(r or ""), str(r or "")), str("" if t is None else t)) for r, t in zip(roles, texts, strict=True)]
    return turns


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash more stands between ``<`` and ``|``, however many there are."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """``role`` on one line and without ``<|``."""
    return escape(role.replace("\\", r"\\").replace("\n", r"\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The formatted chat, and the places of the assistant's texts in it, which a loss mask covers."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == "assistant":
            spans.append([at + len(head), at + len(head) + len(body)])
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(chat: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat as they were before."""
    turns = []
    for part in chat.split(START)[1:]:
        role, text = part[: -len(END) - 1].split("\n", 1)
        turns.append((unescape_role(role), unescape(text)))
    return turns


def format_records(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """``conv_id, layout, chat, loss_spans`` for records given as JSON objects of any known layout.

    A record's field paths are hashed, and the hash picks the mapping that
    turns it into roles and texts.  Fields that no layout has, such as an id
    or a source, don't hide a known layout.  ``loss_spans`` are ``[start, end)`` in
    characters of ``chat``.  Records that are null, no JSON objects or of an
    unknown layout keep their row with a null ``chat`` and no spans;
    ``layout`` is then the unknown hash, or null where there is no object.
    Line breaks in roles are escaped and read back as they were.  Repeated rows are formatted alike,
    other columns are ignored and no rows give none.
    """

    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text in zip(frame["conv_id"], frame["record"], strict=True):
                try:
                    record = json.loads(text) if isinstance(text, str) else None
                except ValueError:
                    record = None
                if not isinstance(record, dict):
                    rows.append((key, None, None, []))
                    continue
                turns = turns_of(record)
                chat, spans = (None, []) if turns is None else render(turns)
                rows.append((key, layout_of(record), chat, spans))
            yield pd.DataFrame(rows, columns=["conv_id", "layout", "chat", "loss_spans"])

    narrow = records.select(F.col(id_col).alias("conv_id"), F.col(record_col).alias("record"))
    key = dict(narrow.dtypes)["conv_id"]
    return narrow.mapInPandas(convert, f"conv_id {key}, layout string, chat string, loss_spans array<array<int>>")


def conversation_records(turns: DataFrame) -> DataFrame:
    """``conv_id, record``: rows by turn (``conv_id, turn, role, text``) as one JSON object of messages each.

    Messages are in order of ``turn``, null first, then of role and text.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("found"))
    messages = F.transform("found", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return gathered.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted chats hold, from the chats and their loss spans alone.

    Returns ``conv_id, n_turns, turns_sha256`` (of role and text of every
    turn, each followed by a line break), ``loss_chars, loss_sha256`` (of the
    unescaped text that the loss covers) and ``formatted_chars``.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, chat, spans in zip(frame["conv_id"], frame["chat"], frame["loss_spans"], strict=True):
                turns = parse(chat)
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(unescape(chat[a:b]) for a, b in spans)
                hashes = (hashlib.sha256(x.encode()).hexdigest() for x in (told, loss))
                rows.append((key, len(turns), next(hashes), len(loss), next(hashes), len(chat)))
            columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(rows, columns=columns)

    key = dict(formatted.dtypes)["conv_id"]
    schema = f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.where("chat is not null").select("conv_id", "chat", "loss_spans").mapInPandas(digest, schema)
