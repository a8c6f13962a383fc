"""Bring chat records of many layouts into one, and format them for training.

A record's layout is recognised by a fingerprint: a hash of its nested field paths. Each
fingerprint selects one of the declared mappings below, once; the records that share it are
then converted by that mapping.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With ``items``, each element of that list is a turn with the given role and text fields. Without,
    ``turns`` names a role and a text field for each turn. A role starting with ``=`` is that word itself.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    items: str | None = None
    turn_number: str | None = None

    def paths(self) -> set[str]:
        prefix = f"{self.items}[]." if self.items else ""
        fields = {field for turn in self.turns for field in turn if not field.startswith("=")}
        return {prefix + field for field in fields} | ({self.turn_number} if self.turn_number else set())


LAYOUTS = (
    Layout("messages", (("role", "content"),), items="messages"),
    Layout("speaker messages", (("from", "value"),), items="conversations"),
    Layout("one turn a record", (("role", "text"),), turn_number="turn"),
    Layout("instruction with input", (("=user", "instruction"), ("=user", "input"), ("=assistant", "output"))),
    Layout("instruction", (("=user", "instruction"), ("=assistant", "output"))),
    Layout("prompt and response", (("=user", "prompt"), ("=assistant", "response"))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that steer common chat models; a text must not contain them unescaped.
CONTROL = re.compile(r"\\|<(?=\||/?s>|/?SYS>|<SYS>>|</SYS>>|bos>|eos>)|\[(?=/?INST\])")
TURN_TYPE = "array<struct<role string, text string>>"


def field_paths(value, prefix: str = "") -> set[str]:
    """All nested field paths of a parsed JSON value; list elements are written ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{prefix}[]") for v in value))
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def choose_layout(paths: set[str], layouts: tuple[Layout, ...] = LAYOUTS) -> Layout | None:
    """The layout with the most fields among those that the record has in full."""
    fitting = [layout for layout in layouts if layout.paths() <= paths]
    return max(fitting, key=lambda layout: len(layout.paths()), default=None)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turn JSON records (columns conv_id, record) into rows conv_id, turn, role, text, layout.

    Null roles and texts become empty strings; other values keep their JSON text. Fields that no mapping
    names are ignored. A record that is null, no JSON object or of no known layout gives one row whose
    layout and turn are null, so that none is lost unseen.
    """
    def convert(batches):
        known: dict[str, Layout | None] = {}
        for batch in batches:
            rows = []
            for conv_id, record in zip(batch.column("conv_id").to_pylist(), batch.column("record").to_pylist(), strict=True):
                value = _parsed(record)
                paths = field_paths(value)
                key = fingerprint(paths)
                if key not in known:
                    known[key] = choose_layout(paths, layouts)
                rows += [(conv_id, *turn) for turn in _turns(value, known[key])]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["conv_id", "turn", "role", "text", "layout"])

    return (records.select(F.col("conv_id").cast("long"), F.col("record").cast("string"))
            .mapInArrow(convert, "conv_id long, turn long, role string, text string, layout string"))


def _parsed(record: str | None):
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _turns(value, layout: Layout | None):
    if layout is None:
        return [(None, "", "", None)]
    items = value[layout.items] if layout.items else [value]
    found = [(_field(item, role), _field(item, text)) for item in items for role, text in layout.turns]
    first = value[layout.turn_number] if layout.turn_number else 0
    return [((first or 0) + i if first is not None else None, ROLES.get(role, role), text, layout.name)
            for i, (role, text) in enumerate(found)]


def _field(item, name: str) -> str:
    value = name[1:] if name.startswith("=") else item.get(name) if isinstance(item, dict) else None
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    """Break up control strings with a backslash, and double the backslashes that were there."""
    return CONTROL.sub(lambda found: "\\\\" if found[0] == "\\" else found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The training text of one conversation, and the code point spans that count for the loss."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append({"start": length + len(head), "end": length + len(head) + len(body)})
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Read the turns back from a training text."""
    return [tuple(unescape(part) for part in turn.split(TEXT))
            for turn in formatted.replace(END, "").split(TURN)[1:]]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format canonical turns, one row per conversation: conv_id, formatted, loss_spans.

    Turns are ordered by number (null first), then role and text; repeated rows stay. Only assistant texts are
    under the loss mask.
    """
    def form(batches):
        for batch in batches:
            done = [format_turns([(t["role"] or "", t["text"] or "") for t in turns])
                    for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()),
                 pa.array([spans for _, spans in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "loss_spans"])

    return (turns.where("layout is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .mapInArrow(form, "conv_id long, formatted string, loss_spans array<struct<start long, end long>>"))


def content_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from them, to compare with their source.

    turns_sha256 covers role, line feed, text, line feed of each turn; loss_sha256 the text under the loss mask.
    """
    def digest(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
                rows.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(loss), _sha256(loss), len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                            "loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
