"""Chat records of many layouts, written as one training text with a loss mask.

A record's fingerprint is a hash of its nested field paths, values aside. It picks
the declared layout that says where the turns are, so records of prompt,
instruction and message data sets can stand in one table. The template marks each
turn and escapes its marks inside texts, so that turns can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"
_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """The field paths of one kind of record, and its turns, given a function that reads a field as a type."""

    paths: str
    turns: Callable[[Callable[[str, str], Column]], Column]


def _listed(name: str, role: str, text: str) -> Callable[[Callable[[str, str], Column]], Column]:
    def turns(read: Callable[[str, str], Column]) -> Column:
        items = read(name, f"array<struct<{role}: string, {text}: string>>")
        return F.transform(items, lambda t: _turn(_role_name(t[role]), t[text]))
    return turns


def _pair(asked: tuple[str, ...], answered: str) -> Callable[[Callable[[str, str], Column]], Column]:
    def turns(read: Callable[[str, str], Column]) -> Column:
        parts = F.filter(F.array(*(read(name, "string") for name in asked)), lambda p: p != "")
        return F.array(_turn(F.lit("user"), F.array_join(parts, "\n")), _turn(F.lit(TRAINED_ROLE), read(answered, "string")))
    return turns


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _role_name(role: Column) -> Column:
    return F.when(role == "human", "user").when(role.isin("gpt", "bot"), TRAINED_ROLE).otherwise(role)


LAYOUTS = (
    Layout("turns[role text]", _listed("turns", "role", "text")),
    Layout("messages[content role]", _listed("messages", "role", "content")),
    Layout("conversations[from value]", _listed("conversations", "from", "value")),
    Layout("input instruction output", _pair(("instruction", "input"), "output")),
    Layout("instruction output", _pair(("instruction",), "output")),
    Layout("prompt response", _pair(("prompt",), "response")),
    Layout("completion prompt", _pair(("prompt",), "completion")),
)
"""Field paths in alphabetical order; brackets hold the fields of a list's items."""


def field_paths(record: Column) -> Column:
    """The nested field names of a parsed record in the notation of ``Layout.paths``."""
    schema = F.regexp_replace(F.schema_of_variant(record), "^OBJECT<|>$", "")
    schema = F.regexp_replace(schema, ": ARRAY<OBJECT<", "[")
    schema = F.regexp_replace(schema, ">>", "]")
    return F.regexp_replace(F.regexp_replace(schema, r": [A-Z]+(\([0-9, ]*\))?", ""), ", ", " ")


def type_paths(kind: T.DataType) -> str:
    """The nested field names of a column's type in the notation of ``Layout.paths``."""
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return f"[{type_paths(kind.elementType)}]"
    fields = sorted(kind.fields, key=lambda f: f.name) if isinstance(kind, T.StructType) else []
    return " ".join(f.name + type_paths(f.dataType) for f in fields)


def canonical_turns(records: DataFrame, *, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``fingerprint`` and ``turns``, a list of (role, text).

    Records are JSON texts, whose layouts may differ from row to row, or a struct
    column, whose type has one. Records that are null, not JSON or of no declared
    layout get null turns, and so do JSON records with a string of over 20 million
    characters; struct columns have no such limit. Null roles and texts become empty.
    """
    kind = records.schema[record_col].dataType
    if isinstance(kind, T.StructType):
        print_of = F.when(F.col(record_col).isNotNull(), F.xxhash64(F.lit(type_paths(kind))))
        layouts = tuple(layout for layout in layouts if layout.paths == type_paths(kind))
        read = lambda name, _: F.col(record_col)[name]
    else:
        parsed = F.try_parse_json(record_col)
        print_of = F.xxhash64(field_paths(parsed))
        read = lambda name, wanted: F.try_variant_get(parsed, f"$.{name}", wanted)
    turns = F.lit(None).cast(_TURNS)
    for layout in layouts:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.paths)), layout.turns(read)).otherwise(turns)
    return records.withColumn("fingerprint", print_of).withColumn("turns", turns)


def _escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("</"), F.lit("<\\/")), F.lit("##"), F.lit("#\\#"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _head(role: Column) -> Column:
    return F.concat(F.lit("### "), F.replace(_escape(role), F.lit(":"), F.lit("\\:")), F.lit(": "))


def format_turns(chats: DataFrame, *, turns_col: str = "turns") -> DataFrame:
    """``chats`` with ``formatted`` and ``loss_spans``, the (start, end) of each assistant text in it.

    Spans count code points, their end is exclusive. Null turns give an empty
    text and no span.
    """
    turns = F.coalesce(F.col(turns_col), F.array().cast(_TURNS))
    pieces = F.transform(turns, lambda t: F.struct(_head(t["role"]).alias("head"), _escape(t["text"]).alias("body"), (t["role"] == TRAINED_ROLE).alias("trained")))
    none = F.array().cast("array<struct<start: int, end: int>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        spans = F.when(piece["trained"], F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(state["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    return (chats.withColumn("_pieces", pieces)
            .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), ""))
            .withColumn("loss_spans", F.aggregate("_pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]).drop("_pieces"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) list that ``format_turns`` wrote."""
    parts = F.filter(F.split(formatted, TURN_END), lambda p: p != "")
    head = lambda part: F.regexp_extract(part, r"(?s)^### (?:[^\\:]++|\\.)*+: ", 0)
    return F.transform(parts, lambda p: F.struct(
        _unescape(F.substring(head(p), F.lit(5), F.length(head(p)) - 6)).alias("role"),
        _unescape(F.substring(p, F.length(head(p)) + 1, F.length(p))).alias("text")))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def gather_records(turns: DataFrame) -> DataFrame:
    """(conv_id, record): one record per conversation of a table with a row per turn.

    Turns stand by number, then role and text where rows repeat a number; all
    rows count. A conversation is one value and must fit a task.
    """
    rows = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return turns.groupBy("conv_id").agg(F.struct(F.transform(rows, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).alias("record"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Formats all conversations of a turn table and digests what is read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    per turn), loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars.
    """
    chats = format_turns(canonical_turns(gather_records(turns)))
    back, loss = read_turns(F.col("formatted")), trained_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("back", back).withColumn("loss", loss).select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
