"""Secrets in texts: one automaton pass over all bytes, exact spans where it finds something."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.llm.automaton import Automaton, compile_patterns, texts_with_match
from artvet.llm.words import text_chunks


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``search`` is the automaton's pattern and must match inside every secret of
    the kind; ``spans`` gives the exact spans. A span is dropped when its
    ``group`` has fewer than ``least`` characters.
    """

    kind: str
    search: str
    spans: str
    any_case: bool = False
    group: int = 0
    least: int = 0


_NAMES = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", _NAMES + "[A-Za-z0-9+/_.=-]{12}", _NAMES + "([A-Za-z0-9+/_.=-]+)", True, 2, 12),
    Rule("access", "AKIA[A-Z0-9]{14}", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16}", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN (RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----", "-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    Rule("repository_token", "gh[pousr]_[A-Za-z0-9]{4}", "gh[pousr]_[A-Za-z0-9]{20,}"),
    Rule("web_token", "eyJ[A-Za-z0-9_-]{4}", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
"""Assigned credentials, access key ids, long hexadecimal runs, private keys, and two kinds of service tokens."""


@lru_cache(maxsize=8)
def _compiled(rules: tuple[Rule, ...]) -> Automaton:
    return compile_patterns([(r.search, r.any_case) for r in rules])


@lru_cache(maxsize=8)
def _expressions(rules: tuple[Rule, ...]) -> list[re.Pattern[str]]:
    return [re.compile(r.spans, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]


def spans_of(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets of one text in code points, by start and then the rules' order."""
    found = [(m.start(), n, m.end(), r.kind) for n, (r, e) in enumerate(zip(rules, _expressions(rules)))
             for m in e.finditer(text) if m.end(r.group) - m.start(r.group) >= r.least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch], automaton: Automaton, rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for first, data, offsets in text_chunks(batch.column(0)):
            for i in texts_with_match(automaton, data, offsets).tolist():
                text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                spans[first + i] = [{"kind": k, "start": a, "end": b} for a, b, k in spans_of(text, rules)]
        found = pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], names=[*batch.schema.names[1:], "secrets"])


def find_secrets(docs: DataFrame, *, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ``keep`` columns of every row with ``secrets``: an array of (kind, start, end).

    Spans count code points, their end is exclusive. A null or empty text has no
    secrets. Repeated rows are scanned each on its own; no shuffle is needed.
    """
    automaton = _compiled(rules)
    source = docs.select(F.col(text_col).alias("_scanned"), *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    return source.mapInArrow(lambda b: _scan(b, automaton, rules),
                             f"{schema}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def span_text(kinds: tuple[str, ...] | None = None) -> F.Column:
    """``secrets`` written as kind:start:end, joined by commas; only ``kinds`` if given."""
    spans = F.col("secrets") if kinds is None else F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, *, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by its kind in angle brackets; other columns stay.

    Overlapping secrets become one mark that names the first. Null texts stay null.
    """
    automaton, position = _compiled(rules), docs.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(position)
            changed: dict[int, str] = {}
            for first, data, offsets in text_chunks(column):
                for i in texts_with_match(automaton, data, offsets).tolist():
                    text, parts, at = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"), [], 0
                    for start, end, kind in spans_of(text, rules):
                        if start >= at:
                            parts += [text[at:start], f"<{kind}>"]
                        at = max(at, end)
                    changed[first + i] = "".join([*parts, text[at:]])
            if changed:
                mask = pa.array([i in changed for i in range(batch.num_rows)])
                column = column.cast(pa.string()) if pa.types.is_large_string(column.type) else column
                fresh = pa.array([changed.get(i) for i in range(batch.num_rows)], pa.string())
                columns = list(batch.columns)
                columns[position] = pc.if_else(mask, fresh, column)
                batch = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
            yield batch

    return docs.mapInArrow(rows, docs.schema)
