"""Normalize chat records with different schemas into a single training format.

Records are JSON. The hash of a record's nested field paths is its schema *fingerprint*, and each fingerprint maps to a
declarative ``RecordLayout`` that locates the turns. The normalized turns are then rendered with a chat template that
delimits turns, reversibly escapes special tokens, and produces a loss mask over the assistant's text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.llm.tasks import map_rows
from dialframe.operators.joins import join_aggregate
from dialframe.operators.ordering import with_running_sums
from dialframe.operators.staging import ScratchTables, stage_as_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CACHED_FINGERPRINTS = 100_000
_TOKEN_PREFIX_PATTERN = re.compile(r"<(\\*\|)")
_ESCAPED_TOKEN_PREFIX_PATTERN = re.compile(r"<\\(\\*\|)")


@dataclass(frozen=True)
class TurnMapping:
    """Field paths for extracting turns. In a path, ``.`` accesses a nested field and ``[]`` expands a list.

    Each value at ``each`` (by default the record itself) yields one turn. Its role is the constant ``role`` or the
    value at ``role_path``. Its text joins the non-empty values at ``text_paths``; empty ``optional`` turns are skipped.
    """

    text_paths: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class RecordLayout:
    """Turn mappings for records that have all ``required`` paths. ``order_path`` orders a conversation's records."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnMapping, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)
    order_path: str | None = None


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> RecordLayout:
    return RecordLayout(
        name,
        (prompt_paths[0], response_path),
        (
            _SYSTEM_TURN,
            TurnMapping(prompt_paths, "user"),
            TurnMapping((response_path,), "assistant"),
        ),
    )


_SYSTEM_TURN = TurnMapping(("system", "system_prompt"), "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

STANDARD_LAYOUTS = (
    RecordLayout(
        "turn_row",
        ("turn", "role", "text"),
        (TurnMapping(("text",), role_path="role"),),
        order_path="turn",
    ),
    RecordLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            _SYSTEM_TURN,
            TurnMapping(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
    ),
    RecordLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            TurnMapping(("value",), role_path="from", each="conversations[]"),
        ),
        _ROLE_ALIASES,
    ),
    RecordLayout(
        "parts",
        ("contents[].role", "contents[].parts"),
        (TurnMapping(("parts[].text",), role_path="role", each="contents[]"),),
        _ROLE_ALIASES,
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Return the path of every field at any depth, regardless of its value."""
    if isinstance(value, list):
        return set().union(*(field_paths(element, f"{prefix}[]") for element in value))
    if not isinstance(value, dict):
        return set()
    children = {
        f"{prefix}.{name}" if prefix else name: child for name, child in value.items()
    }
    return set(children).union(
        *(field_paths(child, path) for path, child in children.items())
    )


def fingerprint(paths: Iterable[str]) -> str:
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _extract_values(record: object, path: str) -> list:
    values = [record]
    for segment in path.replace("[]", ".[]").split(".") if path else []:
        if segment == "[]":
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
    return values


def _extract_text(record: object, *paths: str) -> str:
    scalars = (
        value
        for path in paths
        for value in _extract_values(record, path)
        if not isinstance(value, dict | list | None)
    )
    texts = (
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    return "\n\n".join(filter(None, texts)).encode(errors="replace").decode()


def _extract_turns(layout: RecordLayout, record: object) -> Iterator[tuple[str, str]]:
    for mapping in layout.turns:
        for source in _extract_values(record, mapping.each):
            role = (
                _extract_text(source, mapping.role_path)
                if mapping.role_path
                else mapping.role
            )
            text = _extract_text(source, *mapping.text_paths)
            if text or not mapping.optional:
                yield layout.role_names.get(role, role), text


def _convert_records(
    rows: Iterator[tuple],
    layouts: Sequence[RecordLayout],
    pinned: Mapping[str, RecordLayout],
) -> Iterator[tuple]:
    layout_cache: dict[str, RecordLayout | None] = dict(pinned)
    for conv_id, raw_record in rows:
        try:
            record = json.loads(raw_record or "null")
            paths = field_paths(record)
        except (ValueError, RecursionError):
            record, paths = None, set()
        schema_hash = fingerprint(paths)
        if schema_hash not in layout_cache:
            if len(layout_cache) >= len(pinned) + _CACHED_FINGERPRINTS:
                layout_cache = dict(pinned)
            layout_cache[schema_hash] = next(
                (layout for layout in layouts if paths.issuperset(layout.required)),
                None,
            )
        if (layout := layout_cache[schema_hash]) is None:
            yield conv_id, schema_hash, None, None, None, None, raw_record
            continue
        order_values = (
            _extract_values(record, layout.order_path) if layout.order_path else []
        )
        order = next(
            (
                value
                for value in order_values
                if isinstance(value, int) and abs(value) < 1 << 63
            ),
            None,
        )
        for position, (role, text) in enumerate(_extract_turns(layout, record)):
            yield conv_id, schema_hash, layout.name, order, position, role, text


def to_json_records(rows: DataFrame, *columns: str) -> DataFrame:
    """Serialize rows to JSON as ``(conv_id, record)``, so that tables with different schemas can be unioned."""
    fields = F.struct(*columns) if columns else F.struct("*").dropFields("conv_id")
    return rows.select(
        F.col("conv_id").cast("long"),
        F.to_json(fields, {"ignoreNullFields": "false"}).alias("record"),
    )


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[RecordLayout] = STANDARD_LAYOUTS,
    pinned: Mapping[str, RecordLayout] | None = None,
) -> DataFrame:
    """Convert ``(conv_id, record)`` rows into ``conv_id, fingerprint, layout, order, place, role, text``.

    Each fingerprint uses its ``pinned`` layout, falling back to the first of ``layouts`` whose required paths are
    present. Null roles and texts become empty strings. Null, malformed or unmatched records are preserved as a single
    row with a null ``layout`` and the raw record in ``text``.
    """
    return map_rows(
        records.select(F.col("conv_id").cast("long"), F.make_valid_utf8("record")),
        partial(_convert_records, layouts=layouts, pinned=pinned or {}),
        "conv_id long, fingerprint string, layout string, order long, place int, role string, text string",
    )


def escape(text: str) -> str:
    """Escape special tokens by adding a backslash between ``<`` and ``|``, even if they are already escaped."""
    return _TOKEN_PREFIX_PATTERN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_TOKEN_PREFIX_PATTERN.sub(r"<\1", text)


def _render_header(role: str) -> str:
    """Render a turn header. The role is JSON-escaped so that it can't contain the newline delimiter."""
    return f"{TURN_START}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation back into ``(role, text)`` pairs."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield json.loads(f'"{unescape(role)}"'), unescape(text)


def _render_partition(turns: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, part), part_turns in groupby(turns, itemgetter(0, 1)):
        fragments, loss_mask, offset = [], [], 0
        for _, _, role, text in part_turns:
            header, body = _render_header(role), escape(text)
            if role == "assistant":
                loss_mask.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            fragments += [header, body, TURN_END]
            offset += len(header) + len(body) + len(TURN_END)
        yield conv_id, part, "".join(fragments), loss_mask


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("order"), "place", "role", "text"]


def _turn_chars() -> Column:
    """Return the length of a rendered turn, excluding escape characters."""
    return (
        F.length("role").cast("long")
        + F.length("text")
        + len(_render_header("") + TURN_END)
    )


def _render_conversations(turns: DataFrame, whole: bool) -> DataFrame:
    sorted_df = turns.select(
        "conv_id", "part", "order", "place", "role", "text"
    ).repartition("conv_id", "part")
    sorted_df = sorted_df.sortWithinPartitions("conv_id", "part", *_turn_order())
    schema = "conv_id long, part long, text string, loss_mask array<struct<start long, end long>>"
    return map_rows(
        sorted_df.select("conv_id", "part", "role", "text"), _render_partition, schema
    ).withColumn("whole", F.lit(whole))


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Assign each turn a ``part`` by its start offset. A unique id breaks ties, so duplicate turns can span parts."""
    with ScratchTables() as scratch:
        staged_df = scratch.stage(
            turns.withColumn("copy", F.monotonically_increasing_id())
        )
        cumulative_df = with_running_sums(
            staged_df, ["conv_id"], [*_turn_order(), "copy"], reached=_turn_chars()
        )
    return cumulative_df.withColumn(
        "part", F.floor((F.col("reached") - _turn_chars()) / part_chars)
    )


def format_conversations(turns: DataFrame, part_chars: int = 4 << 20) -> DataFrame:
    """Render ``normalize_turns`` output as ``conv_id, part, text, loss_mask, whole``; the mask lists code point ranges.

    Turns are sorted by ``order`` (nulls last), then by ``place``, ``role`` and ``text`` to break ties deterministically.
    Duplicates are kept. Turns with a null id form one conversation, and rows without a layout are dropped.

    A conversation of up to ``part_chars`` characters yields one row with part 0 and ``whole`` set. Longer ones are
    split at turn boundaries into parts of about that size, numbered in ascending order, which are sorted and rendered
    in parallel. Finding these oversized conversations takes one scan of the turns.
    """
    turns = turns.filter("layout is not null").select(
        "conv_id", "order", "place", "role", "text"
    )
    sizes_df = turns.groupBy("conv_id").agg(F.sum(_turn_chars()).alias("chars"))
    oversized_ids = stage_as_table(
        sizes_df.filter(F.col("chars") > part_chars).select("conv_id")
    )
    turns = turns.withColumn("part", F.lit(0))
    if oversized_ids.isEmpty():
        return _render_conversations(turns, whole=True)
    whole_df, oversized_df = (
        join_aggregate(turns, oversized_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _render_conversations(whole_df, whole=True).union(
        _render_conversations(_assign_parts(oversized_df, part_chars), whole=False)
    )


def _audit_partition(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conversation in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_mask in conversation:
            for role, turn_text in parse_turns(text):
                turns_hash.update(f"{role}\n{turn_text}\n".encode())
                n_turns += 1
            for loss_text in (
                unescape(text[span["start"] : span["end"]]) for span in loss_mask
            ):
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Reparse formatted conversations and compute checksums of their turns and the unescaped loss mask spans.

    Input rows may be in any order. Unsplit conversations are processed without a shuffle. SHA-256 must be computed
    sequentially, so all parts of a split conversation are streamed through a single task in order.
    """
    sorted_parts_df = (
        formatted_df.filter("not whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    whole_audit_df, split_audit_df = (
        map_rows(df.select("conv_id", "text", "loss_mask"), _audit_partition, schema)
        for df in (formatted_df.filter("whole"), sorted_parts_df)
    )
    return whole_audit_df.union(split_audit_df)
