"""Normalise chat records with different layouts into canonical turns using schema fingerprinting.

A record's fingerprint is the hash of its nested field paths. A table's few distinct fingerprints are each matched
to a declared layout once, and records are joined to the resulting catalog on fingerprint. Records are
``variant`` values: ``try_parse_json(line)`` for JSON lines, or ``to_variant_object(struct(...))`` for typed rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.frames import materialise
from tripmill.llm.corpus import null_to_empty
from tripmill.operators.joins import join_lookup
from tripmill.storage import unique_name

TURNS_TYPE = "array<struct<role:string,text:string>>"


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _get_elements(value: Column, path: str = "") -> Column:
    """Return the array at ``path``, wrapping any other value in a single-element array."""
    return F.coalesce(
        _get_variant_field(value, path, "array<variant>"),
        F.array(_get_variant_field(value, path, "variant")),
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract a field as a string. For an array of content parts, concatenate their ``text`` fields."""
    parts = F.transform(
        _get_variant_field(value, path, "array<variant>"),
        lambda part: _get_variant_field(part, "text", "string"),
    )
    return F.coalesce(
        F.array_join(parts, ""), _get_variant_field(value, path, "string"), F.lit("")
    )


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FieldTurnSource:
    """Builds one turn with a fixed role by joining the non-empty ``fields`` with blank lines."""

    role: str
    fields: Sequence[str]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            F.array_remove(
                F.array(*(_extract_text(record, path) for path in self.fields)), ""
            ),
        )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurnSource:
    """Builds one turn per message in the array at ``path``. An empty path treats the record as a single message."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            raw_role = null_to_empty(
                _get_variant_field(message, self.role_field, "string")
            )
            role_cases = (
                F.when(raw_role == alias, canonical_role)
                for alias, canonical_role in self.roles.items()
            )
            return _make_turn(
                F.coalesce(*role_cases, raw_role),
                _extract_text(message, self.text_field),
            )

        return F.transform(_get_elements(record, self.path), parse_message)


@dataclass(frozen=True)
class ChatLayout:
    """Defines how to extract turns from records that contain all the ``needed`` field paths."""

    name: str
    needed: Sequence[str]
    sources: Sequence[FieldTurnSource | MessageTurnSource]


SYSTEM_FIELD = FieldTurnSource("system", ["system"], optional=True)


def _make_prompt_response_layout(
    prompt_fields: Sequence[str], response_field: str
) -> ChatLayout:
    sources = [
        SYSTEM_FIELD,
        FieldTurnSource("user", prompt_fields),
        FieldTurnSource("assistant", [response_field]),
    ]
    return ChatLayout(
        f"{prompt_fields[0]}_{response_field}",
        [prompt_fields[0], response_field],
        sources,
    )


LAYOUTS = (
    ChatLayout(
        "messages",
        ["messages.role", "messages.content"],
        [SYSTEM_FIELD, MessageTurnSource("messages", "role", "content")],
    ),
    ChatLayout(
        "speakers",
        ["conversations.from", "conversations.value"],
        [
            SYSTEM_FIELD,
            MessageTurnSource(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    _make_prompt_response_layout(["instruction", "input"], "output"),
    _make_prompt_response_layout(["instruction", "context"], "response"),
    _make_prompt_response_layout(["prompt"], "completion"),
    _make_prompt_response_layout(["prompt"], "response"),
    _make_prompt_response_layout(["question"], "answer"),
    ChatLayout(
        "single_turn", ["role", "text"], [MessageTurnSource("", "role", "text")]
    ),
)


def field_paths(value: Column, depth: int) -> Column:
    """The sorted, distinct paths down to ``depth`` names, such as ``messages.role``. Lists add no name of their own."""

    def get_entry_paths(entry: Column) -> Column:
        if depth == 1:
            return F.array(entry["key"])
        subpaths = F.transform(
            field_paths(entry["value"], depth - 1),
            lambda path: F.concat_ws(".", entry["key"], path),
        )
        return F.array_prepend(subpaths, entry["key"])

    def get_element_paths(element: Column) -> Column:
        entries = F.map_entries(_get_variant_field(element, "", "map<string,variant>"))
        return F.coalesce(F.flatten(F.transform(entries, get_entry_paths)), F.array())

    return F.sort_array(
        F.array_distinct(
            F.flatten(F.transform(_get_elements(value), get_element_paths))
        )
    )


def _get_record_paths(record: Column, layouts: Sequence[ChatLayout]) -> Column:
    return field_paths(
        record, max(path.count(".") + 1 for layout in layouts for path in layout.needed)
    )


def build_schema_catalog(
    records: DataFrame, record: Column, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, ``records`` count and first matching ``layout``, if any."""
    layout_cases = (
        F.when(
            F.size(F.array_except(F.lit(list(layout.needed)), "paths")) == 0,
            layout.name,
        )
        for layout in layouts
    )
    counts_df = (
        records.select(_get_record_paths(record, layouts).alias("paths"))
        .groupBy("paths")
        .agg(F.count("*").alias("records"))
    )
    return counts_df.select(
        F.xxhash64("paths").alias("fingerprint"),
        "*",
        F.coalesce(*layout_cases).alias("layout"),
    )


def with_turns(
    records: DataFrame, record: Column, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (an array of ``role`` and ``text`` structs) to each record.

    All rows are preserved. A null or missing role or text becomes an empty string. Null records and records that
    match no layout get a null layout and null turns; use ``build_schema_catalog`` to inspect their schemas.
    """
    record_col = unique_name("record")
    join_key = unique_name("fingerprint")
    layout_col = unique_name("layout")
    catalog_df = materialise(
        build_schema_catalog(records, record, layouts).select("fingerprint", "layout")
    )
    keyed_df = records.withColumn(record_col, record).withColumn(
        join_key, F.xxhash64(_get_record_paths(F.col(record_col), layouts))
    )
    turn_cases = (
        F.when(
            F.col(layout_col) == layout.name,
            F.concat(*(source.turns(F.col(record_col)) for source in layout.sources)),
        )
        for layout in layouts
    )
    output_cols = {
        "fingerprint": F.col(join_key),
        "layout": F.col(layout_col),
        "turns": F.coalesce(*turn_cases).cast(TURNS_TYPE),
    }
    return (
        join_lookup(keyed_df, catalog_df.toDF(join_key, layout_col), [join_key])
        .withColumns(output_cols)
        .drop(record_col, join_key, layout_col)
    )


def aggregate_conversations(
    records: DataFrame, conversation_col: str = "conv_id", order_col: str = "turn"
) -> DataFrame:
    """Concatenate ``turns`` per conversation, for tables that store a conversation across multiple rows.

    Rows are sorted by ``order_col``, nulls last, with ties broken by role and text. Duplicates are kept, and null
    conversation IDs form one group. Each conversation must fit in one row. Larger ones can skip this aggregation:
    formatting their rows individually and concatenating the results produces the same text.
    """
    entry = F.struct(
        F.isnull(order_col).alias("unordered"), F.col(order_col).alias("place"), "turns"
    )
    sorted_entries = F.sort_array(F.collect_list(F.when(F.isnotnull("turns"), entry)))
    return records.groupBy(conversation_col).agg(
        F.flatten(sorted_entries["turns"]).alias("turns")
    )
