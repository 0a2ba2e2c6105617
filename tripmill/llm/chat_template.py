"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions import ColumnOrName, as_column
from tripmill.llm.corpus import null_to_empty
from tripmill.storage import unique_name


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _prefix_sums(values: Column) -> Column:
    """Return inclusive prefix sums. The stride doubles each pass, as appending one by one would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``turn_start``, the role, a newline, the text and ``turn_end``.

    Inside roles and texts, the first character of each turn marker and of each of the ``control_strings`` is
    escaped as a numeric entity, such as ``&#60;`` for ``<``. The ``&`` of an existing ``&#`` and newlines in a role
    are escaped too. This prevents content from injecting turn boundaries, and the escaping is lossless.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    control_strings: Sequence[str] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        remaining_chars = "".join(control[1:] for control in self._controls)
        if any(char in f"{remaining_chars}&#;0123456789\n" for char in first_chars):
            raise ValueError(
                "a control string must start with a character that is inside no control string or entity"
            )

    @property
    def _controls(self) -> list[str]:
        return [self.turn_start.rstrip(), self.turn_end.rstrip(), *self.control_strings]

    def escape(self, text: Column) -> Column:
        for control in ["&#", *self._controls]:
            text = F.replace(
                text, F.lit(control), F.lit(_to_html_entity(control[0]) + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in [
            *sorted({control[0] for control in self._controls}),
            "\n",
            "&",
        ]:
            text = F.replace(text, F.lit(_to_html_entity(character)), F.lit(character))
        return text

    def _parts(self, turn: Column) -> Column:
        role = F.replace(
            self.escape(null_to_empty(turn["role"])),
            F.lit("\n"),
            F.lit(_to_html_entity("\n")),
        )
        return F.struct(
            F.concat(F.lit(self.turn_start), role, F.lit("\n")).alias("head"),
            self.escape(null_to_empty(turn["text"])).alias("body"),
            turn["role"].isin(list(self.trained_roles)).alias("is_trained"),
        )

    def format(
        self, conversations: DataFrame, turns: ColumnOrName = "turns"
    ) -> DataFrame:
        """Add the ``formatted`` text and its ``loss_spans``: the ``start`` and ``length``, in UTF-8 bytes, of each
        trained role's text. Null roles and texts count as empty. An empty array gives empty text; null gives nulls.
        """
        parts_col = unique_name("parts")
        end_bytes = len(self.turn_end.encode())
        rendered = F.transform(
            parts_col,
            lambda part: F.concat(part["head"], part["body"], F.lit(self.turn_end)),
        )
        sizes = F.transform(
            parts_col,
            lambda part: F.octet_length(part["head"])
            + F.octet_length(part["body"])
            + end_bytes,
        )

        def build_loss_span(part: Column, end: Column) -> Column:
            length = F.octet_length(part["body"])
            return F.when(
                part["is_trained"],
                F.struct(
                    (end - end_bytes - length).alias("start"), length.alias("length")
                ),
            )

        spans = F.array_compact(
            F.zip_with(parts_col, _prefix_sums(sizes), build_loss_span)
        )
        new_cols = {"formatted": F.array_join(rendered, ""), "loss_spans": spans}
        return (
            conversations.withColumn(parts_col, F.transform(turns, self._parts))
            .withColumns(new_cols)
            .drop(parts_col)
        )

    def parse(self, formatted: ColumnOrName = "formatted") -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(rendered: Column) -> Column:
            fields = F.split(
                F.left(rendered, F.length(rendered) - len(self.turn_end)), "\n", 2
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        segments = F.split(formatted, re.escape(self.turn_start))
        return F.transform(F.filter(segments, lambda _, i: i > 0), parse_turn)

    def trained_text(
        self,
        formatted: ColumnOrName = "formatted",
        loss_spans: ColumnOrName = "loss_spans",
    ) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def concat_spans(text_bytes: Column) -> Column:
            def extract_span(span: Column) -> Column:
                return self.unescape(
                    F.substring(text_bytes, span["start"] + 1, span["length"]).cast(
                        "string"
                    )
                )

            return F.array_join(F.transform(loss_spans, extract_span), "")

        # Wrap the text in a single-element array so that Spark casts it once, not once per span.
        return F.transform(F.array(as_column(formatted).cast("binary")), concat_spans)[
            0
        ]
