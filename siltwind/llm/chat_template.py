"""Render chat turns as training text with a loss mask, and parse both, using built-in functions.

Markers inside a role or text are escaped so that a message cannot inject a turn. Each marker is
replaced by a backslash and the marker's number. A backslash that could be mistaken for an escape
sequence becomes a backslash and 0; all other text, including backslashes, is unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSS_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Template:
    """A chat format. Each turn is ``opening``, role, ``separator``, text, ``closing``, newline."""

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.markers}
        for marker in self.markers:
            is_substring = sum(marker in other for other in self.markers) > 1
            if (
                is_substring
                or first_chars & set(marker[1:])
                or re.search(r"[\\0-3\n]", marker)
            ):
                raise ValueError(
                    f"{marker!r} could overlap another marker or an escape"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings, ordered by escape number starting from 1."""
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        """Replace markers and ambiguous backslashes with escape sequences."""
        text = F.regexp_replace(text, r"\\(?=[0-3])", r"\\0")
        for number, marker in enumerate(self.markers, 1):
            text = F.replace(text, F.lit(marker), F.lit(f"\\{number}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        for number, marker in reversed(list(enumerate(("\\", *self.markers)))):
            text = F.replace(text, F.lit(f"\\{number}"), F.lit(marker))
        return text

    def render(self, chats: DataFrame) -> DataFrame:
        """Render ``turns`` into ``text`` and ``loss_spans``, overwriting those columns if present.

        Each span holds the ``start`` and exclusive ``end``, in code points, of the text of a turn
        whose role is in ``loss_roles``. Null roles and texts are treated as empty. Empty ``turns``
        produce empty text, and null ``turns`` produce null. Rendering a conversation in parts and
        concatenating them in order gives the same text as rendering it whole.
        """

        def render_turn(turn: Column) -> Column:
            role, text = (
                self.escape(F.coalesce(turn[c], F.lit(""))) for c in ("role", "text")
            )
            header = F.concat(F.lit(self.opening), role, F.lit(self.separator))
            is_loss_role = turn["role"].isin(*self.loss_roles)
            return F.struct(
                header.alias("head"), text.alias("body"), is_loss_role.alias("trained")
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(turn["head"])
            end = start + F.length(turn["body"])
            extended = F.concat(
                acc["spans"], F.array(F.struct(start, end)).cast(LOSS_SPANS_SCHEMA)
            )
            spans = F.when(turn["trained"], extended).otherwise(acc["spans"])
            return F.struct((end + len(suffix)).alias("length"), spans.alias("spans"))

        suffix = self.closing + "\n"
        rendered_turns = F.col("text")
        initial = F.struct(F.lit(0), F.array()).cast(
            f"struct<length: long, spans: {LOSS_SPANS_SCHEMA}>"
        )
        lines = F.transform(
            rendered_turns,
            lambda turn: F.concat(turn["head"], turn["body"], F.lit(suffix)),
        )
        return chats.withColumn("text", F.transform("turns", render_turn)).withColumns(
            {
                "text": F.array_join(lines, ""),
                "loss_spans": F.aggregate(rendered_turns, initial, accumulate_spans)[
                    "spans"
                ],
            }
        )

    def read_turns(self, text: Column) -> Column:
        """Parse rendered text back into an array of turns."""

        def parse_turn(line: Column) -> Column:
            role = F.substring_index(line, self.separator, 1)
            body = F.substring_index(
                F.substring_index(line, self.closing, 1), self.separator, -1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(text, rf"\Q{self.opening}\E"), ""), parse_turn
        )

    def loss_text(self, text: Column, spans: Column) -> Column:
        """Concatenate the unescaped text of all loss spans, without a separator."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                F.substring(text, span["start"] + 1, span["end"] - span["start"])
            )

        return F.array_join(F.transform(spans, extract_span), "")
