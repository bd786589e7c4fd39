"""Normalize JSON chat records of different layouts into canonical turns, using only built-ins.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].content``. Layouts
are declarative and their fingerprints are precomputed, so each record's mapping is selected by
lookup. No schema inference pass is needed, and one table can mix any layouts. Paths that no layout
declares, such as IDs and metadata, are excluded from the fingerprint.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.llm.batches import sanitized_text
from siltwind.llm.membership import bloom_semi_join, bloom_anti_join
from siltwind.llm.scratch import settle
from siltwind.operators.ordering import with_preceding_aggregates

TURNS_PER_PART = 64


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, built by joining its non-empty fields with a blank line.

    The first field is required unless the turn is ``optional``. An optional turn is omitted when
    all its fields are null.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def paths(self) -> tuple[Sequence[str], Sequence[str]]:
        """Return the required and optional field paths."""
        return (
            ((), self.fields) if self.optional else (self.fields[:1], self.fields[1:])
        )

    def turns(self, record: Column) -> Column:
        """Return an array containing this turn, or an empty array if it is omitted."""
        texts = [_extract_text(record, path) for path in self.fields]
        joined = F.concat_ws("\n\n", *(F.nullif(text, F.lit("")) for text in texts))
        is_present = F.coalesce(*texts).isNotNull() | F.lit(not self.optional)
        return F.array_repeat(
            _turn_struct(F.lit(self.role), joined), is_present.cast("int")
        )


@dataclass(frozen=True)
class Messages:
    """A message array with one turn per element. Role and text paths are relative to an element."""

    array: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> tuple[Sequence[str], Sequence[str]]:
        """Return the required and optional field paths."""
        return [f"{self.array}[].{path}" for path in (self.role, self.text)], ()

    def turns(self, record: Column) -> Column:
        """Return an array of turns, mapping any role aliases through ``role_names``."""

        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            mapped_roles = (
                F.when(role == alias, name) for alias, name in self.role_names.items()
            )
            return _turn_struct(
                F.coalesce(*mapped_roles, role), _extract_text(message, self.text)
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.array}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record layout: the ordered parts that produce its turns, and optional fields to ignore."""

    name: str
    parts: tuple[Turn | Messages, ...]
    ignored: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        required = [path for part in self.parts for path in part.paths()[0]]
        optional = [
            *self.ignored,
            *(path for part in self.parts for path in part.paths()[1]),
        ]
        for n in range(len(optional) + 1):
            for subset in combinations(optional, n):
                yield _with_ancestors([*required, *subset])


SYSTEM_TURN = Turn("system", ("system",), optional=True)
ROLE_ALIASES = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout(
        "messages",
        (SYSTEM_TURN, Messages("messages", "role", "content")),
        ignored=("prompt",),
    ),
    Layout(
        "message_parts", (SYSTEM_TURN, Messages("messages", "role", "content[].text"))
    ),
    Layout(
        "speakers",
        (SYSTEM_TURN, Messages("conversations", "from", "value", ROLE_ALIASES)),
    ),
    Layout("dialog", (Messages("dialog.turns", "author.role", "text"),)),
    Layout(
        "instruction",
        (
            SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "completion",
        (SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "question",
        (SYSTEM_TURN, Turn("user", ("question",)), Turn("assistant", ("answer",))),
    ),
)


def to_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    Turns are structs of ``role`` and ``text``, with nulls replaced by empty strings. No rows are
    dropped: unmatched records get a null ``layout`` and ``turns``, and null or malformed JSON also
    gets a null ``fingerprint``. Existing columns with these names are overwritten. Raises
    ``ValueError`` if two layouts could match the same record.
    """
    layout_by_paths: dict[frozenset[str], str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if layout_by_paths.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"{layout_by_paths[paths]} and {layout.name} both fit {sorted(paths)}"
                )
    known_paths = sorted(frozenset().union(*layout_by_paths))
    depth = 1 + max(path.count(".") for path in known_paths)
    layout_by_fingerprint = F.map_from_arrays(
        F.lit([_fingerprint(p) for p in layout_by_paths]),
        F.lit([*layout_by_paths.values()]),
    )

    # Stage the parsed record in ``turns``, since a temporary column could collide with the input.
    record = F.col("turns")
    paths = F.sort_array(
        F.array_intersect(field_paths(record, depth), F.lit(known_paths))
    )
    fingerprint = F.when(record.isNotNull(), F.sha2(F.array_join(paths, "\n"), 256))
    mappings = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(p.turns(record) for p in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.withColumn("turns", F.try_parse_json("record"))
        .withColumn("fingerprint", fingerprint)
        .withColumn("layout", layout_by_fingerprint[F.col("fingerprint")])
        .withColumn("turns", F.coalesce(*mappings))
    )


def unmapped_schemas(converted: DataFrame, depth: int = 4) -> DataFrame:
    """Count records with null ``turns`` by their field ``paths``, to help define new layouts."""
    paths = F.sort_array(field_paths(F.try_parse_json("record"), depth)).alias("paths")
    return converted.filter(F.col("turns").isNull()).groupBy(paths).count()


def field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths up to ``depth`` levels; empty for non-objects."""
    fields = value.try_cast("map<string, variant>")
    empty_array = F.array().cast("array<string>")
    if depth == 1:
        return F.coalesce(F.map_keys(fields), empty_array)

    def expand_entry(entry: Column) -> Column:
        elements = entry["value"].try_cast("array<variant>")
        children = F.coalesce(elements, F.array(entry["value"]))
        child_paths = F.flatten(
            F.transform(children, lambda child: field_paths(child, depth - 1))
        )
        prefix = F.concat(entry["key"], F.when(elements.isNull(), ".").otherwise("[]."))
        full_paths = F.transform(
            F.array_distinct(child_paths), lambda path: F.concat(prefix, path)
        )
        return F.concat(F.array(entry["key"]), full_paths)

    return F.coalesce(
        F.flatten(F.transform(F.map_entries(fields), expand_entry)), empty_array
    )


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)`` rows.

    Conversations are split into ordered parts of at most ``turns_per_part`` turns, so a long one is
    never collected into a single row. Parts are assigned by turn number. If duplicate or null turn
    numbers make a part too large, that conversation is split by row count instead. Null roles and
    texts become empty strings. Null turn numbers sort last, ties are broken by role and then text,
    and duplicate rows are preserved.
    """
    turns = df.select(
        "conv_id",
        F.xxhash64("conv_id").alias("key"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("number"),
        _turn_struct(F.col("role"), sanitized_text()).alias("turn"),
    )
    part = _part_index(F.col("number"), turns_per_part).alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", "turn")))[
        "turn"
    ].alias("turns")
    sizes = turns.groupBy("key", part).count()
    oversized = settle(
        sizes.filter(F.col("count") > turns_per_part).select("key"), "crowded-chats"
    )
    if oversized.isEmpty():
        return turns.groupBy("conv_id", part).agg(sorted_turns)
    by_number = (
        bloom_anti_join(turns, oversized, "key")
        .groupBy("conv_id", part)
        .agg(sorted_turns)
    )
    return by_number.union(
        _chunk_by_count(bloom_semi_join(turns, oversized, "key"), turns_per_part)
    )


def _chunk_by_count(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts by row count.

    Duplicate rows are collapsed into counts before the shuffle and expanded again within each part.
    """
    turn_counts = settle(
        turns.groupBy("conv_id", "number", "turn").count(), "distinct-turns"
    )
    ranked = with_preceding_aggregates(
        turn_counts, ["number", "turn"], ["conv_id"], {"first": F.col("count")}
    )
    start = F.col("first")
    stop = F.col("first") + F.col("count")
    parts = F.sequence(
        _part_index(start, turns_per_part), _part_index(stop - 1, turns_per_part)
    )
    part_start = F.col("part") * turns_per_part
    copies = F.least(stop, part_start + turns_per_part) - F.greatest(start, part_start)
    runs = F.sort_array(
        F.collect_list(F.struct(start, "turn", copies.cast("int").alias("copies")))
    )
    repeated = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["turn"], run["copies"]))
    )
    exploded = ranked.withColumn("part", F.explode(parts))
    return exploded.groupBy("conv_id", "part").agg(repeated.alias("turns"))


def _part_index(turn_number: Column, turns_per_part: int) -> Column:
    return F.call_function("div", turn_number, F.lit(turns_per_part))


def _turn_struct(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating across array elements.

    A plain string in place of an expected array is returned as is.
    """
    head, _, rest = path.partition("[].")
    plain_text = F.try_variant_get(value, f"$.{head}", "string")
    if not rest:
        return plain_text
    elements = F.try_variant_get(value, f"$.{head}", "array<variant>")
    texts = F.transform(elements, lambda element: _extract_text(element, rest))
    return F.coalesce(F.array_join(texts, ""), plain_text)


def _with_ancestors(paths: Iterable[str]) -> frozenset[str]:
    boundary = re.compile(r"(\[\])?\.|$")
    return frozenset(
        path[: match.start()] for path in paths for match in boundary.finditer(path)
    )


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
