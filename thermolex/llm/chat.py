"""Chat records of any known layout, formatted with one template.

Sources store conversations in different shapes. A shape is the set of nested field
names of a record; its hash selects the mapping that yields canonical turns of role and
text. New layouts are added as data (``Layout``), not as code. The template marks where
roles and texts begin and end; control strings inside texts are escaped, so a text can
never pose as a turn and everything can be read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role:string,text:string>>"
ROLE_BEGIN, ROLE_END, TURN_END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
# Openings of the control strings of common templates; a backslash after the first
# character disarms them, and backslashes themselves are doubled.
CONTROL = r"(<)(\||/?s>)|(\[)(/?INST\])"


@dataclass(frozen=True)
class Layout:
    """How records of one shape become turns: either ``turns`` names an array whose
    elements hold ``role`` and ``text``, or ``fixed`` lists (role, fields) pairs whose
    non-empty fields are joined by blank lines. ``roles`` renames roles."""

    shape: dict
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)


LAYOUTS = (
    Layout({"messages": [{"role": None, "content": None}]}, "messages"),
    Layout({"turns": [{"turn": None, "role": None, "text": None}]}, "turns", text="text"),
    Layout(
        {"conversations": [{"from": None, "value": None}]},
        "conversations",
        "from",
        "value",
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout({"prompt": None, "completion": None}, fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout({"prompt": None, "response": None}, fixed=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout({"instruction": None, "output": None}, fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(
        {"instruction": None, "input": None, "output": None},
        fixed=(("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)


def shape_text(shape) -> str:
    """The nested field names of a shape as text, in name order at every level."""
    if isinstance(shape, dict):
        return "{" + ",".join(k + shape_text(v) for k, v in sorted(shape.items())) + "}"
    return "[" + shape_text(shape[0]) + "]" if isinstance(shape, list) else ""


def shape_of(kind: DataType):
    """The shape of a column type."""
    if isinstance(kind, StructType):
        return {f.name: shape_of(f.dataType) for f in kind}
    return [shape_of(kind.elementType)] if isinstance(kind, ArrayType) else None


def fingerprint(record: Column) -> Column:
    """Hash of the nested field names of each record in a variant column."""
    s = F.schema_of_variant(record)
    s = F.regexp_replace(s, r"OBJECT<", "{")
    s = F.regexp_replace(s, r"ARRAY<", "[")
    s = F.regexp_replace(s, r"(: |\[)[A-Z][A-Z_]*(\(\d+, ?\d+\))?(?=[,>])", "$1")
    # A closing bracket belongs to an object if a brace was opened last; arrays of
    # objects end in both.
    s = F.regexp_replace(F.replace(s, F.lit(": "), F.lit("")), ", ", ",")
    return F.xxhash64(F.translate(s, ">", ""))


def shape_hash(shape) -> int:
    """The fingerprint of records of a shape: Spark's ``xxhash64`` has the seed 42."""
    text = shape_text(shape).replace("}", "").replace("]", "")
    digest = xxhash.xxh64_intdigest(text, seed=42)
    return digest - (1 << 64) if digest >> 63 else digest


def _turns(get, layout: Layout) -> Column:
    """Canonical turns of a record whose fields ``get(name, type)`` reads."""
    if layout.turns is None:
        rows = [
            F.struct(
                F.lit(role).alias("role"),
                F.array_join(F.filter(F.array(*[get(f, "string") for f in fields]), lambda x: x != ""), "\n\n").alias("text"),
            )
            for role, fields in layout.fixed
        ]
        return F.array(*rows).cast(TURNS)
    rows = get(layout.turns, f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")

    def turn(x: Column) -> Column:
        role = x[layout.role]
        for old, new in layout.roles.items():
            role = F.when(x[layout.role] == old, new).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(x[layout.text], F.lit("")).alias("text"))

    return F.coalesce(F.transform(rows, turn).cast(TURNS), F.array().cast(TURNS))


def json_turns(records: DataFrame, record: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``turns`` to rows that hold JSON records of mixed layouts, chosen row by row.
    A record of no known layout, malformed or null, has null turns."""
    value = F.try_parse_json(F.col(record))
    found = F.lit(None).cast(TURNS)
    for layout in layouts:
        mapped = _turns(lambda name, kind: F.try_variant_get(value, f"$.{name}", kind), layout)
        found = F.when(fingerprint(value) == shape_hash(layout.shape), mapped).otherwise(found)
    return records.withColumn("turns", found)


def column_turns(records: DataFrame, keep: list[str], layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The ``keep`` columns and ``turns`` of records whose fields are columns. The other
    columns' fingerprint selects the layout; an unknown one raises an error."""
    fields = StructType([f for f in records.schema if f.name not in keep])
    by_shape = {shape_hash(layout.shape): layout for layout in layouts}
    layout = by_shape.get(shape_hash(shape_of(fields)))
    if layout is None:
        raise ValueError(f"no layout for the fields {shape_text(shape_of(fields))}")
    plain = lambda name, kind: (
        F.col(name).cast(kind)
        if kind == "string"
        else F.transform(name, lambda x: F.struct(x[layout.role].alias(layout.role), x[layout.text].alias(layout.text)))
    )
    return records.select(*keep, _turns(plain, layout).alias("turns"))


def gather_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One record per conversation from rows that hold one turn each (``turn, role,
    text``), in turn order; equal turn numbers are ordered by role and text."""
    turn = F.struct("turn", "role", "text")
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1$3\\$2$4")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Replaces ``turns`` by ``segments``, an array of (text, loss): the formatted
    conversation is the texts joined, and training loss counts where ``loss`` is true,
    which is on the texts of the roles in ``learn``, without their markers."""

    def parts(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(ROLE_BEGIN), escape(turn["role"]), F.lit(ROLE_END)), F.lit(False)),
            piece(escape(turn["text"]), turn["role"].isin(*learn)),
            piece(F.lit(TURN_END), F.lit(False)),
        )

    return conversations.withColumn("segments", F.flatten(F.transform("turns", parts))).drop("turns")


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted conversation holds, read back from its text."""
    pieces = F.split(formatted, r"<\|eot_id\|>")

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|end_header_id\|>\n\n")
        role = F.replace(halves[0], F.lit(ROLE_BEGIN), F.lit(""))
        return F.struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)
