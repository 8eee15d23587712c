"""Normalize chat records of different layouts to canonical turns and one training template, in native Spark SQL only.

A record's *fingerprint* is a hash of the nested field paths it contains. Each distinct fingerprint maps to one
declarative :class:`Layout`, which specifies the fields that hold the roles and texts. Only paths required by some
layout are hashed, so the number of fingerprints is bounded by the layouts, regardless of any extra fields.

Records are converted without being shuffled. Turn-level rows are grouped into parts to handle skew, so even a
conversation with a third of all rows is spread across tasks; concatenating its formatted parts gives its full text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from cuadre.functions.sql import (
    array,
    case_when,
    literal,
    lookup,
    aliased_columns,
    named_struct,
    with_pushdown_barrier,
)
from cuadre.llm.corpus import let

START, END = "<|im_start|>", "<|im_end|>"

_TURNS_TYPE = "ARRAY<STRUCT<role: STRING, text: STRING>>"
# JSON containing strings of over 20 million characters can only be parsed as a struct field.
_PARSED_RECORD = f"""from_json(concat('{{"root":', CAST(record AS STRING), '}}'), 'root VARIANT',
    map('maxStringLen', '{2**31 - 1}', 'allowSingleQuotes', 'false')).root"""


@dataclass(frozen=True)
class RecordField:
    """A record field's SQL expression and data type. Structs are resolved from the schema, and JSON row by row."""

    sql: str = "NULL"
    kind: DataType | None = None

    def at(self, path: str) -> RecordField:
        """Return the field at a dotted path, or a null field if the path is missing."""
        if isinstance(self.kind, VariantType):
            return RecordField(
                f"try_variant_get({self.sql}, {literal(f'$.{path}')})", self.kind
            )
        name, _, subpath = path.partition(".")
        if not (isinstance(self.kind, StructType) and name in self.kind.names):
            return RecordField()
        child = RecordField(f"{self.sql}.`{name}`", self.kind[name].dataType)
        return child.at(subpath) if subpath else child

    def text(self) -> str:
        """Return SQL that casts the value to a string."""
        return f"try_cast({self.sql} AS STRING)"

    def items(self, name: str) -> tuple[str, RecordField]:
        """Return SQL for the value as an array (null for non-arrays) and a lambda variable ``name`` for its items."""
        if isinstance(self.kind, VariantType):
            return f"try_cast({self.sql} AS ARRAY<VARIANT>)", RecordField(
                name, self.kind
            )
        if isinstance(self.kind, ArrayType):
            return self.sql, RecordField(name, self.kind.elementType)
        return "CAST(NULL AS ARRAY<STRING>)", RecordField(name)

    def has(self, path: str) -> str:
        """Return SQL that checks whether the path exists. A null field is present in JSON but absent in a struct."""
        array_path, is_array, item_path = path.partition("[].")
        if not is_array:
            return f"{self.at(path).sql} IS NOT NULL"
        items, item = self.at(array_path).items(f"item{item_path.count('[]')}")
        return f"exists({items}, {item.sql} -> {item.has(item_path)})"


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn that concatenates the non-empty ``fields``. An optional turn is omitted if all are empty."""

    role: str
    fields: Sequence[str]
    optional: bool = False

    def turns(self, root: RecordField) -> str:
        texts = ", ".join(f"nullif({root.at(path).text()}, '')" for path in self.fields)
        turn = named_struct(
            role=literal(self.role), text=rf"concat_ws('\n\n', {texts})"
        )
        return (
            f"filter(array({turn}), turn -> turn.text <> '')"
            if self.optional
            else f"array({turn})"
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per array element, with the ``role`` and ``text`` paths relative to the element.

    If the text is itself an array, ``part`` is the path to the text within each of its elements. ``roles`` maps this
    layout's speaker names to canonical roles; unmapped roles are left unchanged.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, root: RecordField) -> str:
        items, item = root.at(self.path).items("item")
        text = item.at(self.text).text()
        if self.part:
            parts, part = item.at(self.text).items("part")
            text = f"coalesce(array_join(transform({parts}, part -> {part.at(self.part).text()}), ''), {text})"
        role = let(
            f"coalesce({lookup('name', self.roles)}, name, '')",
            name=item.at(self.role).text(),
        )
        turn = named_struct(role=role, text=f"coalesce({text}, '')")
        return f"transform(coalesce({items}, array()), item -> {turn})"


@dataclass(frozen=True)
class Layout:
    """The turn ``sources`` for records with all ``required`` paths. ``a[].b`` matches ``b`` in any item of ``a``."""

    name: str
    required: Sequence[str]
    sources: Sequence[Turn | TurnList]


_SYSTEM_TURN = Turn("system", ["system", "system_prompt"], optional=True)
_SHAREGPT_TURNS = TurnList(
    "conversations",
    "from",
    "value",
    roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
)
_GEMINI_TURNS = TurnList(
    "contents", "role", "parts", "text", roles={"model": "assistant"}
)


def _build_prompt_response_layout(
    name: str, prompt_fields: Sequence[str], response_field: str
) -> Layout:
    return Layout(
        name,
        [prompt_fields[0], response_field],
        [
            _SYSTEM_TURN,
            Turn("user", prompt_fields),
            Turn("assistant", [response_field]),
        ],
    )


# Order matters: a record uses the first layout it matches.
LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role"],
        [_SYSTEM_TURN, TurnList("messages", "role", "content", part="text")],
    ),
    Layout("speakers", ["conversations[].from"], [_SYSTEM_TURN, _SHAREGPT_TURNS]),
    Layout(
        "parts", ["contents[].role", "contents[].parts"], [_SYSTEM_TURN, _GEMINI_TURNS]
    ),
    _build_prompt_response_layout(
        "instruction_output", ["instruction", "input"], "output"
    ),
    _build_prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _build_prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _build_prompt_response_layout("prompt_response", ["prompt"], "response"),
    _build_prompt_response_layout("question_answer", ["question"], "answer"),
)


def collect_messages(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``messages`` per ``conv_id`` and ``part``.

    Each part covers ``turns_per_part`` turn numbers. Null turn numbers form the last part, and ties are broken by role
    and text. A null role or text becomes an empty string, and duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (f"coalesce(CAST({name} AS STRING), '')" for name in ("role", "text"))
    sorted_turns = f"sort_array(collect_list(struct(turn IS NULL, turn, {role} AS role, {text} AS text)))"
    messages = f"transform({sorted_turns}, row -> {named_struct(role='row.role', content='row.text')})"
    part = f"coalesce(CAST(turn AS BIGINT) DIV {turns_per_part}, {2**63 - 1}) AS part"
    turns_with_part = turns.selectExpr("conv_id", part, "turn", "role", "text")
    return turns_with_part.groupBy("conv_id", "part").agg(
        *aliased_columns(messages=messages)
    )


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse each ``record`` using its layout and return its ``keys``, ``fingerprint``, ``layout`` and ``turns``.

    A record is either a struct of any size, such as ``struct(*)`` of a typed table, or JSON. Records that are null,
    malformed, match no layout, or are JSON over Spark's 128 MiB variant limit are kept with a null layout and turns.
    A null role or text becomes an empty string, and long values are not truncated. Rows are processed independently,
    including nulls and duplicates. Other columns are ignored, and empty input produces empty output.
    """
    record_type = records.schema["record"].dataType
    is_typed = isinstance(record_type, StructType | VariantType)
    root = RecordField("root", record_type if is_typed else VariantType())
    paths = sorted({path for layout in layouts for path in layout.required})
    present_paths = f"array_compact({array(f'IF({root.has(path)}, {literal(path)}, NULL)' for path in paths)})"
    parsed = with_pushdown_barrier(
        records.select(*keys, "record"),
        "root",
        "record" if is_typed else _PARSED_RECORD,
    )
    parsed = with_pushdown_barrier(parsed, "paths", present_paths).withColumn(
        "fingerprint", F.xxhash64("paths")
    )

    layout_by_condition = {
        " AND ".join(
            f"array_contains(paths, {literal(p)})" for p in layout.required
        ): layout.name
        for layout in layouts
    }
    layout_lookup = parsed.groupBy("fingerprint").agg(
        *aliased_columns(layout=f"min({case_when(layout_by_condition)})")
    )
    turns_by_layout = {
        layout.name: array(source.turns(root) for source in layout.sources)
        for layout in layouts
    }
    branches = (
        f"WHEN {literal(name)} THEN flatten({turn_arrays})"
        for name, turn_arrays in turns_by_layout.items()
    )
    return parsed.join(F.broadcast(layout_lookup), "fingerprint", "left").selectExpr(
        *keys,
        "fingerprint",
        "layout",
        f"CAST(CASE layout {' '.join(branches)} END AS {_TURNS_TYPE}) AS turns",
    )


def render(conversations: DataFrame) -> DataFrame:
    """Apply the chat template to ``turns``, adding or replacing the ``formatted`` and ``loss_spans`` columns.

    Each turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text is escaped
    with an extra backslash between ``<`` and ``|``, and roles are URL-encoded, so only the template emits control
    tokens. Each span is the zero-based ``start`` and the ``length`` of one assistant text, in UTF-8 bytes. Null
    ``turns`` produce nulls, empty ``turns`` produce an empty string, and a null role or text is treated as empty.
    """
    header = rf"concat('{START}', url_encode(coalesce(turn.role, '')), '\n')"
    body = r"regexp_replace(coalesce(turn.text, ''), r'<(?=\\*+\|)', r'<\\')"
    span = named_struct(
        start=f"ends[i] - {len(END) + 1} - octet_length(piece.body)",
        length="CAST(octet_length(piece.body) AS BIGINT)",
    )
    byte_lengths = f"transform(pieces, piece -> {len(END) + 1}L + octet_length(piece.head) + octet_length(piece.body))"
    result = named_struct(
        formatted=rf"array_join(transform(pieces, piece -> concat(piece.head, piece.body, '{END}\n')), '')",
        loss_spans=f"array_compact(transform(pieces, (piece, i) -> IF(piece.role = 'assistant', {span}, NULL)))",
    )
    pieces = f"transform(turns, turn -> {named_struct(role='turn.role', head=header, body=body)})"
    rendered = let(result, pieces=pieces, ends=_prefix_sums(byte_lengths))
    return conversations.drop("formatted", "loss_spans").selectExpr(
        "*", f"inline(array({rendered}))"
    )


def parse_rendered(rendered: DataFrame) -> DataFrame:
    """Add or replace ``turns`` and ``loss_text`` (the text in the loss spans) from ``formatted`` and ``loss_spans``."""
    turn = named_struct(
        role=rf"url_decode(substring(substring_index(piece, '\n', 1), {len(START) + 1}))",
        text=_unescape(r"substring(piece, instr(piece, '\n') + 1)"),
    )
    turns = rf"transform(array_remove(split(formatted, r'\Q{END}\E\n'), ''), piece -> {turn})"
    span_text = _unescape(
        "CAST(substring(encoded, CAST(span.start + 1 AS INT), CAST(span.length AS INT)) AS STRING)"
    )
    loss_text = let(
        f"array_join(transform(loss_spans, span -> {span_text}), '')",
        encoded="CAST(formatted AS BINARY)",
    )
    result = named_struct(turns=turns, loss_text=loss_text)
    return rendered.drop("turns", "loss_text").selectExpr(
        "*", f"inline(array({result}))"
    )


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(?=\\*+\|)', '<')"


def _prefix_sums(values: str) -> str:
    """Return SQL that computes prefix sums by stride doubling, as appending element by element is quadratic."""
    step = "transform(sums, (total, i) -> total + coalesce(get(sums, i - shiftleft(1, level)), 0L))"
    levels = "sequence(0, CAST(log2(greatest(size(summands), 1)) AS INT))"
    return let(
        f"aggregate({levels}, summands, (sums, level) -> {step})", summands=values
    )
