"""Chat formatting: records of different layouts become one template with a loss mask.

The names of all fields in a record, nested ones included, are hashed. The hash selects a
declarative mapping that says where the turns are. The template marks turns and escapes control
strings inside texts, so that the output can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates. Each is cut after its first character when it stands in a text.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
ESCAPE, UNESCAPE = rf"([<\[])(\\*)({CONTROL})", rf"([<\[])\\(\\*)({CONTROL})"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` is the path of a list whose items hold a role and a text, or ``fields`` are
    pairs of a role and the field that holds its text. ``example`` is a record of this layout.
    """

    example: str
    turns: str | None = None
    role: str = "role"
    text: str = "text"
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout('{"turns":[{"role":"","text":""}]}', turns="$.turns"),
    Layout('{"messages":[{"role":"","content":""}]}', turns="$.messages", text="content"),
    Layout('{"conversations":[{"from":"","value":""}]}', turns="$.conversations", role="from", text="value"),
    Layout('{"prompt":"","response":""}', fields=(("user", "prompt"), ("assistant", "response"))),
    Layout('{"prompt":"","completion":""}', fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout('{"system":"","prompt":"","response":""}', fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout('{"instruction":"","output":""}', fields=(("user", "instruction"), ("assistant", "output"))),
    Layout('{"instruction":"","input":"","output":""}', fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def fingerprint(record: Column) -> Column:
    """A hash of the field paths of a variant; values and their types don't count."""
    shape = F.regexp_replace(F.schema_of_variant(record), r": (?:STRING|VOID|BOOLEAN|BIGINT|DOUBLE|DECIMAL\([0-9,]+\))(?=[,>])", ":")
    return F.xxhash64(shape)


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a variant record as an array of role and text, null when no layout has its fields."""
    own, turns = fingerprint(record), F.lit(None).cast(TURNS)
    for layout in layouts:
        if layout.turns:
            items = F.try_variant_get(record, layout.turns, f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
            found = items.cast(TURNS)
        else:
            found = F.array(*(F.struct(F.lit(role).alias("role"), F.try_variant_get(record, f"$.{field}", "string").alias("text")) for role, field in layout.fields))
        turns = F.when(own == fingerprint(F.parse_json(F.lit(layout.example))), found.cast(TURNS)).otherwise(turns)
    return turns


def format_turns(turns: Column) -> Column:
    """The training text of an array of turns; a null role or text counts as empty."""
    return F.array_join(
        F.transform(
            turns,
            lambda t: F.concat(
                F.lit(START), F.coalesce(F.url_encode(t["role"]), F.lit("")), F.lit("\n"),
                F.regexp_replace(F.coalesce(t["text"], F.lit("")), ESCAPE, r"$1\\$2$3"), F.lit(END + "\n"),
            ),
        ),
        "",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, with control strings as they were: the inverse of :func:`format_turns`."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(
        marked,
        lambda t: F.struct(
            F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
            F.regexp_replace(F.regexp_extract(t, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1), UNESCAPE, "$1$2$3").alias("text"),
        ),
    )


def loss_mask(turns: Column, role: str = "assistant") -> Column:
    """For each turn, whether its text counts towards the training loss."""
    return F.transform(turns, lambda t: F.coalesce(t["role"] == role, F.lit(False)))


def format_chats(records: DataFrame, record: str = "record", key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per record: ``key``, ``formatted`` and ``loss``, one flag for each turn in it.

    ``record`` is a variant column. A null record, or one whose fields no layout has, gives nulls.
    Repeated rows are kept; other columns aren't read.
    """
    turns = records.select(F.col(key), canonical_turns(F.col(record), layouts).alias("turns"))
    return turns.select(key, format_turns(F.col("turns")).alias("formatted"), loss_mask(F.col("turns")).alias("loss"))


def conversation_records(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Gathers rows of ``key``, turn, role and text into one variant record each, in the order of turns.

    Rows of one turn are ordered by role and text; repeated rows are all kept. A null text counts as empty.
    """
    item = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(item)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(key).agg(F.to_variant_object(F.struct(turns.alias("turns"))).alias("record"))


def chat_digest(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What a formatted text holds, read back from it: its turns, and all text under the loss mask."""
    turns = formatted.select(key, "formatted", "loss", read_turns(F.col("formatted")).alias("turns"))
    learned = F.array_join(F.transform(F.filter(F.arrays_zip("turns", "loss"), lambda t: t["loss"]), lambda t: t["turns"]["text"]), "")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
