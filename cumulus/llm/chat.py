"""Formatting chats: schema fingerprints, canonical turns, a reversible template.

Chat data comes as message lists, prompt and answer columns, or one row per
turn. A layout declares which nested fields it reads. The fingerprint of a
schema, a hash of its nested field paths, selects the layout, and the layout
turns the rows into canonical turns: conversation, place, role, text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
              "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    fields: (role, field) pairs, one turn each, in order; a turn whose field is
    null is left out.
    items: (array field, role field, text field) of a message list.
    row: (order field, role field, text field) where every row is one turn.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    items: tuple[str, str, str] | None = None
    row: tuple[str, str, str] | None = None

    def paths(self) -> frozenset[str]:
        if self.items:
            array, role, text = self.items
            return frozenset({f"{array}[].{role}", f"{array}[].{text}"})
        return frozenset(self.row or [field for _, field in self.fields])


LAYOUTS = (
    Layout("turn rows", row=("turn", "role", "text")),
    Layout("messages", items=("messages", "role", "content")),
    Layout("from and value", items=("conversations", "from", "value")),
    Layout("instruction with input", fields=(
        ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("instruction", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("system, prompt, response", fields=(
        ("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("prompt, response", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt, completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("question, answer", fields=(("user", "question"), ("assistant", "answer"))),
)


def field_paths(dtype: T.DataType, prefix: str = "") -> set[str]:
    """Paths to every leaf of a schema; ``[]`` marks array elements."""
    if isinstance(dtype, T.StructType):
        return {path for f in dtype.fields
                for path in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(dtype, T.ArrayType):
        return field_paths(dtype.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def select_layout(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose fingerprint equals that of the schema's paths it knows.

    Other columns do not matter. If several layouts fit, the one that reads
    most paths wins, then the earlier one.
    """
    paths = field_paths(schema)
    fits = [x for x in layouts if fingerprint(paths & x.paths()) == fingerprint(x.paths())]
    if not fits:
        raise ValueError(f"no chat layout reads the fields {sorted(paths)}")
    return max(fits, key=lambda x: len(x.paths()))


def canonical_turns(df: DataFrame, conversation: str = "conv_id",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Rows (conversation, place, role, text) from any known layout.

    Null roles and texts become empty; common role names are unified. Null
    conversation ids form one conversation. Message lists that are null or
    empty give no turns.
    """
    layout = select_layout(df.schema, layouts)
    key = F.col(f"`{conversation}`").alias("conversation")
    if layout.row:
        order, role, text = (F.col(c) for c in layout.row)
        turns = df.select(key, order.cast("long").alias("place"), role.alias("role"),
                          text.alias("text"))
    else:
        if layout.items:
            array, role, text = layout.items
            listed = F.transform(F.col(array), lambda m: F.struct(
                m[role].cast("string").alias("role"), m[text].cast("string").alias("text")))
        else:
            listed = F.filter(F.array(*[
                F.struct(F.lit(role).alias("role"), F.col(field).cast("string").alias("text"))
                for role, field in layout.fields]), lambda m: m["text"].isNotNull())
        turns = (df.select(key, F.posexplode(listed).alias("place", "m"))
                 .select("conversation", F.col("place").cast("long"), "m.role", "m.text"))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    role = F.coalesce(F.col("role"), F.lit(""))
    return turns.select("conversation", "place", F.coalesce(names[role], role).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))


@dataclass(frozen=True)
class Template:
    """Marks around a turn, and control strings that texts must not contain.

    A backslash goes behind the first character of every control string inside
    a text, and backslashes are doubled, so texts can be restored exactly.
    """

    open: str = "<|turn|>"
    text: str = "<|text|>"
    close: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                                 "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learned_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        controls = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in
                            (self.open, self.text, self.close, *self.reserved))
        return F.regexp_replace(text, rf"(\\|{controls})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def formatted(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conversation, chat, mask.

    ``chat`` holds all turns in order of place (null first), then role and
    text. ``mask`` lists start and length, in characters, of the texts to
    learn from. Every conversation becomes one string, so it must fit one.
    """
    escaped = template.escape(F.col("text"))
    head = F.concat(F.lit(template.open), template.escape(F.col("role")), F.lit(template.text))
    in_order = Window.partitionBy("conversation").orderBy("place", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        turns.withColumn("head", head).withColumn("body", escaped)
        .withColumn("n", F.row_number().over(in_order))
        .withColumn("start", F.coalesce(F.sum(
            F.char_length("head") + F.char_length("body") + len(template.close)).over(before),
            F.lit(0)) + F.char_length("head"))
        .groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
            "n", F.concat("head", "body", F.lit(template.close)).alias("piece"), "start",
            F.char_length("body").cast("long").alias("length"),
            (F.col("role") == template.learned_role).alias("learned")))).alias("turns")))
    return pieces.select(
        "conversation", F.array_join("turns.piece", "").alias("chat"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"], t["length"])).alias("mask"))


def read_turns(chat: Column, template: Template = Template()) -> Column:
    """The turns (role, text) of a formatted chat, restored."""
    pieces = F.split(chat, re.escape(template.close))
    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(template.open) + 1)), re.escape(template.text))
        return F.struct(template.unescape(parts[0]).alias("role"),
                        template.unescape(parts[1]).alias("text"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_learned_text(chat: Column, mask: Column, template: Template = Template()) -> Column:
    """All text under the mask, restored, with nothing between the spans."""
    @F.pandas_udf("string")
    def under_mask(chats: pd.Series, masks: pd.Series) -> pd.Series:
        return pd.Series(["".join(c[s["start"]:s["start"] + s["length"]] for s in spans)
                          for c, spans in zip(chats, masks)], dtype=object)

    return template.unescape(under_mask(chat, mask))
