"""Bring chat records of different layouts into one marked-up form, with DataFrame functions only.

A record's nested field names, without its values, identify its layout. Each layout
has a mapping that says where its turns are. Formatted chats can be read back exactly.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is TURN role TEXT text END, or TURN role ANSWER text END if it counts for the loss.
TURN, TEXT, ANSWER, END = "<|turn|>", "<|text|>", "<|answer|>", "<|end|>\n"
_TURNS = "array<struct<role:string,text:string>>"


class TurnList(NamedTuple):
    """Turns stand in a list of objects."""

    path: str
    role: str
    text: str


# An example of each layout, and either its list of turns or (role, field) in the order of turns.
LAYOUTS: Sequence[tuple[dict, TurnList | Sequence[tuple[str, str]]]] = (
    ({"messages": [{"role": "", "content": ""}]}, TurnList("messages", "role", "content")),
    ({"conversations": [{"from": "", "value": ""}]}, TurnList("conversations", "from", "value")),
    ({"prompt": "", "response": ""}, (("user", "prompt"), ("assistant", "response"))),
    ({"instruction": "", "input": "", "output": ""}, (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)
# Other names for the speakers of the common layouts.
ROLES: Mapping[str, str] = {"human": "user", "gpt": "assistant"}


def fingerprint(record: Column) -> Column:
    """A hash of a parsed record's nested field names; values and their types don't count."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\(\d+,\s*\d+\))?(?=[,>])", ""))


def _turns(record: Column, mapping: TurnList | Sequence[tuple[str, str]], roles: Mapping[str, str]) -> Column:
    if isinstance(mapping, TurnList):
        found = F.variant_get(record, f"$.{mapping.path}", f"array<struct<`{mapping.role}`:string,`{mapping.text}`:string>>")
        role = lambda t: F.coalesce(*[F.when(t[mapping.role] == a, b) for a, b in roles.items()], t[mapping.role], F.lit(""))
        return F.transform(found, lambda t: F.struct(role(t).alias("role"), F.coalesce(t[mapping.text], F.lit("")).alias("text")))
    return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(F.variant_get(record, f"$.{field}", "string"), F.lit("")).alias("text"))
                     for role, field in mapping])


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(
    records: DataFrame, layouts=LAYOUTS, roles: Mapping[str, str] = ROLES, id_col: str = "conv_id", record_col: str = "record"
) -> DataFrame:
    """Return ``(<id_col>, formatted)``, one row per row of ``records(<id_col>, <record_col>)``.

    Records are JSON text. Assistants' texts are marked as counting for the loss.
    Markup inside texts and roles is escaped. Missing or null texts and roles are
    empty. A record that is null, not JSON or of no known layout has a null result.
    Repeated rows give repeated results; other columns are ignored.
    """
    parsed = records.select(F.col(id_col).alias("id"), F.try_parse_json(record_col).alias("record"))
    parsed = parsed.withColumn("layout", fingerprint(F.col("record")))
    turns = F.coalesce(*[F.when(F.col("layout") == fingerprint(F.parse_json(F.lit(json.dumps(example)))),
                                _turns(F.col("record"), mapping, roles).cast(_TURNS)) for example, mapping in layouts])
    marked = lambda t: F.concat(F.lit(TURN), _escape(t["role"]), F.when(t["role"] == "assistant", ANSWER).otherwise(TEXT),
                                _escape(t["text"]), F.lit(END))
    return parsed.select(F.col("id").alias(id_col), turns.alias("turns")).select(
        id_col, F.array_join(F.transform("turns", marked), "").alias("formatted"))


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted chat as (role, text, in_loss)."""
    parts = F.split(formatted, r"<\|turn\|>")
    cut = lambda turn: F.split(turn, r"<\|(?:text|answer|end)\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda turn: F.struct(
        _unescape(F.get(cut(turn), 0)).alias("role"), _unescape(F.get(cut(turn), 1)).alias("text"),
        F.contains(turn, F.lit(ANSWER)).alias("in_loss")))
