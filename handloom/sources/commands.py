"""The request log: one row per distinct command, parsed and typed.

The log (``commands``) holds one JSON payload per request that changes the
shop.  Redelivered copies share a ``seq`` and are identical, so a command
is identified by ``seq``; the order of application is ``seq``, never the
(possibly late) ``ts``.  A payload that is not a complete JSON object is
quarantined with reason ``bad_json`` and never applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .schemas import COMMAND_FIELDS, payload_schema
from .tables import Tables


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per seq: redelivered identical copies count once."""
    return commands.dropDuplicates(["seq"])


def parse_commands(t: Tables, kind: str | None = None) -> DataFrame:
    """seq, ts, kind, u_id, parsed (complete JSON object) and its top-level key count.

    With ``kind`` only that kind is read.  Copies of a command are identical,
    so filtering before removing them keeps the same commands and lets the
    filter reach the scan.
    """
    log = t.commands if kind is None else t.commands.filter(F.col("kind") == kind)
    cmds = distinct_commands(log)
    keys = F.json_object_keys("payload")
    return cmds.select("seq", "ts", "kind", "u_id", keys.isNotNull().alias("parsed"),
                       F.size(keys).cast("int").alias("field_count"),
                       "payload").withColumn(
        "field_count", F.when(F.col("parsed"), F.col("field_count")))


def quarantined_commands(parsed: DataFrame) -> DataFrame:
    """Commands whose payload could not be read, with the reason."""
    return parsed.filter(~F.col("parsed")).select("seq", "ts", "kind", "u_id", "payload",
                                                  F.lit("bad_json").alias("reason"))


def command_table(parsed: DataFrame, kind: str) -> DataFrame:
    """The typed table of one command kind: seq, ts, u_id and its payload fields.

    Absent keys and JSON null become NULL; numbers sent as text stay text;
    lists stay lists.
    """
    rows = parsed.filter(F.col("parsed") & (F.col("kind") == kind))
    fields = COMMAND_FIELDS[kind]
    body = F.from_json("payload", payload_schema(kind))
    out = rows.select("seq", "ts", "u_id", body.alias("_p"))
    return out.select("seq", "ts", "u_id", *[F.col("_p")[f].alias(f) for f in fields])


def commands_of(t: Tables, kind: str) -> DataFrame:
    return command_table(parse_commands(t, kind), kind)


def typed_command_tables(t: Tables, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every kind's typed table, from one parse of the log."""
    parsed = parsed if parsed is not None else parse_commands(t)
    return {kind: command_table(parsed, kind) for kind in COMMAND_FIELDS}
