"""Who must be told what after a batch of changes; nothing is sent.

Only applied changes notify: commands that were refused (unknown ids, a
seller deciding another seller's request, unreadable payloads) give no row,
and neither does a recipient missing from users or without an e-mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.commands import command_table, parse_commands
from ..sources.tables import Tables
from .changes import _id, decide_requests, moderate_sellers, submit_requests
from .checkout import checkout_orders


def _applied(cmds: DataFrame, rejected: DataFrame) -> DataFrame:
    return cmds.join(rejected.select("seq"), "seq", "left_anti")


def notification_outbox(t: Tables, parsed: DataFrame | None = None) -> DataFrame:
    """seq, event, recipient_u_id and recipient_email per applied change and recipient."""
    parsed = parsed if parsed is not None else parse_commands(t)
    decisions = command_table(parsed, "seller_decision")
    seller_events = _applied(decisions, moderate_sellers(t, parsed).rejected).select(
        "seq", F.when(F.col("action") == "approve", "seller_approved")
        .otherwise("seller_rejected").alias("event"),
        _id("target_u_id").alias("recipient_u_id"))
    submits = command_table(parsed, "request_submit")
    created = _applied(submits, submit_requests(t, parsed).rejected).select(
        "seq", F.lit("request_created").alias("event"), _id("seller_id").alias("recipient_u_id"))
    req_decisions = command_table(parsed, "request_decision").withColumn("_cr", _id("cr_id"))
    buyers = t.custom_requests.select(F.col("cr_id").alias("_cr"),
                                      F.col("u_id").alias("recipient_u_id"))
    decided = (_applied(req_decisions, decide_requests(t, parsed).rejected).join(buyers, "_cr")
               .select("seq", F.when(F.col("action") == "accept", "request_accepted")
                       .otherwise("request_rejected").alias("event"), "recipient_u_id"))
    done = checkout_orders(t, parsed)
    new_orders = done.report.select("u_id", F.col("checkout_seq").alias("seq"))
    paid = (t.custom_requests.filter(F.col("status") == "accepted")
            .select("u_id", F.col("seller_id").alias("recipient_u_id"))
            .join(new_orders, "u_id")
            .select("seq", F.lit("request_paid").alias("event"), "recipient_u_id"))
    events = seller_events.unionByName(created).unionByName(decided).unionByName(paid)
    users = t.users.filter(F.col("u_email").isNotNull()).select(
        F.col("u_id").alias("recipient_u_id"), F.col("u_email").alias("recipient_email"))
    return events.join(users, "recipient_u_id").select(
        "seq", "event", "recipient_u_id", "recipient_email").distinct()
