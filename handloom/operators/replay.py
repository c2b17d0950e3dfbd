"""Replaying the request log: every command meets the tables as they stood at its moment.

The change jobs apply one kind of command each to the stored tables.  In a log
the kinds depend on each other: a checkout buys the cart of that moment, an edit
counts while its sender is a seller and its product exists.  Nothing here loops
over commands.  What one kind needs from another is looked up as of its ``seq``,
with running values that split a busy buyer or product over many tasks.

Two questions feed back on themselves and are asked until the answer stays the
same: who was an administrator when roles were changed, and which carts still
held a product when it was deleted.  Each round settles the next link of such a
chain, and chains are short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import clean_email, effective_price
from ..plans.ranking import bounded_broadcast, cut_lineage, running
from ..sources.commands import command_table
from ..sources.tables import Tables
from .carts import SLOT, cart_events, slot_rows, slot_states, stored_slots
from .changes import (_conform, _id, accepted_decisions, accepted_edits, delete_products, new_coupons)
from .checkout import basket_sums, price_orders
from .common import left_join_skipping_nulls

#: Kinds whose acceptance depends on the sender's role.
ROLE_KINDS = ["shop_update", "seller_decision", "admin_grant", "product_add", "product_edit",
              "images_replace", "product_decision", "product_delete", "request_decision",
              "coupon_load", "order_cancel"]
CLAIMS = "u_id long, seq long, code string, discount_perc int"
FOREVER = (1 << 63) - 1


def same_rows(df: DataFrame, *columns: str) -> tuple:
    """A mark that two tables share if they hold the same values."""
    return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns))).first())


# --- who may do what, and which products exist ---------------------------------

def _role_at(t: Tables, asked: DataFrame, changes: DataFrame) -> DataFrame:
    """seq and the role that its sender had just before it."""
    rows = asked.select("u_id", "seq", F.lit(0).alias("_then")).unionByName(
        changes.select(F.col("target").alias("u_id"), "seq", F.lit(1).alias("_then"), "role"),
        allowMissingColumns=True)
    found = running(rows, ["u_id"], ["seq", "_then"], lasts={"_role": F.col("role")})
    return found.filter("_then = 0").join(t.users.select("u_id", "u_role"), "u_id", "left").select(
        "seq", F.coalesce("_role", "u_role").alias("sender_role"))


def account_events(t: Tables, parsed: DataFrame) -> DataFrame:
    """Commands of administrators that change stored accounts: seq, target, role and approval.

    A change counts only if its sender was an administrator, which earlier changes decide.
    """
    ids = t.users.select(F.col("u_id").alias("target"), F.col("u_email").alias("email"))
    decisions = command_table(parsed, "seller_decision").withColumn(
        "target", _id("target_u_id")).filter(F.col("action").isin("approve", "reject"))
    approved = F.col("action") == "approve"
    events = decisions.join(ids, "target", "left_semi").select(
        "seq", "u_id", "target", F.when(approved, "Seller").alias("role"),
        F.when(approved, "Approved").otherwise("Rejected").alias("approval"))
    events = cut_lineage(events.unionByName(command_table(parsed, "admin_grant").join(
        ids, "email").select("seq", "u_id", "target", F.lit("admin").alias("role"),
                             F.lit("Approved").alias("approval"))))
    valid, mark = events, None
    while True:
        roles = _role_at(t, events.select("u_id", "seq").distinct(), valid)
        valid = cut_lineage(events.join(roles.filter("sender_role = 'admin'"), "seq", "left_semi"))
        if mark == (mark := same_rows(valid, "seq", "target")):
            return valid


@dataclass
class Moment:
    """The log with what decides which of its commands are accepted."""

    tables: Tables       # with the senders' roles of the moment
    parsed: DataFrame    # without commands that came too late
    late: DataFrame      # seq and reason of those
    accounts: DataFrame  # valid changes of stored accounts
    gone: DataFrame      # p_id and the seq that deleted it


def as_of_log(t: Tables, parsed: DataFrame) -> Moment:
    """Find each sender's role, deleted products, and commands that others made void.

    Edits, decisions and images for a product count until it is deleted; an e-mail
    address is in use from the moment an administrator's account was made for it.
    """
    accounts = account_events(t, parsed)
    roles = cut_lineage(_role_at(t, parsed.filter(F.col("parsed") & F.col("kind").isin(ROLE_KINDS)),
                                 accounts))
    t = t.replace(sender_roles=roles)
    gone = cut_lineage(delete_products(t, parsed).report.select("p_id", F.col("seq").alias("_gone")))
    touched = [command_table(parsed, kind).select("seq", _id("p_id").alias("p_id"))
               for kind in ("product_edit", "images_replace", "product_decision")]
    late = touched[0].unionByName(touched[1]).unionByName(touched[2]).join(gone, "p_id").filter(
        "seq > _gone").select("seq", F.lit("unknown_product").alias("reason"))
    granted = (command_table(parsed, "admin_grant").join(roles.filter("sender_role = 'admin'"), "seq")
               .groupBy("email").agg(F.min("seq").alias("_granted")))
    taken = command_table(parsed, "register").select("seq", clean_email("email").alias("email")).join(
        granted, "email").filter("seq > _granted").select("seq", F.lit("email_in_use").alias("reason"))
    late = cut_lineage(late.unionByName(taken))
    return Moment(t, parsed.join(late, "seq", "left_anti"), late, accounts, gone)


def settle_accounts(t: Tables, accounts: DataFrame) -> Tables:
    """Give stored accounts the role and approval that the latest valid changes left them with."""
    last = accounts.groupBy(F.col("target").alias("u_id")).agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("_role"),
        F.max_by("approval", "seq").alias("_approval"))
    users = t.users.join(last, "u_id", "left").withColumn(
        "u_role", F.coalesce("_role", "u_role")).withColumn(
        "approval_status", F.coalesce("_approval", "approval_status"))
    return t.replace(users=_conform(users, "users"))


# --- checkouts --------------------------------------------------------------------

def _inside(checkouts: DataFrame, spans: DataFrame) -> DataFrame:
    """Checkouts that lie in one of their buyer's spans (_from, _until)."""
    rows = checkouts.select("u_id", "seq", F.lit(0).alias("_n"))
    for edge, step in (("_from", 1), ("_until", -1)):
        rows = rows.unionByName(spans.select("u_id", F.col(edge).alias("seq"), F.lit(step).alias("_n")))
    return running(rows, ["u_id"], ["seq"], sums={"_open": F.col("_n")}).filter(
        "_n = 0 and _open > 0").select("seq")


def stuck_checkouts(t: Tables, ops: DataFrame, checkouts: DataFrame, gone: DataFrame) -> DataFrame:
    """seq of the checkouts that met a cart row whose product no longer existed.

    Such a row stays until it is removed or the cart is cleared.  A row whose
    product was deleted while it lay in the cart is stuck only if no checkout had
    bought it before, and that checkout may have been stuck itself.
    """
    added = ops.filter("op = 'add'").select(*SLOT, "seq").unionByName(
        stored_slots(t).filter("u_id is not null").select(*SLOT, "seq"))
    known = t.products.select("p_id", F.lit(True).alias("_known")).join(gone, "p_id", "left")
    lost = left_join_skipping_nulls(added, known, "p_id").withColumn(
        "_gone", F.when(F.col("_known").isNull(), F.lit(-1)).otherwise(F.col("_gone")))
    lost = cut_lineage(lost.filter("_gone is not null").select(*SLOT, "seq", "_gone"))
    if lost.isEmpty():
        return checkouts.select("seq").limit(0)
    removed = ops.filter("op = 'remove' or (op = 'set' and qty < 1)").select(*SLOT, "seq").join(
        lost.select(*SLOT).distinct(), SLOT, "left_semi").withColumn("_end", F.col("seq"))
    until = running(lost.unionByName(removed, allowMissingColumns=True), SLOT, [F.desc("seq")],
                    lasts={"_removed": F.col("_end")}).filter("_end is null").drop("_end")
    clears = ops.filter("op = 'clear'").select("u_id", "seq", F.col("seq").alias("_end"))
    until = running(until.unionByName(clears, allowMissingColumns=True), ["u_id"], [F.desc("seq")],
                    lasts={"_cleared": F.col("_end")}).filter("_end is null")
    spans = cut_lineage(until.select(
        "u_id", "seq", "_gone", F.greatest("seq", "_gone").alias("_from"),
        F.coalesce(F.least("_removed", "_cleared"), F.lit(FOREVER)).alias("_until")).filter(
        "_from < _until"))
    sure, maybe = spans.filter("seq >= _gone"), spans.filter("seq < _gone")
    stuck, before = cut_lineage(_inside(checkouts, sure)), 0
    while not maybe.isEmpty():
        free = checkouts.join(stuck, "seq", "left_anti").select(
            "u_id", F.col("seq").alias("_from"), F.col("seq").alias("_free"))
        last = running(maybe.unionByName(free, allowMissingColumns=True), ["u_id"], ["_from"],
                       lasts={"_bought": F.col("_free")})
        stays = cut_lineage(last.filter("_free is null and (_bought is null or _bought < seq)"))
        if stays.count() == before:
            break
        before = stays.count()
        stuck = cut_lineage(_inside(checkouts, sure.unionByName(stays.select(*sure.columns))))
    return stuck


def _request_events(t: Tables, parsed: DataFrame) -> DataFrame:
    """Each request's stored state and its decisions, with the seq of the decision after it."""
    decisions, _ = accepted_decisions(t, parsed)
    stored = t.custom_requests.select(
        F.lit(-1).cast("long").alias("seq"), "cr_id", (F.col("status") == "accepted").alias("_accept"),
        F.col("final_price").alias("_price"))
    events = stored.unionByName(decisions.select("seq", F.col("_cr").alias("cr_id"), "_accept", "_price"))
    after = F.lead("seq").over(Window.partitionBy("cr_id").orderBy("seq"))
    return events.withColumn("_next", after).filter("_accept").join(
        t.custom_requests.select("cr_id", "u_id"), "cr_id").withColumn("op", F.lit("request"))


def _product_lines(t: Tables, parsed: DataFrame, bought: DataFrame) -> DataFrame:
    """Bought cart rows with the product's name and price at the checkout."""
    edits, _ = accepted_edits(t, parsed)
    rows = bought.select("cart_id", "p_id", "quantity", "custom_note", F.col("_end").alias("seq"))
    edited = edits.select("p_id", "seq", F.struct("p_name", "p_price").alias("_edit"))
    rows = running(rows.unionByName(edited, allowMissingColumns=True), ["p_id"], ["seq"],
                   lasts={"_version": F.col("_edit")}).filter("_edit is null")
    stored = t.products.select("p_id", "p_name", "p_price", "seller_id")
    pick = lambda c: F.when(F.col("_version").isNull(), F.col(c)).otherwise(F.col("_version")[c])
    return rows.join(stored, "p_id").select(
        "seq", F.lit("product").alias("line_type"), F.col("cart_id").alias("ref_id"), "p_id",
        pick("p_name").alias("name"), pick("p_price").alias("price"), "quantity", "custom_note",
        "seller_id", F.lit(True).alias("_exists"))


def _coupons_used(t: Tables, parsed: DataFrame, placed: DataFrame,
                  claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The coupon of each placed checkout, and the claims still open after the log."""
    loaded, _ = new_coupons(t, parsed)
    codes = t.coupons.filter("cp_status = 'active'").select(
        F.col("cp_code").alias("code"), F.col("cp_discount_perc").alias("discount_perc"),
        F.lit(-1).cast("long").alias("_since")).unionByName(loaded.select(
            "code", F.col("_f._pct").alias("discount_perc"), F.col("_f.seq").alias("_since")))
    valid = command_table(parsed, "coupon_claim").filter("u_id is not null").join(
        bounded_broadcast(codes), "code").filter("seq > _since")
    claimed = valid.select("u_id", "seq", "code", "discount_perc").unionByName(claims).select(
        "u_id", "seq", F.lit(1).alias("_then"), F.struct("code", "discount_perc").alias("_claim"))
    spent = F.struct(F.lit(None).cast("string").alias("code"), F.lit(None).cast("int").alias("discount_perc"))
    rows = claimed.unionByName(placed.select("u_id", "seq", F.lit(0).alias("_then")), True).unionByName(
        placed.select("u_id", "seq", F.lit(1).alias("_then"), spent.alias("_claim")))
    used = running(rows, ["u_id"], ["seq", "_then"], lasts={"_c": F.col("_claim")}).filter(
        "_then = 0").select("seq", "_c")
    last = rows.filter("_claim is not null").groupBy("u_id").agg(
        F.max_by(F.struct("seq", "_claim.code", "_claim.discount_perc"), "seq").alias("_l"))
    return used, last.select("u_id", "_l.*").filter("code is not null")


@dataclass
class Checkouts:
    report: DataFrame    # every checkout with its outcome
    orders: DataFrame    # the placed ones
    lines: DataFrame     # what they bought
    ordered: DataFrame   # requests that stay bought at the end of the log
    cart: DataFrame
    claims: DataFrame    # coupon claims still open
    rejected: DataFrame


def replay_checkouts(moment: Moment, claims: DataFrame | None = None) -> Checkouts:
    """Price every checkout from the cart, requests and coupon of its moment.

    ``claims`` are the coupon claims left open by the log before this one.
    """
    t, parsed = moment.tables, moment.parsed
    claims = claims if claims is not None else t.spark.createDataFrame([], CLAIMS)
    ops, refused = cart_events(t, parsed)
    checkouts = cut_lineage(command_table(parsed, "checkout"))
    stuck = stuck_checkouts(t, ops, checkouts.filter("u_id is not null"), moment.gone)
    free = checkouts.filter("u_id is not null").join(stuck, "seq", "left_anti")
    # A free checkout takes all that lies in the cart and all accepted requests; a clear only the cart.
    ends = free.select("u_id", "seq", F.lit("checkout").alias("op")).unionByName(
        ops.filter("op = 'clear'").select("u_id", "seq", "op"))
    rows = ops.filter("op != 'clear'").unionByName(stored_slots(t), True).unionByName(
        _request_events(t, parsed), True).unionByName(ends, True)
    checkout, clear = F.col("op") == "checkout", F.col("op") == "clear"
    marked = cut_lineage(running(rows, ["u_id"], [F.desc("seq")], lasts={
        "_end": F.when(checkout | clear, F.col("seq")), "_taken": F.when(checkout, F.col("seq"))}))
    slots = marked.filter(F.col("op").isin("add", "set", "remove", "stored"))
    state = slot_states(slots.withColumn("_clear", F.lit(None).cast("long")), [*SLOT, "_end", "_taken"])
    held = slot_rows(t, state, ("_end", "_taken"))
    requests = marked.filter("op = 'request' and _taken is not null and (_next is null or _taken < _next)")
    about = t.custom_requests.select("cr_id", "product_type", "estimated_price",
                                     F.col("quantity").alias("_units"), "seller_id")
    custom = requests.join(about, "cr_id").select(
        F.col("_taken").alias("seq"), F.lit("custom").alias("line_type"), F.col("cr_id").alias("ref_id"),
        F.lit(None).cast("long").alias("p_id"), F.concat(F.lit("Custom "), "product_type").alias("name"),
        effective_price("_price", "estimated_price").alias("price"), F.col("_units").alias("quantity"),
        F.lit(None).cast("string").alias("custom_note"), "seller_id", F.lit(True).alias("_exists"))
    lines = cut_lineage(_product_lines(t, parsed, held.filter("_end = _taken")).unionByName(custom))
    placed = checkouts.join(basket_sums(lines, "seq").withColumn(
        "_sub", F.coalesce("_sub", F.lit(0))), "seq")
    used, left = _coupons_used(t, parsed, placed, claims)
    orders = price_orders(t, placed.join(used, "seq"))
    outcome = F.when(F.col("line_count").isNotNull(), "placed").when(
        F.col("_stuck"), "missing_product").otherwise("empty")
    report = checkouts.select("seq", "u_id").join(
        stuck.select("seq", F.lit(True).alias("_stuck")), "seq", "left").join(
        orders.drop("u_id"), "seq", "left").select(
        "seq", "u_id", outcome.alias("outcome"), "line_count", "subtotal", "discount", "total",
        "coupon_used")
    refusals = report.filter("outcome != 'placed'").select("seq", F.col("outcome").alias("reason"))
    return Checkouts(report, orders, lines.join(orders.select("seq", "order_id"), "seq"),
                     requests.filter("_next is null").select(F.lit("custom").alias("line_type"),
                                                             F.col("cr_id").alias("ref_id")),
                     _conform(held.filter("_end is null"), "cart"), left, refused.unionByName(refusals))
