"""Bulk changes: apply a log of commands to a snapshot and return the next one.

Each operator reads the parsed commands of its kind, decides which are
accepted, and applies all of them in one set-based plan whose result equals
applying them one at a time in ``seq`` order.  "Latest" means the highest
``seq`` per key (``max_by`` over a struct, so NULL values can overwrite).

Every operator returns a :class:`Change`: the next bundle, a report (the
operator's result rows) and ``rejected`` (seq, reason) for commands that
were refused.

New ids are ``max(existing id) + seq`` (times a stride plus position for
one-to-many inserts): parallel and repeatable, with gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    clean_email, clean_text, coalesce_false, is_int_text, join_addons, parse_int, parse_money,
)
from ..plans.ranking import cut_lineage, rank_within
from ..sources.commands import command_table, parse_commands
from ..sources.schemas import ALL_TABLES, MONEY
from ..sources.tables import Tables

UPLOAD_PREFIX = "static/uploads/products/"


@dataclass
class Change:
    tables: Tables
    report: DataFrame
    rejected: DataFrame


def _cmds(t: Tables, kind: str, parsed: DataFrame | None = None) -> DataFrame:
    return command_table(parsed if parsed is not None else parse_commands(t, kind), kind)


def _rejections(df: DataFrame, reason_col) -> DataFrame:
    return df.select("seq", reason_col.alias("reason")).filter(F.col("reason").isNotNull())


def _empty_rejections(t: Tables) -> DataFrame:
    return t.spark.createDataFrame([], "seq bigint, reason string")


def _with_role(t: Tables, cmds: DataFrame) -> DataFrame:
    """Add the sender's role: that of the moment where the bundle knows it, else the stored one."""
    if "sender_roles" in t:
        return cmds.join(t.sender_roles, "seq", "left")
    roles = t.users.select(F.col("u_id"), F.col("u_role").alias("sender_role"))
    return cmds.join(roles, "u_id", "left")


def new_image_rows(t: Tables, files: DataFrame) -> DataFrame:
    """Image rows of uploads (seq, p_id, pos, name), numbered after the stored ones in that order."""
    ranked = rank_within(files, [], ["seq", "p_id", "pos"], "_n", rank_type="long")
    return ranked.crossJoin(_max_id(t.product_images, "img_id")).select(
        (F.col("_max_id") + F.col("_n")).alias("img_id"), "p_id",
        F.concat(F.lit(UPLOAD_PREFIX), F.col("p_id").cast("string"), F.lit("_"),
                 F.col("name")).alias("image_url"))


def _max_id(df: DataFrame, key: str) -> DataFrame:
    """One-row frame with the table's highest id (0 when empty)."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).alias("_max_id"))


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Columns and types of a stored table, in its order (missing ones NULL)."""
    schema = ALL_TABLES[table]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_new_ids(rows: DataFrame, table: DataFrame, key: str, order_col: str = "seq",
                 stride: int = 1, position: str | None = None) -> DataFrame:
    """Give ``rows`` fresh ids for ``table``: ``max(id) + order x stride (+ position)``.

    The highest stored id is a one-row aggregate joined to every row, so ids
    are assigned in parallel, repeat exactly on a rerun, and never collide
    with stored ones (they leave gaps).
    """
    new_id = F.col("_max_id") + F.col(order_col) * F.lit(stride)
    if position is not None:
        new_id = new_id + F.col(position)
    return rows.crossJoin(_max_id(table, key)).withColumn(key, new_id).drop("_max_id")


def append_rows(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """The stored table plus ``rows``, conformed to its columns (absent ones NULL)."""
    return table.unionByName(_conform(rows, name))


def _id(c: str):
    """A payload field read as an integer id (NULL when it is not one)."""
    return F.when(is_int_text(F.col(c)), F.trim(F.col(c)).try_cast("long"))


def _latest(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the values of the highest-seq row (NULLs included)."""
    picked = F.max_by(F.struct(*[F.col(c) for c in cols], F.col("seq")), "seq").alias("_l")
    return df.groupBy(*keys).agg(picked).select(
        *keys, *[F.col("_l")[c].alias(c) for c in cols + ["seq"]])


# ---------------------------------------------------------------------------
# accounts

def register_users(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Create accounts (and shops for sellers) from sign-up commands.

    Fields are stripped; e-mail is lower-cased.  Rejected: empty first name
    or e-mail, a seller form without address, an e-mail already stored or
    taken by an earlier accepted sign-up.
    """
    c = _cmds(t, "register", parsed)
    first, last = clean_text("first_name"), F.coalesce(clean_text("last_name"), F.lit(""))
    email = clean_email("email")
    seller_form = F.lower(F.trim(F.col("seller_form"))) == "true"
    role = F.when(coalesce_false(seller_form), F.lit("seller")).otherwise(
        F.coalesce(clean_text("role"), F.lit("buyer")))
    c = c.select("seq", "ts", first.alias("first_name"), last.alias("last_name"),
                 email.alias("u_email"), clean_text("phone_number").alias("phone_number"),
                 role.alias("u_role"), clean_text("shop_name").alias("shop_name_sent"),
                 clean_text("address").alias("address"),
                 coalesce_false(seller_form).alias("seller_form"))
    invalid = (F.when(F.coalesce(F.col("first_name"), F.lit("")) == "", "missing_first_name")
               .when(F.coalesce(F.col("u_email"), F.lit("")) == "", "missing_email")
               .when(F.col("seller_form") & (F.coalesce(F.col("address"), F.lit("")) == ""),
                     "missing_address"))
    c = c.withColumn("_invalid", invalid)
    valid = c.filter(F.col("_invalid").isNull())
    stored = t.users.select(F.col("u_email")).filter(F.col("u_email").isNotNull()).distinct()
    fresh = valid.join(stored, "u_email", "left_anti")
    winners = fresh.groupBy("u_email").agg(F.min("seq").alias("seq"))
    accepted = fresh.join(winners, ["u_email", "seq"], "left_semi")
    rejected = (c.join(accepted.select("seq"), "seq", "left_anti")
                .select("seq", F.coalesce("_invalid", F.lit("email_in_use")).alias("reason")))
    u_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    accepted = accepted.withColumn("u_name", u_name).withColumn(
        "approval_status", F.when(F.col("u_role") == "buyer", "Approved").otherwise("Pending"))
    accepted = accepted.withColumn("shop_name", F.when(
        F.col("u_role") == "seller",
        F.when(F.coalesce(F.col("shop_name_sent"), F.lit("")) == "",
               F.concat(F.col("u_name"), F.lit("'s Shop"))).otherwise(F.col("shop_name_sent"))))
    base = _max_id(t.users, "u_id")
    new_users = accepted.crossJoin(base).withColumn("u_id", F.col("_max_id") + F.col("seq"))
    users = t.users.unionByName(_conform(new_users.withColumn("created_at", F.col("ts")), "users"))
    sp_base = _max_id(t.seller_profiles, "sp_id")
    shops = (new_users.filter(F.col("u_role") == "seller").drop("_max_id").crossJoin(sp_base)
             .select((F.col("_max_id") + F.col("seq")).alias("sp_id"), "u_id", "shop_name",
                     "address", F.col("ts").alias("created_at")))
    profiles = t.seller_profiles.unionByName(_conform(shops, "seller_profiles"))
    report = accepted.select("seq", "u_email", "u_name", "u_role", "approval_status",
                             "shop_name", F.col("ts").alias("created_at"))
    return Change(t.replace(users=users, seller_profiles=profiles), report, rejected)


def update_user_names(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Set display, first and last name when all three are non-blank after stripping."""
    c = _cmds(t, "name_update", parsed).select(
        "seq", "u_id", clean_text("u_name").alias("u_name"),
        clean_text("first_name").alias("first_name"), clean_text("last_name").alias("last_name"))
    filled = ((F.coalesce("u_name", F.lit("")) != "") & (F.coalesce("first_name", F.lit("")) != "")
              & (F.coalesce("last_name", F.lit("")) != ""))
    known = c.join(t.users.select("u_id"), "u_id", "left_semi")
    ok = known.filter(filled)
    rejected = (c.join(ok.select("seq"), "seq", "left_anti")
                .select("seq", F.lit("incomplete_or_unknown_user").alias("reason")))
    latest = _latest(ok, ["u_id"], ["u_name", "first_name", "last_name"]).select(
        "u_id", F.col("u_name").alias("_n"), F.col("first_name").alias("_f"),
        F.col("last_name").alias("_l"), F.lit(True).alias("_hit"))
    users = t.users.join(latest, "u_id", "left")
    hit = coalesce_false(F.col("_hit"))
    users = (users.withColumn("u_name", F.when(hit, F.col("_n")).otherwise(F.col("u_name")))
             .withColumn("first_name", F.when(hit, F.col("_f")).otherwise(F.col("first_name")))
             .withColumn("last_name", F.when(hit, F.col("_l")).otherwise(F.col("last_name"))))
    users = _conform(users, "users")
    report = users.select("u_id", "u_name", "first_name", "last_name")
    return Change(t.replace(users=users), report, rejected)


def update_shops(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Overwrite shop name, bio and workshop address of a seller's profiles, unvalidated."""
    c = _with_role(t, _cmds(t, "shop_update", parsed))
    ok = c.filter(F.col("sender_role") == "seller")
    rejected = _rejections(c, F.when(~coalesce_false(F.col("sender_role") == "seller"),
                                     F.lit("not_a_seller")))
    latest = _latest(ok, ["u_id"], ["shop_name", "seller_bio", "workshop_address"]).select(
        "u_id", F.col("shop_name").alias("_s"), F.col("seller_bio").alias("_b"),
        F.col("workshop_address").alias("_w"), F.lit(True).alias("_hit"))
    prof = t.seller_profiles.join(latest, "u_id", "left")
    hit = coalesce_false(F.col("_hit"))
    prof = (prof.withColumn("shop_name", F.when(hit, F.col("_s")).otherwise(F.col("shop_name")))
            .withColumn("seller_bio", F.when(hit, F.col("_b")).otherwise(F.col("seller_bio")))
            .withColumn("workshop_address",
                        F.when(hit, F.col("_w")).otherwise(F.col("workshop_address"))))
    prof = _conform(prof, "seller_profiles")
    report = prof.select("sp_id", "u_id", "shop_name", "seller_bio", "workshop_address")
    return Change(t.replace(seller_profiles=prof), report, rejected)


def _admin_only(t: Tables, c: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = _with_role(t, c)
    not_admin = ~coalesce_false(F.col("sender_role") == "admin")
    return c.filter(~not_admin), _rejections(c, F.when(not_admin, F.lit("not_admin")))


def moderate_sellers(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Approve sets ``Approved`` and role ``Seller``; reject sets ``Rejected`` only."""
    c = _cmds(t, "seller_decision", parsed).withColumn("target", _id("target_u_id"))
    ok, rej_role = _admin_only(t, c)
    users_ids = t.users.select(F.col("u_id").alias("target"), F.lit(True).alias("_known"))
    ok = ok.join(users_ids, "target", "left")
    bad = (F.when(~coalesce_false(F.col("_known")), "unknown_target")
           .when(~F.col("action").isin("approve", "reject") | F.col("action").isNull(),
                 "bad_action"))
    rejected = rej_role.unionByName(_rejections(ok, bad))
    applied = ok.filter(bad.isNull())
    decisions = applied.groupBy("target").agg(
        F.max_by("action", "seq").alias("_last"),
        F.max(F.col("action") == "approve").alias("_approved"))
    users = t.users.join(decisions, t.users.u_id == decisions.target, "left")
    users = (users.withColumn("approval_status", F.when(F.col("_last") == "approve", "Approved")
                              .when(F.col("_last") == "reject", "Rejected")
                              .otherwise(F.col("approval_status")))
             .withColumn("u_role", F.when(coalesce_false(F.col("_approved")), F.lit("Seller"))
                         .otherwise(F.col("u_role"))))
    users = _conform(users, "users")
    return Change(t.replace(users=users), users.select("u_id", "u_role", "approval_status"),
                  rejected)


def grant_admins(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Make accounts administrators by exact e-mail, creating missing ones."""
    c = _cmds(t, "admin_grant", parsed)
    ok, rejected = _admin_only(t, c)
    rejected = rejected.unionByName(_rejections(ok, F.when(F.col("email").isNull(),
                                                           F.lit("missing_email"))))
    ok = ok.filter(F.col("email").isNotNull())
    emails = ok.groupBy(F.col("email").alias("u_email")).agg(
        F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts"))
    matches = (t.users.filter(F.col("u_email").isNotNull()).groupBy("u_email")
               .agg(F.count(F.lit(1)).alias("matched_users")))
    report = emails.join(matches, "u_email", "left").select(
        "u_email", F.coalesce("matched_users", F.lit(0)).alias("matched_users"),
        F.col("matched_users").isNull().alias("created"), "seq", "ts")
    granted = emails.select("u_email", F.lit(True).alias("_grant"))
    users = t.users.join(granted, "u_email", "left")
    g = coalesce_false(F.col("_grant"))
    users = (users.withColumn("u_role", F.when(g, F.lit("admin")).otherwise(F.col("u_role")))
             .withColumn("approval_status",
                         F.when(g, F.lit("Approved")).otherwise(F.col("approval_status"))))
    new = (report.filter("created").crossJoin(_max_id(t.users, "u_id"))
           .select((F.col("_max_id") + F.col("seq")).alias("u_id"),
                   F.lit("System Admin").alias("u_name"), F.lit("Admin").alias("first_name"),
                   F.lit("User").alias("last_name"), "u_email", F.lit("admin").alias("u_role"),
                   F.lit("Approved").alias("approval_status"), F.col("ts").alias("created_at")))
    users = _conform(users, "users").unionByName(_conform(new, "users"))
    return Change(t.replace(users=users), report.select("u_email", "matched_users", "created"),
                  rejected)


# ---------------------------------------------------------------------------
# products and images

def _parsed_price_stock(c: DataFrame) -> DataFrame:
    price = F.when(F.col("p_price").isNull(), F.lit(0).cast(MONEY)).otherwise(
        parse_money("p_price"))
    stock = F.when(F.col("p_stock").isNull(), F.lit(0)).otherwise(parse_int("p_stock"))
    return (c.withColumn("_price", price).withColumn("_stock", stock)
            .withColumn("_bad", F.when(F.col("_price").isNull(), "bad_price")
                        .when(F.col("_stock").isNull(), "bad_stock")))


def add_products(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Insert listings from sellers; each uploaded file name becomes an image row."""
    c = _with_role(t, _cmds(t, "product_add", parsed))
    c = _parsed_price_stock(c)
    bad = F.when(~coalesce_false(F.col("sender_role") == "seller"), "not_a_seller").otherwise(
        F.col("_bad"))
    rejected = _rejections(c, bad)
    ok = c.filter(bad.isNull()).crossJoin(_max_id(t.products, "p_id"))
    ok = ok.withColumn("p_id", F.col("_max_id") + F.col("seq")).drop("_max_id")
    files = F.filter(F.coalesce(F.col("files"), F.array().cast("array<string>")),
                     lambda x: x.isNotNull() & (x != ""))
    new = ok.select("seq", "p_id", F.col("u_id").alias("seller_id"), "p_name", "p_description",
                    F.col("_price").alias("p_price"), F.col("_stock").alias("p_stock"),
                    _id("c_id").alias("c_id"), "p_occasion", F.lit("Pending").alias("p_status"),
                    F.col("ts").alias("created_at"), files.alias("_files"))
    products = t.products.unionByName(_conform(new, "products"))
    imgs = new_image_rows(t, new.select("seq", "p_id", F.posexplode("_files").alias("pos", "name")))
    images = t.product_images.unionByName(imgs)
    report = new.select("seq", "p_id", "seller_id", "p_name", "p_description", "p_price",
                        "p_stock", "c_id", "p_occasion", "p_status", "created_at",
                        F.size("_files").alias("image_count"))
    return Change(t.replace(products=products, product_images=images), report, rejected)


def _owner_check(t: Tables, c: DataFrame) -> DataFrame:
    """Attach whether the sender is a ``seller`` owning the existing product ``_pid``."""
    owners = t.products.select(F.col("p_id").alias("_pid"), F.col("seller_id").alias("_owner"),
                               F.lit(True).alias("_exists"))
    c = _with_role(t, c).join(owners, "_pid", "left")
    return c.withColumn("_owns", coalesce_false(
        (F.col("sender_role") == "seller") & (F.col("_owner") == F.col("u_id"))))


EDITED = ["p_name", "p_price", "p_stock", "p_description", "c_id", "p_occasion"]


def accepted_edits(t: Tables, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """seq, p_id and the new values of each accepted product edit, and the refused ones."""
    c = _cmds(t, "product_edit", parsed).withColumn("_pid", _id("p_id"))
    c = _parsed_price_stock(_owner_check(t, c))
    bad = F.when(~F.col("_owns"), "not_owner").otherwise(F.col("_bad"))
    rejected = _rejections(c, bad)
    return c.filter(bad.isNull()).select(
        "seq", F.col("_pid").alias("p_id"), "p_name", F.col("_price").alias("p_price"),
        F.col("_stock").alias("p_stock"), "p_description", _id("c_id").alias("c_id"),
        "p_occasion"), rejected


def edit_products(t: Tables, parsed: DataFrame | None = None) -> Change:
    """The owner's latest accepted edit overwrites six product fields."""
    ok, rejected = accepted_edits(t, parsed)
    fields = EDITED
    latest = _latest(ok, ["p_id"], fields).select(
        "p_id", *[F.col(f).alias(f"_{f}") for f in fields], F.lit(True).alias("_hit"))
    prods = t.products.join(latest, "p_id", "left")
    hit = coalesce_false(F.col("_hit"))
    for f in fields:
        prods = prods.withColumn(f, F.when(hit, F.col(f"_{f}")).otherwise(F.col(f)))
    prods = _conform(prods, "products")
    return Change(t.replace(products=prods), prods.select("p_id", *fields), rejected)


def replace_images(t: Tables, parsed: DataFrame | None = None) -> Change:
    """The owner's latest non-empty upload replaces all image rows of the product."""
    c = _cmds(t, "images_replace", parsed).withColumn("_pid", _id("p_id"))
    c = _owner_check(t, c)
    rejected = _rejections(c, F.when(~F.col("_owns"), F.lit("not_owner")))
    files = F.filter(F.coalesce(F.col("files"), F.array().cast("array<string>")),
                     lambda x: x.isNotNull() & (x != ""))
    ok = c.filter(F.col("_owns")).withColumn("_files", files).filter(F.size("_files") > 0)
    latest = ok.groupBy(F.col("_pid").alias("p_id")).agg(
        F.max_by(F.struct("seq", "_files"), "seq").alias("_l"))
    new = new_image_rows(t, latest.select("p_id", F.col("_l.seq").alias("seq"),
                                          F.posexplode("_l._files").alias("pos", "name")))
    kept = t.product_images.join(latest.select("p_id"), "p_id", "left_anti")
    images = kept.unionByName(new)
    report = rank_within(images, ["p_id"], [F.col("img_id")], "position").select(
        "p_id", "position", "image_url")
    return Change(t.replace(product_images=images), report, rejected)


PLACEHOLDERS = ("https://img.placeholder.example/0.jpg", "https://img.placeholder.example/1.jpg",
                "https://img.placeholder.example/2.jpg")


def backfill_images(t: Tables, placeholders=PLACEHOLDERS, n: int = 3) -> Change:
    """Pad every product to n images with placeholders at positions count .. n-1."""
    counts = (t.product_images.groupBy("p_id").agg(F.count(F.lit(1)).alias("c")))
    prods = t.products.select("p_id").join(counts, "p_id", "left").withColumn(
        "c", F.coalesce("c", F.lit(0)))
    short = prods.filter(F.col("c") < n)
    ph = F.array(*[F.lit(p) for p in placeholders])
    added = short.select("p_id", F.explode(F.sequence(F.col("c").cast("int"), F.lit(n - 1)))
                         .alias("position")).withColumn(
        "image_url", F.element_at(ph, F.col("position") + 1))
    rows = (added.crossJoin(_max_id(t.product_images, "img_id"))
            .select((F.col("_max_id") + F.col("p_id") * n + F.col("position") + 1)
                    .alias("img_id"), "p_id", "image_url"))
    images = t.product_images.unionByName(rows)
    return Change(t.replace(product_images=images),
                  added.select("p_id", F.col("position").cast("int"), "image_url"),
                  _empty_rejections(t))


def moderate_products(t: Tables, parsed: DataFrame | None = None) -> Change:
    """The admin's latest decision: approve gives ``Active``, reject ``Rejected``."""
    c = _cmds(t, "product_decision", parsed).withColumn("_pid", _id("p_id"))
    ok, rej_role = _admin_only(t, c)
    known = t.products.select(F.col("p_id").alias("_pid"), F.lit(True).alias("_exists"))
    ok = ok.join(known, "_pid", "left")
    bad = (F.when(~coalesce_false(F.col("_exists")), "unknown_product")
           .when(~coalesce_false(F.col("action").isin("approve", "reject")), "bad_action"))
    rejected = rej_role.unionByName(_rejections(ok, bad))
    latest = (ok.filter(bad.isNull()).groupBy(F.col("_pid").alias("p_id"))
              .agg(F.max_by("action", "seq").alias("_a")))
    prods = t.products.join(latest, "p_id", "left").withColumn(
        "p_status", F.when(F.col("_a") == "approve", "Active")
        .when(F.col("_a") == "reject", "Rejected").otherwise(F.col("p_status")))
    prods = _conform(prods, "products")
    return Change(t.replace(products=prods), prods.select("p_id", "p_status"), rejected)


def delete_products(t: Tables, parsed: DataFrame | None = None) -> Change:
    """An admin deletes a product and its images; an owning seller only the product."""
    c = _cmds(t, "product_delete", parsed).withColumn("_pid", _id("p_id"))
    c = _owner_check(t, c)
    admin = coalesce_false(F.col("sender_role") == "admin")
    allowed = admin | F.col("_owns")
    c = c.withColumn("_allowed", allowed & coalesce_false(F.col("_exists")))
    first = (c.filter("_allowed").groupBy("_pid")
             .agg(F.min("seq").alias("_first")))
    c = c.join(first, "_pid", "left")
    bad = (F.when(~coalesce_false(F.col("_exists")), "unknown_product")
           .when(~allowed, "not_allowed")
           .when(F.col("seq") != F.col("_first"), "already_deleted"))
    rejected = _rejections(c, bad)
    done = c.filter(bad.isNull()).select(
        F.col("_pid").alias("p_id"), "seq",
        F.when(admin, F.lit("admin")).otherwise(F.lit("owner")).alias("deleted_by"))
    img_counts = t.product_images.groupBy("p_id").agg(F.count(F.lit(1)).alias("_n"))
    report = done.join(img_counts, "p_id", "left").select(
        "p_id", "seq", "deleted_by",
        F.when(F.col("deleted_by") == "admin", F.coalesce("_n", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("images_removed"))
    products = t.products.join(done.select("p_id"), "p_id", "left_anti")
    images = t.product_images.join(
        done.filter(F.col("deleted_by") == "admin").select("p_id"), "p_id", "left_anti")
    return Change(t.replace(products=products, product_images=images), report, rejected)


# ---------------------------------------------------------------------------
# reviews, wishlist, complaints, requests, coupons, orders

def upsert_reviews(t: Tables, parsed: DataFrame | None = None) -> Change:
    """One review per (user, product): update the lowest r_id, else insert."""
    c = _cmds(t, "review", parsed).select(
        "seq", "ts", "u_id", _id("p_id").alias("p_id"), parse_int("rating").alias("_rating"),
        clean_text("comment").alias("_comment"))
    bad = (F.when(F.col("u_id").isNull(), "no_user")
           .when(F.col("p_id").isNull(), "bad_product")
           .when(~coalesce_false(F.col("_rating").between(1, 5)), "bad_rating")
           .when(F.coalesce(F.col("_comment"), F.lit("")) == "", "empty_comment"))
    rejected = _rejections(c, bad)
    ok = c.filter(bad.isNull())
    per_pair = ok.groupBy("u_id", "p_id").agg(
        F.max_by(F.struct("_rating", "_comment"), "seq").alias("_v"),
        F.min("seq").alias("_first_seq"), F.min_by("ts", "seq").alias("_first_ts"))
    existing = (t.reviews.groupBy("u_id", "p_id")
                .agg(F.min("r_id").alias("_rid"),
                     F.min_by("created_at", "r_id").alias("_created")))
    pairs = per_pair.join(existing, ["u_id", "p_id"], "left").crossJoin(
        _max_id(t.reviews, "r_id"))
    is_new = F.col("_rid").isNull()
    report = cut_lineage(pairs.select(
        "u_id", "p_id",
        F.when(is_new, F.col("_max_id") + F.col("_first_seq")).otherwise(F.col("_rid"))
        .alias("r_id"),
        F.col("_v._rating").alias("rating"), F.col("_v._comment").alias("comment"),
        F.when(is_new, F.col("_first_ts")).otherwise(F.col("_created")).alias("created_at"),
        is_new.alias("is_new")))
    updates = report.filter(~F.col("is_new")).select(
        "r_id", F.col("rating").alias("_nr"), F.col("comment").alias("_nc"))
    reviews = t.reviews.join(updates, "r_id", "left")
    reviews = (reviews.withColumn("rating", F.coalesce("_nr", "rating"))
               .withColumn("comment", F.when(F.col("_nr").isNotNull(), F.col("_nc"))
                           .otherwise(F.col("comment"))))
    reviews = _conform(reviews, "reviews").unionByName(
        _conform(report.filter("is_new"), "reviews"))
    return Change(t.replace(reviews=reviews), report, rejected)


def toggle_wishlist(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Each accepted toggle flips membership; an odd count leaves the pair present."""
    c = _cmds(t, "wishlist_toggle", parsed).withColumn("_pid", _id("p_id"))
    bad = (F.when(F.col("u_id").isNull(), F.lit("no_user"))
           .when(F.col("_pid").isNull() | (F.col("_pid") == 0), F.lit("bad_product")))
    rejected = _rejections(c, bad)
    ok = c.filter(bad.isNull())
    existing = t.wishlist.select("u_id", F.col("p_id").alias("_pid"), "w_id",
                                 F.lit(1).alias("_n"), F.lit(0).cast("long").alias("seq"),
                                 F.col("created_at").alias("ts"))
    toggles = ok.select("u_id", "_pid", F.lit(None).cast("long").alias("w_id"),
                        F.lit(1).alias("_n"), "seq", "ts")
    pairs = toggles.unionByName(existing).groupBy("u_id", "_pid").agg(
        F.sum("_n").alias("_toggles"), F.max_by("ts", "seq").alias("created_at"),
        F.max("seq").alias("_last"), F.max("w_id").alias("_old_id"))
    present = pairs.filter(F.col("_toggles") % 2 == 1)
    # untouched pairs keep their id; a pair added by a toggle gets a new one
    base = existing.agg(F.coalesce(F.max("w_id"), F.lit(0)).alias("_max_id"))
    wishlist = present.crossJoin(base).select(
        F.when(F.col("_last") == 0, F.col("_old_id"))
        .otherwise(F.col("_max_id") + F.col("_last")).alias("w_id"),
        "u_id", F.col("_pid").alias("p_id"), "created_at")
    report = wishlist.select("u_id", "p_id", "created_at")
    return Change(t.replace(wishlist=wishlist), report, rejected)


def file_complaints(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Insert ``open`` complaints with non-blank text; the order number is unchecked."""
    c = _cmds(t, "complaint", parsed).withColumn("complaint_text", clean_text("text"))
    bad = (F.when(F.col("u_id").isNull(), F.lit("no_user"))
           .when(F.coalesce(F.col("complaint_text"), F.lit("")) == "", F.lit("empty_text")))
    rejected = _rejections(c, bad)
    ok = with_new_ids(c.filter(bad.isNull()), t.complaints, "comp_id")
    report = ok.select("seq", "comp_id", "u_id",
                       _id("order_id").alias("o_id"), "complaint_text",
                       F.lit("open").alias("complaint_status"), F.col("ts").alias("created_at"))
    complaints = append_rows(t.complaints, report, "complaints")
    return Change(t.replace(complaints=complaints), report, rejected)


def submit_requests(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Insert custom-order requests of signed-in senders as ``pending``, options and estimate as sent."""
    sent = _cmds(t, "request_submit", parsed)
    rejected = _rejections(sent, F.when(F.col("u_id").isNull(), F.lit("no_user")))
    c = with_new_ids(sent.filter(F.col("u_id").isNotNull()), t.custom_requests, "cr_id")
    addons = F.coalesce(join_addons("addons"), F.lit(""))
    report = c.select(
        "seq", "cr_id", "u_id",
        _id("seller_id").alias("seller_id"), "product_type", "product_size",
        "color_complexity", addons.alias("personalization_details"), "urgency",
        F.coalesce(F.col("quantity").try_cast("int"), F.lit(1)).alias("quantity"),
        F.col("estimated_price").try_cast("decimal(38,8)").cast(MONEY).alias("estimated_price"),
        F.coalesce(clean_text("custom_message"), F.lit("")).alias("custom_message"),
        F.lit("pending").alias("status"), F.col("ts").alias("created_at"))
    reqs = append_rows(t.custom_requests, report, "custom_requests")
    return Change(t.replace(custom_requests=reqs), report, rejected)


def accepted_decisions(t: Tables, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decisions of addressed sellers (seq, _cr, _accept, _price, delivery_time), and the refused ones."""
    c = _with_role(t, _cmds(t, "request_decision", parsed).withColumn("_cr", _id("cr_id")))
    owners = t.custom_requests.select(F.col("cr_id").alias("_cr"),
                                      F.col("seller_id").alias("_owner"))
    c = c.join(owners, "_cr", "left")
    ok_cond = coalesce_false((F.col("sender_role") == "seller")
                             & (F.col("_owner") == F.col("u_id")))
    rejected = _rejections(c, F.when(~ok_cond, F.lit("not_owner")))
    return c.filter(ok_cond).select(
        "seq", "_cr", coalesce_false(F.col("action") == "accept").alias("_accept"),
        F.col("final_price").try_cast("decimal(38,8)").cast(MONEY).alias("_price"),
        "delivery_time"), rejected


def decide_requests(t: Tables, parsed: DataFrame | None = None) -> Change:
    """The addressed seller accepts (price, delivery time) or rejects a request."""
    ok, rejected = accepted_decisions(t, parsed)
    last = ok.groupBy("_cr").agg(F.max_by("_accept", "seq").alias("_acc"))
    accepts = (ok.filter("_accept").groupBy("_cr").agg(
        F.max_by(F.struct(F.col("_price").alias("fp"), F.col("delivery_time").alias("dt")), "seq")
        .alias("_v")))
    reqs = (t.custom_requests.join(last, t.custom_requests.cr_id == last._cr, "left").drop("_cr")
            .join(accepts, t.custom_requests.cr_id == accepts._cr, "left"))
    reqs = (reqs.withColumn("status", F.when(F.col("_acc"), "accepted")
                            .when(~F.col("_acc"), "rejected").otherwise(F.col("status")))
            .withColumn("final_price", F.when(F.col("_v").isNotNull(), F.col("_v.fp"))
                        .otherwise(F.col("final_price")))
            .withColumn("delivery_time", F.when(F.col("_v").isNotNull(), F.col("_v.dt"))
                        .otherwise(F.col("delivery_time"))))
    reqs = _conform(reqs, "custom_requests")
    return Change(t.replace(custom_requests=reqs),
                  reqs.select("cr_id", "status", "final_price", "delivery_time"), rejected)


def new_coupons(t: Tables, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """code and _f (seq, ts, _pct) of each code's first accepted load, and the refused commands."""
    c = _cmds(t, "coupon_load", parsed)
    ok, rejected = _admin_only(t, c)
    ok = ok.withColumn("_pct", parse_int("discount"))
    bad = (F.when(F.col("code").isNull(), "missing_code")
           .when(F.col("_pct").isNull(), "bad_discount"))
    rejected = rejected.unionByName(_rejections(ok, bad))
    ok = ok.filter(bad.isNull())
    new = (ok.join(t.coupons.select(F.col("cp_code").alias("code")), "code", "left_anti")
           .groupBy("code").agg(F.min_by(F.struct("seq", "ts", "_pct"), "seq").alias("_f")))
    return new, rejected


def load_coupons(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Insert unseen codes as ``active``; the lowest-seq command of a code wins."""
    new, rejected = new_coupons(t, parsed)
    rows = new.crossJoin(_max_id(t.coupons, "cp_id")).select(
        (F.col("_max_id") + F.col("_f.seq")).alias("cp_id"), F.col("code").alias("cp_code"),
        F.col("_f._pct").alias("cp_discount_perc"), F.lit("active").alias("cp_status"),
        F.col("_f.ts").alias("created_at"))
    coupons = t.coupons.unionByName(rows)
    return Change(t.replace(coupons=coupons),
                  coupons.select("cp_code", "cp_discount_perc", "cp_status", "created_at"),
                  rejected)


def cancel_orders(t: Tables, parsed: DataFrame | None = None) -> Change:
    """Set named existing orders to ``Cancelled`` from any state (admins only)."""
    c = _cmds(t, "order_cancel", parsed)
    ok, rejected = _admin_only(t, c)
    ids = ok.select(_id("order_id").alias("order_id")).filter(
        F.col("order_id").isNotNull()).distinct().withColumn("_cancel", F.lit(True))
    orders = t.shop_orders.join(ids, "order_id", "left").withColumn(
        "order_status", F.when(coalesce_false(F.col("_cancel")), F.lit("Cancelled"))
        .otherwise(F.col("order_status")))
    orders = _conform(orders, "shop_orders")
    return Change(t.replace(shop_orders=orders), orders.select("order_id", "order_status"),
                  rejected)


def merge_guest_carts(t: Tables, guest: DataFrame) -> Change:
    """Add a signed-out visitor's cart (u_id, p_id, quantity, custom_note) at sign-in.

    Quantities of the same product are summed into the saved row with the
    lowest cart_id.  A saved note stays; a row without one takes the guest's,
    of several the first in alphabetical order.  New products get new rows.
    """
    g = (guest.groupBy("u_id", "p_id")
         .agg(F.sum("quantity").alias("_gq"),
              F.min("custom_note").alias("_gn")))
    lowest = t.cart.groupBy("u_id", "p_id").agg(F.min("cart_id").alias("cart_id"))
    target = lowest.join(g, ["u_id", "p_id"])
    cart = t.cart.join(target.select("cart_id", "_gq", "_gn"), "cart_id", "left")
    cart = (cart.withColumn("quantity", F.when(F.col("_gq").isNotNull(),
                                               F.coalesce("quantity", F.lit(0)) + F.col("_gq"))
                            .otherwise(F.col("quantity")))
            .withColumn("custom_note", F.coalesce("custom_note", "_gn")))
    fresh = g.join(lowest, ["u_id", "p_id"], "left_anti")
    rank_base = _max_id(t.cart, "cart_id")
    fresh = rank_within(fresh, [], [F.col("u_id").asc_nulls_first(),
                                    F.col("p_id").asc_nulls_first()], "_n")
    new_rows = fresh.crossJoin(rank_base).select(
        (F.col("_max_id") + F.col("_n")).alias("cart_id"), "u_id", "p_id",
        F.col("_gq").alias("quantity"), F.col("_gn").alias("custom_note"))
    cart = _conform(cart, "cart").unionByName(_conform(new_rows, "cart"))
    return Change(t.replace(cart=cart), cart, _empty_rejections(t))
