"""Readers, validation, command parsing and snapshot publishing."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from handloom.sources.commands import command_table, parse_commands
from handloom.sources.schemas import COMMANDS, STORED
from handloom.sources.snapshots import publish_snapshot, read_snapshot
from handloom.sources.tables import bundle_from, load_tables
from handloom.sources.validate import SchemaMismatch, check_schema, classify_rows, validate_tables

TS = datetime(2025, 1, 1)


def test_validate_keeps_one_copy_and_quarantines_conflicts(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "x"), (3, "d")]
    df = spark.createDataFrame(rows, "k long, v string")
    out = {(r.k, r.v): (r._copies, r._reason) for r in classify_rows(df, "k").collect()}
    assert out[(1, "a")] == (2, None)
    assert out[(2, "b")][1] == out[(2, "c")][1] == "conflicting_duplicates"
    assert out[(None, "x")][1] == "null_key"
    assert out[(3, "d")] == (1, None)


def test_load_tables_counts(spark, small):
    report, clean, _ = validate_tables(spark, small, out=tempfile.mkdtemp(prefix="val-") + "/o")
    rows = {r.table_name: r for r in report.collect()}
    assert set(rows) == set(STORED)
    for r in rows.values():
        assert r.rows_kept == r.rows_read - r.rows_dropped - r.rows_quarantined
    raw = load_tables(spark, small)
    assert rows["commands"].rows_kept == raw.commands.select("seq").distinct().count()
    assert clean.users.count() == rows["users"].rows_kept


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-schema-")
    spark.createDataFrame([(1, "x")], "c_id string, c_name string").write.parquet(
        f"{folder}/categories.parquet")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, folder, "categories")


def test_parse_commands_flags_cut_payloads_and_counts_keys(spark):
    # made-up log rows for the test, one cut short and one delivered twice
    rows = [(1, TS, "cart_add", 7, '{"p_id": 3, "quantity": "2", "note": null}'),
            (1, TS, "cart_add", 7, '{"p_id": 3, "quantity": "2", "note": null}'),
            (2, TS, "cart_set", 7, '{"p_id": 3, "quan'),
            (3, TS, "product_add", 8, '{"p_name": "Mug", "files": ["a.jpg", ""], "p_price": 12.5}')]
    t = bundle_from(spark, {"commands": spark.createDataFrame(rows, COMMANDS)})
    parsed = parse_commands(t)
    got = {r.seq: (r.parsed, r.field_count) for r in parsed.collect()}
    assert got == {1: (True, 3), 2: (False, None), 3: (True, 3)}
    adds = command_table(parsed, "cart_add").collect()
    assert [(r.p_id, r.quantity, r.note) for r in adds] == [("3", "2", None)]
    prod = command_table(parsed, "product_add").first()
    assert prod.files == ["a.jpg", ""] and prod.p_price == "12.5" and prod.p_stock is None


def test_publish_and_read_back(spark, small):
    store = tempfile.mkdtemp(prefix="snap-") + "/store"
    t = load_tables(spark, small)
    counts = {r.table_name: r.row_count for r in publish_snapshot(t, store=store).collect()}
    back = read_snapshot(spark, store)
    assert counts["wishlist"] == 0 and counts["users"] == t.users.count()
    assert back.products.schema == t.products.schema
    assert back.products.exceptAll(t.products).count() == 0
    with pytest.raises(FileExistsError):
        publish_snapshot(t, store=store, version=sorted(os.listdir(store))[0])


def test_json_exports_read_with_declared_schema(spark, small):
    folder = tempfile.mkdtemp(prefix="json-export-")
    t = load_tables(spark, small)
    t.categories.write.json(f"{folder}/categories.json")
    back = load_tables(spark, folder, fmt="json").categories
    assert back.schema == t.categories.schema
    assert back.exceptAll(t.categories).count() == 0


def test_only_rows_with_repeated_keys_are_compared(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, None), (3, "c"), (None, "d"), (None, "d"), (4, None)]
    found = classify_rows(spark.createDataFrame(rows, "id long, name string"), "id").groupBy(
        "id", "name", "_reason").agg(F.sum("_copies")).collect()
    assert {tuple(r) for r in found} == {
        (1, "a", None, 1), (2, "b", None, 2), (4, None, None, 1), (None, "d", "null_key", 2),
        (3, "c", "conflicting_duplicates", 2), (3, None, "conflicting_duplicates", 1)}
