"""Streams end equal to the batch jobs, and a restart re-applies nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F
from handloom.sources.tables import load_tables
from handloom.streaming import snapshots
from handloom.streaming.snapshots import run_command_stream, stream_summary


def test_command_stream_publishes_versions_and_restarts(spark, small):
    out = tempfile.mkdtemp(prefix="cmd-stream-")
    run_command_stream(spark, small, out=f"{out}/run")
    first = {r.table_name: (r.row_count, r.last_seq) for r in
             stream_summary(spark, f"{out}/run").collect()}
    run_command_stream(spark, small, out=f"{out}/run")
    second = {r.table_name: (r.row_count, r.last_seq) for r in
              stream_summary(spark, f"{out}/run").collect()}
    assert first == second
    last_seq = load_tables(spark, small).commands.agg(F.max("seq")).first()[0]
    assert {v[1] for v in first.values()} == {last_seq}
    assert len(first) == 13


def test_each_kind_of_command_is_read_alone(spark, small, tmp_path, monkeypatch):
    class Parsed(Exception):
        pass

    def stop(t, parsed):
        raise Parsed(parsed)

    monkeypatch.setattr(snapshots, "as_of_log", stop)
    t = load_tables(spark, small)
    with pytest.raises(Parsed) as found:
        snapshots.apply_batch(t, t.commands, str(tmp_path / "steps"))
    parsed = found.value.args[0]
    files = parsed.select("kind", F.input_file_name().alias("file")).distinct().groupBy("file").count()
    assert files.count() > 1 and files.filter("count > 1").isEmpty()
    assert parsed.count() == t.commands.select("seq").distinct().count()
