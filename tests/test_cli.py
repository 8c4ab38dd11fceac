"""The standalone entry points run a job in their own process and session."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

from tests.fixtures import GOLDEN_INPUT

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run(
        [sys.executable, "-m", "stationflow", "--master", "local[2]", "--conf", "spark.sql.shuffle.partitions=4", *args],
        capture_output=True, text=True, env=env, timeout=300, cwd=REPO,
    )


def test_verify_files_reports_rows_and_refuses_an_existing_folder():
    work = tempfile.mkdtemp(prefix="stationflow-cli-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "batch-1.jsonl"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(GOLDEN_INPUT) + "\n")
    out = os.path.join(work, "out")
    done = _run("verify-files", "--input", f"{landing}/*.jsonl", "--output", out)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "verified readings written: 4" in done.stdout
    rows = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
            for line in open(os.path.join(out, name), encoding="utf-8")]
    assert sorted(r["channel"] for r in rows) == ["Rain", "TD", "Ws10mm", "Ws10mm"]
    again = _run("verify-files", "--input", f"{landing}/*.jsonl", "--output", out)
    assert again.returncode != 0


def test_replay_archive_and_documents_write_verified_rows():
    work = tempfile.mkdtemp(prefix="stationflow-cli-")
    archive = os.path.join(work, "archive")
    os.makedirs(archive)
    with open(os.path.join(archive, "part-0.json"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(json.dumps({"value": p}) for p in GOLDEN_INPUT) + "\n{}\n")
    done = _run("replay-archive", "--archive", archive, "--output", os.path.join(work, "replayed"))
    assert done.returncode == 0, done.stderr[-2000:]
    assert "verified readings written: 4" in done.stdout
    docs = os.path.join(work, "docs")
    os.makedirs(docs)
    with open(os.path.join(docs, "dump.json"), "w", encoding="utf-8") as handle:
        json.dump([json.loads(p) for p in GOLDEN_INPUT], handle, indent=2)
    done = _run("verify-documents", "--input", docs, "--output", os.path.join(work, "verified"))
    assert done.returncode == 0, done.stderr[-2000:]
    assert "verified readings written: 4" in done.stdout


def test_verify_stream_runs_bounded_and_publishes_every_reading(tiny_dir):
    from stationflow.plans import reference_sql as ref
    from tests.conftest import duckdb_rows

    work = tempfile.mkdtemp(prefix="stationflow-cli-")
    topic = os.path.join(work, "topic")
    done = _run(
        "verify-stream",
        "--source-table", os.path.join(tiny_dir, "wire_records.parquet"),
        "--sink-folder", topic,
        "--checkpoint", os.path.join(work, "checkpoint"),
        "--seconds", "15",
    )
    assert done.returncode == 0, done.stderr[-2000:]
    messages = [
        json.loads(line)["value"]
        for name in os.listdir(topic) if name.endswith(".json")
        for line in open(os.path.join(topic, name), encoding="utf-8")
    ]
    assert len(messages) == len(duckdb_rows(ref.VERIFIED_READINGS_SQL, tiny_dir))
    assert all(set(json.loads(m)) <= {"stationId", "datetime", "channel", "value"} for m in messages)


def test_verify_and_quarantine_writes_all_three_outputs(tiny_dir):
    from stationflow.plans import reference_sql as ref
    from tests.conftest import duckdb_rows

    work = tempfile.mkdtemp(prefix="stationflow-cli-")
    done = _run(
        "verify-and-quarantine",
        "--source-table", os.path.join(tiny_dir, "wire_records.parquet"),
        "--sink-folder", os.path.join(work, "topic"),
        "--rejected", os.path.join(work, "rejected"),
        "--malformed", os.path.join(work, "malformed"),
        "--checkpoint", os.path.join(work, "checkpoint"),
        "--seconds", "20",
    )
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq

    published = sum(
        1 for root, _, files in os.walk(os.path.join(work, "topic")) for name in files if name.endswith(".json")
        for _ in open(os.path.join(root, name), encoding="utf-8")
    )
    assert published == len(duckdb_rows(ref.VERIFIED_READINGS_SQL, tiny_dir))
    assert pq.read_table(os.path.join(work, "rejected")).num_rows == len(duckdb_rows(ref.REJECTED_READINGS_SQL, tiny_dir))
    assert pq.read_table(os.path.join(work, "malformed")).num_rows == len(duckdb_rows(ref.MALFORMED_MESSAGES_SQL, tiny_dir))


def test_quarantine_stream_stops_at_its_limit_with_both_outputs_whole(tiny_dir):
    import pyarrow.parquet as pq

    from stationflow.plans import reference_sql as ref
    from tests.conftest import duckdb_rows

    work = tempfile.mkdtemp(prefix="stationflow-cli-")
    done = _run(
        "quarantine-stream",
        "--source-table", os.path.join(tiny_dir, "wire_records.parquet"),
        "--rejected", os.path.join(work, "rejected"),
        "--malformed", os.path.join(work, "malformed"),
        "--checkpoint", os.path.join(work, "checkpoint"),
        "--seconds", "20",
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(os.path.join(work, "rejected")).num_rows == len(duckdb_rows(ref.REJECTED_READINGS_SQL, tiny_dir))
    assert pq.read_table(os.path.join(work, "malformed")).num_rows == len(duckdb_rows(ref.MALFORMED_MESSAGES_SQL, tiny_dir))


def test_streams_that_remember_run_from_the_command_line(tiny_dir):
    work = tempfile.mkdtemp(prefix="stationflow-cli-")
    source = ["--source-table", f"{tiny_dir}/wire_records.parquet", "--seconds", "40"]
    out = {"publish-once": "--sink-folder", "watch-silences": "--alarms"}
    for command, option in out.items():
        folder = os.path.join(work, command)
        done = _run(command, *source, option, folder, "--checkpoint", f"{folder}-checkpoint")
        assert done.returncode == 0, done.stderr[-2000:]
        assert any(name.startswith("part-") for name in os.listdir(folder))


def test_observations_are_kept_from_the_command_line(tiny_dir):
    import pyarrow.parquet as pq

    from stationflow.plans import reference_sql as ref
    from tests.conftest import duckdb_rows

    work = tempfile.mkdtemp(prefix="stationflow-cli-")
    table = os.path.join(work, "table")
    done = _run(
        "keep-observations", "--source-table", f"{tiny_dir}/wire_records.parquet", "--seconds", "60",
        "--table", table, "--checkpoint", os.path.join(work, "checkpoint"),
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(os.path.join(table, "merge=1")).num_rows == len(duckdb_rows(ref.OBSERVATION_TABLE_SQL, tiny_dir))
