"""Streams and incremental runs equal their batch jobs, whatever the batching.

The request logs are cut into several files that arrive one per micro-batch;
part of them arrive only after a restart from the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import time
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carespark.operators import reference_sql
from carespark.plans import incremental, jobs
from carespark.streaming import streams
from tests.conftest import assert_same_rows, duck_rows, spark_rows


def _cut(root: str, name: str, parts: int, shuffle: bool) -> list[pa.Table]:
    t = pq.read_table(os.path.join(root, f"{name}.parquet")).sort_by("request_id")
    n = t.num_rows
    if shuffle:
        # Rows in a fixed scrambled order, so copies of a request land in
        # different files and files are not in request_id order.
        idx = sorted(range(n), key=lambda i: (i * 7919) % n)
        t = t.take(pa.array(idx))
    bounds = [n * k // parts for k in range(parts + 1)]
    return [t.slice(bounds[k], bounds[k + 1] - bounds[k]) for k in range(parts)]


def _drop_files(folder: str, name: str, pieces: list[pa.Table], start: int) -> None:
    # The file source takes files in modification-time order; give each file
    # its own second so they arrive in the order they were cut.
    base = time.time() - 1000
    for k, piece in enumerate(pieces, start):
        path = os.path.join(folder, f"{name}-{k:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (base + k, base + k))


def _stream_in_two_runs(spark, root, name, job, shuffle=True, parts=5):
    folder = tempfile.mkdtemp(prefix="log-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pieces = _cut(root, name, parts, shuffle)
    for table in ("symptoms", "symptom_remedies", "remedies", "symptom_specialties",
                  "specialties", "doctors", "appointments"):
        os.symlink(os.path.join(root, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    _drop_files(folder, name, pieces[:2], 0)
    job(spark, folder, work=work, glob=f"{name}-*.parquet", max_files=1)
    _drop_files(folder, name, pieces[2:], 2)
    return job(spark, folder, work=work, glob=f"{name}-*.parquet", max_files=1)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_triage_stream_equals_batch(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got = _stream_in_two_runs(spark, root, "symptom_requests", jobs.triage_stream)
    assert_same_rows(spark_rows(got), spark_rows(jobs.triage(spark, root)))


def test_chat_stream_equals_batch(spark, odd):
    got = _stream_in_two_runs(spark, odd, "web_requests", jobs.chat_stream)
    assert_same_rows(spark_rows(got), spark_rows(jobs.chat_replies(spark, odd)))


def test_appointment_state_stream_equals_batch(spark, odd):
    got = _stream_in_two_runs(spark, odd, "web_requests", jobs.appointment_state_stream)
    assert_same_rows(spark_rows(got), spark_rows(jobs.apply_status_updates(spark, odd)))


def test_compacted_appointments_keep_every_decision(spark, odd):
    work = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    jobs.appointment_state_stream(spark, odd, work=work)
    out = f"{work}/compacted"
    streams.compact_appointments(spark, jobs.load_table(spark, odd, "appointments"),
                                 f"{work}/changes", out)
    got = spark.read.parquet(out).select("appointment_id", "user_id", "doctor_id", "status")
    want = jobs.apply_status_updates(spark, odd).drop("last_update")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_booking_stream_matches_bookings(spark, odd):
    got = spark_rows(_stream_in_two_runs(spark, odd, "web_requests", jobs.booking_stream))
    want = [r for r in spark_rows(jobs.book_appointments(spark, odd)) if r[1] == "booked"]
    assert len({r[0] for r in got}) == len(got) == len(want)
    top = max(r[0] for r in jobs.load_table(spark, odd, "appointments").select(
        "appointment_id").collect())
    assert min(r[1] for r in got) > top and len({r[1] for r in got}) == len(got)
    without_ids = [(r[0], *r[2:]) for r in got]
    assert_same_rows(without_ids, [(r[0], r[3], r[4], r[5], r[6], r[7], r[8]) for r in want])


def test_booking_ids_stay_when_the_table_takes_up_bookings(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = spark_rows(jobs.booking_stream(spark, odd, work=work))
    grown = tempfile.mkdtemp(prefix="grown-", dir="/tmp")
    jobs.append_bookings(spark, odd, jobs.booking_stream(spark, odd, work=work), f"{grown}/appointments.parquet")
    os.symlink(os.path.join(odd, "web_requests.parquet"), os.path.join(grown, "web_requests.parquet"))
    again = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.makedirs(f"{again}/checkpoint-start")
    for name in os.listdir(f"{work}/checkpoint-start"):
        os.link(f"{work}/checkpoint-start/{name}", f"{again}/checkpoint-start/{name}")
    assert_same_rows(spark_rows(jobs.booking_stream(spark, grown, work=again)), first)


def _windows_by_rule(root: str, lateness=timedelta(hours=6)):
    triaged = {r[0]: r for r in duck_rows(root, reference_sql("triage"))}
    kept = duck_rows(root, "WITH " + reference_sql("triage_kept")
                     + " SELECT request_id, symptom_id FROM kept_rows")
    by_request = {}
    for rid, sid in kept:
        by_request.setdefault(rid, []).append(sid)
    reqs = sorted(duck_rows(root, "SELECT DISTINCT request_id, ts FROM symptom_requests"))
    counts, top = {}, None
    for rid, ts in reqs:
        late = top is not None and ts < top - lateness
        top = ts if top is None else max(top, ts)
        if late or triaged[rid][2] != "ok":
            continue
        hour = ts.replace(minute=0, second=0, microsecond=0)
        for sid in by_request.get(rid, []):
            counts[(hour, sid)] = counts.get((hour, sid), 0) + 1
    return [(h, s, n) for (h, s), n in counts.items()]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_windowed_counts_follow_the_lateness_rule(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got = _stream_in_two_runs(spark, root, "symptom_requests", jobs.windowed_symptom_counts_stream,
                              shuffle=False, parts=6)
    assert_same_rows(spark_rows(got), _windows_by_rule(root))


def test_streams_read_tables_kept_as_folders(spark, odd, tmp_path):
    for name in ("symptom_requests", "web_requests"):
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        os.makedirs(tmp_path / f"{name}.parquet")
        for k in range(3):
            pq.write_table(table.slice(k * len(table) // 3, (k + 1) * len(table) // 3 - k * len(table) // 3),
                           tmp_path / f"{name}.parquet" / f"part-{k}.parquet")
    for name in ("symptoms", "symptom_remedies", "remedies", "symptom_specialties", "specialties", "doctors",
                 "appointments"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    root = str(tmp_path)
    for stream, batch in ((jobs.triage_stream, jobs.triage), (jobs.chat_stream, jobs.chat_replies),
                          (jobs.appointment_state_stream, jobs.apply_status_updates)):
        assert_same_rows(spark_rows(stream(spark, root)), spark_rows(batch(spark, odd)))
    booked = jobs.book_appointments(spark, odd).where("outcome = 'booked'").count()
    bookings = jobs.booking_stream(spark, root)
    assert bookings.count() == booked > 0
    assert_same_rows(spark_rows(jobs.windowed_symptom_counts_stream(spark, root)), _windows_by_rule(odd))
    jobs.append_bookings(spark, odd, bookings, str(tmp_path / "new" / "appointments.parquet"))
    assert (jobs.load_table(spark, str(tmp_path / "new"), "appointments").count()
            == jobs.load_table(spark, odd, "appointments").count() + booked)


def _stopped_run(monkeypatch, run):
    """Runs up to the moment when the mark would be stored."""
    def stop(*_a, **_k):
        raise InterruptedError
    with monkeypatch.context() as patch:
        patch.setattr(type(run.args[0]), "createDataFrame", stop)
        with pytest.raises(InterruptedError):
            run()


@pytest.mark.parametrize("lose_a_file", [False, True])
def test_stopped_runs_are_repeated_whole(spark, odd, tmp_path, monkeypatch, lose_a_file):
    src = jobs.load_table(spark, odd, "symptom_requests").select("request_id").distinct()
    ids = sorted(r[0] for r in src.collect())
    part = lambda n: src.where(f"request_id <= {ids[n]}").repartition(4)
    state, schema = str(tmp_path), streams.KEY_ONLY
    incremental.run_increment(spark, part(100), state, lambda todo: todo)
    _stopped_run(monkeypatch, partial(incremental.run_increment, spark, part(200), state, lambda todo: todo))
    if lose_a_file:
        next((tmp_path / "results" / f"run={ids[100]}").glob("part-*")).write_bytes(b"")
    assert incremental.results(spark, state, schema).count() == 101
    # More requests have arrived before the repeat.
    assert incremental.run_increment(spark, part(300), state, lambda todo: todo) == ids[300]
    assert sorted(r[0] for r in incremental.results(spark, state, schema).collect()) == ids[:301]


def test_incremental_runs_cover_the_table_once(spark, odd):
    state = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    src = jobs.load_table(spark, odd, "symptom_requests")
    ids = sorted(r[0] for r in src.select("request_id").distinct().collect())
    cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1]]
    cat = jobs.catalog(spark, odd)
    profile = jobs.tri.symptom_profile(cat)

    def compute(todo):
        return jobs.tri.triage_core(todo, profile).select(*jobs.tri.TRIAGE_COLUMNS)

    for cut in cuts:
        incremental.run_increment(spark, src.where(f"request_id <= {cut}"), state, compute)
    assert incremental.run_increment(spark, src, state, compute) is None
    got = incremental.results(spark, state, streams.TRIAGE_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(jobs.triage(spark, odd)))


def test_history_is_appended_once(spark, odd):
    state = tempfile.mkdtemp(prefix="hist-", dir="/tmp")
    mark = jobs.append_triage_history(spark, odd, state)
    assert mark is not None
    assert jobs.append_triage_history(spark, odd, state) is None
    assert_same_rows(spark_rows(jobs.triage_history(spark, state)), spark_rows(jobs.log_triage_history(spark, odd)))
