"""The record-store stream against the batch replay, with shuffled arrivals and a restart."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest

from carespark.plans import jobs
from carespark.streaming import recordstore
from tests.conftest import assert_same_rows, data_dir, spark_rows
from tests.test_streams import _cut, _drop_files


def contents(spark, root) -> list[tuple]:
    """Stored contents by one-by-one replay of the batch tables."""
    posts = {x.request_id: bytes(x.file_content) for x in spark.read.parquet(f"{root}/web_requests.parquet")
             .where("route = 'upload_record' AND file_content IS NOT NULL").select("request_id", "file_content").collect()}
    events = [(x.request_id, x.file_name, posts[x.request_id]) for x in jobs.ingest_records(spark, root).collect()
              if x.outcome == "accepted"]
    events += [(x.request_id, x.file_name, None) for x in jobs.delete_records(spark, root).collect() if x.outcome == "deleted"]
    files = {}
    for _, name, content in sorted(events, key=lambda x: x[0]):
        files[name] = content
    left = jobs.record_store_state(spark, root).collect()
    found = {}
    for name, content in files.items():
        if content is not None:
            found.setdefault(content, []).append(name)
    return [(hashlib.sha256(c).hexdigest(), len(c), sorted(names), sorted(x.record_id for x in left if x.file_name in names))
            for c, names in found.items()]


@pytest.mark.parametrize("folder, shuffle", [("odd", True), ("sf0.01", False)])
def test_stream_equals_batch(spark, folder, shuffle):
    root = data_dir(folder)
    log, work = (tempfile.mkdtemp(prefix=x, dir="/tmp") for x in ("log-", "stream-"))
    pieces = _cut(root, "web_requests", 4, shuffle)
    _drop_files(log, "web_requests", pieces[:2], 0)
    run = lambda: jobs.record_store_stream(spark, log, work=work, glob="web_requests-*.parquet", max_files=1)
    run()
    first = {x: os.path.getmtime(f"{work}/contents/{x}") for x in os.listdir(f"{work}/contents")}
    _drop_files(log, "web_requests", pieces[2:], 2)
    want = contents(spark, root)
    assert_same_rows(spark_rows(run()), want)
    assert_same_rows(spark_rows(run()), want)  # nothing new has arrived
    assert_same_rows(spark_rows(recordstore.stored_records(spark, work)), spark_rows(
        jobs.record_store_state(spark, root).select("record_id", "user_id", "file_name", "description", "upload_date")))
    stored = recordstore.stored_contents(spark, work).select("content_sha256", "content").collect()
    assert len(stored) == len(want) and all(hashlib.sha256(x.content).hexdigest() == x.content_sha256 for x in stored)
    # Parts of an earlier run are never touched; unused ones of this run are gone.
    assert all(os.path.getmtime(f"{work}/contents/{x}") == t for x, t in first.items())
    assert {f"part={x}" for x in recordstore.unused_parts(spark, work)} <= set(first)
