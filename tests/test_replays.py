"""Order-dependent jobs against a plain one-by-one replay in Python.

The replay reads the request log row by row in ``request_id`` order and
applies the rules literally; the jobs do the same work with joins.
"""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from carespark.plans import jobs
from tests.conftest import assert_same_rows, spark_rows

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _log(root: str) -> list[dict]:
    rows = pq.read_table(os.path.join(root, "web_requests.parquet")).to_pylist()
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["request_id"]):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


def _table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _s(v):
    return (v or "").strip(WS)


def _title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        letter = unicodedata.category(ch).startswith("L")
        out.append(ch.upper() if letter and not prev_letter else ch.lower())
        prev_letter = letter
    return "".join(out)


def replay_accounts(root: str, route: str, table: str, id_col: str, doctors: bool):
    accounts = [dict(a) for a in _table(root, table)]
    top = max(a[id_col] for a in accounts)
    out = []
    for r in _log(root):
        if r["route"] != route:
            continue
        f = r["form"] or {}
        email, cred, name = _s(f.get("email")), _s(f.get("credential")), _s(f.get("name"))
        hits = sorted((a for a in accounts if a["email"] == email and a["credential"] == cred),
                      key=lambda a: a[id_col])
        if hits:
            out.append((r["request_id"], "matched", hits[0][id_col], hits[0]["name"]))
        elif name == "":
            out.append((r["request_id"], "rejected", None, None))
        elif doctors and f.get("specialty_id") is None:
            out.append((r["request_id"], "constraint_violation", None, None))
        elif any(a["email"] == email for a in accounts):
            out.append((r["request_id"], "duplicate_email", None, None))
        else:
            top += 1
            new_name = name if doctors else _title(name)
            accounts.append({id_col: top, "email": email, "credential": cred, "name": new_name})
            out.append((r["request_id"], "created", top, new_name))
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_register_patients(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    want = replay_accounts(root, "patient_auth", "patients", "user_id", doctors=False)
    assert_same_rows(spark_rows(jobs.register_patients(spark, root)), want)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_register_doctors(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    want = replay_accounts(root, "doctor_auth", "doctors", "doctor_id", doctors=True)
    assert_same_rows(spark_rows(jobs.register_doctors(spark, root)), want)


def _safe(name: str) -> str:
    name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    for sep in ("/", "\\"):
        name = name.replace(sep, " ")
    name = "_".join(name.split())
    return re.sub(r"[^A-Za-z0-9_.-]", "", name).strip("._")


def _label(n: int) -> str:
    return f"{round(n / 1048576, 2)} MB"


def replay_records(root: str):
    """Outcomes of uploads, deletes and accesses, and the final store."""
    records, files = {}, {}
    uploads, deletes, access, foreign = [], [], [], []
    next_id = 0
    for r in _log(root):
        route, f = r["route"], r["form"] or {}
        rid = r["request_id"]
        if route == "upload_record":
            name = f.get("filename")
            if r["file_content"] is None:
                uploads.append((rid, "no_file"))
                continue
            if not name:
                uploads.append((rid, "no_filename"))
                continue
            if "." not in name or name.rsplit(".", 1)[1].lower() not in ("pdf", "png", "jpg", "jpeg"):
                uploads.append((rid, "bad_type"))
                continue
            next_id += 1
            safe = _safe(name)
            fname = f"user{r['user_id']}_{r['ts']:%Y%m%d_%H%M%S}_{safe}"
            desc = _s(f.get("description")) or safe
            files[fname] = bytes(r["file_content"])
            records[next_id] = dict(record_id=next_id, user_id=r["user_id"], file_name=fname,
                                    description=desc, upload_date=r["ts"].replace(microsecond=0))
            uploads.append((rid, "accepted", next_id, r["user_id"], fname, desc,
                            r["ts"].replace(microsecond=0), _label(len(r["file_content"])),
                            "/uploads/" + fname))
        elif route in ("view_record", "download_record", "delete_record"):
            rec_id = f.get("record_id")
            rec = records.get(rec_id)
            if rec is not None and rec["user_id"] != r["user_id"]:
                foreign.append((rid, route, r["user_id"], rec_id, rec["user_id"]))
            if route == "delete_record":
                if not rec_id:
                    deletes.append((rid, "missing_id", rec_id, None))
                elif rec is None or rec["user_id"] != r["user_id"]:
                    deletes.append((rid, "not_found", rec_id, None))
                else:
                    del records[rec_id]
                    files.pop(rec["file_name"], None)
                    deletes.append((rid, "deleted", rec_id, rec["file_name"]))
            else:
                mode = "inline" if route == "view_record" else "attachment"
                if rec_id is None or rec is None or rec["user_id"] != r["user_id"]:
                    access.append((rid, "not_found", mode, rec_id, None, None))
                elif rec["file_name"] not in files:
                    access.append((rid, "file_missing", mode, rec_id, rec["file_name"], None))
                else:
                    access.append((rid, "ok", mode, rec_id, rec["file_name"],
                                   len(files[rec["file_name"]])))
    state = [(r["record_id"], r["user_id"], r["file_name"], r["description"], r["upload_date"],
              r["file_name"] in files, len(files[r["file_name"]]) if r["file_name"] in files else None)
             for r in records.values()]
    return uploads, deletes, access, foreign, state


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replayed(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, replay_records(root)


def _pad(rows, width):
    return [tuple(r) + (None,) * (width - len(r)) for r in rows]


def test_ingest_records(spark, replayed):
    root, (uploads, *_rest) = replayed
    assert_same_rows(spark_rows(jobs.ingest_records(spark, root)), _pad(uploads, 9))


def test_delete_records(spark, replayed):
    root, (_u, deletes, *_rest) = replayed
    assert_same_rows(spark_rows(jobs.delete_records(spark, root)), deletes)


def test_record_access(spark, replayed):
    root, (_u, _d, access, *_rest) = replayed
    assert_same_rows(spark_rows(jobs.record_access(spark, root)), access)


def test_foreign_record_attempts(spark, replayed):
    root, (_u, _d, _a, foreign, _s2) = replayed
    assert_same_rows(spark_rows(jobs.foreign_record_attempts(spark, root)), foreign)


def test_record_store_state(spark, replayed):
    root, (*_rest, state) = replayed
    assert_same_rows(spark_rows(jobs.record_store_state(spark, root)), state)
