"""Landed CSV and ZIP handling, checked against a plain-Python reading of the same bytes."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from carepulse.sources import archives

ENCODINGS = ["utf-8-sig", "utf-8", "cp1252", "latin1"]


def _decode(data: bytes):
    for enc in ENCODINGS:
        try:
            return data.decode(enc), enc
        except UnicodeDecodeError:
            continue


def _records(data: bytes):
    text, enc = _decode(data)
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r], enc


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv") and not any(seg.startswith((".", "_")) for seg in path.split("/"))


def _landed_rows(folder):
    t = pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()
    return {r["path"]: r["content"] for r in t}


def _make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _bad_crc_zip() -> bytes:
    data = bytearray(_make_zip({"pack/good.csv": b"a,b\n1,2\n", "pack/bad.csv": b"x,y\n3,4\n"}))
    # Flip one stored (uncompressed) byte of the second member so its CRC no longer matches.
    pos = data.find(b"x,y\n3,4")
    data[pos + 4] = ord("9")
    return bytes(data)


@pytest.fixture(scope="module")
def made_up(spark):
    """A made-up landing covering the awkward cases (all values are invented for the test)."""
    files = {
        "raw/b=1/bom.csv": "﻿PROVNUM,WorkDate,MDScensus\n1,20240401,5\n".encode("utf-8"),
        "raw/b=1/cp.csv": "PROVNUM,PROVNAME,WorkDate\r\n2,O’Neil,20240401\r\n".encode("cp1252"),
        "raw/b=1/latin.csv": b"PROVNUM,PROVNAME\n3,caf\xe9\x81\n",
        "raw/b=1/quoted.csv": b'h1,h2\n"a\nb","c, ""d"""\n\n,\n',
        "raw/b=1/empty.csv": b"",
        "raw/b=1/.hidden.csv": b"a\n1\n",
        "raw/b=1/__MACOSX/x.csv": b"a\n1\n",
        "raw/b=1/provider_info_extract_1.csv": b"Provider ID,CMS Certification Number (CCN),Provider Name,State\n9,A1,First,NY\n8,A1,Second,NJ\n",
        "raw/b=1/bundle.zip": _make_zip({
            "pack/": b"", "pack/ProviderInfo_2024.csv": b"a\n", "pack/provider_general_info.csv": b"a\n",
            "pack/readme.pdf": b"%PDF", "__MACOSX/pack/._ProviderInfo_2024.csv": b"x", "../outside.csv": b"x",
        }),
        "raw/b=1/crc.zip": _bad_crc_zip(),
        "raw/b=1/cut.zip": _make_zip({"pack/a.csv": b"a\n1\n"})[:30],
    }
    rows = [(p, dt.datetime(2024, 7, 1), len(c), c) for p, c in files.items()]
    df = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    return files, df


def test_made_up_archives(made_up):
    _, df = made_up
    members = archives.archive_members(df)
    info = {r["path"]: r for r in archives.inspect_archives(members).collect()}
    b = info["raw/b=1/bundle.zip"]
    assert b["can_open"] and b["file_count"] == 5 and b["csv_count"] == 4 and b["pdf_count"] == 1
    assert b["first_bad_member"] is None
    assert info["raw/b=1/crc.zip"]["first_bad_member"] == "pack/bad.csv"
    cut = info["raw/b=1/cut.zip"]
    assert (cut["can_open"], cut["file_count"], cut["member_names"], cut["first_bad_member"]) == (False, 0, [], None)
    picks = {r["archive_path"]: r["provider_member"] for r in archives.pick_provider_file(members).collect()}
    assert picks["raw/b=1/bundle.zip"] == "pack/ProviderInfo_2024.csv"
    assert picks["raw/b=1/crc.zip"] is None and "raw/b=1/cut.zip" not in picks


def test_made_up_expand(made_up, tmp_path):
    _, df = made_up
    out = {(r["archive_path"], r["member_name"]): r["status"] for r in archives.expand_archives(df, str(tmp_path)).collect()}
    assert out[("raw/b=1/bundle.zip", "../outside.csv")] == "rejected"
    assert out[("raw/b=1/bundle.zip", "__MACOSX/pack/._ProviderInfo_2024.csv")] == "skipped"
    assert out[("raw/b=1/crc.zip", "pack/bad.csv")] == "corrupt"
    assert out[("raw/b=1/cut.zip", None)] == "unreadable"
    assert (tmp_path / "raw" / "b=1" / "bundle" / "pack" / "ProviderInfo_2024.csv").read_bytes() == b"a\n"
    assert not (tmp_path / "outside.csv").exists() and not (tmp_path / "raw" / "b=1" / "bundle" / "__MACOSX").exists()
    assert not (tmp_path / "raw" / "b=1" / "crc" / "pack" / "bad.csv").exists()


def test_archives_of_one_name_in_equally_named_folders(spark, tmp_path):
    rows = []
    for folder in ("a", "b"):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as zf:
            zf.writestr("x.csv", folder)
        rows.append((f"{folder}/x/f.zip", data.getvalue()))
    archives.expand_archives(spark.createDataFrame(rows, "path string, content binary"), str(tmp_path)).collect()
    assert [(tmp_path / folder / "x" / "f" / "x.csv").read_text() for folder in "ab"] == ["a", "b"]


def _norm(h: str) -> str:
    import re

    return re.sub(r"[^a-z0-9]+", "_", h.lower()).strip("_")


ID_ALIASES = ["cms_certification_number_ccn", "federal_provider_number", "provider_id", "provnum", "ccn"]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_expand_archives_matches_python(spark, request, folder_name, tmp_path):
    folder = request.getfixturevalue(folder_name)
    want = {}
    for path, data in _landed_rows(folder).items():
        if not path.endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(data))
            infos = zf.infolist()
        except zipfile.BadZipFile:
            want[(path, None)] = "unreadable"
            continue
        for info in infos:
            if info.is_dir():
                continue
            segs = info.filename.split("/")
            if info.filename.startswith("/") or ".." in segs:
                status = "rejected"
            elif "__MACOSX" in segs:
                status = "skipped"
            else:
                try:
                    zf.read(info)
                    status = "extracted"
                except Exception:
                    status = "corrupt"
            want[(path, info.filename)] = status
    df = spark.read.parquet(os.path.join(folder, "landed_files.parquet"))
    got = {(r["archive_path"], r["member_name"]): r["status"] for r in archives.expand_archives(df, str(tmp_path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_inspect_and_pick_match_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    want_inspect, want_pick = {}, {}
    for path, data in _landed_rows(folder).items():
        if not path.endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(data))
            infos = [i for i in zf.infolist() if not i.is_dir()]
        except zipfile.BadZipFile:
            want_inspect[path] = (False, 0, 0, 0, [], None)
            continue
        bad = None
        for i in infos:
            try:
                zf.read(i)
            except Exception:
                bad = bad or i.filename
        names = [i.filename for i in infos]
        want_inspect[path] = (True, len(names), sum(n.lower().endswith(".csv") for n in names),
                              sum(n.lower().endswith(".pdf") for n in names), names, bad)
        tiers = []
        for n in names:
            base = n.rsplit("/", 1)[-1].lower()
            if not n.lower().endswith(".csv") or "__MACOSX" in n.split("/"):
                continue
            if any(k in base for k in ("providerinfo", "provider_info", "provider information")):
                tiers.append((1, n))
            elif "provider" in base and "info" in base:
                tiers.append((2, n))
        want_pick[path] = min(tiers)[1] if tiers else None
    df = spark.read.parquet(os.path.join(folder, "landed_files.parquet"))
    members = archives.archive_members(df)
    got = {r["path"]: (r["can_open"], r["file_count"], r["csv_count"], r["pdf_count"], r["member_names"], r["first_bad_member"])
           for r in archives.inspect_archives(members).collect()}
    assert got == want_inspect
    picks = {r["archive_path"]: r["provider_member"] for r in archives.pick_provider_file(members).collect()}
    assert picks == {p: v for p, v in want_pick.items() if want_inspect[p][0]}
