"""Supporting files as tables: made-up files, and the given ones against plain Python."""

import io
import os
import zipfile
from collections import defaultdict

from carepulse.plans import supporting_tables as st
from tests.test_landed import _is_csv, _landed_rows, _records


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return out.getvalue()


def test_files_with_the_same_names_fill_one_table(spark, tmp_path):
    files = {
        "raw/one.csv": b"a,B,b,a\n1,2,3,4\n5\n1,2,3,4,too long\n",
        "raw/bundle.zip": _zip([("in/two.CSV", "a,a,b,B\r\n\" x \",y,z\r\n"), ("__MACOSX/two.csv", "a\n1"), ("/abs.csv", "a\n1"), ("in/", "")]),
        "raw/path.csv": b"path,,table\np,q,r\n",
        "raw/header_only.csv": b"lone\n", "raw/empty.csv": b"", "raw/_tool/x.csv": b"a\n1\n", "raw/broken.zip": b"PK",
    }
    landed = spark.createDataFrame(list(files.items()), "path string, content binary")
    root = str(tmp_path)
    for _ in range(2):  # a second run replaces the first
        got = {tuple(r["header"]): tuple(r)[1:] for r in st.store_supporting_tables(landed, root).collect()}
        assert got == {("B", "a", "a", "b"): (2, 4, 1), ("", "path", "table"): (1, 1, 0), ("lone",): (1, 0, 0)}
    table = st.read_supporting_table(spark, root, ["a", "b", "B", "a"])
    assert table.columns == ["path", "B", "a", "a (2)", "b_"]
    assert {tuple(r) for r in table.collect()} == {
        ("raw/one.csv", "2", "1", "4", "3"), ("raw/one.csv", None, "5", None, None), ("raw/bundle.zip/in/two.CSV", None, " x ", "y", "z")
    }
    assert [tuple(r) for r in st.read_supporting_table(spark, root, ["table", "", "path"]).collect()] == [("raw/path.csv", "q", "p", "r")]
    assert [r["fields"][-1] for r in spark.read.parquet(f"{root}/overlong").collect()] == ["too long"]


def test_given_files_match_python(spark, odd, tmp_path):
    files = _landed_rows(odd)
    members = {path: data for path, data in files.items() if _is_csv(path)}
    for archive in (p for p in files if p.endswith(".zip")):
        try:
            zf = zipfile.ZipFile(io.BytesIO(files[archive]))
        except zipfile.BadZipFile:
            continue
        for info in zf.infolist():
            if _is_csv(info.filename) and not info.filename.startswith("/"):
                try:
                    members[f"{archive}/{info.filename}"] = zf.read(info)
                except Exception:  # a member whose bytes are damaged
                    continue
    want = defaultdict(lambda: [0, 0, 0])
    for data in members.values():
        records, _ = _records(data)
        if records:
            counts = want[tuple(sorted(records[0]))]
            counts[0] += 1
            counts[1] += len(records) - 1
            counts[2] += sum(len(r) > len(records[0]) for r in records[1:])
    df = spark.read.parquet(os.path.join(odd, "landed_files.parquet"))
    got = {tuple(r["header"]): list(r)[1:] for r in st.store_supporting_tables(df, str(tmp_path)).collect()}
    assert got == dict(want)
