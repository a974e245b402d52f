"""Files, tables and values that are valid but rare. All contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators import  profiling
from carepulse.sources import archives
from carepulse.sources.tables import read_table

FILES = "path string, content binary"


def _zip(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def _encrypted() -> bytes:
    """A member that claims to be encrypted: its flag is set in both headers."""
    data = bytearray(_zip(secret=b"x"))
    data[6] |= 1
    data[data.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def test_empty_and_encrypted_archives(spark):
    df = spark.createDataFrame([("raw/empty.zip", bytearray(_zip())), ("raw/locked.zip", bytearray(_encrypted()))], FILES)
    found = {r.path: r for r in archives.inspect_archives(archives.archive_members(df)).collect()}
    assert found["raw/empty.zip"].can_open and found["raw/empty.zip"].file_count == 0
    assert found["raw/locked.zip"].first_bad_member == "secret"
    assert {r.archive_path: r.provider_member for r in archives.pick_provider_file(archives.archive_members(df)).collect()} == {
        "raw/empty.zip": None, "raw/locked.zip": None,
    }


def test_archives_of_one_name_do_not_share_a_folder(spark, tmp_path):
    rows = [(f"raw/batch_id={i}/pack.zip", bytearray(_zip(**{"a.csv": str(i).encode()}))) for i in (1, 2)]
    archives.expand_archives(spark.createDataFrame(rows, FILES), str(tmp_path))
    assert {p.read_text() for p in tmp_path.rglob("a.csv")} == {"1", "2"}


def test_extraction_needs_a_mounted_folder():
    from carepulse.session import local_path

    assert local_path("file:///a/b") == local_path("/a/b") == "/a/b"
    with pytest.raises(ValueError):
        local_path("hdfs://name/a")


def test_date_profile_of_numbers_out_of_range(spark):
    profile = lambda values: profiling.profile_dates(spark.createDataFrame([(v,) for v in values], "WorkDate string")).first()
    odd = profile(["2024-04-01", "99999999999", "inf", "20240401123000"])
    assert (odd.detected_format, odd.parsed_count, odd.failed_count) == ("general", 1, 3)
    serial = profile(["45383", "45384.5"])
    assert (serial.detected_format, serial.first_date, serial.last_date) == ("serial", dt.date(2024, 4, 1), dt.date(2024, 4, 2))


def test_duplicates_of_records_and_keys(spark):
    rows = [("f", "1", "A", "d1", "5")] * 3 + [("f", "1", "A", "d1", "6"), ("f", "1", None, None, None), ("f", "1", None, None, None)]
    raw = spark.createDataFrame(rows, "source_file string, batch_id string, PROVNUM string, WorkDate string, MDScensus string")
    assert tuple(profiling.profile_duplicates(raw).first()) == (3, 4)
    assert tuple(profiling.profile_duplicates(raw.limit(0)).first()) == (0, 0)


def test_tables_are_replaced_where_they_were(spark, sf001):
    first = jobs.build_silver_provider(spark, sf001)
    again = jobs.build_silver_provider(spark, sf001)
    folder = lambda df: {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    assert folder(first) == folder(again) != folder(jobs.build_silver_provider(spark, sf001.replace("sf0.01", "sf0.001")))
