"""ZIP archives in the landed files: member listing, integrity, safe expansion and file picking.

An archive cannot be split, so each archive is opened by one task (``mapInPandas``), which
returns one row per member; inspection and picking are then Spark aggregates over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = (
    "archive_path string, can_open boolean, member_index int, member_name string, is_dir boolean, "
    "size_bytes long, readable boolean"
)


def zip_files(landed: DataFrame) -> DataFrame:
    """Landed rows whose path ends in '.zip'."""
    return landed.where(F.col("path").endswith(".zip"))


def _member_lister():
    """Factory of the mapInPandas body; a closure is shipped to executors by value."""

    def _list_members(batches):
        """mapInPandas body: one row per archive member with whether its bytes read back intact.

        An archive whose directory cannot be read gives one row with can_open false.
        """
        import io
        import zipfile
        import zlib

        import pandas as pd

        cols = ["archive_path", "can_open", "member_index", "member_name", "is_dir", "size_bytes", "readable"]
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                    infos = zf.infolist()
                except (zipfile.BadZipFile, OSError, ValueError, EOFError):
                    out.append((path, False, None, None, None, None, None))
                    continue
                if not infos:
                    out.append((path, True, None, None, None, None, None))
                for i, info in enumerate(infos):
                    ok = True
                    if not info.is_dir():
                        try:
                            with zf.open(info) as fh:
                                while fh.read(1 << 20):
                                    pass
                        except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError):  # RuntimeError: encrypted
                            ok = False
                    out.append((path, True, i, info.filename, info.is_dir(), int(info.file_size), ok))
            yield pd.DataFrame(out, columns=cols)

    return _list_members


def archive_members(landed: DataFrame) -> DataFrame:
    """Every member of every landed ZIP archive, in directory order, with an integrity flag."""
    archives = zip_files(landed).select("path", "content")
    return archives.mapInPandas(_member_lister(), MEMBER_SCHEMA)


def inspect_archives(members: DataFrame) -> DataFrame:
    """Per archive: whether it opens, file/CSV/PDF counts, member names and first corrupt member.

    Member lists are gathered per archive, which is bounded by the archive's own directory.
    """
    files = F.col("can_open") & ~F.coalesce(F.col("is_dir"), F.lit(True))
    name = F.lower(F.col("member_name"))
    entry = F.struct("member_index", "member_name")
    return members.groupBy(F.col("archive_path").alias("path")).agg(
        F.bool_or("can_open").alias("can_open"),
        F.count_if(files).cast("int").alias("file_count"),
        F.count_if(files & name.endswith(".csv")).cast("int").alias("csv_count"),
        F.count_if(files & name.endswith(".pdf")).cast("int").alias("pdf_count"),
        F.transform(F.sort_array(F.collect_list(F.when(files, entry))), lambda e: e["member_name"]).alias("member_names"),
        F.min_by(F.when(files & ~F.col("readable"), F.col("member_name")),
                 F.when(files & ~F.col("readable"), F.col("member_index"))).alias("first_bad_member"),
    )


def member_status(members: DataFrame) -> DataFrame:
    """One row per file member with its expansion outcome; unreadable archives get one row.

    'rejected' for absolute names or a '..' segment, else 'skipped' for a '__MACOSX' segment,
    else 'corrupt' when the bytes fail to read back, else 'extracted'.
    """
    name = F.col("member_name")
    segments = F.split(name, "/")
    rejected = name.startswith("/") | name.rlike(r"^[A-Za-z]:") | F.array_contains(segments, "..")
    status = (
        F.when(~F.col("can_open"), F.lit("unreadable"))
        .when(rejected, F.lit("rejected"))
        .when(F.array_contains(segments, "__MACOSX"), F.lit("skipped"))
        .when(~F.col("readable"), F.lit("corrupt"))
        .otherwise(F.lit("extracted"))
    )
    kept = members.where(~F.col("can_open") | ~F.col("is_dir"))
    return kept.select("archive_path", "member_name", "size_bytes", status.alias("status"), "member_index")


def _extractor(target_root: str):
    """mapInPandas body factory: writes 'extracted' members under <target>/<the archive's path without .zip>/."""

    def extract(batches):
        import io
        import os
        import uuid
        import zipfile

        import pandas as pd

        for pdf in batches:
            rows = []
            for path, content, wanted in zip(pdf["path"], pdf["content"], pdf["wanted"]):
                # The whole path, as archives in different folders can share their name.
                folders = [part for part in path.removesuffix(".zip").split("/") if part not in ("", ".", "..")]
                base = os.path.realpath(os.path.join(target_root, *folders))
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                for member in wanted:
                    dest = os.path.realpath(os.path.join(base, member))
                    if not dest.startswith(base + os.sep):
                        continue  # never write outside the archive's folder
                    os.makedirs(os.path.dirname(dest), exist_ok=True)
                    tmp = f"{dest}.{uuid.uuid4().hex}.part"  # copies of a task never share it
                    with zf.open(member) as src, open(tmp, "wb") as dst:
                        while chunk := src.read(1 << 20):
                            dst.write(chunk)
                    os.replace(tmp, dest)  # atomic, so a retried task never leaves half a file
                    rows.append((path, member))
            yield pd.DataFrame(rows, columns=["archive_path", "member_name"])

    return extract


def expand_archives(landed: DataFrame, target_root: str) -> DataFrame:
    """Unpack every landed ZIP archive safely under ``target_root`` and list members with outcome.

    Members are written by executors (atomically, so task retries are harmless) into a folder
    named after the archive's path; rejected, skipped and corrupt members are never written.
    Returns one row per file member: archive_path, member_name, size_bytes, status.
    """
    members = archive_members(landed).cache()
    status = member_status(members)
    wanted = status.where(F.col("status") == "extracted").groupBy("archive_path").agg(
        F.collect_list("member_name").alias("wanted")
    )
    sources = zip_files(landed).select("path", "content").join(
        wanted.withColumnRenamed("archive_path", "path"), "path"
    )
    sources.mapInPandas(_extractor(target_root), "archive_path string, member_name string").write.format("noop").mode(
        "overwrite"
    ).save()
    result = status.orderBy("archive_path", "member_index").select(
        "archive_path", "member_name", "size_bytes", "status"
    )
    return result


def _csv_reader():
    """Factory of the mapInPandas body; a closure is shipped to executors by value."""

    def read(batches):
        """One row per CSV member that expansion would write; a name's later copies get a number."""
        import io
        import re
        import zipfile
        import zlib

        import pandas as pd

        # Absolute names, and those with a hidden, tool or parent folder.
        left_out = re.compile(r"/|[A-Za-z]:|(.*/)?[._]", re.DOTALL)
        for pdf in batches:
            for archive, content in zip(pdf["path"], pdf["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                except (zipfile.BadZipFile, OSError, ValueError, EOFError):
                    continue
                seen = {}
                for info in zf.infolist():
                    name = info.filename
                    if info.is_dir() or not name.lower().endswith(".csv") or left_out.match(name):
                        continue
                    seen[name] = seen.get(name, 0) + 1
                    try:
                        data = zf.read(info)
                    except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError):
                        continue
                    copy = f"#{seen[name]}" if seen[name] > 1 else ""
                    yield pd.DataFrame({"path": [f"{archive}/{name}{copy}"], "content": [data]})

    return read


def csv_members(landed: DataFrame) -> DataFrame:
    """``path`` and ``content`` of the intact CSV files inside landed archives, outside hidden and tool folders."""
    return zip_files(landed).select("path", "content").mapInPandas(_csv_reader(), "path string, content binary")


def pick_provider_file(members: DataFrame) -> DataFrame:
    """Per readable archive, the member that is the facility directory file, chosen by name.

    Candidates are CSV members outside __MACOSX. Tier 1 names contain 'providerinfo',
    'provider_info' or 'provider information'; tier 2 names contain both 'provider' and
    'info'. The smallest tier, then the smallest member name, wins; NULL when none qualifies.
    """
    name = F.col("member_name")
    base = F.lower(F.substring_index(name, "/", -1))
    candidate = (
        F.col("can_open") & ~F.col("is_dir") & F.lower(name).endswith(".csv")
        & ~F.array_contains(F.split(name, "/"), "__MACOSX")
    )
    tier = (
        F.when(base.contains("providerinfo") | base.contains("provider_info") | base.contains("provider information"), 1)
        .when(base.contains("provider") & base.contains("info"), 2)
    )
    ranked = members.where(F.col("can_open")).select(
        "archive_path", name, F.when(candidate, tier).alias("tier")
    )
    return ranked.groupBy("archive_path").agg(
        F.min_by(F.when(F.col("tier").isNotNull(), name), F.when(F.col("tier").isNotNull(), F.struct("tier", name)))
        .alias("provider_member")
    )
