"""Landed export files: plain CSV match exports and zipped ball-by-ball CSVs.

The landing area is a DataFrame with one row per file and columns
``path, modification_time, length, content`` - the shape Spark's
``binaryFile`` source gives (see :func:`read_landing`). Files are parsed
on executors, each file streamed record by record; archives are read in
memory and never extracted to disk, and are verified completely (every
member's CRC) before any of their rows is emitted, so a truncated or
corrupt archive contributes nothing but a quarantine record.

Parsing yields one event table; rows, quarantine records and the file
inventory are all filters and aggregates over it.
"""

from __future__ import annotations

import csv
import hashlib
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from crease.functions.time import utc_day
from crease.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from crease.session import ship_package

# Columns of a landed match export (event_name appears in some exports).
MATCH_CSV_COLUMNS = MATCH_COLUMNS + ["event_name"]
DELIVERY_CSV_COLUMNS = list(DELIVERY_COLUMNS)

CSV_SUFFIX = ".csv"
ZIP_SUFFIX = ".csv.zip"
BATCH_ROWS = 8192


def read_landing(spark: SparkSession, path_glob: str) -> DataFrame:
    """Landed files under ``path_glob`` via the ``binaryFile`` source."""
    return (spark.read.format("binaryFile").load(path_glob)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))


def _event_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
         T.StructField("line", T.LongType()), T.StructField("kind", T.StringType()),
         T.StructField("detail", T.StringType()), T.StructField("digest", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in columns])


def _csv_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, list[str] | None, list[str]]]:
    """(start line, header, fields) per record of a UTF-8 CSV stream.

    A leading byte-order mark is dropped; LF and CRLF both end lines;
    quoted fields may hold commas, doubled quotes and line breaks. The
    header is yielded first with line 1. Blank lines are not records.
    """
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="surrogateescape", newline="")
    reader = csv.reader(text)
    header = next(reader, None)
    if header is None:
        return
    yield 1, None, header
    end = reader.line_num
    for rec in reader:
        start, end = end + 1, reader.line_num
        if rec:
            yield start, header, rec


def _is_text(fields: list[str]) -> bool:
    """Whether all bytes of a record were UTF-8."""
    try:
        "".join(fields).encode()
        return True
    except UnicodeEncodeError:
        return False


class _Emitter:
    """Collects events and hands them out as pandas frames of bounded size."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        self.rows: list[tuple] = []

    def add(self, path, member, line, kind, detail=None, digest=None, values=None):
        vals = values if values is not None else [None] * len(self.columns)
        self.rows.append((path, member, line, kind, detail, digest, *vals))

    def full(self) -> bool:
        return len(self.rows) >= BATCH_ROWS

    def frame(self) -> pd.DataFrame:
        out = pd.DataFrame.from_records(
            self.rows, columns=["path", "member", "line", "kind", "detail", "digest"] + self.columns)
        out["line"] = out["line"].astype("Int64")
        self.rows = []
        return out


def _emit_csv(em: _Emitter, path: str, member: str | None, stream, digest: str) -> Iterator[pd.DataFrame]:
    em.add(path, member, None, "member", digest=digest)
    index = None
    for line, header, rec in _csv_records(stream):
        if header is None:
            index = {name: i for i, name in enumerate(rec)}
            continue
        if len(rec) != len(header):
            em.add(path, member, line, "bad", "field_count", digest)
        elif not _is_text(rec):
            em.add(path, member, line, "bad", "encoding", digest)
        else:
            vals = [(rec[index[c]] or None) if c in index else None for c in em.columns]
            em.add(path, member, line, "row", None, digest, vals)
        if em.full():
            yield em.frame()


def _verify_archive(content: bytes) -> list[tuple[zipfile.ZipInfo, str]] | str:
    """CSV members and their digests, or the reason it can't be read.

    Every member is decompressed (streamed, in memory) so that a bad CRC
    anywhere rejects the whole archive.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = []
        for info in zf.infolist():
            h = hashlib.sha256()
            with zf.open(info) as f:
                for chunk in iter(lambda: f.read(1 << 20), b""):
                    h.update(chunk)
            if info.filename.endswith(CSV_SUFFIX) and not info.is_dir():
                members.append((info, h.hexdigest()))
        return members
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError,
            NotImplementedError, RuntimeError, zlib.error, lzma.LZMAError) as e:
        return f"{type(e).__name__}: {e}"


def _parse_files(batches: Iterator[pd.DataFrame], columns: Sequence[str],
                 archives: bool) -> Iterator[pd.DataFrame]:
    em = _Emitter(columns)
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            content = bytes(content)
            if not archives:
                digest = hashlib.sha256(content).hexdigest()
                yield from _emit_csv(em, path, None, io.BytesIO(content), digest)
                continue
            checked = _verify_archive(content)
            if isinstance(checked, str):
                em.add(path, None, None, "unreadable", checked)
                continue
            zf = zipfile.ZipFile(io.BytesIO(content))
            for info, digest in checked:
                with zf.open(info) as f:
                    yield from _emit_csv(em, path, info.filename, f, digest)
            if em.full():
                yield em.frame()
    if em.rows:
        yield em.frame()


def parse_landing(landing: DataFrame, columns: Sequence[str], archives: bool) -> DataFrame:
    """Parse landed CSV files (``archives=False``: paths ending '.csv') or
    zip archives of CSV members (paths ending '.csv.zip') into events.

    ``kind`` is 'row' (a record with the header's field count, values in
    ``columns``; an empty field is null, columns missing from the header
    are null), 'bad' (wrong field count; ``detail`` 'field_count'),
    'member' (one per CSV file or archive member read) or 'unreadable'
    (an archive that can't be read completely; ``detail`` says why).
    ``line`` is the 1-based physical line where a record starts (header is
    line 1); ``digest`` is the SHA-256 of the file or member bytes.
    """
    ship_package(landing.sparkSession)
    suffix = ZIP_SUFFIX if archives else CSV_SUFFIX
    files = landing.where(F.col("path").endswith(suffix)).select("path", "content").repartition("path")
    cols = list(columns)
    return files.mapInPandas(lambda it: _parse_files(it, cols, archives), _event_schema(cols))


def scan_csv(landing: DataFrame, columns: Sequence[str] = MATCH_CSV_COLUMNS) -> DataFrame:
    """Records of every landed '.csv' file as text, tagged with the path."""
    ev = parse_landing(landing, columns, archives=False)
    return ev.where(F.col("kind") == "row").select("path", *columns)


def scan_zip_csv(landing: DataFrame, columns: Sequence[str] = DELIVERY_CSV_COLUMNS) -> DataFrame:
    """Records of the '.csv' members of every readable '.csv.zip' archive,
    tagged with archive path and member name."""
    ev = parse_landing(landing, columns, archives=True)
    return ev.where(F.col("kind") == "row").select("path", "member", *columns)


def quarantine(events: DataFrame) -> DataFrame:
    """Malformed records and unreadable archives: path, member, line, reason."""
    return (events.where(F.col("kind").isin("bad", "unreadable"))
            .select("path", "member", "line",
                    F.when(F.col("kind") == "unreadable", F.lit("unreadable_archive"))
                     .otherwise(F.col("detail")).alias("reason"),
                    F.col("detail")))


def typed_quarantine(events: DataFrame, int_columns: Sequence[str]) -> DataFrame:
    """Records that cannot be typed: wrong field count, or an integer
    column holding text that is neither empty, 'NA' nor a whole number."""
    bad_count = (events.where(F.col("kind") == "bad")
                 .select("path", "member", "line", F.lit("field_count").alias("reason")))
    def not_int(c):
        v = F.col(c)
        return v.isNotNull() & (v != "NA") & ~v.rlike(r"^[+-]?[0-9]+$")
    cond = None
    for c in int_columns:
        cond = not_int(c) if cond is None else (cond | not_int(c))
    bad_int = (events.where((F.col("kind") == "row") & cond)
               .select("path", "member", "line", F.lit("bad_int").alias("reason")))
    return bad_count.unionByName(bad_int).distinct()


def landing_file_inventory(landing: DataFrame, csv_events: DataFrame,
                           zip_events: DataFrame) -> DataFrame:
    """Every landed file with kind, arrival day, readability and counts."""
    ev = csv_events.select("path", "kind").unionByName(zip_events.select("path", "kind"))
    stats = (ev.groupBy("path")
             .agg(F.count(F.when(F.col("kind") == "member", 1)).alias("members"),
                  F.count(F.when(F.col("kind") == "row", 1)).alias("rows"),
                  F.count(F.when(F.col("kind") == "bad", 1)).alias("bad"),
                  F.count(F.when(F.col("kind") == "unreadable", 1)).alias("unreadable")))
    p = F.col("path")
    kind = (F.when(p.endswith(ZIP_SUFFIX), "deliveries_zip")
            .when(p.endswith(CSV_SUFFIX), "matches_csv").otherwise("other"))
    files = landing.select("path", "modification_time", "length").withColumn("kind", kind)
    j = files.join(stats, "path", "left")
    readable = ~F.coalesce(F.col("unreadable") > 0, F.lit(False))
    parsed = F.col("kind") != "other"
    return j.select(
        "path", "kind", utc_day("modification_time").alias("arrival_date"), "length",
        readable.alias("readable"),
        F.when(readable & parsed, F.coalesce("members", F.lit(0))).cast("int").alias("csv_members"),
        F.when(readable & parsed, F.coalesce("rows", F.lit(0))).cast("bigint").alias("data_rows"),
        F.when(readable & parsed, F.coalesce("bad", F.lit(0))).cast("bigint").alias("bad_records"))


def duplicate_landing_files(landing: DataFrame) -> DataFrame:
    """Files whose bytes repeat an earlier file (by modification time, then
    path), each with the first file of its group.

    The content digest is computed in the JVM; the first file per digest
    is a partial aggregation, so a digest shared by very many files never
    gathers them in one task, and is joined back by digest.
    """
    files = landing.select("path", "modification_time",
                           F.sha2(F.col("content"), 256).alias("digest"))
    first = (files.groupBy("digest")
             .agg(F.min(F.struct("modification_time", "path")).alias("f"))
             .select("digest", F.col("f.path").alias("first_path")))
    return (files.join(first, "digest", "inner")
            .where(F.col("path") != F.col("first_path"))
            .select("path", "first_path"))
