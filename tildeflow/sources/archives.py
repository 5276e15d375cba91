"""Release archives: opening ZIP payloads in memory on the executors.

Spark has no ZIP reader, so this is the one place Python runs per row: a
``mapInArrow`` task receives Arrow batches of archive rows, opens each
payload from memory with :mod:`zipfile` and emits one row per file entry.
Nothing is unpacked to disk, the payload never travels to the driver, and
the work is spread over as many tasks as the archive table has partitions.
Everything downstream (path checks, roles, hashing, line splitting) is
built-in Spark expressions over the emitted rows.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tildeflow.functions.paths import is_safe_member_path, stays_inside
from tildeflow.functions.text import base_name, status_hint
from tildeflow.sources import landed

# Reasons an archive cannot be used.
MISSING = "missing"
CORRUPT = "corrupt"
# Reason a single entry of a readable archive cannot be unpacked.
DAMAGED = "damaged"

# Output batches are flushed once they hold this many bytes of entry content,
# so one Arrow batch never approaches the 2 GiB binary-array limit.
_FLUSH_BYTES = 64 << 20

# What damaged or encrypted archives and entries raise.  Anything else, such as a lack of memory, fails the task.
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("release_id", pa.int64()),
        ("reason", pa.string()),
        ("member_path", pa.string()),
        ("member_index", pa.int32()),
        ("size_bytes", pa.int64()),
        ("content", pa.binary()),
    ]
)


def role_entries(paths: Sequence[str]) -> dict[int, str]:
    """The roles of one archive's entries, by their place: the rules of ``landed.resolve_roles`` for safe entries."""
    # A later entry of the same name replaces an earlier one.
    named = {path.rsplit("/", 1)[-1].lower(): index for index, path in enumerate(paths) if stays_inside(path)}
    products = [landed.PRODUCT_FILE] if landed.PRODUCT_FILE in named else landed.SPLIT_PRODUCT_FILES
    roles = {landed.PATENT_FILE: landed.PATENT, landed.EXCLUSIVITY_FILE: landed.EXCLUSIVITY} | dict.fromkeys(products, landed.PRODUCTS)
    return {named[name]: role for name, role in roles.items() if name in named}


def _open_entries(with_content: bool, roles_only: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {f.name: [] for f in _ARROW_SCHEMA}
        pending = 0

        def emit(archive_id, release_id, reason, path, index, size, content):
            rows["archive_id"].append(archive_id)
            rows["release_id"].append(release_id)
            rows["reason"].append(reason)
            rows["member_path"].append(path)
            rows["member_index"].append(index)
            rows["size_bytes"].append(size)
            rows["content"].append(content)

        def flush():
            batch = pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)
            for values in rows.values():
                values.clear()
            return batch

        for batch in batches:
            ids = batch.column("archive_id").to_pylist()
            releases = batch.column("release_id").to_pylist()
            payloads = batch.column("payload")
            for i, (archive_id, release_id) in enumerate(zip(ids, releases)):
                payload = payloads[i].as_py()
                if payload is None:
                    emit(archive_id, release_id, MISSING, None, None, None, None)
                    continue
                try:
                    archive = zipfile.ZipFile(io.BytesIO(payload))
                    infos = [info for info in archive.infolist() if not info.is_dir()]
                except DAMAGE:
                    emit(archive_id, release_id, CORRUPT, None, None, None, None)
                    continue
                if roles_only or not infos:
                    # A readable archive reports itself, whether or not entries follow.
                    emit(archive_id, release_id, None, None, None, None, None)
                wanted = role_entries([info.filename for info in infos]) if roles_only else range(len(infos))
                for index in sorted(wanted):
                    info = infos[index]
                    content = reason = None
                    if with_content:
                        try:
                            content = archive.read(info)
                            pending += len(content)
                        except DAMAGE:
                            reason = DAMAGED
                    emit(archive_id, release_id, reason, info.filename, index, info.file_size, content)
                    if pending >= _FLUSH_BYTES:
                        yield flush()
                        pending = 0
        if rows["archive_id"]:
            yield flush()

    return run


def open_archives(archives: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per file entry of each readable archive, plus one status row per other archive.

    Columns: archive_id, release_id, reason ('missing', 'corrupt' or null; with
    ``with_content`` also 'damaged', for an entry that cannot be unpacked),
    member_path (null on status rows), member_index (0-based among file
    entries, in archive order), size_bytes (unpacked) and content (unpacked
    bytes when ``with_content``, else null).  A readable archive without
    entries gives one row with null reason and null member_path.
    """
    return archives.select("archive_id", "release_id", "payload").mapInArrow(
        _open_entries(with_content), ENTRY_SCHEMA
    )


def open_role_files(archives: DataFrame) -> DataFrame:
    """Status rows of all archives, and the role files of the readable ones with content, role and status hint.

    An archive is its own candidate set, so the task that opens it also decides the roles, and unpacks nothing else.
    Columns are those of ``open_archives`` plus role and status_hint, null on status rows.
    """
    opened = archives.select("archive_id", "release_id", "payload").mapInArrow(_open_entries(True, True), ENTRY_SCHEMA)
    name = F.lower(base_name("member_path"))
    role = (
        F.when(name == landed.PATENT_FILE, F.lit(landed.PATENT))
        .when(name == landed.EXCLUSIVITY_FILE, F.lit(landed.EXCLUSIVITY))
        .when(name.isNotNull(), F.lit(landed.PRODUCTS))
    )
    return opened.withColumn("role", role).withColumn("status_hint", F.when(role == landed.PRODUCTS, status_hint(name)))


def members(opened: DataFrame) -> DataFrame:
    """File entries of readable archives (status rows removed)."""
    return opened.filter(F.col("member_path").isNotNull())


def unreadable(opened: DataFrame) -> DataFrame:
    """Status rows of archives that are missing or cannot be opened."""
    return opened.filter(F.col("reason").isNotNull() & F.col("member_path").isNull()).select("archive_id", "release_id", "reason")


def safe_members(entries: DataFrame) -> DataFrame:
    """Entries whose path stays inside the archive root, with their base names."""
    return entries.filter(is_safe_member_path(F.col("member_path"))).withColumn(
        "member_name", base_name("member_path")
    )
