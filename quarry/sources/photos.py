"""One metadata row per photo file under a folder tree.

Folders are listed inside tasks, level by level, and the files found are spread over tasks again, so no list of
files is ever held by one process; a small reader of the JPEG/EXIF layout runs on each Arrow batch inside ``mapInPandas``. Each task walks the segments of its files up to the
picture data and reads only those that hold tags or the frame size.
A damaged or tagless file yields nulls for the tags it lacks instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import struct
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import fresh_path

# Functions of this module run inside tasks; ship them by value so workers need not
# have the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


PHOTO_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("taken_at", T.TimestampNTZType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

LISTING = "path string, length long"
# Files that are handed over at a time when a folder is listed.
LISTED = 10_000

# EXIF tag numbers used here (from the published EXIF layout).
TAG_MAKE, TAG_MODEL, TAG_EXIF_IFD, TAG_GPS_IFD = 0x010F, 0x0110, 0x8769, 0x8825
TAG_DATETIME_ORIGINAL, TAG_PIXEL_X, TAG_PIXEL_Y = 0x9003, 0xA002, 0xA003
TAG_GPS_LAT_REF, TAG_GPS_LAT, TAG_GPS_LON_REF, TAG_GPS_LON = 1, 2, 3, 4

# Field type number -> (struct code, size in bytes).
_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 5: ("II", 8), 7: ("B", 1), 9: ("i", 4), 10: ("ii", 8)}
# JPEG start-of-frame markers carrying the image size.
_SOF = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}


def _ifd(tiff: bytes, offset: int, endian: str) -> dict[int, object]:
    out: dict[int, object] = {}
    (count,) = struct.unpack_from(endian + "H", tiff, offset)
    for i in range(count):
        tag, typ, n, raw = struct.unpack_from(endian + "HHI4s", tiff, offset + 2 + 12 * i)
        if typ not in _TYPES:
            continue
        code, size = _TYPES[typ]
        data = raw if n * size <= 4 else tiff[struct.unpack(endian + "I", raw)[0]:][: n * size]
        if len(data) < n * size:
            continue
        if typ == 2:
            out[tag] = data[:n].split(b"\0", 1)[0].decode("latin-1")
        elif typ in (5, 10):
            vals = struct.unpack(endian + code[0] * (2 * n), data[: 8 * n])
            out[tag] = [a / b if b else None for a, b in zip(vals[::2], vals[1::2])]
        else:
            vals = struct.unpack(endian + code * n, data[: n * size])
            out[tag] = vals[0] if n == 1 else list(vals)
    return out


def _degrees(parts, ref) -> float | None:
    if not parts or len(parts) != 3 or any(p is None for p in parts):
        return None
    value = parts[0] + parts[1] / 60 + parts[2] / 3600
    return -value if ref in ("S", "W") else value


def read_tags(data: bytes) -> dict[str, object]:
    """Capture time, camera, size and GPS position from JPEG bytes; missing tags are None."""
    tags: dict[str, object] = {}
    if not data or data[:2] != b"\xff\xd8":
        return tags
    i, tiff = 2, None
    while i + 4 <= len(data) and data[i] == 0xFF:
        marker = data[i + 1]
        (seg_len,) = struct.unpack_from(">H", data, i + 2)
        if i + 2 + seg_len > len(data):
            break
        if marker == 0xE1 and data[i + 4:i + 10] == b"Exif\0\0":
            tiff = data[i + 10:i + 2 + seg_len]
        elif marker in _SOF and i + 9 <= len(data):
            tags["height"], tags["width"] = struct.unpack_from(">HH", data, i + 5)
        elif marker == 0xDA:
            break
        i += 2 + seg_len
    if tiff is None or len(tiff) < 8:
        return tags
    endian = "<" if tiff[:2] == b"II" else ">"
    ifd0 = _ifd(tiff, struct.unpack_from(endian + "I", tiff, 4)[0], endian)
    exif = _ifd(tiff, ifd0[TAG_EXIF_IFD], endian) if TAG_EXIF_IFD in ifd0 else {}
    gps = _ifd(tiff, ifd0[TAG_GPS_IFD], endian) if TAG_GPS_IFD in ifd0 else {}
    tags["make"], tags["model"] = ifd0.get(TAG_MAKE), ifd0.get(TAG_MODEL)
    if TAG_DATETIME_ORIGINAL in exif:
        try:
            tags["taken_at"] = dt.datetime.strptime(str(exif[TAG_DATETIME_ORIGINAL]), "%Y:%m:%d %H:%M:%S")
        except ValueError:
            pass
    tags["width"] = exif.get(TAG_PIXEL_X, tags.get("width"))
    tags["height"] = exif.get(TAG_PIXEL_Y, tags.get("height"))
    tags["latitude"] = _degrees(gps.get(TAG_GPS_LAT), gps.get(TAG_GPS_LAT_REF))
    tags["longitude"] = _degrees(gps.get(TAG_GPS_LON), gps.get(TAG_GPS_LON_REF))
    return tags


def _safe_tags(data: bytes) -> dict[str, object]:
    try:
        return read_tags(data)
    except (struct.error, IndexError, KeyError, TypeError, ValueError):
        return {}


def _read_header(path: str) -> bytes:
    """The EXIF and frame segments of a JPEG file, wherever they lie before the picture data.

    All other segments are skipped by seeking. Works on any filesystem pyarrow can open; read errors are raised.
    """
    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_input_file(inner) as file:
        found = [file.read(2)]
        while found[0] == b"\xff\xd8" and len(mark := file.read(4)) == 4 and mark[0] == 0xFF and mark[1] != 0xDA:
            length = struct.unpack(">H", mark[2:])[0] - 2
            if mark[1] == 0xE1 or mark[1] in _SOF:
                found.append(mark + file.read(length))
            else:
                file.seek(file.tell() + length)
        return b"".join(found)


def _to_frame(rows: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[f.name for f in PHOTO_SCHEMA.fields])
    for c in ("width", "height"):
        out[c] = out[c].astype("Int32")
    out["taken_at"] = pd.to_datetime(out["taken_at"])
    return out


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tags of each listed file, read inside the task."""
    cols = [f.name for f in PHOTO_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for path, length in zip(pdf["path"], pdf["length"]):
            tags = _safe_tags(_read_header(path))
            rows.append({"path": path, "size": int(length), **{k: tags.get(k) for k in cols[2:]}})
        yield _to_frame(rows)


def _list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies in each folder: files with their ``length``, and folders without one. Hidden names are passed over."""
    for pdf in batches:
        for folder in pdf["path"]:
            fs, inner = pafs.FileSystem.from_uri(folder)
            found = [i for i in fs.get_file_info(pafs.FileSelector(inner)) if not i.base_name.startswith((".", "_"))]
            for at in range(0, len(found), LISTED):
                part = found[at:at + LISTED]
                yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{i.base_name}" for i in part],
                                    "length": pd.array([i.size if i.is_file else None for i in part], "Int64")})


def _files(spark: SparkSession, folder: str, recursive: bool) -> DataFrame:
    """``path`` and ``length`` of the files below ``folder``; each level of folders is listed once and stored."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString()
    folders, levels = spark.createDataFrame([(root,)], "path string"), []
    while not levels or recursive and not folders.isEmpty():
        table = fresh_path(spark, "photo-listing")
        folders.repartition(spark.sparkContext.defaultParallelism, "path").mapInPandas(_list, LISTING).write.parquet(table)
        levels.append(spark.read.schema(LISTING).parquet(table))
        folders = levels[-1].where("length IS NULL").select("path")
    return reduce(DataFrame.unionByName, levels).where("length IS NOT NULL")


def read_photo_metadata(spark: SparkSession, folder: str, *, extensions: Sequence[str] = ("jpg", "jpeg"),
                        recursive: bool = True, limit: int | None = None) -> DataFrame:
    """One row per photo: path, size, capture time, make, model, width, height, GPS.

    ``limit`` keeps the first photos in path order, so the selection is repeatable.
    """
    ending = F.substring_index("path", ".", -1)
    listed = _files(spark, folder, recursive).where(ending.isin(*{e.lower() for e in extensions}, *{e.upper() for e in extensions}))
    if limit is not None:
        listed = listed.orderBy("path").limit(limit)
    return listed.repartition("path").mapInPandas(_extract, PHOTO_SCHEMA).withColumn("size", F.col("size").cast("long"))
