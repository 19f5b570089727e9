"""Export DataFrames as JSON or XML documents.

Each task writes its own partition without a shuffle, and every file is a complete document of
bounded size. An export is published as ``<folder>/v<number>/part-<number>.<format>``. The highest
version is the current export, so a new export atomically replaces the previous one and a failed
export leaves it in place. A superseded version is removed if the same run wrote it; nothing else
in ``folder`` is ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    lead,
    lit,
    posexplode,
    row_number,
    to_json,
    when,
)

from roomledger.functions.times import format_timestamp
from roomledger.runtime.folders import Folder, ManagedFolder, VersionedFolder
from roomledger.schema import TEXT, UTC_TIME, struct
from roomledger.sinks.framing import JSON_ARRAY, JSON_LINES, pack

FORMATS = ("json", "xml")
JSON_FILE_BYTES = 16 * 2**20
XML_FILE_ROWS = 200_000

# Root tag, row tag and null placeholder.
XML_ROOT = "Records"
XML_ROW = "Data"
XML_NULL = "None"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_EMPTY_XML = f'<?xml version="1.0" encoding="UTF-8"?>\n<{XML_ROOT}/>\n'
# Spark part file names contain the partition ID and a per-task file counter.
_PART_NAME = re.compile(r"part-(\d+)-.*c(\d+)\.")

# The latest version that this run has published in each folder.
_managed_export_folders: dict[str, ManagedFolder] = {}


def validate_format(name: str) -> str:
    """Return the lowercase format name. Raise ``ValueError`` unless it is JSON or XML."""
    if not isinstance(name, str) or name.lower() not in FORMATS:
        raise ValueError(
            f"unsupported format {name!r}; choose from {', '.join(FORMATS)}"
        )
    return name.lower()


def export(df: DataFrame, folder: str, out_format: str) -> str:
    """Export ``df`` in the given format and return the folder that holds the files."""
    return (
        export_json(df, folder)
        if validate_format(out_format) == "json"
        else export_xml(df, folder)
    )


def export_sorted(df: DataFrame, sort_column: str, folder: str, out_format: str) -> str:
    """Export ``df`` as a single document of any size, sorted by ``sort_column``, which is omitted from the output.

    A single task writes the file. It streams the rows, so they do not need to fit in memory.
    """
    spark = df.sparkSession
    columns = [column for column in df.columns if column != sort_column]
    if validate_format(out_format) == "xml":
        return export_xml(
            df.repartition(1).sortWithinPartitions(sort_column).select(*columns),
            folder,
            file_rows=0,
        )
    window = Window.orderBy(sort_column)
    prefix = when(row_number().over(window) == 1, JSON_ARRAY.opening).otherwise("  ")
    suffix = lead(lit(","), default=JSON_ARRAY.closing).over(window)
    lines = df.select(
        concat(prefix, to_json(F.struct(*columns), _JSON_OPTIONS), suffix)
    )
    return _publish(
        spark,
        folder,
        lines.write.option("maxRecordsPerFile", 0).text,
        "json",
        JSON_ARRAY.empty,
    )


def get_latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest export version in ``folder``."""
    versions = VersionedFolder(Folder(spark, folder))
    if not (version := versions.latest()):
        raise FileNotFoundError(f"nothing has been exported to {folder}")
    return versions[version].uri


def _list_part_files(folder: Folder) -> list[str]:
    """List the non-empty part files in ``folder``, in row order."""
    part_files = [
        name for name, size in folder.sizes().items() if size and _PART_NAME.match(name)
    ]
    return sorted(
        part_files,
        key=lambda name: [int(number) for number in _PART_NAME.match(name).groups()],
    )


def _publish(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    extension: str,
    empty_document: str,
) -> str:
    """Call ``write`` on a staging folder and publish its files, or ``empty_document`` if there are none."""
    root = Folder(spark, folder)
    versions = VersionedFolder(root)
    staging = ManagedFolder(root, "_spool")
    try:
        write(staging.uri)
        draft = versions.draft()
        part_files = _list_part_files(staging)
        staging.move_files(
            {
                name: f"part-{index:08d}.{extension}"
                for index, name in enumerate(part_files)
            },
            draft,
        )
        if not part_files:
            draft.write_text(f"part-{0:08d}.{extension}", empty_document)
    finally:
        staging.remove()

    version = versions.latest() + 1
    while not versions.publish(draft, version):
        version += 1
    if (previous := _managed_export_folders.get(root.uri)) and previous.holds(
        f"{previous.name}.owner"
    ):
        previous.remove()
    _managed_export_folders[root.uri] = draft
    return draft.uri


def export_json(
    df: DataFrame, folder: str, lines: bool = False, file_bytes: int = JSON_FILE_BYTES
) -> str:
    """Export ``df`` as JSON arrays of objects or as JSON Lines. Keys are in column order and nulls are explicit."""
    framing = JSON_LINES if lines else JSON_ARRAY
    json_df = df.select(to_json(F.struct("*"), _JSON_OPTIONS).alias("value"))
    documents = json_df.mapInArrow(
        partial(pack, frame=framing, file_bytes=file_bytes), json_df.schema
    )
    writer = documents.write.option("maxRecordsPerFile", 1)
    return _publish(
        df.sparkSession, folder, writer.text, framing.extension, framing.empty
    )


def export_xml(df: DataFrame, folder: str, file_rows: int = XML_FILE_ROWS) -> str:
    """Export one XML element per row with one child per column. Invalid XML characters raise an error."""
    timestamps = {
        field.name: format_timestamp(df[field.name])
        for field in df.schema
        if field.dataType == UTC_TIME
    }
    writer = df.withColumns(timestamps).write.options(
        rootTag=XML_ROOT,
        rowTag=XML_ROW,
        nullValue=XML_NULL,
        indent="  ",
        maxRecordsPerFile=file_rows,
    )
    return _publish(df.sparkSession, folder, writer.xml, "xml", _EMPTY_XML)


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read each object of the latest export as compact JSON (``record``), with its position in its file (``pos``)."""
    files = spark.read.text(get_latest_export_path(spark, folder), wholetext=True)
    records = from_json("value", "array<string>", {"mode": "FAILFAST"})
    return files.select(posexplode(records).alias("pos", "record"))


def read_xml_export(spark: SparkSession, folder: str, tags: list[str]) -> DataFrame:
    """Read the given ``tags`` of each row element in the latest export as untrimmed strings."""
    reader = spark.read.options(
        rowTag=XML_ROW, ignoreSurroundingSpaces=False, mode="FAILFAST"
    )
    return reader.schema(struct(**dict.fromkeys(tags, TEXT))).xml(
        get_latest_export_path(spark, folder)
    )
