"""Write indexed WARC archives and read selected records by byte range.

An archive folder contains ``records/*.warc.gz`` and a Parquet ``index`` table with each record's file,
offset, length, URL and digest. Readers filter the index first, then fetch only the matching byte ranges.
Each task attempt writes its own files and Spark commits the index, so it references only files from
successful attempts. Executors use Arrow filesystems, which support shared disks, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellferry.llm import warc_records
from cellferry.llm.arrays import iter_chunks
from cellferry.llm.documents import utf8
from cellferry.llm.scratch import ScratchSpace, broadcast_table_if_small
from cellferry.llm.shipping import prepare_workers

FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 2 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to a new folder and return the index.

    Identical payloads are deduplicated: the page with the highest ID becomes a response record and the
    others become revisit records. Rows tied for that ID are all responses. A null ``html`` is treated as
    an empty payload, a null ``url`` is replaced by a URN built from the ID, and a null ``page_id`` sorts
    lowest. Payloads are never truncated, and empty input produces an empty index.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``. Other columns are ignored.
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
        captured_at: Capture timestamp for all records. Defaults to the current time.
        file_bytes: Size at which a task rolls over to a new file.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        utf8("html").alias("text"),
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("text", 256)))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchSpace(spark) as scratch:
        duplicate_payloads = scratch.table(
            rows.where(F.length("text") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        records = rows.join(
            broadcast_table_if_small(duplicate_payloads), "content", "left"
        ).selectExpr(
            "page_id",
            "url",
            "text",
            "if(page_id <=> original, NULL, original) AS refers_to",
        )
        write_partition = partial(
            _write, uri=_records_uri(spark, folder), date=date, file_bytes=file_bytes
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``file``, ``offset``, ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame, folder: str, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the record for each row of ``index_df``, a subset of the index. A corrupt record fails the job.

    Args:
        max_gap_bytes: Maximum gap between records that are coalesced into one read.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``refers_to`` (the
        response's page ID, for revisits) and ``payload`` (for responses), as stored in the archives.
    """
    spark = index_df.sparkSession
    prepare_workers(spark)
    # The index is much smaller than the data it references, so Spark must not coalesce its partitions by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_partition = partial(
        _read, uri=_records_uri(spark, folder), max_gap=max_gap_bytes
    )
    return (
        index_df.select("file", "offset", "length", "payload_digest")
        .repartition(num_partitions, "file", F.expr(f"offset DIV {MAX_READ_BYTES}"))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def coalesce_reads(
    entries: Iterable[dict], max_gap: int, max_bytes: int = MAX_READ_BYTES
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so that each group needs a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for Arrow, which doesn't support the ``s3a`` and ``s3n`` schemes."""
    return re.sub("^s3[an]://", "s3://", hadoop_uri)


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _records_uri(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, "records")
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return to_arrow_uri(fs.makeQualified(path).toUri().toASCIIString())


def _write(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    chunks = iter_chunks(batches, min(file_bytes, 1 << 20))
    for first_chunk in chunks:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None
        ) as archive:
            for chunk in chain([first_chunk], chunks):
                entries, members = [], []
                for entry, member in (
                    _encode_page(date, **page) for page in chunk.to_pylist()
                ):
                    entries.append(
                        entry
                        | {"file": file_name, "offset": offset, "length": len(member)}
                    )
                    members.append(member)
                    offset += len(member)
                archive.write(b"".join(members))
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                if offset >= file_bytes:
                    break


def _encode_page(
    date: str, page_id: int | None, url: str | None, text: bytes, refers_to: int | None
) -> tuple[dict, bytes]:
    """Return a page's index entry and encoded WARC record."""
    uri = warc_records.target_uri(page_id, url)
    digest = warc_records.payload_digest(text)
    record_type = "response" if refers_to is None else "revisit"
    entry = {
        "page_id": page_id,
        "url": uri,
        "record_type": record_type,
        "payload_digest": digest,
    }
    return entry, warc_records.encode(page_id, uri, date, text, digest, refers_to)


def _read(
    batches: Iterator[pa.RecordBatch], uri: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for file_name, entries in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("file")
    ):
        with fs.open_input_file(f"{folder}/{file_name}") as archive:
            for group in coalesce_reads(entries, max_gap):
                start = group[0]["offset"]
                data = archive.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    warc_records.decode(
                        data[entry["offset"] - start : _end_offset(entry) - start],
                        entry["payload_digest"],
                    )
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
