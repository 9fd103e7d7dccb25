"""Read legacy-encoded dumps of quoted, delimited records, distinguishing nulls from empty strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.functions.codepages import (
    QUOTE,
    REPLACEMENT_CHARACTER,
    SIMPLIFIED_CHINESE,
    check_dump_delimiter,
    leading_fields,
    split_records,
    unquote_field,
    with_transcoded,
)
from cellferry.functions.evaluation import evaluate_once

# Latin-1 maps bytes to characters one-to-one, so files in any ASCII-compatible code page
# can be split into records before they are decoded.
_RAW_BYTES_ENCODING = "ISO-8859-1"


def read_dump_records(
    spark: SparkSession, path: str, delimiter: str = ","
) -> DataFrame:
    """Split dump files into records, each with a ``record_id`` (file and position) and its unmodified ``raw_bytes``.

    Quoted line breaks can only be identified by parsing from the start of a file, so tasks read
    whole files and each file must fit in a task's memory.
    """
    check_dump_delimiter(delimiter)
    files_df = spark.read.format("binaryFile").load(path)
    records_df = files_df.select(
        "path",
        F.posexplode(
            split_records(F.decode("content", _RAW_BYTES_ENCODING), delimiter)
        ),
    )
    return records_df.select(
        F.struct("path", "pos").alias("record_id"),
        F.encode("col", _RAW_BYTES_ENCODING).alias("raw_bytes"),
    )


def read_dump(
    spark: SparkSession,
    path: str,
    width: int,
    encoding: str = SIMPLIFIED_CHINESE,
    delimiter: str = ",",
) -> DataFrame:
    """Read a dump of ``width`` columns with :func:`read_dump_records` and parse it with :func:`parse_dump_records`."""
    return parse_dump_records(
        read_dump_records(spark, path, delimiter), width, encoding, delimiter
    )


def parse_dump_records(
    records: DataFrame,
    width: int,
    encoding: str = SIMPLIFIED_CHINESE,
    delimiter: str = ",",
) -> DataFrame:
    """Strictly parse each row's ``raw_bytes``, adding ``row_key``, ``fields`` and ``reason``.

    ``reason`` is null for a valid record, and otherwise ``invalid_bytes``, ``bad_quoting``,
    ``empty_key``, ``too_few`` or ``too_many``. A permissive CSV parser would silently accept such records.
    """
    check_dump_delimiter(delimiter)
    text = F.col("_text")
    raw_fields = F.col("_written")
    decoded_df = with_transcoded(records, _text=F.decode("raw_bytes", encoding))
    split_df = decoded_df.withColumn(
        "_written", evaluate_once(leading_fields(text, delimiter))
    )
    reason = (
        F.when(text.contains(REPLACEMENT_CHARACTER), "invalid_bytes")
        .when(F.array_join(raw_fields, delimiter) != text, "bad_quoting")
        .when(F.get(raw_fields, 0).isin("", 2 * QUOTE), "empty_key")
        .when(F.size(raw_fields) < width, "too_few")
        .when(F.size(raw_fields) > width, "too_many")
    )
    parsed_columns = {
        "row_key": unquote_field(F.get(raw_fields, 0)),
        "fields": F.transform(raw_fields, unquote_field),
    }
    return split_df.withColumns({**parsed_columns, "reason": reason}).drop(
        "_text", "_written"
    )
