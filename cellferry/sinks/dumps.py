"""Export a full table as quoted, delimited records in a legacy encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from cellferry.functions.codepages import (
    QUOTE,
    SIMPLIFIED_CHINESE,
    check_dump_delimiter,
    with_transcoded,
)
from cellferry.functions.literals import quote_identifier
from cellferry.functions.printing import (
    FORMAT_PATTERNS,
    format_columns_sql,
    get_type_category,
)
from cellferry.runtime import session_settings
from cellferry.settings.batches import folder_name
from cellferry.sinks.quarantine import quarantine
from cellferry.workspace import Workspace

# Records may contain line breaks, so dump files are not splittable. This limit keeps each file small.
RECORDS_PER_FILE = 50_000

# Write both output partitions without a sort, and keep generated code for wide tables small enough to JIT-compile.
_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def format_dump_record(schema: StructType, delimiter: str = ",") -> Column:
    """Format a row as a delimited record, quoting non-numeric values and writing nulls as unquoted empty fields."""

    def format_field_sql(field_sql: str, data_type: DataType) -> str:
        if get_type_category(data_type) not in FORMAT_PATTERNS:
            field_sql = f"replace({field_sql}, '{QUOTE}', '{2 * QUOTE}')"
        if not isinstance(data_type, NumericType):
            field_sql = f"concat('{QUOTE}', {field_sql}, '{QUOTE}')"
        return f"coalesce({field_sql}, '')"

    field_exprs = map(
        format_field_sql,
        format_columns_sql(schema.fields),
        (field.dataType for field in schema),
    )
    return F.concat_ws(delimiter, F.expr(f"array({', '.join(field_exprs)})"))


def dump_folder(table: str) -> str:
    """Return the dump folder for a table."""
    return f"dumps/{folder_name(table)}"


def export_encoded(
    df: DataFrame,
    workspace: Workspace,
    table: str,
    encoding: str = SIMPLIFIED_CHINESE,
    delimiter: str = ",",
) -> str:
    """Overwrite ``dumps/<table>`` with the rows of ``df``, in a single scan with no header or shuffle.

    ``encoding`` can be any ASCII-compatible code page. Rows with unmappable characters are
    quarantined in full, because the encoder would silently substitute a question mark.
    """
    check_dump_delimiter(delimiter)
    spark = workspace.spark
    table_folder = folder_name(table)
    text = F.col("_text")
    formatted_df = df.withColumn("_text", format_dump_record(df.schema, delimiter))
    encoded_df = with_transcoded(formatted_df, _bytes=F.encode(text, encoding))
    validated_df = with_transcoded(
        encoded_df, _fits=F.decode("_bytes", encoding) == text
    )
    # The cast preserves the bytes, and the text writer doesn't validate them. Unmappable rows are written as JSON.
    row_json = F.to_json(
        F.struct(*map(quote_identifier, df.columns)), _LOSSLESS_JSON_OPTIONS
    )
    line = F.when(F.col("_fits"), F.col("_bytes").cast("string")).otherwise(row_json)
    lines_df = validated_df.select(F.col("_fits").alias("fits"), line.alias("line"))

    def write(path: str) -> None:
        with session_settings(spark, _WRITE_SETTINGS):
            lines_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy(
                "fits"
            ).text(path)
        unmappable_paths = [
            entry.path
            for entry in workspace.entries(path)
            if entry.name == "fits=false"
        ]
        unmappable_df = spark.read.options(**_LOSSLESS_JSON_OPTIONS).json(
            unmappable_paths, df.schema, mode="FAILFAST"
        )
        quarantine(unmappable_df, workspace, f"unmappable_rows/{table_folder}")

    return workspace.replace(dump_folder(table), write, subfolder="fits=true")
