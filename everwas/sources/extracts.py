"""Read and write extracts, the change files delivered by a source system as delimited text, Parquet or ORC.

An extract is named `<table>/<environment>/<yyyyMMddTHHmmss>_<number>.<suffix>` under a root folder,
and its lineage is derived from that name. It is either a single file at that path or, if written by Spark,
a folder `extract=_<name>` of part files, with the name URL-encoded and `~` in place of `%`. Archived
lines that cannot round-trip through such files are restored as JSON in the folder `extract=escaped`.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from everwas import columns as c
from everwas.functions.text import get_type_pattern
from everwas.functions.values import any_null
from everwas.plans.sizes import is_small
from everwas.sources import files
from everwas.spec import HistorySpec

PATH_COLUMN = "file_path"
LINE_COLUMN = "line_text"
REASON_COLUMN = "reason"

_PARTS_FOLDER = "extract=_"
_ESCAPED_FOLDER = "extract=escaped"
_MAX_FOLDER_NAME_LENGTH = 200
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class ExtractFormat:
    """Schema and file format of a table's extracts. Text fields are not quoted, escaped or trimmed; empty means null.

    Attributes:
        spec: The table spec. Its primary key and change token are required on every line.
        fields: The schema as a DDL string in field order, e.g. "id bigint, name string".
        source_system: Source system name added to every landing row.
        extract_job: Extract job name added to every landing row.
        delimiter: The field delimiter. A line starting with the first field's name and the delimiter is a header.
        suffix: The file extension, which determines the format: `txt`, `parquet` or `orc`.
        line_end: The line separator. If unset, LF, CR and CRLF are all accepted.
    """

    spec: HistorySpec
    fields: str
    source_system: str
    extract_job: str
    delimiter: str = "|"
    suffix: str = "txt"
    line_end: str | None = None

    def __post_init__(self):
        if len(self.delimiter) != 1:
            raise ValueError("the delimiter must be one character")
        if self.suffix not in ("txt", "parquet", "orc"):
            raise ValueError(f"extracts cannot be read from .{self.suffix} files")

    @property
    def is_text(self) -> bool:
        return self.suffix == "txt"

    @property
    def required(self) -> list[str]:
        return [*self.spec.primary_key, self.spec.token]


def read_extracts(
    spark: SparkSession, root: str, form: ExtractFormat, streaming: bool = False
) -> DataFrame:
    """Read all extracts under `root` as `file_path` (the extract name) plus either `line_text` or the typed fields.

    Names starting with a dot or underscore are skipped as writer-internal files, except for environment folders.
    """
    reader = files.create_recursive_reader(spark, streaming)
    path_glob = f"{files.escape_glob(root.rstrip('/'))}{{,/{files.escape_glob(form.spec.table)}/[._]*}}"
    if form.is_text:
        raw_df = reader.schema(f"{LINE_COLUMN} string").text(
            path_glob, lineSep=form.line_end
        )
    else:
        # Partially written binary files are unreadable, so skip files until they have their final extension.
        raw_df = (
            reader.schema(form.fields)
            .option("pathGlobFilter", f"*.{form.suffix}")
            .load(path_glob, form.suffix)
        )
    file_uri = F.col("_metadata.file_path")
    parent_folder = F.substring_index(F.substring_index(file_uri, "/", -2), "/", 1)
    decoded_folder = F.url_decode(F.replace(parent_folder, F.lit("~"), F.lit("%")))
    decoded_path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    root_prefix = files.qualify_path(spark, root).rstrip("/") + "/"
    extract_name = F.when(
        parent_folder.startswith(_PARTS_FOLDER),
        F.substr(decoded_folder, F.lit(len(_PARTS_FOLDER) + 1)),
    )
    extract_name = extract_name.otherwise(
        F.substr(decoded_path, F.lit(len(root_prefix) + 1))
    )
    if not form.is_text:
        return raw_df.select(extract_name.alias(PATH_COLUMN), "*")

    json_record = F.from_json(
        LINE_COLUMN, f"{PATH_COLUMN} string, {LINE_COLUMN} string"
    )
    # A file with the wrong line separator is read as one line. Split off the header so the data is not dropped with it.
    lines = (
        F.when(parent_folder == _ESCAPED_FOLDER, F.array(json_record[LINE_COLUMN]))
        .when(_is_header(form), F.split(LINE_COLUMN, r"\r\n?+(?!\z)|\n", 2))
        .otherwise(F.array(LINE_COLUMN))
    )
    path = F.when(parent_folder == _ESCAPED_FOLDER, json_record[PATH_COLUMN]).otherwise(
        extract_name
    )
    return raw_df.select(path.alias(PATH_COLUMN), lines.alias(LINE_COLUMN)).withColumn(
        LINE_COLUMN, F.explode_outer(LINE_COLUMN)
    )


def write_lines(
    lines: DataFrame, root: str, form: ExtractFormat, within: Sequence[str] = ()
) -> None:
    """Restore archived lines to a new folder as text extracts, each with one or more part files.

    `within` lists additional partition columns, whose folders are placed above the extract folders.
    """
    partition_value = F.concat(
        F.lit("_"), F.replace(F.url_encode(PATH_COLUMN), F.lit("%"), F.lit("~"))
    )
    # Readers strip a leading byte order mark from a file, and any line may end up first in a part file.
    unsafe_pattern = rf"\A{_BYTE_ORDER_MARK}|[\r\n{re.escape(form.line_end or '')}]"
    is_plain_text = (F.length(partition_value) <= _MAX_FOLDER_NAME_LENGTH) & ~F.col(
        LINE_COLUMN
    ).rlike(unsafe_pattern)
    encoded_df = lines.select(
        *within,
        F.when(is_plain_text, partition_value)
        .otherwise(_ESCAPED_FOLDER.partition("=")[2])
        .alias("extract"),
        F.when(is_plain_text, F.col(LINE_COLUMN))
        .otherwise(F.to_json(F.struct(PATH_COLUMN, LINE_COLUMN)))
        .alias(LINE_COLUMN),
    )
    output_df = (
        encoded_df if is_small(encoded_df) else encoded_df.hint("rebalance", "extract")
    )
    output_df.write.partitionBy(*within, "extract").text(root, lineSep=form.line_end)


def to_landing(
    raw_df: DataFrame, form: ExtractFormat, extract_run: str
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `read_extracts` into valid landing rows and rejected rows. Headers are dropped.

    Each rejected row has its `line_text` (JSON for typed rows) and the first `reason` that applies:
    `bad_path` (e.g. an incomplete `.tmp` file), `field_count`, `missing_value` (no key or change token) or
    `bad_value`.
    """
    fields = StructType.fromDDL(form.fields)
    lineage = _build_lineage_columns(form, extract_run)
    parsed_df = (_parse_lines if form.is_text else _validate_typed_rows)(
        raw_df, form, fields, lineage
    )
    reject_reason = F.when(F.isnull(c.FILE_TIME), "bad_path").otherwise(F.col("_fault"))
    # The generator blocks predicate pushdown, which would reparse the line for every term of the filter.
    classified_df = parsed_df.withColumn(
        "_reason", F.explode_outer(F.array(reject_reason))
    )
    valid_df = classified_df.filter("_reason IS NULL").select(
        *fields.names, *c.LINEAGE_COLUMNS, c.EXTRACT_RUN
    )
    rejected_df = classified_df.filter("_reason IS NOT NULL").select(
        c.FILE_NAME, "_line", "_reason", c.EXTRACT_RUN
    )
    return valid_df, rejected_df.toDF(
        PATH_COLUMN, LINE_COLUMN, REASON_COLUMN, c.EXTRACT_RUN
    )


def _is_header(form: ExtractFormat) -> Column:
    return F.col(LINE_COLUMN).startswith(
        StructType.fromDDL(form.fields)[0].name + form.delimiter
    )


def _parse_lines(
    lines: DataFrame, form: ExtractFormat, fields: StructType, lineage: list[Column]
) -> DataFrame:
    raw_columns = {name: f"_text_{index}" for index, name in enumerate(fields.names)}
    delimiter = re.escape(form.delimiter)
    field_patterns = [
        (
            f"[^{delimiter}]*"
            if isinstance(field.dataType, StringType)
            else f"(?:{get_type_pattern(field.dataType)})?"
        )
        for field in fields
    ]
    is_malformed = ~F.col("_line").rlike(rf"\A{delimiter.join(field_patterns)}\z")
    cast_failed = F.expr(
        " OR ".join(
            f"{raw_col} IS NOT NULL AND `{name}` IS NULL"
            for name, raw_col in raw_columns.items()
        )
    )
    reject_reason = (
        F.when(F.size("_fields") != len(fields), "field_count")
        .when(any_null(raw_columns[name] for name in form.required), "missing_value")
        .when(is_malformed | cast_failed, "bad_value")
    )
    return (
        lines.filter(~_is_header(form))
        .select(
            *lineage,
            F.col(LINE_COLUMN).alias("_line"),
            F.split(LINE_COLUMN, delimiter).alias("_fields"),
        )
        .selectExpr(
            "*",
            *[
                f"nullif(get(_fields, {index}), '') AS {raw_col}"
                for index, raw_col in enumerate(raw_columns.values())
            ],
        )
        .withColumns(
            {
                field.name: F.col(raw_columns[field.name]).try_cast(field.dataType)
                for field in fields
            }
        )
        .withColumn("_fault", reject_reason)
    )


def _validate_typed_rows(
    rows: DataFrame, form: ExtractFormat, fields: StructType, lineage: list[Column]
) -> DataFrame:
    row_json = F.to_json(F.struct(*fields.names))
    reject_reason = F.when(any_null(form.required), "missing_value")
    return rows.select(
        *fields.names, *lineage, row_json.alias("_line"), reject_reason.alias("_fault")
    )


def _build_lineage_columns(form: ExtractFormat, extract_run: str) -> list[Column]:
    """Build the lineage columns from the extract name. The file timestamp is null if the name is malformed."""
    pattern = rf"\A{re.escape(form.spec.table)}/[^/]+/((?!0000)[0-9]{{8}}T[0-9]{{6}})_[0-9]+\.{form.suffix}\z"
    timestamp_str = F.regexp_replace(
        F.regexp_extract(PATH_COLUMN, pattern, 1),
        "(....)(..)(..)T(..)(..)",
        "$1-$2-$3 $4:$5:",
    )
    return [
        F.col(PATH_COLUMN).alias(c.FILE_NAME),
        timestamp_str.try_cast("timestamp_ntz").alias(c.FILE_TIME),
        F.substring_index(F.substring_index(PATH_COLUMN, "/", 2), "/", -1).alias(
            c.ENVIRONMENT
        ),
        F.lit(form.source_system).alias(c.SOURCE_SYSTEM),
        F.lit(form.spec.table).alias(c.SOURCE_TABLE),
        F.lit(form.extract_job).alias(c.EXTRACT_JOB),
        F.lit(extract_run).alias(c.EXTRACT_RUN),
    ]
