"""Read and write delimited files, with delimiter detection and schema inference on read."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.cluster import run_concurrently
from tabsmith.errors import UnreadableInputError
from tabsmith.functions.fields import DELIMITERS, count_fields
from tabsmith.functions.parsing import resolve_type_flags, infer_type_flag
from tabsmith.functions.sql import aggregate, is_in, literal, quoted, update_columns
from tabsmith.sources.tables import stage_to_parquet, write_table

# Field values that are read as null unless the caller provides its own list.
MISSING_TOKENS = (
    "",
    " ",
    "-",
    "?",
    "N/A",
    "N/a",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "Null",
    "null",
    "NaN",
    "Nan",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "none",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a quoted field left unclosed at the end of the line, but not a mid-field quote (inch mark).
_OPEN_QUOTE = r'(?:^|[,;\t]) *"(?:[^"]++|"")*+\z'
_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")
_SPARK_TYPES = {"boolean": "BOOLEAN", "integer": "BIGINT", "float": "DOUBLE"}


def read_delimited(
    spark: SparkSession, path: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read a delimited file, or a directory of files with the same header, and infer its schema.

    Uses the first candidate delimiter that splits the header and yields no line with more fields than
    the header. Missing tokens are replaced with null before types are inferred from all rows, so they
    never cause a numeric column to be read as strings. Blank lines and all-null rows are dropped.
    """
    raw_df = _read_raw_fields(spark, path)
    columns = [quoted(name) for name in raw_df.columns]
    cleaned_df = raw_df.selectExpr(
        *(
            f"IF({is_in(name, ['', *missing_tokens])}, NULL, {name}) AS {name}"
            for name in columns
        )
    )
    casts = {
        name: f"try_cast({quoted(name)} AS {dtype})"
        for name, dtype in _infer_types(cleaned_df).items()
    }
    return update_columns(
        cleaned_df.filter(f"coalesce({', '.join(columns)}) IS NOT NULL"), casts
    )


def load_delimited(
    spark: SparkSession,
    path: str,
    root: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Ingest delimited files into a Parquet table under ``root``, so later scans skip text parsing."""
    return write_table(read_delimited(spark, path, missing_tokens), root)


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write files with a header for :func:`read_delimited`, keeping leading and trailing whitespace."""
    df.write.csv(
        path,
        sep=delimiter,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_raw_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings.

    Spark cannot split a file across tasks in multiline mode, so that mode is used only for files with
    multiline records. Those files are staged to Parquet so that they are parsed only once.
    """
    lines_df = spark.read.text(path)
    delimiter, multiline_uris = _detect_layout(lines_df)

    def read_csv(uris: set[str], multiline: bool) -> DataFrame:
        paths = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri)) for uri in sorted(uris)
        ]
        return spark.read.csv(
            paths, sep=delimiter, header=True, escape='"', multiLine=multiline
        )

    multiline_paths = {urlsplit(uri).path for uri in multiline_uris}
    splittable_uris = {
        uri
        for uri in lines_df.inputFiles()
        if urlsplit(uri).path not in multiline_paths
    }
    dfs = [read_csv(splittable_uris, multiline=False)] if splittable_uris else []
    dfs += (
        [stage_to_parquet(read_csv(multiline_uris, multiline=True), "delimited")]
        if multiline_uris
        else []
    )
    return reduce(DataFrame.union, (df for df in dfs if df.columns))


def _detect_layout(lines_df: DataFrame) -> tuple[str, set[str]]:
    """Return the delimiter and the URIs of multiline files, which skip the field count check."""
    non_empty_df = lines_df.filter("value != ''")
    count_exprs = [count_fields("value", delimiter) for delimiter in DELIMITERS]
    quote_count = """octet_length(value) - octet_length(replace(value, '"', ''))"""
    has_unclosed_quote = (
        f"({quote_count}) & 1 = 1 AND value RLIKE {literal(_OPEN_QUOTE)}"
    )
    file_stats_df = aggregate(
        non_empty_df.selectExpr("_metadata.file_path AS file", "value"),
        ["file"],
        spans=f"bool_or({has_unclosed_quote})",
        widest=f"array({', '.join(f'max({expr})' for expr in count_exprs)})",
    )
    summary_df = file_stats_df.selectExpr(
        "collect_list(IF(spans, file, NULL))",
        *(f"max(IF(spans, 0, widest[{index}]))" for index in range(len(DELIMITERS))),
    )
    header_counts, (multiline_uris, *max_counts) = run_concurrently(
        non_empty_df.selectExpr(*count_exprs).first, summary_df.first
    )
    for delimiter, header_count, max_count in zip(
        DELIMITERS, header_counts or (), max_counts
    ):
        if header_count > 1 and max_count <= header_count:
            return delimiter, set(multiline_uris)
    raise UnreadableInputError(
        f"none of the delimiters {DELIMITERS} splits the lines into the header's columns"
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the Spark type of each column, omitting columns that remain strings."""
    cells_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, df.columns))})) AS (position, text)"
    )
    flags_df = cells_df.groupBy("position").agg(
        F.expr(f"bit_or({infer_type_flag('text')}) AS kinds")
    )
    inferred_types = flags_df.selectExpr(
        "position", resolve_type_flags("kinds")
    ).collect()
    return {
        df.columns[position]: _SPARK_TYPES[type_name]
        for position, type_name in inferred_types
        if type_name in _SPARK_TYPES
    }
