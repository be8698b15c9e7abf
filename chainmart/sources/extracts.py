"""Read the raw extracts with their declared all-string schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from chainmart.operators.stacking import union_by_name
from chainmart.session import run_concurrently
from chainmart.sources.files import Folder
from chainmart.sources.schemas import (
    EXTRACTS,
    PARTNER_SOURCES,
    PARTNERS,
    SOURCES,
    build_string_schema,
)
from chainmart.sources.warehouse import RAW, Warehouse

# Reader options per format, in order of preference. In CSV, \N or an unquoted empty field is null and "" is an empty
# string. Multiline CSV files aren't splittable, so a large extract should be delivered as many files.
FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\\N",
    },
}

_COLUMNS = {**EXTRACTS, **SOURCES}

# Default value that Spark reads instead of null for a column missing from a file. U+FFFF never occurs in real data.
_MISSING_SENTINEL = "\uffffabsent"

# Cache of the string columns in single-file extracts, keyed by the `Folder.describe` fingerprint.
_KNOWN_FILES: dict[str, set[str]] = {}


class MissingSourceError(LookupError):
    """Raised when a declared extract or one of its string columns is missing."""


class Extracts:
    """Reader for the raw tables at `path`.

    The path is either a directory with one file or subdirectory per extract, e.g. ``sales_orders_raw.parquet``, or a
    warehouse with a loaded raw layer. Partners may be combined in ``partners_raw`` or split into their four sources.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._text_columns: dict[str, set[str]] = {}

    def read(self, name: str) -> DataFrame:
        """Read the declared columns of an extract or partner source as strings, ignoring any extra columns.

        Raises `MissingSourceError` if a declared column is missing, since Spark would otherwise read it as null.
        """
        if name == PARTNERS and not self._locate(name):
            return union_by_name(
                _to_partners_schema(self.read(source), source)
                for source in PARTNER_SOURCES
            ).select(*EXTRACTS[name])
        if error_message := self._problem_with(name):
            raise MissingSourceError(error_message)
        df = self._load(self._holder_of(name), declared=True)
        return df if self._holder_of(name) == name else _select_partner_source(df, name)

    def verify(self, sources: Iterable[str]) -> None:
        """Validate the sources, raising a single `MissingSourceError` that lists all missing extracts and columns."""
        error_messages = run_concurrently(
            self._spark, self._problem_with, dict.fromkeys(sources)
        )
        if any(error_messages):
            raise MissingSourceError(
                " ".join(dict.fromkeys(filter(None, error_messages)))
            )

    def missing_columns(self, source: str) -> list[str]:
        """Return a source's missing string columns in schema order. All are missing if its extract is unreadable."""
        try:
            return self._absent(source, self._delivered(self._holder_of(source)))
        except MissingSourceError:
            return self._absent(source, set())

    def fingerprint(self, source: str) -> str:
        """Return a fingerprint, based only on file metadata, that changes when the source is redelivered."""
        return self._folder.describe(self._locate(self._holder_of(source)))

    def _holder_of(self, name: str) -> str:
        return PARTNERS if name in PARTNER_SOURCES and self._locate(PARTNERS) else name

    def _locate(self, name: str) -> str | None:
        candidate_paths = [
            *[f"{name}.{file_format}" for file_format in FORMATS],
            f"{RAW}/{name}",
        ]
        return next(filter(self._folder.contains, candidate_paths), None)

    def _load(self, name: str, *, declared: bool) -> DataFrame:
        """Load an extract with its declared schema, or with its actual schema if `declared` is false."""
        relative_path = self._locate(name)
        if relative_path is None:
            message_suffix = (
                f", and neither is {PARTNERS}" if name in PARTNER_SOURCES else ""
            )
            raise MissingSourceError(
                f"Extract {name} is not in {self.path}{message_suffix}."
            )
        file_format = relative_path.rpartition(".")[2]
        if file_format not in FORMATS:
            return Warehouse(self._spark, self._folder.path).table(RAW, name).read()

        reader = self._spark.read.format(file_format).options(**FORMATS[file_format])
        path = f"{self.path}/{relative_path}"
        if not declared:
            return reader.load(path)
        if file_format == "csv":
            # An explicit CSV schema is matched by position. Use the header to resolve string columns by name.
            return reader.load(path).select(*_COLUMNS[name])
        if self._folder.is_file(relative_path):
            return reader.schema(build_string_schema(_COLUMNS[name])).load(path)
        return _load_many_files(reader, name, path)

    def _delivered(self, name: str) -> set[str]:
        """Return the string columns in an extract's actual schema."""
        relative_path = self._locate(name)
        if relative_path and self._folder.is_file(relative_path):
            cache = _KNOWN_FILES
            key = self._folder.describe(relative_path)
        else:
            cache, key = self._text_columns, name
        if key not in cache:
            try:
                cache[key] = _text_columns(self._load(name, declared=False))
            except AnalysisException as error:
                raise MissingSourceError(
                    f"Extract {name} can't be read: {error}"
                ) from None
        return cache[key]

    def _absent(self, source: str, actual_columns: set[str]) -> list[str]:
        extract = self._holder_of(source)
        required = (
            _COLUMNS[source]
            if extract == source
            else ["partner_type", *_partner_column_mapping(source).values()]
        )
        return [
            column
            for column in _COLUMNS[extract]
            if column in required and column not in actual_columns
        ]

    def _problem_with(self, source: str) -> str | None:
        extract = self._holder_of(source)
        try:
            return _missing_columns_message(
                extract, self._absent(source, self._delivered(extract))
            )
        except MissingSourceError as error:
            return str(error)


def _load_many_files(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    """Load a multi-file extract. Only one file is validated up front; a column missing elsewhere fails at read time."""
    default_metadata = {"EXISTS_DEFAULT": f"'{_MISSING_SENTINEL}'"}
    fields = [
        StructField(column, StringType(), metadata=default_metadata)
        for column in _COLUMNS[name]
    ]
    return (
        reader.schema(StructType(fields))
        .load(path)
        .selectExpr(
            *[
                f"if({column} = '{_MISSING_SENTINEL}', raise_error('{_missing_columns_message(name, [column])}'), {column}) AS {column}"
                for column in _COLUMNS[name]
            ]
        )
    )


def _text_columns(df: DataFrame) -> set[str]:
    return {column.lower() for column, dtype in df.dtypes if dtype == "string"}


def _missing_columns_message(name: str, columns: list[str]) -> str | None:
    return (
        f"Extract {name} lacks the text columns {', '.join(columns)}."
        if columns
        else None
    )


def _partner_column_mapping(source: str) -> dict[str, str]:
    """Map each column of a partner source to its name in ``partners_raw``."""
    partner_type, columns = PARTNER_SOURCES[source]
    renames = {
        f"{partner_type}_id": "partner_id",
        f"{partner_type}_name": "partner_name",
        "supplier_region": "region",
    }
    return {column: renames.get(column, column) for column in columns}


def _select_partner_source(partners_df: DataFrame, source: str) -> DataFrame:
    source_df = partners_df.filter(col("partner_type") == PARTNER_SOURCES[source][0])
    return source_df.selectExpr(
        *[
            f"{column} AS {alias}"
            for alias, column in _partner_column_mapping(source).items()
        ]
    )


def _to_partners_schema(df: DataFrame, source: str) -> DataFrame:
    return df.withColumnsRenamed(_partner_column_mapping(source)).withColumn(
        "partner_type", lit(PARTNER_SOURCES[source][0])
    )


def stream_extract(
    spark: SparkSession, name: str, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an extract's Parquet files as they arrive in `landing_dir` or its subdirectories.

    Raises `MissingSourceError` if the latest file present at startup is missing a column. Any other file with a
    missing column fails the stream when it is read.
    """
    files_df = spark.read.load(landing_dir, "binaryFile", recursiveFileLookup=True)
    for (latest_path,) in (
        files_df.orderBy(desc("modificationTime")).select("path").take(1)
    ):
        actual_columns = _text_columns(spark.read.parquet(latest_path))
        if error_message := _missing_columns_message(
            name, [column for column in EXTRACTS[name] if column not in actual_columns]
        ):
            raise MissingSourceError(error_message)
    reader = spark.readStream.format("parquet").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_many_files(reader, name, landing_dir)
