"""List Parquet files and read datasets with schema drift."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions.columns import named
from quayside.operators.fields import INFERRED, EMPTY_COLUMN_TYPE
from quayside.session import run_concurrently

# Within each chain, Spark's Parquet reader can losslessly widen a type to any later one.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)


class SchemaConflictError(ValueError):
    """Raised when files store the same column with incompatible types."""


def list_files(spark: SparkSession, *roots: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of every file under ``roots``.

    Names that start with a dot or an underscore are skipped, and no file is opened.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(roots))
    )
    return files_df.select(
        col("_metadata.file_path").alias("path"), col("length").alias("size")
    )


def read_stored_schemas(spark: SparkSession, *roots: str) -> dict[str, StructType]:
    """Return the schema of each write under ``roots``, keyed by write ID and ordered by path.

    Files from the same Spark write share an ID in their names, so only one footer per write is read.
    It is read through Spark, so the session's storage settings apply.
    """

    def read_schema(path: str) -> StructType:
        return spark.read.parquet(unquote(path)).schema

    first_files_df = (
        list_files(spark, *roots)
        .groupBy(_extract_write_id("path").alias("write"))
        .agg(F.min("path").alias("path"))
    )
    writes = sorted(first_files_df.collect(), key=lambda row: row.path)
    schemas = run_concurrently(
        spark, [partial(read_schema, row.path) for row in writes]
    )
    return {row.write: schema for row, schema in zip(writes, schemas, strict=True)}


def read_merged(
    read_fn: Callable[[StructType], DataFrame], schemas: Mapping[str, StructType]
) -> DataFrame:
    """Read a dataset with ``read_fn``, merging the schemas returned by :func:`read_stored_schemas`.

    Spark's built-in schema merging does not widen numeric types. Here the Parquet reader widens the
    types it supports, and writes with other types are read separately and cast.
    """
    merged_schema = merge_schemas(schemas.values())
    write_ids_by_types = defaultdict(list)
    for write_id, schema in schemas.items():
        stored_types = {field.name.lower(): field.dataType for field in schema}
        write_ids_by_types[
            tuple(
                _resolve_read_type(stored_types.get(field.name.lower()), field.dataType)
                for field in merged_schema
            )
        ].append(write_id)
    dfs = []
    for read_types, write_ids in write_ids_by_types.items():
        type_overrides = {
            field.name: dtype
            for field, dtype in zip(merged_schema, read_types, strict=True)
            if dtype != field.dataType
        }
        fields = [
            StructField(
                field.name,
                type_overrides.get(field.name, field.dataType),
                True,
                field.metadata,
            )
            for field in merged_schema
        ]
        df = read_fn(StructType(fields))
        if len(write_ids) < len(schemas):
            df = df.filter(_extract_write_id("_metadata.file_path").isin(write_ids))
        casts = {
            name: named(name)
            .cast(merged_schema[name].dataType)
            .alias(name, metadata=merged_schema[name].metadata)
            for name in type_overrides
        }
        dfs.append(
            df.select([casts.get(name, named(name)) for name in df.columns])
            if casts
            else df
        )
    return reduce(DataFrame.union, dfs) if dfs else read_fn(merged_schema)


def merge_schemas(schemas: Iterable[StructType], prefix: str = "") -> StructType:
    """Merge schemas by case-insensitive column name, using the wider type where they differ.

    A column whose type was inferred per delivery gets the type that would be inferred across all deliveries.
    """
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            fields[field.name.lower()] = _merge_fields(
                prefix, fields.get(field.name.lower(), field), field
            )
    return StructType(list(fields.values()))


def _merge_fields(prefix: str, left: StructField, right: StructField) -> StructField:
    inferred_fields = [field for field in (left, right) if INFERRED in field.metadata]
    types = {
        field.dataType
        for field in (left, right)
        if field not in inferred_fields or field.dataType != EMPTY_COLUMN_TYPE
    }
    if len(types) < 2:
        merged_type = types.pop() if types else EMPTY_COLUMN_TYPE
    elif inferred_fields and all(isinstance(dtype, AtomicType) for dtype in types):
        all_numeric = all(isinstance(dtype, NumericType) for dtype in types)
        merged_type = _widen_within_chain(*types) or (
            DoubleType() if all_numeric else StringType()
        )
    else:
        merged_type = _get_wider_type(prefix + left.name, left.dataType, right.dataType)
    return StructField(left.name, merged_type, True, left.metadata | right.metadata)


def _resolve_read_type(stored: DataType | None, target: DataType) -> DataType:
    """Return ``target`` if the reader can widen the stored column to it, otherwise the stored type."""
    return (
        target
        if stored is None
        or type(stored) is type(target)
        or _widen_within_chain(stored, target)
        else stored
    )


def _get_wider_type(column: str, left: DataType, right: DataType) -> DataType:
    if left == right:
        return left
    if isinstance(left, StructType) and isinstance(right, StructType):
        return merge_schemas([left, right], f"{column}.")
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(_get_wider_type(column, left.elementType, right.elementType))
    if isinstance(left, DecimalType) and isinstance(right, DecimalType):
        scale = max(left.scale, right.scale)
        precision = (
            max(left.precision - left.scale, right.precision - right.scale) + scale
        )
        if precision <= 38:
            return DecimalType(precision, scale)
    if wider_type := _widen_within_chain(left, right):
        return wider_type
    raise SchemaConflictError(
        f"column '{column}' is stored as both {left.simpleString()} and {right.simpleString()}"
    )


def _widen_within_chain(left: DataType, right: DataType) -> DataType | None:
    return next(
        (
            max(left, right, key=chain.index)
            for chain in _TYPE_WIDENING_CHAINS
            if left in chain and right in chain
        ),
        None,
    )


def _extract_write_id(path: str) -> Column:
    """Extract the write ID from a Spark part file name, falling back to the full path for other files."""
    return regexp_replace(path, r".*/part-\d+-([0-9a-f-]{36})[^/]*$", "$1")
