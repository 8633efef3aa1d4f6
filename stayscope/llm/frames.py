"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stayscope.session import ship_package, work_folder

SLICE_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the quoted names of all columns not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    return [quoted(name) for name in df.columns if name.lower() not in excluded_lower]


def utf8_bytes(name: str) -> Column:
    """Cast a string column to binary, treating null as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null string key, so that nulls match each other in joins."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def deterministic_uniform(salt: str, *key_cols: Column | str) -> Column:
    """Hash the salt and key columns to a uniform value in [0, 1), stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *key_cols), 11) / float(2**53)


def hash_sample(df: DataFrame, size: int, key_col: str) -> DataFrame:
    """Sample at most ``size`` rows deterministically, regardless of partitioning.

    Filtering first prevents every partition from sending ``size`` rows to the global limit.
    """
    uniform = deterministic_uniform("sample", key_col)
    return df.where(uniform * df.count() < 2 * size).orderBy(uniform).limit(size)


def byte_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``max_bytes`` each. Longer strings are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of ``size`` rows, in order. The last may be smaller."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        buffer = pa.Table.from_batches([*remainder, batch])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
        remainder = buffer.to_batches()
    if sum(map(len, remainder)):
        yield pa.Table.from_batches(remainder)


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` takes one Arrow array per input and returns one sequence per new column. Only the
    inputs are serialized to Python. They are sliced by the byte size of the first input, which
    must be a string or binary column.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_slice(arrays: list[pa.Array]) -> pa.StructArray:
        columns = zip(compute(*arrays), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in columns], fields=fields
        )

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        chunks = (
            [array[row_slice] for array in arrays]
            for row_slice in byte_slices(arrays[0])
        )
        return pa.concat_arrays([compute_slice(chunk) for chunk in chunks])

    ship_package(df.sparkSession)
    # Wrap the UDF in a generator so Spark does not re-evaluate it per field or for a later filter.
    result = F.inline(F.array(F.arrow_udf(compute_batch, output_schema)(*inputs)))
    return df.select(*columns_except(df, output_schema.names), result)


def stage_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write a large DataFrame to the shared work folder as compressed Parquet and read it back.

    Upstream shuffle files are not needed after the write, so eager shuffle cleanup is enabled.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
