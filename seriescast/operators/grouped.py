"""Apply NumPy code to groups of rows, each paired with one large header row such as a model.

A join would duplicate the weights on every row, and a cogroup would load each group into memory. Instead, the
header is sorted to the start of its group and the remaining rows are streamed in chunks.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

#: Takes a group's header (None if missing) and its row chunks, and yields dicts of output columns.
GroupFunction = Callable[[dict | None, Iterator[pa.Table]], Iterable[dict]]

_CHUNK_ROWS = 8_192


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_groups(
    rows: DataFrame,
    headers: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: GroupFunction,
    schema: StructType,
    partition_expr: Column,
    n_partitions: int,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Apply ``func`` to each group of ``rows`` and the row of ``headers`` with the same ``keys``.

    ``partition_expr`` is an expression over the keys that assigns each group to a partition; consecutive values map
    to different partitions. Rows arrive sorted by ``order_by`` in fixed-size chunks, so results do not depend on the
    input partitioning.
    """
    keys, arrow_schema = list(keys), to_arrow_schema(schema.toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, keyed_batches in itertools.groupby(
            _split_batches_by_key(batches, keys), key=lambda pair: pair[0]
        ):
            group_batches = (batch for _, batch in keyed_batches)
            first_batch = next(group_batches)
            chunks = _iter_chunks(
                itertools.chain([first_batch], group_batches), keys, chunk_rows
            )
            first_chunk = next(chunks, None)
            if first_chunk is not None:
                for columns in func(
                    _extract_group_header(first_batch, keys),
                    itertools.chain([first_chunk], chunks),
                ):
                    yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()

    def pack_into_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys, F.struct(*(c for c in df.columns if c not in keys)).alias(name)
        )

    combined = pack_into_struct(rows, "_row")
    if headers is not None:
        combined = pack_into_struct(headers, "_head").unionByName(
            combined, allowMissingColumns=True
        )
    partitioned = combined.repartitionById(
        n_partitions, F.pmod(partition_expr, F.lit(n_partitions)).cast("int")
    )
    sort_columns = [F.col("_row")[name] for name in order_by if name not in keys]
    sorted_rows = partitioned.sortWithinPartitions(
        *keys, F.col("_row").isNotNull(), *sort_columns
    )
    if headers is not None:
        sorted_rows = sorted_rows.withColumn(
            "_head",
            F.coalesce("_head", _empty_placeholder(combined.schema["_head"].dataType)),
        )
    return sorted_rows.mapInArrow(process_partition, schema.toNullable())


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys, leaving headroom to add a salt or shard number without overflow."""
    return F.shiftright(F.xxhash64(*keys), 2)


def flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row lengths of a numeric list column. Nulls are treated as empty lists."""
    arrays = column.combine_chunks()
    return (
        arrays.flatten().to_numpy(zero_copy_only=False),
        arrays.value_lengths().fill_null(0).to_numpy(),
    )


def struct_to_dict(row: pa.StructScalar) -> dict:
    """Convert a struct to a dict of Python values. Float lists become zero-copy NumPy arrays."""
    values = {}
    for name, value in row.items():
        is_float_list = (
            value.is_valid
            and pa.types.is_list(value.type)
            and pa.types.is_floating(value.type.value_type)
        )
        values[name] = value.values.to_numpy() if is_float_list else value.as_py()
    return values


def _empty_placeholder(header_schema: StructType) -> Column:
    """Build a placeholder with empty arrays. Spark's Arrow writer takes quadratic time on long runs of null arrays."""
    values = ", ".join(
        "array()" if isinstance(field.dataType, ArrayType) else "null"
        for field in header_schema
    )
    return F.expr(f"struct({values})").cast(header_schema.toNullable())


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each batch at key boundaries, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        codes = np.stack(
            [batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys]
        )
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()
        for start, stop in itertools.pairwise([*starts, batch.num_rows]):
            yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
                start, stop - start
            )


def _extract_group_header(batch: pa.RecordBatch, keys: list[str]) -> dict | None:
    if batch["_row"][0].is_valid:
        return None
    return {key: batch[key][0].as_py() for key in keys} | struct_to_dict(
        batch["_head"][0]
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], keys: list[str], chunk_rows: int
) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        data_rows = batch.slice(batch["_row"].null_count)
        names = [*keys, *(field.name for field in data_rows["_row"].type)]
        table = pa.table(
            [*(data_rows[key] for key in keys), *data_rows["_row"].flatten()],
            names=names,
        )
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows >= chunk_rows:
            yield pending.slice(0, chunk_rows)
            pending = pending.slice(chunk_rows)
    if pending.num_rows:
        yield pending


register_pickle_by_value(__name__)
