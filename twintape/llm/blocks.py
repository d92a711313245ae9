"""Pack billions of small numeric records into relatively few DataFrame rows.

With one row per n-gram, Spark's row overhead would be several times the record size. Instead, each row has a `shard`
and one binary column per field, holding the values of many records. Spark shuffles and stores the rows, and NumPy
decodes them. Sorting by `start` restores the order of rows packed in the same batch.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.llm.arrays import from_binary, row_sums, to_binary

# Avoid megabyte-sized values, as the JVM makes several on-heap and off-heap copies of each.
_RECORDS_PER_ROW = 2048


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, so that shard order follows hash order."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


class RecordLayout:
    """Schema of a packed record type: its field names and NumPy dtypes."""

    def __init__(self, **fields: type) -> None:
        self.fields = fields
        self.schema = ", ".join(
            ["shard int", "start bigint", *(f"{name} binary" for name in fields)]
        )

    def rows(
        self, shard: np.ndarray | int, /, **values: np.ndarray | float
    ) -> pa.Table:
        """Pack records into rows by shard, preserving order within each shard. Scalars apply to every record."""
        shards, *columns = np.broadcast_arrays(
            shard, *(values[name] for name in self.fields)
        )
        order = np.argsort(shards, kind="stable") if np.ndim(shard) else slice(None)
        shards = shards[order].astype(np.int32)
        row_starts = np.union1d(
            np.flatnonzero(np.diff(shards)) + 1,
            np.arange(0, len(shards), _RECORDS_PER_ROW),
        )
        offsets = np.append(row_starts, len(shards))
        packed = {
            name: to_binary(column[order].astype(dtype, copy=False), offsets)
            for (name, dtype), column in zip(self.fields.items(), columns, strict=True)
        }
        return pa.table({"shard": shards[row_starts], "start": row_starts, **packed})

    def read(self, table: pa.Table) -> SimpleNamespace:
        """Unpack rows into one array for each field present in the table."""
        if (np.diff(table["start"].to_numpy()) < 0).any():
            table = table.sort_by("start")
        present_fields = (name for name in self.fields if name in table.column_names)
        return SimpleNamespace(
            **{
                name: from_binary(table[name], self.fields[name])[0]
                for name in present_fields
            }
        )

    def total(self, blocks_df: DataFrame, field_name: str) -> int:
        """Sum an integer field over all records."""
        dtype = self.fields[field_name]

        @F.arrow_udf("bigint")
        def sum_per_row(column: pa.Array) -> pa.Array:
            values, offsets = from_binary(column, dtype)
            return pa.array(row_sums(values.astype(np.int64), offsets))

        return (
            blocks_df.select(sum_per_row(field_name).alias("sum"))
            .agg(F.sum("sum"))
            .first()[0]
            or 0
        )

    def count(self, blocks_df: DataFrame) -> int:
        """Count the records across all packed rows."""
        field_name, dtype = next(iter(self.fields.items()))
        return (
            blocks_df.agg(F.sum(F.octet_length(field_name))).first()[0] or 0
        ) // np.dtype(dtype).itemsize
