"""Binary search over a sorted array embedded in the query plan as a literal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    count,
    from_json,
    get,
    lit,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SortedValues:
    """A small sorted array held as a single literal, so all tasks and retries search the same values."""

    values: Column
    size: int

    @classmethod
    def collect(cls, df: DataFrame) -> SortedValues:
        """Collect a single-column DataFrame to the driver. The caller must bound the row count."""
        (field,) = df.schema.fields
        values_json, size = df.agg(
            to_json(collect_list(field.name), _JSON_OPTIONS), count(field.name)
        ).first()
        return cls(
            sort_array(
                from_json(lit(values_json), ArrayType(field.dataType), _JSON_OPTIONS)
            ),
            size,
        )

    @classmethod
    def empty(cls, element_type: DataType) -> SortedValues:
        return cls(array().cast(ArrayType(element_type)), 0)

    def count_up_to(self, target: Column) -> Column:
        """Count the values less than or equal to ``target``."""
        strides = lit(
            [1 << bit for bit in reversed(range(max(self.size.bit_length(), 1)))]
        )

        def binary_search(values: Column) -> Column:
            def advance(position: Column, stride: Column) -> Column:
                return when(
                    get(values, position + stride - 1) <= target, position + stride
                ).otherwise(position)

            return aggregate(strides, lit(0), advance)

        # Bind the array once: Spark evaluates expressions on in-memory local relations before constant folding.
        return transform(array(self.values), binary_search)[0]

    def greatest_up_to(self, target: Column) -> Column:
        """Return the greatest value less than or equal to ``target``, or null if there is none."""
        return get(self.values, self.count_up_to(target) - 1)
