"""Pack low-cardinality columns into a single integer to reduce shuffle size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit, zeroifnull

_CODE = "_code"


class Codebook:
    """Mixed-radix encoder for columns limited to ``levels`` and null. Any that would overflow a long stay unpacked."""

    def __init__(self, levels: Mapping[str, Sequence]):
        self._digits: dict[str, tuple[list, int]] = {}
        stride = 1
        for name, values in levels.items():
            if stride * (len(values) + 1) < 2**63:
                self._digits[name] = (list(values), stride)
                stride *= len(values) + 1

    def packed_names(self, names: Sequence[str]) -> list[str]:
        """Return the column names that replace ``names`` after ``pack``."""
        return [_CODE, *(name for name in names if name not in self._digits)]

    def packed_values(self, columns: Mapping[str, Column]) -> list[Column]:
        """Return the packed expressions for ``columns``, in the same order as ``packed_names``."""
        digits = (
            zeroifnull(array_position(lit(values), columns[name])) * stride
            for name, (values, stride) in self._digits.items()
        )
        return [
            sum(digits, lit(0)),
            *(column for name, column in columns.items() if name not in self._digits),
        ]

    def pack(self, df: DataFrame) -> DataFrame:
        (code,) = self.packed_values({name: col(name) for name in self._digits})
        return df.withColumn(_CODE, code).drop(*self._digits)

    def unpack(self, df: DataFrame) -> DataFrame:
        columns = {
            name: get(
                lit(values), expr(f"int({_CODE} DIV {stride} % {len(values) + 1}) - 1")
            )
            for name, (values, stride) in self._digits.items()
        }
        return df.withColumns(columns).drop(_CODE)
