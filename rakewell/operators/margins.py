"""Population margins, and the grid of cells that they define."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
)

from rakewell.functions.nested import nested_literal
from rakewell.session import collect_bounded

MAX_CATEGORIES = 100_000
# Up to this many categories, scanning an array literal is faster than a hash join.
_MAX_INLINE_CATEGORIES = 32


@dataclass(frozen=True)
class Margins:
    """Population shares by variable and category, in raking order.

    A *level* is a category's 1-based index, or 0 for a null or unknown value. A *cell* combines one
    level of each variable, encoded as a mixed-radix integer. The margins alone therefore bound the
    number of cells, regardless of how many rows or unknown categories a sample has.
    """

    shares: dict[str, dict[str, float]]

    def __post_init__(self) -> None:
        if not self.shares:
            raise ValueError("Population margins name no variable")
        for variable, shares in self.shares.items():
            if not shares or not all(
                share is not None and 0 <= share <= 1 for share in shares.values()
            ):
                raise ValueError(
                    f"Every category of {variable} needs a share from 0 to 1"
                )
        if (
            sum(map(len, self.shares.values())) > MAX_CATEGORIES
            or self.grid_size >= 2**63
        ):
            raise ValueError("Population margins have too many categories")

    @classmethod
    def from_table(cls, targets: DataFrame) -> "Margins":
        """Load margins from a long-format table of var_name, category, var_pos, cat_pos and pop_share."""
        margins_df = targets.select(
            "var_pos", "cat_pos", "var_name", "category", "pop_share"
        )
        shares: dict[str, dict[str, float]] = {}
        for row in sorted(
            collect_bounded(margins_df, MAX_CATEGORIES, "population margins")
        ):
            shares.setdefault(row.var_name, {})[row.category] = row.pop_share
        return cls(shares)

    @property
    def variables(self) -> list[str]:
        return list(self.shares)

    @property
    def grid_shape(self) -> tuple[int, ...]:
        return tuple(len(shares) + 1 for shares in self.shares.values())

    @property
    def grid_size(self) -> int:
        return math.prod(self.grid_shape)

    def only(self, *variables: str) -> "Margins":
        return Margins({variable: self.shares[variable] for variable in variables})

    def without(self, *variables: str) -> "Margins":
        return self.only(
            *[variable for variable in self.shares if variable not in variables]
        )

    def targets(self) -> Column:
        """Return an array literal with one struct per category, in the schema that ``from_table`` expects."""
        entries = [
            {
                "var_name": variable,
                "category": category,
                "var_pos": var_pos,
                "cat_pos": cat_pos,
                "pop_share": share,
            }
            for var_pos, (variable, shares) in enumerate(self.shares.items())
            for cat_pos, (category, share) in enumerate(shares.items())
        ]
        entry_schema = "struct<var_name:string,category:string,var_pos:int,cat_pos:int,pop_share:double>"
        return nested_literal(entries, f"array<{entry_schema}>")

    def categories(self, variable: str) -> Column:
        """Return the variable's categories as an array literal."""
        return nested_literal(list(self.shares[variable]), "array<string>")

    def level(self, variable: str) -> Column:
        """Return each row's level for ``variable``."""
        return coalesce(
            array_position(self.categories(variable), col(variable).cast("string")),
            lit(0),
        )

    def lists_every_value(self) -> Column:
        """Return a predicate that is true for rows with a known category for every variable."""
        return reduce(
            and_,
            (
                col(name).cast("string").isin(*shares)
                for name, shares in self.shares.items()
            ),
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cell`` ID without a shuffle. ``MAX_CATEGORIES`` bounds the broadcast size."""
        cell = lit(0)
        joined_df = df
        for variable, radix in zip(self.shares, self.grid_shape):
            if radix <= _MAX_INLINE_CATEGORIES:
                level = self.level(variable)
            else:
                level_table = pa.table(
                    {
                        "_category": list(self.shares[variable]),
                        "_level": range(1, radix),
                    }
                )
                levels = df.sparkSession.createDataFrame(level_table)
                condition = col(variable).cast("string") == levels["_category"]
                joined_df = joined_df.join(broadcast(levels), condition, "left")
                level = coalesce(levels["_level"], lit(0))
            cell = cell * radix + level
        return joined_df.select(*df.columns, cell.alias("cell"))

    def labels(self) -> dict[str, Column]:
        """Decode the ``cell`` column into each variable's category, or null for level 0."""
        labels, stride = {}, self.grid_size
        for variable, radix in zip(self.shares, self.grid_shape):
            stride //= radix
            labels[variable] = get(
                self.categories(variable), expr(f"int(cell DIV {stride} % {radix}) - 1")
            )
        return labels
