"""Column expressions for arrays, maps and structs."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_list,
    from_json,
    inline,
    lit,
    map_from_entries,
    named_struct,
    struct,
    try_element_at,
    when,
)

from rakewell.functions.scalars import ColumnOrName


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single expression that Catalyst constant-folds before execution."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    mapping: Mapping[str, float], key: ColumnOrName, default: float
) -> Column:
    """Look up ``key`` in a small literal map, returning ``default`` if it is not found."""
    return coalesce(
        try_element_at(nested_literal(mapping, "map<string,double>"), key), lit(default)
    )


def make_struct(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct, for use in ``select``."""
    return inline(array(*structs))


def collect_sorted_array(item: Column, order_by: ColumnOrName) -> Column:
    """Aggregate a group of bounded size into an array sorted by ``order_by``, skipping null items."""
    entries = collect_list(
        when(item.isNotNull(), named_struct(lit("at"), order_by, lit("item"), item))
    )
    ordered = array_sort(
        entries,
        lambda a, b: when(a["at"] < b["at"], -1)
        .when(a["at"] > b["at"], 1)
        .otherwise(0),
    )
    return ordered["item"]


def collect_ordered_map(
    key: ColumnOrName, value: ColumnOrName, order_by: ColumnOrName
) -> Column:
    """Aggregate a group of bounded size into a map with entries sorted by ``order_by``."""
    return map_from_entries(collect_sorted_array(struct(key, value), order_by))
