"""Run the SQL queries in DuckDB and compare tables regardless of row order."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rakewell.plans import sql
from rakewell.sources.tables import SCHEMAS, table_path

AnyTable = DataFrame | pd.DataFrame | pa.Table


class Tables:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._database = duckdb.connect()
        for file in Path(folder).glob("*.parquet"):
            self._database.read_parquet(str(file)).create_view(file.stem)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def query(self, sql_text: str) -> pa.Table:
        # Raking dominates the runtime of many queries, so materialize it once.
        raking_sql = sql.load_query("raking_sweeps")
        if raking_sql in sql_text:
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS sweeps_once AS {raking_sql}"
            )
        return self._database.sql(
            sql_text.replace(raking_sql, "FROM sweeps_once")
        ).to_arrow_table()

    def expected(self, query_name: str, columns: str = "*") -> pa.Table:
        return self.query(f"SELECT {columns} FROM (\n{sql.load_query(query_name)})")

    def frame(self, name: str) -> pd.DataFrame:
        """Return the named table or query result as a pandas DataFrame."""
        return (
            self.query(f"FROM {name}") if name in SCHEMAS else self.expected(name)
        ).to_pandas()

    def shares(self, *variables: str) -> dict[str, dict[str, float]]:
        targets = self.frame("pop_targets").sort_values("cat_pos")
        return {
            name: targets[targets.var_name == name]
            .set_index("category")
            .pop_share.to_dict()
            for name in variables
        }


def assert_same_rows(
    actual: AnyTable, expected: AnyTable, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order. Null and NaN are distinct."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, atol=tolerance, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual[name].to_pylist(), expected[name].to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], f"{len(mismatches)} values differ in {name}"


def read_text_files(folder: Path) -> str:
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(folder.glob("part-*"))
    )


def read_json_files(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_text_files(folder).split("\n") if line]


def read_csv_files(folder: Path) -> pd.DataFrame:
    """Read CSV part files without Spark, as a client would."""
    parts = [
        pd.read_csv(file, keep_default_na=False, na_values=[""])
        for file in folder.glob("part-*.csv")
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def _to_arrow(table: AnyTable) -> pa.Table:
    if isinstance(table, DataFrame):
        return table.toArrow()
    return (
        pa.Table.from_pandas(table, preserve_index=False)
        if isinstance(table, pd.DataFrame)
        else table
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors cannot reorder rows with different keys."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])
