"""Independent reference implementations of the queries in DuckDB SQL, used to verify results in tests.

Each query reads its input tables through views of the same name. A ``{{name}}`` placeholder includes
another query as a subquery.
"""

import re
from importlib import resources


def list_query_names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def load_query(name: str) -> str:
    return expand_includes(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query(match[1])})", sql)
