"""Reference queries, in DuckDB SQL, that define each job's expected output.

Each job's query is ``sql/<job>.sql`` in the job's package. Queries reference raw tables and other queries
by name. They favor clear correctness over performance, and the tests validate job output against them.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_specifications(*extra_packages: Path) -> dict[str, str]:
    """Load all reference queries by name, prepending their dependencies as CTEs so each runs standalone."""
    packages = (Path(__file__).parent, *extra_packages)
    queries = {
        path.stem: path.read_text("utf-8")
        for root in packages
        for path in sorted(root.glob("*/sql/*.sql"))
    }
    deps = {
        name: sorted(queries.keys() & re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql))
        for name, sql in queries.items()
    }
    build_order = list(TopologicalSorter(deps).static_order())
    required: dict[str, set[str]] = {}
    for name in build_order:
        required[name] = {name}.union(*(required[dep] for dep in deps[name]))

    def build_standalone_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{queries[cte]})"
            for cte in build_order
            if cte in required[name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_standalone_query(name) for name in queries}
