"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

Each `<name>.sql` file is a single SELECT that references input tables and other files by name. A
`<name>.part.sql` file is a SQL fragment that other files include with a `$<name>` placeholder.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$([a-z_]+)")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return one self-contained statement per query file, with its dependencies inlined as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        path.stem: path.read_text("utf-8") for f in folders for path in f.glob("*.sql")
    }

    def render_sql(name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: render_sql(f"{match[1]}.part"), templates[name]
        )

    selects = {
        name: render_sql(name)
        for name in sorted(templates)
        if not name.endswith(".part")
    }
    dependencies = {
        name: sorted(selects.keys() & _RELATION_PATTERN.findall(sql))
        for name, sql in selects.items()
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        subgraphs = (build_dependency_graph(dep) for dep in dependencies[name])
        return {name: dependencies[name]} | {
            node: deps for graph in subgraphs for node, deps in graph.items()
        }

    def build_statement(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{selects[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in selects}
