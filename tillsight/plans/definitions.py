"""Reference SQL definitions of job results, written for DuckDB and independent of the Spark code.

Each file in ``sql/`` contains one SELECT and is named after its result. It references raw exports or
other definitions by name. The tests compare job output against these queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """Registry of the SQL files in this package and any additional folders, keyed by name."""

    def __init__(self, *folders: Path) -> None:
        paths = (
            path for folder in (SQL_FOLDER, *folders) for path in folder.rglob("*.sql")
        )
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query over the raw exports, with its dependencies included as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in dict.fromkeys(self._needed(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed(self, name: str) -> list[str]:
        input_tables = dict.fromkeys(
            table
            for table in TABLE_NAME_PATTERN.findall(self._texts[name])
            if table in self
        )
        return [
            *(
                dependency
                for table in input_tables
                for dependency in self._needed(table)
            ),
            name,
        ]
