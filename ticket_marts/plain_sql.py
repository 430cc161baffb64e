"""DuckDB reference SQL that defines the expected result of each query.

The statements live in the `sql` directories next to the queries. They use brute force where the
Spark code is optimized, which makes them an independent test oracle. A statement declares its
dependencies in a line such as `-- uses: fact_tickets, dim_calendar`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlLibrary(Mapping[str, str]):
    """Maps names to self-contained SQL statements from the package and any extra directories."""

    def __init__(self, *extra_dirs: Path):
        sql_dirs = (*sorted(Path(__file__).parent.glob("*/sql")), *extra_dirs)
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for sql_dir in sql_dirs
            for path in sorted(sql_dir.glob("*.sql"))
        }

    def __getitem__(self, name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})" for cte in self._needed(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)

    def _needed(self, name: str) -> list[str]:
        deps = (
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        )
        return [*dict.fromkeys(cte for dep in deps for cte in self._needed(dep)), name]
