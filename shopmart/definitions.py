"""Reference implementations of the queries in DuckDB SQL, sharing no code with the Spark jobs.

Each package stores these statements in its `sql` folder, one file per result. They are a concise,
exact specification of each query's output, and the tests compare every query with its reference.
"""

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

PACKAGE = Path(__file__).parent

# Macros available to the statements. They are expanded inline, with `{0}` as the first argument.
MACROS = {
    "read_id": r"""CASE WHEN {0} IS NOT NULL THEN coalesce(
        try_cast(regexp_extract({0}, '^[ \t-\r]*([+-]?[0-9]+)', 1) AS BIGINT),
        CASE WHEN regexp_matches({0}, '^[ \t-\r]*-[0-9]') THEN -9223372036854775808
             WHEN regexp_matches({0}, '^[ \t-\r]*[+]?[0-9]') THEN 9223372036854775807
             ELSE 0 END) END""",
    "read_date": """CASE WHEN regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {0} NOT LIKE '0000%' THEN try_cast(left({0}, 10) AS DATE) END""",
    # DuckDB divides decimals as floats, so round the quotient using integer cents.
    "divide_to_cents": """try_cast(try_cast(sign({0}) * ((abs({0} * 100)::HUGEINT * 2 + {1})
        // ({1}::HUGEINT * 2)) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(18, 2))""",
}


class SqlDefinitions:
    """Registry of SQL statements under the given folders. They can reference each other by name."""

    def __init__(
        self, folders: Sequence[Path] = (PACKAGE,), macros: Mapping[str, str] = MACROS
    ):
        self._files = {
            file.stem: file for folder in folders for file in folder.glob("*/sql/*.sql")
        }
        self._macros = macros

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained statement over the raw tables, with its dependencies as CTEs."""
        ctes: dict[str, str] = {}
        self._add_step(name, ctes)
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _add_step(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in self and dependency not in ctes:
                self._add_step(dependency, ctes)
        ctes[name] = re.sub(
            rf"\b({'|'.join(self._macros)})\(([^()]*)\)", self._expand, sql
        )

    def _expand(self, macro_call: re.Match) -> str:
        return self._macros[macro_call[1]].format(*macro_call[2].split(","))
