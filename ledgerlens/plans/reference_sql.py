"""DuckDB statements that state what some jobs return, used to test them.

Each `sql/NAME.sql` computes the result of job NAME over the landed tables,
registered as views under their own names. Shared layers (staged and fact
tables) live in `sql/_LAYER.sql` as one common table expression each; a
statement lists the layers it uses on a first line `-- needs: a, b`, and
`reference_sql` prepends them (with their own needs) as a WITH clause.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    if not m:
        return []
    return [x.strip() for x in m.group(1).split(",") if x.strip()]


def _layers(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        _layers(_needs(_read(f"_{n}")), seen)
        seen.append(n)
    return seen


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job `name`."""
    body_text = _read(name)
    layers = _layers(_needs(body_text), [])
    body = _strip_comments(body_text).rstrip(";")
    if not layers:
        return body
    ctes = ",\n".join(_strip_comments(_read(f"_{n}")).rstrip(";") for n in layers)
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ctes + ",\n" + body[4:].lstrip()
    return "WITH " + ctes + "\n" + body


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
