"""What the jobs compute, stated a second time as plain SQL for DuckDB. The tests compare the two.

Each file holds one SELECT over the input tables, written for clarity and not for speed. A line
`-- uses: a, b` names the other files that it reads as tables, and `a=b` lets file b stand in for
table a. `$white_space` stands for a literal with all white space characters.
"""

import re
from pathlib import Path

from railtally.functions.text import WHITESPACE

FOLDER = Path(__file__).parent


def build_statement(name: str) -> str:
    """The self-contained statement for one of the files."""
    return complete(_text(name))


def complete(select: str) -> str:
    """A SELECT together with everything that it uses."""
    tables: dict[str, str] = {}
    _collect_dependencies(select, tables)
    named = ",\n".join(
        f"{table} AS (\n{text})" for table, text in {**tables, "answer": select}.items()
    )
    white_space = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    return f"WITH {named}\nSELECT * FROM answer".replace(
        "$white_space", f"({white_space})"
    )


def _text(name: str) -> str:
    return (FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _collect_dependencies(select: str, tables: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.+)$", select, flags=re.MULTILINE):
        for used in line.split(", "):
            table, _, source = used.partition("=")
            if table not in tables:
                text = _text(source or table)
                _collect_dependencies(text, tables)
                tables[table] = text
