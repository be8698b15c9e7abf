"""DuckDB reference SQL for each job, used to validate the Spark results on a second engine.

Each statement lives in the ``sql`` directory next to its job and is written for clarity, not for scale. A statement may
reference raw tables and other statements by name, and may call the `MACROS` on a column.
"""

import re
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

# SQL templates expanded inline at each call site. $x is the placeholder for the column.
MACROS = {
    "to_day": r"""
        CASE
            WHEN $x LIKE '0000%' OR $x LIKE '%/0000' THEN NULL
            WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d') THEN try_strptime($x, '%Y-%m-%d')
            WHEN regexp_full_match($x, '\d{4}/\d\d/\d\d') THEN try_strptime($x, '%Y/%m/%d')
            WHEN regexp_full_match($x, '\d\d?/\d\d/\d{4}') THEN try_strptime($x, '%m/%d/%Y')
        END::DATE""",
    "to_number": r"""
        CASE WHEN $x IS NOT NULL THEN coalesce(try_cast(
            regexp_extract($x, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(18,4)), 0)
        END::DECIMAL(18,4)""",
    "to_utc": r"""
        CASE WHEN $x NOT LIKE '0000%' AND regexp_full_match($x,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-](0\d|1[0-4]):[0-5]\d)?)?')
        THEN try_strptime($x[1:10], '%Y-%m-%d') + to_seconds(
            coalesce(try_cast($x[12:13] AS INT) * 3600 + try_cast($x[15:16] AS INT) * 60, 0)
            + coalesce(try_cast(regexp_extract($x, '^.{16}:(\d\d)', 1) AS INT), 0)
            - if(length($x) > 16, CASE $x[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END, 0)
                * coalesce(try_cast($x[-5:-4] AS INT) * 3600 + try_cast($x[-2:] AS INT) * 60, 0))
        END""",
    # Here $x is a table of string columns. Rows are ranked ascending, comparing columns left to right with nulls first.
    "rank_rows": "dense_rank() OVER (ORDER BY list_transform([*columns($x.*)], lambda v: ifnull('+' || v, '')))",
    "ascii_upper": f"translate($x, '{ascii_lowercase}', '{ascii_uppercase}')",
    "ascii_lower": f"translate($x, '{ascii_uppercase}', '{ascii_lowercase}')",
}

_MACRO_CALL = re.compile(rf"\b({'|'.join(MACROS)})\(([\w.]+)\)")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name, with comment lines removed."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {
        file.stem: re.sub(r"(?m)^\s*--.*\n", "", file.read_text(encoding="utf-8"))
        for file in files
    }


def get_standalone_sql(name: str) -> str:
    """Return the named statement as a self-contained query over the raw tables."""
    return expand_query(f"SELECT * FROM {name}")


def expand_query(query: str) -> str:
    """Inline the statements that `query` depends on as CTEs and expand all macro calls."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})" for name in _resolve_dependencies(query)
    )
    full_query = f"WITH {ctes}\n{query}" if ctes else query
    return _MACRO_CALL.sub(
        lambda match: f"({MACROS[match[1]].replace('$x', match[2])})", full_query
    )


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of the statements that `query` depends on, directly or transitively, in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if table in statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(statements()[name]), name)
        )
    )
