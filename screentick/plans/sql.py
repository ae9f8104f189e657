"""Composing reference SQL (DuckDB dialect) from named parts.

Reference SQL states what a job returns, over views of the raw tables named
as the tables themselves. Parts are composed as common table expressions.
"""

from __future__ import annotations


def with_views(body: str, **views: str) -> str:
    """``WITH name AS (sql), ... SELECT * FROM (body)``; later views may use earlier ones."""
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body.strip()}\n)"
