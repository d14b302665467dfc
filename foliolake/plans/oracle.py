"""Reference SQL for DuckDB that states what each query returns, used as a test.

The statements live in :mod:`foliolake.plans.reference_sql`; each computes one
named query directly from the feed tables, registered in DuckDB as views under
their table names.
"""

from __future__ import annotations

from foliolake.plans.reference_sql import STATEMENTS


def oracle_statements() -> dict[str, str]:
    """Map of query name to DuckDB SQL text."""
    return dict(STATEMENTS)
