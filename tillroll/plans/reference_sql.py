"""Reference SQL for DuckDB: independent statements of what the jobs return.

Each ``sql/<name>.sql`` file states one job's result over the raw tables
(registered as views under their table names), written directly in SQL with
global windows and self-joins, so it checks the Spark plans independently.
A file whose first line is ``-- with: clean_shop`` reads the clean shop
(``kept_customers``, ``kept_products``, ``clean_orders``, ``facts``) defined
once in ``sql/_clean_shop.sql``; a file starting ``-- with: normalized_sales``
reads ``sales_customers`` and ``sales_lines`` from ``sql/_normalized_sales.sql``, and
``-- with: enriched_sales`` the enriched store-sales lines of ``sql/_enriched_sales.sql``, and
``-- with: summary_lines`` the summary-pipeline lines of ``sql/_summary_lines.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> (module, function) for jobs whose function name differs from the job name.
_JOB_PATHS = {
    "row_rule_violations": ("tillroll.plans.shop_checks", "shop_row_rule_violations"),
}
_MODULES = (
    "tillroll.plans.shop",
    "tillroll.plans.shop_reports",
    "tillroll.plans.shop_checks",
    "tillroll.plans.flat_sales",
    "tillroll.plans.sales_customers",
    "tillroll.plans.customers",
    "tillroll.plans.catalog",
    "tillroll.plans.profiles",
    "tillroll.plans.exports",
    "tillroll.plans.baskets",
    "tillroll.plans.returns",
    "tillroll.plans.sales_cube",
    "tillroll.streaming.changes",
    "tillroll.streaming.live_revenue",
)


def job_path(name: str) -> tuple[str, str]:
    """The module and function that compute job ``name``."""
    if name in _JOB_PATHS:
        return _JOB_PATHS[name]
    import importlib

    for module in _MODULES:
        if hasattr(importlib.import_module(module), name):
            return module, name
    raise KeyError(name)


def _expand(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with: "):
        prefix = (SQL_DIR / f"_{first.removeprefix('-- with: ').strip()}.sql").read_text().rstrip().rstrip(";")
        return f"{prefix},\n{text.split(chr(10), 1)[1]}"
    return text


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL text, one per ``sql/<name>.sql`` file."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
