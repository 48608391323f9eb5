"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<name>.sql`` file holds the final SELECT of one job; files whose name
starts with ``_`` hold shared steps (silver cleaning, the fact table) that are
added as common table expressions when a query names them.  Tests run the SQL
over the input tables and compare it with the Spark job.
"""

from __future__ import annotations

import re
from importlib import resources

_SHARED_ORDER = [
    "_purchases_parsed",
    "_purchase_fences",
    "_silver_purchases",
    "_clients_parsed",
    "_silver_clients",
    "_fact_purchases",
    "_agg_daily",
    "_agg_monthly",
    "_revenue_by_country",
    "_stats_by_product",
    "_kpis",
    "_payload_meta",
]


def _files() -> dict[str, str]:
    folder = resources.files("vitrine.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


def _with_shared(body: str, shared: dict[str, str]) -> str:
    needed: list[str] = []

    def visit(text: str) -> None:
        for name in _SHARED_ORDER:
            cte = name[1:]
            if name in shared and re.search(rf"\b{cte}\b", text) and name not in needed:
                visit(shared[name])
                needed.append(name)

    visit(body)
    if not needed:
        return body
    ordered = [n for n in _SHARED_ORDER if n in needed]
    ctes = ",\n".join(f"{n[1:]} AS (\n{shared[n].strip()}\n)" for n in ordered)
    text = body.strip()
    if re.match(r"(?i)^with\b", text):
        return f"WITH {ctes},\n{text[4:].lstrip()}"
    return f"WITH {ctes}\n{text}"


def reference_sql() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL."""
    files = _files()
    shared = {k: v for k, v in files.items() if k.startswith("_")}
    return {k: _with_shared(v, shared) for k, v in files.items() if not k.startswith("_")}
