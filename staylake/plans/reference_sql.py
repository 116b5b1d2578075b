"""Plain-SQL statements of what the jobs compute, for checking them with another engine.

Each ``<name>.sql`` file beside the plans states one table over the delivered
tables (``listing_snapshots``, ``lga_codes`` ...) and the tables it names, as
ordinary joins, without the weighting the Spark jobs use. ``reference_sql``
inlines the tables a statement depends on as CTEs, giving one self-contained
query (DuckDB dialect).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Tables each statement reads besides the delivered ones, in build order.
DEPENDS = {
    "typed_listing_rows": (),
    "stage_listings": ("typed_listing_rows",),
    "quarantine_listing_rows": ("typed_listing_rows",),
    "stage_lga_codes": (),
    "stage_lga_suburbs": (),
    "dim_listing": ("stage_listings",),
    "dim_hosting": ("stage_listings",),
    "total_stays": ("dim_listing",),
    "percent_change": ("dim_listing",),
    "est_rev": ("dim_listing",),
    "property_total_stays": ("dim_listing",),
    "property_percent_change": ("dim_listing",),
    "property_est_rev": ("dim_listing",),
}


def statement(name: str) -> str:
    """The SQL text of one statement, as stored."""
    return (HERE / f"{name}.sql").read_text()


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def available() -> list[str]:
    """Names that have a statement."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One query computing ``name`` from the delivered tables, its dependencies inlined."""
    steps = _order(name, [])
    ctes = ",\n".join(f"{s} AS (\n{statement(s).strip()}\n)" for s in steps)
    return f"WITH {ctes}\nSELECT * FROM {name}"
