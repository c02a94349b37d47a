"""Reference SQL kept beside the plans as an independent statement of their results.

Each ``.sql`` file is written for DuckDB over the operational tables
registered as views under their own names, as plain joins over every row
pairing, so it checks the pre-aggregated Spark plans rather than mirroring
them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = (
    "martlake.plans",
    "martlake.plans.models",
    "martlake.plans.reports",
    "martlake.plans.checks",
)


def reference_sql() -> dict[str, str]:
    """Every reference query by name (the file name without ``.sql``)."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
