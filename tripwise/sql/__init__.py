"""DuckDB statements of what some jobs compute, over views named after the input tables.

They restate a job's result in plain SQL so tests can compare the Spark job with
an independent formulation. ``statement(name)`` returns the text of one.
"""

from __future__ import annotations

from importlib import resources

# Staged trips and trip facts, shared by the statements that start from facts.
_FACTS_PREFIX = "trip_facts_cte.sql"


def statement(name: str) -> str:
    """The SQL of one statement; statements over facts get the facts CTE in front."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if text.lstrip().startswith("-- over facts"):
        return resources.files(__package__).joinpath(_FACTS_PREFIX).read_text() + text
    return text


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != _FACTS_PREFIX
    )
