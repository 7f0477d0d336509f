"""Access to the SQL statements stored beside the jobs."""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in the given plans sub-package."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statements(package: str) -> dict[str, str]:
    """All SQL statements of a plans sub-package, by name."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
