"""Column names made from data."""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and odd characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def distinct_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """The names, with a number added to those that another one (or a ``taken`` one) equals in any letter case.

    Names are given out in order, so the first of several equal ones stays as it is.
    """
    used = {name.lower() for name in taken}
    found = []
    for name in names:
        free, number = name, 2
        while free.lower() in used:
            free, number = f"{name}_{number}", number + 1
        used.add(free.lower())
        found.append(free)
    return found
