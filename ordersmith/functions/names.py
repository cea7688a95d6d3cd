"""Column-name normalisation for CSV headers written by many export tools."""

from __future__ import annotations

import re

# A UTF-8 byte-order mark, both as the decoded character and as the three
# characters it becomes when UTF-8 bytes are read as ISO-8859-1.
BOM_FORMS = ("\ufeff", "ï»¿")

_NON_ALNUM_RUN = re.compile(r"[^a-zA-Z0-9]+")


def normalize_name(name: str) -> str:
    """Trim, drop byte-order marks, collapse other characters to one ``_``.

    Case is kept.  ``"ï»¿Row ID"`` gives ``"Row_ID"``, ``"Sub-Category"`` gives
    ``"Sub_Category"`` and ``"Profit (%)"`` gives ``"Profit"``.
    """
    text = (name or "").strip()
    for bom in BOM_FORMS:
        text = text.replace(bom, "")
    return _NON_ALNUM_RUN.sub("_", text).strip("_")


def name_collisions(names: list[str]) -> list[str]:
    """Normalised names produced by two or more originals, plus an empty name, sorted."""
    seen: dict[str, int] = {}
    for original in names:
        normal = normalize_name(original)
        seen[normal] = seen.get(normal, 0) + 1
    return sorted(n for n, k in seen.items() if k > 1 or n == "")


def normalize_names(names: list[str]) -> list[str]:
    """Normalise every name; raise if two collide or one becomes empty."""
    normal = [normalize_name(n) for n in names]
    bad = set(name_collisions(names))
    if bad:
        culprits = [orig for orig, new in zip(names, normal) if new in bad]
        raise ValueError(
            f"column names collide or become empty after normalisation: {culprits!r} "
            f"-> {sorted(bad)!r}"
        )
    return normal
