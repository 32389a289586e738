"""DuckDB reference SQL for the named queries.

Each ``<query>.sql`` file states what its query returns over views named after the input tables
(``violations``, ``violation_feed``, ``restriction_scenarios``). Files may start from the shared
``scored`` definition by writing ``{scored}``, which is replaced by the common table expression
body in ``_scored.sql``. Tests compare each query with its SQL.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def reference_sql() -> dict[str, str]:
    """Map of query name -> DuckDB SQL text, with the shared definitions expanded."""
    parts = {n[1:-4]: _read(n) for n in os.listdir(_HERE) if n.startswith("_") and n.endswith(".sql")}
    # shared parts may use each other ({scored} inside {standin_scores}), so expand them first
    for _ in range(len(parts)):
        for key in parts:
            for other, body in parts.items():
                if other != key:
                    parts[key] = parts[key].replace("{" + other + "}", body.strip().rstrip(";"))
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql") and not name.startswith("_"):
            text = _read(name)
            for key, body in parts.items():
                text = text.replace("{" + key + "}", body.strip().rstrip(";"))
            out[name[:-4]] = text
    return out
