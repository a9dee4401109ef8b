"""A plain-Python model of the type-2 merge, applied one batch at a time.

It states the merge rule directly (three-valued change test, semi/anti joins)
and is used by the tests as the brute-force answer for the one-pass replay.
"""

from __future__ import annotations

import math

TRACKED = ("current_price", "trend")


def _ne(a, b):
    """SQL ``a <> b``: None when either side is NULL."""
    if a is None or b is None:
        return None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return False
    return a != b


def changed(stored: dict, staged: dict):
    """OR over the tracked columns under three-valued logic (True, False or None)."""
    out = False
    for c in TRACKED:
        v = _ne(stored[c], staged[c])
        if v is True:
            return True
        if v is None:
            out = None
    return out


def merge(history: list[dict], batch: list[dict], at) -> list[dict]:
    """One merge: expire changed open rows, insert staged rows whose id keeps no open row."""
    return replay([(at, batch)], history)


def replay(batches: list[tuple[object, list[dict]]], history: list[dict] | None = None) -> list[dict]:
    """Apply ``(merge_time, rows)`` batches in the given order.

    Open rows are indexed by id; each batch touches only the ids it carries.
    """
    done: list[dict] = []
    open_by_id: dict[object, list[dict]] = {}
    for r in history or []:
        if r["is_current"] and r["id"] is not None:
            open_by_id.setdefault(r["id"], []).append(r)
        else:
            done.append(r)
    for at, rows in batches:
        by_id: dict[object, list[dict]] = {}
        for s in rows:
            if s["id"] is None:
                done.append({**s, "eff_start_date": at, "eff_end_date": "OPEN", "is_current": True})
            else:
                by_id.setdefault(s["id"], []).append(s)
        for key, staged in by_id.items():
            survivors = []
            for r in open_by_id.get(key, []):
                if any(changed(r, s) is True for s in staged):
                    done.append({**r, "eff_end_date": at, "is_current": False})
                else:
                    survivors.append(r)
            if not survivors:
                survivors = [{**s, "eff_start_date": at, "eff_end_date": "OPEN", "is_current": True} for s in staged]
            open_by_id[key] = survivors
    for rows in open_by_id.values():
        done.extend(rows)
    return done
