"""Plain-Python models of the merge and change-log rules, applied row by row."""

from __future__ import annotations

from collections import defaultdict


def to_set(tags):
    if tags is None:
        return None
    s = sorted({t for t in tags if t is not None})
    return s or None


def _key(did):
    return did.upper() if "-" in did else did


def _low32(v):
    if v is None:
        return None
    low = v & 0xFFFFFFFF
    return low - 2**32 if low > 2**31 - 1 else low


def _greatest(values):
    """Greatest value, NULL least (None only if all are None)."""
    present = [v for v in values if v is not None]
    return max(present) if present else None


def merge_model(table: dict, feed: list[tuple], operation: str) -> dict:
    """`table`: did -> (tag set or None, os); `feed`: (did, tags string, os, seq) rows."""
    rows = defaultdict(list)
    for did, tags, os, seq in feed:
        if did is None or did == "":
            continue
        rows[_key(did)].append((None if tags is None else tags.split(","), _low32(os), seq))
    out = dict(table)
    for k, rs in rows.items():
        top = max(r[2] for r in rs)
        chosen = [r for r in rs if r[2] == top]
        os = _greatest([r[1] for r in chosen])
        stored_tags = table.get(k, (None, None))[0] or []
        incoming = [t for r in rs if r[0] is not None for t in r[0]]
        if operation in ("upsert", "overwrite"):
            tag = _greatest([to_set(r[0]) for r in chosen])
        elif operation in ("append", "add"):
            tag = to_set(list(stored_tags) + incoming)
        else:
            tag = to_set([t for t in stored_tags if t not in set(incoming)])
        out[k] = (tag, os)
    return out


WRITE, DELETE_CELLS, DELETE_ROW = ("insert", "update"), "delete_cells", "delete_row"


def replay_changes(table: dict, changes: list[dict], columns: list[str], ops=("insert", "update", "delete_cells", "delete_row")) -> dict:
    """Apply valid changes in seq order: at equal seq writes first, then deletes; among
    writes of one column at equal seq the greatest value wins (NULL least)."""
    valid = []
    for c in changes:
        op = (c["op"] or "").lower()
        if c["key"] is None or op not in ("insert", "update", "delete_cells", "delete_row") or op not in ops:
            continue
        names = c["column_names"]
        if op != DELETE_ROW and (not names or any(n not in columns for n in names)):
            continue
        valid.append((c["seq"], op, names or [], c))
    rows = {k: dict(v) for k, v in table.items()}
    by_seq = defaultdict(list)
    for ch in valid:
        by_seq[ch[0]].append(ch)
    for seq in sorted(by_seq):
        group = by_seq[seq]
        writes = [g for g in group if g[1] in WRITE]
        deletes = [g for g in group if g[1] not in WRITE]
        per_key = defaultdict(dict)
        for _, _, names, c in writes:
            for n in names:
                per_key[c["key"]].setdefault(n, []).append(c[n])
        for _, _, _, c in writes:
            per_key[c["key"]].setdefault("__touched__", True)
        for key, cols in per_key.items():
            row = rows.get(key)
            if row is None:
                row = {n: None for n in columns}
            for n, vals in cols.items():
                if n != "__touched__":
                    row[n] = _greatest(vals)
            rows[key] = row
        for _, op, names, c in deletes:
            if op == DELETE_CELLS and c["key"] in rows:
                for n in names:
                    rows[c["key"]][n] = None
        for _, op, _, c in deletes:
            if op == DELETE_ROW:
                rows.pop(c["key"], None)
    return rows
