"""Plain-Python restatements of the expansion and tagging rules, for small test inputs."""

from __future__ import annotations

from collections import Counter, defaultdict


def pieces(source):
    """Distinct stripped pieces of a ';' list in first-seen order; None gives none."""
    if source is None:
        return []
    out = []
    for p in source.split(";"):
        p = p.strip()
        if p not in out:
            out.append(p)
    return out


def clean(v):
    for ch in " -/":
        v = v.replace(ch, "_")
    for ch in ".,":
        v = v.replace(ch, "")
    return v


def catalog(rows, rules=(("country", 3, 250, 0.9), ("sub_event_type", 5, 83, 0.7))):
    """rows: dicts with source and the rule columns. Returns a Counter of catalog tuples."""
    counts = defaultdict(Counter)
    totals = Counter()
    for r in rows:
        for s in pieces(r["source"]):
            totals[s] += 1
            for dim, *_ in rules:
                counts[(s, dim)][r[dim]] += 1
    out = Counter()
    for s, total in totals.items():
        per_dim = []
        for dim, lo, hi, share in rules:
            tags = [
                (clean(v) + "_majority", c, c / total)
                for v, c in counts[(s, dim)].items()
                if v is not None and lo <= total <= hi and c / total >= share
            ] or [(None, None, None)]
            per_dim.append(tags)
        for a in per_dim[0]:
            for b in per_dim[1]:
                out[(s, *a, *b)] += 1
    return out
