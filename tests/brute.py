"""Plain-Python restatements of the labelling rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import statistics

import regex

WORD = r"[\p{L}\p{N}_]"
NOISE = regex.compile(r"[@#]" + WORD + r"+|https?://[!$-_a-z]+|^RT |[!-/:-@^|\n]|[0-9]+")
ASCII_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def clean(text: str, max_matches: int = 99) -> str:
    stripped = NOISE.sub("", text, count=max_matches)
    return stripped.encode("ascii", "ignore").decode("ascii").strip(ASCII_WS)


def tokens(cleaned: str) -> list[str]:
    return cleaned.lower().split()


def forms_table(bases: list[tuple[str, str]], exceptions: list[tuple[str, str, str]]) -> dict[str, str]:
    cands: dict[str, set[tuple[int, str]]] = {}
    for base, pos in bases:
        if pos != "v":
            continue
        b = base.strip().lower()
        if not b:
            continue
        forms = [b, b + "s", b + "es", b + "ed", b + "ing"]
        if b.endswith("e"):
            forms += [b + "d", b[:-1] + "ing"]
        if b.endswith("y"):
            forms += [b[:-1] + "ies"]
        for f in forms:
            cands.setdefault(f, set()).add((1, b))
    for form, base, pos in exceptions:
        if pos != "v":
            continue
        f, b = form.strip().lower(), base.strip().lower()
        if f and b:
            cands.setdefault(f, set()).add((0, b))
    out = {}
    for f, cs in cands.items():
        best = min(cs, key=lambda c: (c[0], len(c[1]), c[1]))
        out[f] = best[1]
    return out


def weights_table(rows: list[tuple]) -> dict[str, float]:
    distinct = {(r[0].strip().lower(),) + tuple(r[1:]) for r in rows}
    by_term: dict[str, list[float]] = {}
    for r in distinct:
        by_term.setdefault(r[0], []).append(r[2])
    return {t: statistics.fmean(ws) for t, ws in by_term.items()}


def label(text: str, stops: set[str], forms: dict[str, str], weights: dict[str, float]):
    cleaned = clean(text)
    if cleaned == "":
        return None
    lemmas = [forms.get(t, t) for t in tokens(cleaned) if t.lower() not in stops]
    matched = [weights[x] for x in lemmas if x in weights]
    pol = round(sum(matched) / len(matched), 9) if matched else 0.0
    sentiment = "negative" if pol < 0 else "neutral" if pol == 0 else "positive"
    return cleaned, lemmas, pol, sentiment
