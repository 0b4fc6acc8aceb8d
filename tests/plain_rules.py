"""Plain-Python statements of the text, matching and graph rules, used as independent statements in the tests.

They follow the written rules literally (simple loops and dynamic programming), sharing no
code with the library.
"""

from __future__ import annotations

import re
from collections import Counter

WHITE = re.compile(r"\s+")
NON_WORD = re.compile(r"[^\w]+")


def keep_first_spelling(tokens: list[str]) -> str:
    seen, kept = set(), []
    for t in tokens:
        if t.lower() not in seen:
            seen.add(t.lower())
            kept.append(t)
    return " ".join(kept)


def dedupe_words(s: str) -> str:
    return keep_first_spelling(WHITE.split(s))


def dedupe_tokens(s: str) -> str:
    return keep_first_spelling(NON_WORD.split(s))


def normalise(s: str) -> str:
    return "".join(ch if ch.isalnum() else " " for ch in s.lower()).strip(" ")


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _slide(s: str, l: str) -> float:
    m, n = len(s), len(l)
    best = 0.0
    for start in range(-(m - 1), n):
        w = l[max(0, start):min(n, start + m)]
        if w:
            best = max(best, 200.0 * lcs(s, w) / (m + len(w)))
    return best


def partial_score(a: str, b: str) -> float:
    a, b = normalise(a), normalise(b)
    if not a or not b:
        return 0.0
    if len(a) == len(b):
        return max(_slide(a, b), _slide(b, a))
    s, l = (a, b) if len(a) < len(b) else (b, a)
    return _slide(s, l)


def neighbourhood_scores(edges: list[tuple[str, str]], roots: list[str]) -> dict[tuple[str, str], int]:
    """The three-hop visit score, traversed literally."""
    inc: dict[str, list[tuple[str, str]]] = {}
    for e in edges:
        inc.setdefault(e[0], []).append(e)
        if e[1] != e[0]:
            inc.setdefault(e[1], []).append(e)
    out: dict[tuple[str, str], int] = Counter()
    for r in set(roots):
        score: Counter = Counter()

        def visit(v):
            for s, d in inc.get(v, []):
                score[s] += 1
                score[d] += 1

        for near, far in ((0, 1), (1, 0)):
            first = [e[far] for e in edges if e[near] == r]
            for t in first:
                score[t] += 1
            for a in sorted(set(first)):
                visit(a)
                for b in sorted({e[0] for e in inc.get(a, [])}):
                    visit(b)
                for b in sorted({e[1] for e in inc.get(a, [])}):
                    visit(b)
        for t, v in score.items():
            if v > 0:
                out[(r, t)] = v
    return out


def ordered_scores(edges: list[tuple[str, str]], roots: list[str]) -> dict[tuple[str, str], int]:
    """The three-hop score whose last hop follows only the last neighbour reached, with edges
    in file order: outwards, the destinations of the last distinct source of inc(a); inwards,
    the sources of the last distinct destination."""
    def unique(seq):
        seen, out = set(), []
        for x in seq:
            if x not in seen:
                seen.add(x)
                out.append(x)
        return out

    def inc(v):
        return [e for e in edges if v in e]

    out: dict[tuple[str, str], int] = Counter()
    for r in set(roots):
        score: Counter = Counter()

        def visit(v):
            for s, d in inc(v):
                score[s] += 1
                score[d] += 1

        for near, far in ((0, 1), (1, 0)):
            first = [e[far] for e in edges if e[near] == r]
            for t in first:
                score[t] += 1
            for a in unique(first):
                visit(a)
                third = unique(e[near] for e in inc(a))
                for b in third:
                    visit(b)
                if third:
                    for d in unique(e[far] for e in inc(third[-1])):
                        visit(d)
        for t, v in score.items():
            if v > 0:
                out[(r, t)] = v
    return out
