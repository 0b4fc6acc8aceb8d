"""Partial similarity of two strings, vectorised with numpy.

The score slides the shorter string ``s`` along the longer one ``l`` (windows clipped at
either end included) and scores each window ``w`` as ``200 * LCS(s, w) / (len(s) + len(w))``,
keeping the maximum; equal lengths are tried both ways. Containment scores exactly 100.

LCS uses the bit-parallel recurrence ``V' = (V + (V & M[c])) | (V - (V & M[c]))`` over a
64-bit word per (candidate, window), so one pass over the window characters scores every
window of every candidate at once. Patterns longer than 64 characters fall back to the same
recurrence on Python integers.
"""

from __future__ import annotations

import numpy as np

WORD = 64


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)


def _lcs_of_beginnings(s: str, text: str) -> list[int]:
    """LCS of ``s`` with the first 1, 2, 3... characters of ``text``."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(s):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = v = (1 << len(s)) - 1
    out = []
    for ch in text:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
        out.append(len(s) - v.bit_count())
    return out


def _edge_windows(s: str, l: str) -> tuple[float, int]:
    """Best score of ``s``, the shorter or equally long string, over the windows at either end of ``l``,
    and its LCS with all of ``l``. These windows are the beginnings of ``l``, or of both strings
    reversed, so that two passes score them all."""
    m = len(s)
    ahead = _lcs_of_beginnings(s, l)
    behind = _lcs_of_beginnings(s[::-1], l[::-1][:m - 1])
    return max((200.0 * lcs / (m + k) for part in (ahead[:m], behind) for k, lcs in enumerate(part, 1)), default=0.0), ahead[-1]


def _partial_big(s: str, l: str) -> float:
    """Best window score of ``s``, the shorter or equally long string.

    A window shares at most as much with ``s`` as all of ``l`` does, and one character more than the
    window before it; those that can't beat the best score are passed over.
    """
    m = len(s)
    best, shared = _edge_windows(s, l)
    start = 1
    while start <= len(l) - m and 200.0 * shared / (m + m) > best:
        lcs = _lcs_of_beginnings(s, l[start:start + m])[-1]
        best = max(best, 200.0 * lcs / (m + m))
        start += max(int(best * m / 100 + 1e-6) + 1 - lcs, 1)
    return best


def _bound_big(a: str, b: str) -> float:
    """Highest score that two strings can reach, by what they share as a whole."""
    s, l = sorted((a, b), key=len)
    edges, shared = _edge_windows(s, l)
    if len(a) == len(b):
        edges = max(edges, _edge_windows(l, s)[0])
    return max(edges, 100.0 * shared / len(s))


def partial_scalar(a: str, b: str) -> float:
    """Plain implementation for one pair (dynamic programming over windows), for checks."""
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    if a in b:
        return 100.0
    best = _partial_big(a, b)
    if len(a) == len(b):
        best = max(best, _partial_big(b, a))
    return best


def _pattern_masks(patterns: list[str], alphabet: dict[str, int]) -> np.ndarray:
    pm = np.zeros((len(patterns), len(alphabet) + 1), dtype=np.uint64)
    for r, p in enumerate(patterns):
        for i, ch in enumerate(p):
            pm[r, alphabet[ch]] |= np.uint64(1) << np.uint64(i)
    return pm


def _popcount(v: np.ndarray) -> np.ndarray:
    v = v - ((v >> np.uint64(1)) & np.uint64(0x5555555555555555))
    v = (v & np.uint64(0x3333333333333333)) + ((v >> np.uint64(2)) & np.uint64(0x3333333333333333))
    v = (v + (v >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)
    return ((v * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.int64)


def _slide_patterns_over_text(pm: np.ndarray, plen: np.ndarray, text_codes: np.ndarray) -> np.ndarray:
    """Best window score of many short patterns (rows of ``pm``) slid over one text."""
    n = len(text_codes)
    mmax = int(plen.max())
    starts = np.arange(-(mmax - 1), n)
    v = np.full((len(plen), len(starts)), np.uint64(0xFFFFFFFFFFFFFFFF), dtype=np.uint64)
    for j in range(mmax):
        p = starts + j
        inside = (p >= 0) & (p < n)
        c = np.where(inside, text_codes[np.clip(p, 0, max(n - 1, 0))], pm.shape[1] - 1)
        eq = pm[:, c]
        eq[plen <= j, :] = 0
        u = v & eq
        v = (v + u) | (v - u)
    full = np.where(plen >= WORD, np.uint64(0xFFFFFFFFFFFFFFFF),
                    (np.uint64(1) << plen.astype(np.uint64)) - np.uint64(1))
    lcs = plen[:, None] - _popcount(v & full[:, None])
    wlen = np.clip(np.minimum(n, starts[None, :] + plen[:, None]) - np.maximum(0, starts)[None, :], 0, None)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(wlen > 0, 200.0 * lcs / (plen[:, None] + wlen), 0.0)
    return score.max(axis=1)


def _slide_pattern_over_texts(pm_row: np.ndarray, m: int, texts: np.ndarray, tlen: np.ndarray) -> np.ndarray:
    """Best window score of one short pattern slid over many texts (rows of ``texts``)."""
    nmax = int(tlen.max())
    starts = np.arange(-(m - 1), nmax)
    v = np.full((len(tlen), len(starts)), np.uint64(0xFFFFFFFFFFFFFFFF), dtype=np.uint64)
    blank = len(pm_row) - 1
    for j in range(m):
        p = starts + j
        inside = (p[None, :] >= 0) & (p[None, :] < tlen[:, None])
        c = np.where(inside, texts[:, np.clip(p, 0, nmax - 1)], blank)
        u = v & pm_row[c]
        v = (v + u) | (v - u)
    full = np.uint64(0xFFFFFFFFFFFFFFFF) if m >= WORD else (np.uint64(1) << np.uint64(m)) - np.uint64(1)
    lcs = m - _popcount(v & full)
    wlen = np.clip(np.minimum(tlen[:, None], starts[None, :] + m) - np.maximum(0, starts)[None, :], 0, None)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(wlen > 0, 200.0 * lcs / (m + wlen), 0.0)
    return score.max(axis=1)


def _window_bound(known: np.ndarray, m: int, tlen: np.ndarray) -> np.ndarray:
    """Highest score that windows of ``m`` characters can reach over each text (a row of ``known``, which
    marks the characters that the pattern has anywhere), if all of these matched in order."""
    width = known.shape[1]
    before = np.zeros((len(known), width + 1), dtype=np.int32)
    np.cumsum(known, axis=1, out=before[:, 1:])
    starts = np.arange(-(m - 1), width)
    lo, hi = np.maximum(starts, 0), np.minimum(starts + m, width)
    wlen = np.clip(np.minimum(tlen[:, None], hi) - lo, 0, None)
    return (200.0 * (before[:, hi] - before[:, lo]) / (m + wlen)).max(axis=1)


class PartialScorer:
    """Scores labels against one fixed candidate list, whose characters are counted once."""

    #: Candidates scored first, to learn what the others have to reach, and most candidates scored at once.
    FIRST, AT_ONCE = 32, 4000

    BUCKETS = ((1, 9), (9, 17), (17, 33), (33, WORD))
    TEXT_BUCKETS = ((1, 33), (33, 129), (129, 1 << 30))

    def __init__(self, candidates: list[str]):
        self.candidates = list(candidates)
        self.lens = np.fromiter((len(c) for c in self.candidates), dtype=np.int64,
                                count=len(self.candidates))
        k = len(self.candidates)
        text = "".join(self.candidates)
        letters, codes = np.unique(_codes(text), return_inverse=True)
        self.alphabet = {chr(letter): code for code, letter in enumerate(letters.tolist())}
        self.blank = len(letters)
        rows = np.repeat(np.arange(k), self.lens)
        places = np.arange(len(text)) - np.repeat(np.cumsum(self.lens) - self.lens, self.lens)
        self.codes = np.full((k, max(int(self.lens.max()) if k else 0, 1)), self.blank, dtype=np.int32)
        self.codes[rows, places] = codes
        #: How often each character (row) occurs in each candidate (column).
        self.counts = np.zeros((self.blank + 1, k), dtype=np.int32)
        np.add.at(self.counts, (codes, rows), 1)

    def _masks(self, rows: np.ndarray) -> np.ndarray:
        """Where each character stands in the candidates at ``rows``, as one bit a place."""
        pm = np.zeros((len(rows), self.blank + 1), dtype=np.uint64)
        at = np.arange(len(rows))
        for i in range(min(int(self.lens[rows].max()), WORD)):
            pm[at, self.codes[rows, i]] |= np.uint64(1) << np.uint64(i)
        pm[:, self.blank] = 0
        return pm

    def _contained(self, label: str, i: int) -> bool:
        c = self.candidates[i]
        return bool(c) and ((c in label) if len(c) <= len(label) else (label in c))

    def best(self, label: str) -> tuple[int, float]:
        """Position and score of the best candidate, the first of equal ones.

        A window can't match more characters than both strings have in common, nor more than the
        window shares with the other string. Only candidates that could reach the best score found
        so far are scored, so the answer is that of scoring them all.
        """
        n = len(label)
        if not label or not self.candidates:
            return 0, 0.0
        letters: dict[int, int] = {}
        for ch in label:
            if ch in self.alphabet:
                letters[self.alphabet[ch]] = letters.get(self.alphabet[ch], 0) + 1
        common = np.zeros(len(self.candidates), dtype=np.int32)
        for code, times in letters.items():
            common += np.minimum(self.counts[code], times)
        shorter = np.minimum(self.lens, n)
        for i in np.nonzero((common == shorter) & (shorter > 0))[0]:
            if self._contained(label, i):
                return int(i), 100.0
        bound = 200.0 * common / np.maximum(shorter + common, 1)
        if not bound.any():
            return 0, 0.0
        first = np.argsort(-bound, kind="stable")[:self.FIRST]
        reached = self.scores(label, first).max()
        left = np.nonzero(bound >= reached)[0]
        bound = self._bounds(label, left)
        reached = max(reached, self.scores(label, left[np.argsort(-bound, kind="stable")[:self.FIRST]]).max())
        left = left[bound >= reached]
        scores = self.scores(label, left)
        pick = int(scores.argmax())
        return int(left[pick]), float(scores[pick])

    def _bounds(self, label: str, rows: np.ndarray) -> np.ndarray:
        """What the candidates at ``rows`` can score at most, by the characters in each window. In long
        texts nearly all characters occur everywhere, so they are compared as a whole."""
        n, lens = len(label), self.lens[rows]
        out = np.zeros(len(rows))
        codes = np.array([self.alphabet.get(ch, self.blank) for ch in label], dtype=np.int64)
        for m in np.unique(lens[(lens > 0) & (lens <= n)]):
            at = np.nonzero(lens == m)[0]
            known = self.counts[codes[:, None], rows[at]].T > 0
            known[:, codes == self.blank] = False
            out[at] = _window_bound(known, int(m), np.full(len(at), n))
        at = np.nonzero(lens >= n)[0]
        if len(at):
            has = np.zeros(self.blank + 1, dtype=bool)
            has[codes] = True
            has[self.blank] = False
            out[at] = np.maximum(out[at], _window_bound(has[self.codes[rows[at], :int(lens[at].max())]], n, lens[at]))
        for i in np.nonzero(lens >= WORD)[0] if n >= WORD else ():
            out[i] = _bound_big(label, self.candidates[rows[i]])
        return out

    def scores(self, label: str, rows: np.ndarray | None = None) -> np.ndarray:
        """The score of every candidate, or of those at ``rows``."""
        if rows is None:
            rows = np.arange(len(self.candidates))
        out = np.zeros(len(self.candidates), dtype=np.float64)
        for start in range(0, len(rows) if label else 0, self.AT_ONCE):
            self._score(label, rows[start:start + self.AT_ONCE], out)
        return out[rows]

    def _score(self, label: str, rows: np.ndarray, out: np.ndarray) -> None:
        cands, lens, n = self.candidates, self.lens, len(label)
        contained = np.fromiter((self._contained(label, i) for i in rows), dtype=bool, count=len(rows))
        out[rows[contained]] = 100.0
        todo = rows[~contained & (lens[rows] > 0)]
        if len(todo) == 0:
            return
        label_codes = np.array([self.alphabet.get(ch, self.blank) for ch in label], dtype=np.int64)

        short = todo[lens[todo] <= n]
        small = short[lens[short] < WORD]
        for lo, hi in self.BUCKETS:
            grp = small[(lens[small] >= lo) & (lens[small] < hi)]
            if len(grp):
                out[grp] = _slide_patterns_over_text(self._masks(grp), lens[grp], label_codes)
        for i in short[lens[short] >= WORD]:
            out[i] = _partial_big(cands[i], label)

        long_ = todo[lens[todo] >= n]
        if len(long_):
            if n < WORD:
                pm_row = np.zeros(self.blank + 1, dtype=np.uint64)
                for i, code in enumerate(label_codes):
                    if code != self.blank:
                        pm_row[code] |= np.uint64(1) << np.uint64(i)
                for lo, hi in self.TEXT_BUCKETS:
                    grp = long_[(lens[long_] >= lo) & (lens[long_] < hi)]
                    if not len(grp):
                        continue
                    width = int(lens[grp].max())
                    scores = _slide_pattern_over_texts(pm_row, n, self.codes[grp, :width], lens[grp])
                    out[grp] = np.maximum(out[grp], scores)
            else:
                for i in long_:
                    out[i] = max(out[i], _partial_big(label, cands[i]))


def partial_scores(label: str, candidates: list[str]) -> np.ndarray:
    """Partial similarity of one (normalised) label against many (normalised) candidates."""
    return PartialScorer(candidates).scores(label)
