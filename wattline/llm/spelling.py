"""Spelling variants: words of a corpus that are one edit apart, grouped under the most frequent spelling.

The vocabulary is sorted, so that words with a common beginning stand together. Going down the
list, the rows of the edit-distance matrix that belong to the beginning shared with the word
before are kept, and only the rest of the word adds rows; each row holds the three cells around
the diagonal, which is all that one edit can reach. Where no word is within one edit of a shared
beginning, the whole stretch of words that have it is skipped.

An edit near the start of a word leaves little of its beginning. Two words one edit apart agree
on the first or on the last half of the shorter one, so the list is kept twice, sorted by the
words and by the words read backwards, and each pair is found in one of them. The lists are cut
into blocks; a word is also sent to the blocks whose shared beginning is within one edit of its own.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package, written

#: The shortest word and the fewest uses that count, and how much more frequent a word's proper form must be.
MIN_LETTERS, MIN_USES, RATIO = 6, 5, 5
#: Words of a block, sampled words for each block to place its bounds, and words that a task counts at once.
BLOCK, SAMPLE, COUNTED = 10_000, 16, 100_000

#: For text in Latin-1, where a character is a byte: A-Z in lower case, a-z and U+00C0 to U+00FF as they are, else a space.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))
_LAST = chr(0x10FFFF)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n): how often each word of at least ``min_letters`` letters stands in ``text``.

    Words are runs of ``A-Z``, ``a-z`` and U+00C0 to U+00FF, of which A-Z are lower-cased. A null
    text has none; repeated rows count each time.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            part = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in uses], pa.string()),
                                               pa.array(list(uses.values()), pa.int64())], ["word", "n"])
            uses.clear()
            return part

        for batch in batches:
            for text in batch["text"]:
                words = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                uses.update([w for w in words if len(w) >= min_letters])
                if len(uses) > COUNTED:
                    yield rows()
        if uses:
            yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def may_meet(beginning: str, word: str) -> bool:
    """Whether some word with this ``beginning`` may be within one edit of ``word``."""
    same = len(os.path.commonprefix([beginning, word]))
    rest = beginning[same + 1:]
    return (same == len(beginning) or word.startswith(rest, same + 1) or word.startswith(rest, same)
            or word.startswith(beginning[same:], same + 1))


class Blocks:
    """A sorted list of words, cut at ``bounds``: which blocks a word lives in and visits."""

    def __init__(self, bounds: list[str]):
        self.bounds = bounds
        self.shared = ["", *[os.path.commonprefix(pair) for pair in zip(bounds, bounds[1:], strict=False)], ""]

    def of(self, word: str) -> Iterator[tuple[int, bool]]:
        """(block, whether the word lives there) for every block that may hold a word one edit away in the last half."""
        home = bisect_right(self.bounds, word)
        yield home, True
        half = word[:(len(word) - 1) // 2]
        for block in range(bisect_right(self.bounds, half), bisect_right(self.bounds, half + _LAST) + 1):
            if block != home and may_meet(self.shared[block], word):
                yield block, False


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (q, w) of all pairs one edit apart that agree on the first half of the shorter word, less half a letter.

    ``words`` is sorted and w is a place in it; q is a place in ``words + others``. Pairs with a
    less exact beginning may be left out.
    """
    queries = words + others
    lengths = np.array([len(word) for word in queries], np.int64)
    # One array of code points, with blanks between words for the cells that lie beyond their ends.
    codes = np.frombuffer(("\0\0" + "".join([word + "\0\0\0" for word in queries])).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths + 3) - lengths - 1
    exact = (lengths - 1) // 2
    every, none = np.arange(len(queries)), np.zeros(0, np.int64)
    one = np.ones(len(queries), np.int8)
    # A row: queries within one edit, and the distance of the beginning to theirs that is a letter shorter, as long, a letter longer.
    rows = [(every, 2 * one, 0 * one, one)]
    shared = [0, *[len(os.path.commonprefix(pair)) for pair in zip(words, words[1:], strict=False)], 0]
    found = [(none, none)]
    for at, word in enumerate(words):
        del rows[shared[at] + 1:]
        row, following = rows[-1], shared[at + 1]
        own_from = max(shared[at], following)
        for depth in range(len(rows), len(word) + 1):
            if depth == own_from + 1:
                # No other word of the list goes on from here, so the word itself needs no row.
                row = tuple([cells[row[0] != at] for cells in row])
            if row[0].size:
                q, short, same, long = row
                code, place = ord(word[depth - 1]), starts[q] + depth
                short = np.minimum(short + (codes[place - 2] != code), same + 1)
                same = np.minimum(np.minimum(same + (codes[place - 1] != code), long + 1), short + 1)
                long = np.minimum(long + (codes[place] != code), same + 1)
                near = np.where(depth > exact[q], np.minimum(np.minimum(short, same), long) < 2, same == 0)
                near &= lengths[q] >= depth - 1
                row = q[near], short[near], same[near], long[near]
            elif depth > following:
                break
            if depth <= following:
                rows.append(row)
        q, *cells = row
        if q.size:
            away = np.full(q.size, 2, np.int8)
            for more, cell in zip((-1, 0, 1), cells, strict=True):
                away = np.where(lengths[q] == len(word) + more, cell, away)
            hits = q[away == 1]
            found.append((hits, np.full(hits.size, at)))
    q, w = (np.concatenate(side) for side in zip(*found, strict=True))
    return q, w


def _searched(key: tuple, group: pa.Table) -> pa.Table:
    """(word, n_near, form, form_n): how many neighbours of each word a block holds, and the most frequent of them."""
    backwards = key[0].as_py()
    home = group["home"].to_numpy()
    texts, uses = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
    order = np.concatenate([np.flatnonzero(home)[np.argsort(texts[home], kind="stable")], np.flatnonzero(~home)])
    texts, uses = texts[order], uses[order]
    own = int(home.sum())
    q, w = near_pairs(texts[:own].tolist(), texts[own:].tolist())
    if backwards:
        texts = np.array([text[::-1] for text in texts], object)
    # Pairs that agree on the first half belong to the list sorted forwards, all others to the other one.
    first_half = np.array([a.startswith(b[:min(len(a), len(b)) // 2]) for a, b in zip(texts[q], texts[w], strict=True)], bool)
    q, w = q[first_half != backwards], w[first_half != backwards]
    rank = np.empty(len(texts), np.int64)
    rank[np.argsort(texts, kind="stable")] = np.arange(len(texts))
    best = np.lexsort((rank[w], -uses[w], q))
    asked, first, near = np.unique(q[best], return_index=True, return_counts=True)
    form = w[best][first]
    return pa.table({"word": pa.array(texts[asked], pa.string()), "n_near": pa.array(near, pa.int64()),
                     "form": pa.array(texts[form], pa.string()), "form_n": pa.array(uses[form], pa.int64())})


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for every word of ``words`` (word, n) that has others one edit away.

    An edit adds, removes or replaces one code point. ``best`` holds (form_n, form): the
    neighbour with the largest ``n``, of equal ones the first in code-point order.
    """
    ship_package(words.sparkSession)
    blocks = max(1, math.ceil(words.count() / BLOCK))
    sample = [r[0] for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE * blocks).collect()] if blocks > 1 else []
    lists = [Blocks(sorted(part)[SAMPLE::SAMPLE]) for part in (sample, [word[::-1] for word in sample])]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(back, block, text, n, home) for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True)
                    for back, text in ((False, word), (True, word[::-1])) for block, home in lists[back].of(text)]
            yield pa.RecordBatch.from_pylist([dict(zip(("back", "block", "word", "n", "home"), row, strict=True)) for row in rows], kinds)

    kinds = pa.schema([("back", pa.bool_()), ("block", pa.int32()), ("word", pa.string()), ("n", pa.int64()), ("home", pa.bool_())])
    found = (words.select("word", F.col("n").cast("long").alias("n"))
             .mapInArrow(dealt, "back boolean, block int, word string, n long, home boolean")
             .repartition(2 * blocks, "back", "block").groupBy("back", "block")
             .applyInArrow(_searched, "word string, n_near long, form string, form_n long"))
    least = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), least.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("form_n"), "best.form").alias("best"))


def spelling_variants(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words`` (word, n), each listed once.

    A word's ``form`` is its neighbour with the largest ``n``, if that is at least ``ratio`` times
    its own; ``form_n`` is that form's ``n``. ``root`` follows forms to the last one, and is the
    word itself where it has no form. ``n_near`` counts all neighbours. ``ratio`` must be above 1,
    which keeps chains of forms short and free of circles. Rows without a word are left out.
    """
    words = cut_lineage(words.where("word is not null").select("word", "n"))
    known = (words.join(neighbours(words), "word", "left")
             .withColumn("best", F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best"))))
    known = cut_lineage(known.select("word", "best.form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best.form_n"))
    most = words.agg(F.max("n")).first()[0] or 1
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    # Each turn doubles the steps taken, and a chain has no more steps than n can grow by the ratio.
    for _ in range(math.ceil(math.log2(max(1.0, math.log(max(most, 2), ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES, ratio: float = RATIO) -> DataFrame:
    """``spelling_variants`` of the words that stand at least ``min_uses`` times in ``docs``."""
    return spelling_variants(written(word_counts(docs, min_letters).where(F.col("n") >= min_uses), "vocabulary"), ratio)
