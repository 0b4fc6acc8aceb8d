"""Column expressions over the words of a text, shared by the corpus operators."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"\x20\x09-\x0D"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order: maximal runs of non-blank characters. Null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANK}]+"), "")


def bit_map(hashes: DataFrame, column: str, words: int) -> np.ndarray:
    """A map of ``64 * words`` bits in which every 64-bit hash in ``column`` has set its own.

    The map has the same size for any input and can be sent to all tasks: a hash whose bit isn't
    set is not among ``hashes``, one whose bit is set may be.
    """
    marks = (hashes.groupBy(F.expr(f"pmod(shiftrightunsigned({column}, 6), {words})").alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, int({column} & 63)))").alias("bits")).toPandas())
    bits = np.zeros(words, np.uint64)
    bits[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, column: str) -> Column:
    """Whether the bit of the hash in ``column`` is set in a ``bit_map``."""
    held = F.from_json(F.lit(json.dumps(bits.view(np.int64).tolist())), "array<long>")
    word = F.get(held, F.expr(f"int(pmod(shiftrightunsigned({column}, 6), {len(bits)}))"))
    return F.expr(f"shiftleft(1L, int({column} & 63))").bitwiseAND(word) != 0
