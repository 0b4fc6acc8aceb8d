"""Repeated lines across documents: exact copies and lines that differ by one word.

Near copies are found by a deletion-neighbourhood join. Two lines are one word apart exactly when
they agree after one word is taken out of one or both, so each line is emitted under the hash of
every form that lacks one word, and lines with an equal form meet in a join. The key also says
where the word was taken out: forms that agree although the words came from different places are
two edits apart and do not count. The words of every pair that meets are then compared.

A line has as many forms as words, so a first pass leaves out lines that can't have a partner:
lines one word apart share their first or their second half. The halves that different lines share
are marked in a bit map of fixed size, and only lines (and only places in them) that the map lets
through are emitted. A crowded map lets more through and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, written
from .words import BLANK, bit_map

#: A line of one word has nothing left to share once that word differs: it is compared for equality only.
MIN_WORDS = 2
#: Near lines are deleted from so many words on, where the word that differs is at most a fifth of the line.
DROP_WORDS = 5
MAP_WORDS = 1 << 20
_SEED = 42
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, text, h, c): every line that has a word, with its number and two hashes."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
            .where(F.col("text").rlike(f"[^{BLANK}]"))
            .withColumns({"h": F.xxhash64("text"), "c": F.crc32("text")}))


def _halves() -> Column:
    """Hashes of the first and last words of ``text`` that a line one word apart may share, for lines of ``n`` words."""
    parts = [F.expr(f"xxhash64({part})") for half in ("n div 2", "(n - 1) div 2") for part in (
        f"substring_index(text, ' ', int({half}))", f"concat(substring_index(text, ' ', -int({half})), '\n')")]
    return F.when(F.size(F.array_remove(F.split("text", " "), "")) >= MIN_WORDS, F.array_distinct(F.array(*parts)))


def _filled(words: list[str]) -> int:
    """How many of ``words`` aren't empty, as those between the spaces of an indent are."""
    return len(words) - words.count("")


def _deletions(text: str, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Keys and roles of the forms of a line that may meet another line's, or None.

    Roles: 0, one word replaced; 1, a longer line without one word; 2, a shorter line as it is.
    """
    words = text.split(" ")
    n = len(words)
    if _filled(words) < MIN_WORDS:
        return None
    open_from, open_to = n, 0
    for half in {n // 2, (n - 1) // 2}:
        for part, back in ((" ".join(words[:half]), False), (" ".join(words[n - half:]) + "\n", True)):
            h = xxhash.xxh64_intdigest(part.encode(), _SEED)
            if int(shared[(h >> 6) % MAP_WORDS]) >> (h & 63) & 1:
                open_from, open_to = (0, max(open_to, n - half)) if back else (min(open_from, half), n)
    if open_from >= open_to:
        return None
    hashes = np.array([xxhash.xxh64_intdigest(w.encode(), _SEED) for w in words], np.uint64)
    powers = np.multiply.accumulate(np.array([1] + [_FACTOR] * (n - 1), np.uint64))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    place = np.arange(open_from, open_to)
    without = before[place] + (before[n] - before[place + 1]) * np.uint64(_INVERSE)
    replaced = (without ^ (place.astype(np.uint64) + np.uint64(n << 32)) * np.uint64(_INVERSE)) * np.uint64(_FACTOR)
    return (np.concatenate([replaced, without, before[n:]]).view(np.int64),
            np.repeat(np.array([0, 1, 2], np.int8), [place.size, place.size, 1]))


def _in_order(batch: pa.RecordBatch) -> Iterator[tuple[int, int, str]]:
    """(doc_id, number, line) of every line in ``batch``, by document id, then by number, whatever the order of its rows."""
    ids = batch["doc_id"].to_numpy()
    for doc_id, rows in groupby(np.argsort(ids, kind="stable").tolist(), lambda row: int(ids[row])):
        lines = [line for row in rows for line in enumerate((batch["text"][row].as_py() or "").split("\n"))]
        for number, line in sorted(lines, key=lambda x: x[0]):
            yield doc_id, number, line


def _forms(docs: DataFrame, shared: np.ndarray) -> DataFrame:
    """(form, role, doc_id, line, h) for every line that ``shared`` lets through.

    A line that a batch of rows holds several times is emitted once, at its earliest place there.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(shared)

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[str] = set()
            found: list[tuple] = []
            size = 0

            def rows() -> pa.RecordBatch:
                lengths = [f[0].size for f in found]
                own = [np.repeat(np.array(column, np.int64), lengths) for column in zip(*[f[2:] for f in found], strict=True)]
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found])),
                     pa.array(own[0]), pa.array(own[1].astype(np.int32)), pa.array(own[2])],
                    ["form", "role", "doc_id", "line", "h"])

            for doc_id, number, line in _in_order(batch):
                if line not in seen and (got := _deletions(line, sent.value)):
                    seen.add(line)
                    h = xxhash.xxh64_intdigest(line.encode(), _SEED)
                    found.append((*got, doc_id, number, h - (h >> 63 << 64)))
                    size += got[0].size
                    if size > 100_000:
                        yield rows()
                        found, size = [], 0
            if found:
                yield rows()

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        forms, "form long, role byte, doc_id long, line int, h long")


def changed_words(a: str, b: str) -> str | None:
    """The words, joined by a space, in which two lines one word apart differ; None if they are further apart or equal."""
    a, b = a.split(" "), b.split(" ")
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    for gone, come in ((1, 1), (1, 0), (0, 1)):
        if (len(a) - gone == len(b) - come and a[same + gone:] == b[same + come:]
                and (words := a[same:same + gone] + b[same:same + come])):
            return " ".join(words)
    return None


def _texts(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """(h, text): the lines whose hashes ``asked`` lists; a bit map leaves out most others before anything is shuffled."""
    sent = docs.sparkSession.sparkContext.broadcast(bit_map(asked, "h", MAP_WORDS))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[int, str] = {}
            for text in batch["text"]:
                for line in (text.as_py() or "").split("\n"):
                    h = xxhash.xxh64_intdigest(line.encode(), _SEED)
                    if int(sent.value[(h >> 6) % MAP_WORDS]) >> (h & 63) & 1:
                        held[h - (h >> 63 << 64)] = line
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array(list(held.values()), pa.string())], ["h", "text"])

    return docs.select("text").mapInArrow(found, "h long, text string").join(asked, "h", "left_semi").dropDuplicates(["h"])


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(h, near): the earliest line near each line of ``pairs`` (h, other), as (doc_id, line, changed), by comparing their words."""
    texts = written(_texts(docs, pairs.select(F.explode(F.array("h", "other.h")).alias("h")).distinct()), "near-lines")

    @F.arrow_udf("string")
    def changed(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([changed_words(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.string())

    return (pairs.join(texts.withColumnRenamed("text", "_own"), "h")
            .join(texts.select(F.col("h").alias("_h"), F.col("text").alias("_other")), F.col("other.h") == F.col("_h"))
            .withColumn("changed", changed("_own", "_other")).where("changed is not null")
            .groupBy("h").agg(F.min(F.struct("other.doc_id", "other.line", "changed")).alias("near")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row for every line that an earlier one repeats: (doc_id, line, line_hash, kind, first_doc_id, first_line).

    Lines are ordered by document id, then by their number from 0. ``kind`` is 'copy' for a line
    whose exact text stands earlier, and 'near' for one of at least ``MIN_WORDS`` words where an
    earlier line is reached by replacing, adding or removing one word (words are what stands
    between single spaces; empty ones don't count towards the least number). Whatever the order of events, the earliest line of a group never
    appears here. Lines without a word are never reported, nor are documents without text. A
    document id that occurs in several rows counts as one document, so a repeated row does not
    make its lines repeated; rows without an id are left alone.
    """
    return _repeats(docs).drop("changed")


def _repeats(docs: DataFrame) -> DataFrame:
    """``repeated_lines`` and ``changed``: the words in which a near line differs from the earlier one."""
    named = docs.where("doc_id is not null")
    at = F.struct("doc_id", "line")
    lines = _lines(named)
    known = written(lines.withColumn("n", F.size(F.split("text", " "))).withColumn("halves", _halves()).groupBy("h", "c").agg(
        F.min(at).alias("first"), F.count("*").alias("uses"), F.first("halves").alias("halves")), "distinct-lines")

    halves = known.select("h", F.explode("halves").alias("half")).groupBy("half").agg(F.min("h").alias("a"), F.max("h").alias("b"))
    shared = bit_map(halves.where("a != b"), "half", MAP_WORDS)

    forms = written(_forms(named, shared), "line-forms").select("form", "role", F.struct("doc_id", "line", "h").alias("own"))
    firsts = (forms.groupBy("form").agg(F.min(F.when(F.col("role") != 1, F.col("own"))).alias("whole"),
                                        F.min(F.when(F.col("role") != 2, F.col("own"))).alias("cut"),
                                        F.min("own.h").alias("a"), F.max("own.h").alias("b"))
              .where("a != b").drop("a", "b"))
    other = F.when(F.col("role") == 2, F.col("cut")).otherwise(F.col("whole"))
    pairs = (forms.join(firsts, "form").select("own", other.alias("other")).where("other < own and other.h != own.h")
             .groupBy("own.h", F.col("other.h").alias("_other")).agg(F.min("other").alias("other")).drop("_other"))
    near = _verified(written(pairs, "near-pairs"), named)

    # A line is near an earlier one only if that stands before the line's own first use.
    verdicts = (known.select("h", "c", "first", "uses").join(near, "h", "left")
                .withColumn("near", F.when(F.struct("near.doc_id", "near.line") < F.col("first"), F.col("near")))
                .where("uses > 1 or near is not null"))
    is_copy = at > F.col("first")
    source = F.when(is_copy, F.col("first")).otherwise(F.struct("near.doc_id", "near.line"))
    return (lines.select("doc_id", "line", "h", "c").join(verdicts, ["h", "c"])
            .where(is_copy | F.col("near").isNotNull())
            .select("doc_id", "line", F.col("h").alias("line_hash"), F.when(is_copy, "copy").otherwise("near").alias("kind"),
                    source["doc_id"].alias("first_doc_id"), source["line"].alias("first_line"), "near.changed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` reports; every document stays, perhaps empty.

    Near lines of fewer than ``DROP_WORDS`` words stay: the word that differs may be all they say.
    So do those that differ in a word with a digit or a capital letter: another number or name is
    another fact.
    """
    ship_package(docs.sparkSession)
    same_facts = (F.col("kind") == "copy") | ~F.col("changed").rlike(r"[\p{N}\p{Lu}]")
    drop = _repeats(docs).where(same_facts).groupBy("doc_id").agg(F.collect_set(F.struct("line", "line_hash", "kind")).alias("_drop"))

    @F.arrow_udf("string")
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept = []
        for text, lines in zip(texts, drops, strict=True):
            gone = {d["line"]: (d["line_hash"] % (1 << 64), d["kind"]) for d in lines.as_py() or ()}
            whole = text.as_py()
            kept.append(whole and "\n".join(
                line for i, line in enumerate(whole.split("\n"))
                if i not in gone or xxhash.xxh64_intdigest(line.encode(), _SEED) != gone[i][0]
                or gone[i][1] == "near" and _filled(line.split(" ")) < DROP_WORDS))
        return pa.array(kept, pa.string())

    changed = F.when(F.col("_drop").isNotNull(), F.col("text"))
    return (docs.join(drop.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")
            .withColumn("text", F.coalesce(without(changed, "_drop"), "text")).select(*docs.columns))
