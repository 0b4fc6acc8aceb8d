"""Personal data in documents: values found by their form, and words that give such values away.

Addresses, card and phone numbers have a form and are found by it. Removing them isn't enough
when other words of the document reveal them: someone who reads the word can infer the value.
How strongly it does is estimated over the whole corpus (Sanchez and Batet, 2016): the pointwise
mutual information of word and value, as a share of all the information in the value. Words that
disclose more than a threshold are generalised wherever they stand in a document with the value.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package, written
from .words import bit_map

KINDS = ("email", "ip", "card", "phone", "term")
#: A word must disclose this share of a value, at a lower bound so many standard errors below the estimate.
DISCLOSURE, ERRORS = 0.9, 1.0
#: Size of the bit map that picks out the corpus words to count, and how many words a task counts at once.
MAP_WORDS, COUNTED = 1 << 20, 300_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def values(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value in ``text``, by kind as in ``KINDS``, then by start.

    Within a kind, matches are the leftmost that don't overlap. A match that fails its check
    (parts up to 255, 13 to 19 digits with a right check digit, 9 to 15 digits) is dropped.
    """
    found = [("email", *span) for span in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found.extend(("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return found


def _terms(text: str) -> set[str]:
    return {word.lower() for word in set(_WORD.findall(text))}


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _scanned(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_hash, spans, held, text): the values in every row of ``docs`` and their hashes; ``text`` only where there are any."""
    ship_package(docs.sparkSession)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            spans = [values(text) for text in texts]
            held = [list({xxhash.xxh64_intdigest(text[a:b].lower().encode()) - (1 << 63) for _, a, b in found})
                    for text, found in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["text_hash"],
                 pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in spans], pa.list_(_SPAN)),
                 pa.array(held, pa.list_(pa.int64())),
                 pa.array([text if found else None for text, found in zip(texts, spans, strict=True)], pa.string())],
                ["row", "doc_id", "text_hash", "spans", "held", "text"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"), "text")
    kinds = f"row long, doc_id long, text_hash long, spans {_SPANS}, held array<long>, text string"
    return written(rows.mapInArrow(scanned, kinds), "private-values")


def _uses(docs: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """(term, h, uses): in how many rows of ``docs`` each term stands, for terms whose hash ``h`` the bit map ``among`` may hold."""
    sent = docs.sparkSession.sparkContext.broadcast(among)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            h = np.array([xxhash.xxh64_intdigest(term.encode()) for term in uses], np.uint64)
            part = pa.RecordBatch.from_arrays(
                [pa.array(list(uses), pa.string()), pa.array(h.view(np.int64)), pa.array(list(uses.values()), pa.int64())],
                ["term", "h", "uses"])
            uses.clear()
            if sent.value is None:
                return part
            word = sent.value[(h >> np.uint64(6)) % np.uint64(MAP_WORDS)]
            return part.filter(pa.array((word >> (h & np.uint64(63)) & np.uint64(1)).astype(bool)))

        for batch in batches:
            for text in batch["text"]:
                uses.update(_terms(text.as_py() or ""))
                if len(uses) > COUNTED:
                    yield rows()
        if uses:
            yield rows()

    return docs.select("text").mapInArrow(counted, "term string, h long, uses long").groupBy("term", "h").agg(F.sum("uses").alias("uses"))


def disclosed(together: Column, documents: int) -> Column:
    """The share of a value's information that a term surely gives away; ``uses`` and ``held`` are columns.

    ``together`` of the ``uses`` documents with the term hold the value, and ``held`` of all
    ``documents`` do. With P(value | term) at the lower end of its confidence interval (Wilson's),
    the share is ``log(P(value | term) / P(value)) / log(1 / P(value))``.
    """
    uses, square = F.col("uses"), ERRORS ** 2
    part = together / uses
    sure = (part + square / (2 * uses) - ERRORS * F.sqrt(part * (1 - part) / uses + square / (4 * uses * uses))) / (1 + square / uses)
    known = F.log(F.lit(float(max(documents, 2))) / F.col("held"))
    return F.when(known > 0, 1 + F.log(sure) / known).otherwise(0.0)


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(row, terms): the terms in a row of ``found`` that give away at least ``DISCLOSURE`` of a value there.

    All counts are of whole documents and cover the whole corpus. Values that stand in the same
    documents are disclosed by the same terms and count as one, so a long list of addresses
    costs no more than a single one.
    """
    documents, holders = found.count(), found.where("text is not null")
    each = holders.select("row", F.explode("held").alias("value"))
    places = each.groupBy("value").agg(F.count("*").alias("held"), F.expr("bit_xor(xxhash64(row))").alias("a"),
                                       F.expr("bit_xor(xxhash64(row, 1))").alias("b"))
    kinds = cut_lineage(each.join(places, "value").select("row", "held", "a", "b").distinct())
    # A term in more documents than this can't disclose any value.
    most = kinds.agg(F.max(F.col("held") * F.pow(F.lit(float(documents)) / F.col("held"), F.lit(1 - DISCLOSURE)))).first()[0] or 0.0
    near = bit_map(_uses(holders).where(F.col("uses") <= most + 1), "h", MAP_WORDS)
    uses = _uses(docs, near).where(F.col("uses") <= most + 1).select("term", "uses")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                terms = list(_terms(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(terms), pa.int64()), pa.array(terms, pa.string())], ["row", "term"])

    pairs = written(holders.select("row", "text").mapInArrow(split, "row long, term string").join(uses, "term").join(kinds, "row")
                    .where(disclosed(F.least("uses", "held"), documents) >= DISCLOSURE), "private-terms")
    sure = (pairs.groupBy("a", "b", "term", "uses", "held").agg(F.count("*").alias("together"))
            .where(disclosed(F.col("together"), documents) >= DISCLOSURE).select("a", "b", "term"))
    return pairs.join(sure, ["a", "b", "term"]).groupBy("row").agg(F.collect_set("term").alias("terms"))


def _term_spans(text: str, spans: list[dict], terms: set[str]) -> list[dict]:
    """Every place in ``text`` where one of ``terms`` stands outside ``spans``, in order."""
    taken = bytearray(len(text))
    for s in spans:
        taken[s["start"]:s["end"]] = b"\1" * (s["end"] - s["start"])
    return [{"kind": "term", "start": m.start(), "end": m.end()} for m in _WORD.finditer(text)
            if m[0].lower() in terms and not any(taken[m.start():m.end()])]


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans) for every row of ``docs``: its values, then all uses of the words that disclose them.

    ``spans`` holds (kind, start, end) in code points, end exclusive, by kind as in ``KINDS``, then
    by start. A null or empty text has none. Repeated rows are treated alike.
    """
    found = _scanned(docs)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"], batch["spans"], batch["terms"], strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([_term_spans(t.as_py(), s.as_py(), set(w.as_py())) for t, s, w in rows], pa.list_(_SPAN))],
                ["row", "more"])

    more = (found.select("row", "text", "spans").where("text is not null").join(disclosing_terms(docs, found), "row")
            .select("row", "text", "spans", "terms").mapInArrow(placed, f"row long, more {_SPANS}"))
    spans = F.concat("spans", F.coalesce("more", F.array().cast(_SPANS)))
    return (found.select("row", "doc_id", "text_hash", "spans").join(more, "row", "left")
            .select("doc_id", "text_hash", spans.alias("spans")))


def span_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts and places of ``private_spans``.

    ``base_sha256`` is the fingerprint of the values' spans alone, ``spans`` lists all of them.
    """
    found = private_spans(docs)

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS[:-1]]
    return found.select("doc_id", *counts,
                        F.sha2(text(F.filter("spans", lambda s: s.kind != "term")), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; spans that overlap are one."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += text[at:start], f"<{kind}>"
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal values and disclosing words generalised to their kind, as in ``<email>``.

    Places belong to a row's id and text together, so an id that stands for several texts does no
    harm, and rows without an id are treated like others. Texts without values stay as they are.
    """
    ship_package(docs.sparkSession)
    spans = (private_spans(docs).where("size(spans) > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.first("spans").alias("_spans")))

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([text and redacted(text, [(s["start"], s["end"], s["kind"]) for s in found or ()])
                         for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    changed = F.when(F.col("_spans").isNotNull(), F.col("text"))
    return docs.join(spans, same, "left").withColumn("text", F.coalesce(without(changed, "_spans"), "text")).select(*docs.columns)
