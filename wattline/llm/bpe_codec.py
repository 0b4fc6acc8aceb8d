"""Encode and decode documents with a public BPE tokenizer, reusing chunks that texts share.

Texts are cut where a rolling hash of the last 32 bytes says so. The cut points depend on the
words around them alone, so copies, quotations and boilerplate give the same chunks wherever
they stand, and each chunk is encoded once in a Python worker. A cut may fall inside a word: the
text around every join is encoded anew, from the last space before it to the first space after
it, where the tokenizer cannot merge across and both sides therefore agree exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tokens import WordEncoder, opened

#: Mean bytes of a chunk, the longest chunk remembered, and how many a worker remembers.
CHUNK = 512
LONGEST = 8192
MOST = 40_000
_STRETCH = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15


def cut_points(data: bytes, chunk: int = CHUNK) -> list[int]:
    """Places in the UTF-8 ``data`` where its last 32 bytes hash to a chosen value, never inside a character.

    The polynomial hash of 32 bytes is built from those of 1, 2, 4, 8 and 16 bytes; long texts go
    in stretches that overlap by one window, so memory does not grow with them.
    """
    found = []
    for start in range(0, len(data), _STRETCH):
        part = np.frombuffer(data[max(0, start - 32):start + _STRETCH], np.uint8)
        rolled, factor, width = part.astype(np.uint64) + np.uint64(1), _FACTOR, 1
        while width < 32:
            rolled[width:] += rolled[:-width] * np.uint64(factor)
            factor, width = factor * factor % 2 ** 64, 2 * width
        at = np.flatnonzero(rolled >> np.uint64(40) < (1 << 24) // chunk) + 1
        at = at[(at >= 32) & (at < len(part))]
        at = at[part[at] & 0xC0 != 0x80] + max(0, start - 32)
        found.extend(at[at > (found[-1] if found else 0)].tolist())
    return found


class ChunkCodec(dict):
    """Remembers the encoded middle of each chunk: (text before its first space, ids, decoded, text after its last)."""

    def __init__(self, path: str):
        super().__init__()
        self.pieces = WordEncoder(path)

    def __missing__(self, chunk: bytes) -> tuple[str, bytes, bytes, str | None]:
        first, *rest = chunk.decode().split(" ")
        last = rest.pop() if rest else None
        coded = [self.pieces[piece] for piece in rest if piece]
        out = first, b"".join([c[0] for c in coded]), b"".join([c[1] for c in coded]), last
        if len(chunk) <= LONGEST:
            if len(self) >= MOST:
                self.clear()
            self[chunk] = out
        return out

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids in decimal and decoded text of the whole ``text``, each joined by single spaces."""
        data = text.encode()
        cuts = [0, *cut_points(data), len(data)]
        ids, decoded, open_word = [], [], ""
        for a, b in zip(cuts, cuts[1:], strict=False):
            first, inner_ids, inner, last = self[data[a:b]]
            open_word += first
            if last is None:
                continue
            joined = self.pieces[open_word] if open_word else (b"", b"")
            ids += joined[0], inner_ids
            decoded += joined[1], inner
            open_word = last
        joined = self.pieces[open_word] if open_word else (b"", b"")
        return (b"".join(ids) + joined[0])[:-1], (b"".join(decoded) + joined[1])[:-1]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of each whole text and the text they decode to.

    Equal to encoding and decoding the text in one piece with the ``tokenizer`` file. A null or
    empty text has no ids and decodes to ''. Rows stay where they are: nothing is shuffled.
    """
    return _coded(docs, tokenizer, "ids array<int>, decoded string", lambda ids, decoded: (
        [int(i) for i in ids.split()], decoded.decode()))


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what ``encode_documents`` gives, as fingerprints.

    The ids are hashed in decimal, joined by single spaces. For comparing runs or tokenizers
    without moving the ids themselves.
    """
    return _coded(docs, tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda ids, decoded: (
        ids.count(b" ") + bool(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))


def _coded(docs: DataFrame, tokenizer: str, columns: str, result) -> DataFrame:
    ship_package(docs.sparkSession)
    kinds = {"ids array<int>": pa.list_(pa.int32()), "n_tokens long": pa.int64()}
    names = [c.split(" ")[0] for c in columns.split(", ")]
    types = [kinds.get(c, pa.string()) for c in columns.split(", ")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = opened(tokenizer, ChunkCodec)
        for batch in batches:
            rows = [result(*codec.encode(text.as_py() or "")) for text in batch["text"]]
            values = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(v, t) for v, t in zip(values, types, strict=True)]], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(coded, f"doc_id long, {columns}")
