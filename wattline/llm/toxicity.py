"""Toxicity by compression distance: which class's dictionary compresses a text's words better.

Two zstandard dictionaries are trained on labelled text, one from the wording typical of toxic
documents and one from that of ordinary ones. A word is a window of its own: the bytes it takes
with the ordinary dictionary less those with the toxic one are its distance, so inflected and
compound forms of a typical word count too. A document's largest distance and its number of
clearly toxic words are calibrated into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package

#: Labelled documents that a model is fitted on, at most, by class.
MOST_TOXIC, MOST_ORDINARY = 5_000, 15_000
#: Words in a dictionary, at most; evidence that a word needs to count as typical of toxic text.
DICTIONARY_WORDS = 2_000
EVIDENCE = 30.0
#: Distance in bytes from which a word counts as clearly toxic.
CLEAR = 3
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")
_LEVEL = 7
#: After each word: zstandard stores short inputs plainly unless they shrink by some bytes, which this run ensures.
_RUN = bytes(64)
_MOST, _LONGEST = 600_000, 64


class Distances(dict):
    """Distance of each word, remembered: the bytes by which the toxic dictionary compresses it better.

    Bytes that the toxic dictionary can't explain, beyond the length of a word that it holds,
    count double against the word; else a shared word stem would look like the whole word.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.toxic, self.ordinary = map(self._compressor, (toxic, ordinary))
        held = toxic.removesuffix(_RUN[:16]).split()
        self.known = int(np.median([len(self.toxic.compress(b" %b " % word + _RUN)) for word in held]))

    @staticmethod
    def _compressor(words: bytes):
        import zstandard

        trained = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(level=_LEVEL)
        return zstandard.ZstdCompressor(level=_LEVEL, dict_data=trained, write_content_size=False)

    def __missing__(self, word: str) -> int:
        window = b" %b " % word.encode() + _RUN
        size = len(self.toxic.compress(window))
        distance = len(self.ordinary.compress(window)) - size - 2 * max(0, size - self.known)
        if len(word) <= _LONGEST:
            if len(self) >= _MOST:
                self.clear()
            self[word] = distance
        return distance

    def of(self, text: str) -> tuple[int, int]:
        """The largest distance (0 at least) among the words of ``text``, and how many are clearly toxic."""
        found = [self[word] for word in _WORD.findall(text.lower())]
        return max(found, default=0) if found and max(found) > 0 else 0, sum([d >= CLEAR for d in found])


@dataclass(frozen=True)
class Model:
    """Two dictionaries and the calibration weights (constant, largest distance, log of clear words)."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float]


#: The dictionaries in use in this Python process.
_distances: dict[tuple[bytes, bytes], Distances] = {}


def _measured(texts: DataFrame, toxic: bytes, ordinary: bytes) -> DataFrame:
    """``texts`` with its ``text`` replaced by ``largest`` and ``clear``."""
    ship_package(texts.sparkSession)
    others = [c for c in texts.columns if c != "text"]
    kinds = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (toxic, ordinary) not in _distances:
            _distances.clear()
            _distances[toxic, ordinary] = Distances(toxic, ordinary)
        distances = _distances[toxic, ordinary]
        for batch in batches:
            found = np.array([distances.of(t.as_py() or "") for t in batch["text"]], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], *map(pa.array, found.T.copy())],
                                             [*others, "largest", "clear"])

    return texts.mapInArrow(measured, f"{kinds}, largest long, clear long")


def _typical(sample: DataFrame) -> tuple[bytes, bytes]:
    """The dictionaries: words typical of toxic and of ordinary text, the most telling last.

    A word counts once for each pair of neighbours it is seen with, so that copies of one
    document don't make its words look typical.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    uses = (sample.select("toxic", words.alias("w"))
            .select("toxic", F.explode(F.expr("transform(w, (x, i) -> struct(x as word, "
                                              "xxhash64(get(w, i - 1), get(w, i + 1)) as near))")).alias("u"))
            .where("u.word != ''").groupBy("u.word", "u.near").agg(F.max("toxic").alias("toxic"))
            .groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")))
    uses = cut_lineage(uses)
    total_t, total_o = uses.agg(F.sum("t"), F.sum("o")).first()
    if not total_t or not total_o:
        return b"", b""

    def best(a: str, b: str, total_a: int, total_b: int, least: float) -> bytes:
        odds = F.log((F.col(a) / total_a) / ((F.col(b) + 0.5) / total_b))
        rows = (uses.where(F.col(a) >= 3).select("word", (F.col(a) * odds).alias("e"), odds.alias("odds"))
                .where((F.col("e") >= least) & (F.col("odds") >= (2 if least > 0 else -99)))
                .orderBy(F.desc("e"), "word").limit(DICTIONARY_WORDS).collect())
        # The last bytes of a dictionary are not searched, so it ends in a run.
        return (" " + " ".join(r["word"] for r in reversed(rows)) + " ").encode() + _RUN[:16] if rows else b""

    return best("t", "o", total_t, total_o, EVIDENCE), best("o", "t", total_o, total_t, -1e9)


def _calibrated(largest: np.ndarray, clear: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float, float]:
    """Logistic weights, with the classes weighted to a ``share`` of toxic documents."""
    x = np.column_stack([np.ones(len(toxic)), np.minimum(largest, 12), np.log1p(clear)]).astype(float)
    weight = np.where(toxic == 1, share / max(1, toxic.sum()), (1 - share) / max(1, (1 - toxic).sum())) * len(toxic)
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(float(v) for v in w)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on the documents that ``labels`` (doc_id, toxic) marks.

    At most ``MOST_TOXIC`` and ``MOST_ORDINARY`` documents are used, chosen by a hash of their
    id; their number, not the corpus, bounds what the fit costs. Without labels of both classes,
    or without any word typical of toxic text, every text scores 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.where("toxic = 1").orderBy(*order).limit(MOST_TOXIC)
              .unionByName(known.where("toxic = 0").orderBy(*order).limit(MOST_ORDINARY)))
    sample = cut_lineage(docs.where("text is not null").select("doc_id", "text")
                         .join(F.broadcast(chosen), "doc_id").select("toxic", "text").repartition(24))
    toxic, ordinary = _typical(sample)
    if not toxic or not ordinary:
        return Model(b"", b"", (-30.0, 0.0, 0.0))
    rows = np.array(_measured(sample, toxic, ordinary).select("largest", "clear", "toxic").collect())
    return Model(toxic, ordinary, _calibrated(*rows.T, counts[1] / (counts[0] + counts[1])))


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``, from its whole text alone.

    ``score`` runs from 0 to 1 and is higher for toxic text; ``predicted`` is 1 from
    ``threshold`` on. A null text is scored like an empty one.
    """
    texts = docs.select("doc_id", "text")
    if not model.toxic:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    x = (F.lit(model.weights[0]) + model.weights[1] * F.least("largest", F.lit(12))
         + model.weights[2] * F.log1p("clear"))
    return (_measured(texts, model.toxic, model.ordinary)
            .select("doc_id", (1 / (1 + F.exp(-F.greatest(F.least(x, F.lit(30.0)), F.lit(-30.0))))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
