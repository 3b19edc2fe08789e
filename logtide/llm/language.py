"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams, of one to four bytes, weighted by TF-IDF and scaled
to length one. Each language's texts are clustered by cosine, so that one language may have several
centres, and a text takes the language of the centre that is nearest to it. Where even that one is
too far away, the text is rejected: it is in none of the learned languages. How far that is follows
from labelled texts of about the same length that had no part in the centres.

The model is fitted on about ``SAMPLE`` texts, drawn evenly from the languages by a hash of their
ids, whatever the size of the table; it takes a few hundred kilobytes for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm import blocks
from logtide.llm.common import stored, with_columns

SAMPLE = 2_000
PLACES = 2_048
LENGTHS = (1, 2, 3, 4)
CENTRES = 4
NONE = "und"
# Cosine below which any text is rejected; a text of few letters needs less.
LEAST_COSINE = 0.05
FULL_LETTERS = 200
# One labelled text in so many is kept out of the centres. For each class of length, between these
# numbers of letter bytes, a text needs MARGIN of the cosine that all but LOWEST of them reach.
KEPT_OUT = 4
LENGTH_CLASSES = (50, 200, 800)
FEWEST = 20
LOWEST = 0.01
MARGIN = 0.9


@dataclass
class LanguageModel:
    """Weights of the n-gram places, the centres with the language of each, and the least cosine by length."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray


def _letters(column):
    """Lower-case texts in which each run of other characters than letters is one space."""
    import pyarrow.compute as pc

    return pc.replace_substring_regex(pc.utf8_lower(column), r"[^\p{L}]+", " ")


def _counts(column) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed n-grams of each text, and its number of letter bytes."""
    out = np.zeros((len(column), PLACES * len(LENGTHS)), np.float32)
    letters = np.zeros(len(column), np.int64)
    for row, data, offsets in blocks.text_blocks(_letters(column)):
        data = data.astype(np.uint32)
        joined, places = data, [data & 255]
        for n in LENGTHS[1:]:
            joined = joined[:-1] | (data[n - 1 :] << np.uint32(8 * (n - 1)))
            places.append((joined * np.uint32(2_654_435_761)) >> np.uint32(21))
        for k in range(len(offsets) - 1):
            start, stop = offsets[k], offsets[k + 1]
            for n, place in zip(LENGTHS, places):
                if stop - start >= n:
                    out[row + k, (n - 1) * PLACES : n * PLACES] = np.bincount(place[start : stop - n + 1], minlength=PLACES)
            letters[row + k] = np.count_nonzero(data[start:stop] != 32)
    return out, letters


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts)
    vectors *= idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors


def _clustered(vectors: np.ndarray, centres: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from texts far from each other."""
    found = [vectors.mean(axis=0)]
    for _ in range(min(centres, len(vectors)) - 1):
        found.append(vectors[np.argmin((vectors @ np.array(found).T).max(axis=1))])
    found = np.array(found)
    for _ in range(rounds):
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        nearest = (vectors @ found.T).argmax(axis=1)
        found = np.array([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else found[k] for k in range(len(found))])
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def _least_cosines(cosines: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The cosine that a text of each length class needs, from those of texts of learned languages.

    Longer texts come nearer to their centres, so a class with too few texts takes the next shorter one's.
    """
    least, of = np.zeros(len(LENGTH_CLASSES) + 1), np.searchsorted(LENGTH_CLASSES, letters, "right")
    for k in range(len(least)):
        own = cosines[of == k]
        least[k] = MARGIN * np.quantile(own, LOWEST) if len(own) >= FEWEST else least[max(k - 1, 0)]
    return least


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a language and letters.

    Rows with a null text or language are passed over; ties and repeated rows are harmless. Without
    any usable row the model knows no language and rejects every text.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    numbers = docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("of")).agg(F.count(F.lit(1)).alias("rows"))
    numbers = stored(numbers.withColumn("share", F.lit(float(sample)) / F.count(F.lit(1)).over(_all()) / F.col("rows")), "language")
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)
    rows = (
        usable.join(numbers, F.col(lang) == F.col("of")).where(draw < F.col("share"))
        .select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
        .limit(2 * sample)
    )

    def make(batch):
        import pyarrow as pa

        return [pa.array([c.astype(np.uint16).tobytes() for c in np.minimum(_counts(batch.column(1))[0], 65_535)], pa.binary())]

    drawn = with_columns(rows, "counts binary", make).select("lang", "counts").orderBy("lang", "counts").collect()
    width = PLACES * len(LENGTHS)
    if not drawn:
        return LanguageModel(np.ones(width, np.float32), np.zeros((0, width), np.float32), [], np.zeros(len(LENGTH_CLASSES) + 1))
    labels, counts = np.array([r.lang for r in drawn]), np.frombuffer(b"".join([r.counts for r in drawn]), np.uint16).reshape(len(drawn), width)
    del drawn
    # Rows are in order of their language, so each one's first text is always learned.
    kept_out = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % KEPT_OUT == KEPT_OUT - 1
    others, counts, labels = counts[kept_out], counts[~kept_out], labels[~kept_out]
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    centres, languages = [], []
    for label in sorted(set(labels)):
        found = _clustered(_scaled(counts[labels == label], idf), CENTRES)
        centres.append(found)
        languages += [str(label)] * len(found)
    centres = np.concatenate(centres).astype(np.float32)
    letters = others[:, :PLACES].sum(axis=1, dtype=np.int64) - others[:, 32]
    cosines = (_scaled(others, idf) @ centres.T).max(axis=1)
    return LanguageModel(idf, centres, languages, _least_cosines(cosines, letters))


def _all():
    from pyspark.sql import Window

    return Window.partitionBy()


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``lang_pred`` is the language of the nearest centre and ``score`` the cosine to it. Texts that
    are null or have no letter get ``und`` and 0. They are rejected, and so are texts too far from
    every centre; ``lang_pred`` still names the nearest language then. Existing columns of these
    names are replaced. Every text is read whole.
    """
    at = docs.columns.index(text)

    def make(batch):
        import pyarrow as pa

        column, named, scores, rejected = batch.column(at), [], [], []
        for row in range(0, len(column), 256):
            counts, letters = _counts(column.slice(row, 256))
            if model.languages:
                cosines = _scaled(counts, model.idf) @ model.centres.T
                nearest, best = cosines.argmax(axis=1), cosines.max(axis=1)
            else:
                nearest, best = np.zeros(len(counts), int), np.zeros(len(counts))
            some = (letters > 0) & bool(model.languages)
            best = np.where(some, np.clip(best, 0, 1), 0)
            named += [model.languages[k] if ok else NONE for k, ok in zip(nearest, some)]
            scores += best.tolist()
            least = np.maximum(LEAST_COSINE * np.minimum(1, np.sqrt(letters / FULL_LETTERS)),
                               model.least[np.searchsorted(LENGTH_CLASSES, letters, "right")])
            rejected += (~some | (best < least)).tolist()
        return [pa.array(named, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]

    return with_columns(docs, "lang_pred string, score double, rejected boolean", make)
