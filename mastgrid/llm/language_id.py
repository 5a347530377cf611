"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram vector binds (multiplies) its letter vectors, each
rotated by its position. A profile bundles (sums) trigram vectors, weighted by the square root of their counts so that
a few frequent words do not dominate. A text is assigned the language with the highest profile cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from mastgrid.llm.arrays import (
    matrix_to_list_array,
    mix64,
    slice_batches,
    struct_array,
    text_udf,
)
from mastgrid.llm.documents import with_struct_fields

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000
MIN_SCORE = 0.25

# Short texts have too few trigrams to match a profile closely. At this trigram count, the minimum score is halved.
_HALF_SCORE_TRIGRAMS = 150

_CODE_POINT_BITS = 21
_TEXTS_PER_SLICE = 512
_TRIGRAMS_PER_MATMUL = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in sorted order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from the trigrams of its ``text``. Rows with a null in either are ignored.

    ``dimensions`` must be a multiple of 64. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            trigrams, trigram_idx, text_idx = _extract_trigrams(batch["text"])
            languages = batch["lang"].dictionary_encode()
            counts = np.bincount(
                languages.indices.to_numpy().astype(np.int64)[text_idx] * len(trigrams)
                + trigram_idx
            )
            language, trigram = np.divmod(np.flatnonzero(counts), max(len(trigrams), 1))
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(language),
                    "trigram": trigrams[trigram],
                    "count": counts[counts > 0],
                }
            )

    def sum_trigram_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "lang", _TRIGRAMS_PER_MATMUL):
            languages = batch["lang"].dictionary_encode()
            weights = np.zeros((len(languages.dictionary), len(batch)))
            weights[languages.indices.to_numpy(), np.arange(len(batch))] = np.sqrt(
                batch["count"].to_numpy()
            )
            sums = weights @ encode_trigrams(batch["trigram"].to_numpy(), dimensions)
            yield pa.record_batch(
                {"lang": languages.dictionary, "sums": matrix_to_list_array(sums)}
            )

    profiles = (
        docs.where("lang IS NOT NULL")
        .select(col("lang").cast("string"), "text")
        .mapInArrow(count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(sum_trigram_vectors, "lang string, sums array<double>")
        .select("lang", posexplode("sums").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(profiles) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    prototypes = profiles["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        pc.unique(profiles["lang"]).to_pylist(), _l2_normalize(prototypes)
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to that language, from 0 to 1) and ``accepted`` to every row.

    A text is accepted if its score is at least ``min_score``, scaled down for short texts. Text that is null or has
    no letters is labelled ``und`` with score 0 and is not accepted. If no languages were learned, all texts are
    ``und`` and those with a letter are accepted, since there is no basis for rejecting them. Ties go to the language
    that sorts first. Only ``text`` is read. Other columns pass through unless an output column overwrites them.
    """
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = [*profiles.languages, UNDETERMINED]

    def predict(texts: pa.Array) -> pa.Array:
        vectors, n_trigrams = compute_text_profiles(texts, prototypes_bc.value.shape[1])
        undetermined_score = np.where(n_trigrams > 0, -2.0, 2.0)
        cosines = np.column_stack(
            [_l2_normalize(vectors) @ prototypes_bc.value.T, undetermined_score]
        )
        score = np.where(n_trigrams > 0, cosines.max(axis=1).clip(0, 1), 0)
        threshold = (
            min_score * n_trigrams / (n_trigrams + _HALF_SCORE_TRIGRAMS)
            if len(prototypes_bc.value)
            else 0
        )
        predictions = pa.array(labels).take(cosines.argmax(axis=1))
        return struct_array(
            lang_pred=predictions,
            score=score,
            accepted=(n_trigrams > 0) & (score >= threshold),
        )

    predict_udf = text_udf(
        predict, "lang_pred string, score double, accepted boolean", _TEXTS_PER_SLICE
    )
    return with_struct_fields(
        docs, predict_udf("text"), ["lang_pred", "score", "accepted"]
    )


def compute_text_profiles(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the profile vector and trigram count of each text."""
    trigrams, trigram_idx, text_idx = _extract_trigrams(texts)
    flat_idx, counts = np.unique(
        trigram_idx * len(texts) + text_idx, return_counts=True
    )
    vectors = np.zeros((len(texts), dimensions))
    for offset in range(0, len(trigrams), _TRIGRAMS_PER_MATMUL):
        chunk = trigrams[offset : offset + _TRIGRAMS_PER_MATMUL]
        start, end = np.searchsorted(
            flat_idx, [offset * len(texts), (offset + len(chunk)) * len(texts)]
        )
        # Integer-valued weights sum exactly, so a text's vector does not depend on the other texts in the batch.
        weights = np.zeros((len(chunk), len(texts)), np.float32)
        weights.ravel()[flat_idx[start:end] - offset * len(texts)] = np.rint(
            8 * np.sqrt(counts[start:end])
        )
        vectors += weights.T @ encode_trigrams(chunk, dimensions)
    return vectors, np.bincount(text_idx, minlength=len(texts))


def encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode packed trigrams as bipolar vectors. Signs are stored as bits during binding, so multiplication is XOR."""
    word_idx = np.arange(dimensions // 64)
    packed_signs = np.zeros((len(trigrams), len(word_idx)), np.uint64)
    for position in range(3):
        letters = (trigrams >> _CODE_POINT_BITS * position) % (1 << _CODE_POINT_BITS)
        packed_signs ^= np.roll(
            mix64(letters[:, None] << 32 | word_idx), position, axis=1
        )
    bits = np.unpackbits(packed_signs.view(np.uint8), axis=1).view(np.int8)
    return (1 - 2 * bits).astype(np.float32)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams packed into integers, plus the trigram index and text index of each occurrence.

    Letters are lowercased. Each run of non-letters, and each end of a text, is treated as a single space.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    joined = " ".join(["", *lowered.to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    letter_lookup = np.bincount(code_points) > 0
    letter_lookup[letter_lookup] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(letter_lookup)
    ]
    is_letter = letter_lookup[code_points]
    text_idx = np.repeat(
        np.arange(-1, len(texts)), np.append(0, pc.utf8_length(lowered).to_numpy()) + 1
    )

    keep_idx = np.flatnonzero(is_letter | np.append(True, is_letter[:-1]))
    code_points = np.where(is_letter, code_points, ord(" "))[keep_idx]
    text_idx = text_idx[keep_idx]
    packed = (
        code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
    ) << _CODE_POINT_BITS | code_points[2:]
    same_text = text_idx[1:-1] == text_idx[2:]
    encoded = pa.array(packed[same_text]).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype(np.int64),
        text_idx[2:][same_text],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
