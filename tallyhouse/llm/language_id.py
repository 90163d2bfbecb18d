"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's training
vectors are clustered so that different registers or scripts get their own centroid. A text is assigned the language
of the centroid with the highest cosine similarity, and is rejected if it is farther from that centroid than nearly
all of the language's training texts.
"""

import sys
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, percentile_approx, row_number

from tallyhouse.llm.arrays import from_binary, to_binary
from tallyhouse.llm.clustering import spherical_k_means, normalize_rows
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.sampling import oversampling_fraction, uniform_hash
from tallyhouse.llm.tasks import Batches, map_groups, map_partitions
from tallyhouse.operators.frames import literal_rows

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
FEATURE_BITS = 14
CENTROIDS_PER_LANGUAGE = 4

# Maximum number of documents per language used to fit centroids, sampled by hash.
MAX_CLUSTERED_DOCUMENTS = 600

# Limits the size of the model, which is sent to every task. Fitting with more labels raises an error.
MAX_LANGUAGES = 500

# Fraction of a language's training documents that fall outside its rejection radius.
REJECTION_RATE = 0.005

_NUM_FEATURES = 2**FEATURE_BITS
_DOCUMENTS_PER_BATCH = 32
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Holds the IDF weights and each centroid's vector, language and per-language rejection radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
        max_clustered: int = MAX_CLUSTERED_DOCUMENTS,
        rejection_rate: float = REJECTION_RATE,
    ) -> "LanguageModel":
        """Fit on documents with a `lang` and at least one letter. IDF and radii use all of them, without sampling."""
        has_letter = col("text").cast("string").rlike(r"\p{L}")
        labelled = select_texts(docs, "lang").filter(
            col("lang").isNotNull() & has_letter
        )
        doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} values of lang")

        partial_counts = map_partitions(
            labelled.select("text"),
            _count_document_frequencies,
            "feature long, documents long",
        )
        totals = partial_counts.groupBy("feature").sum("documents").toArrow()
        doc_frequencies = np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), _NUM_FEATURES
        )
        idf = (
            np.log((1 + sum(doc_counts.values())) / (1 + doc_frequencies)) + 1
        ).astype(np.float32)

        schema = "doc_id long, lang string, vector binary"
        vectors = map_partitions(
            _sample_per_language(labelled, doc_counts, max_clustered),
            partial(_with_vectors, idf=idf),
            schema,
        )
        cluster_fn = partial(_fit_centroids, clusters=centroids_per_language)
        centroid_table = (
            map_groups(vectors, ["lang"], cluster_fn, "lang string, centroid binary")
            .toArrow()
            .sort_by("lang")
        )
        centroids = from_binary(centroid_table["centroid"], np.float32)[0].reshape(
            -1, _NUM_FEATURES
        )
        uncalibrated = cls(
            idf, centroids, centroid_table["lang"].to_pylist(), np.ones(len(centroids))
        )

        correct_predictions = uncalibrated._classify(
            labelled.select("lang", "text"), "lang string"
        ).filter("lang_pred = lang")
        radii = dict(
            correct_predictions.groupBy("lang")
            .agg(1 - percentile_approx("score", rejection_rate))
            .collect()
        )
        return replace(
            uncalibrated,
            radii=np.array(
                [radii.get(language, 1.0) for language in uncalibrated.languages]
            ),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its predicted language `lang_pred`, cosine similarity `score` and `rejected` flag.

        A rejected text is probably in an unseen language or too short to classify. Ties go to the language that sorts
        first. Nulls and duplicate ids are handled as described in `documents`. Texts with no letters are labelled
        `und`, score 0 and are rejected, as are all texts if the model had no training data.
        """
        return self._classify(select_texts(docs), "doc_id long")

    def _classify(self, keyed_texts: DataFrame, key: str) -> DataFrame:
        return map_partitions(
            keyed_texts,
            self._nearest,
            f"{key}, lang_pred string, score double, rejected boolean",
        )

    def _nearest(self, batches: Batches) -> Batches:
        # Append a zero centroid for UNDETERMINED. It is only the nearest when there are no other centroids.
        centroids = np.vstack([self.centroids, np.zeros(_NUM_FEATURES, np.float32)])
        languages = pa.array([*self.languages, UNDETERMINED])
        radii = np.append(self.radii, 0)
        for batch in batches:
            similarities, has_letter = [], []
            for chunk in _split_batch(batch):
                vectors = _vectorize_texts(chunk["text"], self.idf)
                similarities.append(vectors @ centroids.T)
                has_letter.append(vectors.any(1))
            similarities = np.vstack(similarities)
            nearest = np.where(
                np.concatenate(has_letter), similarities.argmax(1), len(self.languages)
            )
            scores = similarities.max(1).astype(np.float64).clip(0, 1).round(5)
            columns = [
                batch.column(0),
                languages.take(nearest),
                scores,
                1 - scores > radii[nearest],
            ]
            yield pa.record_batch(
                columns, names=[batch.column_names[0], "lang_pred", "score", "rejected"]
            )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the `limit` documents with the smallest hashes per language, prefiltering to minimize the shuffle."""
    fractions = [
        (language, oversampling_fraction(limit, n_docs))
        for language, n_docs in doc_counts.items()
    ]
    fractions = literal_rows(
        labelled.sparkSession, fractions, lang="string", share="double"
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(uniform_hash("doc_id"), "doc_id")
    )
    candidates = labelled.join(broadcast(fractions), "lang").filter(
        uniform_hash("doc_id") <= col("share")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= limit)
        .select(labelled.columns)
    )


def _split_batch(batch: pa.RecordBatch) -> Batches:
    """Split a batch into small chunks to limit the memory used by dense vectors."""
    return (
        batch.slice(start, _DOCUMENTS_PER_BATCH)
        for start in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH)
    )


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    )
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Return one row of feature counts per text. N-grams span at most one word and the space on either side of it."""
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    code_points = _case_fold_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    row_offsets = np.repeat(
        np.arange(len(padded), dtype=np.uint32) * _NUM_FEATURES,
        [len(text) for text in padded],
    )
    is_letter, hashes, flat_indices = (
        code_points != _SPACE,
        np.zeros(len(code_points) + 1, np.uint32),
        [],
    )
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        letter_masks = [is_letter[shift : shift + len(hashes)] for shift in range(size)]
        is_valid = (
            np.logical_and.reduce(letter_masks[1:-1])
            if size > 2
            else np.logical_or.reduce(letter_masks)
        )
        if size in NGRAM_SIZES:
            # Invalid n-grams go to a dummy bin at index 0, which is dropped below.
            flat_indices.append(
                (row_offsets[: len(hashes)] + (hashes >> 32 - FEATURE_BITS) + 1)
                * is_valid
            )
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(padded) * _NUM_FEATURES + 1
    )[1:].reshape(-1, _NUM_FEATURES)


def _vectorize_texts(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Build L2-normalized TF-IDF vectors, using square-root term frequency so one repeated word cannot dominate."""
    return normalize_rows(np.sqrt(_count_ngrams(texts).astype(np.float32)) * idf)


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_frequencies = np.zeros(_NUM_FEATURES, np.int64)
    for batch in batches:
        for chunk in _split_batch(batch):
            doc_frequencies += (_count_ngrams(chunk["text"]) > 0).sum(
                0, dtype=np.uint16
            )
    seen_features = np.flatnonzero(doc_frequencies)
    yield pa.record_batch(
        {"feature": seen_features, "documents": doc_frequencies[seen_features]}
    )


def _with_vectors(batches: Batches, idf: np.ndarray) -> Batches:
    for batch in batches:
        for chunk in _split_batch(batch):
            vectors = _vectors_to_binary(_vectorize_texts(chunk["text"], idf))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang": chunk["lang"], "vector": vectors}
            )


def _fit_centroids(sample: pa.Table, clusters: int) -> dict:
    vectors = from_binary(sample.sort_by("doc_id")["vector"], np.float32)[0].reshape(
        -1, _NUM_FEATURES
    )
    centroids = spherical_k_means(vectors, clusters)
    return {
        "lang": pa.repeat(sample["lang"][0], len(centroids)),
        "centroid": _vectors_to_binary(centroids),
    }


def _vectors_to_binary(vectors: np.ndarray) -> pa.BinaryArray:
    return to_binary(vectors.ravel(), np.arange(len(vectors) + 1) * _NUM_FEATURES)
