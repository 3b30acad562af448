"""Language identification that models each document as a mixture of languages (based on Lui et al., 2014).

Each word comes from one language, with a likelihood given by its character n-grams. Expectation-maximisation
estimates the mixture proportions, and languages are added greedily while the penalised likelihood improves.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas.llm.blocks import (
    blocks,
    apply_in_blocks,
    strings_to_bytes,
    make_list_array,
    lengths_to_offsets,
    broadcast_model,
    make_struct_array,
)
from everwas.llm.frames import with_struct_fields
from everwas.llm.words import TokenizedTexts

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, which fixes the model size per language.
NGRAM_HASH_BITS = 17

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The fraction of each language's probability mass reserved for unseen n-grams.
_SMOOTHING_WEIGHT = 0.01
# Caps one word's log-likelihood penalty against a language, since names and loanwords occur in every language.
_MAX_WORD_EVIDENCE = 8.0
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed n-gram, one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class InferenceConfig:
    """Each added language must raise the log-likelihood of n words by `penalty * log(1 + n) + word_penalty * n`."""

    max_languages: int = 4
    penalty: float = 4.0
    word_penalty: float = 0.05
    iterations: int = 8


def train_language_model(
    labelled_docs: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram counts of the full `text`, grouped by `lang`. Rows with either null are ignored.

    Counts are pre-aggregated per task, so a dominant language costs no more to shuffle than a rare one.
    Raises `ValueError` for more than `max_languages` languages, which bounds the data collected and broadcast.
    """
    training_df = labelled_docs.select("lang", "text").dropna(subset="lang")
    if training_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    partial_counts = training_df.mapInArrow(
        _count_ngrams, "lang string, gram long, occurrences long"
    )
    totals = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), 2**NGRAM_HASH_BITS))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["gram"].to_numpy()
    ] = totals["occurrences"]
    smoothed_probs = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING_WEIGHT / 2**NGRAM_HASH_BITS
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed_probs).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, config: InferenceConfig = InferenceConfig()
) -> DataFrame:
    """Add each full text's language `mixture`, by descending word share, and its top language as `lang_pred`.

    `score` is the top language's share times its probability against the languages outside the mixture, so both
    mixed and very short texts score low. Null texts, texts without letters, and all texts under an empty model
    get `und`, a score of 0 and an empty mixture. Only `text` is read, row by row and without a shuffle.
    Ties go to the language that sorts first.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        apply_in_blocks(
            lambda texts: _predict_languages(model_broadcast.value, config, texts),
            F.col("text"),
            _PREDICTION_SCHEMA,
        ),
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each vocabulary word's lowercased letters, and the word index of each n-gram."""
    letters = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " "), " "
    )
    padded = pc.binary_join_element_wise("", letters.cast(pa.string()), "", " ")
    padded = pc.if_else(pc.match_substring_regex(vocabulary, r"\pL"), padded, "")
    code_points = np.frombuffer(
        strings_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_word_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    ngrams = []
    word_ids = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _NGRAM_HASH_MULTIPLIER
        within_word = char_word_ids[: len(hashes)] == char_word_ids[offset:]
        ngrams.append(hashes[within_word] >> np.uint32(32 - NGRAM_HASH_BITS))
        word_ids.append(char_word_ids[offset:][within_word])
    return np.concatenate(ngrams, dtype=np.int64), np.concatenate(
        word_ids, dtype=np.int64
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**NGRAM_HASH_BITS))
    for block in blocks(batches):
        for language in block["lang"].unique():
            words = TokenizedTexts(
                block["text"].filter(pc.equal(block["lang"], language))
            )
            ngrams, word_ids = _hash_ngrams(words.vocabulary)
            word_frequencies = np.bincount(words.ids, minlength=len(words.vocabulary))
            counts[language.as_py()] += np.bincount(
                ngrams, word_frequencies[word_ids], 2**NGRAM_HASH_BITS
            )
    for language, totals in counts.items():
        seen_ngrams = np.flatnonzero(totals)
        occurrences = totals[seen_ngrams].astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen_ngrams)),
                "gram": seen_ngrams,
                "occurrences": occurrences,
            }
        )


def _predict_languages(
    model: LanguageModel, config: InferenceConfig, texts: pa.Array
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    ngrams, word_ids = _hash_ngrams(words.vocabulary)
    has_letters = np.bincount(word_ids, minlength=len(words.vocabulary)).astype(bool)[
        words.ids
    ]
    word_counts = words.sum_by_text(has_letters)
    # The last column is the undetermined language, which is predicted when all shares are 0.
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if model.languages and word_counts.any():
        # Each character contributes one n-gram of each length, so average their log-probabilities.
        word_loglik = (
            np.array(
                [np.bincount(word_ids, row[ngrams]) for row in model.log_probabilities]
            )
            / MAX_NGRAM_LENGTH
        )
        word_loglik = np.maximum(
            word_loglik - word_loglik.max(axis=0), -_MAX_WORD_EVIDENCE
        ).astype(np.float32)
        shares[word_counts > 0, :-1], scores[word_counts > 0] = _estimate_mixtures(
            config, word_loglik, words.ids[has_letters], word_counts[word_counts > 0]
        )
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    mixture = make_struct_array(
        lang=labels.take(order[shares > 0]), share=shares[shares > 0]
    )
    return make_struct_array(
        lang_pred=labels.take(np.where(shares[:, 0] > 0, order[:, 0], len(labels) - 1)),
        score=scores.clip(0, 1),
        mixture=make_list_array(mixture, lengths_to_offsets((shares > 0).sum(axis=1))),
    )


def _estimate_mixtures(
    config: InferenceConfig,
    word_loglik: np.ndarray,
    word_ids: np.ndarray,
    word_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate language shares (texts by languages) and per-text scores from log-likelihoods indexed by word id."""
    starts = lengths_to_offsets(word_counts)[:-1]
    text_indices = np.arange(len(word_counts))

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.add.reduceat(row[word_ids], starts, dtype=float) for row in word_values]
        ).T

    likelihoods = np.exp(word_loglik)
    monolingual_loglik = sum_by_text(word_loglik)
    votes = sum_by_text(likelihoods / likelihoods.sum(axis=0))
    votes[text_indices, monolingual_loglik.argmax(axis=1)] = np.inf
    candidates = np.argsort(-votes, axis=1, kind="stable")[:, : config.max_languages]

    shares = np.zeros_like(monolingual_loglik)
    best_loglik = monolingual_loglik.max(axis=1)
    shares[text_indices, candidates[:, 0]] = 1
    penalty = config.penalty * np.log1p(word_counts) + config.word_penalty * word_counts
    is_active = np.ones(len(word_counts), bool)
    for num_languages in range(2, candidates.shape[1] + 1):
        # Likelihoods are relative to each word's best language, so a mixture's log-likelihood is at most 0.
        is_active &= best_loglik + penalty < 0
        if not is_active.any():
            break
        active_indices = text_indices[is_active]
        languages = candidates[is_active, :num_languages]
        active_likelihoods = likelihoods[
            np.repeat(languages.T, word_counts[active_indices], axis=1),
            word_ids[np.repeat(is_active, word_counts)],
        ]
        proportions, mixture_loglik = _expectation_maximisation(
            active_likelihoods, word_counts[active_indices], config.iterations
        )
        is_active[active_indices] = improved = (
            mixture_loglik > (best_loglik + penalty)[active_indices]
        )
        shares[active_indices[improved, None], languages[improved]] = proportions.T[
            improved
        ]
        best_loglik[active_indices[improved]] = mixture_loglik[improved]

    top_loglik = monolingual_loglik[text_indices, shares.argmax(axis=1)]
    excluded_loglik = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_loglik), axis=1
    )
    return shares, shares.max(axis=1) * np.exp(
        top_loglik - np.logaddexp(top_loglik, excluded_loglik)
    )


def _expectation_maximisation(
    likelihoods: np.ndarray, word_counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return proportions (languages by texts) and per-text log-likelihoods, given likelihoods (languages by words)."""
    starts = lengths_to_offsets(word_counts)[:-1]
    proportions = np.full(
        (len(likelihoods), len(word_counts)), 1 / len(likelihoods), np.float32
    )
    for _ in range(iterations):
        joint_probs = likelihoods * np.repeat(proportions, word_counts, axis=1)
        proportions = np.add.reduceat(
            joint_probs / joint_probs.sum(axis=0), starts, axis=1
        )
        proportions /= proportions.sum(axis=0)
    mixture_likelihoods = (
        likelihoods * np.repeat(proportions, word_counts, axis=1)
    ).sum(axis=0)
    return proportions, np.add.reduceat(
        np.log(mixture_likelihoods), starts, dtype=float
    )
