"""Language identification that models every document as a mixture of languages.

Each word is assumed to come from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation estimates each document's mixture weights. Languages are then selected by
penalised likelihood: another is added only if the log-likelihood gain exceeds the penalty.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    to_list_array,
    slice_batches,
    to_struct_array,
    text_slices,
    get_utf8_buffers,
)
from ludomart.llm.documents import unnest_rows, with_struct_fields

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into a table of at most MODEL_CELLS values (16 MB), regardless of corpus size.
MODEL_CELLS = 1 << 22
MOST_BUCKET_BITS = 18
FEWEST_BUCKET_BITS = 10
# Probability mass that each language reserves for unseen n-grams.
SMOOTHING_WEIGHT = 0.01
# Floor on a word's likelihood relative to its best language, so that a name or typo cannot introduce a language.
MIN_WORD_LIKELIHOOD = 1e-4
TOLERANCE, MOST_STEPS = 1e-3, 100

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
# Keeps a-z and all non-ASCII bytes; every other byte becomes a word separator.
_LETTERS = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels with their log priors (from document counts) and n-gram log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, ignoring rows where either is null.

    Each task counts into a fixed-size table and Spark sums the partial counts. Raises ``ValueError`` if
    there are more labels than the table supports (4,096).
    """
    train_df = labelled_df.select(*aliased_columns(lang="string(lang)"), "text").filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    max_languages = MODEL_CELLS >> FEWEST_BUCKET_BITS
    doc_counts = dict(
        train_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values, so it cannot be a column of languages"
        )
    languages = list(doc_counts)
    num_buckets = 1 << min(
        (MODEL_CELLS // max(len(languages), 1)).bit_length() - 1, MOST_BUCKET_BITS
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * num_buckets, np.int64)
        for batch in slice_batches(batches):
            ngrams, _, text_offsets = _hash_ngrams(batch["text"], num_buckets)
            lang_indices = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            np.add.at(
                counts,
                (
                    ngrams
                    + np.repeat(lang_indices * num_buckets, np.diff(text_offsets))
                ).ravel(),
                1,
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    totals = (
        train_df.mapInArrow(count_ngrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), num_buckets))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    probs = (1 - SMOOTHING_WEIGHT) * counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + SMOOTHING_WEIGHT / num_buckets
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(probs).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to ``docs``, using only each row's full ``text``.

    ``languages`` lists the selected languages with their shares of the words, largest first. Each one
    after the first must improve the log-likelihood by ``penalty * log(1 + word count)``.
    ``lang_pred`` is the first, with ties broken by name. ``score`` is its share times its posterior
    probability relative to the unselected languages. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages. No shuffle is required.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_priors, model.log_chances)
    )
    slice_bytes = min(SLICE_BYTES, 16 * SLICE_BYTES // max(len(model.languages), 1))

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*model_broadcast.value)
        for texts in batches:
            for text_slice in text_slices(texts, slice_bytes):
                yield _predict_languages(texts[text_slice], local_model, penalty)

    return with_struct_fields(docs, identify("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at least ``min_score`` in a ``wanted`` language (default: any).

    Texts without letters are dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(r"text RLIKE r'\p{L}'")
    predictions_df = identify_languages(
        docs.select(*aliased_columns(row="struct(*)"), "text"), model
    )
    is_accepted = F.col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return unnest_rows(
        predictions_df.filter(is_accepted).filter(
            f"size(languages) > 0 AND score >= {min_score!r}D"
        )
    )


def _hash_ngrams(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes of the n-grams ending in or just after a word (one row per length), word starts and text offsets."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, byte_offsets = get_utf8_buffers(
        pc.binary_join_element_wise(" " * (MAX_NGRAM_LENGTH - 1), lowered, " ", "")
    )
    letters = _LETTERS[data]
    windows = letters.astype(np.uint32)
    windows[1:] |= windows[:-1] << 8
    windows[2:] |= windows[:-2] << 16
    ngram_ends = np.flatnonzero((letters != 0x20) | np.roll(letters != 0x20, 1))
    windows = windows[ngram_ends]
    length_masks = np.array(
        [[(1 << 8 * length) - 1] for length in range(1, MAX_NGRAM_LENGTH + 1)],
        np.uint32,
    )
    ngrams = ((windows & length_masks) * 0x9E3779B1) >> (33 - num_buckets.bit_length())
    return (
        ngrams.astype(np.intp),
        np.flatnonzero(windows & 0xFF00 == 0x2000),
        np.searchsorted(ngram_ends, byte_offsets),
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    has_letters = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if model.languages and has_letters.any():
        likelihoods, word_counts = _word_likelihoods(texts.filter(has_letters), model)
        selected_shares, scores[has_letters] = choose_languages(
            likelihoods, word_counts, model.log_priors, penalty
        )
        shares[has_letters, :-1] = selected_shares.T
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    language_shares = to_struct_array(
        lang=labels.take(order[is_present]), share=sorted_shares[is_present]
    )
    return to_struct_array(
        lang_pred=labels.take(np.where(is_present[:, 0], order[:, 0], len(labels) - 1)),
        score=scores,
        languages=to_list_array(
            sizes_to_offsets(is_present.sum(axis=1)), language_shares
        ),
    )


def _word_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return likelihoods (languages x words) relative to each word's best language, and each text's word count."""
    ngrams, word_starts, text_offsets = _hash_ngrams(texts, model.log_chances.shape[1])
    # Every byte appears in n-grams of each length, so average the log-likelihoods across lengths.
    loglik = (
        np.array(
            [
                np.add.reduceat(row.take(ngrams).sum(axis=0), word_starts)
                for row in model.log_chances
            ]
        )
        / MAX_NGRAM_LENGTH
    )
    return np.exp(
        np.maximum(loglik - loglik.max(axis=0), np.log(MIN_WORD_LIKELIHOOD))
    ), np.diff(np.searchsorted(word_starts, text_offsets))


def choose_languages(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages and return their shares (languages x texts) and a score per text.

    The candidates are the best single language and the top k languages of the full mixture, for k >= 2.
    The full mixture's log-likelihood is an upper bound, which ends the search immediately for most texts.
    """
    lang_indices = np.arange(len(likelihoods))[:, None]
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), sizes_to_offsets(word_counts)[:-1], axis=1
    )
    log_posterior = monolingual_loglik + log_priors[:, None]
    shares = (lang_indices == log_posterior.argmax(axis=0)).astype(float)
    best_loglik = (monolingual_loglik * shares).sum(axis=0)
    cost = penalty * np.log1p(word_counts)

    full_shares, upper_bound = fit_mixtures(
        likelihoods, word_counts, np.ones_like(shares)
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, len(likelihoods)):
        can_improve = upper_bound - num_extra * cost > best_loglik
        if not can_improve.any():
            break
        active = np.flatnonzero(can_improve)
        new_shares, loglik = fit_mixtures(
            likelihoods[:, np.repeat(can_improve, word_counts)],
            word_counts[active],
            ranks[:, active] <= num_extra,
        )
        penalised_loglik = loglik - num_extra * cost[active]
        improved = penalised_loglik > best_loglik[active]
        shares[:, active[improved]], best_loglik[active[improved]] = (
            new_shares[:, improved],
            penalised_loglik[improved],
        )

    is_primary = lang_indices == shares.argmax(axis=0)
    logits = np.where(is_primary | (shares == 0), log_posterior, -np.inf)
    odds = np.exp(logits - logits.max(axis=0))
    return shares, np.minimum(shares.max(axis=0), 1) * (odds * is_primary).sum(
        axis=0
    ) / odds.sum(axis=0)


def fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's ``allowed`` languages by batched expectation-maximisation; return shares and log-likelihoods.

    Convergence is checked per text, so a result does not depend on the other texts in the batch.
    """
    shares = allowed / allowed.sum(axis=0)
    active = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    for _ in range(MOST_STEPS):
        counts = word_counts[active]
        responsibilities = (
            np.repeat(shares[:, active], counts, axis=1) * active_likelihoods
        )
        responsibilities /= responsibilities.sum(axis=0)
        new_shares = (
            np.add.reduceat(responsibilities, sizes_to_offsets(counts)[:-1], axis=1)
            / counts
        )
        unconverged = np.abs(new_shares - shares[:, active]).max(axis=0) > TOLERANCE
        shares[:, active] = new_shares
        if not unconverged.any():
            break
        active = active[unconverged]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(unconverged, counts), axis=1
        )
    mixture_likelihoods = (np.repeat(shares, word_counts, axis=1) * likelihoods).sum(
        axis=0
    )
    return shares, np.add.reduceat(
        np.log(mixture_likelihoods), sizes_to_offsets(word_counts)[:-1]
    )
