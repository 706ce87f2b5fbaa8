"""Language identification that combines evidence from the text, the declared language tag and the URL.

    posterior  ~  P(text | language) * P(declared language | language) * P(language | host, domain, suffix)

The text model is naive Bayes on hashed byte 4-grams, fitted on a sample. The other two factors are estimated from the
text-only predictions for all rows. A host's language distribution is smoothed towards its domain's, the domain's
towards its suffix's, and the suffix's towards a country and corpus prior. Each level uses leave-one-out counts, and
each host or domain contributes one vote to its parent level, so a large site can't dominate the prior of other sites.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import (
    SMALL_SLICE_VALUES,
    Ragged,
    map_batches,
    map_column,
    iter_slices,
)
from glidepath.llm.columns import (
    qualified_col,
    qualified_columns,
    fingerprint,
    quoted_col,
    utf8_text_col,
)
from glidepath.llm.sampling import sample_per_label
from glidepath.storage.scratch import materialise

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
MIN_CONFIDENCE = 0.65

# Country-code TLDs grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "en": "uk us au nz ie",
    "de": "de at li",
    "fr": "fr mc sn",
    "es": "es mx ar cl pe uy ve ec",
    "pt": "pt br",
    "it": "it",
    "nl": "nl",
    "pl": "pl",
    "ru": "ru",
    "ja": "jp",
    "zh": "cn tw",
}
_COUNTRY_LANGUAGE_PRIOR = 0.8

_NGRAM_HASH_BITS = 17
# Each byte appears in four overlapping n-grams, so each n-gram is weighted by a quarter.
_NGRAM_WEIGHT = 0.25
# Probability mass reserved for n-grams not seen in a language's training sample.
_UNSEEN_NGRAM_PROBABILITY = 0.01

# Smoothing strengths, in rows, and the prior probability that a declared language is correct.
_PARENT_PSEUDOCOUNT = 4.0
_DECLARATION_PSEUDOCOUNT = 20.0
_DECLARATION_ACCURACY_PRIOR = 0.85

_SPACE_BYTE = 0x20
_LETTER_LOOKUP = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)
_RESULT_COLUMNS = ("language", "confidence", "accepted", "text_language")


def _hash_ngrams(column: pa.Array) -> Ragged:
    """Hash a 4-gram for each letter byte: the byte, the two before it and the one after, within word boundaries."""
    texts = Ragged.from_binary(
        pc.binary_join_element_wise(
            "  ", pc.utf8_lower(column).cast(pa.string()), " ", ""
        )
    )
    data = _LETTER_LOOKUP[texts.values]
    is_letter = data[2:-1] != _SPACE_BYTE
    windows = np.ndarray(len(is_letter), "<u4", data, strides=(1,))[is_letter]
    windows = np.where(
        data[1:-2][is_letter] == _SPACE_BYTE, windows | np.uint32(0xFF), windows
    )
    counts = np.add.reduceat(data != _SPACE_BYTE, texts.offsets[:-1], dtype=np.int32)
    return Ragged.from_lengths(
        windows * np.uint32(0x9E3779B1) >> np.uint32(32 - _NGRAM_HASH_BITS), counts
    )


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes weights: the log-likelihood ratio of each n-gram in each language versus an unknown language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood per language (unknown last) and a mask of the texts with letters."""
        ngrams = _hash_ngrams(texts)
        has_letters = ngrams.lengths() > 0
        scores = np.zeros((len(ngrams), len(self.languages) + 1))
        for language_index, weights in enumerate(self.weights):
            scores[has_letters, language_index] = np.add.reduceat(
                weights[ngrams.values], ngrams.offsets[:-1][has_letters]
            )
        return scores * _NGRAM_WEIGHT, has_letters


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            chunks = iter_slices(texts, SMALL_SLICE_VALUES)
            counts = sum(
                np.bincount(
                    _hash_ngrams(texts[chunk]).values, minlength=2**_NGRAM_HASH_BITS
                )
                for chunk in chunks
            )
            ngrams = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(ngrams)),
                    "gram": ngrams,
                    "count": counts[ngrams],
                }
            )


def fit_text_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    text: str = "text",
    label: str = "lang",
) -> TextModel:
    """Fit on at most `sample_per_language` distinct, untruncated texts per label, ignoring null and `und` labels."""
    input_df = labelled_df.select(
        quoted_col(label).cast("string").alias("label"),
        utf8_text_col(text).alias("text"),
    )
    languages, sample_df = sample_per_label(
        input_df.where(F.col("label") != UNDETERMINED), sample_per_language
    )
    partial_counts_df = map_batches(
        sample_df, _count_ngrams, "label string, gram bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_NGRAM_HASH_BITS), np.float32)
    language_indices = pc.index_in(
        totals["label"], pa.array(languages, totals["label"].type)
    )
    counts[language_indices.to_numpy(), totals["gram"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        tuple(languages),
        np.log(
            _UNSEEN_NGRAM_PROBABILITY
            + (1 - _UNSEEN_NGRAM_PROBABILITY) * 2**_NGRAM_HASH_BITS * frequencies
        ),
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the root element's language tag, falling back to Content-Language or locale. Empty if none is set."""
    value_pattern = r"""\s*=\s*["']?\s*([\w-]+)"""
    root_lang = F.regexp_extract(html, rf"(?i)<html[^<>]*?[\s:]lang{value_pattern}", 1)
    meta_lang = F.regexp_extract(
        html,
        rf"(?i)<meta(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent{value_pattern}",
        1,
    )
    return F.coalesce(F.nullif(root_lang, F.lit("")), meta_lang)


def _parse_host_parts(address: Column) -> list[Column]:
    """Parse `suffix`, `domain` and `host` from a URL or hostname. Without a suffix, the domain equals the host."""
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    host = F.btrim(F.regexp_extract(F.lower(address), host_pattern, 1), F.lit(". "))
    domain_pattern = (
        r"(?:^|\.)([^.]+\.((?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.0-9][^.]*))$"
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract(host, domain_pattern, 1), F.lit("")), host
    )
    return [
        F.regexp_extract(host, domain_pattern, 2).alias("suffix"),
        domain.alias("domain"),
        host.alias("host"),
    ]


def _score_texts(texts: pa.Array, model: TextModel) -> list[pa.Array]:
    """Return the log-likelihoods and `votes`, the text-only posterior (all zeros for a text without letters)."""
    scores, has_letters = model.scores(texts)
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    votes = odds / odds.sum(axis=1, keepdims=True) * has_letters[:, None]
    lengths = np.full(len(scores), scores.shape[1])
    return [
        Ragged.from_lengths(matrix.ravel(), lengths).to_list()
        for matrix in (scores, votes)
    ]


class _LanguageVectorOps:
    """Column expressions for arrays with one value per language, with the unknown language last."""

    def __init__(self, languages: Sequence[str]):
        self.names = [*languages, UNDETERMINED]

    def total(self, votes: Column) -> Column:
        return F.array(*(F.sum(votes[index]) for index in range(len(self.names))))

    def one_vote(self, votes: str) -> Column:
        return F.transform(
            votes, lambda vote: vote / F.greatest(self.sum(F.col(votes)), F.lit(1.0))
        )

    def smoothed(self, votes: str, own_votes: str, parent_prior: str) -> Column:
        total_weight = (
            self.sum(F.col(votes)) - self.sum(F.col(own_votes)) + _PARENT_PSEUDOCOUNT
        )
        other_votes = F.zip_with(
            votes,
            own_votes,
            lambda vote, own_vote: F.greatest(vote - own_vote, F.lit(0.0)),
        )
        return F.zip_with(
            other_votes,
            parent_prior,
            lambda vote, prob: (vote + _PARENT_PSEUDOCOUNT * prob) / total_weight,
        )

    def best(self, scores: str) -> Column:
        return F.element_at(
            F.lit(self.names), F.array_position(scores, F.array_max(scores)).cast("int")
        )

    @staticmethod
    def sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _fit_declaration_model(
    scored_df: DataFrame, vector_ops: _LanguageVectorOps
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus language prior and `log P(declared | language)`, whose first row (undeclared) is all zeros."""
    num_languages = len(vector_ops.names)
    counts = np.zeros((num_languages + 1, num_languages))
    for declared, votes in (
        scored_df.groupBy("declared").agg(vector_ops.total(F.col("votes"))).collect()
    ):
        counts[declared] = votes
    confusion_prior = (
        _DECLARATION_ACCURACY_PRIOR * np.eye(num_languages)
        + (1 - _DECLARATION_ACCURACY_PRIOR) / num_languages
    )
    confusion = counts[1:] + _DECLARATION_PSEUDOCOUNT * confusion_prior
    totals = counts.sum(axis=0) + 1
    return totals / totals.sum(), np.vstack(
        [np.zeros(num_languages), np.log(confusion / confusion.sum(axis=0))]
    )


def _compute_host_priors(
    scored_df: DataFrame, vector_ops: _LanguageVectorOps, corpus_prior: np.ndarray
) -> DataFrame:
    """Return each host's summed `host_votes` and its leave-one-out, hierarchically smoothed `domain_prior`."""

    def aggregate_votes(child_df: DataFrame, vote_col: str, *keys: str) -> DataFrame:
        total_col = f"{keys[-1]}_votes"
        totals_df = child_df.groupBy(*keys).agg(
            vector_ops.total(F.col(vote_col)).alias(total_col)
        )
        return materialise(
            totals_df.withColumn(f"{keys[-1]}_vote", vector_ops.one_vote(total_col))
        )

    hosts_df = aggregate_votes(scored_df, "votes", "suffix", "domain", "host")
    domains_df = aggregate_votes(hosts_df, "host_vote", "suffix", "domain")
    suffixes_df = aggregate_votes(domains_df, "domain_vote", "suffix")

    base_prior = F.lit(corpus_prior.tolist())
    for index, language in enumerate(vector_ops.names):
        if language in COUNTRY_SUFFIXES:
            country_prior = (
                1 - _COUNTRY_LANGUAGE_PRIOR
            ) * corpus_prior + _COUNTRY_LANGUAGE_PRIOR * np.eye(len(corpus_prior))[
                index
            ]
            has_country_suffix = F.substring_index("suffix", ".", -1).isin(
                COUNTRY_SUFFIXES[language].split()
            )
            base_prior = F.when(
                has_country_suffix, F.lit(country_prior.tolist())
            ).otherwise(base_prior)
    domain_parents_df = (
        domains_df.join(suffixes_df, "suffix")
        .withColumn("expected", base_prior)
        .select(
            "domain",
            "domain_votes",
            vector_ops.smoothed("suffix_votes", "domain_vote", "expected").alias(
                "parent"
            ),
        )
    )
    prior = vector_ops.smoothed("domain_votes", "host_vote", "parent")
    return materialise(
        hosts_df.join(domain_parents_df, "domain").select(
            "host", "host_votes", prior.alias("domain_prior")
        )
    )


def identify_languages(
    df: DataFrame,
    model: TextModel,
    text: str = "text",
    address: str | None = None,
    declared: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the `keep` columns, `language`, its posterior `confidence`, `accepted` and `text_language` for each row.

    `address` names a column of URLs or source names, and `declared` a column of language tags. Texts are not
    truncated. A text that is null or has no letters gets `und` with confidence 0; a text that matches no known
    language gets `und` with its computed confidence. A row is accepted if its language is known and its confidence is
    at least `min_confidence`. Ties are broken alphabetically by language. Null declarations are ignored, and null
    addresses are grouped as one host. Duplicate rows each vote and each get a result. Result columns replace `keep`
    columns of the same name, and other columns are ignored.
    """
    vector_ops = _LanguageVectorOps(model.languages)
    passthrough_cols = [name for name in keep if name.lower() not in _RESULT_COLUMNS]
    tag = (
        F.regexp_extract(
            F.lower(utf8_text_col(declared)), r"^\s*([a-z]{2,3})(?![a-z])", 1
        )
        if declared
        else F.lit("")
    )
    declared_index = F.coalesce(
        F.nullif(F.array_position(F.lit(vector_ops.names), tag), F.lit(0)),
        F.lit(len(vector_ops.names)),
    )
    input_df = df.select(
        *(
            quoted_col(name).alias(f"kept_{index}")
            for index, name in enumerate(passthrough_cols)
        ),
        *_parse_host_parts(utf8_text_col(address) if address else F.lit("")),
        F.when(tag.isin("", UNDETERMINED), 0)
        .otherwise(declared_index)
        .cast("int")
        .alias("declared"),
        utf8_text_col(text).alias("text"),
    )
    score_schema = "scores array<double>, votes array<double>"
    scored_df = materialise(
        map_column(
            input_df,
            F.col("text"),
            partial(_score_texts, model=model),
            score_schema,
            input_df.columns[:-1],
        )
    )

    corpus_prior, declaration_log_probs = _fit_declaration_model(scored_df, vector_ops)
    tag_scores = F.array(*map(F.lit, declaration_log_probs.tolist()))[F.col("declared")]
    log_likelihood = F.zip_with(
        "scores", tag_scores, lambda text_score, tag_score: text_score + tag_score
    )
    prior = vector_ops.smoothed("host_votes", "votes", "domain_prior")
    log_joint = F.zip_with(
        log_likelihood, prior, lambda score, prob: score + F.log(prob)
    )
    posterior = 1 / vector_ops.sum(
        F.transform("fused", lambda score: F.exp(score - F.array_max("fused")))
    )
    has_letters = F.array_max("votes") > 0
    language, text_language = (
        F.when(has_letters, vector_ops.best(name)).otherwise(UNDETERMINED)
        for name in ("fused", "scores")
    )
    confidence = F.when(has_letters, F.round(posterior, 6)).otherwise(0.0)
    result_cols = [
        language,
        confidence,
        (language != UNDETERMINED) & (confidence >= min_confidence),
        text_language,
    ]
    # Both sides are materialised, so adaptive query execution can split a skewed host's rows across tasks.
    return (
        scored_df.join(
            _compute_host_priors(scored_df, vector_ops, corpus_prior), "host"
        )
        .withColumn("fused", log_joint)
        .select(*input_df.columns[: len(passthrough_cols)], *result_cols)
        .toDF(*passthrough_cols, *_RESULT_COLUMNS)
    )


def filter_identified_documents(
    documents_df: DataFrame,
    model: TextModel,
    min_confidence: float = MIN_CONFIDENCE,
    text: str = "text",
    address: str = "source",
    label: str = "lang",
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, with all columns and `label` set to the detected language.

    Only predictions that reject or relabel a row are joined back, which avoids shuffling the texts when there are few.
    """
    input_cols = [qualified_col(documents_df, name) for name in (text, address, label)]
    input_df = documents_df.select(fingerprint(*input_cols), *input_cols).toDF(
        "key", "text", "address", "label"
    )
    predictions_df = identify_languages(
        input_df,
        model,
        address="address",
        keep=["key", "label"],
        min_confidence=min_confidence,
    )
    changes_df = predictions_df.where("NOT (accepted AND language <=> label)").select(
        "key", "language", "accepted"
    )
    changes_df = materialise(changes_df.dropDuplicates(["key"]))
    return (
        documents_df.join(
            changes_df, fingerprint(*input_cols) == changes_df["key"], "left"
        )
        .where(F.coalesce(changes_df["accepted"], F.lit(True)))
        .select(
            *qualified_columns(
                documents_df,
                {label: F.coalesce(changes_df["language"], input_cols[-1])},
            )
        )
    )
