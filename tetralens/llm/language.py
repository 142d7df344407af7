"""Language identification that combines text, HTML metadata and URL signals.

By Bayes' rule, P(language | all) is proportional to

    P(text | language) * P(declared | language) * P(language | host, domain, suffix).

The last two terms are estimated from the corpus itself, using each row's text-only probabilities as
soft counts. Smoothing is hierarchical: host towards domain, domain towards suffix, and suffix
towards the whole corpus. Estimates are leave-one-out, so a row's own text isn't counted twice.
"""

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import list_column, map_texts, as_utf8_bytes
from tetralens.llm.documents import DOC_KEY_SCHEMA, doc_id, doc_key, exclude_docs
from tetralens.llm.language_text import UNDETERMINED, TextModel
from tetralens.llm.samples import label_index
from tetralens.operators.python_tasks import Columns, map_batches
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

MIN_CONFIDENCE = 0.65

# Pseudo-count, in rows, given to the parent level's distribution when smoothing.
SMOOTHING_ROWS = 10.0
# Prior odds multipliers for a declared language and a country-code TLD. Corpus counts can outweigh them.
DECLARED_ODDS, COUNTRY_ODDS = 20.0, 10.0

# Country-code TLDs that have a single dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=..$))?[^.]+)$"
_DECLARED_LANGUAGE_RE = re.compile(
    rb"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    rb"""|<meta\b(?=[^<>]*?content-language)[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    re.IGNORECASE,
)
_INVISIBLE_MARKUP_RE = re.compile(
    rb"<(?:(script|style)\b.*?(?:</\1\s*>|\Z)|!--.*?(?:-->|\Z)|[a-z/!?][^<>]*>)",
    re.IGNORECASE | re.DOTALL,
)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    url_col: Column,
    markup: bool = False,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the most likely ``language``, its ``confidence`` and a ``kept`` flag for every row.

    ``url_col`` holds a URL, a host, or any source name. With ``markup``, texts are treated as HTML:
    only visible text is scored, and the declared language is used and returned as ``declared``.
    ``text_language`` is the text-only prediction, and ``doc`` is the document key.

    ``kept`` is false if the confidence is too low or the language is ``UNDETERMINED``, as it is for
    null texts and texts without letters. Null URLs and declared languages unknown to the model are
    ignored. Ties go to the language that sorts first. Null and duplicate ids are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    signals_df = materialize(_extract_language_signals(docs, model, url_col, markup))
    host_counts_df = materialize(
        _sum_votes(signals_df, languages, "suffix", "domain", "host", "declaration")
    )
    (corpus_counts,) = _sum_votes(host_counts_df, languages).first()
    # Small enough to broadcast: at most one row per declared language.
    declared_counts_df = _sum_votes(host_counts_df, languages, "declaration").toDF(
        "declaration", "by_declaration"
    )
    joined_df = lookup_join(
        signals_df,
        materialize(_build_host_counts(host_counts_df, languages)),
        ["host"],
        "left",
    ).join(F.broadcast(declared_counts_df), "declaration", "left")

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        posterior = _compute_posterior(batch, np.array(corpus_counts), languages)
        has_letters = batch["trigrams"].to_numpy() > 0
        labels = np.array(languages)
        prediction = np.where(
            has_letters, labels[posterior.argmax(axis=1)], UNDETERMINED
        )
        text_prediction = np.where(
            has_letters, labels[_to_matrix(batch["votes"]).argmax(axis=1)], UNDETERMINED
        )
        confidence = np.where(has_letters, posterior.max(axis=1), 0.0)
        is_identified = (prediction != UNDETERMINED) & (confidence >= min_confidence)
        return [
            batch["doc_id"],
            prediction,
            confidence,
            is_identified,
            text_prediction,
            batch["declared"],
            batch["doc"],
        ]

    schema = (
        "doc_id bigint, language string, confidence double, kept boolean, text_language string, "
        f"declared string, {DOC_KEY_SCHEMA}"
    )
    # Default missing group counts to the row's own counts, which leave-one-out then reduces to zero.
    group_count_cols = {
        name: F.coalesce(name, "votes")
        for name in joined_df.columns
        if name.startswith("by_")
    }
    return map_batches(
        joined_df.withColumns(group_count_cols),
        lambda batches: map(predict_batch, batches),
        schema,
    )


def drop_unidentified(
    docs: DataFrame,
    model: TextModel,
    url_col: Column,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as ``kept``, with all columns unchanged."""
    predictions_df = identify_languages(
        docs, model, url_col, min_confidence=min_confidence
    )
    return exclude_docs(
        docs, materialize(predictions_df.where("NOT kept").select("doc"))
    )


def _extract_language_signals(
    docs: DataFrame, model: TextModel, url_col: Column, markup: bool
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        declared = [
            _extract_declared_language(text) if markup else None for text in texts
        ]
        visible_texts = map(_extract_visible_text, texts) if markup else texts
        scores, trigram_counts = zip(
            *map(broadcast_model.value.log_likelihoods, visible_texts), strict=True
        )
        probs = _normalize_rows(np.exp(scores - np.max(scores, axis=1, keepdims=True)))
        probs = list_column(np.arange(len(texts) + 1) * probs.shape[1], probs.ravel())
        return [
            batch["doc_id"],
            batch["doc"],
            batch["host"],
            declared,
            trigram_counts,
            probs,
        ]

    host = F.nullif(
        F.regexp_extract(F.lower(url_col.cast("string")), _HOST_PATTERN, 1), F.lit("")
    )
    schema = (
        f"doc_id long, {DOC_KEY_SCHEMA}, host string, declared string, trigrams long"
    )
    texts_df = docs.select(doc_id(), doc_key(), host.alias("host"), as_utf8_bytes())
    return map_texts(
        texts_df, score_batch, f"{schema}, votes array<double>"
    ).withColumns(
        {
            "domain": F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")),
            "suffix": F.nullif(F.regexp_extract("host", r"\.([^.]+)$", 1), F.lit("")),
            "declaration": F.nullif(
                label_index(model.languages[:-1], "declared"), F.lit(-1)
            ),
        }
    )


def _extract_declared_language(page: bytes) -> str | None:
    match = _DECLARED_LANGUAGE_RE.search(page)
    return match and (match[1] or match[2]).decode().lower()


def _extract_visible_text(page: bytes) -> bytes:
    return html.unescape(
        _INVISIBLE_MARKUP_RE.sub(b" ", page).decode(errors="replace")
    ).encode()


def _sum_votes(df: DataFrame, languages: list[str], *group_cols: str) -> DataFrame:
    sums = [F.zeroifnull(F.sum(F.col("votes")[i])) for i in range(len(languages))]
    return df.groupBy(*group_cols).agg(F.array(*sums).alias("votes"))


def _build_host_counts(host_counts_df: DataFrame, languages: list[str]) -> DataFrame:
    """Build a per-host lookup table of soft counts at the host, domain and suffix levels."""
    known_hosts_df = host_counts_df.where("host IS NOT NULL")
    lookup_df = _sum_votes(known_hosts_df, languages, "suffix", "domain", "host")
    for level in ("domain", "suffix"):
        totals_df = _sum_votes(known_hosts_df, languages, level).toDF(
            level, f"by_{level}"
        )
        lookup_df = lookup_join(
            lookup_df, totals_df, [level], "left", keys_like=known_hosts_df
        )
    return lookup_df.drop("suffix", "domain").withColumnRenamed("votes", "by_host")


def _compute_posterior(
    batch: pa.RecordBatch, corpus_counts: np.ndarray, languages: list[str]
) -> np.ndarray:
    text_probs = _to_matrix(batch["votes"])

    def smooth_counts(counts: np.ndarray, parent_prior: np.ndarray) -> np.ndarray:
        return _normalize_rows(
            np.maximum(counts - text_probs, 0)
            + SMOOTHING_ROWS * _normalize_rows(parent_prior)
        )

    corpus_prior = smooth_counts(corpus_counts, np.ones_like(text_probs))
    suffixes = np.array(batch["suffix"].fill_null(""))
    matches_country = [
        np.isin(suffixes, COUNTRY_SUFFIXES.get(language, ())) for language in languages
    ]
    prior = corpus_prior * np.where(matches_country, COUNTRY_ODDS, 1).T
    for level in ("suffix", "domain", "host"):
        prior = smooth_counts(_to_matrix(batch[f"by_{level}"]), prior)
    is_declared = batch["declaration"].fill_null(-1).to_numpy()[:, None] == np.arange(
        len(languages)
    )
    declared_prior = corpus_prior * np.where(is_declared, DECLARED_ODDS, 1)
    # P(declared | language) is proportional to P(language | declared) / P(language).
    return _normalize_rows(
        text_probs
        * prior
        * smooth_counts(_to_matrix(batch["by_declaration"]), declared_prior)
        / corpus_prior
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
