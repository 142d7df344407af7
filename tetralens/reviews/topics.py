"""Topic modeling with latent Dirichlet allocation (LDA), using batch variational Bayes.

See Blei, Ng and Jordan (2003). Reviews are hash-partitioned into blocks of bounded size. In each
pass, a block receives the topic weights for its own terms only and distributes each count across
topics. Summing by term gives the next weights. The topic-term matrix is never collected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.distributions import digamma
from tetralens.operators.python_tasks import ship_package
from tetralens.operators.ranking import top_k_per_group
from tetralens.reviews.terms import Corpus
from tetralens.sources.scratch import materialize, release

# Approximate maximum number of non-zero counts per block. A small corpus uses a few smaller blocks.
BLOCK_CELLS = 500_000
_SMALL_BLOCK_CELLS, _SMALL_BLOCKS = 10_000, 8

_E_STEP_ITERATIONS = 25
_PASSES_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Topics:
    """A fitted topic model.

    ``cells`` is the document-term matrix with each review's ``block``. ``shares`` holds the
    expected count per topic for each block and term; rows with a null term hold the block totals.
    """

    topic_count: int
    vocabulary_size: int
    blocks: int
    cells: DataFrame
    shares: DataFrame

    def term_masses(self) -> DataFrame:
        """Return ``term, topic, mass``: the expected count of each term in each topic."""
        masses = F.posexplode(F.array(*_topic_columns(self.topic_count))).alias(
            "place", "mass"
        )
        return (
            self.shares.where("term IS NOT NULL")
            .select("term", masses)
            .groupBy("term", (F.col("place") + 1).alias("topic"))
            .agg(F.sum("mass").alias("mass"))
        )

    def top_words(self, n: int = 8) -> DataFrame:
        """Return ``topic, term_rank, term, weight`` for each topic's ``n`` most probable terms."""
        smoothed = self.term_masses().withColumn(
            "mass", F.col("mass") + 1 / self.topic_count
        )
        totals = smoothed.groupBy("topic").agg(F.sum("mass").alias("total"))
        ranked = top_k_per_group(smoothed, ["topic"], "mass", ["term"], n, "term_rank")
        return ranked.join(F.broadcast(totals), "topic").selectExpr(
            "topic", "term_rank", "term", "mass / total AS weight"
        )

    def document_mix(self) -> DataFrame:
        """Return each review's topic distribution and the number of its dominant topic."""
        review_topics = self._on_blocks(
            _infer_review_topics, "review_id bigint, term_total bigint"
        )
        proportions = F.array(*_topic_columns(self.topic_count))
        main_topic = F.array_position(proportions, F.array_max(proportions))
        return review_topics.withColumn("main_topic", main_topic.cast("int"))

    def after_pass(self) -> "Topics":
        """Return the model after one more training pass over all reviews, evaluated lazily."""
        return replace(
            self,
            shares=self._on_blocks(
                _compute_topic_term_counts, "block int, term string"
            ),
        )

    def _on_blocks(self, func: Callable, schema_prefix: str) -> DataFrame:
        topic_cols = _topic_columns(self.topic_count)
        vocab_size = self.vocabulary_size
        # A term has at most one row per block, so frequent terms don't skew this window.
        sum_exprs = [
            f"sum({topic}) OVER (PARTITION BY term) AS {topic}" for topic in topic_cols
        ]
        masses = self.shares.selectExpr("block", "term", *sum_exprs)
        left, right = (
            df.repartitionById(self.blocks, "block") for df in (self.cells, masses)
        )
        cogrouped = left.groupBy("block").cogroup(right.groupBy("block"))
        schema = ", ".join(
            [schema_prefix, *[f"{topic} double" for topic in topic_cols]]
        )
        return cogrouped.applyInArrow(
            lambda cells, masses: func(cells, masses, vocab_size), schema
        )


def fit_topics(
    corpus: Corpus, topic_count: int = 3, seed: int = 42, passes: int = 10
) -> Topics:
    """Fit LDA on the full term matrix. Topics are 1-based; both priors are 1 / ``topic_count``."""
    ship_package(corpus.terms.sparkSession)
    vocab_size, num_cells = corpus.terms.selectExpr(
        "count(*)", "zeroifnull(sum(doc_count))"
    ).first()
    num_blocks = max(
        min(num_cells // _SMALL_BLOCK_CELLS + 1, _SMALL_BLOCKS),
        math.ceil(num_cells / BLOCK_CELLS),
    )
    block_id = F.pmod(F.xxhash64("review_id"), num_blocks).cast("int")
    cells = materialize(corpus.term_matrix().withColumn("block", block_id))
    model = Topics(
        topic_count,
        vocab_size,
        num_blocks,
        cells,
        _init_topic_term_counts(cells, topic_count, seed),
    )
    for completed_passes in range(0, passes, _PASSES_PER_CHECKPOINT):
        previous_shares = model.shares
        for _ in range(min(passes - completed_passes, _PASSES_PER_CHECKPOINT)):
            model = model.after_pass()
        model = replace(model, shares=materialize(model.shares))
        release(previous_shares)
    return model


def _topic_columns(topic_count: int) -> list[str]:
    return [f"topic_{number}" for number in range(1, topic_count + 1)]


def _init_topic_term_counts(cells: DataFrame, topic_count: int, seed: int) -> DataFrame:
    """Split term counts almost evenly across topics, weighted by a hash of seed, topic and term."""
    topic_cols = _topic_columns(topic_count)
    weights = [
        f"(4 + xxhash64({seed}, '{topic}', term) / {2**63}D)" for topic in topic_cols
    ]
    agg_exprs = [
        F.expr(f"sum(term_count * {weight} / ({' + '.join(weights)})) AS {topic}")
        for weight, topic in zip(weights, topic_cols, strict=True)
    ]
    return cells.groupingSets([["block", "term"], ["block"]], "block", "term").agg(
        *agg_exprs
    )


def _compute_topic_term_counts(
    cells: pa.Table, masses: pa.Table, vocabulary_size: int
) -> pa.Table:
    _, term_idx, expected_counts = _run_e_step(cells, masses, vocabulary_size)
    topic_term_counts = np.array(
        [np.bincount(term_idx, row, len(masses)) for row in expected_counts]
    )
    topic_term_counts[:, _find_totals_row_index(masses)] = expected_counts.sum(axis=1)
    return pa.table(
        [masses["block"], masses["term"], *topic_term_counts], masses.column_names
    )


def _infer_review_topics(
    cells: pa.Table, masses: pa.Table, vocabulary_size: int
) -> pa.Table:
    review_idx, _, expected_counts = _run_e_step(cells, masses, vocabulary_size)
    weights = _compute_review_topic_weights(review_idx, expected_counts)
    totals = np.bincount(review_idx, cells["term_count"].to_numpy()).astype(np.int64)
    columns = [
        np.unique(cells["review_id"].to_numpy()),
        totals,
        *(weights / weights.sum(axis=0)),
    ]
    return pa.table(columns, ["review_id", "term_total", *masses.column_names[2:]])


def _run_e_step(
    cells: pa.Table, masses: pa.Table, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's review index, term index in ``masses`` and expected count per topic."""
    review_idx = np.unique(cells["review_id"].to_numpy(), return_inverse=True)[1]
    term_idx = pc.index_in(cells["term"], masses["term"].combine_chunks()).to_numpy()
    counts = cells["term_count"].to_numpy()
    topic_term_counts = np.array([column.to_numpy() for column in masses.columns[2:]])
    prior = 1 / len(topic_term_counts)
    totals = (
        topic_term_counts[:, [_find_totals_row_index(masses)]] + prior * vocabulary_size
    )
    term_weights = np.exp(digamma(topic_term_counts + prior) - digamma(totals))[
        :, term_idx
    ]
    expected_counts = term_weights * (counts / term_weights.sum(axis=0))
    for _ in range(_E_STEP_ITERATIONS):
        expected_counts = (
            np.exp(digamma(_compute_review_topic_weights(review_idx, expected_counts)))[
                :, review_idx
            ]
            * term_weights
        )
        expected_counts *= counts / expected_counts.sum(axis=0)
    return review_idx, term_idx, expected_counts


def _compute_review_topic_weights(
    review_idx: np.ndarray, expected_counts: np.ndarray
) -> np.ndarray:
    return np.array(
        [np.bincount(review_idx, row) for row in expected_counts]
    ) + 1 / len(expected_counts)


def _find_totals_row_index(masses: pa.Table) -> int:
    return pc.index(masses["term"].is_null(), True).as_py()
