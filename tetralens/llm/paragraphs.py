"""Find paragraphs that are exact or near duplicates of a paragraph in an earlier document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import list_column, sizes_to_offsets, concat_ranges
from tetralens.llm.documents import prefilter_by_key
from tetralens.llm.minhash import Banding, find_candidate_buckets, build_verified_edges
from tetralens.llm.words import WordSpans
from tetralens.operators.graph import connected_components
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

SKETCH_SCHEMA = "paragraphs array<struct<start: int, end: int, item: bigint, buckets: array<bigint>>>"


def sketch_paragraphs(
    words: WordSpans, shingle_words: int, banding: Banding
) -> pa.Array:
    """Return the span, hash and LSH buckets of every non-blank line in each text.

    A line shorter than one shingle has no buckets, so it matches only exact duplicates.
    """
    line_breaks = np.flatnonzero(np.frombuffer(words.buffer, np.uint8) == ord("\n"))
    line_offsets = np.searchsorted(words.starts, line_breaks)
    has_words = np.diff(line_offsets) > 0
    starts = line_offsets[:-1][has_words]
    ends = line_offsets[1:][has_words]
    shingle_counts = np.maximum(ends - starts - shingle_words + 1, 0)
    shingles = words.rolling.windows(shingle_words)[
        concat_ranges(starts, shingle_counts)
    ]
    buckets = banding.buckets(
        shingles, sizes_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    )
    return words.spans_by_text(
        starts,
        ends,
        item=words.rolling.between(starts, ends).view(np.int64),
        buckets=list_column(
            sizes_to_offsets(shingle_counts > 0) * banding.bands, buckets.ravel()
        ),
    )


@dataclass(frozen=True)
class ParagraphSearch:
    """All paragraph ``occurrences``, ``distinct`` paragraphs, and candidate bucket ``members``."""

    occurrences: DataFrame
    distinct: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, sketches: DataFrame) -> "ParagraphSearch":
        """Build the search, deduplicating exact copies first so only distinct ones collide."""
        occurrences = sketches.selectExpr("doc", "inline(paragraphs)")
        distinct_df = materialize(
            occurrences.groupBy("item", "buckets")
            .agg(
                F.expr("min(struct(doc, start, end)) AS first"),
                F.count("*").alias("copies"),
            )
            .selectExpr(
                "item",
                "buckets",
                "copies",
                "first.*",
                "first.end - first.start AS size",
            )
        )
        bucket_entries = distinct_df.withColumn("bucket", F.explode("buckets")).drop(
            "buckets"
        )
        # Nearly all buckets are singletons, and a key-only aggregation is the cheapest filter.
        shared_buckets = materialize(
            bucket_entries.groupBy("bucket").count().where("count > 1").drop("count")
        )
        bucket_entries = prefilter_by_key(bucket_entries, shared_buckets, "bucket")
        candidate_buckets = materialize(
            find_candidate_buckets(
                bucket_entries.withColumn("buckets", F.array("bucket"))
            )
        )
        members = lookup_join(
            bucket_entries.drop("copies", "size"), candidate_buckets, ["bucket"]
        )
        return cls(
            occurrences.drop("buckets"),
            distinct_df.drop("buckets"),
            materialize(members),
        )

    def spans_to_read(self) -> DataFrame:
        """Return one occurrence of each candidate paragraph as ``doc, start, end, item``."""
        return self.members.select("doc", "start", "end", "item").distinct()

    def repeats(self, shingles: DataFrame, threshold: float) -> DataFrame:
        """Return ``doc, start, end`` for paragraphs whose cluster also occurs under a smaller id.

        ``shingles`` holds the shingle ``hashes`` for each span from ``spans_to_read``.
        """
        shingle_sets = shingles.select(
            "item", F.array_distinct("hashes").alias("elements")
        )
        edges = build_verified_edges(
            self.members.drop("doc", "start", "end"), shingle_sets, threshold
        )
        components = connected_components(edges).selectExpr("node AS item", "component")
        duplicates_df = materialize(
            self.distinct.join(components, "item", "left")
            .where("copies > 1 OR component IS NOT NULL")
            .selectExpr(
                "item", "coalesce(component, item) AS component", "doc.id AS first_id"
            )
        )
        component_first_ids = duplicates_df.groupBy("component").agg(
            F.min("first_id").alias("first_id")
        )
        item_first_ids = lookup_join(
            duplicates_df.drop("first_id"), component_first_ids, ["component"]
        ).drop("component")
        matches_df = lookup_join(
            prefilter_by_key(self.occurrences, duplicates_df, "item"),
            item_first_ids,
            ["item"],
        )
        return matches_df.where("doc.id > first_id").select("doc", "start", "end")
