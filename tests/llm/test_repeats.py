import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    connected_components,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    windows,
    words_of,
)
from tests.support import assert_rows
from tetralens.llm import minhash
from tetralens.llm.minhash import Banding
from tetralens.llm.prefix_filter import split_buckets
from tetralens.llm.queries import repeated_text
from tetralens.llm.repeats import (
    remove_duplicate_spans,
    find_duplicate_spans,
    build_dedup_report,
)
from tetralens.operators.frames import create_literal_df


def similar_pairs(sets):
    inverted_index = defaultdict(list)
    for set_id, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(set_id)
    pairs = {
        pair for set_ids in inverted_index.values() for pair in combinations(set_ids, 2)
    }
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]


def reference_removals(rows):
    """Return the indices of the words to remove from each row."""
    ranks = [2**63 if doc_id is None else doc_id for doc_id, _ in rows]
    occurrences = defaultdict(list)
    paragraphs = defaultdict(list)
    for row_idx, (_, text) in enumerate(rows):
        for start, window in enumerate(windows(words_of(text), 50)):
            occurrences[hash(window)].append((row_idx, start, start + 50))
        start = 0
        for words in map(words_of, (text or "").split("\n")):
            if words:
                shingles = frozenset(windows(words, 5) or [tuple(words)])
                paragraphs[shingles].append((row_idx, start, start + len(words)))
            start += len(words)
    labels = connected_components(
        range(len(paragraphs)), similar_pairs(list(paragraphs))
    )
    for paragraph_idx, spans in enumerate(paragraphs.values()):
        occurrences["paragraph", labels[paragraph_idx]] += spans
    matches = [[] for _ in rows]
    for spans in occurrences.values():
        min_rank = min(ranks[row_idx] for row_idx, _, _ in spans)
        for row_idx, start, end in spans:
            matches[row_idx].append(
                range(start, end) if ranks[row_idx] > min_rank else ()
            )
    return [filter_by_min_length(spans) for spans in matches]


def filter_by_min_length(spans):
    contiguous_runs = [
        w for w in windows(sorted(set().union(*spans)), 50) if w[-1] - w[0] == 49
    ]
    return set().union(*contiguous_runs, *[span for span in spans if len(span) >= 20])


def assert_matches_reference(report, rows):
    expected = [
        (
            doc_id,
            [w for n, w in enumerate(words_of(text)) if n not in removed],
            len(removed),
            sorted(removed),
        )
        for (doc_id, text), removed in zip(rows, reference_removals(rows), strict=True)
    ]
    actual = [
        (doc_id, words_of(text), count, [n for span in spans for n in range(*span)])
        for doc_id, text, count, spans in report
    ]
    assert_rows(actual, expected)


PARAGRAPH = generate_text("paragraph", 160)
PASSAGE = generate_text("passage", 50)
SHORT = generate_text("short", 49)
# Every 50-word window contains an edit, so only near-duplicate matching can detect this paragraph.
NEAR_DUPLICATE = " ".join(
    "changed" if n % 45 == 30 else word for n, word in enumerate(PARAGRAPH.split())
)
ROWS = [
    (0, f"head {' '.join(PASSAGE.split()[:40])} tail"),
    (1, f"title\n{PARAGRAPH}\nbefore {PASSAGE} after\n{SHORT}"),
    (2, f" first line\n{NEAR_DUPLICATE}\nlast  line\n"),
    (3, f"{generate_text('a', 70)} A {PASSAGE} B {generate_text('b', 70)}"),
    (4, f"C {PASSAGE.replace(' ', chr(10))}"),
    (5, f"{SHORT}\nD"),
    (6, PARAGRAPH),
    (7, f"{generate_text('own', 60)}\n{generate_text('own', 60)}"),
    *[
        (n, replace_random_words(generate_text("hot", 120), n, n % 4))
        for n in range(100, 160)
    ],
    *[
        (n, f"{generate_text(n, 45)} E{n} {generate_text('common', 64)}")
        for n in range(200, 300)
    ],
    *[(300, f"F {PASSAGE}")] * 2,
    (300, f"{PASSAGE} G"),
    (None, f"{PASSAGE} H"),
    *edge_case_rows(),
]


@pytest.mark.usefixtures("large_scale")
def test_span_removal_matches_reference_and_cleans_up_whitespace(spark):
    docs_df = documents(spark, ROWS)
    duplicate_spans_df = find_duplicate_spans(docs_df)
    report = build_dedup_report(docs_df, duplicate_spans_df).collect()
    assert_matches_reference(report, ROWS)

    texts = {row.doc_id: row.text for row in report}
    assert all(texts[n] == dict(ROWS)[n] for n in (0, 1, 7, 9_000, 9_001, 9_002))
    assert texts[5] == "D"
    assert texts[2] == " first line\nlast  line\n"
    assert texts[3] == f"{generate_text('a', 70)} A B {generate_text('b', 70)}"
    assert (texts[4], texts[6], texts[250]) == (
        "C",
        "",
        f"{generate_text(250, 45)} E250",
    )

    deduped_df = remove_duplicate_spans(docs_df, duplicate_spans_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [row[:2] for row in report if row.text or not row.removed_words]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_paragraph_removal_requires_20_words_each_or_50_contiguous(spark):
    lines = {
        length: generate_text(f"line {length}", length)
        for length in (2, 14, 15, 16, 17, 19, 20, 30)
    }
    near_dups = {
        length: f"{text.rpartition(' ')[0]} changed" for length, text in lines.items()
    }
    removed_cases = [
        [lines[20]],
        [near_dups[30]],
        [lines[15], near_dups[16], lines[2], lines[17]],
        [near_dups[19], lines[30], lines[2]],
    ]
    retained_cases = [
        [lines[19]],
        [lines[14], near_dups[16], lines[2], lines[17]],
        [lines[15], near_dups[16], "unmatched", lines[19]],
    ]
    rows = [(0, "\nbetween\n".join(lines.values()))]
    rows += [
        (n, "\n".join([f"A{n}", *body, f"B{n}"]))
        for n, body in enumerate(removed_cases + retained_cases, 1)
    ]
    result_df = find_duplicate_spans(documents(spark, rows)).select(
        "doc.id", "text", "removed_words"
    )
    assert_rows(
        result_df,
        [
            (n, f"A{n}\nB{n}", word_count)
            for n, word_count in enumerate([20, 30, 50, 51], 1)
        ],
    )


def test_tile_member_count_is_capped_for_small_sets(spark):
    items_df = spark.range(8_000).selectExpr(
        "id AS item", "5 size", "1 copies", "array(7L) buckets"
    )
    assert minhash.find_candidate_buckets(items_df).first().tiles == 10


def test_tiling_large_bucket_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_ELEMENTS", 500)
    starts = [*range(0, 400, 10), *range(430, 600, 11), *range(1_000, 1_200, 12)]
    sets = [set(range(start, start + 100)) for start in starts]
    rows = [
        (n, 100, 1 + (n == 20), [7], sorted(elements))
        for n, elements in enumerate(sets)
    ]
    schema = (
        "item long, size int, copies long, buckets array<long>, elements array<long>"
    )
    items_df = create_literal_df(spark, rows, schema)
    buckets_df = minhash.find_candidate_buckets(items_df)
    assert_rows(buckets_df, [(7, len(sets), 20, 15)])
    members_df = items_df.selectExpr("item", "explode(buckets) AS bucket").join(
        buckets_df, "bucket"
    )
    edges = minhash.build_verified_edges(
        members_df, items_df.select("item", "elements"), 0.8
    ).collect()
    assert connected_components(range(len(sets)), edges) == connected_components(
        range(len(sets)), similar_pairs(sets)
    )


def make_templated_sets():
    """Build sets that collide in an LSH bucket but are below the Jaccard threshold, plus edge cases."""
    rng, template = random.Random(5), range(90)
    sets = [
        {*rng.sample(template, 76), *range(1_000 + 14 * n, 1_014 + 14 * n)}
        for n in range(150)
    ]
    at_threshold = [
        set(sorted(sets[0])[:72]),
        {*sorted(sets[1])[:80], *range(500, 510)},
    ]
    below_threshold = [
        set(sorted(sets[2])[:71]),
        {*sorted(sets[3])[:79], *range(600, 611)},
    ]
    superset = sets[4] | set(range(700, 722))
    subset = set(sorted(sets[5])[3:])
    return [set(template), *sets, *at_threshold, *below_threshold, superset, subset]


def candidate_pairs(members):
    buckets = defaultdict(list)
    for member in members:
        buckets[member.bucket].append(member)
    return [
        tuple(sorted((a.item, b.item)))
        for bucket in buckets.values()
        for a, b in combinations(bucket, 2)
        if a.stray or b.stray
    ]


@pytest.mark.usefixtures("large_scale")
def test_split_buckets_preserves_similar_pairs_without_adding_comparisons(spark):
    templated_sets = make_templated_sets()
    near_identical_sets = [{*range(9_000, 9_090), -n} for n in range(1, 21)]
    rows = list(enumerate(map(sorted, templated_sets + near_identical_sets)))
    sets_df = create_literal_df(spark, rows, "item long, elements array<long>")
    members_df = sets_df.selectExpr(
        f"IF(item < {len(templated_sets)}, 1L, 2L) AS bucket",
        "item",
        "size(elements) >= 90 AS stray",
    )
    split_members = split_buckets(
        members_df, members_df.select("bucket").distinct(), sets_df, 0.8
    ).collect()
    assert len(similar_pairs(templated_sets)) >= 5
    assert set(similar_pairs(templated_sets + near_identical_sets)) <= set(
        candidate_pairs(split_members)
    )
    assert set(combinations(range(1, 151), 2)).isdisjoint(
        candidate_pairs(split_members)
    )
    assert sum(row.bucket == 2 for row in split_members) == len(near_identical_sets)


def test_splitting_templated_bucket_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_ELEMENTS", 500)
    sets = make_templated_sets()
    rows = [
        (n, len(elements), 1, [7], sorted(elements)) for n, elements in enumerate(sets)
    ]
    schema = (
        "item long, size int, copies long, buckets array<long>, elements array<long>"
    )
    items_df = create_literal_df(spark, rows, schema)
    buckets_df = minhash.find_candidate_buckets(items_df)
    assert buckets_df.first().tiles > 2 * minhash.MAX_UNSPLIT_PROBE_TILES
    members_df = items_df.selectExpr("item", "explode(buckets) AS bucket").join(
        buckets_df, "bucket"
    )
    edges = minhash.build_verified_edges(
        members_df, items_df.select("item", "elements"), 0.8
    ).collect()
    assert connected_components(range(len(sets)), edges) == connected_components(
        range(len(sets)), similar_pairs(sets)
    )


def test_tuned_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.99)
    num_pairs = 5_000
    assert banding.recall(0.8) >= 0.99 and banding.recall(0.3) < 0.1
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, 100), dtype=np.uint64
    )
    starts = np.arange(num_pairs) * 90
    left, right = (
        banding.buckets(s.ravel(), starts) for s in (elements[:, 10:], elements[:, :90])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.005
    )


def test_repeated_text_matches_reference_on_documents_table(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report = repeated_text(spark, data_dir).collect()
    assert 0 < sum(row.removed_words > 0 for row in report) < len(rows) / 3
    assert_matches_reference(report, rows)
