"""All review texts and word files in this module are synthetic test data."""

import random
from collections import Counter

import pytest

from tests.support import assert_rows, list_scratch_tables, make_word_table, write_files
from tetralens.operators.frames import create_literal_df
from tetralens.reviews import aspects, cleaning, queries, terms, topics
from tetralens.reviews import word_list as word_files

TOPIC_WORDS = [
    [f"{topic}{i}" for i in range(8)] for topic in ("fish", "price", "staff")
]


def documents(spark, texts):
    rows = [(review_id, text.split()) for review_id, text in enumerate(texts)]
    return create_literal_df(
        spark, rows, "review_id bigint, clean_tokens array<string>"
    )


def test_cleaning_removes_stopwords_then_lemmatizes_once(spark, word_list):
    texts = [("Don't skip the fresh bowls, café!",), ("has MONIES",), ("the",), (None,)]
    cleaned = cleaning.with_clean_tokens(
        create_literal_df(spark, texts, "text string"), "text", word_list
    )
    expected = [(6, ["dont", "skip", "bowl", "café"]), (2, ["money"]), (1, []), (0, [])]
    assert_rows(cleaned.select("token_count", "clean_tokens"), expected)


def test_stopword_removal_and_lemmatization_work_independently(spark, word_list):
    tokens = documents(spark, ["the bowls has poke bowls"])
    filtered = cleaning.remove_stopwords(tokens, "clean_tokens", word_list, extra=[])
    assert filtered.first().clean_tokens == ["bowls", "poke", "bowls"]
    lemmatized = cleaning.lemmatize(tokens, "clean_tokens", word_list)
    assert lemmatized.first().clean_tokens == ["the", "bowl", "ha", "poke", "bowl"]


def test_aspect_totals_include_zero_counts(spark):
    tokens = documents(spark, ["wait wait price", "slow"]).selectExpr(
        "*", "'A' AS restaurant"
    )
    totals = aspects.unpivot_mentions(
        aspects.summarize_aspect_mentions(aspects.with_aspect_counts(tokens))
    )
    expected = {"Service / Logistics": 3, "Food Quality / Menu": 0, "Value / Price": 1}
    assert_rows(totals.drop("restaurant"), expected.items())


def test_vocabulary_drops_rare_common_and_single_character_terms(spark):
    corpus = terms.build_corpus(
        documents(spark, ["aa bb éé cc bb x", "éé aa bb x", "aa"])
    )
    assert_rows(corpus.vocabulary(), [("bb", 0, 2, 3), ("éé", 1, 2, 2)])
    assert_rows(
        corpus.term_matrix(), [(0, "bb", 2), (0, "éé", 1), (1, "bb", 1), (1, "éé", 1)]
    )


def test_empty_reviews_count_as_documents(spark):
    assert_rows(
        terms.build_corpus(documents(spark, ["aa"] * 19 + [""])).terms, [("aa", 19, 19)]
    )


def test_finds_frequent_tokens_in_long_tailed_distribution(spark):
    rng = random.Random(6)
    tokens = [f"w{int(rng.paretovariate(0.1))}" for _ in range(100_000)]
    texts = [" ".join(tokens[start::500]) for start in range(500)]
    exact = Counter(tokens)
    approx = dict(terms.find_frequent_tokens(documents(spark, texts)).collect())
    assert len(exact) > 30_000
    assert {token for token, count in exact.items() if count >= 500} <= set(approx)
    assert all(
        exact[token] >= 400 and abs(exact[token] - approx[token]) <= 100
        for token in approx
    )


@pytest.fixture(scope="module")
def themed_corpus(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(TOPIC_WORDS[i % 3], k=12)) for i in range(300)]
    return terms.build_corpus(documents(spark, [*texts, "", "unique"]))


def test_topic_model_recovers_synthetic_topics(themed_corpus):
    model = topics.fit_topics(themed_corpus)
    top_words = sorted(model.top_words().collect())
    terms_by_topic = {
        topic: sorted(row.term for row in top_words if row.topic == topic)
        for topic in (1, 2, 3)
    }
    assert sorted(terms_by_topic.values()) == TOPIC_WORDS
    assert top_words == sorted(top_words, key=lambda row: (row.topic, -row.weight))
    doc_topics = model.document_mix().collect()
    assert len(doc_topics) == 300
    for row in doc_topics:
        assert row.term_total == 12
        assert row.topic_1 + row.topic_2 + row.topic_3 == pytest.approx(1)
        assert terms_by_topic[row.main_topic] == TOPIC_WORDS[row.review_id % 3]


def test_multi_block_fit_preserves_term_counts_and_document_topics(spark, monkeypatch):
    texts = [
        f"pair{n // 2} pair{n // 2} {TOPIC_WORDS[n % 3][n % 8]} x" for n in range(600)
    ]
    corpus = terms.build_corpus(documents(spark, texts))
    single_block = topics.fit_topics(corpus, passes=2)
    monkeypatch.setattr(topics, "BLOCK_CELLS", 250)
    tables_before = list_scratch_tables(spark)
    multi_block = topics.fit_topics(corpus, passes=2)
    assert (single_block.blocks, multi_block.blocks) == (1, 5) and len(
        list_scratch_tables(spark) - tables_before
    ) == 2
    mass_by_term = multi_block.term_masses().groupBy("term").sum("mass")
    assert_rows(mass_by_term, corpus.terms.select("term", "total_count").collect())
    assert_rows(multi_block.document_mix(), single_block.document_mix().collect())


def test_collocations_span_dropped_tokens_but_not_reviews(spark):
    pairs = terms.find_collocations(
        documents(spark, ["aa x bb aa bb", "aa bb", "cc", "", "cc cc cc"])
    )
    assert_rows(pairs, [("aa", "bb", 2, 3, 1.0)])


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    texts = queries.review_clean_text(spark, data_dir).collect()
    exact = Counter(token for row in texts for token in row.clean_review.split())
    approx_df = queries.approx_frequent_terms(spark, data_dir)
    total = exact.total()
    assert approx_df.dtypes == [("term", "string"), ("approx_count", "bigint")]
    approx = dict(approx_df.collect())
    assert {term for term, count in exact.items() if count >= total / 200} <= set(
        approx
    )
    for term, count in approx.items():
        assert exact[term] >= total / 250 and abs(exact[term] - count) <= total / 1_000


def test_full_rules_change_only_some_reviews(spark, data_dir):
    basic, full = (
        sorted(query(spark, data_dir).collect())
        for query in (queries.review_sentiment, queries.review_sentiment_full_rules)
    )
    assert [row.review_id for row in basic] == [row.review_id for row in full]
    assert 0 < len(set(basic) - set(full)) < len(basic) / 2


def test_empty_vocabulary_yields_no_topics(spark):
    model = topics.fit_topics(terms.build_corpus(documents(spark, ["aa", "aa"])))
    assert model.top_words().isEmpty() and model.document_mix().isEmpty()


def test_builds_word_list_from_text_files(spark, tmp_path):
    files = {
        "lexicon": "good\t1.9\t0.9\t[2, 1]\r\n:D\t2.3\t0.9\t[3]\r\n",
        "stopwords": "not\nthe\n",
        "nouns": "  1 a remark\nax n 1\naxe n 1\nberry n 3\ngoose n 2\nman n 9\nmen n 1\n",
        "irregular": "geese goose\nmen man\noxen ox\n",
    }
    folder = write_files(tmp_path, files)
    lemmas = word_files.derive_noun_lemmas(
        word_files.read_words(spark, f"{folder}/nouns"),
        word_files.read_irregular_plurals(spark, f"{folder}/irregular"),
    )
    word_list_df = word_files.build_word_list(
        word_files.read_lexicon(spark, f"{folder}/lexicon"),
        word_files.read_words(spark, f"{folder}/stopwords"),
        lemmas,
    )
    assert word_list_df.dtypes == make_word_table(spark, []).dtypes
    words = {row.word: row for row in word_list_df.collect()}
    assert words["good"] == ("good", 1.9, None, False, False, None)
    assert words["not"] == ("not", None, None, True, True, None)
    assert (words["very"].boost, words["slightly"].boost) == (0.293, -0.293)
    assert [words[word].lemma for word in ("axes", "berries", "geese")] == [
        "ax",
        "berry",
        "goose",
    ]
    assert not {":D", ":d", "men", "oxen", ""} & set(words)
