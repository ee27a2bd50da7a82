import pytest
from pyspark.sql import functions as F
from tokenizers.models import Unigram

from labourtide.llm import jobs
from labourtide.llm.token_counts import (
    WORD_START,
    PrefixTrie,
    count_tokens,
    build_suffix_costs,
)
from labourtide.llm.vocabularies import read_piece_scores, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_documents_df,
    split_words,
)
from tests.support import executed_plan


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(tokenizer_file(jobs.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library_counts(scores):
    """Return a reference function that counts words and tokens, applying the ``tokenizers`` Unigram model per word."""
    min_score = min(scores.values())
    byte_fallback = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = Unigram([("<unk>", min_score), *byte_fallback, *scores.items()], 0, True)
    return lambda text: (
        len(split_words(text)),
        sum(len(model.tokenize(WORD_START + word)) for word in split_words(text)),
    )


def test_prefers_highest_scoring_segmentation_over_longest_match():
    trie = PrefixTrie(
        build_suffix_costs({"a": -1, "b": -1, "c": -9, "ab": -3, "bc": -1, "abcb": -9}),
        100,
    )
    assert [trie.insert(word) for word in ("ab", "abc", "abcb", "aé")] == [2, 2, 3, 3]


def test_breaks_score_ties_by_fewest_tokens():
    assert PrefixTrie(build_suffix_costs({"a": -1, "aa": -2}), 100).insert("aaaaa") == 3


def test_shared_prefixes_are_scored_once():
    trie = PrefixTrie(build_suffix_costs({"a": -1}), 100)
    for word in ("work", "worker", "works", "work"):
        trie.insert(word)
    assert len(trie) == 1 + len("worker") + 1


@pytest.mark.parametrize("max_nodes", [10, 700_000])
def test_counts_for_edge_case_and_long_texts(spark, scores, library_counts, max_nodes):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50_000)]
    counts_df = count_tokens(documents(spark, texts), scores, max_nodes)
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens") == list(
        map(library_counts, texts)
    )


def test_duplicate_rows_null_ids_and_column_collisions(spark, scores):
    docs_df = make_documents_df(
        spark, [(1, "the"), (1, "the"), (None, "of the")]
    ).withColumn("n_tokens", F.lit("old"))
    counts_df = count_tokens(docs_df, scores)
    assert sorted(counts_df.columns) == ["doc_id", "n_tokens", "n_words", "text"]
    assert collect_by_doc_id(counts_df, "n_tokens") == [1, 1, 2]
    assert count_tokens(documents(spark, []), scores).collect() == []


def test_job_counts_every_document_without_a_shuffle(
    spark, data_dir, shared_texts, library_counts
):
    counts_df = jobs.document_token_counts(spark, data_dir)
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens") == [
        library_counts(text) for _, text in sorted(shared_texts.items())
    ]
    assert "Exchange" not in executed_plan(counts_df)
