import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from labourtide.llm import jobs, mixing
from labourtide.llm.identity import document_key
from labourtide.llm.mixing import MixtureConfig, build_mixture, compute_token_budgets
from labourtide.session import create_small_dataframe
from tests.support import executed_plan

SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_corpus(spark, doc_specs):
    """Build a documents DataFrame from (word count, language, source) tuples."""
    return create_small_dataframe(
        spark,
        [
            (doc_id, "w " * n_words, *stratum)
            for doc_id, (n_words, *stratum) in enumerate(doc_specs)
        ],
        SCHEMA,
    )


def collect_budgets(docs_df, config):
    return {
        (row.lang, row.source): row.budget
        for row in compute_token_budgets(docs_df, config).collect()
    }


@pytest.mark.parametrize(
    "total, expected",
    [
        (80, [10, 10, 20, 40]),
        (400, [10, 90, 100, 200]),
        (800, [10, 100, 290, 400]),
        (1200, [10, 100, 300, 790]),
        (9999, [10, 100, 300, 1000]),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, total, expected):
    strata = [
        ("en", "blog"),
        ("en", "news"),
        ("de", "news"),
        ("en", "novels"),
        ("xx", "news"),
    ]
    docs_df = make_corpus(
        spark,
        [
            (n_words, *stratum)
            for n_words, stratum in zip([10, 100, 300, 1000, 50], strata)
        ],
    )
    config = MixtureConfig(
        {"lang": {"xx": 0}}, {"novels": "books"}, total_tokens=total, max_epochs=1
    )
    assert collect_budgets(docs_df, config) == dict(zip(strata, [*expected, 0]))


def test_each_stratum_samples_shortest_prefix_that_meets_budget(spark):
    rng = random.Random(0)
    strata = rng.choices(
        [("en", "big"), ("en", "small"), ("de", "big"), ("de", "tiny")],
        [60, 10, 20, 1],
        k=1500,
    )
    sizes = [rng.choice([0, 1, 5, 5, 40, 300]) for _ in strata]
    docs_df = make_corpus(
        spark, [(size, *stratum) for size, stratum in zip(sizes, strata)]
    )
    config = MixtureConfig({"lang": {"en": 1.3}}, max_epochs=3, seed=5)
    remaining_budgets = collect_budgets(docs_df, config)
    assert sum(remaining_budgets.values()) == sum(sizes)

    sort_keys_df = docs_df.select(
        "doc_id",
        *(
            mixing._place(F.xxhash64(document_key()), F.lit(n), config)
            for n in range(3)
        ),
    )
    expected = []
    for epoch, _, doc_id in sorted(
        (n, row[n + 1], row[0]) for row in sort_keys_df.collect() for n in range(3)
    ):
        if remaining_budgets[strata[doc_id]] > 0 and sizes[doc_id]:
            expected.append((doc_id, epoch))
            remaining_budgets[strata[doc_id]] -= sizes[doc_id]

    def collect_samples(df, config):
        return sorted(
            (row.doc_id, row.epoch)
            for row in build_mixture(df, config).collect()
            if sizes[row.doc_id]
        )

    assert collect_samples(docs_df.coalesce(3), config) == sorted(expected)
    assert collect_samples(docs_df, replace(config, seed=6)) != sorted(expected)


def test_nulls_duplicate_rows_long_texts_and_column_collisions(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, None, None, None),
        (2, "w " * 200_000, "en", "s"),
    ]
    docs_df = create_small_dataframe(spark, [*rows, (3, "", "de", "s")], SCHEMA)
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("epoch", "domain", "_leaf", "size")}
    )
    mixture_rows = build_mixture(
        docs_df, MixtureConfig(corpus_share=5, max_epochs=2)
    ).collect()
    assert Counter(row[:4] for row in mixture_rows) == Counter(rows * 2)
    assert {(row.epoch, row.domain, row["_leaf"]) for row in mixture_rows} == {
        (0, "web", "mine"),
        (1, "web", "mine"),
    }


def test_empty_table_and_invalid_configs(spark):
    assert build_mixture(make_corpus(spark, []), MixtureConfig()).collect() == []
    for kwargs in (
        {"weights": {"lang": {"en": -1}}},
        {"weights": {"colour": {}}},
        {"max_epochs": 0},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**kwargs)


def test_job_matches_domain_weights_without_python_udfs(spark, data_dir):
    mixture_df = jobs.training_mixture(spark, data_dir)
    tokens_by_domain = defaultdict(int)
    for row in mixture_df.collect():
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "books": 0.3, "encyclopedia": 0.2}, abs=0.02
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(mixture_df))
