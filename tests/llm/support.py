"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from labourtide.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "one",
    "naïve 梦 🙂 \xa0x\u2028y\x1cz\x00",
    "a\n\n\nb\n",
    "x" * 5000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words):
    """Generate reproducible sentences from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vu the on é dri an sol".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return (
        " ".join(
            word + "." * (i % 11 == 10) for i, word in enumerate(words)
        ).capitalize()
        + "."
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def collect_by_doc_id(df, *columns):
    """Collect the values of the given columns, sorted by ``doc_id`` with nulls last."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is None, row[0]),
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
