"""All addresses, numbers, handles and credentials in these tests are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from labourtide.llm import jobs
from labourtide.llm.personal_data import (
    PII_KINDS,
    BootstrapConfig,
    find_personal_data,
    redacted_text,
    learn_trusted_patterns,
)
from labourtide.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_documents_df,
)
from tests.support import executed_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def plain_redaction(text):
    segments, offset = [], 0
    for kind, start, end in plain_spans(text):
        if start >= offset:
            segments.append(f"{text[offset:start]}[{kind.upper()}]")
        offset = max(offset, end)
    return text and "".join(segments) + text[offset:]


def detected_identifiers(df):
    rows = df.collect()
    return {
        row.text[start:end]
        for row in rows
        for kind, start, end in row.pii_spans
        if kind == "identifier"
    }


def test_rules_and_redaction_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [
        *"_@.- 🙂\ufeff\n0",
        "a@b.c",
        "1.2.3.4",
        "256",
        "4111 1111 1111 1111",
        "+49 (30) 1234",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 19 + "1.2.3.4",
        "1.2.3." + "9" * 30,
    ]
    texts += [
        "+4111111111119",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é me@example.org " * 5000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(500)]
    pii_df = find_personal_data(
        documents(spark, texts), settings=BootstrapConfig(min_confidence=1)
    )
    rows = collect_by_doc_id(
        pii_df.withColumn("redacted", redacted_text()), "pii_spans", "redacted"
    )
    assert [list(map(tuple, spans)) for spans, _ in rows] == list(
        map(plain_spans, texts)
    )
    assert [redacted for _, redacted in rows] == list(map(plain_redaction, texts))


def test_bootstrapping_from_seeds_detects_unseen_identifiers(spark):
    texts = [f"Please write to user{n}@example.org today." for n in range(600)]
    texts += [f"Write to fox_{n} now. My handle is fox_{n} there." for n in range(40)]
    texts += ["🙂 Write to ann [at] example [dot] org!", "My handle is owl_77 here."]
    texts += ["We fly a B737-800 and write to all."]
    texts += [f"Order no {n}0042 is late." for n in range(30)] + [
        "Order no 10.0.0.1 is late."
    ] * 100
    docs_df = documents(spark, texts)
    first_step_identifiers = {f"fox_{n}" for n in range(40)} | {
        "ann [at] example [dot] org"
    }
    assert (
        detected_identifiers(
            find_personal_data(docs_df, settings=BootstrapConfig(steps=1))
        )
        == first_step_identifiers
    )
    assert detected_identifiers(
        find_personal_data(docs_df)
    ) == first_step_identifiers | {"owl_77"}


def test_learns_patterns_from_custom_seeds_for_kind_without_rule(spark):
    docs_df = documents(spark, [f"Patient code: PX-{n:04}" for n in range(32)])
    seed_rows = [(f"PX-{n:04}", "patient") for n in range(27)]
    seeds_df = create_small_dataframe(
        spark, [*seed_rows, (None, None)], "value string, kind string"
    )
    patterns = sorted(
        learn_trusted_patterns(docs_df, seeds_df, BootstrapConfig(steps=1)).collect()
    )
    assert patterns == [("code : _", "patient", 0.75), ("like A-9999", "patient", 0.75)]


def test_shape_patterns_detect_values_missed_but_not_rejected_by_rules(spark):
    cards = [
        card for card in map(str, range(4 * 10**15, 4 * 10**15 + 310)) if is_card(card)
    ]
    seeds = [
        f"{'k' * (n + 1)}@example.org or +1 (555) 555-01{n:02} or {cards[n]}"
        for n in range(30)
    ]
    missed_by_rules = [
        "josé@example.org",
        "müller@example.org",
        f"+1 (555) 555-0199 {cards[30]}",
        "+1 (555) 555-0198 10.20.3.4",
    ]
    non_pii = ["4000000000000001", "part A-12345 of 2024-01-31"]
    texts = [
        f"{random_text(seed, 3)} {text} {random_text(-seed, 3)}"
        for seed, text in enumerate(missed_by_rules + non_pii + seeds)
    ]
    pii_df = find_personal_data(documents(spark, texts))
    redacted = collect_by_doc_id(
        pii_df.withColumn("redacted", redacted_text()), "redacted"
    )
    expected = [
        *["[IDENTIFIER]"] * 2,
        "[IDENTIFIER] [IDENTIFIER]",
        "[IDENTIFIER] [IP]",
        *non_pii,
    ]
    assert [" ".join(text.split()[3:-3]) for text in redacted] == expected + [
        "[EMAIL] or [PHONE] or [CARD]"
    ] * 30


def test_learns_context_patterns_from_named_credentials(spark):
    secrets = [sha256(bytes(n)).hexdigest()[:24] for n in range(21)]
    texts = [
        f'{name} = "{secret}"'
        for name, secret in zip(["token", "API_KEY"] * 10 + ["auth"], secrets)
    ]
    texts += [
        f"See commit {sha256(b'other').hexdigest()}.",
        "The token is worth 12345678 points.",
    ]
    assert detected_identifiers(find_personal_data(documents(spark, texts))) == set(
        secrets
    )


def test_redacts_every_occurrence_of_a_single_credential(spark):
    secret = "made-up-0123"  # Synthetic test value.
    texts = [f'token = "{secret}"', f"Send {secret} with order A-12345."]
    pii_df = find_personal_data(documents(spark, texts)).withColumn(
        "redacted", redacted_text()
    )
    assert collect_by_doc_id(pii_df, "redacted") == [
        text.replace(secret, "[IDENTIFIER]") for text in texts
    ]


def test_detects_credentials_among_many_other_quoted_values(spark):
    # The secrets and checksums are synthetic test values.
    values = [sha256(bytes(n)).hexdigest()[:24] for n in range(220)]
    texts = [
        f'{name} = "{value}"'
        for name, value in zip(["token"] * 20 + ["checksum"] * 200, values)
    ]
    assert detected_identifiers(find_personal_data(documents(spark, texts))) == set(
        values[:20]
    )


def test_detects_custom_seeds_without_a_trusted_pattern(spark):
    # Synthetic test values. The account number fails the card rule and has no context, so it yields no pattern.
    seed_rows = [
        ("PX-0001", "patient"),
        ("PX-0001", "member"),
        ("4000000000000001", "account"),
        (None, None),
    ]
    docs_df = documents(
        spark, ["Code PX-0001 or PX-0002", "4000000000000001", "4000000000000003"]
    )
    pii_df = find_personal_data(
        docs_df, create_small_dataframe(spark, seed_rows, "value string, kind string")
    )
    assert collect_by_doc_id(pii_df, "pii_spans") == [
        [("identifier", 5, 12)],
        [("identifier", 0, 16)],
        [],
    ]


def test_long_ip_address_list_has_no_duplicate_spans(spark):
    text = " ".join(f"10.0.{n // 200}.{n % 200}" for n in range(20_000))
    assert collect_by_doc_id(
        find_personal_data(documents(spark, [text])), "pii_spans"
    ) == [plain_spans(text)]


def test_duplicate_rows_null_ids_column_collisions_and_empty_tables(spark):
    docs_df = make_documents_df(
        spark, [(1, "a@b.c"), (1, "a@b.c"), (None, "at 1.2.3.4")]
    )
    pii_df = find_personal_data(
        docs_df.withColumns(
            {name: F.lit(7) for name in ("pii_spans", "key", "value", "start")}
        )
    )
    expected = [[("email", 0, 5)], [("email", 0, 5)], [("ip", 3, 10)]]
    assert collect_by_doc_id(pii_df, "pii_spans", "key") == [
        (spans, 7) for spans in expected
    ]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_job_reports_every_document_without_python_udfs(spark, data_dir, shared_texts):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )

    def build_expected_row(text):
        spans = plain_spans(text)
        credentials = {
            match.span() for match in re.finditer('(?i)(?<=")[0-9a-f]{40}(?=")', text)
        }
        cards = {
            match.span() for match in re.finditer("[0-9]+", text) if is_card(match[0])
        }
        identifier_spans = [
            ("identifier", *span)
            for span in (credentials | cards) - {span[1:] for span in spans}
        ]
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            *counts,
            sha256(format_spans(spans).encode()).hexdigest(),
            format_spans(spans + identifier_spans),
        )

    report_df = jobs.personal_data_report(spark, data_dir)
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == [
        build_expected_row(text) for _, text in sorted(shared_texts.items())
    ]
    assert not re.search("Python|Arrow|Pandas", executed_plan(report_df))
