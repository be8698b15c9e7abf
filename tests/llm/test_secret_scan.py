"""Test secret patterns against Python's re, and the classifier on unseen tokens. All credentials are synthetic."""

import random
import re
from hashlib import sha256
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from chainmart.llm.corpus import read_table
from chainmart.llm.queries import secret_findings
from chainmart.llm.secret_scan import (
    SecretClassifier,
    find_secrets,
    build_training_samples,
    redact_secrets,
)
from chainmart.session import create_summary_df
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return SecretClassifier.train(
        build_training_samples(read_table(spark, tiny_dir, "documents"))
    )


def find_secrets_by_regex(text: str | None, group: int = 1) -> list[tuple]:
    secrets = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def test_patterns_match_python_regex_on_random_fragments(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "passwd",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abcde",
        "AKIA",
        "ABCD2345",
        "0123456789ab",
        "cdef01234567",
        "password=",
        "token:",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    rows_by_id = collect_by_id(find_secrets(create_documents_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(secret)
            for secret in rows_by_id[doc_id].secrets
            if secret.kind != "random"
        ] == find_secrets_by_regex(text)


def test_classifier_flags_unseen_keys_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        chars + digits
        for chars in (
            ascii_letters,
            ascii_letters + "+/",
            ascii_uppercase,
            ascii_lowercase,
        )
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 4], k=rng.randint(24, 48)))
        for i in range(400)
    ]
    identifiers = """
        AbstractSingletonProxyFactoryBean getElementsByTagNameNS MAXIMUM_RETRY_BACKOFF_MILLIS internationalization
        Donaudampfschifffahrtsgesellschaft src/main/resources/templates quarterly-report-2024-final
        convertUtf8ToBase64String
        ArrayIndexOutOfBoundsException kubernetes_namespace_selector counterrevolutionaries org/wiki/Byzantine_Empire
        ------------------------------ ______________________________ XMLHttpRequestUpload x86_64-unknown-linux-gnu
    """.split()
    rows_by_id = collect_by_id(
        find_secrets(
            create_documents_df(
                spark, [f"see {token} here" for token in keys + identifiers]
            ),
            model,
        )
    )
    detected = [
        rows_by_id[doc_id].secrets == [("random", 4, 4 + len(key))]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert [
        name
        for doc_id, name in enumerate(identifiers, len(keys))
        if rows_by_id[doc_id].secrets
    ] == []


def test_classifier_learns_from_training_labels(spark):
    samples = [
        ("xyxyxyxy", True),
        ("xxxxyyyy", False),
        (None, True),
        ("xyxy", None),
    ] * 20
    model = SecretClassifier.train(
        create_summary_df(spark, samples, "token string, is_secret boolean")
    )
    rows_by_id = collect_by_id(
        find_secrets(
            create_documents_df(spark, ["xy" * 15, "x" * 15 + "y" * 15]), model
        )
    )
    assert (rows_by_id[0].secrets, rows_by_id[1].secrets) == ([("random", 0, 30)], [])


def test_each_bigram_in_long_token_is_scored_once(spark, model):
    rng = random.Random(4)
    tokens = [
        "".join(rng.choices(ascii_letters, k=size))
        for size in (0, 1, 2, 255, 256, 257, 258, 513, 100_000)
    ]
    docs = create_documents_df(spark, tokens)
    scores = dict(
        docs.select("doc_id", model.log_likelihood_ratio(docs.text)).collect()
    )
    for doc_id, token in enumerate(tokens):
        bigram_scores = (
            round(model.log_ratios[ord(first) * 128 + ord(second)], 4)
            for first, second in zip(token, token[1:])
        )
        assert scores[doc_id] == pytest.approx(sum(bigram_scores), abs=1e-5)


def test_redaction_handles_edge_case_rows(spark, model):
    long_text = generate_prose(random.Random(3), 100_000)
    expected_by_text = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"é token='{'ab12' * 8}.x' and AKIA{'Z' * 16}": "é token='[SECRET]' and [SECRET]",
        "0f" * 12: "[SECRET]",
        f"{long_text} password=hunter22": f"{long_text} password=[SECRET]",
        "secret:abcdef " * 3000: "secret:[SECRET] " * 3000,
    }
    rows = [
        (doc_id, text, None) for text in expected_by_text for doc_id in (1, 1, None)
    ]
    docs = with_conflicting_columns(table(spark, rows))
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    expected = [(doc_id, expected_by_text[text], "extra") for doc_id, text, _ in rows]
    assert_same_rows(redacted.select("doc_id", "text", "hex").collect(), expected)


def test_long_checksum_list_is_fully_redacted(spark, model):
    suffixes = [f" é😀{'.' * (i % 300 if i < 900 else 0)}\r\n" for i in range(60_000)]
    listing = "".join(
        sha256(b"%d" % i).hexdigest() + suffix for i, suffix in enumerate(suffixes)
    )
    docs = create_documents_df(spark, [listing])
    assert [
        tuple(secret) for secret in find_secrets(docs, model).first().secrets
    ] == find_secrets_by_regex(listing)
    assert redact_secrets(docs, model).first().text.split("[SECRET]") == ["", *suffixes]


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, sample_dir):
    result = secret_findings(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        secrets = find_secrets_by_regex(doc.text, group=0)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in secrets)
        counts = [sum(secret[0] == kind for secret in secrets) for kind in PATTERNS]
        expected.append(
            (doc.doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        )
    assert_same_rows(result.collect(), expected)


def test_assignment_finding_span_starts_at_keyword(spark, tmp_path):
    texts = [
        "😀 Password = 'hunter22'",
        f"{'0' * 24}api_key:{'1' * 24}",
        "token=short",
        None,
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(secret_findings(spark, str(tmp_path)))
    for doc_id, expected_spans in enumerate(
        ["assign:2:22", "hex:0:25,assign:24:56,hex:32:56", "", ""]
    ):
        assert (
            rows_by_id[doc_id].base_sha256
            == sha256(expected_spans.encode()).hexdigest()
        )
        assert [
            span for span in rows_by_id[doc_id].spans.split(",") if "random" not in span
        ] == expected_spans.split(",")
