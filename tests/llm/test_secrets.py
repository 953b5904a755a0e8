"""Tests for secret scanning and redaction. All credentials are synthetic and grant no access."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.queries import document_secrets
from millrace.llm.secrets.candidates import find_candidates
from millrace.llm.secrets.forest import Forest
from millrace.llm.secrets.scanning import (
    REDACTED,
    fit_secret_model,
    list_candidates,
    redact_secrets,
    scan_secrets,
)
from millrace.sources.tables import read_table
from tests.llm.corpus import documents
from tests.support import data_folder, make_df, rows

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(alphabet, length, seed=14):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(read_table(spark, data_folder("sf0.001"), "documents"))


def test_redacts_credentials_without_false_positives(spark, model):
    pem_header, pem_footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    leaks = [
        ('é token = "{}" then', random_string(HEX, 40)),
        ("and password={} on", random_string(HEX, 18)),
        ("Settings: password={}", random_string(MIXED, 12)),
        ("use {}, please", "AKIA" + random_string(string.ascii_uppercase, 16)),
        ("cloned with {}.", "ghp_" + random_string(MIXED, 36)),
        ('{{"apiKey": "{}"}}', random_string(MIXED, 32)),
        ("Authorization: Bearer {}", random_string(MIXED, 48)),
        ('url = "postgres://app:{}@db.example/shop"', random_string(MIXED, 14)),
        (
            "https://api.example/v1?user=7&access_token={}&page=2",
            random_string(MIXED, 30),
        ),
        ("{}\nrest", "\n".join([pem_header, random_string(MIXED, 64), pem_footer])),
    ]
    benign_texts = [
        f"fixed in commit {random_string(HEX, 40)}",
        f"sha256: {random_string(HEX, 64)}",
        f"paid by {random_string(string.digits, 16)} from 10.20.30.40, ask was.91@mail6.example.com",
        'token = "YOUR_TOKEN_HERE"',
        "password=${DB_PASSWORD} or password: xxxxxxxxxxxx",
        "see https://docs.example/guide/2024/chapter-12 Note: something",
        f"password={REDACTED}",
    ]
    texts = [template.format(secret) for template, secret in leaks] + benign_texts
    docs_df = documents(spark, enumerate(texts), "source", "redacted", "row")
    expected = [template.format(REDACTED) for template, _ in leaks] + benign_texts
    redacted = rows(redact_secrets(docs_df, model))
    assert redacted == [(*doc, "own", "own", "own") for doc in enumerate(expected)]


def test_fully_redacts_values_with_spaces_and_separators(spark, model):
    # These passwords are fake test data.
    leaks = [
        ('password = "{}" then', "correct horse battery"),
        ("password={} then", "Xk3&9fLq2Zp"),
        ("password={}, then", "Xk39fL;q2Zp"),
        ("DB_PASSWORD: '{}'", "Xk3:9f,Lq2Zp"),
        ("Server=db;Password={};Port=5432", "Xk3&9fLq2Zp"),
        ("token=none&password={}", "Xk3,9fLq2Zp"),
    ]
    benign_texts = [
        'password = "Enter your password here"',
        "the key: a word",
        'key = "first name"',
    ]
    texts = [template.format(secret) for template, secret in leaks] + benign_texts
    redacted_df = redact_secrets(documents(spark, enumerate(texts), "source"), model)
    expected = [template.format(REDACTED) for template, _ in leaks] + benign_texts
    assert rows(redacted_df, "doc_id", "text") == list(enumerate(expected))


# These passwords are fake test data.
@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("pwd=X3k", ["X3k"]),
        (r'{"secret": "a \" b", "title": "c d"}', [r"a \" b"]),
        ("password=Xk39fL;q2=Zp", ["Xk39fL;q2=Zp", "Xk39fL"]),
    ],
)
def test_any_value_of_sensitive_key_is_a_candidate(text, values):
    assert [candidate.value for _, candidate in find_candidates(text, "")] == values


def test_scan_handles_large_duplicate_null_and_empty_input(spark, model):
    long_text = (
        "🦜 plain words, 1 = 1: " * 100_000
        + "a" * 200_000
        + f" secret={random_string(HEX, 32)}"
    )
    docs = [(1, long_text, None), (1, long_text, None), (2, None, "a"), (None, "", "")]
    docs_df = make_df(spark, "doc_id long, text string, source string", docs)
    scanned_df = scan_secrets(docs_df.withColumn("secrets", F.lit("own")), model)
    results = rows(scanned_df, "doc_id", "n_secrets", "secrets.start", "secrets.end")
    trailing_secret_row = (1, 1, [len(long_text) - 32], [len(long_text)])
    assert results == [
        trailing_secret_row,
        trailing_secret_row,
        (2, 0, [], []),
        (None, 0, [], []),
    ]
    assert rows(scan_secrets(docs_df.limit(0), model)) == []


def test_document_secrets_job_flags_exactly_the_documents_with_credentials(spark):
    data_dir = data_folder("sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    results = (
        document_secrets(spark, data_dir).join(docs_df, "doc_id", "full").collect()
    )
    credential_pattern = re.compile(
        r'token = "\w{40}"|password=\w+|AKIA\w{16}', re.IGNORECASE
    )
    assert all(
        row.n_secrets == len(credential_pattern.findall(row.text)) for row in results
    )
    assert (
        0
        < sum(row.n_secrets for row in results)
        < sum(row.n_candidates for row in results)
    )


def test_model_learns_path_and_context_features_from_reviewed_candidates(spark):
    cases = [
        (key, path)
        for key in ("voucher", "serial")
        for path in ("app/main", "tests/main")
    ]
    docs = [
        (i, f"{key}={random_string(MIXED, 20, i)}", path)
        for i, (key, path) in enumerate(cases * 60)
    ]
    docs_df = make_df(spark, "doc_id long, text string, source string", docs)
    reviewed_df = list_candidates(docs_df.filter("doc_id < 200"))
    model = fit_secret_model(
        docs_df, reviewed_df.withColumn("is_secret", F.col("doc_id") % 4 == 0)
    )
    flagged_df = scan_secrets(docs_df.filter("doc_id >= 200"), model).filter(
        "n_secrets > 0"
    )
    assert rows(flagged_df, "doc_id") == [(i,) for i in range(200, 240, 4)]
    with pytest.raises(ValueError, match="both"):
        fit_secret_model(docs_df, reviewed_df.withColumn("is_secret", F.lit(True)))


def test_forest_learns_feature_interaction_from_noisy_labels():
    rng = np.random.default_rng(15)
    features = rng.normal(size=(3000, 6))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 0.5)
    forest = Forest.fit(
        features[:2000], labels[:2000] ^ (rng.random(2000) < 0.1), trees=24
    )
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.93
    )
