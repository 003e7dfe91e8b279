"""Test secret detection and masking. All credentials in this file are fake."""

import base64
import random
import re
import string

import pytest
import zstandard

from starcast.llm.secret_scan import (
    IDENTIFIER_WORDS,
    MASK,
    PATTERN_KINDS,
    ScanSettings,
    find_secrets,
    mask_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
)

HIGH_ENTROPY_TOKEN = "q8Zr2LxV0mTb7KwYp4NcE1uHs"


def find_pattern_spans(text, with_names=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [(assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = (
        (kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def test_reports_all_pattern_matches_with_code_point_offsets(spark):
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABCDEFG7",
        "0123456789ab",
        "é😀",
    ]
    rng = random.Random(1)
    rows = make_edge_case_rows("".join(rng.choices(parts, k=150)) for _ in range(150))
    actual = [
        (doc_id, [finding[:3] for finding in findings if finding.kind != "novel"])
        for doc_id, findings in scan_secrets(
            make_df_with_colliding_columns(spark, rows)
        ).collect()
    ]
    assert {span[0] for _, spans in actual for span in spans} == set(PATTERN_KINDS)
    assert sort_rows(actual) == sort_rows(
        (row[0], find_pattern_spans(row[1])) for row in rows
    )


def test_with_names_includes_key_name_in_assignment_span():
    text = f"é my_Token = '{'ab12' * 8}', secret=short"
    findings = find_secrets(text, ScanSettings(with_names=True))
    assert findings == [("assign", 5, 46, None), ("hex", 14, 46, None)]


def test_novel_findings_require_high_entropy_and_sensitive_context(spark):
    positives = [
        f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}.",
        f"{generate_text(1, 900)} signing key {HIGH_ENTROPY_TOKEN} or {HIGH_ENTROPY_TOKEN}",
    ]
    negatives = [
        f"the build is called {HIGH_ENTROPY_TOKEN}",
        f"the key is lost\n{HIGH_ENTROPY_TOKEN}",
        "auth = DefaultCredentialsProvider2",
        "private key: xxxxxxxx1xxxxxxxxxxxxxxxxxxxx",
        "import brumvalKoztrifen3, Quexilorp7\nsession = brumvalKoztrifen3Quexilorp7",
        "the author wrote incomprehensibilities",
        f"the author, the passengers and a monkey saw {HIGH_ENTROPY_TOKEN}",
        "key text: ISBN 978-3-16-148410-0",
        "session opened 2024-01-15T10:32:07Z",
        "key article: en.wikipedia.org/wiki/List_of_sovereign_states_2019",
    ]
    texts = positives + negatives
    actual = {
        (doc_id, finding.kind, texts[doc_id][finding.start : finding.end])
        for doc_id, findings in scan_secrets(make_documents_df(spark, texts)).collect()
        for finding in findings
    }
    assert actual == {
        (0, "novel", HIGH_ENTROPY_TOKEN),
        (1, "novel", HIGH_ENTROPY_TOKEN),
    }


def test_spans_cover_entire_quoted_passwords_and_key_blocks():
    body = (
        base64.encodebytes(bytes(57) + random.Random(1).randbytes(290)).decode().strip()
    )
    pem_block = (
        f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    )
    password = "Tr0ub4dor&3xK!9z#Qp"
    cases = {
        f"pwd = '{password}'": password,
        pem_block: body,
        f"myAPIKey({HIGH_ENTROPY_TOKEN})": HIGH_ENTROPY_TOKEN,
    }
    for text, secret in cases.items():
        assert [text[start:end] for _, start, end, _ in find_secrets(text)] == [secret]


def test_distinguishes_random_secrets_from_identifiers():
    rng = random.Random(2)
    templates = [
        "Authorization: Bearer {}",
        "pwd = '{}'",
        'setSigningKey("{}")',
        "--credentials {}",
    ]

    def is_reported(value):
        line = rng.choice(templates).format(value)
        text = f"{generate_text(rng.random(), 60)}\n{line}\n{generate_text(rng.random(), 60)}"
        return [text[start:end] for _, start, end, _ in find_secrets(text)] == [value]

    alphabet = string.ascii_letters + string.digits
    secrets = [
        "".join(rng.choices(alphabet, k=rng.randint(16, 60))) for _ in range(300)
    ]
    identifiers = [
        "".join(map(str.title, rng.sample(IDENTIFIER_WORDS, 3))) + str(n)
        for n in range(300)
    ]
    assert (
        sum(map(is_reported, secrets)) >= 285
        and sum(map(is_reported, identifiers)) <= 15
    )


def test_novelty_is_ratio_of_marginal_compressed_sizes():
    def marginal_compressed_size(data, context):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=len(data), dict_size=len(context), min_match=3
        )
        dictionary = zstandard.ZstdCompressionDict(
            context, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        prefix = context[:64] + b"\n"
        return len(compressor.compress(prefix + data)) - len(
            compressor.compress(prefix)
        )

    settings = ScanSettings(score_patterns=True)
    value = b"your_production_database_password_here"
    context = f"{settings.primer}set secret= now".encode()
    shuffled = bytes(random.Random(5).sample(value, len(value)))
    ((*_, novelty),) = find_secrets(f"set secret={value.decode()} now", settings)
    assert novelty == pytest.approx(
        marginal_compressed_size(value, context)
        / marginal_compressed_size(shuffled, context),
        abs=0.05,
    )
    assert novelty < 0.7 and find_secrets(f"secret={HIGH_ENTROPY_TOKEN}") == [
        ("assign", 7, 32, None)
    ]


def test_masking_redacts_secrets_and_preserves_other_content(spark):
    docs = make_df_with_colliding_columns(
        spark,
        make_edge_case_rows([f"é token=x{'ab12' * 8}y, Bearer {HIGH_ENTROPY_TOKEN}!"]),
    )
    masked_row, *other_rows = mask_secrets(docs).collect()
    assert masked_row.text == f"é token={MASK}, Bearer {MASK}!"
    assert masked_row.n_chars == len(masked_row.text)
    assert sort_rows(other_rows) == sort_rows(docs.collect()[1:])
