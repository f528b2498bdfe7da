"""Tests for PII pattern validation, CRF tagging and masking. All personal data is synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import personal_data, queries
from barwright.llm.personal_examples import generate_synthetic_examples
from barwright.llm.skip_chain import Graph, Weights, compute_marginals
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, prose


@pytest.fixture(scope="module")
def examples():
    return generate_synthetic_examples([], 1000)


@pytest.fixture(scope="module")
def tagger(examples):
    return personal_data.fit_tagger(examples[:800])


def extract_entities(tagger, *texts):
    spans = personal_data.find_all_spans(tagger, pa.array(texts))
    return [
        [(kind, text[a:b]) for kind, a, b in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


def format_spans(spans):
    return [f"{kind}:{start}:{end}" for kind, start, end in spans]


def test_sample_spans_match_reference_and_clean_documents_have_no_spans(
    spark, sample_dir, sample_texts
):
    count_cols = [f"n_{kind}" for kind in personal_data.PATTERNS]
    result = collect_by_id(
        queries.personal_data(spark, sample_dir), "spans", "base_sha256", *count_cols
    )
    assert result.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans, digest, *counts = result[doc_id]
        validated = plain.find_validated_spans(text)
        secrets = [
            ("secret", *m.span(1))
            for m in re.finditer(r'token = "([0-9a-f]{40})"', text)
        ]
        assert (
            digest
            == hashlib.sha256(",".join(format_spans(validated)).encode()).hexdigest()
        )
        assert counts == [
            sum(f"n_{span[0]}" == name for span in validated) for name in count_cols
        ]
        assert set(format_spans(validated + secrets)) <= set(spans.split(","))
        assert re.search("[0-9@]", text) or not spans


FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "4111",
    "1111",
    "é",
    "x.io",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert sorted(personal_data.find_pattern_spans(text)) == sorted(
        plain.find_validated_spans(text)
    )


def test_validators_drop_invalid_matches_without_retrying(tagger):
    valid = (
        "é a.b@mail.example.org, 10.0.0.255; 4111 1111 1111 1111 or +1 (202) 555-0143."
    )
    invalid = (
        "a@b 1256.1.1.1, 4111 1111 1111 1112, 4111 1111 1111 1111 0000, +1 555-0143"
    )
    assert extract_entities(tagger, valid, invalid) == [
        [
            ("email", "a.b@mail.example.org"),
            ("ip", "10.0.0.255"),
            ("card", "4111 1111 1111 1111"),
            ("phone", "+1 (202) 555-0143"),
        ],
        [],
    ]


def test_labels_propagate_to_distant_mentions_only_within_a_document(tagger):
    suffix = f"{prose(2000, 1)} Vale agreed in Paris. We thanked VALE and Anna's team in Paris."
    names = [("name", name) for name in ("Anna Vale", "Vale", "VALE", "Anna")]
    assert extract_entities(
        tagger, f"Café. We met Dr. Anna Vale today. {suffix}", suffix
    ) == [names, []]


def test_skip_edges_propagate_labels(tagger):
    text = "The password is tulip42 and the login: mira_k now. Try tulip42 with mira_k again."
    expected = [("secret", "tulip42"), ("account", "mira_k")] * 2
    assert extract_entities(tagger, text) == [expected]
    chain_only = tagger._replace(
        edges=tagger.edges * np.array([1, 0, 0])[:, None, None]
    )
    assert extract_entities(chain_only, text) != [expected]


def test_tags_lowercase_values_and_repeats_but_not_surrounding_text(tagger):
    # The credentials and names are made up for this test.
    cases = {
        "password: swordfish": [("secret", "swordfish")],
        "username: jsmith and then jsmith left": [("account", "jsmith")] * 2,
        "We met Dr. Vale in Paris, and later vale agreed.": [
            ("name", "Vale"),
            ("name", "vale"),
        ],
        "a swordfish in the vale": [],
        "The password is wrong, dear friend, and the key point stands.": [],
    }
    assert extract_entities(tagger, *cases) == list(cases.values())
    assert ("name", "Will") in extract_entities(
        tagger, "Dr. Will came." + " It will do." * 9
    )[0]


def test_tagger_learns_lowercase_values_after_any_cue_from_annotations():
    # The passwords are made up for this test.
    train_set = [
        (f"password is {word}", [("secret", 12, 17)]) for word in ("tulip", "otter")
    ] * 5
    tagger = personal_data.fit_tagger(train_set)
    assert extract_entities(tagger, "password is heron") == [[("secret", "heron")]]


def test_precision_and_recall_on_held_out_examples(tagger, examples):
    texts, spans = zip(*examples[800:])
    predicted = personal_data.find_all_spans(tagger, pa.array(texts))
    expected, actual = (
        {(i, s) for i, doc_spans in enumerate(batch) for s in doc_spans}
        for batch in (spans, predicted)
    )
    assert len(expected & actual) >= 0.95 * len(actual)
    assert len(expected & actual) >= 0.9 * len(expected)


@pytest.mark.parametrize(("skips", "tolerance"), [([], 1e-9), ([(0, 4), (1, 3)], 0.02)])
def test_belief_propagation_is_exact_on_chains_and_approximate_on_loops(
    skips, tolerance
):
    rng = np.random.default_rng(1)
    weights = Weights(rng.normal(size=(3, 5)), rng.normal(0, 0.5, (2, 3, 3)))
    edges = [list(itertools.pairwise(range(5))), skips]
    exact = np.zeros((3, 5))
    for labels in itertools.product(range(3), repeat=5):
        score = weights.features[labels, range(5)].sum()
        score += sum(
            weights.edges[k, labels[a], labels[b]] for k in (0, 1) for a, b in edges[k]
        )
        exact[labels, range(5)] += np.exp(score)
    endpoints = [tuple(np.array(pairs, np.int64).reshape(-1, 2).T) for pairs in edges]
    marginals = compute_marginals(Graph(np.arange(5)[None], endpoints), weights)
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_detection_handles_edge_case_and_long_texts(spark, tagger):
    long_texts = [
        "9" * 200_000 + ".1.1.1",
        "a" * 200_000 + "@",
        prose(50_000, 2) + " x@y.example",
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts]
    actual = collect_by_id(
        personal_data.find_personal_data(documents(spark, texts), tagger), "spans"
    )
    email_span = {
        "kind": "email",
        "start": len(long_texts[-1]) - 11,
        "end": len(long_texts[-1]),
    }
    assert actual == dict.fromkeys(range(len(texts)), []) | {
        len(texts) - 1: [email_span]
    }


def test_masks_overlapping_spans_once(spark, tagger):
    texts = ["Dear Mira, mail 1.2.3.4@host.example. Mira knows.", None]
    masked_df = personal_data.mask_personal_data(documents(spark, texts), tagger)
    assert collect_by_id(masked_df, "masked") == {
        0: "Dear <NAME>, mail <EMAIL>. <NAME> knows.",
        1: "",
    }
