"""Test the secret-scanning automaton against Python's re module. All credentials here are fake."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from shelfkin.llm import queries
from shelfkin.llm.automaton import Automaton
from shelfkin.llm.secret_scan import BASE_RULES, SecretRule, SecretScanner, find_secrets
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import data_folder

# Maps each kind of secret to (pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_minimised_dfa_has_expected_state_count():
    assert len(Automaton.anchored("(a|b)*abb").accepts) == 5


@pytest.mark.parametrize("pattern", ["^a", r"(a)\1", "a(?=b)", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.anchored(pattern)


@pytest.mark.parametrize(
    "text",
    ["", "a" * 999 + "b", "".join(random.Random(1).choices("aabC1 \n", k=3000))],
    ids=len,
)
def test_single_pass_finds_all_match_starts_for_every_pattern(text):
    patterns = ["(aa)+b", "a[^a]{1,3}b", r"(?i:c)\d?\s", "(a*b)*C|1.", r"[^\sab]+"]
    automaton = Automaton.of_starts(patterns)
    accept_masks = automaton.accepts[
        automaton.states_after(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    ]
    for pattern_index, pattern in enumerate(map(re.compile, patterns)):
        expected_starts = [
            offset for offset in range(len(text)) if pattern.match(text, offset)
        ]
        assert (
            np.flatnonzero(accept_masks >> pattern_index & 1).tolist()
            == expected_starts
        )


def test_scanner_matches_reference_rules_on_random_near_misses():
    words = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "ABCDEFG",
        "abcdef01",
        "0",
        "x",
        "é",
        "😀",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(words + list("==:  \"'"), k=rng.randint(0, 60)))
        for _ in range(3000)
    ]
    expected = [reference_spans(text) for text in texts]
    assert (
        min(
            Counter(span[0] for spans in expected for span in spans)[kind]
            for kind in REFERENCE_RULES
        )
        > 5
    )
    assert SecretScanner(BASE_RULES).scan([text.encode() for text in texts]) == expected


def test_additional_rules_add_spans_without_changing_base_spans():
    text = f"token=ghp_{'x' * 36} https://user:hunter22@example.com Bearer {'y' * 20} {'AB12' * 8}"
    (spans,) = SecretScanner().scan([text.encode()])
    assert [span[0] for span in spans] == [
        "assign",
        "service_token",
        "url_password",
        "bearer",
        "upper_hex",
    ]
    assert spans[:1] == reference_spans(text)


def test_matches_do_not_cross_text_boundaries():
    assert SecretScanner([SecretRule("any", "a", "[^z]+")]).scan(
        [b"a", b"b", b"ab"]
    ) == [[], [], [("any", 0, 2)]]


def test_scans_edge_case_rows_without_truncation(spark):
    rows = (
        make_edge_case_rows()
        + [(None, f"{generate_text(1, 150_000, 'cc')} secret: '{'f' * 5000}'")] * 2
    )
    actual = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert Counter((row.doc_id, *map(tuple, row.spans)) for row in actual) == Counter(
        (row[0], *reference_spans(row[1])) for row in rows
    )
    assert find_secrets(documents(spark, [])).isEmpty()


def test_query_matches_reference_rules(spark):
    expected = Counter()
    for doc_id, text in sample("documents", "doc_id", "text"):
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected[
            doc_id,
            *counts,
            sha256(",".join("%s:%d:%d" % span for span in spans).encode()).hexdigest(),
        ] += 1
    assert (
        collect_multiset(
            queries.secret_scan(spark, data_folder("sf0.01")).drop("spans")
        )
        == expected
    )
