"""Credential detection in text using a combined automaton.

A single pass over the bytes finds the match start offsets for all rules, regardless of how many there are. Each rule's
own automaton then runs only from those offsets to find where the match ends. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfkin.llm.automaton import SEPARATOR, Automaton
from shelfkin.llm.batches import map_columns
from shelfkin.llm.documents import text_bytes

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """Matches the prefix `lead` followed by `secret`. Only secrets of at least `min_length` characters are reported.

    Counted repetition (`{n,}`) multiplies the states of the combined automaton, whereas `min_length` adds none.
    """

    kind: str
    lead: str
    secret: str
    min_length: int = 1

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.secret})"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", "AKIA", r"[A-Z0-9]+", 14),
    SecretRule("hex", "", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("upper_hex", "", r"[0-9A-F]{6,}", 32),
    SecretRule(
        "private_key",
        "",
        r"-----BEGIN (RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    SecretRule(
        "service_token",
        r"gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza",
        r"[A-Za-z0-9_-]+",
        20,
    ),
    SecretRule(
        "web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 32
    ),
    SecretRule("bearer", "Bearer +", r"[A-Za-z0-9+/_.=-]+", 20),
    SecretRule("url_password", r"://[A-Za-z0-9_.-]+:", r"[^\s/@]+@", 5),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Scans text for secrets using rules compiled to state transition tables."""

    def __init__(self, rules: Sequence[SecretRule] = DEFAULT_RULES):
        self.rules = tuple(rules)
        self.starts = Automaton.of_starts([rule.pattern for rule in rules])
        self._matches = [Automaton.anchored(rule.pattern) for rule in rules]
        self._leads = [
            Automaton.anchored(rule.lead) if rule.lead else None for rule in rules
        ]

    def scan(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Return each text's `(kind, start, end)` spans in code points, sorted by start and then by rule order."""
        joined = SEPARATOR.join(texts)
        states = self.starts.states_after(np.frombuffer(joined, np.uint8)[::-1])[::-1]
        match_starts = np.flatnonzero((self.starts.accepts > 0).take(states))
        rule_masks = self.starts.accepts[states[match_starts]]
        text_offsets = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in texts)])
        spans_by_text: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for rule_index in range(len(self.rules)):
            for start, end in self._leftmost(
                rule_index, joined, match_starts[rule_masks & (1 << rule_index) > 0]
            ):
                text_index = text_offsets.searchsorted(start, "right") - 1
                spans_by_text[text_index].append(
                    (
                        start - text_offsets[text_index],
                        rule_index,
                        end - text_offsets[text_index],
                    )
                )
        return [
            self._in_code_points(text, sorted(spans)) if spans else []
            for text, spans in zip(texts, spans_by_text)
        ]

    def _leftmost(
        self, rule_index: int, text: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        prefix_automaton = self._leads[rule_index]
        next_index = 0
        while next_index < len(starts):
            start = int(starts[next_index])
            end = self._matches[rule_index].longest_match(text, start, len(text))
            secret_start = (
                prefix_automaton.longest_match(text, start, end)
                if prefix_automaton
                else start
            )
            if (
                _count_chars(text[secret_start:end])
                >= self.rules[rule_index].min_length
            ):
                yield start, end
            next_index = starts.searchsorted(end)

    def _in_code_points(
        self, text: bytes, spans: list[tuple[int, int, int]]
    ) -> list[Span]:
        char_offsets, prev_offset = {0: 0}, 0
        for byte_offset in sorted(
            {offset for start, _, end in spans for offset in (start, end)}
        ):
            char_offsets[byte_offset] = char_offsets[prev_offset] + _count_chars(
                text[prev_offset:byte_offset]
            )
            prev_offset = byte_offset
        return [
            (self.rules[rule_index].kind, char_offsets[start], char_offsets[end])
            for start, rule_index, end in spans
        ]


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `spans` of `(kind, start, end)`, as zero-based, end-exclusive code point offsets.

    Each rule's matches are leftmost-longest and non-overlapping; a match that is too short still consumes its text.
    Matches of different rules may overlap. Null or empty text has no spans. Rows are scanned independently, so null
    ids, duplicate rows and empty input pass through unchanged.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    schema = "spans array<struct<kind:string,start:long,end:long>>"
    return map_columns(
        docs,
        keep,
        [text_bytes()],
        schema,
        lambda texts: zip(broadcast_scanner.value.scan(texts)),
    )


def _count_chars(text: bytes) -> int:
    return len(text.decode(errors="replace"))
