"""Incremental token counting that applies edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens and whose nodes store the character and token
counts of their subtrees. An edit locates its leaf by the character counts, re-splits the text from just before the edit
until a pre-token ends on an existing leaf boundary, and updates the ancestors of the replaced leaves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.batches import map_columns
from shelfkin.llm.bpe import ID_BYTES, Encoding, Tokenizer
from shelfkin.llm.documents import text_bytes
from shelfkin.llm.joins import bloom_left_join
from shelfkin.llm.pre_tokens import SPLIT_PATTERN
from shelfkin.plans.workspace import materialize

LEAF_PIECES = 16
MAX_LEAF_PIECES = 4 * LEAF_PIECES
# The split pattern reads at most this many characters past the end of a pre-token, and has no lookbehind.
LOOKAHEAD = 2
SEGMENT_TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"
EDITS_TYPE = "array<struct<start:long,end:long,replacement:string>>"


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, node `i` has children `2i` and `2i + 1`, and leaves come last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, encoding: Encoding) -> "SegmentTree":
        leaf_chars = _compute_leaf_sums(encoding.piece_chars, LEAF_PIECES)
        leaf_tokens = _compute_leaf_sums(encoding.piece_tokens, LEAF_PIECES)
        return cls(_build_sum_tree(leaf_chars), _build_sum_tree(leaf_tokens))

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def edit(
        self, text: str, start: int, end: int, replacement: str, tokenizer: Tokenizer
    ) -> tuple[str, int]:
        """Replace `text[start:end]` and update the sums. Return the new text and the number of re-encoded chars."""
        edited_text = text[:start] + replacement + text[end:]
        first_leaf, region_start = self._leaf_at(max(start - LOOKAHEAD, 0))
        last_leaf, last_leaf_start = self._leaf_at(max(end - 1, 0))
        region_end = (
            last_leaf_start + self.chars[last_leaf] + len(edited_text) - len(text)
        )
        pieces, position = [], region_start
        matches = SPLIT_PATTERN.finditer(edited_text, region_start, concurrent=False)
        while position < region_end:
            pieces.append(next(matches)[0])
            position += len(pieces[-1])
            while position > region_end:
                last_leaf += 1
                region_end += self.chars[last_leaf]
        self._replace_leaves(first_leaf, last_leaf + 1, pieces, tokenizer)
        return edited_text, region_end - region_start

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at `position`."""
        node, start, n_leaves = 1, 0, len(self.chars) // 2
        while node < n_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _replace_leaves(
        self, low: int, high: int, pieces: list[str], tokenizer: Tokenizer
    ) -> None:
        """Distribute `pieces` over the leaves in `[low, high)`, rebuilding the tree if they would overflow."""
        pieces_per_leaf = max(-(-len(pieces) // (high - low)), 1)
        token_counts = [
            len(packed) // ID_BYTES
            for packed in tokenizer.packed_ids([piece.encode() for piece in pieces])
        ]
        for sums, sizes in (
            (self.chars, [len(piece) for piece in pieces]),
            (self.tokens, token_counts),
        ):
            leaf_sums = _compute_leaf_sums(
                sizes,
                pieces_per_leaf if pieces_per_leaf <= MAX_LEAF_PIECES else LEAF_PIECES,
            )
            if len(leaf_sums) > high - low:
                sums[:] = _build_sum_tree(
                    list(
                        filter(
                            None, sums[len(sums) // 2 : low] + leaf_sums + sums[high:]
                        )
                    )
                )
            else:
                sums[low:high] = leaf_sums + [0] * (high - low - len(leaf_sums))
                _update_ancestors(sums, low, high - 1)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    edits: str | None = None,
    tree: str | None = None,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Count each row's tokens before and after applying its edits.

    `edits` names a column of type `EDITS_TYPE`. Edits are applied in order, with code point offsets relative to the
    result of the previous edit. `tree` names a column of segment trees that an earlier call returned with these texts;
    if given, only the edited regions are encoded. Returns the `keep` columns, the edited `text`, its `tree`,
    `n_tokens_before`, `n_tokens` and `n_reencoded_chars`.

    A null text, replacement or edit list is treated as empty, and a null tree is built from the text. Offsets are
    clamped to the text, an edit whose end precedes its start is an insertion, and an edit with a null offset is
    skipped. Null ids, duplicate rows and empty input pass through unchanged.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    inputs = [
        text_bytes(),
        tree or F.lit(None).cast(SEGMENT_TREE_TYPE),
        edits or F.lit(None).cast(EDITS_TYPE),
    ]
    schema = f"text string, tree {SEGMENT_TREE_TYPE}, n_tokens_before long, n_tokens long, n_reencoded_chars long"
    return map_columns(
        docs,
        keep,
        inputs,
        schema,
        lambda *columns: _count_batch_tokens(*columns, broadcast_tokenizer.value),
    )


def apply_edits(
    token_counts: DataFrame, edits: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Apply a table of `(doc_id, seq, start, end, replacement)` edits to a `count_tokens` result, in `seq` order.

    Each edit applies to every row with a matching id. Edits with a null or unmatched id are ignored.
    """
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("seq", "start", "end", "replacement"))
    )
    doc_id = (
        F.col("doc_id").cast(token_counts.schema["doc_id"].dataType).alias("doc_id")
    )
    edits_by_doc = materialize(
        edits.dropna(subset="doc_id").groupBy(doc_id).agg(sorted_edits.alias("edits"))
    )
    joined = bloom_left_join(
        token_counts.select("doc_id", "text", "tree"), edits_by_doc, ["doc_id"]
    )
    return count_tokens(joined, tokenizer, edits="edits", tree="tree")


def _count_batch_tokens(
    raw_texts: list[bytes], trees: list[dict | None], edits: list, tokenizer: Tokenizer
) -> Iterator[tuple]:
    texts = [text.decode(errors="replace") for text in raw_texts]
    encodings = iter(
        tokenizer.encode(
            [text for text, stored_tree in zip(texts, trees) if not stored_tree]
        )
    )
    for text, stored_tree, row_edits in zip(texts, trees, edits):
        yield _apply_text_edits(
            text,
            (
                SegmentTree(**stored_tree)
                if stored_tree
                else SegmentTree.of(next(encodings))
            ),
            row_edits,
            tokenizer,
        )


def _apply_text_edits(
    text: str, tree: SegmentTree, edits: list[dict | None] | None, tokenizer: Tokenizer
) -> tuple:
    n_tokens_before = tree.n_tokens
    n_reencoded_chars = 0
    for edit in edits or ():
        if edit and edit["start"] is not None and edit["end"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"], start), len(text))
            text, n_chars = tree.edit(
                text, start, end, edit["replacement"] or "", tokenizer
            )
            n_reencoded_chars += n_chars
    return (
        text,
        (tree.chars, tree.tokens),
        n_tokens_before,
        tree.n_tokens,
        n_reencoded_chars,
    )


def _compute_leaf_sums(sizes: Sequence[int], pieces_per_leaf: int) -> list[int]:
    """Sum `sizes` in consecutive chunks of `pieces_per_leaf` pre-tokens."""
    return np.add.reduceat(
        np.asarray(sizes, np.int64), np.arange(0, len(sizes), pieces_per_leaf)
    ).tolist()


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]


def _update_ancestors(sums: list[int], first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
