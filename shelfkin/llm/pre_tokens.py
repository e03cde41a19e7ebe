"""Pre-tokenization, as a regex and as an equivalent vectorized implementation over code point arrays."""

import sys

import numpy as np
import regex

# The split pattern used to train the public byte-level vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# No pre-token crosses from non-whitespace into whitespace, so long texts can be safely split there.
SAFE_SPLIT_PATTERN = regex.compile(r"\S(?=\s)")
OTHER, LETTER, NUMBER, SPACE = range(4)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def find_pre_token_bounds(
    code_points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the start offsets of `SPLIT_PATTERN` matches in concatenated texts, followed by the total length."""
    char_classes = classes.take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_starts] = is_text_boundary[[0, -1]] = True
    # The last whitespace character before other text is its own pre-token, except a plain space, which prefixes it.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(contraction)] = False, True
    return np.flatnonzero(is_start)
