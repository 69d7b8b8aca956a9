r"""Vectorized byte-level BPE pre-tokenization for a batch of texts, implementing this split pattern::

's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import regex

_SIGN, _LETTER, _DIGIT, _SPACE = range(4)

# English contraction suffixes that the pattern keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and digits added after Unicode 16. The tokenizers library treats them as symbols.
_RECENT_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, digit, whitespace or other."""
    char_classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    all_chars = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for bounds in (span.split("-") for span in _RECENT_UNICODE_RANGES.split()):
        char_classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _SIGN
    return char_classes


def find_pre_token_boundaries(
    joined_text: str, text_offsets: np.ndarray, char_class_table: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of pre-token boundaries in concatenated texts, of length ``len(joined_text) + 1``."""
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_classes = char_class_table.take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True

    # A run of one character class includes one leading space; a whitespace run is split before its last character.
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_boundary[:-2] |= (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes + 1
        for letter in suffix:
            positions = positions[~is_text_boundary[positions]]
            positions = positions[code_points[positions] == ord(letter)] + 1
        is_boundary[positions - len(suffix)], is_boundary[positions] = False, True
    return is_boundary
