"""Text normalization to lowercase words, mapping characters one-to-one so that offsets stay valid."""

import sys
from functools import cache

import numpy as np
import regex

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
SPACE = ord(" ")


def normalize_code_points(text: str, kept: str = LETTERS_AND_DIGITS) -> np.ndarray:
    """Return the lowercased code points of a text, replacing those outside the character class ``kept`` with spaces."""
    return _build_normalization_table(kept).take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


def normalize_words(text: str) -> str:
    """Return the words from ``normalize_code_points``, separated by single spaces and padded with one at each end."""
    code_points = normalize_code_points(f" {text} ")
    in_word = code_points != SPACE
    return (
        code_points[np.append(True, in_word[1:] | in_word[:-1])]
        .tobytes()
        .decode("utf-32-le")
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bit mixer that uses the SplitMix64 constants."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values


def build_char_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters that match a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _build_normalization_table(kept: str) -> np.ndarray:
    table = np.where(
        build_char_class_mask(kept),
        np.arange(sys.maxunicode + 1, dtype=np.uint32),
        SPACE,
    )
    for code_point in np.flatnonzero(build_char_class_mask(r"[\p{Lu}\p{Lt}]")).tolist():
        table[code_point] = ord(chr(code_point).lower()[0])
    return table
