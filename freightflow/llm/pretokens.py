"""Vectorized pre-tokenization for byte-level BPE.

Pre-tokens are the matches of ``SPLIT_PATTERN``. Token boundaries depend only on neighbouring characters,
so array comparisons can find them all many times faster than a regex engine.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from freightflow.llm.batches import decoded
from freightflow.llm.letters import build_char_class_mask

# The split pattern used by common byte-level vocabularies, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_BORDER, _BLANK, _LETTER, _NUMBER, _OTHER = range(5)


def split_words(raw_texts: list[bytes]) -> pa.ListArray:
    """Split each text into UTF-8 encoded pre-tokens. Concatenating them reproduces the text."""
    texts = list(map(decoded, raw_texts))
    code_points = np.frombuffer(
        "\0".join(["", *texts, "", ""]).encode("utf-32-le"), np.uint32
    )
    separator_positions = np.cumsum([0, *(len(text) + 1 for text in texts)])
    char_classes = _build_char_class_table().take(code_points)
    char_classes[separator_positions] = char_classes[-1] = _BORDER

    utf8_bytes = "".join(texts).encode()
    is_start_byte = np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
    is_token_start = _find_token_starts(code_points, char_classes)[
        char_classes != _BORDER
    ]
    is_start_byte[is_start_byte.copy()] = is_token_start
    byte_offsets = np.append(np.flatnonzero(is_start_byte), len(utf8_bytes)).astype(
        np.int32
    )
    tokens = pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)],
    )
    list_offsets = np.searchsorted(
        np.flatnonzero(is_token_start),
        separator_positions - np.arange(len(separator_positions)),
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), tokens)


def _find_token_starts(code_points: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a pre-token."""
    is_start = np.append(True, char_classes[1:] != char_classes[:-1])
    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next token.
    precedes_non_whitespace = char_classes[1:] > _BLANK
    is_start[:-1] |= precedes_non_whitespace & (char_classes[:-1] == _BLANK)
    is_start[1:] &= ~(precedes_non_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


@cache
def _build_char_class_table() -> np.ndarray:
    class_masks = [
        build_char_class_mask(r"\s"),
        build_char_class_mask(r"\p{L}"),
        build_char_class_mask(r"\p{N}"),
    ]
    return np.select(class_masks, [_BLANK, _LETTER, _NUMBER], _OTHER).astype(np.uint8)
