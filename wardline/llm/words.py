"""Vectorized word splitting, shingling and hashing for batches of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardline.llm import ragged
from wardline.llm.ragged import Ragged

SHINGLE_WORDS = 5
SPACE = ord(" ")

_ASCII_FOLDING = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


class Words(NamedTuple):
    """The words in a batch of texts: their offsets into `units`, and one row of hashes per text."""

    units: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def normalize_ascii(texts: pa.Array) -> Ragged:
    """Return each text's space-padded UTF-8 bytes, with A-Z lowercased and whitespace as spaces."""
    padded = [
        b" %b " % (text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    values = np.frombuffer(b"".join(padded).translate(_ASCII_FOLDING), np.uint8)
    return ragged.from_sizes(values, list(map(len, padded)))


def normalize_unicode(texts: pa.Array, categories: str = "LMN") -> Ragged:
    """Return each text's lowercased code points, padded with one space on each side.

    A character outside the Unicode `categories`, by default letters, marks and numbers, becomes a
    space. Each character maps to one code point, so offsets map back to the original text.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points >= 128])).tolist(),
    ]
    translation_table = np.full(alphabet[-1] + 1, SPACE, np.uint32)
    for code_point in alphabet:
        if unicodedata.category(chr(code_point))[0] in categories:
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    return ragged.from_sizes(
        translation_table.take(code_points), list(map(len, padded))
    )


def split(normalized: Ragged) -> Words:
    """Split normalized texts on spaces and hash each word."""
    starts, ends = ragged.runs(normalized.values != SPACE)
    hashes = ragged.hash_spans(normalized.values, starts, ends)
    return Words(
        normalized,
        starts,
        ends,
        Ragged(hashes, np.searchsorted(starts, normalized.bounds)),
    )


def shingle_sets(normalized: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    word_hashes = split(normalized).hashes
    # Zero-pad each text to keep shingles from crossing texts and to complete a short text's shingle.
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.bounds[1:], width), 0)
    counts = np.maximum(word_hashes.sizes - width + 1, word_hashes.sizes > 0)
    text_starts = word_hashes.bounds[:-1] + width * np.arange(len(counts))
    shingle_starts = np.repeat(text_starts, counts) + ragged.concat_ranges(counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        hashes = hashes * ragged.GOLDEN_RATIO_64 + padded[offset:].take(shingle_starts)
    return ragged.from_sizes(ragged.mix64(hashes), counts).as_sets()
