"""A byte-level BPE vocabulary, read from a `tokenizer.json` file, and its sufficient lookahead."""

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import regex

# The word pattern that the file format implies for a `ByteLevel` step with `use_regex`.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that the format maps to their own code point. The rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CLASS_OR_ESCAPE = re.compile(r"(\[(?:\\.|[^]\\])*]|\\[pP]\{\w+}|\\[dDsSwW])|\\.")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data for encoding and decoding. Its size depends on the file, not the corpus."""

    normalizers: Sequence[Callable[[str], str]]
    word_pattern: re.Pattern
    special_pattern: re.Pattern
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    ranked_pairs: pd.Index
    merged_ids: np.ndarray
    widths: np.ndarray
    lookahead: int
    spellings: dict[int, bytes]
    separator: bytes


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file on the submitting machine. Unsupported features raise `ValueError`."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_supported(config)
    model = config["model"]
    token_ids = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_chars = [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]
    byte_ids = [token_ids[char] for char in byte_chars]
    last_byte_ids = [token_ids[char + word_suffix] for char in byte_chars]

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]
    widths = token_widths(byte_ids + last_byte_ids, merges)
    left_ids, right_ids, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_regex = (
        "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or "(?!)"
    )

    # Without a decoder, the format outputs the raw token strings separated by spaces.
    if config["decoder"]:
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        token_bytes = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for token, id_ in token_ids.items()
        }
    else:
        token_bytes = {id_: token.encode() for token, id_ in token_ids.items()}
    return Vocabulary(
        normalizers=[
            _build_normalizer(step)
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        ],
        word_pattern=_compile_pattern(
            _word_pattern(_get_stage_steps(config["pre_tokenizer"], "pretokenizers"))
        ),
        special_pattern=re.compile(f"({special_regex})"),
        special_ids=special_ids,
        byte_ids=np.array(byte_ids, np.int32),
        last_byte_ids=np.array(last_byte_ids, np.int32),
        ranked_pairs=pd.Index(pair_keys(left_ids, right_ids)),
        merged_ids=merged_ids.copy(),
        widths=np.array([widths.get(id_, 0) for id_ in range(max(widths) + 1)]),
        lookahead=required_lookahead(merges, widths),
        spellings=token_bytes
        | {id_: token.encode() for token, id_ in special_ids.items()},
        separator=b"" if config["decoder"] else b" ",
    )


def pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack token id pairs into int64 keys. A key's position in `ranked_pairs` is its merge rank."""
    return left_ids.astype(np.int64) << 32 | right_ids


def token_widths(
    byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> dict[int, int]:
    """Return each token's byte length. Every merge must create a new token from two earlier ones."""
    widths = dict.fromkeys(byte_ids, 1)
    for rank, (left, right, merged) in enumerate(merges):
        if left not in widths or right not in widths or merged in widths:
            raise ValueError(
                f"merge {rank} is out of order, so no lookahead is known to suffice"
            )
        widths[merged] = widths[left] + widths[right]
    return widths


def required_lookahead(
    merges: Sequence[tuple[int, int, int]], widths: dict[int, int]
) -> int:
    """Return the maximum number of trailing bytes of a word prefix that more input can retokenize.

    A change propagates left along a chain of merges of increasing rank. Each merge extends it by
    the width of its left token, and affects the next merge only if that merge's right token starts
    with this left token (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). One
    pass in rank order finds the longest chain.
    """
    left_child: dict[int, int] = {}
    chain_widths: dict[int, int] = {}
    for left, right, merged in merges:
        max_prior_width, prefix = 0, right
        while prefix is not None:
            max_prior_width = max(max_prior_width, chain_widths.get(prefix, 0))
            prefix = left_child.get(prefix)
        chain_widths[left] = max(
            chain_widths.get(left, 0), max_prior_width + widths[left]
        )
        left_child[merged] = left
    return max(chain_widths.values(), default=0)


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or (decoder and decoder["type"] != "ByteLevel"):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if any(" " in token["content"] for token in config["added_tokens"]):
        raise ValueError("special tokens that hold a space are not supported")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    options += ("single_word", "lstrip", "rstrip", "normalized")
    for option in options:
        if any(section.get(option) for section in (model, *config["added_tokens"])):
            raise ValueError(f"the tokenizer option {option} is not supported")


def _compile_pattern(pattern: str) -> re.Pattern:
    """Expand Unicode classes and compile with `re`, which lacks them but is far faster on short texts."""
    alphabet = "".join(map(chr, range(sys.maxunicode + 1)))

    def expand_char_class(class_match: re.Match) -> str:
        if not class_match[1]:
            return class_match[0]
        ranges = regex.finditer(f"{class_match[1]}+", alphabet)
        return (
            "["
            + "".join(rf"\U{m.start():08x}-\U{m.end() - 1:08x}" for m in ranges)
            + "]"
        )

    return re.compile(_CLASS_OR_ESCAPE.sub(expand_char_class, pattern))


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(_compile_pattern(pattern).sub, content.replace("\\", r"\\"))
        case {"type": "Lowercase"}:
            # The format lowercases each character independently, so the final sigma rule is skipped.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"the normalizer {step['type']} is not supported")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer's way of splitting words is not supported")
