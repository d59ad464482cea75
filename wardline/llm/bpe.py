"""BPE encoding and decoding with two streaming transducers, in a single pass without a shuffle.

The encoder applies merges to a fixed-length window and emits the tokens followed by at least the
vocabulary's lookahead within that window, since no later byte can change them. A word of any length
therefore takes linear time and constant working memory. Each word is an independent stream, and the
windows of many words advance together so that the inner loops are vectorized in NumPy.
"""

import codecs
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm import ragged
from wardline.llm.batches import add_computed_columns
from wardline.llm.ragged import Ragged
from wardline.llm.vocabulary import Vocabulary, pair_keys

SLICE_BYTES = 1 << 21
SEGMENTS_IN_STEP = 1 << 19
DECODE_CHUNK_TOKENS = 1 << 16


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add an `output` column with the token ids of each text, replacing it if it exists.

    No tokens are added, truncated or padded; special token strings in the text map to their ids.
    Null or empty text yields no tokens. All rows, including duplicates, and all columns are kept.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [encode_texts(texts, vocabulary).to_lists()]

    return add_computed_columns(
        docs, [text], f"{output} array<int>", encode_batch, SLICE_BYTES
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Add an `output` column with the decoded text of each id list, replacing it if it exists.

    A null or empty list yields an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 bytes become U+FFFD. All rows, including duplicates, and all columns are kept.
    """
    output_schema = f"{output} string"
    return add_computed_columns(
        df,
        [token_ids],
        output_schema,
        lambda id_lists: [decode_lists(id_lists, vocabulary)],
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded_text` as `encode` and `decode` do, in one Python worker."""

    def round_trip_batch(texts: pa.Array) -> list:
        ids = encode_texts(texts, vocabulary).to_lists()
        return [ids, decode_lists(ids, vocabulary)]

    output_schema = "token_ids array<int>, decoded_text string"
    return add_computed_columns(
        docs, [text], output_schema, round_trip_batch, SLICE_BYTES
    )


def decode_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    """Decode each list of token ids to a string."""

    def decode_row(ids: np.ndarray) -> str:
        decoder = Decoder(vocabulary)
        chunks = (
            ids[start : start + DECODE_CHUNK_TOKENS]
            for start in range(0, len(ids), DECODE_CHUNK_TOKENS)
        )
        return (
            "".join(decoder.feed(chunk.tolist()) for chunk in chunks) + decoder.finish()
        )

    ids = id_lists.flatten().fill_null(-1)
    sizes = id_lists.value_lengths().fill_null(0)
    return list(
        map(decode_row, ragged.from_sizes(ids.to_numpy(), sizes.to_numpy()).rows())
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each text.

    Texts are split into segments before each space that follows a visible character. No normalizer
    or word pattern crosses such a boundary, so duplicate segments in a batch are encoded only once.
    """
    data = ragged.from_binary(texts)
    spaces = np.flatnonzero(data.values[2:] == ord(" ")) + 2
    prev_byte = data.values[spaces - 1]
    lead_byte = data.values[spaces - 2]
    # Printable ASCII, or a two-byte character at or above U+00C0, none of which is whitespace.
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_segment_start = np.append(data.firsts(), True)
    is_segment_start[spaces[after_visible]] = True
    offsets = np.flatnonzero(is_segment_start)

    segments = Ragged(data.values, offsets).to_binary()
    batches = (
        segments[start : start + SEGMENTS_IN_STEP]
        for start in range(0, len(offsets), SEGMENTS_IN_STEP)
    )
    ids = ragged.stack(
        [
            _encode_distinct_values(_encode_segments, batch, vocabulary)
            for batch in batches
        ]
    )
    return Ragged(ids.values, ids.bounds[np.searchsorted(offsets, data.bounds)])


def transduce(
    words: Ragged, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tokens finalized at each step, along with the index of each token's word.

    The only per-word state kept between steps is the number of bytes already emitted.
    """
    window_size = 2 * vocabulary.lookahead + vocabulary.widths.max()
    emitted = np.zeros(len(words.sizes), np.int64)
    while len(active := np.flatnonzero(emitted < words.sizes)):
        remaining = words.sizes[active] - emitted[active]
        is_last_window = remaining <= window_size
        starts = words.bounds[active] + emitted[active]
        windows = ragged.gather(
            words.values, starts, np.minimum(remaining, window_size)
        )
        symbols = vocabulary.byte_ids[windows.values]
        word_ends = windows.bounds[1:][is_last_window] - 1
        symbols[word_ends] = vocabulary.last_byte_ids[windows.values[word_ends]]

        tokens, offsets = _apply_merges(symbols, windows.firsts(), vocabulary)
        window_ids = windows.owners[offsets]
        widths = vocabulary.widths[tokens]
        lookahead = windows.bounds[window_ids + 1] - (offsets + widths)
        is_final = is_last_window[window_ids] | (lookahead >= vocabulary.lookahead)
        np.add.at(emitted, active[window_ids[is_final]], widths[is_final])
        yield tokens[is_final], active[window_ids[is_final]]


class Decoder:
    """Incremental token decoder. Buffers at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pending = b""
        self._before_next = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Consume more tokens and return the characters they complete."""
        known_tokens = filter(None, map(self.vocabulary.spellings.get, ids))
        if not (token_bytes := self.vocabulary.separator.join(known_tokens)):
            return ""
        data = self.pending + self._before_next + token_bytes
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending, self._before_next = data[consumed:], self.vocabulary.separator
        return text

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete trailing character becomes U+FFFD."""
        data, self.pending, self._before_next = self.pending, b"", b""
        return data.decode(errors="replace")


def _encode_distinct_values(
    encode_fn: Callable[[pa.Array, Vocabulary], Ragged],
    values: pa.Array,
    vocabulary: Vocabulary,
) -> Ragged:
    dict_array = values.dictionary_encode()
    return encode_fn(dict_array.dictionary, vocabulary).take(
        dict_array.indices.to_numpy()
    )


def _encode_segments(segments: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Split on special tokens, normalize the text between them and encode its words."""
    find_words = vocabulary.word_pattern.findall
    words = []
    word_bounds = [0]
    special_ids = []
    special_positions = []
    special_bounds = [0]
    for segment in segments.cast(pa.string()).to_numpy(zero_copy_only=False):
        for part in vocabulary.special_pattern.split(segment):
            if part in vocabulary.special_ids:
                special_ids.append(vocabulary.special_ids[part])
                special_positions.append(len(words))
                continue
            for normalize in vocabulary.normalizers:
                part = normalize(part)
            words += find_words(part)
        word_bounds.append(len(words))
        special_bounds.append(len(special_ids))
    ids = _encode_distinct_values(
        _encode_words, pa.array(words, pa.string()), vocabulary
    )
    with_specials = np.insert(ids.values, ids.bounds[special_positions], special_ids)
    return Ragged(with_specials, ids.bounds[word_bounds] + special_bounds)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> Ragged:
    empty_step = np.empty(0, np.int32), np.empty(0, np.intp)
    steps = transduce(ragged.from_binary(words), vocabulary)
    tokens, word_indices = map(np.concatenate, zip(empty_step, *steps))
    return ragged.from_sizes(
        tokens[np.argsort(word_indices, kind="stable")], np.bincount(word_indices)
    )


def _apply_merges(
    symbols: np.ndarray, is_window_start: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the lowest-ranked pairs in each window, left to right, until no merge applies.

    Returns the tokens and the index of each token's first symbol.
    """
    no_merge_rank = len(vocabulary.merged_ids)
    tokens = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    is_boundary = np.append(is_window_start, True)
    next_index = np.arange(1, len(symbols) + 1)

    def lookup_ranks(left: np.ndarray) -> np.ndarray:
        right = next_index[left]
        pairs = pair_keys(tokens[left], tokens.take(right, mode="clip"))
        pair_ranks = vocabulary.ranked_pairs.get_indexer(pairs)
        return np.where(
            (pair_ranks < 0) | is_boundary[right], no_merge_rank, pair_ranks
        )

    active = np.arange(len(symbols))
    ranks = lookup_ranks(active).astype(np.int32)
    while len(active):
        windows = ragged.from_start_mask(ranks[active], is_boundary[active])
        min_ranks = np.repeat(windows.reduce(np.minimum), windows.sizes)
        still_active = min_ranks < no_merge_rank
        matches = np.flatnonzero((windows.values == min_ranks) & still_active)
        overlapping = ragged.from_start_mask(
            matches, ragged.run_start_mask(matches - np.arange(len(matches)))
        )
        matches = matches[ragged.concat_ranges(overlapping.sizes) & 1 == 0]

        left, right = active[matches], active[matches + 1]
        tokens[left], next_index[left] = (
            vocabulary.merged_ids[ranks[left]],
            next_index[right],
        )
        keep_mask[right] = still_active[matches + 1] = False
        affected = np.concatenate([left, active[matches[~is_boundary[left]] - 1]])
        ranks[affected] = lookup_ranks(affected)
        active = active[still_active]
    return tokens[keep_mask], np.flatnonzero(keep_mask)
