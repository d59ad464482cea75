"""Array and span expressions that use only Spark built-ins and stay near-linear on long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32

_SCAN_BLOCK_SIZE = 128
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluated once. In a lambda, Spark re-evaluates every reference."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running `combine` aggregate of an integer array, including the initial value 0.

    Appending copies the array, so results are accumulated in blocks that are then concatenated.
    """

    def scan_block(acc: Column, block_index: Column) -> Column:
        block_result = F.aggregate(
            F.slice(values, block_index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
            F.slice(acc, -1, 1),
            lambda block_acc, x: F.array_append(
                block_acc, combine(F.element_at(block_acc, -1), x)
            ),
        )
        return F.concat(acc, F.slice(block_result, 2, _SCAN_BLOCK_SIZE))

    block_indices = F.sequence(
        F.lit(0), (F.size(values) / _SCAN_BLOCK_SIZE).cast("int")
    )
    return F.aggregate(block_indices, F.array(F.lit(0)).cast("array<int>"), scan_block)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. `pattern` must not match the empty string.

    Each match has `start` and `end` offsets in code points, its `value`, and up to `CONTEXT_CHARS`
    characters of context `before` and `after` it, stopping at adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(offsets: Column, value: Column, i: Column) -> Column:
            return F.struct(
                (offsets[i + 1] - F.length(value)).alias("start"),
                offsets[i + 1].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = evaluate_once(
            strides, lambda steps: prefix_scan(steps, lambda a, b: a + b)
        )
        return evaluate_once(
            ends,
            lambda offsets: F.transform(
                values, lambda v, i: build_match(offsets, v, i)
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return evaluate_once(gaps, lambda gap_texts: build_matches(values, gap_texts))

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text`, merging overlapping spans. `spans` must be sorted by `start`.

    Indexing UTF-8 by code point requires a scan, so substrings are taken from a UTF-32 copy.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading byte order mark, so prepend one to preserve the text's.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            is_disjoint = span["start"] >= max_ends[i]
            return F.when(
                is_disjoint,
                F.concat(slice_text(max_ends[i], span["start"]), replacement(span)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    ends = evaluate_once(spans["end"], lambda values: prefix_scan(values, F.greatest))
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    replaced = evaluate_once(
        utf32_text,
        lambda utf32: evaluate_once(
            ends, lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
