"""Exact substring deduplication: remove passages that also occur in an earlier document.

The suffix array of a whole corpus does not fit on one machine, and arbitrary sharding would miss
duplicates across shards. The data is therefore partitioned so that equal strings share a shard:

1. The anchor (minimizer) of a `length`-byte window is the minimum hash of its substrings of about
   half that length. Equal windows have equal anchors, so a window whose anchor occurs only once
   has no duplicates.
2. The remaining windows are extracted as segments and given a partition key, `route`, based on
   their anchor. A rare anchor uses its locality key, which identifies a region of one document
   containing it and so keeps a copied passage in one segment. A common anchor is itself the key,
   and the windows of a very common anchor are routed individually. In every case, the amount of
   data per key is bounded.
3. Segments are deduplicated, keeping the smallest `doc_id`. Each shard contains whole routes and
   gets a suffix array, in which suffixes with a common prefix of `length` bytes are adjacent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import ragged
from wardline.llm.batches import (
    split_into_slices,
    make_temp_column_name,
    add_computed_columns,
)
from wardline.llm.census import CorpusKeyStats, map_with_key_stats
from wardline.llm.ragged import Ragged
from wardline.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from wardline.operators.skew import salted_join

PART_BYTES = 1 << 18
LOCALITY_BYTES = 1 << 11
RUN_WINDOWS = 64
SHARD_BYTES = 1 << 21

_SPANS_TYPE = "array<struct<start:long,end:long>>"
_SEGMENT_SCHEMA = "doc_id long, source long, start long, size long, route long, digest binary, content binary"


@dataclass(frozen=True)
class RoutingThresholds:
    """Occurrence counts at which an anchor is common or very common. Results are unaffected."""

    common: int = 1 << 10
    very_common: int = 1 << 15


def remove_repeats(
    docs: DataFrame, length: int = 50, routing: RoutingThresholds = RoutingThresholds()
) -> DataFrame:
    """Remove every `length`-byte window of `text` that also occurs under a smaller `doc_id`.

    Matching uses the UTF-8 bytes of the original input and never crosses a document boundary. Adds
    or replaces the columns `removed_spans` (the maximal removed byte ranges, ends exclusive),
    `kept_bytes`, and `kept_text`, in which a partially removed character becomes U+FFFD.

    Null text is treated as empty. Passages repeated only within one document are kept. Every row is
    returned; rows with the same id are not deduplicated against each other, and a row with a null
    id is left unchanged and does not affect other rows. Empty input produces empty output.
    """
    if length < 16:
        raise ValueError("repeats must be at least 16 bytes long")
    segments = map_with_key_stats(
        _split_overlapping_chunks(docs, length),
        "content",
        partial(_compute_anchors_and_locality_keys, length=length),
        partial(_extract_candidate_segments, length=length, routing=routing),
        _SEGMENT_SCHEMA,
    )
    doc_id_col = make_temp_column_name("doc")
    source_col = make_temp_column_name("source")
    spans_col = make_temp_column_name("spans")
    spans = _find_repeated_spans(segments, length).toDF(
        doc_id_col, source_col, spans_col
    )
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(source_col)
    )
    deduplicated = add_computed_columns(
        docs.join(spans, join_condition, "left"),
        ["text", spans_col],
        f"removed_spans {_SPANS_TYPE}, kept_bytes binary",
        _remove_spans,
    )
    kept_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return deduplicated.withColumn("kept_text", kept_text).drop(
        doc_id_col, source_col, spans_col
    )


def _split_overlapping_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one."""
    last_window_start = F.octet_length("text").cast("long") - length
    return (
        docs.where(F.col("doc_id").isNotNull() & (last_window_start >= 0))
        .select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("source"),
            F.col("text").cast("binary").alias("content"),
            F.explode(F.sequence(F.lit(0), last_window_start, F.lit(PART_BYTES))).alias(
                "start"
            ),
        )
        .withColumn(
            "content",
            F.substring("content", F.col("start") + 1, PART_BYTES + length - 1),
        )
        .withColumn("part_hash", F.xxhash64("doc_id", "start"))
    )


def _find_anchor_runs(block: pa.Table, length: int) -> list[np.ndarray]:
    """Return the row, start, window count and anchor of each run of windows sharing an anchor."""
    slice_runs = []
    for row_slice in split_into_slices(block["content"], PART_BYTES // 4):
        data = ragged.from_binary(block["content"][row_slice])
        minimizers = _compute_window_minimizers(data.values, length)
        in_bounds = np.ones(len(data.values), bool)
        in_bounds[np.add.outer(data.bounds[1:], np.arange(1 - length, 0))] = False
        is_run_start = ragged.run_start_mask(minimizers) | ragged.run_start_mask(
            in_bounds[: len(minimizers)]
        )
        runs = ragged.from_start_mask(minimizers, is_run_start)
        is_valid_run = in_bounds[runs.bounds[:-1]]
        starts = runs.bounds[:-1][is_valid_run]
        row = np.searchsorted(data.bounds, starts, "right") - 1
        offsets = starts - data.bounds[row]
        slice_runs.append(
            (
                row_slice.start + row,
                offsets,
                runs.sizes[is_valid_run],
                minimizers[starts],
            )
        )
    row, start, window_counts, anchor = map(np.concatenate, zip(*slice_runs))

    split_counts = -(-window_counts // RUN_WINDOWS)
    run_idx = np.repeat(np.arange(len(split_counts)), split_counts)
    split_offsets = RUN_WINDOWS * ragged.concat_ranges(split_counts)
    window_counts = np.minimum(window_counts[run_idx] - split_offsets, RUN_WINDOWS)
    return [
        row[run_idx],
        start[run_idx] + split_offsets,
        window_counts,
        ragged.mix64(anchor)[run_idx],
    ]


def _compute_window_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    width = 8 * (length // 16)
    mixed = ragged.sliding_uint64_windows(data) * ragged.GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes += mixed[offset : offset + len(hashes)]
        hashes *= ragged.GOLDEN_RATIO_64
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _compute_anchors_and_locality_keys(
    block: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    row, start, _, anchor = _find_anchor_runs(block, length)
    locality_keys = (
        block["part_hash"].to_numpy()[row] * (PART_BYTES // LOCALITY_BYTES)
        + start // LOCALITY_BYTES
    )
    return anchor, locality_keys.astype(np.uint32)


def _extract_candidate_segments(
    block: pa.Table, census: CorpusKeyStats, length: int, routing: RoutingThresholds
) -> pa.Table:
    """Extract segments of windows with repeated anchors. Very common anchors get a null route."""
    *runs, anchor = _find_anchor_runs(block, length)
    count, locality_key = census.of(anchor)
    route = np.where(count < routing.common, locality_key, anchor.view(np.int64))
    row, start, window_counts, route, count = (
        field[count > 1] for field in (*runs, route, count)
    )

    after_gap = ragged.run_start_mask(row) | (
        start != np.roll(start + window_counts, 1)
    )
    segments = ragged.from_start_mask(
        window_counts,
        after_gap | ragged.run_start_mask(route) | (count >= routing.common),
    )
    row, start, route, count = (
        field[segments.bounds[:-1]] for field in (row, start, route, count)
    )
    data = ragged.from_binary(block["content"])
    sizes = segments.reduce(np.add) + length - 1
    content = ragged.gather(data.values, data.bounds[row] + start, sizes)
    return pa.table(
        {
            "doc_id": block["doc_id"].take(row),
            "source": block["source"].take(row),
            "start": block["start"].to_numpy()[row] + start,
            "size": sizes,
            "route": pa.array(route, mask=count >= routing.very_common),
            "digest": content.digests(),
            "content": content.to_binary(),
        }
    )


def _find_repeated_spans(segments: DataFrame, length: int) -> DataFrame:
    """Return the `spans` that also occur in an earlier document, per `doc_id` and `source`."""
    distinct_segments = segments.groupBy("route", "digest", "content").agg(
        F.min("doc_id").alias("first_doc")
    )
    matches = (
        distinct_segments.where("route IS NOT NULL")
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            lambda batches: (
                _search_shard(shard, length) for shard in _iter_shards(batches)
            ),
            f"digest binary, first_doc long, spans {_SPANS_TYPE}",
        )
    )
    if not segments.where("route IS NULL").isEmpty():
        matches = matches.unionByName(
            _search_unrouted_segments(distinct_segments.where("route IS NULL"), length)
        )

    occurrences = segments.select("doc_id", "source", "start", "size", "digest")
    repeated_spans_expr = (
        "IF(doc_id > first_doc, array(named_struct('start', 0L, 'end', size)), spans)"
    )
    absolute_span_expr = (
        "named_struct('start', start + span.start, 'end', start + span.end)"
    )
    return (
        salted_join(
            occurrences, matches, ["digest"], "inner", spread_by=["doc_id", "start"]
        )
        .withColumn("span", F.explode(F.expr(repeated_spans_expr)))
        .groupBy("doc_id", "source")
        .agg(F.collect_list(F.expr(absolute_span_expr)).alias("spans"))
    )


def _search_unrouted_segments(distinct_segments: DataFrame, length: int) -> DataFrame:
    """Find repeated spans in segments with a null route by routing each window separately."""
    starts = F.sequence(F.lit(0), F.octet_length("content").cast("long") - length)
    windows = (
        distinct_segments.withColumn("start", F.explode(starts))
        .withColumn("content", F.substring("content", F.col("start") + 1, length))
        .withColumnsRenamed({"first_doc": "doc_id", "digest": "source"})
        .withColumn("size", F.lit(length).cast("long"))
        .withColumn("route", F.xxhash64("content"))
        .withColumn("digest", F.col("content"))
    )
    repeated_spans = _find_repeated_spans(windows, length).select(
        F.col("source").alias("digest"), "spans"
    )
    return distinct_segments.select("digest", "first_doc").join(
        repeated_spans, "digest", "left"
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield shards of route-sorted rows, split at the first route change after `SHARD_BYTES`."""
    buffer, buffered_bytes, last_route = [], 0, None
    for batch in batches:
        routes = batch["route"].to_numpy()
        lengths = pc.binary_length(batch["content"]).to_numpy()
        lengths_by_route = ragged.from_start_mask(
            lengths, ragged.run_start_mask(routes)
        )
        offset = 0
        for start, size in zip(
            lengths_by_route.bounds.tolist(), lengths_by_route.reduce(np.add).tolist()
        ):
            if buffered_bytes >= SHARD_BYTES and routes[start] != last_route:
                yield pa.Table.from_batches([*buffer, batch[offset:start]])
                buffer, buffered_bytes, offset = [], 0, start
            buffered_bytes += size
        buffer.append(batch[offset:])
        last_route = routes[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_shard(shard: pa.Table, length: int) -> pa.RecordBatch:
    """Find each segment's spans whose windows also occur in a segment of an earlier document."""
    data = ragged.from_binary(shard["content"])
    first_docs = shard["first_doc"].to_numpy()
    suffix_array = build_suffix_array(data.values)
    is_group_start = (compute_permuted_lcp(data.values, suffix_array) < length).take(
        suffix_array
    )

    doc_ranks = np.repeat(
        np.unique(first_docs, return_inverse=True)[1].astype(np.int32), data.sizes
    )
    invalid_starts = np.add.outer(data.bounds[1:], np.arange(1 - length, 0))
    doc_ranks[invalid_starts] = len(first_docs)
    groups = ragged.from_start_mask(doc_ranks.take(suffix_array), is_group_start)
    is_repeated = np.zeros(len(suffix_array), bool)
    is_repeated[
        suffix_array[groups.values > np.repeat(groups.reduce(np.minimum), groups.sizes)]
    ] = True
    is_repeated[invalid_starts] = False

    starts, ends = ragged.runs(is_repeated)
    bounds = np.searchsorted(starts, data.bounds)
    offsets = np.repeat(data.bounds[:-1], np.diff(bounds))
    spans = ragged.to_struct_lists(
        bounds, start=starts - offsets, end=ends + length - 1 - offsets
    )
    columns = [shard["digest"].combine_chunks(), first_docs, spans]
    return pa.record_batch(columns, ["digest", "first_doc", "spans"])


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    """Merge each text's overlapping or adjacent spans and return them with the remaining bytes."""
    data = ragged.from_binary(texts)
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(texts)), span_counts)
    # Sorting starts and ends independently changes their pairing but not the union of the spans.
    starts, ends = (
        np.sort(field.to_numpy() + data.bounds[row])
        for field in spans.flatten().flatten()
    )
    merged = ragged.from_start_mask(
        ends, ragged.run_start_mask(row) | (starts > np.roll(ends, 1))
    )
    first_indices = merged.bounds[:-1]
    row, starts, ends = (
        row[first_indices],
        starts[first_indices],
        merged.reduce(np.maximum),
    )

    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data.values)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    kept_sizes = data.sizes - Ragged(ends - starts, bounds).reduce(np.add)
    offsets = data.bounds[row]
    return [
        ragged.to_struct_lists(bounds, start=starts - offsets, end=ends - offsets),
        ragged.from_sizes(data.values[keep_mask], kept_sizes).to_binary(),
    ]
