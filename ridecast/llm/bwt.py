"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino for string collections. Strings are read as columns from
right to left. Each pass inserts the next longer suffix of every string, adding one symbol per string to the BWT. The
BWT and LCP array are spilled to a file: each pass scans the previous file sequentially and writes a new one, while
computing the insert positions and LCP values for the next pass. A short string is not added until its last column is
reached, which keeps the file small for as long as possible.
"""

from __future__ import annotations

import contextlib
import itertools
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridecast.llm.batches import run_starts
from ridecast.llm.scratch import resolve_filesystem
from ridecast.operators.matrices import gather

_BLOCK_ROWS = 1 << 17
_TERMINATOR = 0


class CollectionIndex(NamedTuple):
    """BWT and LCP arrays: for each suffix in sorted order, its preceding symbol and its LCP with the previous suffix.

    Symbols are numbered from 1 in byte order, and 0 precedes the start of a string. Empty suffixes sort first. Ties
    between equal suffixes, including empty ones, are broken by descending string length and then by input order.
    """

    bwt: np.ndarray
    lcp: np.ndarray

    def suffixes(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array as string IDs and start offsets, by LF-mapping backwards from each string's end."""
        lf_mapping = np.empty(len(self.bwt), np.int32)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(
            len(self.bwt), dtype=np.int32
        )
        string_ids, starts = np.empty((2, len(self.bwt)), np.int32)
        active_ids = _argsort_by_length_desc(lengths)
        rows = np.arange(len(lengths))
        for suffix_length in range(lengths.max() + 1):
            string_ids[rows], starts[rows] = (
                active_ids,
                lengths[active_ids] - suffix_length,
            )
            unfinished = lengths[active_ids] > suffix_length
            active_ids = active_ids[unfinished]
            rows = lf_mapping[rows[unfinished]]
        return string_ids, starts


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one pass, ordered by row, and their LCPs with the previous and next suffixes."""

    string: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_indexes(
    collections: Sequence[tuple[np.ndarray, np.ndarray]],
    lcp_limit: int,
    folder: str,
    block_rows: int = _BLOCK_ROWS,
) -> Iterator[CollectionIndex]:
    """Build an index for each ``(bytes, string offsets)`` collection, capping LCP values at ``lcp_limit``.

    The indexes are concatenated, so each pass writes one file regardless of the number of collections. Files are
    written to a temporary subdirectory of ``folder``, which is deleted afterwards.
    """
    builders = [
        _IndexBuilder(data, offsets, lcp_limit, block_rows)
        for data, offsets in collections
    ]
    with _IndexSpillFile(folder) as spill_file:
        for col_idx in reversed(range(max(builder.columns for builder in builders))):
            with spill_file.rewrite() as (source, sink):
                for builder in builders:
                    if col_idx < builder.columns:
                        builder.insert_column(col_idx, source, sink)
        with spill_file.open() as source:
            yield from (builder.read(source) for builder in builders)


class _IndexBuilder:
    """In-memory state of one collection between passes: its text and the next suffix of each string."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, lcp_limit: int, block_rows: int
    ):
        codes = np.cumsum(np.bincount(data, minlength=256) > 0)
        lengths = np.diff(offsets)
        self._alphabet = int(codes[-1]) + 1
        self._lcp_limit = lcp_limit
        self._block_rows = block_rows
        dtype = np.min_scalar_type(max(self._alphabet, lcp_limit + 1))
        self._text = np.insert(codes.astype(dtype)[data], offsets[:-1], _TERMINATOR)
        self._fronts = (offsets[:-1] + np.arange(len(lengths)))[
            _argsort_by_length_desc(lengths)
        ]
        self._column = _SuffixColumn(
            *np.empty((2, 0), np.int64), *np.empty((2, 0), dtype)
        )
        self._piles = np.zeros(1, np.int64)
        self._ending = np.bincount(lengths)
        self.columns = len(self._ending)

    def insert_column(
        self, col_idx: int, source: pa.NativeFile, sink: pa.NativeFile
    ) -> None:
        column = _add_empty_suffixes(
            self._column, self._piles[0], self._ending[col_idx]
        )
        bucket_ends = self._piles + self._ending[col_idx]
        symbols = self._text[self._fronts[column.string] + col_idx]
        stats = _merge_column(
            source,
            sink,
            column,
            symbols,
            _block_bounds(bucket_ends, self._block_rows),
            self._alphabet,
        )
        self._column, self._piles = _next_column(
            column, symbols, *stats, bucket_ends[0], self._lcp_limit
        )

    def read(self, source: pa.NativeFile) -> CollectionIndex:
        interleaved = np.frombuffer(
            source.read(2 * self._text.nbytes), self._text.dtype.newbyteorder("<")
        )
        return CollectionIndex(*interleaved.reshape(-1, 2).T)


def _argsort_by_length_desc(lengths: np.ndarray) -> np.ndarray:
    return np.argsort(-lengths, kind="stable")


def _add_empty_suffixes(
    column: _SuffixColumn, num_existing: int, num_new: int
) -> _SuffixColumn:
    """Insert the empty suffixes of ``num_new`` strings after those of the ``num_existing`` strings already added."""
    string_ids = num_existing + np.arange(num_new)
    zero_lcps = np.zeros(num_new, column.above.dtype)
    shifted = column._replace(row=column.row + num_new)
    return _SuffixColumn(
        *map(
            np.concatenate, zip((string_ids, string_ids, zero_lcps, zero_lcps), shifted)
        )
    )


def _block_bounds(bucket_ends: np.ndarray, block_rows: int) -> list[int]:
    """Return block boundaries aligned to bucket ends. A bucket holds all suffixes with the same first symbol."""
    bounds = [0]
    for end in bucket_ends.tolist():
        if end - bounds[-1] >= block_rows:
            bounds.append(end)
    return bounds if bounds[-1] == end else [*bounds, end]


def _merge_column(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    column: _SuffixColumn,
    symbols: np.ndarray,
    bounds: list[int],
    alphabet_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a column into the index, one block at a time.

    Returns the updated symbol counts, the rank of each new row (the number of earlier rows with the same symbol),
    and its LCPs with the previous and next rows that have that symbol.
    """
    # Each row is packed into one integer, with the LCP in the high half and the symbol in the low half.
    row_dtype = np.dtype(f"<u{2 * symbols.itemsize}")
    shift = 8 * symbols.itemsize
    new_rows = column.above.astype(row_dtype) << shift | symbols
    next_lcps = column.below.astype(row_dtype) << shift
    total_counts = np.zeros(alphabet_size, np.int64)
    rank = np.empty(len(symbols), np.int64)
    lcps = np.empty((2, len(symbols)), row_dtype)
    splits = np.searchsorted(column.row, bounds).tolist()
    for (start, stop), in_block in zip(
        itertools.pairwise(bounds), map(slice, splits, splits[1:])
    ):
        size = stop - start
        positions = column.row[in_block] - start
        is_existing = np.ones(size, bool)
        is_existing[positions] = False
        # One padding row absorbs the successor's LCP update when the last row of the block is new.
        rows = np.empty(size + 1, row_dtype)
        rows[:size][is_existing] = np.frombuffer(
            source.read((size - len(positions)) * row_dtype.itemsize), row_dtype
        )
        rows[1:][positions] = next_lcps[in_block] | rows[1:][positions].astype(
            symbols.dtype
        )
        rows[positions] = new_rows[in_block]
        sink.write(rows[:size].data)

        counts, block_rank, prev_pos, next_pos = _same_symbol_neighbours(
            rows[:size].astype(symbols.dtype), positions, alphabet_size
        )
        rank[in_block] = block_rank + total_counts.take(symbols[in_block])
        lcps[0, in_block], lcps[1, in_block] = _range_min(
            rows, prev_pos, positions
        ), _range_min(rows, positions, next_pos)
        total_counts += counts
    return total_counts, rank, (lcps >> shift).astype(symbols.dtype)


def _same_symbol_neighbours(
    bwt: np.ndarray, pos: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's symbol counts and each new row's rank, predecessor and successor among rows with its symbol.

    A missing neighbour defaults to the row itself. Neighbours in other blocks are in other buckets, so their LCP is 0.
    """
    # The BWT of repetitive strings consists of runs of the same symbol, so sort runs instead of individual rows.
    bounds = np.append(run_starts(bwt), True).nonzero()[0]
    starts, stops = bounds[:-1], bounds[1:]
    run_symbols = gather(bwt, starts)
    order = run_symbols.argsort(kind="stable")
    symbol_offsets = run_symbols.searchsorted(
        np.arange(alphabet_size + 1, dtype=bwt.dtype), sorter=order
    )
    rows_before = np.zeros(len(bounds), np.int32)
    gather((stops - starts).astype(np.int32), order).cumsum(out=rows_before[1:])
    run_ranks = np.empty_like(order)
    run_ranks[order] = np.arange(len(order))

    run = stops.searchsorted(pos, side="right")
    symbol = bwt[pos].astype(np.intp)
    run_rank = run_ranks[run]
    first_rank = symbol_offsets[symbol]
    prev_run_end = np.where(run_rank > first_rank, stops[order[run_rank - 1]] - 1, pos)
    next_run_start = np.where(
        run_rank + 1 < symbol_offsets[symbol + 1],
        starts[order.take(run_rank + 1, mode="clip")],
        pos,
    )
    prev_pos = np.where(pos > starts[run], pos - 1, prev_run_end)
    next_pos = np.where(pos + 1 < stops[run], pos + 1, next_run_start)
    return (
        np.diff(rows_before[symbol_offsets]),
        rows_before[run_rank] - rows_before[first_rank] + pos - starts[run],
        prev_pos,
        next_pos,
    )


def _range_min(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum packed row in each ``(start, end]`` range, which holds the endpoints' LCP, or 0 if empty."""
    minima = rows[ends] * (starts < ends)
    # List the ranges in reverse order so the gaps between them have descending bounds, which reduceat skips.
    multi_row_ranges = (ends - starts > 1).nonzero()[0][::-1]
    bounds = np.empty(2 * len(multi_row_ranges), np.int64)
    bounds[::2], bounds[1::2] = starts[multi_row_ranges], ends[multi_row_ranges]
    minima[multi_row_ranges] = np.minimum.reduceat(rows[1:], bounds)[::2]
    return minima


def _next_column(
    column: _SuffixColumn,
    symbols: np.ndarray,
    counts: np.ndarray,
    rank: np.ndarray,
    lcps: np.ndarray,
    num_strings: int,
    lcp_limit: int,
) -> tuple[_SuffixColumn, np.ndarray]:
    """Extend each new suffix with its preceding symbol and return the next column and the updated bucket ends."""
    bucket_ends = num_strings + np.cumsum(counts) - counts[_TERMINATOR]
    order = np.argsort(symbols, kind="stable")[
        np.count_nonzero(symbols == _TERMINATOR) :
    ]
    symbols = symbols[order].astype(np.int64)
    rank = rank[order]
    prev_lcps, next_lcps = np.minimum(lcps.take(order, axis=1) + 1, lcp_limit)
    has_prev = rank > 0
    has_next = rank + 1 < counts[symbols]
    return (
        _SuffixColumn(
            column.string[order],
            bucket_ends[symbols - 1] + rank,
            prev_lcps * has_prev,
            next_lcps * has_next,
        ),
        bucket_ends,
    )


class _IndexSpillFile:
    """A spill file that is only read and rewritten sequentially, in a directory private to one task attempt."""

    def __init__(self, folder: str):
        self._store, parent = resolve_filesystem(folder)
        self._folder = posixpath.join(parent, uuid.uuid4().hex)
        self._number = 0

    def __enter__(self) -> _IndexSpillFile:
        self._store.create_dir(self._folder)
        self._store.open_output_stream(self._path(0)).close()
        return self

    def __exit__(self, *_) -> None:
        self._store.delete_dir(self._folder)

    @contextlib.contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        old_path = self._path(self._number)
        new_path = self._path(self._number + 1)
        with self.open() as source, self._store.open_output_stream(new_path) as sink:
            yield source, sink
        self._store.delete_file(old_path)
        self._number += 1

    def open(self) -> pa.NativeFile:
        return self._store.open_input_stream(self._path(self._number))

    def _path(self, pass_number: int) -> str:
        return posixpath.join(self._folder, f"pass-{pass_number}")
