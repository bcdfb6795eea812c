"""External-memory suffix sorting for a string collection, built column by column using only sequential I/O.

This is the algorithm of Bauer, Cox and Rosone, with the longest common prefix (LCP) update of Cox, Garofalo,
Rosone and Sciortino. Each iteration inserts one more suffix of every string into the collection's
Burrows-Wheeler transform (BWT), in one pass from the previous iteration's files to new ones. A *bucket* holds
all suffixes that begin with the same symbol. Adjacent suffixes in different buckets have no common prefix, so
a pass keeps just one page of whole buckets in memory and carries only symbol counts between pages.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from roadsignal.llm import arrays

PAGE_ROWS = 1 << 17

_END = 0
_SYMBOLS = np.arange(256, dtype=np.uint8)


class Page(NamedTuple):
    """A block of sorted suffixes, storing each suffix's BWT symbol and its LCP with the previous suffix."""

    symbols: np.ndarray
    common: np.ndarray


@contextmanager
def _task_scratch_dir(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory for one task attempt, so that retries never see each other's files."""
    is_uri = re.match(r"\w+:/", parent)
    base_fs, path = (
        fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", parent))
        if is_uri
        else (fs.LocalFileSystem(), parent)
    )
    task_dir = f"{path}/suffixes-{uuid.uuid4().hex}"
    base_fs.create_dir(task_dir)
    try:
        yield fs.SubTreeFileSystem(task_dir, base_fs)
    finally:
        base_fs.delete_dir(task_dir)


def _file_names(column: int) -> list[str]:
    return [f"{field}-{column}" for field in Page._fields]


@contextmanager
def _open_page_files(
    open_file: Callable[[str], pa.NativeFile], column: int
) -> Iterator[list[pa.NativeFile]]:
    with ExitStack() as stack:
        yield [stack.enter_context(open_file(name)) for name in _file_names(column)]


def _insert_rows(old: Page, new: Page, rows: np.ndarray, is_new: np.ndarray) -> Page:
    page = Page(*(np.empty(len(is_new), values.dtype) for values in old))
    is_old = ~is_new
    for values, old_values, new_values in zip(page, old, new):
        values[is_old], values[rows] = old_values, new_values
    return page


def _extended(
    page: Page, rows: np.ndarray, is_new: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-bucket ranks and LCPs of the suffixes at ``rows`` after prepending their BWT symbols.

    An extended suffix's neighbours come from the nearest rows with the same symbol, so its LCP with each is
    the range minimum up to that row, excluding the prepended symbol. Updates ``cum_counts`` in place.
    """
    order = np.argsort(page.symbols, kind="stable")
    symbols = page.symbols[rows]
    positions = np.empty(len(rows), np.int64)
    positions[np.argsort(symbols, kind="stable")] = np.flatnonzero(is_new.take(order))
    symbol_offsets = np.append(
        np.searchsorted(page.symbols, _SYMBOLS, sorter=order), len(order)
    )
    counts = np.diff(symbol_offsets)
    symbols = symbols.astype(np.intp)
    ranks = positions - symbol_offsets.take(symbols)
    has_prev = ranks > 0
    has_next = ranks + 1 < counts.take(symbols)

    # In descending order, the range between consecutive triples is empty, so reduceat does no extra work.
    triples = (
        np.stack(
            [order.take(positions - has_prev), rows, order.take(positions + has_next)],
            axis=1,
        )[::-1]
        + 1
    )
    min_lcp = np.minimum.reduceat(
        np.append(page.common, page.common[:1]), triples.ravel()
    ).reshape(-1, 3)[::-1]
    ranks += cum_counts.take(symbols)
    cum_counts += counts
    return ranks, np.stack([min_lcp[:, 0] * has_prev, min_lcp[:, 1] * has_next])


class CollectionIndex:
    """A file-backed index with one row per suffix of the strings, sorted with empty suffixes first."""

    def __init__(
        self, strings: pa.Array, max_common: int, folder: fs.FileSystem, page_rows: int
    ):
        data, offsets = arrays.flatten_binary_column(strings)
        self.folder = folder
        self.max_common = max_common
        self.page_rows = page_rows
        self.common_type = np.min_scalar_type(max_common + 1)
        self.row_type = np.min_scalar_type(len(data) + len(strings))
        self.n_columns = int(np.diff(offsets).max(initial=0)) + 1
        self._build(data + np.uint8(1), offsets)

    def pages(self) -> Iterator[Page]:
        with _open_page_files(self.folder.open_input_stream, 0) as source:
            for n_rows in self.page_sizes:
                yield self._read_page(source, n_rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix ``rows`` to byte offsets in the concatenated strings by undoing each iteration's insertions."""
        starts = np.empty(len(rows), np.int64)
        unresolved = np.arange(len(rows))
        for column in range(self.n_columns):
            if not len(unresolved):
                break
            with self.folder.open_input_stream(f"inserted-{column}") as log:
                new_rows, new_starts = np.frombuffer(log.read(), self.row_type).reshape(
                    2, -1
                )
            n_before = np.searchsorted(new_rows, rows)
            is_new = new_rows.take(n_before, mode="clip") == rows
            starts[unresolved[is_new]] = new_starts[n_before[is_new]]
            unresolved = unresolved[~is_new]
            rows = (rows - n_before)[~is_new]
        return starts

    def _read_page(self, source: list[pa.NativeFile], n_rows: int) -> Page:
        fields = zip(source, (np.dtype(np.uint8), self.common_type))
        return Page(
            *(
                np.frombuffer(stream.read_buffer(n_rows * dtype.itemsize), dtype)
                for stream, dtype in fields
            )
        )

    def _build(self, text: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        sizes = np.zeros(256, np.int64)
        symbols = np.zeros(0, np.uint8)
        starts = np.zeros(0, np.int64)
        ranks = np.zeros(0, np.int64)
        lcp = np.zeros((2, 0), self.common_type)
        for name in _file_names(self.n_columns):
            self.folder.open_output_stream(name).close()
        for column in reversed(range(self.n_columns)):
            # Insert a string's empty suffix when the right-to-left sweep reaches the end of that string.
            string_ends = offsets[1:][lengths == column]
            sizes[_END] = len(starts) + len(string_ends)
            order = np.argsort(symbols, kind="stable")
            rows = arrays.lengths_to_offsets(sizes).take(symbols) + ranks
            rows = np.concatenate(
                [np.arange(len(starts), sizes[_END]), rows.take(order)]
            )
            starts = np.concatenate([string_ends, starts.take(order) - 1])
            lcp = np.pad(
                np.minimum(lcp.take(order, axis=1) + 1, self.max_common),
                [(0, 0), (len(string_ends), 0)],
            )
            symbols = (
                text.take(starts - 1)
                if column
                else np.full(len(starts), _END, np.uint8)
            )
            with self.folder.open_output_stream(f"inserted-{column}") as log:
                log.write(
                    np.concatenate(
                        [rows, starts], dtype=self.row_type, casting="unsafe"
                    )
                )
            sizes, ranks, lcp = self._insert(column, sizes, rows, symbols, *lcp)

    def _insert(
        self,
        column: int,
        sizes: np.ndarray,
        rows: np.ndarray,
        symbols: np.ndarray,
        prev_lcp,
        next_lcp,
    ):
        """Run one iteration: merge new ``rows`` and their LCPs with both neighbours, growing the buckets to ``sizes``.

        Returns the next iteration's bucket sizes, and the ranks and LCPs of the suffixes that it will insert.
        """
        bucket_offsets = arrays.lengths_to_offsets(sizes)
        page_ranges = list(arrays.chunk_ranges(sizes, self.page_rows))
        self.page_sizes = [
            bucket_offsets[end] - bucket_offsets[start] for start, end in page_ranges
        ]
        cum_counts = np.zeros_like(sizes)
        ranks = np.empty_like(rows)
        lcp = np.empty((2, len(rows)), self.common_type)
        with (
            _open_page_files(self.folder.open_input_stream, column + 1) as source,
            _open_page_files(self.folder.open_output_stream, column) as target,
        ):
            for (start, end), n_rows in zip(page_ranges, self.page_sizes):
                new = slice(*np.searchsorted(rows, bucket_offsets[[start, end]]))
                indices, is_new = rows[new] - bucket_offsets[start], np.zeros(
                    n_rows, bool
                )
                is_new[indices] = True
                page = _insert_rows(
                    self._read_page(source, n_rows - len(indices)),
                    Page(symbols[new], 0),
                    indices,
                    is_new,
                )
                if len(indices):
                    # An index past the end wraps to the first row, which starts a bucket and is reset to 0.
                    page.common.put(indices + 1, next_lcp[new], mode="wrap")
                    page.common[indices] = prev_lcp[new]
                    page.common.put(
                        bucket_offsets[start:end] - bucket_offsets[start],
                        0,
                        mode="wrap",
                    )
                    ranks[new], lcp[:, new] = _extended(
                        page, indices, is_new, cum_counts
                    )
                else:
                    cum_counts += np.bincount(page.symbols, minlength=256)
                for stream, values in zip(target, page):
                    stream.write(values)
        for name in _file_names(column + 1):
            self.folder.delete_file(name)
        return cum_counts, ranks, lcp


@contextmanager
def sorted_suffixes(
    strings: pa.Array, max_common: int, scratch_dir: str, page_rows: int = PAGE_ROWS
) -> Iterator[CollectionIndex]:
    """Index ``strings`` in a temporary directory under ``scratch_dir`` that is deleted when the context exits.

    Strings must not contain the byte 0xFF, which never occurs in UTF-8: symbols are byte values plus one,
    and 0 is the string terminator. LCP values are capped at ``max_common``.
    """
    with _task_scratch_dir(scratch_dir) as folder:
        yield CollectionIndex(strings, max_common, folder, page_rows)
