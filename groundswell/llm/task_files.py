"""Shared storage access for tasks, and arrays that spill to it when they exceed a memory budget."""

import bisect
import heapq
import itertools
import uuid
import weakref
from collections import deque
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow.fs


def resolve_uri(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a Spark-style URI, which is not percent-encoded."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(path, safe=":/@") if urlsplit(path).scheme else path
    )


def concat_records(blocks: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is much faster than copying field by field."""
    return np.frombuffer(
        bytearray().join(block.view(np.uint8).data for block in blocks), blocks[0].dtype
    )


class Page:
    """An array stored either in memory or in a spill file."""

    def __init__(self, rows: np.ndarray) -> None:
        self.dtype, self.length = rows.dtype, len(rows)
        self.content: bytes | tuple[_SpillFile, int] = rows.tobytes()

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return a range of rows (all by default) as a read-only array."""
        count = (self.length if stop is None else stop) - start
        start_byte = start * self.dtype.itemsize
        if isinstance(self.content, bytes):
            return np.frombuffer(self.content, self.dtype, count, start_byte)
        file, offset = self.content
        with file.system.open_input_file(file.path) as source:
            return np.frombuffer(
                source.read_at(count * self.dtype.itemsize, offset + start_byte),
                self.dtype,
            )


class _SpillFile:
    """A task-private spill file, deleted once its last page is garbage collected."""

    def __init__(self, folder: str, contents: list[bytes]) -> None:
        self.system, self.path = resolve_uri(f"{folder}/{uuid.uuid4().hex}")
        with self.system.open_output_stream(self.path, buffer_size=1 << 20) as target:
            target.writelines(contents)
        weakref.finalize(self, self.system.delete_file, self.path)


class Spool:
    """Buffers pages in memory and spills them all to one new file when the budget is exceeded."""

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self._folder, self._budget = folder, memory_bytes
        self._resident: weakref.WeakSet[Page] = weakref.WeakSet()
        self._held_at_most = self.spilled_bytes = 0
        # Processing a block of this many rows needs extra memory roughly equal to the budget.
        self.block_rows = max(memory_bytes // 512, 4)

    def put(self, rows: np.ndarray) -> Page:
        """Store a copy of the rows for as long as the returned page is referenced."""
        page = Page(rows)
        self._resident.add(page)
        self._held_at_most += rows.nbytes
        if self._held_at_most > self._budget:
            self._held_at_most = sum(
                len(resident.content) for resident in self._resident
            )
            if self._held_at_most > 0.9 * self._budget:
                self._spill()
        return page

    def _spill(self) -> None:
        pages = list(self._resident)
        contents = [page.content for page in pages]
        file = _SpillFile(self._folder, contents)
        for page, offset in zip(
            pages, itertools.accumulate(map(len, contents), initial=0)
        ):
            page.content = file, offset
        self._resident.clear()
        self.spilled_bytes += self._held_at_most
        self._held_at_most = 0


class PagedArray:
    """An append-only array stored in spillable pages."""

    def __init__(self, spool: Spool, dtype: np.dtype) -> None:
        self.dtype, self.offsets = np.dtype(dtype), [0]
        self._spool, self._pages = spool, []

    def __len__(self) -> int:
        return self.offsets[-1]

    def append(self, rows: np.ndarray) -> None:
        """Append the rows as a new page."""
        self._pages.append(self._spool.put(rows.astype(self.dtype, copy=False)))
        self.offsets.append(len(self) + len(rows))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return a range of rows, zero-padded where it is out of bounds."""
        rows = np.zeros(stop - start, self.dtype)
        for page_index in range(
            max(bisect.bisect(self.offsets, start) - 1, 0),
            bisect.bisect_left(self.offsets, stop),
        ):
            if page_index < len(self._pages):
                page_start = self.offsets[page_index]
                first = max(start, page_start)
                end = min(stop, self.offsets[page_index + 1])
                rows[first - start : end - start] = self._pages[page_index].read(
                    first - page_start, end - page_start
                )
        return rows

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` rows from each start offset, using one read for all windows that start in the same page."""
        windows = np.empty(len(starts), f"V{width * self.dtype.itemsize}")
        for _, indices in group_indices_by_key(
            np.searchsorted(self.offsets, starts, side="right")
        ):
            starts_in_page = starts[indices]
            first = int(starts_in_page.min())
            last = int(starts_in_page.max())
            rows = self.read(first, last + width)
            sliding_view = np.ndarray(
                last - first + 1, windows.dtype, rows, strides=rows.strides
            )
            windows[indices] = sliding_view[starts_in_page - first]
        return windows.view(self.dtype).reshape(-1, width)


class PriorityQueue:
    """A spillable bucket queue. Records are popped lowest priority first, and in FIFO order within a priority."""

    def __init__(self, spool: Spool) -> None:
        self._spool = spool
        self._buckets: dict[int, deque[Page]] = {}
        self._priorities: list[int] = []

    def push(self, priority: int, rows: np.ndarray) -> None:
        """Add records that share one priority."""
        if priority not in self._buckets:
            self._buckets[priority] = deque()
            heapq.heappush(self._priorities, priority)
        self._buckets[priority].append(self._spool.put(rows))

    def push_each(self, priorities: np.ndarray, rows: np.ndarray) -> None:
        """Add records that each have their own priority."""
        for priority, indices in group_indices_by_key(priorities):
            self.push(priority, rows.take(indices))

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop blocks of equal-priority records until the queue is empty. A bucket that fits in one block is never split."""
        while self._priorities:
            priority = self._priorities[0]
            parts = []
            n_rows = 0
            bucket = self._buckets[priority]
            while bucket and n_rows < self._spool.block_rows:
                parts.append(bucket.popleft().read())
                n_rows += len(parts[-1])
            if not bucket:
                del self._buckets[heapq.heappop(self._priorities)]
            yield priority, concat_records(parts)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key in ascending order, with the indices where it occurs."""
    if len(keys):
        shifted_keys = keys - keys.min()
        order = shifted_keys.astype(np.min_scalar_type(shifted_keys.max())).argsort(
            kind="stable"
        )
        sorted_keys = keys[order]
        boundaries = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
        for start, stop in itertools.pairwise([0, *boundaries.tolist(), len(keys)]):
            yield int(sorted_keys[start]), order[start:stop]
