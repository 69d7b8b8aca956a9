"""External-memory induced suffix sorting, based on Bingmann, Fischer and Osipov (ALENEX 2013).

A suffix is *S-type* (``rises``) if it is smaller than the next one and *L-type* otherwise. An *LMS* suffix
is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, one ascending pass through a
priority queue sorts all L-type suffixes: each dequeued suffix enqueues its predecessor, keyed by its first
symbol. One descending pass does the same for the S-type suffixes. The LMS suffixes are sorted by naming
the LMS substrings and recursing on the reduced text of those names, which is at most half as long.

Each suffix is stored as a tuple with its preceding symbols and its longest common prefix (LCP) with its
neighbour. The LCP of two suffixes pushed to the same bucket is one more than the minimum LCP between the
suffixes that induced them. Texts and queues are stored in a spool, and random access to the text is only
needed for substrings longer than a tuple's cached symbols, so memory use does not grow with the text.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from groundswell.llm.task_files import (
    PriorityQueue,
    Spool,
    PagedArray,
    group_indices_by_key,
    concat_records,
)

# Number of symbols compared at a time when extending the LCP of two suffixes.
_COMPARE_BYTES = 8

Blocks = Iterator[np.ndarray]


def sort_suffixes(text: PagedArray, depth: int, spool: Spool) -> Blocks:
    """Return all suffixes of a byte text in blocks, sorted descending by their first ``depth`` bytes.

    Each record has a ``position`` and an ``lcp``: its LCP with the previous record, capped at ``depth``.
    """
    return _Level(text, np.arange(257), depth, spool).suffixes()


class _Level:
    """One recursion level of the suffix sort.

    ``boundaries`` partition the alphabet into buckets. Each bucket is either a single symbol or a range
    of symbols whose total frequency is less than the number of rows in a block.
    """

    def __init__(
        self, text: PagedArray, boundaries: np.ndarray, depth: int, spool: Spool
    ) -> None:
        self.text = text
        self.fences = boundaries
        self.depth = depth
        self.spool = spool
        count_type = np.min_scalar_type(depth)
        symbol_type = text.dtype
        # Sized so that a typical tuple is 16 or 32 bytes, which is fastest to copy.
        self._n_carried = {1: 6, 2: 10}.get(symbol_type.itemsize, 4)
        fields = [
            (
                "carried",
                f"V{self._n_carried * symbol_type.itemsize}",
            ),  # cached symbols before `previous`
            ("previous", symbol_type),
            ("symbol", symbol_type),
            ("position", np.int32 if len(text) < 2**30 else np.int64),
            ("lcp", count_type),
            ("run", count_type),  # run length of the first symbol
            ("unread", np.int8),  # number of cached symbols not yet consumed
            ("rises", bool),
        ]
        self.tuple_type = np.dtype(fields, align=True)

    def suffixes(self) -> Blocks:
        if not len(self.text):
            return iter(())
        lms = self._valleys()
        needs_recursion = len(lms) > 1 and self.depth > 1
        return self._induce(
            self._in_suffix_order(lms) if needs_recursion else self._as_equals(lms),
            exact=True,
        )

    def tuples(
        self, positions: np.ndarray, run_lengths: np.ndarray | int, rises: bool
    ) -> np.ndarray:
        """Build tuples for the suffixes at the given positions."""
        # The first three fields map directly onto a window of the text. The others overwrite the rest of the window.
        width = self.tuple_type.itemsize // self.text.dtype.itemsize
        rows = (
            self.text.windows(positions - self._n_carried - 1, width)
            .view(self.tuple_type)
            .ravel()
        )
        rows["position"], rows["lcp"], rows["run"] = positions, 0, run_lengths
        rows["unread"], rows["rises"] = self._n_carried, rises
        return rows

    def step_back(self, rows: np.ndarray, rises: bool) -> np.ndarray:
        """Update tuples in place to represent the suffixes that start one symbol earlier."""
        symbols = rows["previous"].copy()
        unread = rows["unread"] - 1
        rows["run"] = (
            np.minimum(rows["run"].copy(), self.depth - 1) * (symbols == rows["symbol"])
            + 1
        )
        rows["position"] -= 1
        rows["symbol"], rows["unread"], rows["rises"] = symbols, unread, rises
        symbol_view = rows.view(self.text.dtype)
        rows["previous"] = symbol_view.take(
            np.arange(0, len(symbol_view), len(symbol_view) // len(rows)) + unread
        )
        exhausted = np.flatnonzero(unread < 0)
        if len(exhausted):
            rows.put(
                exhausted,
                self.tuples(rows["position"][exhausted], rows["run"][exhausted], rises),
            )
        return rows

    def _induce(self, lms_blocks: Blocks, exact: bool) -> Blocks:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        ascending_pass = _InductionPass(self, descends=False, exact=exact)
        l_type_blocks = []
        for block in lms_blocks:
            ascending_pass.add(block)
        # The empty suffix sorts first and induces the last suffix of the text.
        ascending_pass.add(self.tuples(np.array([len(self.text) - 1]), 1, rises=False))
        for block, next_lcp in _with_next_lcp(ascending_pass.run()):
            # A symbol's last L-type suffix is followed by a boundary, where the next pass recomputes the LCP.
            block["lcp"], reversed_indices = (
                next_lcp,
                np.flatnonzero(~block["rises"])[::-1],
            )
            l_type_blocks.append(self.spool.put(block.take(reversed_indices)))

        descending_pass = _InductionPass(self, descends=True, exact=exact)
        while l_type_blocks:
            descending_pass.add(l_type_blocks.pop().read())
        return descending_pass.run()

    def _valleys(self) -> PagedArray:
        """Return the ``position`` and ``run`` of each LMS suffix, in text order."""
        lms = PagedArray(
            self.spool, [("position", np.int64), ("run", self.tuple_type["run"])]
        )
        run_ends = np.array([-1])
        is_s_type = np.array([True])
        for start in range(0, len(self.text), 2 * self.spool.block_rows):
            symbols = self.text.read(
                start, min(start + 2 * self.spool.block_rows + 1, len(self.text))
            )
            changes = np.flatnonzero(symbols[:-1] != symbols[1:])
            run_ends = np.append(run_ends[-1], start + changes)
            is_s_type = np.append(is_s_type[-1], (symbols[:-1] < symbols[1:])[changes])
            transitions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])
            run_lengths = np.minimum(
                run_ends[transitions + 1] - run_ends[transitions], self.depth
            )
            lms.append(
                np.rec.fromarrays([run_ends[transitions] + 1, run_lengths], lms.dtype)
            )
        return lms

    def _as_equals(self, lms: PagedArray) -> Blocks:
        """Yield the LMS suffixes, treating those with the same first symbol as equal."""
        for start, stop in zip(lms.offsets, lms.offsets[1:]):
            page = lms.read(start, stop)
            block = self.tuples(page["position"], page["run"], rises=True)
            block["lcp"] = self.depth
            yield block

    def _reduced(self, lms: PagedArray) -> "_Level":
        """Build the reduced text, naming each LMS substring by the highest rank among equal substrings."""
        boundaries = {0, len(lms)}
        name_type = np.min_scalar_type(len(lms))

        def assign_names() -> Blocks:
            n_remaining = len(lms)
            name = len(lms)
            is_new = True
            for block in self._induce(self._as_equals(lms), exact=False):
                lms_indices = np.flatnonzero(
                    block["rises"] & (block["previous"] > block["symbol"])
                )
                group_ids = np.cumsum(block["lcp"] < self.depth) + is_new
                is_new = group_ids[-1] > (
                    group_ids[lms_indices[-1]] if len(lms_indices) else 0
                )
                if len(lms_indices):
                    ranks = np.arange(
                        n_remaining - 1, n_remaining - 1 - len(lms_indices), -1
                    )
                    names = np.minimum.accumulate(
                        np.where(
                            np.diff(group_ids[lms_indices], prepend=0), ranks, name
                        )
                    )
                    n_remaining, name = ranks[-1], names[-1]
                    splitters = names[
                        ranks[0] % self.spool.block_rows :: self.spool.block_rows
                    ]
                    boundaries.update(splitters.tolist(), (splitters + 1).tolist())
                    yield _to_records(
                        key=block["position"][lms_indices], name=names.astype(name_type)
                    )

        text = PagedArray(self.spool, name_type)
        for block in self._sorted_by_key(assign_names(), spacing=2):
            text.append(block["name"])
        # Each name represents at least two symbols, so half the depth is enough.
        return _Level(
            text, np.array(sorted(boundaries)), (self.depth + 1) // 2, self.spool
        )

    def _in_suffix_order(self, lms: PagedArray) -> Blocks:
        """Yield the LMS suffixes in ascending order, with LCP lengths converted from names to symbols."""

        def assign_ranks() -> Blocks:
            n_remaining = len(lms)
            for block, next_lcp in _with_next_lcp(self._reduced(lms).suffixes()):
                n_remaining -= len(block)
                ranks = np.arange(
                    n_remaining, n_remaining + len(block), dtype=block["position"].dtype
                )[::-1]
                yield _to_records(
                    key=block["position"],
                    rank=ranks,
                    below=next_lcp,
                    above=block["lcp"],
                )

        def attach_mismatch_windows() -> Blocks:
            """Scan in text order, attaching the symbols where each LMS suffix diverges from its two neighbours."""
            for block in self._sorted_by_key(assign_ranks()):
                first = int(block["key"][0])
                lookahead = lms.read(
                    first, min(first + len(block) + self.depth, len(lms))
                )
                positions, idx = np.append(
                    lookahead["position"], len(self.text)
                ), np.arange(len(block))
                rows = self.tuples(positions[idx], lookahead["run"][idx], rises=True)
                below, above = (
                    np.minimum(
                        positions[idx + block[side]], positions[idx] + self.depth
                    )
                    for side in ("below", "above")
                )
                rows["lcp"] = below - positions[idx]
                below, above = (
                    _as_void_rows(self.text.windows(starts, _COMPARE_BYTES))
                    for starts in (below, above)
                )
                yield _to_records(
                    key=block["rank"],
                    suffix=_as_void_rows(rows),
                    below=below,
                    above=above,
                )

        last_row = None
        for block in self._sorted_by_key(attach_mismatch_windows()):
            block, last_row = (
                concat_records([block[:1] if last_row is None else last_row, block]),
                block[-1:],
            )
            rows = block["suffix"].copy().view(self.tuple_type)
            left, right = (
                side[:, None].view(self.text.dtype)
                for side in (block["above"][:-1], block["below"][1:])
            )
            rows["lcp"][1:] = self._extended(
                rows["lcp"][1:], rows["position"], left, right
            )
            yield rows[1:]

    def _extended(
        self,
        min_lcp: np.ndarray,
        positions: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Extend the LCPs of adjacent suffixes that continue with ``left`` and ``right`` after ``min_lcp`` symbols."""
        limits = np.minimum(
            len(self.text) - np.maximum(positions[:-1], positions[1:]), self.depth
        )
        lengths, pending = min_lcp.astype(np.int64), np.arange(len(min_lcp))
        while len(pending):
            n_matched = np.column_stack(
                [left != right, np.ones(len(left), bool)]
            ).argmax(axis=1)
            lengths[pending] += n_matched
            pending = pending[
                (n_matched == _COMPARE_BYTES) & (lengths[pending] < limits[pending])
            ]
            starts = (positions[pending + side] + lengths[pending] for side in (0, 1))
            left, right = (self.text.windows(side, _COMPARE_BYTES) for side in starts)
        return np.minimum(lengths, limits)

    def _sorted_by_key(self, blocks: Blocks, spacing: int = 1) -> Blocks:
        """Bucket sort records whose keys are at least ``spacing`` apart."""
        queue = PriorityQueue(self.spool)
        bucket_width = spacing * self.spool.block_rows
        for block in blocks:
            queue.push_each(block["key"] // bucket_width, block)
        for bucket, block in queue.drain():
            slots = np.full(bucket_width, -1, np.int32)
            slots[block["key"] - bucket * bucket_width] = np.arange(
                len(block), dtype=np.int32
            )
            yield block.take(slots.compress(slots >= 0))


class _InductionPass:
    """One pass through a priority queue, in which each dequeued suffix induces its predecessor.

    The ascending pass induces L-type suffixes and the descending pass induces S-type suffixes. Suffixes of
    the other type are *seeds*: they arrive sorted and follow the induced suffixes with the same first symbol.
    """

    def __init__(self, level: _Level, descends: bool, exact: bool) -> None:
        self._level = level
        self._descends = descends
        self._exact = exact
        self._queue = PriorityQueue(level.spool)
        self._sign = -1 if descends else 1
        self._is_single = np.diff(level.fences) == 1
        # Per-bucket upper bound on the LCP between the last tuple pushed and the next one.
        self._since_push = np.ones(len(self._is_single), level.tuple_type["lcp"])
        self._last_met = np.zeros(0, level.tuple_type)

    def add(self, rows: np.ndarray) -> None:
        """Enqueue input tuples, which must all have the same suffix type."""
        if len(rows):
            buckets = self._buckets(rows["symbol"])
            are_seeds = rows["rises"][0] != self._descends
            for bucket, indices in group_indices_by_key(buckets):
                priority_offset = bool(are_seeds and self._is_single[bucket])
                self._queue.push(
                    2 * self._sign * bucket + priority_offset, rows.take(indices)
                )

    def run(self) -> Blocks:
        """Yield the seeds and all induced suffixes in this pass's sort order."""
        for priority, block in self._queue.drain():
            bucket = self._sign * (priority // 2)
            if self._is_single[bucket]:
                self._mark_borders(block)
                should_induce = self._induces(block)
            else:
                block = self._complete_range(block, bucket)
                should_induce = self._induces(block) & ~self._stays_in(bucket, block)
            self._push_predecessors(block, np.flatnonzero(should_induce))
            self._last_met = block.take([-1])
            yield block

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        return (
            symbols
            if self._is_single.all()
            else self._level.fences.searchsorted(symbols, side="right") - 1
        )

    def _induces(self, rows: np.ndarray) -> np.ndarray:
        previous = rows["previous"].copy()
        symbols = rows["symbol"].copy()
        sorts_later = previous < symbols if self._descends else previous > symbols
        return (
            sorts_later | (previous == symbols) & (rows["rises"] == self._descends)
        ) & (rows["position"] > 0)

    def _stays_in(self, bucket: int, rows: np.ndarray) -> np.ndarray:
        previous, (low, high) = (
            rows["previous"].copy(),
            self._level.fences[bucket : bucket + 2].tolist(),
        )
        return (previous >= low) & (previous < high)

    def _mark_borders(self, block: np.ndarray) -> None:
        """Set the LCP at each boundary where the first symbol or the suffix type changes."""
        symbols = block["symbol"].copy()
        is_s_type = block["rises"].copy()
        boundaries = (
            np.flatnonzero(
                (symbols[1:] != symbols[:-1]) | (is_s_type[1:] != is_s_type[:-1])
            )
            + 1
        )
        prev_rows = block.take(boundaries - 1)
        last_row = self._last_met
        if not len(last_row):
            block["lcp"][0] = 0
        elif (last_row["symbol"][0], last_row["rises"][0]) != (
            symbols[0],
            is_s_type[0],
        ):
            boundaries = np.append(0, boundaries)
            prev_rows = concat_records([last_row, prev_rows])
        use_run_length = (prev_rows["symbol"] == symbols[boundaries]) & self._exact
        block["lcp"][boundaries] = (
            np.minimum(prev_rows["run"], block["run"][boundaries]) * use_run_length
        )

    def _push_predecessors(self, block: np.ndarray, sources: np.ndarray) -> None:
        depth = self._level.depth
        lcp_plus_one = np.full(len(block) + 1, depth, self._since_push.dtype)
        lcp_plus_one[:-1] = np.minimum(block["lcp"], depth - 1) + 1
        prev_bounds, self._since_push = self._since_push, np.minimum(
            self._since_push, lcp_plus_one.min()
        )
        if not len(sources):
            return
        buckets, groups = map(
            list, zip(*group_indices_by_key(self._buckets(block["previous"][sources])))
        )
        sources = sources[np.concatenate(groups)]
        ends = np.cumsum(list(map(len, groups)))
        offsets = np.append(0, ends[:-1])

        # Query one range ending at each source, plus one after each bucket's last source.
        starts = np.concatenate([[0], sources[:-1] + 1, sources[ends - 1] + 1])
        starts[offsets] = 0
        minima = _range_minima(
            lcp_plus_one,
            starts,
            np.append(sources + 1, np.full(len(ends), len(lcp_plus_one))),
        )
        minima[offsets] = np.minimum(minima[offsets], prev_bounds[buckets])
        self._since_push[buckets] = minima[len(sources) :]

        predecessors = self._level.step_back(block.take(sources), self._descends)
        predecessors["lcp"] = minima[: len(sources)]
        for bucket, start, end in zip(buckets, offsets.tolist(), ends.tolist()):
            self._queue.push(2 * self._sign * bucket, predecessors[start:end])

    def _complete_range(self, queued: np.ndarray, bucket: int) -> np.ndarray:
        """Sort a multi-symbol bucket, including the suffixes induced within it."""
        frontiers, parents, n_rows = [queued], [np.arange(len(queued))], len(queued)
        while len(
            sources := np.flatnonzero(
                self._induces(frontiers[-1]) & self._stays_in(bucket, frontiers[-1])
            )
        ):
            parents.append(n_rows - len(frontiers[-1]) + sources)
            frontiers.append(
                self._level.step_back(frontiers[-1].take(sources), self._descends)
            )
            n_rows += len(sources)
        rows, parents = concat_records(frontiers), np.concatenate(parents)

        # Order within each symbol: suffixes pushed from earlier buckets, then those induced here, then seeds.
        priorities = np.where(
            rows["rises"] != self._descends, 2, np.arange(n_rows) >= len(queued)
        )
        keys = (
            3
            * self._sign
            * (rows["symbol"].astype(np.int64) - self._level.fences[bucket])
            + priorities
        )
        ranks = _rank_by_key_and_parent(keys, parents, len(queued))
        order = np.empty(n_rows, np.int64)
        order[ranks] = np.arange(n_rows)
        block, keys = rows.take(order), keys[order]

        ties = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        pushed, induced = (
            ties[priorities[order[ties]] == priority] for priority in (0, 1)
        )
        block["lcp"][pushed] = _range_minima(
            queued["lcp"], order[pushed - 1] + 1, order[pushed] + 1
        )
        block["lcp"][ranks[len(queued) :]] = 1
        block["lcp"][induced] = self._level.depth
        self._mark_borders(block)

        # The LCPs of suffixes induced here depend on each other, so iterate down from the upper bound to a fixed point.
        lcp = block["lcp"].copy()
        parent_ranges = [ranks[parents[order[induced + side]]] + 1 for side in (-1, 0)]
        while len(induced):
            updated_lcp = (
                np.minimum(_range_minima(lcp, *parent_ranges), self._level.depth - 1)
                + 1
            )
            if (updated_lcp == lcp[induced]).all():
                break
            lcp[induced] = updated_lcp
        block["lcp"] = lcp
        return block


def _rank_by_key_and_parent(
    keys: np.ndarray, parents: np.ndarray, n_roots: int
) -> np.ndarray:
    """Rank rows by key, breaking ties by input order for the first ``n_roots`` rows and by parent rank otherwise."""
    n_rows = len(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[np.sort(keys * n_rows + np.arange(n_rows)) % n_rows] = np.arange(n_rows)
    free_ranks = np.sort(ranks[n_roots:])
    tied = np.arange(n_roots, n_rows)
    sort_keys = keys[n_roots:]
    ancestors = parents.copy()
    while len(tied):
        # Pointer doubling: tied rows share their lowest rank, then compare ancestors twice as far back.
        order = sort_keys.argsort()
        tied = tied[order]
        is_boundary = np.concatenate([[True], np.diff(sort_keys[order]) != 0, [True]])
        ranks[tied] = np.maximum.accumulate(free_ranks * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        free_ranks = free_ranks[still_tied]
        sort_keys = ranks[tied] * n_rows + ranks[ancestors[tied]]
        ancestors[tied] = ancestors[ancestors[tied]]
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. All ranges must be non-empty."""
    levels = (
        (stops - starts).astype(np.float64).view(np.int64) >> 52
    ) - 1023  # floor(log2(length))
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _with_next_lcp(
    blocks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each non-empty block along with the LCP between each of its rows and the next row."""
    blocks = (block for block in blocks if len(block))
    block = next(blocks, None)
    while block is not None:
        next_block = next(blocks, None)
        next_lcp = np.roll(block["lcp"], -1)
        next_lcp[-1] = 0 if next_block is None else next_block["lcp"][0]
        yield block, next_lcp
        block = next_block


def _to_records(**columns: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(list(columns.values()), names=list(columns)).view(
        np.ndarray
    )


def _as_void_rows(rows: np.ndarray) -> np.ndarray:
    """View each row as a single void scalar so that it is copied whole rather than field by field."""
    return rows.view(f"V{rows.nbytes // len(rows)}").ravel()
