"""Find fuzzy matches of known items in texts by embedding edit distance into Hamming distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky 2016) is a random walk over a string: each step emits the current
symbol, then advances or stays based on a random bit that depends on the step and that symbol. Two walks misaligned by
an edit quickly realign, so similar strings have embeddings that agree at most positions. Each locality-sensitive
hashing (LSH) table is keyed on a few sampled positions, and using several embeddings with several tables each makes
false negatives unlikely (Zhang and Zhang 2017).

Items are grouped into size classes. Each class splits the texts into short sliding windows, with enough overlap that a
match of its shortest item contains several windows. Items are indexed at every offset, so a match can start anywhere.
Item-sized substrings that contain a colliding window are then verified by exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chainmart.llm.corpus import expand_counts
from chainmart.llm.edits import EDIT_STRATEGIES

_TABLES_PER_EMBEDDING = 8
_SAMPLES_PER_KEY = 10
_USABLE_STEP_FRACTION = 0.75
_NUM_TRIALS = 1000
_MAX_WIDTH = 20
_MIN_WINDOWS = 3
_BAND_GROWTH = 1.5
_MAX_TRIAL_BYTES = 256
_WINDOW_BATCH_SIZE = 1 << 17
_PREFILTER_PRIME = 1_048_573
_CHUNK_BYTES = 64
_CHUNK_BATCH_SIZE = 1 << 13
_BYTES_PER_TOLL = 4


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching.

    A match may have up to `edit_percent` edits per 100 bytes of the item, and `recall` is the target recall for matches
    at that limit. Items shorter than `min_bytes` never match, because they are likely to occur by chance.
    """

    edit_percent: int = 20
    recall: float = 0.95
    min_bytes: int = 12
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent <= 20
            and 0 < self.recall <= 0.99
            and self.min_bytes > 0
        ):
            raise ValueError(
                "edit_percent must lie from 0 to 20, recall above 0 up to 0.99, and min_bytes above 0."
            )

    def edits(self, item: bytes) -> int:
        return len(item) * self.edit_percent // 100


class CgkEmbedding:
    """A random CGK embedding for windows of `width` bytes, with the positions sampled by each of its LSH tables."""

    def __init__(self, width: int, rng: np.random.Generator):
        steps = 2 * width
        # Adjacent steps often emit the same symbol and the last steps the zero terminator, which gives low-entropy keys.
        usable_steps = max(
            int(steps * _USABLE_STEP_FRACTION), min(steps, _SAMPLES_PER_KEY)
        )
        spacing = np.arange(min(steps, _SAMPLES_PER_KEY)) * (
            usable_steps >= 2 * _SAMPLES_PER_KEY
        )
        samples = [
            rng.permutation(usable_steps - spacing[-1])[: len(spacing)]
            for _ in range(_TABLES_PER_EMBEDDING)
        ]
        self._sampled = (np.sort(samples) + spacing).T.reshape(
            2, -1, _TABLES_PER_EMBEDDING
        )
        self._coins = rng.integers(0, 256, self._sampled.max() + 1, np.uint8)
        self._weights = (
            rng.integers(0, 2**32, self._sampled.shape, np.uint32).astype(np.uint16) | 1
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed zero-terminated windows as a (steps, windows) array. The walk never advances past the terminator."""
        symbols = windows.ravel()
        positions = np.arange(0, windows.size, windows.shape[1])
        output = np.empty((len(self._coins), len(windows)), np.uint8)
        for multiplier, emitted in zip(self._coins, output):
            symbols.take(positions, out=emitted, mode="wrap")
            positions += emitted * multiplier > 127
        return output

    def keys(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the high and low 16 bits of the LSH keys as two (tables, windows) arrays."""
        low, high = np.einsum(
            "hstw,hst->htw", self.embed(windows)[self._sampled], self._weights
        )
        high += low
        return high, low


class _LshTables:
    """LSH tables for one embedding, mapping the keys of `windows` to their distinct chunk ids in `pieces`.

    Most lookups miss, so two prefilters run before the binary search. The first stores, per table and high half of a
    key, the bits that are not set in any low half. The second stores the full keys modulo a prime.
    """

    def __init__(
        self, embedding: CgkEmbedding, windows: np.ndarray, pieces: np.ndarray
    ):
        high, low = embedding.keys(windows)
        entries = _sorted_unique(
            (high.astype(np.uint64) << 16 | low) << 32 | pieces.astype(np.uint64)
        )
        keys = (entries >> np.uint64(32)).astype(np.uint32)
        self._walk = embedding
        self._keys = keys
        self._pieces = entries.astype(np.min_scalar_type(pieces.max()))
        self._unseen = np.full((len(high), 1 << 16), 0xFFFF, np.uint16)
        self._remainders = np.zeros(_PREFILTER_PRIME, bool)
        for unset_bits, slots, bits in zip(self._unseen, high, low):
            np.bitwise_and.at(unset_bits, slots, ~bits)
        self._remainders[keys % _PREFILTER_PRIME] = True

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window index, chunk id) pairs that share an LSH key, as two arrays."""
        high, low = self._walk.keys(windows)
        tables = zip(self._unseen, high, low)
        probes = np.flatnonzero(
            [
                (unset_bits.take(slots, mode="wrap") & bits) == 0
                for unset_bits, slots, bits in tables
            ]
        )
        keys = high.take(probes).astype(np.int64) << 16 | low.take(probes)
        # Sort the keys so consecutive binary searches take similar paths, which helps caching and branch prediction.
        sorted_probes = np.sort(
            (keys << 31 | probes).compress(
                self._remainders.take(keys % _PREFILTER_PRIME)
            )
        )
        keys = (sorted_probes >> 31).astype(np.uint32)
        probes = sorted_probes & (2**31 - 1)
        bucket_starts = self._keys.searchsorted(keys)
        present = np.flatnonzero(self._keys.take(bucket_starts, mode="clip") == keys)
        probes = probes[present]
        bucket_starts = bucket_starts[present]
        hits, offsets = expand_counts(
            self._keys.searchsorted(keys[present], "right") - bucket_starts
        )
        return probes[hits] % len(windows), self._pieces[bucket_starts[hits] + offsets]


class _SizeClass:
    """An index of items that share a window width, with enough embeddings to reach the target recall.

    Longer items have more windows and need fewer embeddings. Recall is therefore measured per band of similar-length
    items, and a band is excluded from further embeddings once it reaches the target for every edit strategy.

    The LSH tables are hundreds of times larger than the items but cheap to build. Only the items and the selected
    embeddings are pickled, and the tables are rebuilt on deserialization.
    """

    def __init__(self, items: Sequence[bytes], width: int, tolerance: MatchTolerance):
        self.items = items
        self.width = width
        self.pieces = _ItemChunks(items)
        self.walks = []
        n_offsets = len(items[0]) - tolerance.edits(items[0]) - width + 1
        self.stride = min(max(n_offsets // _MIN_WINDOWS, 1), width)
        self._edit_percent = tolerance.edit_percent
        rng = np.random.default_rng([tolerance.seed, width])
        self._chosen, build_tables = [], self._table_filler()

        pending_bands = [
            _RecallTrials(self, item_ids, tolerance, rng)
            for item_ids in _group_by_length(items)
        ]
        while pending_bands:
            self._chosen.append(
                (CgkEmbedding(width, rng), [band.members for band in pending_bands])
            )
            self.walks.append(build_tables(*self._chosen[-1]))
            pending_bands = [
                band
                for band in pending_bands
                if not band.satisfied_after(self.walks[-1])
            ]

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("pieces", "walks")
        }

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, pieces=_ItemChunks(state["items"]))
        build_tables = self._table_filler()
        self.walks = [
            build_tables(embedding, bands) for embedding, bands in self._chosen
        ]

    def _table_filler(self) -> Callable[[CgkEmbedding, list[list[int]]], _LshTables]:
        """Return a function that builds an embedding's LSH tables for the items in the given bands."""
        item_ids, offsets, windows = (
            np.concatenate(part)
            for part in zip(*_windows(self.items, self.width, stride=1))
        )
        chunk_ids = self.pieces.at(item_ids, offsets + self.width // 2)

        def build_tables(embedding: CgkEmbedding, bands: list[list[int]]) -> _LshTables:
            in_bands = np.isin(item_ids, np.concatenate(bands))
            return _LshTables(embedding, windows[in_bands], chunk_ids[in_bands])

        return build_tables

    def candidates(self, texts: Sequence[bytes]) -> set[tuple[int, int, int]]:
        """Return (text index, item index, window offset) for each LSH collision that passes `resembles`."""
        candidates, (data, starts) = set(), _concat_texts(texts)
        for text_ids, offsets, windows in _windows(texts, self.width, self.stride):
            collisions = (tables.collisions(windows) for tables in self.walks)
            pairs = [
                _sorted_unique(chunk_ids * np.int64(len(windows)) + window_ids)
                for window_ids, chunk_ids in collisions
            ]
            chunk_ids, window_ids = np.divmod(
                _sorted_unique(np.concatenate(pairs)), len(windows)
            )
            is_similar = self.resembles(
                chunk_ids, data, starts[text_ids[window_ids]] + offsets[window_ids]
            )
            window_ids, item_ids = (
                window_ids[is_similar],
                self.pieces.items[chunk_ids[is_similar]],
            )
            candidates.update(
                zip(
                    text_ids[window_ids].tolist(),
                    item_ids.tolist(),
                    offsets[window_ids].tolist(),
                )
            )
        return candidates

    def resembles(
        self, pieces: np.ndarray, data: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each chunk matches `data` near its window, allowing twice its share of the edit budget."""
        radius = _CHUNK_BYTES * (100 + self._edit_percent) // 100
        max_edits = 2 * self._edit_percent * self.pieces.sizes[pieces] // 100
        return self.pieces.within(
            pieces,
            max_edits,
            data,
            (window_starts + self.width // 2 - radius).clip(min=0),
            2 * radius,
        )


class _RecallTrials:
    """Synthetic matches used to estimate a band's recall under each edit strategy.

    Each trial applies the maximum allowed number of edits to an excerpt no longer than the band's shortest item.
    """

    def __init__(
        self,
        size_class: _SizeClass,
        item_ids: list[int],
        tolerance: MatchTolerance,
        rng: np.random.Generator,
    ):
        self._class, self.members = size_class, item_ids
        self._sources = rng.choice(item_ids, (len(EDIT_STRATEGIES), _NUM_TRIALS))
        size = min(len(size_class.items[item_ids[0]]), _MAX_TRIAL_BYTES)
        margin = 2 * _CHUNK_BYTES
        trial_rng = Random(int(rng.integers(1 << 62)))
        trial_texts = []
        contexts = []
        for apply_edits, source_ids in zip(EDIT_STRATEGIES, self._sources.tolist()):
            for item in map(size_class.items.__getitem__, source_ids):
                start = trial_rng.randint(0, len(item) - size)
                shift = trial_rng.randrange(size_class.stride)
                excerpt = item[start : start + size]
                edited = apply_edits(excerpt, tolerance.edits(excerpt), trial_rng)
                before = item[max(start - margin, 0) : start]
                after = item[start + size : start + size + margin]
                trial_texts.append(b" " * shift + edited)
                contexts.append(
                    before.rjust(margin + shift) + edited + after.ljust(margin)
                )
        batches = _windows(trial_texts, size_class.width, size_class.stride)
        self._copies, offsets, self._windows = (
            np.concatenate(part) for part in zip(*batches)
        )
        self._data, starts = _concat_texts(contexts)
        self._starts = starts[self._copies] + margin + offsets
        self._missed = np.ones(self._sources.shape, bool)
        # Leave a margin of two standard errors so that the recall generalizes beyond these trials.
        self._allowed = max(
            1
            - tolerance.recall
            - 2 * (tolerance.recall * (1 - tolerance.recall) / _NUM_TRIALS) ** 0.5,
            0,
        )

    def satisfied_after(self, tables: _LshTables) -> bool:
        """Mark the trials that `tables` matches as found and return whether every edit strategy meets the target recall."""
        window_ids, chunk_ids = tables.collisions(self._windows)
        same_item = (
            self._sources.take(self._copies[window_ids])
            == self._class.pieces.items[chunk_ids]
        )
        hits = window_ids[same_item][
            self._class.resembles(
                chunk_ids[same_item], self._data, self._starts[window_ids[same_item]]
            )
        ]
        self._missed.put(self._copies[hits], False)
        missed = self._missed.take(self._copies)
        self._copies, self._starts, self._windows = (
            self._copies[missed],
            self._starts[missed],
            self._windows[missed],
        )
        return self._missed.mean(axis=1).max() <= self._allowed


class ItemIndex:
    """A fuzzy search index over distinct, non-empty items. Items and searched texts must not contain zero bytes."""

    def __init__(self, items: Sequence[bytes], tolerance: MatchTolerance):
        self._tolerance = tolerance
        items_by_width, width = defaultdict(list), 0
        for item in sorted(items, key=lambda item: (len(item), item)):
            max_width = min((len(item) - tolerance.edits(item) + 1) // 2, _MAX_WIDTH)
            width = max_width if max_width >= 2 * width else width
            items_by_width[width].append(item)
        self.classes = [
            _SizeClass(members, width, tolerance)
            for width, members in items_by_width.items()
        ]

    def search(self, texts: Sequence[bytes]) -> list[list[tuple[bytes, int, int, int]]]:
        """Return the verified matches in each text as (item, start, exclusive end, edit distance) tuples."""
        matches = [[] for _ in texts]
        for size_class in self.classes:
            last_match_end = {}
            for text_id, item_id, offset in sorted(size_class.candidates(texts)):
                item = size_class.items[item_id]
                max_edits = self._tolerance.edits(item)
                max_len = len(item) + max_edits
                low = max(
                    offset + size_class.width - max_len,
                    last_match_end.get((text_id, item_id), 0),
                )
                high = offset + max_len
                if find_closest_substring(item, texts[text_id][low:high], max_edits):
                    # Extend the range, since a match that starts after the window may have been truncated.
                    start, end, distance = find_closest_substring(
                        item, texts[text_id][low : high + 2 * max_edits], max_edits
                    )
                    matches[text_id].append((item, low + start, low + end, distance))
                    last_match_end[text_id, item_id] = low + end
        return matches


class _ItemChunks:
    """Items split into chunks whose bitmasks fit a machine word, for vectorized scoring of many candidates."""

    def __init__(self, items: Sequence[bytes]):
        self._counts = np.array([-(-len(item) // _CHUNK_BYTES) for item in items])
        self._first = np.cumsum(self._counts) - self._counts
        arrays = (np.frombuffer(item, np.uint8) for item in items)
        chunks = [
            chunk
            for array, count in zip(arrays, self._counts)
            for chunk in np.array_split(array, count)
        ]
        self.items = expand_counts(self._counts)[0]
        self.sizes = np.array([len(chunk) for chunk in chunks])
        chunk_ids, offsets = expand_counts(self.sizes)
        self._places = np.zeros(256 * len(chunks), np.uint64)
        np.bitwise_or.at(
            self._places,
            256 * chunk_ids + np.concatenate(chunks),
            np.uint64(1) << offsets.astype(np.uint64),
        )

    def at(self, item_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the chunk containing each (item, byte offset) pair."""
        starts = np.cumsum(self.sizes) - self.sizes
        return starts.searchsorted(starts[self._first[item_ids]] + offsets, "right") - 1

    def within(
        self,
        pieces: np.ndarray,
        max_edits: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        span: int,
    ) -> np.ndarray:
        """Check whether each chunk in `pieces` occurs in ``data[start : start + span]`` within its `max_edits`."""
        is_match = (
            self._in_batches(self._fewest_edits_possible, pieces, data, starts, span)
            <= max_edits
        )
        is_match[is_match] = (
            self._in_batches(
                self._side_by_side, pieces[is_match], data, starts[is_match], span
            )
            <= max_edits[is_match]
        )
        return is_match

    def _in_batches(
        self,
        distance_func: Callable,
        pieces: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        span: int,
    ) -> np.ndarray:
        """Apply `distance_func` to batches of chunks and their windows of `data`."""
        distances = np.empty(len(pieces), np.int64)
        span = min(span, len(data))
        for batch_start in range(0, len(pieces), _CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
            distances[batch] = distance_func(
                pieces[batch], _gather_window_bytes(data, starts[batch], span)
            )
        return distances

    def _equal_places(
        self, pieces: np.ndarray, window_bytes: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """For each window offset, yield bitmasks of where each chunk has its window's byte. The buffer is reused."""
        slots = (256 * pieces.astype(np.int64)).astype("<i8")
        match_masks = np.empty(len(pieces), np.uint64)
        low_bytes = slots.view(np.uint8)[::8]
        for symbols in window_bytes:
            low_bytes[:] = symbols
            yield self._places.take(slots, out=match_masks, mode="wrap")

    def _fewest_edits_possible(
        self, pieces: np.ndarray, window_bytes: list[np.ndarray]
    ) -> np.ndarray:
        """Return a lower bound on `_side_by_side` in a third of the operations, using bit-parallel LCS (Hyyrö 2004).

        The edit distance of two strings is at least the longer length minus that of their longest common subsequence
        (LCS). A penalty of 1 is applied every few bytes of the window, so widely scattered subsequences score low.
        A match with `e` edits still scores at least the chunk size, minus `e` and the penalties over that size.
        """
        # A bit of `zero_deltas` is clear where one more byte of the chunk increases the score by 1.
        zero_deltas = np.full(len(pieces), ~np.uint64(0))
        min_popcount = np.full(len(pieces), 64, np.uint8)
        sums = np.empty_like(zero_deltas)
        sizes = self.sizes[pieces]
        for end, eq in enumerate(self._equal_places(pieces, window_bytes), 1):
            eq &= zero_deltas
            np.add(zero_deltas, eq, out=sums)
            zero_deltas ^= eq
            zero_deltas |= sums
            if end % _BYTES_PER_TOLL == 0 or end == len(window_bytes):
                np.minimum(
                    min_popcount, np.bitwise_count(zero_deltas), out=min_popcount
                )
                zero_deltas |= np.add(zero_deltas, np.uint64(1), out=sums)
        penalties = -(-(sizes - 1) // _BYTES_PER_TOLL)
        return sizes - penalties - (64 - min_popcount)

    def _side_by_side(
        self, pieces: np.ndarray, window_bytes: list[np.ndarray]
    ) -> np.ndarray:
        """Compute the edit distance of `_find_best_match_end`, vectorized over chunks and their windows."""
        min_distance = self.sizes[pieces].astype(np.uint8)
        mask = ~np.uint64(0) >> (64 - min_distance)
        vp = mask.copy()
        vn = np.zeros_like(mask)
        d0 = np.empty_like(mask)
        for eq in self._equal_places(pieces, window_bytes):
            eq |= vn
            np.bitwise_and(eq, vp, out=d0)
            d0 += vp
            d0 ^= vp
            d0 |= eq
            # In-place form of `_find_best_match_end`: `eq` is reused for the complement of `hp`, and `vp` for `hn`.
            np.bitwise_or(d0, vp, out=eq)
            eq ^= vn
            eq += eq
            eq |= np.uint64(1)
            vp &= d0
            vp += vp
            np.bitwise_and(eq, d0, out=vn)
            eq ^= vn
            vp |= eq
            vn ^= d0
            np.minimum(
                min_distance,
                np.bitwise_count(vp & mask) - np.bitwise_count(vn & mask),
                out=min_distance,
            )
        return min_distance


def find_closest_substring(
    item: bytes, text: bytes, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (start, end, edit distance) of the best match of `item` in `text`, or None if it exceeds `max_edits`."""
    if len(text) < len(item) - max_edits:
        return None
    if (start := text.find(item)) >= 0:
        return start, start + len(item), 0
    if _count_missing_ngrams(item, text) > max_edits:
        return None
    distance, end = _find_best_match_end(item, text)
    if distance > max_edits:
        return None
    return end - _find_best_match_end(item[::-1], text[:end][::-1])[1], end, distance


def _count_missing_ngrams(item: bytes, text: bytes) -> int:
    """Count non-overlapping n-grams of `item` that do not occur in `text`. Each requires at least one edit."""
    missing, start = 0, 0
    for end in range(1, len(item) + 1):
        if item[start:end] not in text:
            missing, start = missing + 1, end
        elif end - start == _MAX_WIDTH:
            start = end
    return missing


def _find_best_match_end(item: bytes, text: bytes) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `item` in `text` (Myers 1999).

    The bit vectors use the standard notation: `vp`/`vn` and `hp`/`hn` mark positive/negative vertical and horizontal
    deltas in the edit distance matrix, and `d0` marks zero diagonal deltas.
    """
    match_masks = [0] * 256
    for position, symbol in enumerate(item):
        match_masks[symbol] |= 1 << position
    mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    vp, vn, distance = mask, 0, len(item)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = match_masks[symbol] | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | (mask & ~(d0 | vp)), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        vn = (hp << 1) & d0 & mask
        vp = ((hn << 1) | ~((hp << 1) | d0)) & mask
    return best


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct `values`. Sorting is several times faster than the hashing in ``np.unique``."""
    values = np.sort(values, axis=None)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the start offset of each text."""
    lengths = np.array([len(text) for text in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths


def _gather_window_bytes(
    data: np.ndarray, starts: np.ndarray, span: int
) -> list[np.ndarray]:
    """Return ``data[starts + i]`` for each ``i`` in ``range(span)``, padding `data` with its last byte."""
    min_start = starts.min()
    padded_span = -(-span // 8) * 8
    all_windows = sliding_window_view(
        np.pad(data[min_start : starts.max() + padded_span], (0, padded_span), "edge"),
        padded_span,
    )
    # Copy whole windows and transpose them eight bytes at a time, which is faster than byte by byte.
    words = np.ascontiguousarray(
        all_windows.view(f"V{padded_span}")[starts[:, None] - min_start, 0]
        .view(np.uint64)
        .T
    )
    return [
        symbols for word in words for symbols in word.view(np.uint8).reshape(-1, 8).T
    ][:span]


def _windows(
    texts: Sequence[bytes], width: int, stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sliding windows over `texts` in bounded batches of (text indices, offsets, zero-terminated windows)."""
    lengths = np.array([len(text) for text in texts], np.int64)
    text_ids, window_indices = expand_counts(
        ((lengths - width) // stride + 1).clip(min=0)
    )
    starts = (np.cumsum(lengths) - lengths)[text_ids] + window_indices * stride
    all_windows = sliding_window_view(
        np.frombuffer(b"".join([*texts, bytes(width + 1)]), np.uint8), width + 1
    )
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        windows = all_windows[starts[batch]]
        windows[:, width] = 0
        yield text_ids[batch], window_indices[batch] * stride, windows


def _group_by_length(items: Sequence[bytes]) -> list[list[int]]:
    """Group item indices into bands of similar length. `items` must be sorted by length."""
    bands = []
    for item_id, item in enumerate(items):
        if not bands or min(len(item), _MAX_TRIAL_BYTES) >= _BAND_GROWTH * len(
            items[bands[-1][0]]
        ):
            bands.append([])
        bands[-1].append(item_id)
    return bands
