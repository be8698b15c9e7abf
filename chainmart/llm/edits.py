"""Random edit strategies that simulate inexact quotes. Each applies up to `edits` single-byte edits to an item."""

from __future__ import annotations

from random import Random

# (bytes removed, bytes added) for an insertion, a deletion and a substitution.
_EDIT_OPERATIONS = ((0, 1), (1, 0), (1, 1))


def scattered_bytes(item: bytes, edits: int, chance: Random) -> bytes:
    positions = chance.sample(range(len(item)), edits)
    return _apply_edits(
        item, positions, chance.choices(_EDIT_OPERATIONS, k=edits), chance
    )


def spread_insertions(item: bytes, edits: int, chance: Random) -> bytes:
    return _apply_edits(
        item,
        _pick_edit_positions(item, edits, chance),
        [_EDIT_OPERATIONS[0]] * edits,
        chance,
    )


def spread_deletions(item: bytes, edits: int, chance: Random) -> bytes:
    return _apply_edits(
        item,
        _pick_edit_positions(item, edits, chance),
        [_EDIT_OPERATIONS[1]] * edits,
        chance,
    )


def spread_substitutions(item: bytes, edits: int, chance: Random) -> bytes:
    return _apply_edits(
        item,
        _pick_edit_positions(item, edits, chance),
        [_EDIT_OPERATIONS[2]] * edits,
        chance,
    )


def whole_words(item: bytes, edits: int, chance: Random) -> bytes:
    """Insert, delete and replace whole words within a budget of `edits` bytes."""
    words = [word + b" " for word in item.split(b" ")]
    positions = chance.sample(range(len(words)), len(words))
    new_words = chance.choices(words, k=len(words))
    for pos, new_word, (removed, added) in zip(
        positions, new_words, chance.choices(_EDIT_OPERATIONS, k=len(words))
    ):
        if (cost := max(removed * len(words[pos]), added * len(new_word))) <= edits:
            words[pos] = new_word * added + words[pos] * (1 - removed)
            edits -= cost
    return b"".join(words)[:-1]


EDIT_STRATEGIES = (
    scattered_bytes,
    spread_insertions,
    spread_deletions,
    spread_substitutions,
    whole_words,
)


def _pick_edit_positions(item: bytes, edits: int, chance: Random) -> list[int]:
    offset = chance.randrange(len(item))
    return [(i * len(item) + offset) // edits for i in range(edits)]


def _apply_edits(
    item: bytes, positions: list[int], operations: list[tuple[int, int]], chance: Random
) -> bytes:
    edited = bytearray(item)
    source_positions = chance.choices(range(len(item)), k=len(positions))
    for pos, (removed, added), source_pos in zip(
        sorted(positions, reverse=True), operations, source_positions
    ):
        edited[pos : pos + removed] = item[source_pos : source_pos + added]
    return bytes(edited)
