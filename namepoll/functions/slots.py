"""Column expressions for the ten-minute time slots of a day.

A slot set is stored as three 48-bit masks. Masks are merged with bitwise OR, so duplicate rows have
no effect and each pair's slots are reduced to 24 bytes before the shuffle.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from namepoll.rules import SLOT_MINUTES, SLOTS_PER_DAY, SLOTS_PER_HOUR

MASK_COLUMNS = ("early_slots", "middle_slots", "late_slots")
_SLOTS_PER_MASK = SLOTS_PER_DAY // len(MASK_COLUMNS)


def timestamp_to_slot(column: str) -> Column:
    """Return a timestamp's slot index: the number of whole ten-minute periods since midnight."""
    return (F.hour(column) * SLOTS_PER_HOUR + F.minute(column) / SLOT_MINUTES).cast(
        "int"
    )


def is_valid_slot(column: str = "pnum") -> Column:
    """Return true if the slot index is in the valid range for a day."""
    return F.col(column).between(0, SLOTS_PER_DAY - 1)


def slot_masks(column: str = "pnum") -> list[Column]:
    """Return the mask columns with only this slot's bit set."""
    bit = f"shiftleft(1L, {column} % {_SLOTS_PER_MASK})"
    return [
        F.expr(f"if({column} div {_SLOTS_PER_MASK} = {i}, {bit}, 0L)").alias(mask)
        for i, mask in enumerate(MASK_COLUMNS)
    ]


def merge_slot_masks() -> list[Column]:
    """Return aggregate expressions that union a group's slot sets, treating null as empty."""
    return [F.coalesce(F.bit_or(mask), F.lit(0)).alias(mask) for mask in MASK_COLUMNS]


def slot_count() -> Column:
    """Count the slots in the set."""
    return F.expr(" + ".join(f"bit_count({mask})" for mask in MASK_COLUMNS))


def active_share(minutes: int) -> Column:
    """Return the fraction of the day's tumbling windows that contain an active slot.

    The window length, `minutes`, must be a whole number of slots and evenly divide eight hours,
    the span of one mask.
    """
    width, remainder = divmod(minutes, SLOT_MINUTES)
    if width < 1 or remainder or _SLOTS_PER_MASK % width:
        raise ValueError(f"slots cannot be pooled into periods of {minutes} minutes")
    start_mask = sum(1 << slot for slot in range(0, _SLOTS_PER_MASK, width))
    merged = (
        " | ".join(f"shiftright({mask}, {i})" for i in range(width))
        for mask in MASK_COLUMNS
    )
    active_windows = F.expr(
        " + ".join(f"bit_count(({bits}) & {start_mask}L)" for bits in merged)
    )
    return active_windows / (SLOTS_PER_DAY // width)


def first_slot() -> Column:
    """Return the earliest slot in the set."""
    starts = (
        F.when(
            mask != 0, offset + F.bit_count((mask - 1).bitwiseAND(F.bitwise_not(mask)))
        )
        for offset, mask in _masks_by_offset()
    )
    return F.coalesce(*starts)


def last_slot() -> Column:
    """Return the latest slot in the set."""
    ends = (
        F.when(mask != 0, offset + F.length(F.bin(mask)) - 1)
        for offset, mask in reversed(_masks_by_offset())
    )
    return F.coalesce(*ends)


def longest_run() -> Column:
    """Return the length of the longest run of consecutive slots in a non-empty set.

    Most sets have no adjacent slots and skip the conversion to a bit string.
    """
    masks = [F.col(mask) for mask in MASK_COLUMNS]
    within = [F.shiftright(mask, 1).bitwiseAND(mask) for mask in masks]
    across = [
        F.shiftright(a, _SLOTS_PER_MASK - 1).bitwiseAND(b) for a, b in pairwise(masks)
    ]
    bit_string = F.concat(
        *(F.lpad(F.bin(mask), _SLOTS_PER_MASK, "0") for mask in reversed(masks))
    )
    runs = F.regexp_extract_all(bit_string, F.lit("11+"), 0)
    return F.when(
        F.greatest(*within, *across) > 0, F.length(F.array_max(runs))
    ).otherwise(1)


def _masks_by_offset() -> list[tuple[int, Column]]:
    return [(i * _SLOTS_PER_MASK, F.col(mask)) for i, mask in enumerate(MASK_COLUMNS)]
