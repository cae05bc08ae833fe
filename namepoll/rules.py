"""Vote configuration."""

from dataclasses import dataclass

# Traffic format: ten-minute time slots and the substring that identifies a reverse DNS lookup.
SLOT_MINUTES = 10
SLOTS_PER_HOUR = 6
SLOTS_PER_DAY = 144
REVERSE_MARKER = ".arpa"

# Longer ballots would overflow the 64-bit fixed-point product of points and weight.
MAX_BALLOT_LENGTH = 1_000_000


@dataclass(frozen=True)
class VoteRules:
    """Settings for domain eligibility, ballot scoring, top list length and the input schema.

    Attributes:
        min_requests: Minimum daily requests for a domain to be eligible.
        min_clients: Minimum daily distinct clients, required in addition to `min_requests`.
        ballot_length: Number of scored positions. The first earns this many points, the last one.
        list_length: Maximum number of domains in the published top list.
        parsed_rtype: The `rtype` of valid records, or None if the feed has no such column.
        wide_rtype: Whether the feed may store `rtype` as a 64-bit integer.
        numeric_clients: Whether the feed's `client_ip` is an integer instead of a string.
    """

    min_requests: int = 15
    min_clients: int = 15
    ballot_length: int = 1000
    list_length: int = 1_000_000
    parsed_rtype: int | None = 1
    wide_rtype: bool = False
    numeric_clients: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.ballot_length <= MAX_BALLOT_LENGTH:
            raise ValueError(
                f"ballot_length must lie between 1 and {MAX_BALLOT_LENGTH}"
            )
        if self.list_length < 1:
            raise ValueError("list_length must be at least 1")


DEFAULT_RULES = VoteRules()
