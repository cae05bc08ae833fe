"""Daily domain popularity rankings computed from DNS traffic using weighted voting."""

from namepoll.operators.traffic import Traffic
from namepoll.operators.vote import Vote
from namepoll.rules import VoteRules

__all__ = ["Traffic", "Vote", "VoteRules"]
