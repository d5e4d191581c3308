"""Reusable relational steps built from DataFrame operations."""

from proofsheet.operators.dedupe import last_line_wins, latest_per_key
from proofsheet.operators.joins import broadcast_if_small, lookup_join
from proofsheet.operators.ranking import top_k_per_group
from proofsheet.operators.windows import (
    forward_fill, rolling_drawdown, rolling_max, running_record_ids,
)

__all__ = [
    "last_line_wins", "latest_per_key", "broadcast_if_small", "lookup_join",
    "top_k_per_group", "forward_fill", "rolling_drawdown", "rolling_max",
    "running_record_ids",
]
