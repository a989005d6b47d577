"""Streaming jobs: running counts, totals, windowed counts, relays and publishing.

Every job takes a streaming DataFrame (from ``lexitally.sources``), a checkpoint folder
and a sink, and returns the started ``StreamingQuery``.
"""

from lexitally.streaming.reduce import running_reduce_stream, windowed_reduce
from lexitally.streaming.running import counted_stream, running_counts_stream
from lexitally.streaming.runner import (
    AVAILABLE_NOW,
    rocksdb_state,
    run_until_done,
    start,
    state_partitions,
    stop_when_idle,
)
from lexitally.streaming.totals import latest_totals, read_changes, start_word_totals
from lexitally.streaming.windows import (
    live_windowed_counts,
    windowed_counts_stream,
)
from lexitally.streaming.workspace import checkpoint_root, work_dir

__all__ = [
    "AVAILABLE_NOW",
    "checkpoint_root",
    "counted_stream",
    "latest_totals",
    "live_windowed_counts",
    "read_changes",
    "rocksdb_state",
    "run_until_done",
    "running_counts_stream",
    "running_reduce_stream",
    "start",
    "start_word_totals",
    "state_partitions",
    "stop_when_idle",
    "windowed_counts_stream",
    "windowed_reduce",
    "work_dir",
]
