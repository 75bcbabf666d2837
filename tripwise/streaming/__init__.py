"""Structured Streaming versions of the incremental jobs.

Each job reads a raw table as a file stream, keeps its progress (and, for
aggregates, its running state) in a checkpoint folder, and stops once all files
present at start are processed (``availableNow``). Started again with the same
folder, a job resumes where it stopped: new files are processed, old ones are not
read twice, and the final result is the same whatever the batch boundaries.
"""

from tripwise.streaming.jobs import (
    STREAM_CLEAN_MONTHS_SQL,
    STREAM_CLEANING_LOSS_SQL,
    STREAM_HOURLY_TIP_SPEED_SQL,
    STREAM_OD_FLOWS_SQL,
    STREAM_TEXT_LINES_INGEST_SQL,
    STREAM_TIP_BY_LAND_USE_SQL,
    stream_clean_months,
    stream_cleaning_loss,
    stream_hourly_tip_speed,
    stream_od_flows,
    stream_text_lines_ingest,
    stream_tip_by_land_use,
)

__all__ = [
    "STREAM_CLEAN_MONTHS_SQL",
    "STREAM_CLEANING_LOSS_SQL",
    "STREAM_HOURLY_TIP_SPEED_SQL",
    "STREAM_OD_FLOWS_SQL",
    "STREAM_TEXT_LINES_INGEST_SQL",
    "STREAM_TIP_BY_LAND_USE_SQL",
    "stream_clean_months",
    "stream_cleaning_loss",
    "stream_hourly_tip_speed",
    "stream_od_flows",
    "stream_text_lines_ingest",
    "stream_tip_by_land_use",
]
