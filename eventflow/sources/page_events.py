"""Landed page-event lines: validation and typed events.

A page-event line is ``guid,event_id,ts_ms,page_id,duration``.  Lines are
validated, not trusted: bad lines get a status and go to quarantine instead
of failing the job.  Arrival order of landed lines is
``(recv_ts, file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.functions.lines import PAGE_EVENT_FIELDS, classify_page_lines, parse_page_events

# Arrival order of landed lines: landing time, then file, then line.
ARRIVAL_ORDER = ["recv_ts", "file", "line_no"]

EVENT_FIELDS = PAGE_EVENT_FIELDS


def classify_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("file", "line_no", "recv_ts")) -> DataFrame:
    """Every input row with ``status`` and the parsed fields (null unless ok)."""
    return classify_page_lines(lines, value, keep)


def valid_events(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("file", "line_no", "recv_ts")) -> DataFrame:
    """Only the valid lines, as typed page events plus the ``keep`` columns."""
    return parse_page_events(lines, value, keep)
