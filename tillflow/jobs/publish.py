"""Publish invoice lines to the event topic."""

import logging

from pyspark.sql import DataFrame

from tillflow.functions.events import SHIFT_YEARS
from tillflow.operators.intervals import Interval
from tillflow.plans.events import build_event_log, build_line_events
from tillflow.session import materialize
from tillflow.sources.messages import encode
from tillflow.sources.topics import Topic

logger = logging.getLogger(__name__)


def publish(
    lines: DataFrame,
    topic: Topic,
    start: str | None = None,
    end: str | None = None,
    shift_years: int = SHIFT_YEARS,
) -> DataFrame:
    """Publish line events and completion markers, and return the published event log.

    The whole file is published unless both ``start`` and ``end`` are given. The bounds apply to
    the shifted timestamps.
    """
    events = build_line_events(lines, shift_years)
    if start and end:
        events = Interval.parse(start, end).inside(events)
    # Materialize to parse only once: the markers, the sort and its sampling pass all read events.
    return publish_messages(build_event_log(materialize(events)), topic)


def publish_messages(event_log: DataFrame, topic: Topic) -> DataFrame:
    topic.publish(encode(event_log))
    logger.info("sent %d messages", event_log.count())
    return event_log
