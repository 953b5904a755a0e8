"""Jobs that consume all topics, and the entry point for running any job against a live broker."""

from millrace.streaming.log.live import broker_topic_connect
from millrace.streaming.log.raw import message_ingest_restart

__all__ = [
    "broker_topic_connect",
    "message_ingest_restart",
]
