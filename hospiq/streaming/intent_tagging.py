"""Tag chat questions with their intent as they arrive.

Client retries are copies of a message and are stored once, whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospiq.functions.text import INTENT_RULES, first_match, normalized_text
from hospiq.streaming.common import read_stored, read_stream, run_available, store_new_rows

TAG = "message_id long, session_id string, sent_at timestamp, intent string"


def stream_intent_tagging(spark: SparkSession, source: str, store: str, checkpoint: str,
                          files_per_batch: int | None = None, rules=INTENT_RULES) -> DataFrame:
    """Add the tags of all messages available in ``source`` to those at ``store``; return all tags."""
    tagged = read_stream(spark, source, "chat_messages", files_per_batch).select(
        "message_id", "session_id", "sent_at", first_match(normalized_text(), rules).alias("intent"))
    run_available(tagged.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(store_new_rows(store, TAG, "message_id", "sent_at")))
    return read_stored(spark, store, TAG).select("message_id", "session_id", "sent_at", "intent")
