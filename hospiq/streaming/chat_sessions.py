"""Group chat questions into conversations as they arrive.

A late message can lengthen a stored conversation or join two.  Every micro-batch
therefore finds the conversations of the chat sessions it touches anew, from all
their stored messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospiq.functions.text import INTENT_RULES, first_match, normalized_text
from hospiq.streaming.common import keep_results, read_results, read_stream, run_available, store_new_rows

# ``owner`` is the session, or the message itself if it has none.
MESSAGE = "message_id long, session_id string, owner string, sent_at timestamp, intent string"


def conversations(messages: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per conversation: messages of an ``owner`` with at most ``minutes`` between one and the next.

    Messages in the same ``minutes`` of the clock always belong together.  They are
    summed up first, so the search for pauses sees one row for each such slot,
    however many messages a session has.
    """
    pause = minutes * 60_000_000
    sent = F.unix_micros("sent_at")
    messages = messages.withColumn("slot", F.floor(sent / pause))
    in_order = Window.partitionBy("owner").orderBy("slot")
    slots = (messages.groupBy("owner", "slot").agg(F.min(sent).alias("first"), F.max(sent).alias("last"))
             .withColumn("start", F.when(F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True)), F.col("slot")))
             .select("owner", "slot", F.last("start", ignorenulls=True).over(in_order).alias("start")))
    return (messages.join(slots, ["owner", "slot"]).groupBy("owner", "start")
            .agg(F.array_sort(F.collect_list(F.struct("sent_at", "message_id", "intent"))).alias("sent"),
                 F.first("session_id").alias("session_id"))
            .select("owner", F.col("sent")[0]["message_id"].alias("first_message_id"), "session_id",
                    F.col("sent")[0]["sent_at"].alias("started_at"), F.element_at("sent", -1)["sent_at"].alias("ended_at"),
                    F.size("sent").cast("long").alias("messages"), F.col("sent.intent").alias("intents"),
                    F.size(F.filter("sent", lambda m: m["intent"] == "unknown")).cast("long").alias("unknown_messages")))


def stream_chat_sessions(spark: SparkSession, source: str, store: str, checkpoint: str,
                         files_per_batch: int | None = None, rules=INTENT_RULES) -> DataFrame:
    """Add all messages available in ``source`` to the conversations at ``store``; return all conversations."""
    owner = F.when(F.col("session_id").isNull(), F.concat(F.lit("message "), "message_id")).otherwise(
        F.concat(F.lit("session "), "session_id"))
    tagged = read_stream(spark, source, "chat_messages", files_per_batch).select(
        "message_id", "session_id", owner.alias("owner"), "sent_at", first_match(normalized_text(), rules).alias("intent"))
    messages, results = f"{store}/messages", f"{store}/conversations"
    new = store_new_rows(messages, MESSAGE, "message_id", "sent_at")
    run_available(tagged.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(keep_results(new, messages, MESSAGE, results, ["owner"], conversations)))
    return read_results(spark, results, ["owner"]).drop("owner")
