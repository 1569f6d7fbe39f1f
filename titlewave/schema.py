"""Column names, flags and fixed texts shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "show_id"

# Non-key title columns in catalog order.
PAYLOAD = [
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]

# The twelve fields of a title record, as on the wire and in the catalog.
TITLE_COLUMNS = [KEY] + PAYLOAD

# Stored state layout: the key, then the other columns alphabetically, then the flag.
STATE_COLUMNS = [KEY] + sorted(PAYLOAD) + ["logg"]

# Order of the "*name:* value" lines in a notification: key, then alphabetical.
MESSAGE_FIELDS = [KEY] + sorted(PAYLOAD)

FLAG = "logg"
NEW = "new data"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "no changes"
PENDING_FLAGS = [NEW, UPDATED, DELETED]

# Notification headers per change flag.
HEADERS = {
    NEW: "✨ *New Data:*",
    UPDATED: "\U0001F504 *Changed Data:*",
    DELETED: "❌ *Deleted Data:*",
}

# Reply when nothing has been sent yet.
NO_UPDATE = "No update for now"

# The subscribe button's exact callback data.
SUBSCRIBE_DATA = "AGREE"

# The command that asks for the latest notification.
GETLATEST_COMMAND = "/getlatest"

TYPED_TITLE_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("date_added", T.DateType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("rating", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("listed_in", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

TYPED_STATE_SCHEMA = T.StructType(
    TYPED_TITLE_SCHEMA.fields + [T.StructField(FLAG, T.StringType())]
)

TEXT_STATE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STATE_COLUMNS])

# The JSON message schema: every field text except the year, plus the
# column that receives the raw text of a message that did not parse cleanly.
CORRUPT = "_corrupt_record"
WIRE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c == "release_year" else T.StringType())
        for c in TITLE_COLUMNS
    ]
    + [T.StructField(CORRUPT, T.StringType())]
)

# Raw broker message layout of the feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("snapshot_id", T.LongType()),
    ]
)

OUTBOX_COLUMNS = ["chat_id", "seq", KEY, FLAG, "message", "fingerprint"]
LEDGER_COLUMNS = ["chat_id", KEY, "fingerprint"]
