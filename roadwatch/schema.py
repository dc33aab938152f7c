"""Column lists and schemas of the inputs and of the decoded pass."""

from pyspark.sql import types as T

# The nine fields of one pass event, in their declared order.
PASS_FIELDS = [
    "car",
    "city_code",
    "county_code",
    "card",
    "camera_id",
    "orientation",
    "road_id",
    "time",
    "speed",
]

PASS_SCHEMA = T.StructType(
    [
        T.StructField("car", T.StringType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("card", T.LongType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("orientation", T.StringType()),
        T.StructField("road_id", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("speed", T.DoubleType()),
    ]
)

# Landed passes: the nine fields plus the landing time.
HISTORY_FIELDS = PASS_FIELDS + ["received_at"]
HISTORY_SCHEMA = T.StructType(
    PASS_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())]
)

# One record of the pass topic as a consumer receives it.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# One line of the checkpoint location file, per load.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# One edit of the watchlist.
EDIT_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("car", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# Decoded topic record: its coordinates plus the nine pass fields.
DECODED_FIELDS = ["topic", "kafka_partition", "kafka_offset", "arrival_time"] + PASS_FIELDS
