"""Column names and schemas of the bar table and the sector sheet."""

from pyspark.sql import types as T

# The eight columns of a bar, in the feed's order (open, close, high, low).
BAR_COLUMNS = ["ticker", "date", "open", "close", "high", "low", "volume", "month"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("month", T.StringType()),
    ]
)

# Per-ticker CSV files carry the bar without its ticker, fields by position.
CSV_BAR_SCHEMA = T.StructType([f for f in BAR_SCHEMA.fields if f.name != "ticker"])

SECTOR_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

# Date text format used by the feeds and by every CSV the library writes.
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
