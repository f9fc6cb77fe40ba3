"""Schemas of the service's tables, with accepted values and valid ranges for their columns."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# View columns in serialization order: records and archive files store them by position.
VIEW_SCHEMA = _build_schema(
    session_id=_TEXT,
    user_id=_TEXT,
    channel_id=_TEXT,
    channel_name=_TEXT,
    show_name=_TEXT,
    genre=_TEXT,
    timestamp=_TIME,
    duration_minutes=IntegerType(),
    region=_TEXT,
    subscription_type=_TEXT,
    device=_TEXT,
    platform=_TEXT,
    is_live=BooleanType(),
    ads_watched=IntegerType(),
    ad_revenue=DoubleType(),
    engagement_score=DoubleType(),
    buffer_count=IntegerType(),
    completion_percentage=DoubleType(),
)
RECORD_SCHEMA = _build_schema(
    sequence_number=LongType(), arrived_at=_TIME, partition_key=_TEXT, data=BinaryType()
)
REVENUE_SCHEMA = _build_schema(
    channel_id=_TEXT, channel_name=_TEXT, date=DateType(), ad_revenue=DoubleType()
)
CHANNEL_SCHEMA = _build_schema(
    channel_id=_TEXT,
    channel_name=_TEXT,
    genre=_TEXT,
    language=_TEXT,
    launch_year=IntegerType(),
)
CHANNEL_UPDATE_SCHEMA = StructType(
    [*CHANNEL_SCHEMA, *_build_schema(is_hd=BooleanType(), updated_at=_TIME)]
)
PROFILE_SCHEMA = _build_schema(
    user_id=_TEXT, gender=_TEXT, age_group=_TEXT, region=_TEXT, subscription_type=_TEXT
)
DELIVERY_SCHEMA = _build_schema(
    delivery_id=LongType(),
    line_no=LongType(),
    landed_at=_TIME,
    channel_id=_TEXT,
    channel_name=_TEXT,
    date=_TEXT,
    ad_revenue=_TEXT,
)
MESSAGE_SCHEMA = _build_schema(message_id=LongType(), sent_at=_TIME, body=_TEXT)
ALERT_SCHEMA = _build_schema(
    message_id=LongType(),
    store_id=LongType(),
    store_email=_TEXT,
    subject=_TEXT,
    message=_TEXT,
)

# Sort key that orders lines across all uploaded files.
UPLOAD_ORDER_SCHEMA = _build_schema(
    landed_at=_TIME, file_id=LongType(), position=LongType()
)

# Schemas of the raw tables in a data directory, keyed by table name.
RAW_TABLES = {
    "viewership_logs": VIEW_SCHEMA,
    "viewership_records": RECORD_SCHEMA,
    "landing_files": _build_schema(
        file_id=LongType(), folder=_TEXT, landed_at=_TIME, content=_TEXT
    ),
    "channel_metadata": _build_schema(**dict.fromkeys(CHANNEL_SCHEMA.names, _TEXT)),
    "demographics": _build_schema(
        col0=_TEXT, col1=_TEXT, col2=_TEXT, col3=_TEXT, col4=_TEXT
    ),
    "daily_revenue": _build_schema(
        channel_id=_TEXT, channel_name=_TEXT, date=_TEXT, ad_revenue=DoubleType()
    ),
    "revenue_deliveries": DELIVERY_SCHEMA,
    "inventory_messages": MESSAGE_SCHEMA,
    "store_manager": _build_schema(store_id=LongType(), store_email=_TEXT),
}

# The service's genres, sales regions, devices, platforms, age groups and plans (cheapest first).
GENRES = ("Entertainment", "News", "Sports", "Kids", "Music", "Movies")
REGIONS = ("North", "South", "East", "West", "Central", "Northeast", "Pan-India")
DEVICES = ("Mobile", "Tablet", "Smart TV", "Laptop")
PLATFORMS = ("Android", "iOS", "Web", "FireTV", "Roku")
AGE_GROUPS = ("<18", "18-25", "26-35", "36-45", "46-60", "60+")
PLANS = ("Free", "Basic", "Premium")

# Inclusive bounds of a view's measures.
VALID_RANGES = {
    "duration_minutes": (1, 180),
    "ads_watched": (0, 5),
    "engagement_score": (0.2, 1.0),
    "buffer_count": (0, 3),
    "completion_percentage": (20.0, 100.0),
}

# Minimum completion percentage for a view to count as completed.
COMPLETED_PERCENTAGE = 90
