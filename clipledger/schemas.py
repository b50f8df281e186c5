"""Table schemas and column-to-header mappings for CSV files."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def table_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_URLS = table_schema(line_id=LongType(), url=StringType())

RESPONSES = table_schema(
    response_id=LongType(),
    endpoint=StringType(),
    request_key=StringType(),
    page_no=IntegerType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

VIDEOS = table_schema(
    video_id=StringType(),
    title=StringType(),
    channel_id=StringType(),
    author=StringType(),
    description=StringType(),
    category=StringType(),
    topics=ArrayType(StringType()),
    length_seconds=LongType(),
    published_at=TimestampType(),
    audio_language=StringType(),
    views=LongType(),
    tags=ArrayType(StringType()),
    batch_id=StringType(),
    row_seq=LongType(),
)

CHANNELS = table_schema(
    channel_id=StringType(),
    channel_name=StringType(),
    subscribers=LongType(),
    total_hours=DoubleType(),
    reported_videos=LongType(),
    total_views=LongType(),
    tags=ArrayType(StringType()),
    topics=ArrayType(StringType()),
    created_date=DateType(),
)

CATALOG_FILES = table_schema(path=StringType(), content=StringType())

CATEGORIES = table_schema(category_id=StringType(), category=StringType())

# The twelve headers of a video CSV file, in file order.
VIDEO_HEADERS = {
    "video_id": "Video ID",
    "title": "Title",
    "channel_id": "Channel ID",
    "author": "Author",
    "description": "Description",
    "category": "Category",
    "topics": "Topics",
    "length_seconds": "Length (Seconds)",
    "published": "Published",
    "audio_language": "Audio Language",
    "views": "Views",
    "tags": "Tags",
}

# The nine headers of a channel CSV file, in file order.
CHANNEL_HEADERS = {
    "channel_id": "Channel ID",
    "channel_name": "Channel Name",
    "subscribers": "Subscribers",
    "total_hours": "Total_Hours",
    "reported_videos": "Total Videos",
    "total_views": "Total_Views",
    "tags": "Tags",
    "topics": "Topics",
    "created_date": "Created Date",
}

# Spark tables are unordered, so these sort keys define the first occurrence of a video.
STORED_ORDER = ["batch_id", "row_seq"]

CATALOG_COLUMNS = [name for name in VIDEOS.names if name not in STORED_ORDER]

# Schema and sort keys for video items in lookup responses.
VIDEO_LOOKUP_ITEMS = StructType(
    [
        *[VIDEOS[name] for name in CATALOG_COLUMNS],
        *table_schema(
            response_id=LongType(), fetched_at=TimestampType(), pos=IntegerType()
        ),
    ]
)
LOOKUP_ITEM_ORDER = ["fetched_at", "response_id", "pos"]

# Channel table columns sourced from the API.
PROFILE_COLUMNS = ["channel_name", "subscribers", "reported_videos", "created_date"]

# Placeholder stored in the catalog when the API provides no category or language.
UNKNOWN = "Unknown"
