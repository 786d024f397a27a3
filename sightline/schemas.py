"""Declared schemas of the landed JSON payloads and the video-sighting message.

Payloads are decoded with these schemas rather than inferred, so a job reads
only the fields it names and unknown upstream fields cost nothing.  Parts
whose field set is open (metadata snippet and status, comment snippets) are
declared as maps so every upstream key survives for pass-through tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

S = StringType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


THUMBNAIL = _struct(("url", S), ("width", LongType()), ("height", LongType()))

SEARCH_ITEM = _struct(
    ("etag", S),
    ("id", _struct(("kind", S), ("videoId", S), ("channelId", S), ("playlistId", S))),
    ("snippet", _struct(
        ("publishedAt", S), ("channelId", S), ("title", S), ("description", S),
        ("channelTitle", S), ("liveBroadcastContent", S), ("publishTime", S),
        ("thumbnails", _struct(("default", THUMBNAIL), ("medium", THUMBNAIL), ("high", THUMBNAIL))),
    )),
)

SEARCH_PAGE = _struct(("nextPageToken", S), ("items", ArrayType(SEARCH_ITEM)))

STRING_MAP = MapType(S, S)

# Metadata items: counts stay a map so an absent key is told apart from JSON
# null; snippet and status stay maps so every field passes through.
METADATA_ITEM = _struct(
    ("id", S),
    ("etag", S),
    ("contentDetails", _struct(
        ("duration", S), ("dimension", S), ("definition", S), ("caption", S),
        ("licensedContent", BooleanType()), ("projection", S),
        ("regionRestriction", S), ("contentRating", S),
    )),
    ("localizations", MapType(S, _struct(("title", S), ("description", S)))),
    ("snippet", STRING_MAP),
    ("statistics", STRING_MAP),
    ("status", STRING_MAP),
    ("topicDetails", _struct(("topicCategories", ArrayType(S)))),
)

METADATA_PAGE = _struct(("items", ArrayType(METADATA_ITEM)))

# The parts with an open field set as raw JSON text, for jobs that type their
# known fields and pass every other value on unchanged.
OPEN_PARTS = ("localizations", "snippet", "status")
METADATA_TEXT_PAGE = _struct(("items", ArrayType(_struct(
    *[(f.name, S if f.name in OPEN_PARTS else f.dataType) for f in METADATA_ITEM.fields]))))

METADATA_SNIPPET = _struct(
    ("publishedAt", S), ("channelId", S), ("title", S), ("description", S), ("channelTitle", S),
    ("categoryId", S), ("liveBroadcastContent", S), ("defaultAudioLanguage", S), ("tags", ArrayType(S)),
    ("thumbnails", MapType(S, THUMBNAIL)), ("localized", _struct(("title", S), ("description", S))),
)
METADATA_STATUS = _struct(
    ("uploadStatus", S), ("privacyStatus", S), ("license", S), ("embeddable", BooleanType()),
    ("publicStatsViewable", BooleanType()), ("madeForKids", BooleanType()),
)

COMMENT = _struct(
    ("id", S),
    ("etag", S),
    ("snippet", _struct(
        ("channelId", S), ("videoId", S), ("textDisplay", S), ("textOriginal", S),
        ("authorDisplayName", S), ("authorProfileImageUrl", S), ("authorChannelUrl", S),
        ("authorChannelId", _struct(("value", S))), ("canRate", BooleanType()),
        ("viewerRating", S), ("likeCount", LongType()), ("publishedAt", S),
        ("updatedAt", S), ("parentId", S),
    )),
)

COMMENT_THREAD = _struct(
    ("id", S),
    ("etag", S),
    ("snippet", _struct(
        ("channelId", S), ("videoId", S), ("topLevelComment", COMMENT),
        ("canReply", BooleanType()), ("totalReplyCount", LongType()), ("isPublic", BooleanType()),
    )),
    ("replies", _struct(("comments", ArrayType(COMMENT)))),
)

COMMENT_PAGE = _struct(("nextPageToken", S), ("items", ArrayType(COMMENT_THREAD)))

# The video-sighting message published for every accepted search hit.
VIDEO_EVENT_FIELDS = (
    "video_id", "data_owner", "created_at", "keyword", "keyword_id", "topic", "search_id",
    "relevance_language", "region_code", "id", "title", "description", "published_at",
    "publish_time", "image_url", "video_url", "channel_id", "channel_title",
)
VIDEO_EVENT = _struct(*[(f, S) for f in VIDEO_EVENT_FIELDS])
