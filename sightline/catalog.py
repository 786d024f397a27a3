"""Registry of the library's jobs by name, for the command line and for tests.

``python -m sightline <job> <tables folder> [--show N] [--out PATH]`` runs a
job over a folder holding the landed tables as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import (
    assets,
    collection,
    comments,
    crawl,
    digest,
    erasure,
    events,
    fetch,
    health,
    history,
    keyword_periods,
    keywords,
    messages,
    metadata,
    schedule,
    search,
)
from sightline.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # daily digest
    "daily_digest": digest.daily_digest,
    "daily_digest_as_of": digest.daily_digest_as_of,
    "digest_candidates": digest.digest_candidates,
    "digest_funnel": digest.digest_funnel,
    "digest_publish": digest.digest_publish,
    "digest_backfill": digest.digest_backfill,
    "digest_day_over_day": digest.digest_day_over_day,
    "digest_topic_mix": digest.digest_topic_mix,
    # histories
    "latest_snapshot": history.latest_snapshot,
    "last_seen": history.last_seen,
    "latest_statistics": history.latest_statistics,
    "relevant_topics": history.relevant_topics,
    "topic_labels": history.topic_labels,
    "engagement_scores": history.engagement_scores,
    "video_current_state": history.video_current_state,
    "history_compaction": history.history_compaction,
    "count_parse_quality": history.count_parse_quality,
    "lineage_orphans": history.lineage_orphans,
    "daily_engagement_growth": history.daily_engagement_growth,
    "approx_view_percentiles": history.approx_view_percentiles,
    "topic_category_trends": history.topic_category_trends,
    "keyword_top_videos": history.keyword_top_videos,
    "keyword_yield": history.keyword_yield,
    "keyword_overlap": history.keyword_overlap,
    "keyword_period_overlap": keyword_periods.keyword_period_overlap,
    "video_discovery": history.video_discovery,
    "channel_daily_reach": history.channel_daily_reach,
    "channel_keyword_reach": history.channel_keyword_reach,
    "approx_distinct_videos_per_keyword": history.approx_distinct_videos_per_keyword,
    # keyword search
    "keyword_selection": search.keyword_selection,
    "search_plan": search.search_plan,
    "search_items": search.search_items,
    "rejected_hits": search.rejected_hits,
    "search_summary": search.search_summary,
    "keyword_search_ingest": search.keyword_search_ingest,
    "keyed_messages": search.keyed_messages,
    "search_rank_positions": search.search_rank_positions,
    "keyword_suggestions": keywords.keyword_suggestions,
    "keyword_cover_order": keywords.keyword_cover_order,
    # metadata
    "metadata_ingest": metadata.metadata_ingest,
    "content_details": metadata.content_details,
    "statistics_strict": metadata.statistics_strict,
    "statistics_lenient": metadata.statistics_lenient,
    "video_localizations": metadata.video_localizations,
    "topic_details_part": metadata.topic_details_part,
    "passthrough_parts": metadata.passthrough_parts,
    "snippet_part": metadata.snippet_part,
    "status_part": metadata.status_part,
    "unavailable_videos": metadata.unavailable_videos,
    # comments
    "comment_threads": comments.comment_threads,
    "comment_ingest": comments.comment_ingest,
    "comment_crawl_status": comments.comment_crawl_status,
    "reply_coverage": comments.reply_coverage,
    "comment_activity_daily": comments.comment_activity_daily,
    "commenter_video_components": comments.commenter_video_components,
    "comment_email_scan": comments.comment_email_scan,
    "comment_reply_latency": comments.comment_reply_latency,
    # sighting topic and thumbnails
    "decode_video_events": events.decode_video_events,
    "enrichment_plan": events.enrichment_plan,
    "thumbnail_plan": events.thumbnail_plan,
    "content_addresses": assets.content_addresses,
    "new_assets": assets.new_assets,
    "duplicate_thumbnail_groups": assets.duplicate_thumbnail_groups,
    "thumbnail_ingest": assets.thumbnail_ingest,
    "thumbnail_changes": assets.thumbnail_changes,
    # landing zone
    "quota_deferrals": health.quota_deferrals,
    "landing_zone_health": health.landing_zone_health,
    "payload_key_inventory": health.payload_key_inventory,
    "enrichment_coverage": health.enrichment_coverage,
    "enrichment_backlog": health.enrichment_backlog,
    "enrichment_messages": messages.enrichment_messages,
    # remote I/O
    "fetch_pages": fetch.fetch_pages,
    "fetch_assets": fetch.fetch_assets,
    "resumable_crawl": crawl.resumable_crawl,
    "request_schedule": schedule.request_schedule,
    "collection_run": collection.collection_run,
    "video_erasure": erasure.video_erasure,
    # streams
    "search_ingest_stream": streams.search_ingest_stream,
    "metadata_stream": streams.metadata_stream,
    "comment_stream": streams.comment_stream,
    "thumbnail_stream": streams.thumbnail_stream,
    "video_forward_stream": streams.video_forward_stream,
    "latest_statistics_stream": streams.latest_statistics_stream,
    "hourly_keyword_sightings_stream": streams.hourly_keyword_sightings_stream,
    "delivery_receipts": streams.delivery_receipts,
}
