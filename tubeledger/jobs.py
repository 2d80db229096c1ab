"""Catalog of the jobs that run over a folder of tables, and a small command
line to run one:

    python -m tubeledger.jobs <job> <tables folder> [--show N] [--out PATH]

Every job takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tubeledger.operators.ranking import sort_report
from tubeledger.plans import analytics, audits, catch_up, extraction, identities, landing, marts, notebook, seed
from tubeledger.streaming import landed, responses

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # warehouse staging, joins and marts
    "stage_creators": marts.stage_creators_job,
    "stage_posts": marts.stage_posts_job,
    "creator_posts": marts.creator_posts_job,
    "mart_top_likes": marts.mart_top_likes_job,
    "mart_top_views": marts.mart_top_views_job,
    "mart_monthly_posts": marts.mart_monthly_posts_job,
    "mart_top_tags": marts.mart_top_tags_job,
    "mart_calendar_monthly_posts": marts.mart_calendar_monthly_posts_job,
    "mart_creator_overview": marts.mart_creator_overview_job,
    "quality_report": marts.quality_report_job,
    "build_marts": marts.build_marts_job,
    # notebook feed reports
    "resolve_wiki_handles": notebook.resolve_wiki_handles_job,
    "wiki_link_inventory": notebook.wiki_link_inventory_job,
    "wiki_fetch_failures": notebook.wiki_fetch_failures_job,
    "recent_top_likes": notebook.recent_top_likes_job,
    "recent_top_views": notebook.recent_top_views_job,
    "unknown_authors": notebook.unknown_authors_job,
    "posts_per_month": notebook.posts_per_month_job,
    "posts_per_calendar_month": notebook.posts_per_calendar_month_job,
    "posts_per_month_wide": notebook.posts_per_month_wide_job,
    "top_tags": notebook.top_tags_job,
    "feed_author_activity": notebook.feed_author_activity_job,
    "validate_post_feed": notebook.validate_post_feed_job,
    "notebook_run": notebook.notebook_run_job,
    "raw_time_bounds": notebook.raw_time_bounds_job,
    "ingest_wiki_pages": notebook.ingest_wiki_pages_job,
    "ingest_post_feed": notebook.ingest_post_feed_job,
    # creator analytics
    "creator_tag_counts": analytics.creator_tag_counts_job,
    "creator_monthly_engagement": analytics.creator_monthly_engagement_job,
    "tag_engagement": analytics.tag_engagement_job,
    "creator_weekday_activity": analytics.creator_weekday_activity_job,
    "creator_summary": analytics.creator_summary_job,
    "posts_without_creator": analytics.posts_without_creator_job,
    "creators_without_posts": analytics.creators_without_posts_job,
    "latest_post_per_creator": analytics.latest_post_per_creator_job,
    "top_creators_by_views": analytics.top_creators_by_views_job,
    "monthly_tag_trends": analytics.monthly_tag_trends_job,
    "tag_variants": analytics.tag_variants_job,
    "tag_pairs": analytics.tag_pairs_job,
    "similar_creators": analytics.similar_creators_job,
    "breakout_posts": analytics.breakout_posts_job,
    "posts_since_cutoff": analytics.posts_since_cutoff_job,
    "post_month_spine": analytics.post_month_spine_job,
    "approx_distinct_tags": analytics.approx_distinct_tags_job,
    "approx_view_quantiles": analytics.approx_view_quantiles_job,
    "approx_top_tags_global": analytics.approx_top_tags_global_job,
    # seed list and raw-table constraints
    "load_active_seed": seed.load_active_seed_job,
    "seed_insert_missing": seed.seed_insert_missing_job,
    "load_seed_csv": seed.load_seed_csv_job,
    "seed_handle_collisions": seed.seed_handle_collisions_job,
    "check_raw_constraints": seed.check_raw_constraints_job,
    # landed records
    "upsert_posts": landing.upsert_posts_job,
    "replay_post_history": landing.replay_post_history_job,
    "post_metric_history": landing.post_metric_history_job,
    "duplicate_landed_records": landing.duplicate_landed_records_job,
    "quarantine_landed_records": landing.quarantine_landed_records_job,
    "extraction_run_summary": landing.extraction_run_summary_job,
    "title_changes": landing.title_changes_job,
    "view_growth_between_runs": landing.view_growth_between_runs_job,
    "creator_view_growth": landing.creator_view_growth_job,
    # stored API responses and the daily run
    "parse_channel_lookups": extraction.parse_channel_lookups_job,
    "parse_upload_playlists": extraction.parse_upload_playlists_job,
    "parse_playlist_items": extraction.parse_playlist_items_job,
    "playlist_page_order": extraction.playlist_page_order_job,
    "batch_video_ids": extraction.batch_video_ids_job,
    "parse_video_stats": extraction.parse_video_stats_job,
    "creator_extraction_status": extraction.creator_extraction_status_job,
    "channel_handle_conflicts": extraction.channel_handle_conflicts_job,
    "refresh_raw_creators": extraction.refresh_raw_creators_job,
    "refresh_raw_posts": extraction.refresh_raw_posts_job,
    "daily_run": extraction.daily_run_job,
    "fetch_api_responses": extraction.run_responses_job,
    "preview_refresh": extraction.preview_refresh_job,
    "delisted_posts": extraction.delisted_posts_job,
    "catch_up_runs": catch_up.catch_up_runs_job,
    "creator_source_coverage": audits.creator_source_coverage_job,
    "top_views_changes": audits.top_views_changes_job,
    "load_freshness": audits.load_freshness_job,
    "resume_extraction": extraction.resume_extraction_job,
    "creator_identities": identities.creator_identities_job,
    "erase_creators": identities.erase_creators_job,
    # streams
    "stream_upsert_posts": landed.stream_upsert_posts_job,
    "stream_monthly_posts": landed.stream_monthly_posts_job,
    "stream_tag_counts": landed.stream_tag_counts_job,
    "stream_parse_playlist_items": responses.stream_parse_playlist_items_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tubeledger.jobs", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--sort", help="columns to print the rows by, such as handle,rank")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    from tubeledger.session import build_session
    spark = build_session()
    df = JOBS[args.job](spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    (sort_report(df, args.sort.split(",")) if args.sort else df).show(args.show, truncate=False)
    # a run whose checks failed is an error to whatever scheduled it
    return int("run_status" in df.columns and not df.where("run_status = 'failed'").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
