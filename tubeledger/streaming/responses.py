"""Stream over the API response log: playlist pages are taken up as their
responses arrive.

The state store keeps, per playlist-page request, the parsed items of its latest
successful response, without the rest of the body; a later success for the same request replaces the earlier page.
Items are read from the pages reachable from each playlist's first page, so
pages that arrive before the page pointing to them are picked up once the
chain connects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger import schemas
from tubeledger.operators import api
from tubeledger.session import configure
from tubeledger.streaming.landed import run_dirs, table_files
from tubeledger.streaming.state import ChangeLog, run_to_completion


def read_response_stream(spark: SparkSession, directory: str, file_pattern: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The response log as a stream of Parquet files in ``directory``."""
    reader = spark.readStream.schema(schemas.API_RESPONSES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)


def stream_parse_playlist_items(spark: SparkSession, responses_dir: str, log_root: str,
                                checkpoint: str, file_pattern: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Items of the effective, reachable playlist pages seen so far."""
    stream = read_response_stream(spark, responses_dir, file_pattern, files_per_batch)
    pages = stream.where((F.col("endpoint") == api.PLAYLIST_ITEMS) & (F.col("status") == 200))
    body = F.from_json("body", schemas.PLAYLIST_BODY)
    page = F.struct("response_id", body["nextPageToken"].alias("next_token"), body["items"].alias("items"))
    updates = pages.groupBy(*api.REQUEST).agg(
        F.max_by(page, F.struct("fetched_at", "response_id")).alias("r"))
    current = run_to_completion(updates, ChangeLog(spark, log_root, api.REQUEST), checkpoint,
                                "playlist_items")
    if current is None:
        return api.parse_playlist_items(spark.createDataFrame([], schemas.API_RESPONSES))
    parsed = current.select(F.col("request_key").alias("playlist_id"), "page_token", "r.*")
    return api.parse_playlist_items(current, api.ordered_pages(parsed))


def stream_parse_playlist_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return stream_parse_playlist_items(spark, table_files(base_dir, "api_responses"),
                                       *run_dirs(spark, "playlist_pages", base_dir, "api_responses"))
