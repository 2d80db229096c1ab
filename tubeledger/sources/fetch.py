"""Distributed fetching of API responses into a stored response log.

Requests are rows of a DataFrame; ``mapInPandas`` calls an injected
transport for each, so many tasks fetch in parallel (``partitions`` caps the
concurrency, and with it the request rate).  Playlists are followed page by
page within one task each, since every page names the next.  Each stage's
responses are written to the shared folder before the next stage reads them:
a task retry later in the run never repeats a fetch, and every attempt,
failed ones included, is kept in the log.

A transport is any callable ``(endpoint, request_key, page_token) ->
(status, body)``.  ``transport_factory`` is called once per task, so
connections are opened where they are used.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.functions import join_ids, strip_handle
from tubeledger.operators import api
from tubeledger.operators.staging import active_seed
from tubeledger.sources.sinks import write_new_version

Transport = Callable[[str, str, "str | None"], "tuple[int, str]"]
TransportFactory = Callable[[], Transport]

ATTEMPT_SCHEMA = ("endpoint string, request_key string, page_token string, status int, "
                  "body string, fetched_at timestamp")
RETRYABLE = frozenset({429, 500, 502, 503, 504})
_COLUMNS = ["endpoint", "request_key", "page_token", "status", "body", "fetched_at"]


class HttpTransport:
    """Plain HTTPS GET transport for the video API with a per-request timeout.

    The API key goes only into the request URL; it is never stored.
    """

    PATHS = {
        api.CHANNELS: ("channels", {"part": "snippet"}, "forHandle"),
        api.UPLOADS: ("channels", {"part": "contentDetails"}, "id"),
        api.PLAYLIST_ITEMS: ("playlistItems", {"part": "snippet"}, "playlistId"),
        api.VIDEOS: ("videos", {"part": "statistics,snippet"}, "id"),
    }

    def __init__(self, base_url: str, api_key: str | None = None, timeout: float = 10.0,
                 page_size: int = 50):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout
        self.page_size = page_size

    def __call__(self, endpoint: str, request_key: str, page_token: str | None) -> tuple[int, str]:
        path, params, key_param = self.PATHS[endpoint]
        query = {**params, key_param: request_key}
        if endpoint == api.PLAYLIST_ITEMS:
            query["maxResults"] = str(self.page_size)
            if page_token:
                query["pageToken"] = page_token
        if self.api_key:
            query["key"] = self.api_key
        url = f"{self.base_url}/{path}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _attempts(transport: Transport, endpoint: str, key: str, token: str | None, retries: int,
              backoff: float) -> list[tuple]:
    """Call until success or a non-retryable status; one row per attempt."""
    rows = []
    for i in range(retries + 1):
        try:
            status, body = transport(endpoint, key, token)
        except OSError as err:  # timeouts and connection failures
            status, body = 599, json.dumps({"error": {"message": str(err)}})
        rows.append((endpoint, key, token, int(status), body, _now()))
        if status not in RETRYABLE:
            break
        if backoff:
            time.sleep(backoff * (2 ** i))
    return rows


def fetch_responses(requests: DataFrame, transport_factory: TransportFactory,
                    partitions: int | None = None, retries: int = 3,
                    backoff: float = 1.0) -> DataFrame:
    """One row per attempt for every ``endpoint, request_key, page_token``
    request."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                token = r.page_token if isinstance(r.page_token, str) else None
                rows.extend(_attempts(transport, r.endpoint, r.request_key, token, retries, backoff))
            yield pd.DataFrame(rows, columns=_COLUMNS)

    reqs = requests.select("endpoint", "request_key", "page_token")
    if partitions:
        reqs = reqs.repartition(partitions)
    return reqs.mapInPandas(run, ATTEMPT_SCHEMA)


def fetch_pages(playlists: DataFrame, transport_factory: TransportFactory,
                partitions: int | None = None, retries: int = 3, backoff: float = 1.0) -> DataFrame:
    """Every page of each playlist (``playlist_id`` rows), following
    ``nextPageToken`` to the end; one row per attempt.  Playlists run in
    parallel, the pages of one playlist in sequence.  A token that comes again
    would never end; it raises an error."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            for playlist in pdf["playlist_id"]:
                token, seen = None, set()
                while True:
                    tries = _attempts(transport, api.PLAYLIST_ITEMS, playlist, token, retries, backoff)
                    yield pd.DataFrame(tries, columns=_COLUMNS)
                    status, body = tries[-1][3], tries[-1][4]
                    if status != 200:
                        break
                    try:
                        token = json.loads(body).get("nextPageToken")
                    except ValueError:
                        token = None
                    if not token:
                        break
                    if token in seen:
                        raise ValueError(f"playlist {playlist} repeats page token {token}")
                    seen.add(token)

    pl = playlists.select("playlist_id").distinct()
    if partitions:
        pl = pl.repartition(partitions)
    return pl.mapInPandas(run, ATTEMPT_SCHEMA)


def _stored(df: DataFrame, run_date: date, stage: str) -> DataFrame:
    """Write one stage's attempts once and read them back."""
    out = df.withColumn("run_date", F.lit(run_date))
    return write_new_version(out, "fetch", stage)[1]


def _as_log(attempts: DataFrame) -> DataFrame:
    """Attempts with the response log's columns, including ``response_id``."""
    return attempts.select(F.monotonically_increasing_id().alias("response_id"), "run_date",
                           "endpoint", "request_key", "page_token", "status", "body", "fetched_at")


def fetch_run(spark: SparkSession, seed: DataFrame, transport_factory: TransportFactory,
              run_date: date, partitions: int | None = None, retries: int = 3,
              backoff: float = 1.0) -> DataFrame:
    """Fetch everything one extraction run needs and return its response log:
    handle lookups of active seed creators, channel details of found
    channels, all pages of their uploads playlists and statistics for kept
    videos in batches of fifty."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        return _stored(fetch_responses(df, transport_factory, partitions, retries, backoff),
                       run_date, name)

    nul = F.lit(None).cast("string")
    handles = active_seed(seed).select(F.lit(api.CHANNELS).alias("endpoint"),
                                       strip_handle("handle").alias("request_key"),
                                       nul.alias("page_token"))
    lookups = stage(handles, "channels")
    channels = api.parse_channel_lookups(_as_log(lookups)).where(F.col("channel_id").isNotNull())
    details = stage(channels.select(F.lit(api.UPLOADS).alias("endpoint"),
                                    F.col("channel_id").alias("request_key"),
                                    nul.alias("page_token")).distinct(), "uploads")
    playlists = api.parse_upload_playlists(_as_log(details)).where(
        F.col("uploads_playlist").isNotNull()).select(F.col("uploads_playlist").alias("playlist_id"))
    pages = _stored(fetch_pages(playlists, transport_factory, partitions, retries, backoff),
                    run_date, "pages")
    batches = api.batch_video_ids(_as_log(pages))
    stats = stage(batches.select(F.lit(api.VIDEOS).alias("endpoint"),
                                 join_ids("ids").alias("request_key"),
                                 nul.alias("page_token")), "videos")
    log = _as_log(lookups.unionByName(details).unionByName(pages).unionByName(stats))
    return write_new_version(log, "fetch", "responses")[1]


WIKI_PARSE = "parse"


class WikiHttpTransport:
    """HTTPS GET transport for an encyclopedia's page-parse API: the page's
    rendered HTML is returned under ``parse.text["*"]``.  Such APIs ask callers to say who they are,
    so ``user_agent`` goes out with every request."""

    def __init__(self, api_url: str, user_agent: str, timeout: float = 10.0):
        self.api_url = api_url
        self.user_agent = user_agent
        self.timeout = timeout

    def request(self, page: str) -> urllib.request.Request:
        """The request for one page."""
        query = urllib.parse.urlencode({"action": "parse", "page": page, "format": "json",
                                        "prop": "text"})
        return urllib.request.Request(f"{self.api_url}?{query}", headers={"User-Agent": self.user_agent})

    def __call__(self, endpoint: str, page: str, page_token: str | None) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(self.request(page), timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def fetch_wiki_pages(pages: DataFrame, transport_factory: TransportFactory,
                     partitions: int | None = None, retries: int = 3,
                     backoff: float = 1.0) -> DataFrame:
    """Fetch every distinct listed page name once, in parallel; one row per
    attempt, shaped like the stored page responses (``wiki_page, status,
    body, fetched_at``).  NULL and empty names are not requested."""
    requests = (pages.select("wiki_page").where(F.length("wiki_page") > 0).distinct()
                .select(F.lit(WIKI_PARSE).alias("endpoint"), F.col("wiki_page").alias("request_key"),
                        F.lit(None).cast("string").alias("page_token")))
    attempts = fetch_responses(requests, transport_factory, partitions, retries, backoff)
    return attempts.select(F.col("request_key").alias("wiki_page"), "status", "body", "fetched_at")
