"""Encyclopedia pages: pick each page's fetched response, read its HTML and
find the video-channel links in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubeledger import schemas
from tubeledger.functions import HANDLE_CHARS, extract_handle

# Channel link kinds after "youtube.com/", as named in the link inventory.
# "channel/" is listed before "c/" so the longer prefix wins.
LINK_KINDS = {"@": "at", "user/": "user", "channel/": "channel", "c/": "c"}
LINK_PATTERN = r"youtube\.com/(@|user/|channel/|c/)(" + HANDLE_CHARS + ")"


def page_html(body: Column | str) -> Column:
    """HTML at ``parse.text["*"]`` of a page response; NULL for an error body (even one that also
    holds text), malformed JSON or a missing text field."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(~is_error_body(body), F.from_json(body, schemas.WIKI_BODY)["parse"]["text"]["*"])


def is_error_body(body: Column) -> Column:
    """Whether a response body is a JSON object with an ``error`` key."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), "error"), F.lit(False))


def latest_ok_responses(responses: DataFrame) -> DataFrame:
    """Per page name, the body of its latest status-200 response by
    ``fetched_at``."""
    return (responses.where(F.col("status") == 200)
            .groupBy("wiki_page")
            .agg(F.max_by("body", "fetched_at").alias("body")))


def resolve_wiki_handles(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """``user_id, wiki_page`` for every listed page, repeats kept.

    The handle is extracted from every successful response where it is read,
    and only (page, fetch time, handle) rows are shuffled to pick each page's
    latest response; the HTML never leaves the scan.  Pages without a usable
    response keep a NULL ``user_id``.
    """
    handles = (responses.where(F.col("status") == 200)
               .select("wiki_page", "fetched_at", extract_handle(page_html("body")).alias("user_id"))
               .groupBy("wiki_page")
               .agg(F.max_by("user_id", "fetched_at").alias("user_id")))
    return (pages.select("wiki_page")
            .join(handles, "wiki_page", "left")
            .select("user_id", "wiki_page"))


def link_inventory(responses: DataFrame) -> DataFrame:
    """Every channel link in each page's latest successfully parsed HTML, in
    page order: ``wiki_page, position, kind, target``.  Links are extracted
    where the HTML is read; only the link lists are shuffled."""
    html = page_html("body")
    parsed = (responses.where(F.col("status") == 200)
              .select("wiki_page", "fetched_at", html.alias("html"))
              .where(F.col("html").isNotNull())
              .select("wiki_page", "fetched_at", F.arrays_zip(
                  F.regexp_extract_all("html", F.lit(LINK_PATTERN), 1).alias("prefix"),
                  F.regexp_extract_all("html", F.lit(LINK_PATTERN), 2).alias("target"),
              ).alias("links"))
              .groupBy("wiki_page")
              .agg(F.max_by("links", "fetched_at").alias("links")))
    kinds = F.create_map(*[F.lit(x) for kv in LINK_KINDS.items() for x in kv])
    return parsed.select("wiki_page", F.posexplode("links").alias("pos", "link")).select(
        "wiki_page",
        (F.col("pos") + 1).cast("int").alias("position"),
        kinds[F.col("link.prefix")].alias("kind"),
        F.col("link.target").alias("target"))


def fetch_failures(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct listed page names whose latest response gives no page text,
    with ``reason``: ``no_fetch``, ``http_error``, ``error_body`` or
    ``malformed``.  Each response is classified where it is read; only the
    classification is shuffled."""
    body = F.col("body")
    kind = (F.when(F.col("status") != 200, "http_error")
            .when(page_html(body).isNotNull(), "ok")
            .when(is_error_body(body), "error_body")
            .otherwise("malformed"))
    latest = (responses.select("wiki_page", "fetched_at", kind.alias("kind"))
              .groupBy("wiki_page").agg(F.max_by("kind", "fetched_at").alias("kind")))
    names = pages.select("wiki_page").where(F.col("wiki_page").isNotNull()).distinct()
    joined = names.join(latest, "wiki_page", "left")
    reason = F.coalesce(F.col("kind"), F.lit("no_fetch"))
    return joined.select("wiki_page", reason.alias("reason")).where(F.col("reason") != "ok")
