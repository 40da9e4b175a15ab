"""Extract the main text from web pages using per-host consensus.

Scoring a page in isolation is unreliable: long teasers can outscore a short article. However, a host generates
its pages from a few templates. Each page therefore votes for the tag-and-class path of its best container, the
votes are aggregated per host, and the text is extracted from the winning paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feelift.llm.html_scoring import SCORED_PAGE_SCHEMA, score_page
from feelift.llm.text import whole_text
from feelift.operators.joins import broadcast_if_small, join_group_summary
from feelift.sources.scratch import stage
from feelift.sources.shipping import ship_library

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def _slice_blocks(span_sql: str) -> str:
    return f"slice(blocks, {span_sql}.first + 1, {span_sql}.end - {span_sql}.first)"


def _with_digests(spans_sql: str) -> str:
    return f"transform({spans_sql}, part -> struct(part.first, part.end, xxhash64({_slice_blocks('part')}) AS digest))"


_CONTAINS_SUSPECT_SQL = "holder.first <= suspect.first AND suspect.end <= holder.end AND holder.depth < suspect.depth"
_BOILERPLATE_CANDIDATES_SQL = f"""concat(
    {_with_digests("filter(holders, holder -> holder.doubtful)")},
    {_with_digests(f"filter(suspects, suspect -> exists(holders, holder -> {_CONTAINS_SUSPECT_SQL}))")})"""


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Extract the article from each page (``page_id``, ``url``, ``html``) as text blocks separated by blank lines.

    Returns ``page_id``, ``url``, ``host``, ``text``, the source ``path``, and whether that path was chosen
    ``by_consensus``. To win, a path needs at least ``min_votes``, ``min_share`` of its host's votes, and votes from
    half the pages that have prose under it. A page uses its own best path if that is a winner. Otherwise it uses the
    most-voted winner under which it has more prose than links, with ties broken lexicographically by path, and falls
    back to its own if there is none. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments
    are removed wherever the markup identifies them.

    The text comes from all containers on the path. Two kinds of element are boilerplate candidates: those whose
    names merely contain a boilerplate keyword, and bare sibling containers of the best one. They are dropped if they
    are links, or if their text appears with most (and at least two) of the host's distinct articles on that path.

    Null HTML or a page without prose gives an empty text and a null path. A page whose URL is null or has no
    host does not vote. Each input row, including duplicates, produces one output row and one vote. Other columns
    are ignored, and empty input gives empty output. Each page is parsed entirely in memory, regardless of size.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    scored_df = stage(_score_containers(pages), "scored-pages")
    winners_df = broadcast_if_small(_select_top_paths(scored_df, min_votes, min_share))
    is_own_path = "winner.vote.path_id = vote.path_id"
    is_candidate_path = "array_contains(paths, winner.vote.path_id)"
    winner = coalesce(
        *(
            expr(f"get(filter(winners, winner -> {predicate}), 0).vote")
            for predicate in (is_own_path, is_candidate_path)
        )
    )
    articles_df = (
        scored_df.join(winners_df, "host", "left")
        .withColumn("winner", winner)
        .withColumn("chosen", coalesce("winner", "vote"))
        .withColumn("path_id", col("chosen.path_id"))
        .withColumn(
            "holders",
            expr("filter(containers, container -> container.path_id = chosen.path_id)"),
        )
        .withColumn("doubts", expr(_BOILERPLATE_CANDIDATES_SQL))
    )
    is_boilerplate = "exists(dropped, part -> part.first <= holder.first + at AND holder.first + at < part.end)"
    content_blocks = f"transform(holders, holder -> filter({_slice_blocks('holder')}, (block, at) -> NOT {is_boilerplate}))"
    return (
        articles_df.join(
            broadcast_if_small(_detect_boilerplate(articles_df)),
            ["host", "path_id"],
            "left",
        )
        .withColumn(
            "dropped",
            expr("filter(doubts, part -> array_contains(boilerplate, part.digest))"),
        )
        .selectExpr(
            "page_id",
            "url",
            "host",
            f"array_join(flatten({content_blocks}), '\n\n') AS text",
            "chosen.path",
            "winner IS NOT NULL AS by_consensus",
        )
    )


def _score_containers(pages: DataFrame) -> DataFrame:
    ship_library(pages.sparkSession)
    page_type = to_arrow_type(DataType.fromDDL(SCORED_PAGE_SCHEMA))

    @arrow_udf(SCORED_PAGE_SCHEMA)
    def score(html_batch: pa.Array) -> pa.Array:
        return pa.array([score_page(html.as_py()) for html in html_batch], page_type)

    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    scored_df = pages.select(
        "page_id", "url", host.alias("host"), score(whole_text("html")).alias("page")
    )
    return scored_df.select("page_id", "url", "host", "page.*")


def _select_top_paths(
    scored_df: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return up to ``1 / min_share`` winning paths per host, best first. Votes are pre-aggregated before the shuffle."""
    votes_df = scored_df.select("host", "vote", "paths").dropna()
    totals_df = votes_df.groupBy("host").agg(count("*").alias("turnout"))
    matching_vote = when(col("path_id") == col("vote.path_id"), col("vote"))
    grouped_by_path = votes_df.select(
        "host", "vote", explode("paths").alias("path_id")
    ).groupBy("host", "path_id")
    counts_df = grouped_by_path.agg(
        count(matching_vote).alias("count"),
        count("*").alias("pages"),
        F.max(matching_vote).alias("vote"),
    )
    return (
        join_group_summary(
            counts_df.where(f"count >= {max(min_votes, 1)} AND 2 * count >= pages"),
            totals_df,
            ["host"],
        )
        .where(col("count") >= min_share * col("turnout"))
        .groupBy("host")
        .agg(
            expr(
                "sort_array(collect_list(struct(-count AS standing, vote.path, vote))) AS winners"
            )
        )
    )


def _detect_boilerplate(articles_df: DataFrame) -> DataFrame:
    """For each host and path, return the hashes of the boilerplate candidates that appear with most of its articles.

    Articles are identified by their best container and counted once, so duplicate pages keep all their sections.
    """
    votes_df = articles_df.dropna(subset=["host", "path_id"]).selectExpr(
        "host",
        "path_id",
        f"xxhash64(transform(filter(holders, part -> NOT part.doubtful), part -> {_slice_blocks('part')})) AS article",
        "doubts.digest AS siblings",
    )
    votes_df = stage(votes_df, "sibling-votes")
    keys = ["host", "path_id"]
    n_articles = count_distinct("article")
    grouped_by_sibling = votes_df.withColumn("sibling", explode("siblings")).groupBy(
        *keys, "sibling"
    )
    return (
        join_group_summary(
            grouped_by_sibling.agg(n_articles.alias("votes")),
            votes_df.groupBy(keys).agg(n_articles.alias("turnout")),
            keys,
        )
        .where("votes >= 2 AND 2 * votes > turnout")
        .groupBy(keys)
        .agg(collect_list("sibling").alias("boilerplate"))
    )
