"""News ingestion: stage fetched articles by day, load them into one table, and aggregate them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import BatchFolder
from millrace.functions.text import substring_before_last
from millrace.functions.times import date_key, is_in_dates
from millrace.plans.ingest.dated import resolve_records_folder
from millrace.sources.feeds import Feed, count_lines_per_day
from millrace.sources.fields import ISO_TIME, TEXT
from millrace.warehouse.statements import copy_into
from millrace.workspace import Workspace

NEWS = Feed(
    "news",
    "json",
    {
        "title": TEXT,
        "published_at": ISO_TIME,
        "url": TEXT,
        "source": {"name": TEXT},
        "author": TEXT,
        "image_url": TEXT,
        "content": TEXT,
    },
)
PARTS = 10**9


def load_articles(
    workspace: Workspace, raw_articles: DataFrame, daily_counts: Mapping[date, int]
) -> DataFrame:
    """Stage each day's new articles, load the newly staged batches, and return the table."""
    stage = BatchFolder(workspace.spark, workspace.path("stage", "news"), "part")
    table = workspace.table("news_articles")
    backlog = table.backlog(daily_counts)
    articles = raw_articles.filter(is_in_dates("file_date", backlog.due)).select(
        "record_id",
        "title",
        "published_at",
        "url",
        F.col("source.name").alias("source_name"),
        "author",
        "image_url",
        F.coalesce(substring_before_last(F.col("content"), "."), F.lit("")).alias(
            "content"
        ),
        # Combine the date key with the staged batch count so that part numbers are never reused.
        (date_key("file_date").cast("long") * PARTS + len(stage.numbers())).alias(
            "part"
        ),
    )
    is_pending_day = F.expr(f"part DIV {PARTS}").isin(
        [int(f"{day:%Y%m%d}") for day in backlog.due]
    )
    staged = stage.read("record_id long, part long").filter(is_pending_day)
    stage.add_all(articles.join(staged, "record_id", "left_anti"))
    copy_into(table, stage, *backlog.runs())
    table.create(articles.drop("part").schema)
    return table.read()


def news_articles_load(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Flatten the fetched articles, trim their content to the last full sentence and load them.

    Reads from the archive or from the dated files in ``landing``. Fetched content is often
    truncated, so the last period and everything after it are removed. Content without a period
    is left unchanged. Returns the article table.
    """
    workspace = workspace or Workspace.fresh(spark)
    archive_dir = resolve_records_folder(workspace, data_dir, landing)
    daily_counts = count_lines_per_day(spark, archive_dir, NEWS)[NEWS.name]
    return load_articles(workspace, NEWS.read(spark, archive_dir), daily_counts)


def news_source_summary(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the article count and publication date range per news source.

    Loads new articles first, then overwrites the summary table. Articles without a source are
    grouped under null.
    """
    workspace = workspace or Workspace.fresh(spark)
    articles = news_articles_load(spark, data_dir, workspace)
    summary = articles.groupBy(F.col("source_name").alias("news_source")).agg(
        F.count("*").alias("article_count"),
        F.min("published_at").alias("earliest_article_date"),
        F.max("published_at").alias("latest_article_date"),
    )
    return workspace.database.replace("news_source_summary", summary)


def news_author_activity(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the article count, latest publication date and distinct source count per author.

    Loads new articles first, then overwrites the author table. Articles without an author are
    excluded, and author names are case-sensitive.
    """
    workspace = workspace or Workspace.fresh(spark)
    articles_with_author = news_articles_load(spark, data_dir, workspace).filter(
        "author IS NOT NULL"
    )
    activity = articles_with_author.groupBy("author").agg(
        F.count("*").alias("article_count"),
        F.max("published_at").alias("latest_article_date"),
        F.count_distinct("source_name").alias("distinct_sources"),
    )
    return workspace.database.replace("news_author_activity", activity)
