"""Jobs over a folder's ``pages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.llm.url_rules import judge_urls
from partyframe.llm.warc import normalise_archives, read_pages, write_archives
from partyframe.session import scratch_path

#: (verdict, host, path): a rule holds for its host and all subdomains.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make these readable by record, and report each page as read back from them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_archives(spark, pages, "page_id", "url", "html", scratch_path(spark, "warc"))
    found = read_pages(normalise_archives(spark, archives))
    return found.select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(spark, spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "url", rules).withColumnRenamed("page", "page_id")
