"""Jobs over stored web pages: page fields, links, navigation items and clean text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.operators.extract import Element, extract, records
from lumen.sources.tables import load


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "pages")


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per page: text of its first <title> and first <h1>, NULL when absent."""
    return records(pages(spark, data_dir), {"title": Element("title"), "heading": Element("h1")}).drop("seq")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor with its text, raw href, absolute URL and last path segment."""
    return extract(pages(spark, data_dir), "links")


def page_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per navigation list item with its text and the absolute URL of its link."""
    items = records(pages(spark, data_dir), {"text": Element("li"), "link": Element("a", take="href")}, each=Element("li", within="nav"))
    return items.select("page_id", "seq", "text", items.link.alias("url"))


def page_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text after removing advert blocks, scripts, styles, the head, navigation and footers."""
    return extract(pages(spark, data_dir), "clean_text")
