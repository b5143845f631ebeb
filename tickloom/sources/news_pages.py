"""Extract headlines from the quote pages fetched from the three news sites."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    inline,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from tickloom.functions.text import absolute_url, strip
from tickloom.operators.picking import top_per_key
from tickloom.sources.json_bodies import is_http_ok
from tickloom.sources.markup import Layout, Selector, extract_links_by_layout

# Maximum number of stories per page. The limit is applied before filtering.
TOP_STORIES = 10


@dataclass(frozen=True)
class SiteConfig:
    """Parsing rules for a news site. Each page uses the first layout that has any matches."""

    layouts: tuple[Layout, ...]
    min_title_length: int = 20
    resolve_links: bool = True


# News sites in priority order, with their headline selectors.
SITES = {
    "primary": SiteConfig(
        (
            Layout(Selector("h3", "Mb(5px)")),
            Layout(Selector("a", "subtle-link")),
            Layout(
                Selector("a"),
                container=Selector("section", attribute=("data-test", "news-stream")),
            ),
        )
    ),
    "secondary": SiteConfig((Layout(Selector("a", "link")),)),
    "tertiary": SiteConfig(
        (
            Layout(
                Selector("tr"),
                container=Selector("table", "fullview-news-outer"),
                link=Selector("a"),
            ),
        ),
        min_title_length=1,
        resolve_links=False,
    ),
}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` of each successfully fetched page with a ``headlines`` array, without a shuffle."""
    valid_pages = pages.filter(
        is_http_ok() & col("source").isin(*SITES) & col("html").isNotNull()
    )
    matches = F.filter(_find_links("source", "html"), lambda links: size(links) > 0)

    def build_headline(link: Column, index: Column) -> Column:
        should_resolve = _site_setting("resolve_links") & (link["href"] != "")
        url = when(should_resolve, absolute_url(link["href"], "url")).otherwise(
            link["href"]
        )
        return struct(
            (index + 1).alias("item_rank"),
            strip(link["text"]).alias("title"),
            url.alias("url"),
        )

    def is_valid_headline(headline: Column) -> Column:
        return (length(headline["title"]) >= _site_setting("min_title_length")) & (
            headline["url"] != ""
        )

    headlines = F.filter(transform(get(matches, 0), build_headline), is_valid_headline)
    # The generator stops downstream filters on the headlines from parsing the page again.
    return valid_pages.select(
        *valid_pages.drop("html", "url").columns,
        explode(array(headlines)).alias("headlines")
    )


def extract_site_headlines(pages: DataFrame, source: str) -> DataFrame:
    """Extract the headlines for one site, deduplicating pages by ``page_id``."""
    parsed = parse_pages(pages.filter(col("source") == source))
    return page_headlines(parsed.dropDuplicates(["page_id"]))


def chosen_pages(pages: DataFrame) -> DataFrame:
    """Select the first page with headlines per run and symbol, ordered by site priority, then ``page_id``."""
    pages_with_headlines = parse_pages(pages).filter(size("headlines") > 0)
    site_priority = array_position(lit(list(SITES)), col("source"))
    return top_per_key(
        pages_with_headlines, ["run_date", "symbol"], [site_priority, "page_id"]
    )


def page_headlines(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per headline, keeping duplicate titles."""
    scraped_at = col("fetched_at").alias("scraped_at")
    return parsed.select(
        "page_id", "run_date", "symbol", inline("headlines"), "source", scraped_at
    )


def _site_setting(name: str) -> Column:
    site_values = (
        when(col("source") == source, getattr(site, name))
        for source, site in SITES.items()
    )
    return coalesce(*site_values)


def _find_links(source: str, html: str) -> Column:
    """Return the text and href of the page's top stories for each of its site's layouts."""
    layouts = {name: site.layouts for name, site in SITES.items()}
    return_type = pa.list_(
        pa.list_(pa.struct([("text", pa.string()), ("href", pa.string())]))
    )

    @arrow_udf("array<array<struct<text: string, href: string>>>")
    def find_links(sources: pa.Array, pages: pa.Array) -> pa.Array:
        pairs = zip(sources.to_pylist(), pages)
        return pa.array(
            [
                extract_links_by_layout(page.as_py(), layouts[site], TOP_STORIES)
                for site, page in pairs
            ],
            return_type,
        )

    return find_links(source, html)
