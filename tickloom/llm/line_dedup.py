"""Remove boilerplate lines that repeat across many pages of a site, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    log2,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tickloom.llm.lineage import settle, settle_sized
from tickloom.llm.texts import WHITE_SPACE
from tickloom.operators.skew import broadcast_or_salted_join


def drop_boilerplate_lines(
    pages: DataFrame, host: Column | str, max_ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Remove from ``text`` every line that appears on more than ``max_ratio`` of the pages of its ``host``.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their text. Lines are
    split on line feeds, trimmed of whitespace and compared by a 64-bit hash. Blank lines are kept.

    Every row is returned with its other columns, plus ``n_lines`` and ``n_dropped_lines``, which overwrite existing
    columns of those names. Every row counts as a page, including duplicates, and rows with a null host form one
    site. A null text stays null and has 0 lines. For web pages, ``host`` can be :func:`extract_host` of the URL.
    """
    site_key = xxhash64(host)
    boilerplate, size_bytes = settle_sized(
        _find_boilerplate_hashes(pages, site_key, max_ratio, min_pages),
        8 * size("hashes"),
    )
    rows = pages.select(site_key.alias("site"), struct("*").alias("page"))
    rows = broadcast_or_salted_join(rows, boilerplate, ["site"], "left", size_bytes)

    rows = rows.withColumn("lines", split("page.text", "\n"))
    rows = rows.withColumn(
        "kept", F.filter("lines", lambda line: ~_is_boilerplate_hash(_line_hash(line)))
    )
    output_columns = {
        "text": array_join("kept", "\n"),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("bigint"),
        "n_dropped_lines": coalesce(
            array_size("lines") - array_size("kept"), lit(0)
        ).cast("bigint"),
    }
    page = col("page")
    for name, value in output_columns.items():
        page = page.withField(name, value)
    return rows.select(inline(array(page)))


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def _find_boilerplate_hashes(
    pages: DataFrame, site_key: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's sorted boilerplate line ``hashes`` and the ``steps`` for a binary search over them.

    Regardless of site size, the number of hashes is less than the average lines per page divided by ``max_ratio``.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive.")
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    lines = pages.select(site_key.alias("site"), explode(hashes).alias("hash"))
    line_counts = (
        lines.filter(col("hash") != _line_hash(lit(""))).groupBy("site", "hash").count()
    )
    page_counts, size_bytes = settle_sized(
        pages.groupBy(site_key.alias("site")).agg(count("*").alias("total"))
    )
    repeated = broadcast_or_salted_join(
        settle(line_counts.filter(col("count") >= min_pages)),
        page_counts,
        ["site"],
        "inner",
        size_bytes,
    )
    frequent = repeated.filter(col("count") / col("total") > max_ratio)
    site_hashes = frequent.groupBy("site").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    exponents = sequence(ceil(log2(size("hashes"))), lit(0), lit(-1))
    return site_hashes.withColumn(
        "steps", transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _is_boilerplate_hash(line_hash: Column) -> Column:
    """Check membership in the site's ``hashes`` by binary search, to avoid quadratic time on very long pages."""

    def advance_search(state: Column, step: Column) -> Column:
        next_index = state["at"] + step
        index = when(
            get("hashes", next_index) <= state["wanted"], next_index
        ).otherwise(state["at"])
        return struct(index.alias("at"), state["wanted"].alias("wanted"))

    initial_state = struct(lit(0).alias("at"), line_hash.alias("wanted"))
    found = aggregate(
        "steps",
        initial_state,
        advance_search,
        lambda state: get("hashes", state["at"]) == state["wanted"],
    )
    return coalesce(found, lit(False))
