"""Reconstruct a poll's listings, fetched products and sellers from its stored HTTP responses.

A run pages through each configured category's listing, requests every listed product, and requests the follower count
of each product's seller. A request has one response per run, but the stored row may be duplicated or missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import evaluate_once
from shelftrace.functions.json_values import (
    array_schema,
    as_integer,
    as_number,
    as_text,
    is_object,
    member,
    object_schema,
    object_size,
    parse_json,
    parse_large_object,
)
from shelftrace.functions.times import seconds_between
from shelftrace.operators.frames import alias_columns, union_by_name
from shelftrace.operators.joins import join_lookup

# Maximum number of products a run takes from the top of each category's listing.
PRODUCTS_PER_CATEGORY = 250

HTTP_OK = 200
HTTP_THROTTLED = 429

LISTING_KEY = ("run_id", "category_id")
PRODUCT_REQUEST_KEY = ("run_id", "product_id")
_EMPTY_OBJECT_PATTERN = r"\A\s*\{\s*\}"


@dataclass(frozen=True)
class Responses:
    """The configured categories and the stored responses of the three endpoints."""

    categories: DataFrame
    listing_pages: DataFrame
    product_responses: DataFrame
    follower_responses: DataFrame


def _when_http_ok(parsed_body: Column) -> Column:
    return evaluate_once(F.when(F.col("status") == HTTP_OK, parsed_body))


def _rate_per_second(count: Column, seconds: Column) -> Column:
    return F.when(seconds > 0, count / seconds).otherwise(0.0)


def _prepare_category_lookup(categories: DataFrame) -> DataFrame:
    """Prepare the categories for a broadcast join. They come from configuration and do not grow with the data."""
    return F.broadcast(
        categories.selectExpr(
            "id AS category_id", "name AS category_name", "list_order"
        )
    )


def parse_listed_products(
    responses: Responses, limit: int = PRODUCTS_PER_CATEGORY
) -> DataFrame:
    """Return the first ``limit`` listing entries per run and configured category, numbered by ``slot``.

    Pagination starts at page 1 and stops before the first missing, failed or empty page, or after the first page
    marked as the last. An entry without an id still occupies a slot, and duplicate ids are kept.
    """
    page = F.col("page")
    body_schema = object_schema(
        data=array_schema(object_schema("id")),
        paging=object_schema("current_page", "last_page"),
    )
    current_page, last_page = (
        F.coalesce(as_integer(F.col(f"body.paging.{key}")), page)
        for key in ("current_page", "last_page")
    )
    product_ids = F.transform("body.data", lambda entry: entry["id"].try_cast("string"))
    # Each page read fills at least one slot, so pages beyond the limit can be skipped. This also bounds the window below.
    pages = (
        responses.listing_pages.filter(page.between(1, limit))
        .withColumn("body", _when_http_ok(parse_json(F.col("body"), body_schema)))
        .filter(F.array_size("body.data") > 0)
        .select(
            *LISTING_KEY,
            page,
            product_ids.alias("ids"),
            (current_page >= last_page).alias("is_last"),
        )
        .distinct()
    )

    page_window = Window.partitionBy(*LISTING_KEY).orderBy(page)
    preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    is_reachable = (F.row_number().over(page_window) == page) & (
        F.count_if("is_last").over(preceding_window) == 0
    )
    slot_offset = F.coalesce(
        F.sum(F.array_size("ids")).over(preceding_window), F.lit(0)
    )
    return (
        pages.withColumns({"reached": is_reachable, "slots_taken": slot_offset})
        .filter("reached")
        .join(_prepare_category_lookup(responses.categories), "category_id")
        .select("*", F.posexplode("ids").alias("position", "product_id"))
        .withColumn("slot", F.col("slots_taken") + F.col("position") + 1)
        .filter(F.col("slot") <= limit)
        .select(*LISTING_KEY, "slot", page, "category_name", "product_id")
    )


def parse_product_responses(product_responses: DataFrame) -> DataFrame:
    """Return one row per product request. ``success`` is true for an HTTP 200 response with a non-empty JSON object."""
    product = F.col("product")
    seller = F.col("product.current_seller")
    seller_fields = {
        "id": as_integer(member(seller, "$.id")),
        "name": as_text(member(seller, "$.name")),
        "store_id": as_integer(member(seller, "$.store_id")),
        "link": as_text(member(seller, "$.link")),
    }
    output_columns = {
        "success": F.isnotnull(product) & ~F.col("body").rlike(_EMPTY_OBJECT_PATTERN),
        "details_id": as_integer(product["id"]),
        "name": as_text(product["name"]),
        "price": as_number(product["price"]),
        "seller": F.when(
            object_size(seller) > 0, F.struct(*alias_columns(seller_fields))
        ),
    }
    parsed_body = parse_large_object(
        F.col("body"), "id", "name", "price", "current_seller"
    )
    return (
        product_responses.withColumn("product", _when_http_ok(parsed_body))
        .select(*PRODUCT_REQUEST_KEY, "fetched_at", *alias_columns(output_columns))
        .dropDuplicates(list(PRODUCT_REQUEST_KEY))
    )


def get_product_bodies(product_responses: DataFrame) -> DataFrame:
    """Return the raw ``body`` of each product request that returned HTTP 200."""
    ok_responses = product_responses.filter(F.col("status") == HTTP_OK)
    return ok_responses.select(*PRODUCT_REQUEST_KEY, "body").dropDuplicates(
        list(PRODUCT_REQUEST_KEY)
    )


def parse_follower_counts(follower_responses: DataFrame) -> DataFrame:
    """Parse the follower count per run and seller, where available. The endpoint omits keys when the count is 0."""
    json_paths = ["$", "$.data", "$.data.following", "$.data.following.total_follower"]
    nodes = [member(F.col("answer"), path) for path in json_paths]
    missing_key_defaults = (
        F.when(is_object(parent) & F.isnull(child), 0)
        for parent, child in zip(nodes, nodes[1:])
    )
    return (
        follower_responses.filter(F.col("seller_id") != 0)
        .withColumn("answer", _when_http_ok(parse_json(F.col("body"))))
        .groupBy("run_id", "seller_id")
        .agg(
            F.max(F.coalesce(as_integer(nodes[-1]), *missing_key_defaults)).alias(
                "total_follower"
            )
        )
    )


def with_followers(df: DataFrame, follower_responses: DataFrame) -> DataFrame:
    """Add ``total_follower`` from the same run to the ``seller`` struct of ``parse_product_responses`` rows."""
    keyed_df = df.withColumn("seller_id", F.col("seller.id"))
    joined_df = join_lookup(
        keyed_df,
        parse_follower_counts(follower_responses),
        "run_id",
        "seller_id",
        how="left",
    )
    enriched_df = joined_df.withColumn(
        "seller", F.col("seller").withField("total_follower", F.col("total_follower"))
    )
    return enriched_df.select(*df.columns)


def get_sellers_with_followers(responses: Responses) -> DataFrame:
    """Return the seller and same-run follower count for each fetched product that has a seller, listed or not."""
    products_with_seller = parse_product_responses(responses.product_responses).filter(
        F.isnotnull("seller")
    )
    return with_followers(products_with_seller, responses.follower_responses).select(
        *PRODUCT_REQUEST_KEY,
        F.col("seller.id").alias("seller_id"),
        F.col("seller.name").alias("seller_name"),
        "seller.store_id",
        F.col("seller.link").alias("seller_link"),
        "seller.total_follower",
    )


def build_fetch_outcomes(
    responses: Responses, limit: int = PRODUCTS_PER_CATEGORY
) -> DataFrame:
    """Left join the listed products to their parsed responses. ``success`` is false if there is no response."""
    fetched_products = parse_product_responses(responses.product_responses)
    outcomes = parse_listed_products(responses, limit).join(
        fetched_products, list(PRODUCT_REQUEST_KEY), "left"
    )
    return outcomes.fillna({"success": False})


def compute_category_stats(responses: Responses, outcomes: DataFrame) -> DataFrame:
    """Compute counts, duration in seconds and throughput per run and configured category, even one without pages.

    The duration is measured from the category's first listing page to its last listing or product response.
    """
    # The configured category list is small, so its ids can be attached to every run as an array.
    category_ids = responses.categories.agg(F.collect_list("id")).scalar()
    runs = (
        responses.listing_pages.select("run_id")
        .distinct()
        .withColumn("category_ids", category_ids)
    )
    events = union_by_name(
        [
            runs.select("run_id", F.explode("category_ids").alias("category_id")),
            responses.listing_pages.select(
                *LISTING_KEY, "fetched_at", F.col("fetched_at").alias("page_fetched_at")
            ),
            outcomes.select(*LISTING_KEY, "fetched_at", "success"),
        ]
    )
    total = F.count("success")
    successful = F.count_if("success")
    duration = F.coalesce(
        seconds_between(F.min("page_fetched_at"), F.max("fetched_at")).cast("double"),
        F.lit(0.0),
    )
    stats = {
        "total": total,
        "successful": successful,
        "failed": total - successful,
        "duration": duration,
        "products_per_second": _rate_per_second(total, duration),
    }
    stats_df = (
        events.groupBy(*LISTING_KEY)
        .agg(*alias_columns(stats))
        .join(_prepare_category_lookup(responses.categories), "category_id")
    )
    return stats_df.select(*LISTING_KEY, "category_name", "list_order", *stats)


def run_stats(responses: Responses, outcomes: DataFrame) -> DataFrame:
    """Compute counts, duration (first to last response) and throughput for each run that has listing pages."""
    events = union_by_name(
        [
            responses.listing_pages.select("run_id", "fetched_at", "page"),
            responses.product_responses.select("run_id", "fetched_at"),
            responses.follower_responses.select("run_id", "fetched_at"),
            outcomes.select("run_id", "success"),
        ]
    )
    start = F.min("fetched_at")
    end = F.max("fetched_at")
    total = F.count("success")
    successful = F.count_if("success")
    duration = seconds_between(start, end).cast("double")
    stats = {
        "start_time": start,
        "end_time": end,
        "total_categories": F.lit(responses.categories.count()).cast("bigint"),
        "total_products": total,
        "successful_products": successful,
        "failed_products": total - successful,
        "duration_seconds": duration,
        "overall_speed": _rate_per_second(total, duration),
    }
    return (
        events.groupBy("run_id")
        .agg(F.count("page").alias("pages"), *alias_columns(stats))
        .filter("pages > 0")
        .drop("pages")
    )
