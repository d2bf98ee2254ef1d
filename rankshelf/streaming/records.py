"""Streaming jobs for the record feed, which contains repeated crawler fetches of product records.

A product's *latest* fetch is the one with the greatest ``(fetched_at, fetch_id)``, regardless of arrival order.
Each job writes the tables named in its docstring under ``output``. See ``start_foreach_batch`` for ``interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rankshelf.analytics.leaders import best_sellers_by_group
from rankshelf.analytics.similar import filter_better_ranked
from rankshelf.dump.records import parse_record_texts
from rankshelf.dump.tables import (
    PRODUCT_COLUMNS,
    get_required_header_kinds,
    extract_similar_edges,
)
from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import IS_RANKED
from rankshelf.operators.filters import filter_ranked, group_name
from rankshelf.operators.joins import skew_join
from rankshelf.schemas import get_column_names
from rankshelf.sources.versioned import VersionedTable, open_tables
from rankshelf.streaming.feeds import deduplicate_feed, start_foreach_batch


def _get_latest_fetches(fetches: DataFrame, *keys: str) -> DataFrame:
    """Track the latest fetch per key in streaming state. In update mode, a batch emits only the keys it updated."""
    agg_exprs = named_exprs(
        latest=f"max_by(struct({', '.join(fetches.columns)}), struct(fetched_at, fetch_id))"
    )
    return fetches.groupBy(*keys).agg(*agg_exprs).select("latest.*")


def upsert_products(
    fetches: DataFrame, products: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest fetches into a copy of ``products``, routing fetches without an ASIN to ``quarantine``."""
    products_table, quarantine_table = open_tables(
        fetches.sparkSession, output, "products", "quarantine"
    )
    output_columns = (*PRODUCT_COLUMNS, "fetch_id", "fetched_at")
    if not products_table.exists():
        null_fetch_columns = named_exprs(
            fetch_id="CAST(NULL AS bigint)", fetched_at="CAST(NULL AS timestamp_ntz)"
        )
        products_table.replace(products.select(*PRODUCT_COLUMNS, *null_fetch_columns))

    def process_batch(batch_df: DataFrame, source: str) -> None:
        products_table.upsert(
            batch_df.where("asin IS NOT NULL").select(*output_columns), ["asin"], source
        )
        quarantine_table.upsert(
            batch_df.where("asin IS NULL").select("unusable.*"), ["fetch_id"], source
        )

    parsed_df = parse_record_texts(
        fetches, get_required_header_kinds(PRODUCT_COLUMNS)
    ).selectExpr(
        *output_columns,
        f"IF(asin IS NULL, struct({', '.join(get_column_names('record_feed'))}), NULL) AS unusable",
    )
    return start_foreach_batch(
        _get_latest_fetches(parsed_df, "asin", "unusable.fetch_id"),
        process_batch,
        output,
        interval,
        "update",
    )


def maintain_best_sellers(
    fetches: DataFrame, output: str, interval: str | None = None, k: int = 10
) -> StreamingQuery:
    """Publish each group's top ``k`` to ``best_sellers`` after every batch, and upsert all ranks into ``standings``.

    The top k is computed incrementally from the previous result and the batch. A group is recomputed from
    ``standings`` only when one of its best sellers drops, since only then can a product outside the batch move up.
    """
    standings_table, best_sellers_table = open_tables(
        fetches.sparkSession, output, "standings", "best_sellers"
    )
    rank_columns = ("asin", "product_group", "salesrank", "fetch_id")

    def process_batch(batch_df: DataFrame, source: str) -> None:
        standings_table.upsert(batch_df, ["asin"], source)
        candidates_df = updates_df = batch_df.select(*rank_columns)
        if best_sellers_table.exists():
            previous_df = best_sellers_table.read().select(*rank_columns)
            candidates_df = updates_df.unionByName(
                previous_df.join(updates_df, "asin", "left_anti")
            )
            stale_groups_df = _find_groups_with_rank_drops(previous_df, updates_df)
            if not stale_groups_df.isEmpty():
                reloaded_df = skew_join(
                    standings_table.read(),
                    stale_groups_df,
                    "product_group",
                    "left_semi",
                ).select(*rank_columns)
                candidates_df = skew_join(
                    candidates_df, stale_groups_df, "product_group", "left_anti"
                ).unionByName(reloaded_df)
        best_sellers_table.replace(
            best_sellers_by_group(
                candidates_df, k=k, match="exact", ties=["asin"], keep=["fetch_id"]
            ),
            source,
        )

    parsed_df = parse_record_texts(fetches, ["group", "salesrank"]).withColumn(
        "product_group", group_name("token")
    )
    ranks_df = parsed_df.where("asin IS NOT NULL").select(*rank_columns, "fetched_at")
    return start_foreach_batch(
        _get_latest_fetches(ranks_df, "asin"), process_batch, output, interval, "update"
    )


def _find_groups_with_rank_drops(
    best_sellers_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return the groups in which a best seller now ranks worse, is unranked or has left the group."""
    previous_df = best_sellers_df.selectExpr(
        "asin", "product_group AS listed_group", "salesrank AS listed_rank"
    )
    is_same_or_better = (
        f"product_group = listed_group AND {IS_RANKED} AND salesrank <= listed_rank"
    )
    return (
        updates_df.join(previous_df, "asin")
        .where(f"({is_same_or_better}) IS NOT TRUE")
        .selectExpr("listed_group AS product_group")
    )


def emit_better_selling(
    fetches: DataFrame, products: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append to ``better_selling`` each fetch's similar ``products`` that rank better than the fetched sales rank."""
    table = VersionedTable(fetches.sparkSession, f"{output}/better_selling")

    def process_batch(batch_df: DataFrame, source: str) -> None:
        table.append(filter_better_ranked(batch_df, filter_ranked(products)), source)

    deduplicated_df = deduplicate_feed(fetches, "fetch_id", "fetched_at", "record_text")
    parsed_df = parse_record_texts(deduplicated_df, ["salesrank", "similar"])
    ranked_df = (
        filter_ranked(parsed_df)
        .where("asin IS NOT NULL")
        .withColumnRenamed("salesrank", "source_salesrank")
    )
    edges_df = extract_similar_edges(
        ranked_df, keep=["fetch_id", "fetched_at", "source_salesrank"]
    )
    return start_foreach_batch(edges_df, process_batch, output, interval)
