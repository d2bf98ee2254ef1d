"""Load a text dump into a persistent catalog, so that it is parsed once and can be queried repeatedly."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rankshelf.dump.inspection import find_format_errors
from rankshelf.dump.records import DUMP_SORT_KEYS, split_records
from rankshelf.dump.tables import PRODUCT_COLUMNS, build_catalog_tables
from rankshelf.functions.expressions import named_exprs
from rankshelf.schemas import CATALOG_KEYS
from rankshelf.sources.catalog import Catalog
from rankshelf.sources.dump_files import scan_lines
from rankshelf.sources.scratch import Workspace
from rankshelf.sources.versioned import VersionedTable, open_tables


def load_catalog(spark: SparkSession, dump_path: str, output_dir: str) -> Catalog:
    """Overwrite the four catalog tables under ``output_dir`` with the contents of the dump.

    Records with a missing asin, and duplicates of an earlier asin, go to ``<output_dir>/quarantine`` with their source
    position and rejection reason. The four tables are published atomically, after all have been written and have
    passed the unique key check.
    """
    catalog = Catalog(spark, output_dir)
    with Workspace() as workspace:
        records = (
            split_records(scan_lines(spark, dump_path, workspace))
            .with_rejections(workspace)
            .saved(workspace)
        )
        rejected = (
            records.where("rejection IS NOT NULL")
            .headers()
            .withColumnRenamed("rejection", "reason")
        )
        VersionedTable(spark, f"{output_dir}/quarantine").replace(
            rejected.select(*DUMP_SORT_KEYS, "reason", *PRODUCT_COLUMNS)
        )
        catalog.publish(
            build_catalog_tables(records.where("rejection IS NULL")), check_unique_keys
        )
    return catalog


def check_unique_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if any catalog table contains duplicate keys."""
    duplicates = (
        df.groupBy(*CATALOG_KEYS[name])
        .count()
        .where("count > 1")
        .selectExpr(f"'{name}' AS name")
        for name, df in tables.items()
    )
    duplicate_counts = (
        reduce(DataFrame.unionByName, duplicates).groupBy("name").count().collect()
    )
    if duplicate_counts:
        raise ValueError(f"Repeated keys per table: {dict(duplicate_counts)}")


def build_load_summary(catalog: Catalog) -> DataFrame:
    """Return one row per stored product, with its row count in each of the other three tables."""
    products, reviews, edges, categories = catalog.tables(*CATALOG_KEYS)
    count_dfs = [
        reviews.groupBy("asin").agg(
            *named_exprs(n_reviews="count(*)", rating_sum="sum(rating)")
        ),
        edges.groupBy("asin").agg(*named_exprs(n_similar="count(*)")),
        categories.groupBy("asin").agg(*named_exprs(n_category_nodes="count(*)")),
    ]
    summary = products.select(
        "asin", "product_id", "has_details", "product_group", "salesrank"
    )
    for count_df in count_dfs:
        summary = summary.join(count_df, "asin", "left")
    return summary.fillna(
        0, ["n_reviews", "rating_sum", "n_similar", "n_category_nodes"]
    )


def validate_dump(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the ``quarantine`` (malformed lines) and ``problem_counts`` tables under ``output_dir`` and return both."""
    quarantine, problem_counts = open_tables(
        lines.sparkSession, output_dir, "quarantine", "problem_counts"
    )
    quarantine.replace(find_format_errors(lines))
    problem_counts.replace(
        quarantine.read().groupBy("problem").agg(*named_exprs(n_lines="count(*)"))
    )
    return quarantine.read(), problem_counts.read()
