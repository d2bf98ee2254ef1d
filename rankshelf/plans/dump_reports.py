"""Build the six standard reports directly from a text dump.

Records are deduplicated by asin, keeping the first, and each record's reviews are capped at its declared total.
``asins`` filters the four per-product reports. Similar-product lookups and the two per-group rankings always use the
full dump.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankshelf.analytics.leaders import best_sellers_by_group, top_rated_by_group
from rankshelf.analytics.ratings import yearly_rating
from rankshelf.analytics.reviews import helpful_reviews, top_reviews
from rankshelf.analytics.similar import filter_better_ranked
from rankshelf.dump.records import DUMP_SORT_KEYS, Records, split_records
from rankshelf.dump.tables import extract_reviews, extract_similar_edges
from rankshelf.functions.expressions import named_exprs, evaluate_once
from rankshelf.functions.rules import MAIN_GROUPS, product_label
from rankshelf.operators.filters import Asins
from rankshelf.sources.dump_files import dump_signature, scan_lines
from rankshelf.sources.parallel import run_concurrently
from rankshelf.sources.scratch import Workspace
from rankshelf.sources.versioned import VersionedTable, open_tables


@dataclass
class _ReportInputs:
    """Inputs to the reports. If ``is_shared`` is set, the parsed reviews are materialized for reuse across reports."""

    records: Records
    asins: Asins
    work: Workspace
    is_shared: bool = False

    @cached_property
    def chosen(self) -> Records:
        return self.records.of_products(self.asins, self.work)

    @cached_property
    def reviews(self) -> DataFrame:
        parsed = extract_reviews(self.chosen, within_total=True)
        # Every report filters on the rating, which would otherwise be re-parsed for each predicate.
        parsed = parsed.withColumn("rating", evaluate_once(col("rating")))
        return (
            self.work.materialize(parsed.drop("votes"), "dump-reviews")
            if self.is_shared
            else parsed
        )

    def per_group(self, rank_fn: Callable[..., DataFrame]) -> DataFrame:
        return rank_fn(self.records.headers(), MAIN_GROUPS, ties=DUMP_SORT_KEYS)

    def better_selling_similar(self) -> DataFrame:
        source_products = self.chosen.headers().withColumnRenamed(
            "salesrank", "source_salesrank"
        )
        better_ranked = filter_better_ranked(
            extract_similar_edges(source_products, keep=["source_salesrank"]),
            self.records.headers(),
        )
        return better_ranked.withColumn(
            "label", product_label("similar_asin", "salesrank")
        )


class Report(NamedTuple):
    """A report definition: the line kinds it reads and the function that builds it."""

    kinds: tuple[str, ...]
    build: Callable[[_ReportInputs], DataFrame]


REPORTS = {
    "dump_helpful_reviews": Report(
        ("reviews", "review"), lambda inputs: helpful_reviews(inputs.reviews)
    ),
    "dump_top_reviews": Report(
        ("reviews", "review"), lambda inputs: top_reviews(inputs.reviews)
    ),
    "dump_better_selling_similar": Report(
        ("salesrank", "similar"), _ReportInputs.better_selling_similar
    ),
    "dump_yearly_rating": Report(
        ("reviews", "review"), lambda inputs: yearly_rating(inputs.reviews)
    ),
    "dump_best_sellers": Report(
        ("group", "salesrank"), lambda inputs: inputs.per_group(best_sellers_by_group)
    ),
    "dump_top_rated": Report(
        ("group", "reviews"), lambda inputs: inputs.per_group(top_rated_by_group)
    ),
}


def build_report(
    name: str, lines: DataFrame, asins: Asins = None, workspace: Workspace | None = None
) -> DataFrame:
    """Build the report ``name`` from a DataFrame of dump lines, such as the output of ``scan_lines``."""
    report = REPORTS[name]
    return report.build(
        _ReportInputs(
            split_records(lines, report.kinds).first_per_asin(),
            asins,
            workspace or Workspace(),
        )
    )


def publish_report(
    name: str, lines: DataFrame, output_dir: str, asins: Asins = None
) -> DataFrame:
    """Build a report, write it to ``output_dir`` replacing any previous version, and return the written rows."""
    table = VersionedTable(lines.sparkSession, output_dir)
    with Workspace() as workspace:
        table.replace(build_report(name, lines, asins, workspace))
    return table.read()


def run_reports(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    asins: Iterable[str] | None = None,
    names: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Write each report to ``<output_dir>/<name>`` from a single scan of the dump; return row and product counts.

    Each report stores a fingerprint of its input files and asins. A rerun skips reports that are up to date and builds
    the rest, so an interrupted run can simply be restarted.
    """
    selected_asins = (
        None
        if asins is None
        else sorted({asins} if isinstance(asins, str) else set(asins))
    )
    input_fingerprint = hashlib.sha256(
        json.dumps([dump_signature(spark, dump_path), selected_asins]).encode()
    ).hexdigest()
    tables = dict(zip(names, open_tables(spark, output_dir, *names)))
    pending = [
        name for name, table in tables.items() if not table.is_from(input_fingerprint)
    ]
    if pending:
        kind_counts = Counter(kind for name in pending for kind in REPORTS[name].kinds)
        with Workspace() as workspace:
            records = (
                split_records(scan_lines(spark, dump_path, workspace), kind_counts)
                .first_per_asin()
                .saved(workspace)
            )
            inputs = _ReportInputs(
                records, selected_asins, workspace, is_shared=kind_counts["review"] > 1
            )
            writes = [
                partial(
                    tables[name].replace, REPORTS[name].build(inputs), input_fingerprint
                )
                for name in pending
            ]
            run_concurrently(spark, writes)
    count_exprs = named_exprs(n_rows="count(*)", n_products="count(DISTINCT asin)")
    summaries = (
        table.read().agg(lit(name).alias("report"), *count_exprs)
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)
