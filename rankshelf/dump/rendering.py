"""Serialize the four catalog tables to dump text files, for tools that read only the record format."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr

from rankshelf.dump.records import DUMP_SORT_KEYS, EVERY_BLOCK, split_records
from rankshelf.functions import text
from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.record_format import CUSTOMER_TAG
from rankshelf.operators.joins import skew_join
from rankshelf.sources.dump_files import scan_lines
from rankshelf.sources.published_files import publish_files
from rankshelf.sources.scratch import broadcast_if_small, save

# Record sections, in output order.
HEAD, PATHS, REVIEW_HEADER, REVIEWS, SEPARATOR = range(5)
ASIN_TAG = "ASIN: "


def _format_field_sql(value: str) -> str:
    return f"coalesce(nullif(string({value}), ''), '?')"


def _in_order(sort_key: str, value: str, separator: str) -> str:
    return f"array_join(sort_array(collect_list(struct({sort_key}, {value} AS value))).value, '{separator}')"


def _with_plain_rating(products: DataFrame) -> DataFrame:
    """Add ``plain_rating``: a finite ``avg_rating`` as its shortest decimal string, without scientific notation."""
    return products.selectExpr(
        "*",
        "split(string(abs(avg_rating)), '[.E]') AS pieces",
        "concat(pieces[0], get(pieces, 1)) AS digits",
        "length(pieces[0]) + coalesce(int(get(pieces, 2)), 0) AS point",
        "concat(repeat('0', 1 - point), digits, repeat('0', point - length(digits))) AS padded",
        "overlay(padded PLACING '.' FROM greatest(point, 1) + 1 FOR 0) AS pointed",
        "concat(IF(avg_rating < 0, '-', ''), trim(TRAILING '.' FROM trim(TRAILING '0' FROM pointed))) AS plain_rating",
    )


def record_lines(
    products: DataFrame, reviews: DataFrame, edges: DataFrame, categories: DataFrame
) -> DataFrame:
    """Render each product's record as ``(asin, section, place, line_text)`` rows; section and place give line order.

    Null or empty values are written as ``?``, except that titles, groups and category names stay empty and dates become
    ``0-0-0``. Line feeds in values are replaced with spaces. Child rows of unknown or discontinued products are omitted.
    """
    node_sql = "concat('|', coalesce(category_name, ''), coalesce(concat('[', category_id, ']'), ''))"
    paths = categories.groupBy("asin", "path_pos").agg(
        *named_exprs(path=_in_order("depth", node_sql, ""))
    )
    similar_aggs = named_exprs(
        n_similar="count(*)",
        listed=_in_order("similar_pos", _format_field_sql("similar_asin"), "  "),
    )
    headers = (
        _with_plain_rating(products)
        .join(edges.groupBy("asin").agg(*similar_aggs), "asin", "left")
        .join(
            paths.groupBy("asin").agg(*named_exprs(n_paths="count(*)")), "asin", "left"
        )
    )
    details_sql = """array(
        concat('  title: ', coalesce(title, '')),
        concat('  group: ', coalesce(product_group, '')),
        concat('  salesrank: ', coalesce(string(salesrank), '?')),
        concat_ws('  ', concat('  similar: ', coalesce(n_similar, 0)), listed),
        concat('  categories: ', coalesce(n_paths, 0)))"""
    head_sql = f"""concat(array(concat('Id:   ', {_format_field_sql("product_id")}), concat('{ASIN_TAG}', {_format_field_sql("asin")})),
                      IF(has_details, {details_sql}, array('  discontinued product')))"""
    review_header_sql = f"""concat('  reviews: total: ', {_format_field_sql("reviews_total")},
        '  downloaded: ', {_format_field_sql("reviews_downloaded")}, '  avg rating: ', {_format_field_sql("plain_rating")})"""
    tail_sql = f"array(({REVIEW_HEADER}, 0, IF(has_details, {review_header_sql}, NULL)), ({SEPARATOR}, 0, ''))"
    indexed_head_sql = f"transform({head_sql}, (line, index) -> ({HEAD} AS col1, index AS col2, line AS col3))"
    product_lines = headers.selectExpr(
        "asin",
        f"inline(concat({indexed_head_sql}, {tail_sql})) AS (section, place, line_text)",
    )

    date_sql = "concat(lpad(year(review_date), 4, '0'), '-', month(review_date), '-', day(review_date))"
    review_sql = f"""concat('    ', coalesce({date_sql}, '0-0-0'), '  {CUSTOMER_TAG}: ', {_format_field_sql("customer_id")},
        '  rating: ', {_format_field_sql("rating")}, '  votes: ', {_format_field_sql("votes")}, '  helpful: ', {_format_field_sql("helpful")})"""
    list_lines = paths.selectExpr(
        "asin",
        f"{PATHS} AS section",
        "path_pos AS place",
        "concat('   ', path) AS line_text",
    )
    list_lines = list_lines.union(
        reviews.selectExpr("asin", f"{REVIEWS}", "review_seq", review_sql)
    )
    # The excluded asins are usually few enough to broadcast, so the anti join avoids shuffling the lines.
    referenced_asins = (
        categories.select("asin").union(reviews.select("asin")).distinct()
    )
    unmatched_asins = referenced_asins.join(
        products.where("has_details"), "asin", "left_anti"
    )
    excluded_asins = broadcast_if_small(
        save(unmatched_asins, "left-out", n_rows="count(*)")
    )
    valid_list_lines = skew_join(
        list_lines.where("asin IS NOT NULL"), excluded_asins, "asin", "left_anti"
    )
    lines = product_lines.where("line_text IS NOT NULL").unionByName(valid_list_lines)
    return lines.withColumn("line_text", expr(r"replace(line_text, '\n', ' ')"))


def export_dump(
    products: DataFrame,
    reviews: DataFrame,
    edges: DataFrame,
    categories: DataFrame,
    output_dir: str,
) -> None:
    """Write the catalog as UTF-8 text files in ``output_dir``, overwriting any previous export.

    Records cannot span files, so one task writes all lines of a product. The sort spills to disk, so a whole record
    never has to fit in memory.
    """
    lines = record_lines(products, reviews, edges, categories).repartition("asin")
    sorted_lines = lines.sortWithinPartitions("asin", "section", "place").select(
        "line_text"
    )
    publish_files(
        products.sparkSession,
        output_dir,
        lambda staging_dir: sorted_lines.write.text(staging_dir, lineSep="\n"),
    )


def read_exported_lines(products: DataFrame, export_dir: str) -> DataFrame:
    """Read an export as ``(asin, line_pos, line_text)``, with lines numbered per record and whitespace normalized.

    ``products`` is used only to restore keys that the format cannot represent, such as an empty string.
    """
    lines = scan_lines(products.sparkSession, export_dir)
    exported_asins = lines.where(col("line_text").startswith(ASIN_TAG)).selectExpr(
        "file_id",
        "line_no - 1 AS first_line_no",
        f"substr(line_text, {len(ASIN_TAG) + 1}) AS spelling",
    )
    asin_lookup = products.selectExpr(
        "asin", rf"replace({_format_field_sql('asin')}, '\n', ' ') AS spelling"
    )
    record_keys = exported_asins.join(
        asin_lookup.where("asin <> spelling"), "spelling", "left"
    ).selectExpr(*DUMP_SORT_KEYS, "coalesce(asin, spelling) AS asin")
    records = split_records(lines, [EVERY_BLOCK])
    keyed_records = replace(
        records,
        pieces=skew_join(records.pieces.drop("asin"), record_keys, DUMP_SORT_KEYS),
    )
    return keyed_records.with_headers(
        lines.where("line_text <> ''"), ["asin", "first_line_no"]
    ).select(
        "asin",
        expr("line_no - first_line_no + 1 AS line_pos"),
        array_join(text.tokens("line_text"), " ").alias("line_text"),
    )
