"""Predict a product's group from the words in its title with naive Bayes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from rankshelf.functions.expressions import to_micros_sql, named_exprs
from rankshelf.models.holdout import IS_HELD_OUT
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import first_per_key
from rankshelf.sources.scratch import materialize, save


def predict_group_from_title(products: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Return the predicted and actual group of each product that has a title.

    Each word gets ``smoothing`` pseudo-counts, split across groups in proportion to their total word counts, so the
    model only needs rows for observed (word, group) pairs. Titles with no known words fall back to the largest group.
    """
    words = array_distinct(regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}]+"), 0))
    tokenized = products.where("title IS NOT NULL").withColumns(
        {"held_out": expr(IS_HELD_OUT), "words": words}
    )
    labeled = tokenized.where("NOT held_out AND product_group IS NOT NULL")
    train_df = labeled.withColumnRenamed("product_group", "predicted_group")
    group_stats = save(
        train_df.groupBy("predicted_group").agg(
            *named_exprs(n_titles="count(*)", n_words="sum(size(words))")
        ),
        "title-groups",
        n_words="coalesce(sum(n_words), 0)",
        largest="min_by(predicted_group, struct(-n_titles, predicted_group))",
        most_titles="coalesce(max(n_titles), 1)",
    )
    group_words = train_df.selectExpr(
        "predicted_group", "explode_outer(words) AS word"
    ).dropna()
    word_counts = group_words.groupBy("predicted_group", "word").count()
    model = skew_join(word_counts, group_stats.rows, "predicted_group").selectExpr(
        "word",
        "predicted_group",
        to_micros_sql(
            f"log1p(count / n_words * {group_stats.totals['n_words']} / {float(smoothing)}D)"
        )
        + " AS evidence",
        to_micros_sql(f"ln(n_titles / {group_stats.totals['most_titles']})")
        + " AS prior",
    )
    matched_words = skew_join(
        tokenized.selectExpr("asin", "explode_outer(words) AS word"),
        materialize(model, "words"),
        "word",
    )
    # Without any evidence the largest group scores 0, so only a positive score can beat it.
    scores = (
        matched_words.groupBy("asin", "predicted_group")
        .agg(*named_exprs(score="sum(evidence) + max(prior)"))
        .where("score > 0")
    )
    best_groups = first_per_key(scores, ["asin"], ["score DESC", "predicted_group"])
    predicted_group = coalesce(
        "predicted_group", lit(group_stats.totals["largest"])
    ).alias("predicted_group")
    return tokenized.join(best_groups, "asin", "left").select(
        "asin", "held_out", "product_group", predicted_group
    )
