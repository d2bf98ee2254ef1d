"""Product similarity based on reviewer overlap. A product's *audience* is its set of non-guest reviewers."""

from pyspark.sql import DataFrame

from rankshelf.analytics.categories import get_category_memberships
from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import IS_DATED_RATING, IS_NON_GUEST
from rankshelf.graph.links import get_neighbour_pairs
from rankshelf.operators import sets
from rankshelf.operators.joins import skew_join
from rankshelf.sources.scratch import materialize, materialize_all


def audiences(reviews: DataFrame) -> DataFrame:
    """Return the distinct ASIN and non-guest customer pairs as ``(owner, member)`` rows."""
    return (
        reviews.where(IS_NON_GUEST)
        .selectExpr("asin AS owner", "customer_id AS member")
        .distinct()
    )


def shared_review_editions(reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Find editions of the same work: products with identical sets of (customer, date, rating) reviews."""
    complete_reviews = reviews.where(f"customer_id IS NOT NULL AND {IS_DATED_RATING}")
    distinct_reviews = complete_reviews.select(
        "asin", "customer_id", "review_date", "rating"
    ).distinct()
    members = distinct_reviews.selectExpr(
        "asin AS owner", "struct(customer_id, review_date, rating) AS member"
    )
    edition_groups = sets.group_equal_sets(members, min_reviews)
    return edition_groups.where("n_owners > 1").selectExpr(
        "owner AS asin",
        "first_owner AS work_asin",
        "n_owners AS n_editions",
        "size AS n_shared",
    )


def get_co_reviewed_products(
    reviews: DataFrame, edges: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each product's top ``k`` products by audience overlap, flagging those it already lists as similar."""
    top_overlaps = sets.top_k_overlaps(audiences(reviews), k, min_shared)
    similar_links = edges.selectExpr(
        "asin AS owner", "similar_asin AS other", "true AS listed"
    ).distinct()
    return top_overlaps.join(similar_links, ["owner", "other"], "left").selectExpr(
        "owner AS asin",
        "rank",
        "other AS other_asin",
        "n_shared",
        "listed IS NOT NULL AS already_similar",
    )


def find_similar_audience_pairs(
    reviews: DataFrame, threshold: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Return all product pairs whose audiences have a Jaccard similarity of at least ``threshold``."""
    return sets.find_similar_sets(audiences(reviews), threshold, min_audience).toDF(
        "asin", "other_asin", "jaccard"
    )


def similar_link_evidence(
    edges: DataFrame, products: DataFrame, reviews: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the customer and category overlap for each similar-product link.

    The overlap is computed only once for products that link to each other.
    """
    pairs, audience_members, category_memberships = materialize_all(
        links=get_neighbour_pairs(edges, products).withColumnsRenamed(
            {"low": "owner", "high": "other"}
        ),
        audiences=audiences(reviews),
        memberships=get_category_memberships(categories).toDF("owner", "member"),
    )
    member_types = audience_members.selectExpr("owner", "true AS is_person").union(
        category_memberships.selectExpr("owner", "false")
    )
    sizes = member_types.groupBy("owner").agg(
        *named_exprs(size="count_if(is_person)", n_filed="count_if(NOT is_person)")
    )
    other_sizes = sizes.toDF("other", "other_size", "other_n_filed")
    pairs_with_sizes = skew_join(
        skew_join(pairs, sizes, "owner", "left"), other_sizes, "other", "left"
    )
    audience_pairs = materialize(pairs_with_sizes.fillna(0), "sized-links")
    join_keys = ["owner", "other"]
    category_pairs = audience_pairs.selectExpr(
        *join_keys, "n_filed AS size", "other_n_filed AS other_size"
    )
    overlap_counts = (
        audience_pairs.join(
            sets.count_shared(audience_pairs, audience_members).selectExpr(
                *join_keys, "n_shared AS n_people"
            ),
            join_keys,
            "left",
        )
        .join(
            sets.count_shared(category_pairs, category_memberships).selectExpr(
                *join_keys, "n_shared AS n_categories"
            ),
            join_keys,
            "left",
        )
        .fillna(0)
    )
    directed_links = overlap_counts.selectExpr(
        "stack(2, owner, other, upward, other, owner, downward) AS (asin, similar_asin, listed)",
        "upward AND downward AS mutual",
        "n_people AS n_shared_customers",
        "try_divide(n_people, size + other_size - n_people) AS audience_jaccard",
        "n_categories AS n_shared_categories",
    )
    return directed_links.where("listed").drop("listed")
