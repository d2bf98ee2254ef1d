"""Product ratings adjusted for each customer's rating bias.

The model is ``rating = mean + product effect + customer effect``, fitted by ridge regression. The optimal customer
effects have a closed form given the product effects, so they are eliminated and the product effects are solved for
with the conjugate gradient method.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import HAS_VALID_RATING, IS_NON_GUEST
from rankshelf.operators.layout import layout_of
from rankshelf.sources.scratch import Workspace, materialize, save

# Floor on the rating magnitude in the convergence check, since relative error is not meaningful near zero.
NEAR_ZERO = 0.001


def compute_debiased_ratings(
    reviews: DataFrame, penalty: float = 5.0, tolerance: float = 1e-3
) -> DataFrame:
    """Return each product's ``mean_rating`` and its ``adjusted_rating``, with relative error at most ``tolerance``."""
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    penalty_sql = f"{float(penalty)}D"
    ratings = reviews.where(f"{HAS_VALID_RATING} AND {IS_NON_GUEST}").select(
        "asin", "customer_id", "rating"
    )
    with Workspace() as workspace:
        products, rating_matrix, global_mean = _build_indexed_ratings(
            ratings, workspace
        )
        customer_layout, product_layout = (
            layout_of(rating_matrix, key, workspace) for key in ("customer", "product")
        )
        ratings_by_customer = customer_layout.pin(rating_matrix, "product", workspace)
        ratings_by_product = product_layout.pin(
            rating_matrix.drop("total"), "customer", workspace
        )
        customer_aggs = named_exprs(
            own_sum="sum(total)", own_weight=f"sum(n) + {penalty_sql}"
        )
        customers = workspace.materialize(
            ratings_by_customer.groupBy("customer").agg(*customer_aggs), "customers"
        )
        shares = customer_layout.join(ratings_by_customer, customers).selectExpr(
            "*", "n / own_weight AS share"
        )
        equations = shares.groupBy("product").agg(
            *named_exprs(
                adjusted_rating=f"{global_mean!r}D",
                weight=f"sum(n) + {penalty_sql}",
                diagonal=f"sum(n * (1 - share)) + {penalty_sql}",
                row_sum=f"(1 + sum(share)) * {penalty_sql}",
                residual=f"sum(total - share * (own_sum + {penalty_sql} * {global_mean!r}D))",
            )
        )

        def apply_matrix(state: DataFrame) -> DataFrame:
            """Add ``image``, the matrix times ``direction``, by aggregating per customer and then per product."""
            with_direction = product_layout.join(
                ratings_by_product, state.select("product", "direction")
            )
            customer_terms = with_direction.groupBy("customer").agg(
                *named_exprs(pull=f"sum(n * direction) / (sum(n) + {penalty_sql})")
            )
            product_terms = (
                customer_layout.join(ratings_by_customer, customer_terms)
                .groupBy("product")
                .agg(*named_exprs(echo="sum(n * pull)"))
            )
            return (
                state.join(product_terms, "product")
                .withColumn("image", expr("weight * direction - echo"))
                .drop("echo")
            )

        solution = products.join(
            _solve_conjugate_gradient(equations, apply_matrix, tolerance, workspace),
            "product",
        )
        return materialize(
            solution.select("asin", "n_ratings", "mean_rating", "adjusted_rating"),
            "adjusted-ratings",
        )


def _build_indexed_ratings(
    ratings: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame, float]:
    """Return the indexed products, the sparse rating matrix ``(product, customer, n, total)``, and the mean rating.

    Every iteration shuffles a key per matrix entry, so string IDs are replaced with much smaller integer surrogate keys.
    """
    surrogate_key = monotonically_increasing_id()
    with Workspace() as temp_workspace:
        asin_layout, customer_layout = (
            layout_of(ratings, key, temp_workspace) for key in ("asin", "customer_id")
        )
        ratings_by_asin = asin_layout.pin(ratings, "customer_id", temp_workspace)
        product_totals = ratings_by_asin.groupBy("asin").agg(
            *named_exprs(n_ratings="count(*)", total="sum(rating)")
        )
        products = workspace.save(
            product_totals.withColumn("product", surrogate_key),
            "products",
            mean="sum(total) / sum(n_ratings)",
        )
        indexed_ratings = asin_layout.join(
            ratings_by_asin, products.rows.select("asin", "product")
        ).drop("asin")
        ratings_by_customer = customer_layout.pin(
            indexed_ratings, "product", temp_workspace
        )
        customers = temp_workspace.materialize(
            ratings_by_customer.select("customer_id")
            .distinct()
            .withColumn("customer", surrogate_key),
            "numbers",
        )
        pair_totals = ratings_by_customer.groupBy("customer_id", "part", "product").agg(
            *named_exprs(n="count(*)", total="sum(rating)")
        )
        rating_matrix = workspace.materialize(
            customer_layout.join(pair_totals, customers).drop("customer_id"),
            "rating-cells",
        )
    return (
        products.rows.withColumn("mean_rating", expr("total / n_ratings")),
        rating_matrix,
        products.totals["mean"] or 0.0,
    )


def _solve_conjugate_gradient(
    equations: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    tolerance: float,
    workspace: Workspace,
) -> DataFrame:
    """Solve for the product effects with Jacobi-preconditioned conjugate gradient and add them to ``adjusted_rating``.

    The matrix has positive row sums and no positive off-diagonal entries, so the error of each effect is bounded by
    the maximum ratio of residual to row sum. Iteration stops once that bound is small relative to the smallest rating.
    """
    metric_exprs = {
        "error": "coalesce(max(abs(residual) / row_sum), 0)",
        "smallest": f"greatest(min(abs(adjusted_rating)), {NEAR_ZERO}D)",
        "norm": "sum(residual * residual / diagonal)",
    }
    saved = save(
        equations.selectExpr("*", "residual / diagonal AS direction"),
        "effects",
        **metric_exprs,
    )
    state, metrics = saved.rows, saved.totals
    while metrics["error"] > tolerance * (metrics["smallest"] - metrics["error"]):
        previous = saved
        saved = save(apply_matrix(state), "effects", curvature="sum(direction * image)")
        previous.release()
        step_size = f"{metrics['norm'] / saved.totals['curvature']!r}D"
        updated = saved.rows.withColumns(
            {
                "adjusted_rating": expr(f"adjusted_rating + {step_size} * direction"),
                "residual": expr(f"residual - {step_size} * image"),
            }
        )
        previous_norm = metrics["norm"]
        metrics = updated.agg(*named_exprs(**metric_exprs)).first()
        direction = expr(
            f"residual / diagonal + {metrics['norm'] / previous_norm!r}D * direction"
        )
        state = updated.withColumn("direction", direction).drop("image")
    workspace.hold(saved)
    return state
