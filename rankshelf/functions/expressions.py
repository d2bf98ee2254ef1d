"""General helpers for building Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def named_exprs(**expressions: str) -> list[Column]:
    """Return one aliased Column per keyword, as in ``df.agg(*named_exprs(n="count(*)", mean="avg(rating)"))``.

    Use only with trusted SQL written in the code. Pass values from users or data through ``F.lit`` instead.
    """
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that it is evaluated once per row.

    Spark inlines a plain expression into every downstream filter on its column. A generator blocks that pushdown.
    """
    return explode(array(expr))


def to_micros_sql(value_sql: str) -> str:
    """Return SQL for ``value_sql`` in integer millionths. Their sums are exact, so rankings do not depend on row order."""
    return f"floor(({value_sql}) * 1000000D)"
