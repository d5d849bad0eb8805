"""Text splitting with the semantics of Java's ``String.split(" ")``."""

from pyspark.sql import Column, functions as F


def java_space_split(col: Column) -> Column:
    """Split on single spaces the way ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones dropped; a value of
    only spaces gives no token and ``''`` gives one empty token. Only the
    space character splits: tabs and newlines stay inside tokens. ``rtrim``
    strips only spaces, so splitting the right-trimmed text with no limit
    reproduces Java's trailing-empty removal.
    """
    trimmed = F.rtrim(col)
    return (F.when(col.isNull(), F.lit(None))
            .when((col != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
