"""Frequent itemset mining over weighted baskets."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import safe_divide, sums
from ludomart.sources.scratch import materialize

# Up to this many items, enumerating all subsets is cheaper than further passes.
_SMALL_BASKET_SIZE = 4


def find_frequent_itemsets(
    baskets: DataFrame, measures: Sequence[str], min_support: Fraction
) -> DataFrame:
    """Return every ``itemset`` that meets ``min_support``, with its ``support`` and summed measures.

    ``baskets`` must have a sorted, distinct ``items`` array and the ``measures`` columns, the first of
    which is the basket's weight. (MLlib's FP-growth supports neither weights nor additional measures.)

    Each row holds a prefix itemset and the remaining ``items`` that can extend it. While any row has
    many items remaining, prefixes are extended by one item per pass and infrequent ones are pruned
    immediately, which avoids enumerating all subsets of a large basket.
    """
    weight_col = measures[0]
    aggregates = aliased_columns(**sums(*measures))
    prefixes = materialize(
        baskets.selectExpr("CAST(array() AS ARRAY<STRING>) AS itemset", "*"), "baskets"
    )
    total_weight, max_remaining = prefixes.selectExpr(
        f"coalesce(sum({weight_col}), 0)", "max(size(items))"
    ).first()

    def aggregate_frequent(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("itemset")
            .agg(*aggregates)
            .filter(f"{weight_col} >= {ceil(total_weight * min_support)}")
        )

    frequent_dfs = []
    while max_remaining and max_remaining > _SMALL_BASKET_SIZE:
        extended = prefixes.selectExpr("*", "posexplode(items)").select(
            *aliased_columns(
                itemset="array_append(itemset, col)",
                items="slice(items, pos + 2, size(items))",
            ),
            *measures,
        )
        frequent_dfs.append(aggregate_frequent(extended))
        merged = (
            extended.filter("size(items) > 0")
            .groupBy("itemset", "items")
            .agg(*aggregates)
        )
        prefixes = materialize(
            merged.join(frequent_dfs[-1], "itemset", "left_semi"), "baskets"
        )
        (max_remaining,) = prefixes.selectExpr("max(size(items))").first()

    bitmask_expr = "explode(sequence(1, shiftleft(1, size(items)) - 1)) AS choice"
    itemset_expr = "concat(itemset, filter(items, (item, position) -> bit_get(choice, position) = 1))"
    enumerated = (
        prefixes.filter("size(items) > 0")
        .selectExpr("*", bitmask_expr)
        .select(*aliased_columns(itemset=itemset_expr), *measures)
    )
    itemsets = reduce(DataFrame.union, frequent_dfs, aggregate_frequent(enumerated))
    return itemsets.select(
        "*", *aliased_columns(support=safe_divide(weight_col, str(total_weight)))
    )
