"""Bootstrap confidence intervals for revenue per user in each test arm.

Sampling n users with replacement is equivalent to one multinomial draw over the distinct revenue
values, so user rows are never duplicated. The values are sharded and sampled in two stages: all
shards of an arm repeat the same seeded draw to allocate the n samples across shards, then each shard
draws its allocation from its own values. Unlike Poisson weighting, this is an exact bootstrap, even
for an arm with very few payers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ludomart.analytics.experiments import user_outcomes
from ludomart.functions import aliased_columns
from ludomart.functions.measures import safe_divide
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

NUM_RESAMPLES = 4000
MIN_ARM_USERS = 100
REVENUES_PER_SHARD = 4000

# Revenue has four decimal places. Scaling it to integers makes sums independent of summation order.
_REVENUE_SCALE = 10_000


def bootstrap_revenue_intervals(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    shard_size: int = REVENUES_PER_SHARD,
) -> DataFrame:
    """Return each arm's user count, mean revenue and 95% confidence interval (null for arms under 100 users)."""
    revenue_counts = materialize(
        user_outcomes(events, scope).groupBy("arm", "revenue").count(), "arm-revenues"
    )
    arm_stats = revenue_counts.groupBy("arm").agg(
        *aliased_columns(
            users="sum(count)",
            mean_revenue=safe_divide("sum(revenue * count)", "sum(count)"),
            shards=f"ceil(count(*) / {shard_size})",
        )
    )
    shards = (
        revenue_counts.join(arm_stats.where(f"users >= {MIN_ARM_USERS}"), "arm")
        .groupBy("arm", *aliased_columns(shard="pmod(xxhash64(revenue), shards)"))
        .agg(
            *aliased_columns(
                size="sum(count)",
                entries=f"collect_list(array(CAST(revenue * {_REVENUE_SCALE} AS BIGINT), count))",
            )
        )
    )
    shard_layouts = shards.groupBy("arm").agg(
        *aliased_columns(layout="sort_array(collect_list(array(shard, size)))")
    )

    def build_quantile_expr(quantile: float) -> str:
        return f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY total) / {_REVENUE_SCALE}"

    bounds = (
        shards.join(shard_layouts, "arm")
        .selectExpr(
            "arm",
            "crc32(arm) AS seed",
            "shard",
            "layout",
            "sort_array(entries) AS entries",
        )
        .mapInPandas(_resample, "arm STRING, resample INT, total BIGINT")
        .groupBy("arm", "resample")
        .agg(*aliased_columns(total="sum(total)"))
        .groupBy("arm")
        .agg(
            *aliased_columns(
                low=build_quantile_expr(0.025), high=build_quantile_expr(0.975)
            )
        )
    )
    ci_columns = aliased_columns(ci_low="low / users", ci_high="high / users")
    return arm_stats.join(bounds, "arm", "left").select(
        "arm", "users", "mean_revenue", *ci_columns
    )


def _resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for shard in batch.itertuples():
            shard_ids, sizes = np.stack(shard.layout).T
            revenues, user_counts = np.stack(shard.entries).T
            allocations = np.random.default_rng(shard.seed).multinomial(
                sizes.sum(), sizes / sizes.sum(), NUM_RESAMPLES
            )
            sample_sizes = allocations[:, np.searchsorted(shard_ids, shard.shard)]
            sample_counts = np.random.default_rng(
                [shard.seed, shard.shard + 1]
            ).multinomial(sample_sizes, user_counts / user_counts.sum())
            yield pd.DataFrame(
                {
                    "arm": shard.arm,
                    "resample": np.arange(NUM_RESAMPLES),
                    "total": sample_counts @ revenues,
                }
            )
