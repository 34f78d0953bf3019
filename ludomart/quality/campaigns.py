"""Detection of name variants that split one campaign into several on the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns


def find_campaign_name_variants(users: DataFrame) -> DataFrame:
    """Find campaign names that differ only by case, Unicode form or surrounding spaces.

    The marts match names exactly, so variants split a campaign's cohort. Each variant is returned with
    its user count, the campaign's most common variant, and the user count across all variants.
    """
    campaign_window = "OVER (PARTITION BY trim(utm_campaign) COLLATE UNICODE_CI)"
    campaign_columns = aliased_columns(
        usual_spelling=f"(min(struct(-users, utm_campaign)) {campaign_window}).utm_campaign",
        campaign_users=f"sum(users) {campaign_window}",
    )
    variant_counts = users.groupBy("utm_campaign").agg(
        *aliased_columns(users="count(*)")
    )
    return variant_counts.select("*", *campaign_columns).filter(
        "users < campaign_users"
    )
