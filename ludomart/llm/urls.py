"""URL filtering using explicit rules, with host reputation as the fallback.

A host's reputation is the posterior of its share of bad pages. Estimates from few labels are noisy, so each
host is shrunk towards its registered domain, each domain towards its suffix, and each suffix
towards the global mean. The shrinkage strength is estimated from the variance at each level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns, quoted
from ludomart.llm.documents import ascii_lower, unnest_rows
from ludomart.operators.skew import join_spread
from ludomart.sources.scratch import materialize

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
    "blogspot.com",
    "github.io",
    "wordpress.com",
)
# Prior strength as a pseudo-count of labelled pages: minimum, default when labels are insufficient, and maximum.
WEAKEST_PRIOR = 1.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


def evaluate_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and reputation columns to ``pages`` based on ``url``.

    ``labelled_pages`` has a ``url`` and a boolean ``bad`` label. Null labels are ignored
    and duplicates are counted. ``bad_share`` is the host's posterior mean, and ``bad_share_bound`` is its
    one-sided lower bound at the given ``confidence``. A host without labels inherits its domain's prior.

    The longest matching rule takes precedence, with block rules winning ties. If no rule matches, a page is
    blocked when the bound exceeds ``max_bad_share``; this never happens if there are no labels at all. A URL
    that is null or has no ``://`` gets an empty host and path. Every row of ``pages`` is returned.
    """
    parsed_pages = pages.select(
        *aliased_columns(
            row="struct(*)", host=_extract_host("url"), path=_extract_path("url")
        )
    )
    labels = labelled_pages.select(
        *aliased_columns(
            host=_extract_host("url"),
            count="0",
            labelled="int(bad IS NOT NULL)",
            bad="int(bad)",
        )
    )
    counts = labels.unionByName(
        parsed_pages.select("host", *aliased_columns(count="1", labelled="0", bad="0"))
    )
    hosts = materialize(
        _with_domain_and_suffix(_sum_counts(counts, "host"), suffixes), "hosts"
    )
    reputations = compute_host_reputations(hosts, confidence)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )
    rule_exprs = [
        f"if({_matches_rule(rule)}, {quoted(rule.host + rule.path)}, NULL)"
        for rule in sorted_rules
    ]
    verdict_exprs = [
        f"if({_matches_rule(rule)}, {quoted(rule.verdict)}, NULL)"
        for rule in sorted_rules
    ]
    reputation_verdict = f"if(bad_share_bound > {max_bad_share!r}D, 'block', 'allow')"
    hashable_cols = [
        name
        for name, dtype in pages.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_by = ", ".join(f"row[{quoted(name)}]" for name in hashable_cols)
    return unnest_rows(
        join_spread(parsed_pages, reputations, "host", salt_by, counts=hosts),
        host="host",
        path="path",
        rule=f"coalesce({', '.join([*rule_exprs, 'string(NULL)'])})",
        verdict=f"coalesce({', '.join([*verdict_exprs, reputation_verdict])})",
        bad_share="bad_share",
        bad_share_bound="bad_share_bound",
    )


def compute_host_reputations(hosts: DataFrame, confidence: float) -> DataFrame:
    """Compute the posterior ``bad_share`` and its lower bound for each ``host`` from its own and its ancestors' counts."""
    posteriors = _sum_counts(hosts, "everything").select(
        "everything", *aliased_columns(bad_share="(bad + 0.5D) / (labelled + 1)")
    )
    for parent, level in pairwise(("everything", "suffix", "domain", "host")):
        level_counts = _sum_counts(hosts, level, parent)
        prior_strength = estimate_prior_strength(level_counts, parent)
        priors = posteriors.select(parent, *aliased_columns(prior="bad_share"))
        effective_count = f"(labelled + {prior_strength!r}D)"
        posteriors = join_spread(level_counts, priors, parent, level).select(
            level,
            *aliased_columns(
                bad_share=f"(bad + {prior_strength!r}D * prior) / {effective_count}",
                evidence=effective_count,
            ),
        )
    if hosts.filter("labelled > 0").isEmpty():
        return posteriors.select(
            "host",
            *aliased_columns(bad_share="double(NULL)", bad_share_bound="double(NULL)"),
        )
    # The Wilson score bound uses the beta distribution's mean and variance, and is likewise skewed away from 0 and 1.
    z2_over_n = f"({NormalDist().inv_cdf(confidence) ** 2!r}D / (evidence + 1))"
    margin = f"sqrt({z2_over_n} * bad_share * (1 - bad_share) + {z2_over_n} * {z2_over_n} / 4)"
    lower_bound = (
        f"greatest((bad_share + {z2_over_n} / 2 - {margin}) / (1 + {z2_over_n}), 0D)"
    )
    return posteriors.select(
        "host", "bad_share", *aliased_columns(bad_share_bound=lower_bound)
    )


def estimate_prior_strength(level_counts: DataFrame, parent: str) -> float:
    """Estimate the beta prior's strength by the method of moments, using the variance between and within siblings."""
    parent_stats = (
        level_counts.filter("labelled > 0")
        .groupBy(parent)
        .agg(
            *aliased_columns(
                members="count(*)",
                pages="sum(double(labelled))",
                bad="sum(double(bad))",
                bad_squares="sum(pow(bad, 2) / labelled)",
                size_squares="sum(pow(labelled, 2))",
            )
        )
    )
    ss_between, dof_between, ss_within, dof_within, effective_size = (
        parent_stats.selectExpr(
            "sum(bad_squares - bad * bad / pages)",
            "sum(members - 1)",
            "sum(bad - bad_squares)",
            "sum(pages - members)",
            "sum(pages - size_squares / pages)",
        ).first()
    )
    if not dof_between or not dof_within:
        return DEFAULT_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if var_between > 0
        else STRONGEST_PRIOR
    )


def _extract_host(url: str) -> str:
    return ascii_lower(f"coalesce(regexp_extract({url}, '://([^/?#]*)'), '')")


def _extract_path(url: str) -> str:
    return f"coalesce(regexp_extract({url}, '://[^/?#]*([^?#]*)'), '')"


def _matches_rule(rule: UrlRule) -> str:
    return f"endswith(concat('.', host), {quoted('.' + rule.host)}) AND startswith(path, {quoted(rule.path)})"


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *aliased_columns(
            count="sum(count)", labelled="sum(labelled)", bad="nvl(sum(bad), 0)"
        )
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain`` and ``suffix`` columns, ignoring userinfo and port. An IP address is its own domain."""
    suffix_literals = ", ".join(map(quoted, suffixes))
    label_counts = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    depth_exprs = [
        f"if(substring_index(name, '.', -{depth}) IN ({suffix_literals}), {depth}, NULL)"
        for depth in label_counts
    ]
    depth = f"coalesce({', '.join([*depth_exprs, '1'])})"
    is_ip_address = r"name RLIKE r'^([0-9.]*$|\[)'"
    normalized_hosts = hosts.select(
        "*",
        *aliased_columns(
            name=r"regexp_replace(substring_index(host, '@', -1), r'\.?(:[0-9]*)?$', '')"
        ),
    )
    return normalized_hosts.select(
        *hosts.columns,
        *aliased_columns(
            domain=f"if({is_ip_address}, name, substring_index(name, '.', -{depth} - 1))",
            suffix=f"if({is_ip_address}, '', substring_index(name, '.', -{depth}))",
            everything="true",
        ),
    )
