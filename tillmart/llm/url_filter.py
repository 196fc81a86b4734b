"""URL filtering by explicit rules and empirical-Bayes host reputation, using built-in Spark functions.

Most hosts have few or no labelled pages, so bad-page rates use hierarchical beta priors: a host's prior is centred on
its registered domain's rate, a domain's on its suffix's, and a suffix's on the global rate. Prior strength is estimated
from the variance between sibling groups. A host is blocked only if its lower credible bound exceeds the threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    try_divide,
    when,
)

from tillmart.llm.beta import beta_lower_bound
from tillmart.scratch import ScratchDirectory

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.co",
    "github.io",
    "org.uk",
)

# Minimum, default and maximum prior strength, in page pseudo-counts. The default applies if no siblings can be compared.
_WEAKEST = 2.0
_UNINFORMED = 20.0
_STRONGEST = 1000.0


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class ReputationSettings:
    """Thresholds that block a host if its bad-page rate exceeds ``most_bad`` with probability ``credibility``."""

    most_bad: float = 0.5
    credibility: float = 0.95
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Assign a verdict to each row of ``page_id``, ``url`` and ``bad`` (null for unlabelled pages).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_rate`` and ``bad_rate_floor``.
    The longest matching rule takes precedence, with ties going to the earlier rule. Host reputation is the fallback
    when no rule matches. Rules are compiled into a single expression, so keep them to a short list of exceptions.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows, up to
    ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``, and the empty host is scored like any other.
    URLs are never truncated, and duplicate rows are counted and preserved. Extra columns are ignored, and empty
    input produces empty output.
    """
    host, path = (
        coalesce(regexp_extract("url", r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages_df.select(
        "page_id", lowercase_host.alias("host"), path.alias("path"), "bad"
    )
    parsed_df = ScratchDirectory(pages_df.sparkSession, "urls").keep(parsed_df)
    scored_df = parsed_df.join(host_reputation(parsed_df, settings), "host")

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    reputation_verdict = when(
        col("bad_rate_floor") > settings.most_bad, "block"
    ).otherwise("allow")
    rule_name = coalesce(
        *(when(_matches_rule(r), r.host + r.path) for r in sorted_rules),
        lit(None).cast("string"),
    )
    verdict = coalesce(
        *(when(_matches_rule(r), r.verdict) for r in sorted_rules), reputation_verdict
    )
    columns = [
        "page_id",
        "host",
        "path",
        rule_name.alias("rule"),
        verdict.alias("verdict"),
        "bad_rate",
        "bad_rate_floor",
    ]
    return scored_df.select(columns)


def host_reputation(
    pages_df: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Estimate each host's bad-page rate from the columns ``host`` (non-null) and ``bad``.

    Returns one row per ``host`` with ``labelled`` and ``bad`` page counts, the posterior's ``alpha``, ``beta`` and mean
    ``bad_rate``, and its lower credible bound ``bad_rate_floor``. An unlabelled host inherits its domain's rate.
    If the input has no labels at all, the rate is 0.5 and the bound is below 0.5.
    """
    scratch = ScratchDirectory(pages_df.sparkSession, "host-reputation")
    sum_exprs = [F.sum(name).alias(name) for name in ("labelled", "bad")]
    counts_df = pages_df.groupBy("host").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    hosts_df = scratch.keep(
        counts_df.withColumns(_extract_parent_domains(col("host"), settings.suffixes))
    )
    domains_df = scratch.keep(hosts_df.groupBy("domain", "suffix").agg(*sum_exprs))
    suffixes_df = scratch.keep(domains_df.groupBy("suffix").agg(*sum_exprs))

    num_labelled, num_bad = suffixes_df.agg(*sum_exprs).first()
    suffix_priors_df = suffixes_df.withColumn(
        "prior", lit(((num_bad or 0) + 0.5) / ((num_labelled or 0) + 1))
    )
    posterior_df = _apply_shrinkage(
        suffix_priors_df, _estimate_prior_strength(suffixes_df, lit("all"))
    )
    for level_df, parent_key in ((domains_df, "suffix"), (hosts_df, "domain")):
        priors_df = scratch.keep(
            posterior_df.select(parent_key, col("bad_rate").alias("prior"))
        )
        posterior_df = _apply_shrinkage(
            level_df.join(priors_df, parent_key),
            _estimate_prior_strength(level_df, col(parent_key)),
        )
    lower_bound = beta_lower_bound(
        col("alpha"), col("beta"), settings.credibility
    ).alias("bad_rate_floor")
    return scratch.keep(
        posterior_df.select(
            "host", "labelled", "bad", "alpha", "beta", "bad_rate", lower_bound
        )
    )


def _matches_rule(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


def _extract_parent_domains(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the domain and suffix, ignoring user info, port and trailing dot. An IP address is its own domain."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    is_ip_address = hostname.rlike(r"^(\[.*|[\d.]+)\z")
    last_label, last_two, last_three = (
        substring_index(hostname, ".", -num_labels) for num_labels in (1, 2, 3)
    )
    has_two_label_suffix = last_two.isin(list(suffixes))
    return {
        "domain": when(is_ip_address, hostname)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "suffix": when(has_two_label_suffix, last_two).otherwise(last_label),
    }


def _apply_shrinkage(df: DataFrame, prior_strength: float) -> DataFrame:
    alpha = prior_strength * col("prior") + col("bad")
    concentration = prior_strength + col("labelled")
    return df.withColumns(
        {
            "alpha": alpha,
            "beta": concentration - alpha,
            "bad_rate": alpha / concentration,
        }
    )


def _estimate_prior_strength(df: DataFrame, parent_key: Column) -> float:
    """Estimate the beta-binomial concentration by the method of moments, pooled across parent groups.

    Each parent group's Pearson chi-squared statistic exceeds its degrees of freedom in proportion to the intraclass
    correlation of pages within a child, which is ``1 / (1 + concentration)``.
    """
    n = col("labelled").cast("double")
    num_bad = col("bad").cast("double")
    rate = F.sum(num_bad) / F.sum(n)
    dof = count("*") - 1
    chi_squared = try_divide(
        F.sum(num_bad**2 / n) - F.sum(num_bad) * rate, rate * (1 - rate)
    )
    parent_groups = df.filter(n > 0).groupBy(parent_key)
    parent_groups = parent_groups.agg(
        (chi_squared - dof).alias("excess"),
        (F.sum(n) - F.sum(n**2) / F.sum(n) - dof).alias("scale"),
    )
    excess, scale = (
        parent_groups.filter("excess IS NOT NULL")
        .agg(F.sum("excess"), F.sum("scale"))
        .first()
    )
    if not scale:
        return _UNINFORMED
    return (
        min(max(scale / excess - 1, _WEAKEST), _STRONGEST) if excess > 0 else _STRONGEST
    )
