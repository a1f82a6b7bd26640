"""Filter pages by explicit URL rules and host reputation, using only built-in DataFrame functions.

A host's bad-page rate is a hierarchical beta-binomial estimate. Its prior is centred on its
registered domain, the domain's on its suffix, and the suffix's on the whole crawl. The prior
strength at each level is estimated from the variance between siblings (empirical Bayes), so a host
with few labelled pages shrinks towards its parent, while one with many relies on its own data.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from seclog.functions.evaluation import array_literal
from seclog.llm.columns import PassthroughColumns, lower_ascii, text_or_empty
from seclog.operators.joins import lookup_join
from seclog.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
LONG_SUFFIXES = frozenset(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au gov.au gov.uk net.au org.au org.uk".split()
)

_LEVELS = ["crawl", "suffix", "domain", "site"]
_MAX_SUFFIX_LABELS = 5
# Prior strength in pseudo-counts of pages. The default applies when it cannot be estimated.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Policy:
    """URL filtering settings.

    A host is blocked if its bad-page rate exceeds ``max_bad_share`` at the given ``confidence``.
    """

    rules: Sequence[Rule] = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    long_suffixes: Collection[str] = LONG_SUFFIXES

    def __post_init__(self) -> None:
        if any(rule.verdict not in (ALLOW, BLOCK) for rule in self.rules):
            raise ValueError(f"the verdict of a rule is {ALLOW!r} or {BLOCK!r}")


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    policy: Policy = Policy(),
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Allow or block each page's ``url``, given labelled ``(url, is_bad)`` outcomes.

    Returns ``host``, ``path``, the longest matching ``rule`` if any, the ``verdict``, and the
    host's estimated ``bad_share`` with its lower bound ``bad_share_low``. Rules take precedence
    over reputation, and a block rule wins a tie between rules of equal length.

    A URL that is null or lacks ``://`` has an empty host and path. Null outcomes are ignored and
    duplicates are all counted. With no outcomes, only rules can block a page.
    """
    passthrough = PassthroughColumns(keep)
    urls = passthrough.take(
        pages, extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    reputations = materialize(compute_host_reputations(pages, outcomes, policy))
    urls = lookup_join(urls, reputations, ["host"]).withColumn(
        "fitting", _best_matching_rule(policy.rules)
    )
    reputation_verdict = when(
        col("bad_share_low") > policy.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return passthrough.restore(
        urls,
        "host",
        "path",
        col("fitting.rule").alias("rule"),
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_low",
    )


def extract_host(url: str) -> Column:
    """Extract the lower-cased host: from the first ``://`` up to a slash, query or fragment."""
    return lower_ascii(regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: str) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def compute_host_reputations(
    pages: DataFrame, outcomes: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Return ``(host, labelled, bad, bad_share, bad_share_low)`` for each host in either input."""
    is_bad = col("is_bad").cast("boolean")
    all_urls = outcomes.select("url", is_bad).unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    host_counts = all_urls.groupBy(extract_host("url").alias("host")).agg(
        F.count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    hosts = materialize(host_counts.withColumns(_host_ancestors(policy.long_suffixes)))

    def sum_counts_by(keys: list[str]) -> DataFrame:
        return hosts.groupBy(keys).agg(
            *(F.sum(name).alias(name) for name in ("labelled", "bad"))
        )

    labelled, bad, alpha, beta = map(col, ("labelled", "bad", "alpha", "beta"))
    nodes = sum_counts_by(_LEVELS[:1]).withColumns(
        {"alpha": lit(1.0), "beta": lit(1.0)}
    )
    for depth in range(1, len(_LEVELS)):
        parent_keys = _LEVELS[:depth]
        parents = nodes.select(
            *parent_keys, struct(labelled, bad, alpha, beta).alias("parent")
        )
        children = materialize(
            lookup_join(sum_counts_by(_LEVELS[: depth + 1]), parents, parent_keys)
        )
        nodes = children.withColumns(
            _beta_prior(_estimate_prior_strength(children, parent_keys))
        )

    sample_size = alpha + beta + labelled
    estimates = nodes.withColumn("bad_share", (alpha + bad) / sample_size)
    lower_bound = _lower_bound(col("bad_share"), sample_size, policy.confidence)
    sites = estimates.select(
        "site", "labelled", "bad", "bad_share", lower_bound.alias("bad_share_low")
    )
    return lookup_join(hosts.select("host", "site"), sites, ["site"]).drop("site")


def _host_ancestors(long_suffixes: Collection[str]) -> dict[str, Column]:
    """Build the hierarchy columns of ``host``; ``site`` omits user info, port and trailing dot."""
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    suffix_label_count = lit(1)
    for count in range(2, _MAX_SUFFIX_LABELS + 1):
        suffixes = sorted(
            suffix for suffix in long_suffixes if suffix.count(".") == count - 1
        )
        suffix_label_count = when(
            substring_index(site, ".", -count).isin(suffixes), count
        ).otherwise(suffix_label_count)

    def take_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)\z")
    return {
        "crawl": lit(""),
        "suffix": when(is_ip_address, "").otherwise(
            take_last_labels(suffix_label_count)
        ),
        "domain": when(is_ip_address, site).otherwise(
            take_last_labels(suffix_label_count + 1)
        ),
        "site": site,
    }


def _beta_prior(strength: float) -> dict[str, Column]:
    """Derive a node's beta prior by scaling down its ``parent``'s leave-one-out posterior.

    The node's own pages are excluded. The parent's uncertainty adds to the variance between
    siblings, so a prior is never stronger than the data that supports it.
    """
    sibling_labelled, sibling_bad = (
        col(f"parent.{name}") - col(name) for name in ("labelled", "bad")
    )
    alpha = col("parent.alpha") + sibling_bad
    beta = col("parent.beta") + (sibling_labelled - sibling_bad)
    scale = strength / (strength + alpha + beta + 1)
    return {"alpha": alpha * scale, "beta": beta * scale}


def _lower_bound(rate: Column, sample_size: Column, confidence: float) -> Column:
    """Approximate a beta quantile by the Wilson lower bound, which is robust near 0 and 1."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * sqrt(sample_size * rate * (1 - rate) + z * z / 4)
    return (sample_size * rate + z * z / 2 - margin) / (sample_size + z * z)


def _estimate_prior_strength(children: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the prior strength from overdispersion among siblings (method of moments)."""
    labelled = col("labelled").cast("double")
    bad = col("bad").cast("double")
    sibling_stats = (
        children.where(labelled > 0)
        .groupBy(parent_keys)
        .agg(
            (F.count("*") - 1).alias("freedom"),
            (F.sum(bad * bad / labelled) - F.sum(bad) ** 2 / F.sum(labelled)).alias(
                "scatter"
            ),
            (F.sum(labelled) - F.sum(labelled * labelled) / F.sum(labelled)).alias(
                "reach"
            ),
            (F.sum(bad) / F.sum(labelled)).alias("share"),
        )
    )
    variance = col("share") * (1 - col("share"))
    excess_variance, max_excess_variance = sibling_stats.agg(
        F.sum(col("scatter") - variance * col("freedom")),
        F.sum(variance * (col("reach") - col("freedom"))),
    ).first()
    if not max_excess_variance:
        return _DEFAULT_STRENGTH
    correlation = max(excess_variance / max_excess_variance, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-precedence rule that matches the row's ``host`` and ``path``."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_array = array_literal(
        [{**rule._asdict(), "rule": rule.host + rule.path} for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string, rule: string>>",
    )

    def matches_url(rule: Column) -> Column:
        dotted_host, dotted_rule = (
            concat(lit("."), h) for h in (col("host"), rule["host"])
        )
        return dotted_host.endswith(dotted_rule) & col("path").startswith(rule["path"])

    return get(F.filter(rule_array, matches_url), 0)
