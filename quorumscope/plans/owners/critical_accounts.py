"""Find a small set of accounts an attacker could compromise instead of pledging collateral."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    sort_array,
    struct,
)

from quorumscope.functions.dates import format_month, truncate_to_month
from quorumscope.functions.numbers import SUMMATION_TOLERANCE, percent
from quorumscope.operators.cover import SHORTLIST_SIZE, greedy_cover
from quorumscope.operators.joins import join_calendar, skew_safe_lookup_join
from quorumscope.operators.projection import filter_not_null
from quorumscope.parameters import ATTACK_THRESHOLD
from quorumscope.plans import attribution
from quorumscope.scratch import materialize
from quorumscope.sources.schemas import OWNER, PROVIDER

# Rewards are quantized to integers so that each month totals between 2**60 and 2**61 units. Integer
# sums are order-independent, so two accounts that cover the same providers tie exactly.
_UNIT_BITS = 60


def critical_accounts(
    provider_days: DataFrame,
    providers: DataFrame,
    threshold: int = ATTACK_THRESHOLD,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Find a small set of ``account_ids`` covering ``threshold`` percent of each month's rewards.

    An account covers the providers that list it as an owner, worker or control account; coverage is
    not transitive. Only providers with a linked account and positive monthly rewards are counted,
    each once. Accounts are selected greedily by marginal reward gain, with ties broken by lowest
    ID. ``reached_pct`` is their combined coverage, and ``top_pct`` is the coverage of the first
    account selected, ``top_account``.
    """
    links = materialize(account_links(providers))
    provider_months = attribution.sum_by_provider(
        provider_days, {"period": truncate_to_month()}
    )
    eligible_rewards = materialize(
        attribution.filter_listed_providers(
            provider_months.filter(col("rewards") > 0), links
        )
    )
    totals = eligible_rewards.groupBy("period").agg(F.sum("rewards").alias("total"))
    unit = F.pow(2.0, greatest(floor(log2("total")) - _UNIT_BITS, lit(-1074)))
    totals = materialize(totals.withColumn("unit", unit))

    # Collect each provider's months into one row so the lookup join handles any number of accounts.
    weight = ceil(col("rewards") / col("unit")).alias("weight")
    provider_histories = (
        join_calendar(eligible_rewards, totals, "period")
        .groupBy(PROVIDER)
        .agg(collect_list(struct("period", weight)).alias("history"))
    )
    coverage = skew_safe_lookup_join(links, provider_histories, PROVIDER).select(
        col("account").alias("holder"), col(PROVIDER).alias("item"), inline("history")
    )
    share = threshold / 100 * (1 - SUMMATION_TOLERANCE)
    targets = {
        row.period: math.ceil(row.total / row.unit * share) for row in totals.collect()
    }
    selected_accounts = greedy_cover(materialize(coverage), targets, shortlist_size)

    return (
        join_calendar(selected_accounts, totals, "period")
        .groupBy(format_month("period").alias("ym"), "total", "unit")
        .agg(
            count("*").alias("accounts"),
            sort_array(collect_list("holder")).alias("account_ids"),
            percent(F.sum("gain") * col("unit"), col("total")).alias("reached_pct"),
            min_by("holder", struct(-col("gain"), "holder")).alias("top_account"),
            percent(F.max("gain") * col("unit"), col("total")).alias("top_pct"),
        )
        .withColumnRenamed("total", "total_rewards")
        .drop("unit")
    )


def account_links(providers: DataFrame) -> DataFrame:
    """Return distinct (provider, ``account``) pairs for owner, worker and control accounts."""
    accounts = concat(array(OWNER, "worker_id"), coalesce("control_ids", array()))
    links = providers.select(PROVIDER, explode(accounts).alias("account"))
    return filter_not_null(links, links.columns).distinct()
