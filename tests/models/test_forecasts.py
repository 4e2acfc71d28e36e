"""Check model accuracy on held-out months and guard against leakage from future data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, trunc, when

from quorumscope.models.exit_risk import exit_risk
from quorumscope.models.features import build_owner_month_features, split_by_time
from quorumscope.models.share_forecast import share_forecast
from quorumscope.sources.schemas import PROVIDER, REWARD
from quorumscope.sources.tables import Tables
from quorumscope.sql_definitions import expand_includes, sql_definition
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.fixture(scope="module")
def split(tables):
    return build_train_test_split(tables.provider_days("qa_power_gib"), tables)


def build_train_test_split(provider_days_df, tables):
    return split_by_time(
        build_owner_month_features(provider_days_df, tables.providers())
    )


def test_exit_risk_has_high_auc_and_beats_constant_baseline(split, sample_dir):
    scores_df = exit_risk(split)
    labels_sql = expand_includes(
        "SELECT ym, owner_id, next_pct = 0 AS exited FROM {{scored_months}}"
    )
    assert_matches_sql(scores_df.drop("risk"), sample_dir, labels_sql)

    scores_df = scores_df.toPandas()
    exited_risk = scores_df.risk[scores_df.exited].to_numpy()
    retained_risk = scores_df.risk[~scores_df.exited].to_numpy()
    assert scores_df.risk.between(0, 1).all()
    assert (exited_risk[:, None] > retained_risk).mean() >= 0.9
    assert (
        (scores_df.risk - scores_df.exited) ** 2
    ).mean() < 0.5 * scores_df.exited.var(ddof=0)


def test_share_forecast_beats_naive_baseline(split, sample_dir):
    forecast_df = share_forecast(split)
    assert_matches_sql(
        forecast_df.drop("forecast_pct"), sample_dir, sql_definition("scored_months")
    )

    forecast_pdf = forecast_df.toPandas()
    assert forecast_pdf.forecast_pct.between(0, 100).all()
    abs_errors = (
        forecast_pdf[["forecast_pct", "pct"]]
        .sub(forecast_pdf.next_pct, axis="index")
        .abs()
        .sum()
    )
    assert abs_errors.forecast_pct < 0.8 * abs_errors.pct


@pytest.mark.parametrize(
    ("model", "score"), [(exit_risk, "risk"), (share_forecast, "forecast_pct")]
)
def test_future_data_does_not_leak_into_scores(tables, split, model, score):
    first_month = split.scored.agg(F.min("month")).first()[0]
    factor = when(trunc("date", "month") > first_month, pmod(F.hash(PROVIDER), lit(3)))
    perturbed_df = tables.provider_days("qa_power_gib").withColumns(
        {name: col(name) * factor.otherwise(1) for name in (REWARD, "qa_power_gib")}
    )
    original_scores, perturbed_scores = (
        dict(
            model(data_split)
            .where(f"ym = '{first_month:%Y-%m}'")
            .select("owner_id", score)
            .collect()
        )
        for data_split in (split, build_train_test_split(perturbed_df, tables))
    )
    assert original_scores == pytest.approx(perturbed_scores, abs=1e-9)


def test_models_fall_back_to_baselines_without_training_data(spark, awkward_dir):
    short_history_tables = Tables(spark, awkward_dir)
    no_training_split = build_train_test_split(
        short_history_tables.provider_days("qa_power_gib"), short_history_tables
    )
    assert {row.risk for row in exit_risk(no_training_split).collect()} == {0.5}
    baseline_sql = expand_includes(
        "SELECT *, pct AS forecast_pct FROM {{scored_months}}"
    )
    assert_matches_sql(share_forecast(no_training_split), awkward_dir, baseline_sql)
