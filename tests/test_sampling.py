"""Tests for Thompson sampling: Beta draws, arm selection and choice probabilities."""

from collections import defaultdict

import numpy as np
import pytest

from patronlens.domain import ARMS
from patronlens.functions import beta
from patronlens.operators.arms import (
    MAX_ARMS,
    Arm,
    create_arms_table,
    load_arms,
    initialize_arms,
)
from patronlens.operators.decisions import choose_by_sampling, choose_greedily
from patronlens.operators.feature_store import with_model_features
from patronlens.queries.decisions import (
    arm_choice_probabilities,
    decision_propensity_logging,
    send_volume_forecast,
    thompson_decision_job,
)
from patronlens.queries.inputs import Inputs
from patronlens.queries.statements import statement
from tests.builders import T, make_feature_hash, make_profiles_df
from tests.support import collect_rows, run_sql, sample_data_dir, collect_sorted_values

BETA_PARAMS = [(1, 1), (4.6, 9.5), (0.5, 0.5), (0.05, 3), (1, 5000), (2e6, 5e6)]


def group_by_profile(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: ARMS.index(row["arm"])):
        groups[row["account_id"], row["customer_id"]].append(row)
    return groups


def sample_beta(shapes, num_samples=200_000):
    return np.random.default_rng(0).beta(
        *np.transpose(shapes), size=(num_samples, len(shapes))
    )


def win_rates(scores, draws):
    return np.bincount((draws + scores).argmax(axis=1), minlength=draws.shape[1]) / len(
        draws
    )


def largest_cdf_gap(sample, reference):
    reference_cdf = np.searchsorted(np.sort(reference), np.sort(sample)) / len(
        reference
    )
    return np.abs(reference_cdf - (np.arange(len(sample)) + 0.5) / len(sample)).max()


@pytest.mark.parametrize("shape", BETA_PARAMS)
def test_draws_follow_beta_distribution(shape):
    draws = beta.sample_beta(np.arange(-50_000, 50_000), *shape)
    assert largest_cdf_gap(draws, sample_beta([shape])[:, 0]) < 0.007


@pytest.mark.parametrize(
    "shapes, spread",
    [
        (BETA_PARAMS[:5], 0.3),
        (BETA_PARAMS[1:], 0.3),
        ([(2e6, 5e6), (2e5, 5e5), (2e7, 5e7)], 3e-4),
        ([(0.1, 2)] * 3, 1e-4),
    ],
)
def test_win_probabilities_match_simulation_across_shape_parameters(shapes, spread):
    scores = np.random.default_rng(1).normal(scale=spread, size=(25, len(shapes)))
    scores[0], scores[1, 0] = 0, 1e6
    draws = sample_beta(shapes)
    probabilities = beta.integrate_win_probabilities(
        scores, beta.build_pairwise_win_tables(shapes)
    )
    assert probabilities == pytest.approx(
        np.array([win_rates(row, draws) for row in scores]), abs=0.007
    )


def test_profile_draws_depend_on_seed_but_not_on_other_rows():
    def get_draws(customers, seed):
        candidates_df = with_model_features(
            make_profiles_df([make_feature_hash(customer) for customer in customers])
        )
        decisions_df = choose_by_sampling(
            candidates_df.repartition(len(customers)), initialize_arms(), seed
        )
        return {
            row["customer_id"]: row["reasoning"] for row in collect_rows(decisions_df)
        }["c"]

    assert (
        get_draws(["c"], 1) == get_draws(["x", "y", "c", "z"], 1) != get_draws(["c"], 2)
    )


def test_choice_probabilities_and_volume_forecast_match_simulation(spark):
    data_dir = sample_data_dir("sf0.001")
    draws = sample_beta(
        [(arm.alpha, arm.beta) for arm in Inputs(spark, data_dir).arms()]
    )
    estimates_by_profile = group_by_profile(
        collect_rows(arm_choice_probabilities(spark, data_dir))
    )
    scores_by_profile = group_by_profile(run_sql(statement("linear_scores"), data_dir))
    assert estimates_by_profile.keys() == scores_by_profile.keys()
    rates_by_account_arm = defaultdict(list)
    for (account, customer), arm_rows in scores_by_profile.items():
        rates = win_rates([arm_row["linear_score"] for arm_row in arm_rows], draws)
        assert [
            estimate["probability"]
            for estimate in estimates_by_profile[account, customer]
        ] == pytest.approx(rates, abs=0.007)
        for arm, rate in zip(ARMS, rates):
            rates_by_account_arm[account, arm].append(rate)

    forecast = collect_rows(send_volume_forecast(spark, data_dir))
    assert len(forecast) == len(rates_by_account_arm)
    for row in forecast:
        rates = np.array(rates_by_account_arm[row["account_id"], row["arm"]])
        assert row["customers"] == len(rates)
        assert row["expected_choices"] == pytest.approx(
            rates.sum(), abs=0.005 * len(rates)
        )
        assert row["standard_deviation"] ** 2 == pytest.approx(
            rates @ (1 - rates), abs=0.005 * len(rates)
        )
        assert row["expected_cost"] == pytest.approx(
            row["expected_choices"] * (row["arm"] in ARMS[1:3])
        )


@pytest.mark.parametrize("lead, winner", [(1e-10, "first"), (1e-8, "second")])
def test_ties_within_tolerance_are_broken_by_arm_order(lead, winner):
    arms = [Arm("first", 1, (0,) * 8), Arm("second", 2, (lead, *(0,) * 7))]
    candidates_df = with_model_features(
        make_profiles_df([make_feature_hash(email_open_rate_7d=1)])
    )
    assert collect_sorted_values(
        choose_greedily(candidates_df, arms), "arm_chosen"
    ) == [winner]


def test_load_arms_round_trips_untrained_model_and_rejects_too_many_arms(spark):
    arms = initialize_arms()
    assert [arm.expected_draw for arm in arms] == [0.5] * 5
    assert load_arms(create_arms_table(spark, arms[::-1])) == arms
    with pytest.raises(ValueError, match="arms"):
        load_arms(create_arms_table(spark, arms[:1] * (MAX_ARMS + 1)))


def test_logged_propensity_matches_chosen_arm_probability(spark):
    data_dir = sample_data_dir("sf0.01")
    probabilities_df = arm_choice_probabilities(spark, data_dir).withColumnRenamed(
        "arm", "arm_chosen"
    )
    propensities_df = decision_propensity_logging(spark, data_dir)
    joined_rows = collect_rows(
        propensities_df.join(
            probabilities_df, ["account_id", "customer_id", "arm_chosen"]
        )
    )
    assert len(joined_rows) == propensities_df.count() > 0
    assert all(
        0 < row["propensity"] == pytest.approx(row["probability"], abs=0.002)
        for row in joined_rows
    )
