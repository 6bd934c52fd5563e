"""Tests for model training, with a least-squares reference fitted on the raw observations."""

import json

import numpy as np
import pytest

from patronlens.domain import DECISION_KEY, MODEL_FEATURES
from patronlens.operators import learning
from patronlens.operators.arms import initialize_arms
from patronlens.sources.tables import DECISION_LOG, REWARD_LOG
from tests.builders import DAY, SECOND, T, make_decision, make_df, reward, snapshot
from tests.support import collect_rows, run_sql


def observations(data_dir, rewards):
    rewards_by_key = {tuple(row[name] for name in DECISION_KEY): row for row in rewards}
    training_rows = []
    for row in run_sql("SELECT DISTINCT * FROM decision_log", data_dir):
        try:
            features = [
                json.loads(row["feature_snapshot"])[name] for name in MODEL_FEATURES
            ]
        except (ValueError, KeyError):
            continue
        reward_row = rewards_by_key.get(tuple(row[name] for name in DECISION_KEY))
        if reward_row and all(type(value) in (int, float) for value in features):
            training_rows.append({**reward_row, "x": np.array(features, float)})
    return training_rows


def fit_reference_weights(rows, stored_weights, upweight_recent=True):
    if len(rows) < 2:
        return np.array(stored_weights)
    row_scales = np.array(
        [2 if upweight_recent and row["logged_at"] > T - DAY else 1 for row in rows]
    )
    design_matrix = np.vstack(
        [row_scales[:, None] * [row["x"] for row in rows], np.eye(8)]
    )
    return np.linalg.lstsq(
        design_matrix,
        np.append(row_scales * [row["reward"] for row in rows], np.zeros(8)),
    )[0]


def posterior_increments(rows):
    rewards = [row["reward"] for row in rows]
    return sum(r for r in rewards if r > 0), sum(-r or 1 for r in rewards if r <= 0)


def filter_by_arm(rows, arm):
    return [row for row in rows if row["arm_chosen"] == arm["arm"]]


def make_weight_rows(arm, weights, **metrics):
    feature_weights = zip(MODEL_FEATURES, weights.tolist())
    return [
        {"arm": arm["arm"], "feature": name, "weight": weight, **metrics}
        for name, weight in feature_weights
    ]


def test_refit_predicts_held_out_rewards_and_leaves_other_arms_unchanged():
    rng = np.random.default_rng(4)
    true_weights = rng.normal(size=8)
    features = rng.normal(size=(600, 8))
    timestamps = [T - i * SECOND for i in range(500)]
    decisions = [
        make_decision(ts, features=snapshot(*x)) for ts, x in zip(timestamps, features)
    ]
    rewards = [reward(x @ true_weights, ts) for ts, x in zip(timestamps, features)]
    for arm, feature_value, count in (
        ("no_send", 1.0, 1),
        ("email_no_offer", 1e200, 2),
    ):
        decisions += [
            make_decision(ts, arm, features=snapshot(*[feature_value] * 8))
            for ts in timestamps[:count]
        ]
        rewards += [reward(1, ts, arm) for ts in timestamps[:count]]

    arms = initialize_arms()
    observations_df = learning.observations(
        make_df(DECISION_LOG, decisions), make_df(REWARD_LOG, rewards)
    )
    weights = {
        row["arm"]: tuple(row["weights"])
        for row in collect_rows(learning.refit_weights(observations_df, arms, T))
    }
    assert features[500:] @ weights.pop("sms_nudge") == pytest.approx(
        features[500:] @ true_weights, abs=0.02
    )
    assert weights == {arm.name: arm.weights for arm in arms if arm.name != "sms_nudge"}
