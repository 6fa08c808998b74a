"""Test trained models against simple baselines, including on held-out visits."""

import json
from datetime import datetime
from operator import itemgetter

import numpy as np
import pytest

from tests.brute_force import cells, flat
from tests.brute_force.values import group_by, mean, tidy
from tests.support import frame, load_tables, read_text_parts, collect_rows
from visitloom.learning.propensity import predict_purchases
from visitloom.learning.segments import segment_visits
from visitloom.queries import models

MEASURES_SCHEMA = "row_id bigint, hits_count bigint, totals_pageviews bigint, totals_time_on_site double"


def area_under_roc(scores_and_labels):
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return np.mean((np.sign(positives[:, None] - negatives) + 1) / 2)


def test_segments_converge_and_beat_quantile_baseline(spark, data_dir):
    tables = load_tables(data_dir)
    features = flat.engagement_features(tables)
    result = collect_rows(models.learn_visit_segments(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (r["row_id"], r["row_id"] in features) for r in tables.flat_visits
    )
    assert all(row[2:] == (None, None) for row in result if not row[1])
    if not features:
        return

    valid_rows = [row for row in result if row[1]]
    clusters = group_by(valid_rows, itemgetter(2))
    assert sorted(clusters) == [1, 2, 3, 4, 5]
    centroids = np.array(
        [
            np.mean([features[row[0]] for row in clusters[segment]], axis=0)
            for segment in sorted(clusters)
        ]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    sq_distances = np.array(
        [((centroids - features[row[0]]) ** 2).sum(axis=1) for row in valid_rows]
    )
    assigned_sq_distances = np.array(
        [
            row_distances[row[2] - 1]
            for row_distances, row in zip(sq_distances, valid_rows)
        ]
    )
    assert [row[3] for row in valid_rows] == pytest.approx(
        assigned_sq_distances, abs=1e-9
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.97

    sorted_by_time = np.array(
        [
            features[key]
            for key in sorted(features, key=lambda key: (features[key][2], key))
        ]
    )
    assert assigned_sq_distances.sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(sorted_by_time, 5)
    )


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, different):
    rows = [(i, i if i < different else 0, 1, 1.0) for i in range(60)]
    segments = {
        row[2]
        for row in collect_rows(segment_visits(frame(spark, rows, MEASURES_SCHEMA)))
    }
    assert segments == set(range(1, min(different, 5) + 1))


def test_purchase_propensity(spark, data_dir, tmp_path):
    visits = {row["record_id"]: row for row in load_tables(data_dir).visits}
    result = collect_rows(
        models.learn_purchase_propensity(spark, data_dir, str(tmp_path))
    )
    assert sorted(row[0] for row in result) == sorted(visits)
    for record_id, split, purchased, probability in result:
        start_time, totals = itemgetter("start_time", "totals")(visits[record_id])
        assert split == (
            "train" if start_time and str(start_time) < "2024-03-01" else "test"
        )
        assert purchased == (
            (cells.field(cells.read(totals), "transactions", int) or 0) > 0
        )
        assert 0 <= probability <= 1

    train, test = itemgetter("train", "test")(group_by(result, itemgetter(1)))
    if (
        min(
            sum(row[2] is label for row in split)
            for split in (train, test)
            for label in (True, False)
        )
        < 30
    ):
        return

    def get_channel(row):
        raw_channel = visits[row[0]]["channel"]
        return raw_channel and tidy(raw_channel).lower()

    base_rate = mean([row[2] for row in train])
    channel_rates = {
        name: mean([row[2] for row in rows])
        for name, rows in group_by(train, get_channel).items()
        if name is not None
    }
    test_auc = area_under_roc([(row[3], row[2]) for row in test])
    assert mean([row[3] for row in train]) == pytest.approx(base_rate, abs=0.005)
    assert (
        test_auc
        >= area_under_roc(
            [(channel_rates.get(get_channel(row), base_rate), row[2]) for row in test]
        )
        - 0.02
    )
    report = {
        doc["data_split"]: doc
        for doc in map(json.loads, read_text_parts(tmp_path / "report").splitlines())
    }
    assert report["test"]["area_under_roc"] == pytest.approx(test_auc)


def test_propensity_trains_only_before_cutoff_and_scores_identical_features_equally(
    spark,
):
    def make_visit(i):
        is_after_cutoff = i >= 200
        channel = ["Email", "Display"][i % 2]
        totals = json.dumps(
            {"transactions": int((channel == "Email") != is_after_cutoff)}
        )
        return (
            i,
            datetime(2024, 3 if is_after_cutoff else 1, 5),
            channel,
            "src",
            "{}",
            "{}",
            totals,
        )

    string_fields = ", ".join(
        f"{name} string"
        for name in ("channel", "traffic_src", "device", "geo", "totals")
    )
    visits_df = frame(
        spark,
        map(make_visit, range(1000)),
        f"record_id bigint, start_time timestamp_ntz, {string_fields}",
    )
    scores = {
        (row.record_id % 2, row.probability)
        for row in predict_purchases(visits_df, "2024-03-01").collect()
    }
    (_, email_score), (_, display_score) = sorted(scores)
    assert email_score > 0.8 > 0.2 > display_score
