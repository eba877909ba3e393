"""Test ML models against brute force where an exact result exists, and on held-out accuracy otherwise."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest

from loamstar.learning import lapse, queries, recommend
from loamstar.sources.folders import read_source
from tests.dumps import write_dump
from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    connect,
    sort_rows,
    collect_sorted_rows,
    settings,
)


def group_plants_by_user(pairs):
    user_plants = defaultdict(set)
    for user, plant in pairs:
        user_plants[user].add(plant)
    return dict(user_plants)


@pytest.mark.parametrize(
    "name",
    [
        "recommend_plants",
        "predict_watering_lapse",
        "gardener_segments",
        "suggest_plant_category",
    ],
)
def test_empty_input_returns_no_rows(spark, name, empty_dump):
    assert getattr(queries, name)(spark, empty_dump).count() == 0


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    sizes = [30, 27, 20, *rng.choices([1, 2, 3, 6], k=40)]
    pairs = [
        (user, plant)
        for user, size in enumerate(sizes)
        for plant in rng.sample(range(30), size)
    ]
    user_plants = group_plants_by_user(pairs)
    owners = group_plants_by_user(pair[::-1] for pair in pairs)
    df = spark.createDataFrame(pairs, "user_id long, plant_id long")
    assignments = recommend.assign_user_clusters(df).collect()
    clusters = group_plants_by_user(assignments)
    members = group_plants_by_user(pair[::-1] for pair in assignments)
    assert all(clusters[user] <= owned for user, owned in user_plants.items())

    def score(user, plant):
        support = {
            cluster: len(members[cluster] & owners[plant]) for cluster in clusters[user]
        }
        rule_scores = [
            count / (len(members[cluster]) + recommend.SHRINKAGE)
            for cluster, count in support.items()
            if count >= 2
        ]
        return max([len(owners[plant]) / len(user_plants), *rule_scores])

    expected = [
        (user, rank, plant, score(user, plant))
        for user, owned in user_plants.items()
        for rank, plant in enumerate(
            sorted(owners.keys() - owned, key=lambda p: (-score(user, p), p))[:5], 1
        )
    ]
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert collect_sorted_rows(
            recommend.recommend_top_plants(df, recommend.learn_rules(df))
        ) == sort_rows(expected)


def test_intermediate_rows_scale_linearly_for_two_users_sharing_many_plants(spark):
    def count_intermediate_rows(num_plants):
        owned = spark.range(2 * num_plants).selectExpr(
            "id % 2 AS user_id", "id DIV 2 AS plant_id"
        )
        rules = recommend.learn_rules(owned)
        return (
            rules.count()
            + recommend._generate_candidates(
                owned, rules, recommend.NUM_RECOMMENDATIONS
            ).count()
        )

    assert count_intermediate_rows(2000) == pytest.approx(
        2 * count_intermediate_rows(1000), rel=0.15
    )


def test_recommendations_beat_popularity_baseline(spark, large_dump, caplog):
    base_sql = "SELECT DISTINCT user_id, plant_id FROM user_plants WHERE user_id + plant_id IS NOT NULL AND created_at"
    train, holdout = (
        connect(large_dump).sql(f"{base_sql} {op} '2024-05-01'").fetchall()
        for op in ("<", ">=")
    )
    user_plants = group_plants_by_user(train)
    owner_counts = Counter(plant for _, plant in train)
    new_plants = group_plants_by_user(
        (u, p)
        for u, p in holdout
        if u in user_plants and p in owner_counts and p not in user_plants[u]
    )
    most_owned = sorted(owner_counts, key=lambda plant: (-owner_counts[plant], plant))

    with caplog.at_level("INFO", "loamstar"):
        recommended = group_plants_by_user(
            queries.recommend_plants(spark, large_dump)
            .select("user_id", "plant_id")
            .collect()
        )
    assert all(
        len(recommended[user] - owned) == 5 for user, owned in user_plants.items()
    )
    hits = sum(bool(plants & recommended[user]) for user, plants in new_plants.items())
    baseline_hits = sum(
        not plants.isdisjoint([p for p in most_owned if p not in user_plants[user]][:5])
        for user, plants in new_plants.items()
    )
    assert hits > baseline_hits
    assert (
        str(
            {
                "learned": hits / len(new_plants),
                "most_owned": baseline_hits / len(new_plants),
            }
        )
        in caplog.text
    )


def test_lapse_model_meets_auc_threshold(spark, large_dump):
    predictions = queries.predict_watering_lapse(spark, large_dump)
    rows = predictions.collect()
    positives, negatives = (
        np.array([row.lapse_probability for row in rows if row.lapsed == label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.8
    assert lapse.area_under_roc(predictions) == pytest.approx(auc)


def test_waterings_after_cutoff_do_not_leak_into_predictions(spark, sample_dump):
    waterings = read_source(spark, sample_dump, "watering_histories")
    cutoff = datetime(2024, 6, 1)
    full_result, pre_cutoff_result = (
        collect_sorted_rows(lapse.predict_lapse(df, cutoff).drop("lapsed"))
        for df in (
            waterings,
            waterings.filter("created_at < TIMESTAMP_NTZ '2024-06-01'"),
        )
    )
    assert full_result == pre_cutoff_result


def test_lapse_windows_include_start_and_exclude_end(spark, tmp_path):
    times = {
        1: ["05-04 00:00", "05-31 23:59:59.999999", "06-01 00:00"],
        2: ["05-20 00:00", "06-29 00:00"],
        3: ["05-03 23:59:59.999999", "06-02 00:00"],
        4: ["05-20 00:00", "06-28 23:59:59.999999"],
        None: ["05-20 00:00"],
    }
    events = [
        (user, datetime.fromisoformat(f"2024-{time}"))
        for user in times
        for time in times[user]
    ] + [(2, None)]
    rows = [
        {"id": n, "user_id": user, "created_at": ts}
        for n, (user, ts) in enumerate(events)
    ]
    predictions = collect_sorted_rows(
        queries.predict_watering_lapse(
            spark, write_dump(tmp_path, watering_histories=rows * 2)
        )
    )
    assert [row[:3] for row in predictions] == [
        (1, 2, False),
        (2, 1, True),
        (4, 1, False),
    ]
    assert all(0 < row[3] < 1 for row in predictions)


@pytest.mark.parametrize("dump", ["large_dump", "sample_dump", "awkward_dump"])
def test_segments_are_compact_converged_and_ordered(spark, dump, request):
    dump = request.getfixturevalue(dump)
    rows = np.array(sorted(queries.gardener_segments(spark, dump).collect()))
    counts_sql = ", ".join(
        f"(SELECT count(DISTINCT id) FROM {table} WHERE user_id = u.id)"
        for table in ("user_plants", "user_plant_histories", "watering_histories")
    )
    assert np.array_equal(
        rows[:, :4],
        connect(dump)
        .sql(f"SELECT id, {counts_sql} FROM users u ORDER BY id")
        .fetchall(),
    )

    features = np.log1p(rows[:, 1:4])
    segments = rows[:, 4]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments]
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 5
    )


def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, tmp_path):
    waterings = [
        {"id": n, "user_id": user} for n, user in enumerate([1, 1, 2, 3, None])
    ]
    dump = write_dump(
        tmp_path, users=[{"id": n} for n in range(4)], watering_histories=waterings
    )
    assert [
        row[-1] for row in collect_sorted_rows(queries.gardener_segments(spark, dump))
    ] == [0, 2, 1, 1]


def test_category_classifier_beats_majority_class_baseline(spark, large_dump):
    holdout = queries.suggest_plant_category(spark, large_dump).filter(
        "held_out AND known_category_id IS NOT NULL"
    )
    rows = holdout.collect()
    correct_count = sum(
        row.suggested_category_id == row.known_category_id for row in rows
    )
    majority_count = max(Counter(row.known_category_id for row in rows).values())
    assert (correct_count - majority_count) / len(rows) >= 0.3


def test_predicts_category_for_every_plant_from_plain_text(spark, tmp_path):
    samples = [
        (1, 7, "spiny dry"),
        (2, 2**40, "<b>leafy</b> wet"),
        (5, 8, "wet <i spiny dry>leafy</i>"),
    ]
    samples += [(3, 99, "Spiny"), (4, None, None), (6, None, "<br>")]
    plants = [
        {"id": n, "plant_category_id": category, "description": text}
        for n, category, text in samples
    ]
    dump = write_dump(
        tmp_path, plants=plants, plant_categories=[{"id": n} for n in (7, 8, 2**40)]
    )
    rows = {
        row.plant_id: row
        for row in queries.suggest_plant_category(spark, dump).collect()
    }
    assert rows[5][1:4] == (8, True, 2**40)
    assert rows[3][1:4] == (None, False, 7)
    assert rows[4][3:] == rows[6][3:] and rows[4].suggested_category_id in (7, 2**40)
    assert all(0 <= row.confidence <= 1 for row in rows.values())


@pytest.mark.parametrize(
    "categories, expected", [([], (None, None)), ([{"id": 3}], (3, 1.0))]
)
def test_category_classifier_handles_zero_or_one_class(
    spark, tmp_path, categories, expected
):
    dump = write_dump(
        tmp_path,
        plants=[{"id": 1, "plant_category_id": 3}],
        plant_categories=categories,
    )
    assert queries.suggest_plant_category(spark, dump).first()[3:] == expected


def test_rare_word_in_large_vocabulary_determines_category(spark, tmp_path):
    common = " ".join(map("".join, islice(product(ascii_lowercase, repeat=4), 70_000)))
    samples = [
        (1, 7, common),
        (2, 7, common),
        (3, 8, common),
        (4, 8, f"{common} rarest"),
        (6, None, "rarest"),
    ]
    plants = [
        {"id": n, "plant_category_id": category, "description": text}
        for n, category, text in samples
    ]
    dump = write_dump(tmp_path, plants=plants, plant_categories=[{"id": 7}, {"id": 8}])
    assert (
        queries.suggest_plant_category(spark, dump)
        .filter("plant_id = 6")
        .first()
        .suggested_category_id
        == 8
    )
