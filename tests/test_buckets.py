"""Tests for lookup joins on bucketed model tables and tuning on ratings partitioned by user."""

import re
from dataclasses import replace
from os.path import relpath
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.models.effects import EffectsModel
from halfstar.models.fitting import fit_effects, fit_grid
from halfstar.models.tuning import compute_error_curves, sweep
from halfstar.operators.colocated import Colocated
from halfstar.operators.lookup import attach, narrowed_to
from halfstar.sources.tables import read_ratings_and_catalogue, read_table
from halfstar.storage.bucketed import Bucketed, Buckets, write_bucketed
from tests.compare import assert_same_rows, find_shuffled_scans
from tests.test_skew import N_ROWS, largest_share, make_skewed_df

pytestmark = pytest.mark.usefixtures("no_broadcast")

NAME_BY_KEY = {key: f"name {key}" for key in range(1, 900)}


@pytest.fixture
def names(spark, tmp_path) -> Bucketed:
    df = spark.range(1, 900).selectExpr("id AS key", "concat('name ', id) AS name")
    buckets = Buckets("key", 12)
    return write_bucketed(
        buckets.gather(df), relpath(f"{tmp_path}/it's 100% a table"), buckets
    )


def expected_joined_rows(facts: DataFrame) -> list[tuple]:
    return [(*row, NAME_BY_KEY.get(row.key)) for row in facts.collect()]


@pytest.mark.parametrize(
    ("hot_key", "payload"), [("7", "id"), ("NULL", "0"), ("id", "id")]
)
def test_lookup_join_is_balanced_and_complete_without_shuffling_bucketed_table(
    spark, names, hot_key, payload
):
    facts = make_skewed_df(spark, hot_key, payload)
    joined = attach(facts, {"key": names})
    assert not find_shuffled_scans(joined)
    assert largest_share(joined.filter("name IS NULL OR name != ''")) < 0.2
    assert_same_rows(joined, expected_joined_rows(facts))
    assert spark.catalog.listTables() == []


def test_small_batch_prunes_unneeded_buckets(spark, names, tmp_path):
    facts = spark.sql("SELECT * FROM VALUES (5L), (5L), (NULL), (4000L) AS t(key)")
    bucket_tags = [f"_{bucket:05d}." for bucket in names.buckets.occupied_by(facts)]
    pruned_files = [
        f
        for f in Path(tmp_path).glob("*/part-*")
        if not any(tag in f.name for tag in bucket_tags)
    ]
    for file in pruned_files:
        # Corrupt the file so the lookup fails if it is read.
        file.write_bytes(bytes(file.stat().st_size))
    assert len(pruned_files) >= 10
    for batch in (facts, facts.limit(0)):
        assert_same_rows(
            attach(batch, narrowed_to(batch, {"key": names})),
            expected_joined_rows(batch),
        )


def test_lookup_matches_join_keys_of_narrower_type(spark, names):
    facts = make_skewed_df(spark, "7").withColumn("key", col("key").cast("int"))
    assert_same_rows(
        attach(facts, narrowed_to(facts, {"key": names})), expected_joined_rows(facts)
    )


def test_bucketed_model_gives_same_predictions_without_shuffling_id_tables(
    spark, odd_dir, output_dir
):
    ratings, catalogue = read_ratings_and_catalogue(spark, odd_dir)
    pairs = read_table(spark, odd_dir, "score_requests").unionByName(ratings, True)
    fitted = fit_effects(ratings, catalogue)
    fitted.save(output_dir)
    assert not any(
        "b_user" in columns for columns in find_shuffled_scans(fitted.predict(pairs))
    )
    unbucketed = {
        term: table.derive(table.rows) for term, table in fitted.tables.items()
    }
    expected = replace(fitted, tables=unbucketed).predict(pairs).collect()
    for model in (EffectsModel.load(spark, output_dir), fitted.in_buckets()):
        predictions = model.predict(pairs)
        assert not any(
            {"b_user", "b_movie"} & columns
            for columns in find_shuffled_scans(predictions)
        )
        assert_same_rows(predictions, expected)


@pytest.mark.parametrize("hot_key", ["7", "id"])
def test_colocated_facts_are_aggregated_and_joined_without_reshuffling(spark, hot_key):
    facts = make_skewed_df(spark, hot_key, "id")
    colocated = Colocated.of(facts, "key", N_ROWS, like=facts)
    joined = colocated.attach(colocated.aggregate(F.sum("payload").alias("total")))
    assert not find_shuffled_scans(joined)
    assert largest_share(joined.filter("total IS NULL OR total >= 0")) < 0.25
    totals = dict(facts.groupBy("key").sum("payload").collect())
    assert_same_rows(joined, [(*row, totals[row.key]) for row in facts.collect()])


@pytest.mark.parametrize(
    "limit", ["-1", "20k"], ids=["no broadcast", "only movies broadcast"]
)
def test_sweep_matches_grid_error_curve_with_one_shuffle_by_user(
    spark, configure, odd_dir, plans, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    ratings, catalogue = read_ratings_and_catalogue(spark, odd_dir)
    test = ratings.filter("user_id % 3 = 1")
    penalties = [0.0, 2.0, 7.5]
    curve = sweep(ratings, test, catalogue, penalties)
    user_exchanges = re.findall(
        r"Exchange hashpartitioning\((?:_route|user_id).*\n.*", "\n".join(plans)
    )
    # One exchange shuffles the ratings; the other shuffles only the hot user's partial sums.
    assert sorted("partial_sum" in exchange for exchange in user_exchanges) == [
        False,
        True,
    ]

    [expected] = compute_error_curves(fit_grid(ratings, catalogue, penalties), test, 4)
    assert curve.n == expected.n and curve.errors == pytest.approx(expected.errors)
