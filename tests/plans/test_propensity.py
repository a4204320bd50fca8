"""Tests for the read propensity model's accuracy on held-out messages."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, col

from tallypost.plans import propensity
from tallypost.plans.propensity import (
    ReadPropensityModel,
    build_labelled_features,
    extract_features,
)
from tallypost.queries.common import read_loaded_tables
from tallypost.queries.estimates import read_propensity_model
from tallypost.queries.half_year import JUNE
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.made_up import at, message, make_receipt, write_tables


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    input_dir = str(data_dir / "sf0.1")
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    scored = read_propensity_model(spark, input_dir, output_dir, JUNE)
    return (
        read_loaded_tables(spark, input_dir),
        f"{output_dir}/marts/read_model",
        scored,
    )


def mse_relative_to_baseline(tables, scored):
    """Return the ratio of the model's MSE to that of a baseline predicting each message type's historical read rate."""
    examples = build_labelled_features(*tables)
    train_df = examples.filter(col("inserted_at") < JUNE).withColumn(
        "was_read", col("was_read").cast("int")
    )
    rates = dict(
        train_df.dropna(subset="message_type")
        .groupBy("message_type")
        .avg("was_read")
        .collect()
    )
    overall_rate = train_df.agg(avg("was_read")).first()[0]
    held_out = scored.join(
        examples.select("original_id", "message_type"), "original_id"
    ).collect()

    assert len(held_out) > 1_000
    assert all(0 <= row.read_probability <= 1 for row in held_out)
    model_mse = fmean((row.read_probability - row.was_read) ** 2 for row in held_out)
    return model_mse / fmean(
        (rates.get(row.message_type, overall_rate) - row.was_read) ** 2
        for row in held_out
    )


def test_model_outperforms_message_type_baseline(trained):
    tables, _, scored = trained
    assert mse_relative_to_baseline(tables, scored) < 0.95


@pytest.mark.parametrize("past_messages", [1_200, 6_000])
def test_model_does_not_overfit_when_only_message_type_is_predictive(
    spark, tmp_path, past_messages
):
    rng = random.Random(11)
    rates = {"template": 0.4, "text": 0.7}
    messages = [
        message(
            message_id,
            at(rng.randrange(86_400), days=0 if message_id < past_messages else 100),
            message_type=rng.choice(list(rates)),
            content=f"body {rng.randrange(30)}",
            masked_from_addr=f"n{rng.randrange(40)}",
            masked_addressees=f"c{rng.randrange(past_messages // 10)}",
        )
        for message_id in range(past_messages + 10_000)
    ]
    read_receipts = [
        make_receipt(row["id"], "read")
        for row in messages
        if rng.random() < rates[row["message_type"]]
    ]
    input_dir = str(write_tables(tmp_path, messages=messages, statuses=read_receipts))
    scored = read_propensity_model(spark, input_dir, training_end=JUNE)
    assert mse_relative_to_baseline(read_loaded_tables(spark, input_dir), scored) < 1.01


@pytest.mark.parametrize("broadcast_limit", [propensity.MAX_BROADCAST_LEVELS, 0])
def test_saved_model_reproduces_scores_without_target_leakage(
    spark, trained, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(propensity, "MAX_BROADCAST_LEVELS", broadcast_limit)
    (messages, _), model_path, scored = trained
    pre_send_df = messages.drop("last_status", "last_status_timestamp", "is_deleted")
    rescored = (
        ReadPropensityModel.load(spark, model_path)
        .score(extract_features(pre_send_df))
        .join(scored, "original_id", "left_semi")
    )
    assert_tables_equal(
        rescored.select("original_id", "read_probability"), scored.drop("was_read")
    )


def test_model_predicts_one_half_without_training_data_until_retrained(spark, tmp_path):
    messages = [message(message_id, JUNE) for message_id in (1, 2, 3, None)]
    write_tables(
        tmp_path,
        messages=messages,
        statuses=[make_receipt(1, "read"), make_receipt(3, "failed")],
    )
    paths = str(tmp_path), str(tmp_path / "warehouse")
    assert collect_sorted_rows(read_propensity_model(spark, *paths, JUNE)) == [
        (1, True, 0.5),
        (2, False, 0.5),
    ]

    write_tables(
        tmp_path, messages=[message(message_id) for message_id in range(10, 20)]
    )
    assert collect_sorted_rows(read_propensity_model(spark, *paths, JUNE)) == [
        (1, True, 0.0),
        (2, False, 0.0),
    ]

    write_tables(tmp_path, statuses=[make_receipt(10, "read")])
    assert [
        row[-1]
        for row in collect_sorted_rows(read_propensity_model(spark, *paths, JUNE))
    ] == pytest.approx([0.1, 0.1])


def test_holds_out_latest_messages_when_training_end_is_unset(spark, tmp_path):
    messages = [
        message(message_id, JUNE.replace(year=2030 + message_id))
        for message_id in range(10)
    ]
    write_tables(
        tmp_path,
        messages=messages,
        statuses=[make_receipt(message_id, "read") for message_id in range(9)],
    )
    assert collect_sorted_rows(read_propensity_model(spark, str(tmp_path))) == [
        (7, True, 1.0),
        (8, True, 1.0),
        (9, False, 1.0),
    ]
