"""Evaluate the trained models by their holdout error on synthetic sales with known patterns."""

import hashlib
import random
from collections import defaultdict
from statistics import fmean

import pytest

from tallyhouse.analytics.effects import EffectsModel
from tallyhouse.analytics.missing_quantities import flag_missing_quantities
from tallyhouse.analytics.quantity_models import (
    MISSINGNESS_ATTRIBUTES,
    QuantityModel,
    build_missingness_examples,
)
from tallyhouse.queries import quantities
from tallyhouse.schemas import LANDING_SCHEMA
from tests.comparison import run_reference_sql
from tests.samples import make_feed_row, make_df, landed, write_tables

MISSING_RATES = {"Norland": 0.03, "Sudmark": 0.5, None: 0.15}
TAX_RATES = {"Norland": 0.25, "Sudmark": 0.1, None: 0.2}


def is_held_out(transaction_id: str) -> bool:
    return hashlib.md5(transaction_id.encode()).hexdigest()[0] in "012"


@pytest.fixture(scope="module")
def sales() -> list[dict]:
    """Generate sales where quantity depends on product and customer, and missingness on country. Half have tax."""
    rng = random.Random(6)
    rows = []
    for i in range(6_000):
        product = rng.randrange(12)
        customer = rng.randrange(150)
        country = rng.choice(list(MISSING_RATES))
        quantity = 1 + product + 6 * (customer % 3 == 0) + rng.randrange(3)
        values = {
            "product_name": f"Item {product}" if product else None,
            "customer_email": f"{customer}@shop.example",
            "customer_phone": None,
            "customer_country": country,
            "price": "10",
            "tax": f"{quantity * 10 * TAX_RATES[country]:.2f}" if i % 2 else None,
            "quantity": (
                None if rng.random() < MISSING_RATES[country] else float(quantity)
            ),
        }
        rows.append(landed(str(i), **values))
    unseen_values = {
        "product_name": "Novelty",
        "customer_country": "Farland",
        "transaction_date": None,
        "price": "0",
    }
    outlier_id = next(f"slip{i}" for i in range(99) if not is_held_out(f"slip{i}"))
    return [
        *rows,
        landed("unseen", quantity=None, **unseen_values),
        landed("invalid", quantity=float("nan")),
        landed(outlier_id, product_name="Item 1", quantity=1e9),
    ]


def run(query, spark, data_dir, rows: list[dict]) -> dict:
    result = query(spark, write_tables(data_dir, customer_transactions=rows)).collect()
    assert len({row.transaction_id for row in result}) == len(result)
    return {row.transaction_id: row for row in result}


@pytest.fixture(scope="module")
def imputed(spark, sales, tmp_path_factory) -> dict:
    return run(
        quantities.impute_quantity_model,
        spark,
        tmp_path_factory.mktemp("imputed"),
        sales,
    )


@pytest.fixture(scope="module")
def scored(spark, sales, tmp_path_factory) -> dict:
    return run(
        quantities.missing_quantity_propensity,
        spark,
        tmp_path_factory.mktemp("scored"),
        sales,
    )


def baseline_mse(examples: list[tuple[str, object, float]]) -> float:
    """Return the holdout MSE of predicting each (id, level, label) example with its level's training mean."""
    training_labels = defaultdict(list)
    for transaction_id, level, label in examples:
        if not is_held_out(transaction_id):
            training_labels[level].append(label)
    global_mean = fmean(
        label for labels in training_labels.values() for label in labels
    )
    means = {level: fmean(labels) for level, labels in training_labels.items()}
    return fmean(
        (label - means.get(level, global_mean)) ** 2
        for txn_id, level, label in examples
        if is_held_out(txn_id)
    )


def quantity_mse(predictions) -> float:
    holdout_rows = (row for row in predictions if row.row_role == "holdout")
    return fmean(
        (row.predicted_quantity - row.actual_quantity) ** 2 for row in holdout_rows
    )


def test_holdout_and_missing_quantities_are_predicted_within_known_range(
    sales, imputed
):
    expected_roles = {
        row["transaction_id"]: "missing" if row["quantity"] is None else "holdout"
        for row in sales
        if row["quantity"] is None
        or (is_held_out(row["transaction_id"]) and row["transaction_id"] != "invalid")
    }
    assert {txn_id: row.row_role for txn_id, row in imputed.items()} == expected_roles
    assert all(1 <= row.predicted_quantity <= 20 for row in imputed.values())


def test_quantity_model_outperforms_product_mean_baseline(sales, imputed):
    valid_rows = [
        row for row in sales if row["transaction_id"].isdigit() and row["quantity"]
    ]
    baseline = baseline_mse(
        [
            (row["transaction_id"], row["product_name"], row["quantity"])
            for row in valid_rows
        ]
    )
    assert quantity_mse(imputed.values()) < baseline / 4


def test_holdout_quantities_do_not_leak_into_predictions(
    spark, sales, imputed, tmp_path
):
    perturbed_rows = [
        (
            row | {"quantity": row["quantity"] * 50}
            if row["quantity"] and is_held_out(row["transaction_id"])
            else row
        )
        for row in sales
    ]
    reimputed = run(quantities.impute_quantity_model, spark, tmp_path, perturbed_rows)
    assert {
        txn_id: row.predicted_quantity for txn_id, row in reimputed.items()
    } == pytest.approx(
        {txn_id: row.predicted_quantity for txn_id, row in imputed.items()}
    )


def test_loaded_model_matches_fitted_model_on_new_data(spark, sales, tmp_path):
    train_df = flag_missing_quantities(
        make_df(spark, sales[:1_000], LANDING_SCHEMA)
    ).filter("quantity IS NOT NULL")
    new_df = flag_missing_quantities(make_df(spark, sales[-20:], LANDING_SCHEMA))
    fitted_predictions, loaded_predictions = (
        dict(
            model.predict(new_df)
            .select("source_transaction_id", "predicted_quantity")
            .collect()
        )
        for model in (
            QuantityModel.fit(train_df, str(tmp_path)),
            QuantityModel.load(spark, str(tmp_path)),
        )
    )
    assert len(loaded_predictions) == 20 and loaded_predictions == fitted_predictions


def test_model_trains_on_all_labelled_rows_and_learns_bulk_orders(spark, tmp_path):
    wholesaler = {
        "customer_email": "bulk@shop.example",
        "customer_phone": None,
        "quantity": 400.0,
    }
    rows = [
        landed(str(i), tax=None, **wholesaler if i < 30 else {}) for i in range(1_000)
    ]
    train_df = flag_missing_quantities(make_df(spark, rows, LANDING_SCHEMA))
    model = QuantityModel.fit(train_df, str(tmp_path))
    predictions = dict(
        model.predict(train_df)
        .select("source_transaction_id", "predicted_quantity")
        .collect()
    )
    assert model.effects.levels(spark, "customer_id").filter("rows > 0").count() == 971
    assert model.effects.highest == 400 and predictions["0"] > 100 > predictions["999"]


def test_model_outperforms_baseline_on_small_training_set(spark, tmp_path):
    rows = [
        landed(str(i), quantity=1.0 + i % 9, price="10", tax=f"{1 + i % 9}")
        for i in range(60)
    ]
    train_df = flag_missing_quantities(make_df(spark, rows, LANDING_SCHEMA))
    metrics = (
        (model := QuantityModel.fit(train_df, str(tmp_path)))
        .errors(model.predict(train_df))
        .first()
    )
    assert metrics.model_rmse < metrics.baseline_rmse / 2


def test_new_session_imputes_new_load_with_saved_model(spark, sales, tmp_path):
    store_dir = str(tmp_path / "store")
    missing_rows = [row for row in sales if row["quantity"] is None][:3]
    initial_df = quantities.impute_quantity_model(
        spark, write_tables(tmp_path / "old", customer_transactions=sales), store_dir
    )
    predictions = {
        row.transaction_id: row.predicted_quantity for row in initial_df.collect()
    }
    updates = [
        make_feed_row(i, None) | missing_rows[i] | {"quantity": quantity}
        for i, quantity in enumerate((None, 77.0, 1e99))
    ]
    data_dir = write_tables(
        tmp_path / "new",
        customer_transactions=missing_rows,
        transaction_feed=[*updates, make_feed_row(9, "sound")],
    )

    result = quantities.impute_new_loads(
        spark.newSession(), data_dir, store_dir
    ).collect()

    missing_id, supplied_id = (row["transaction_id"] for row in missing_rows[:2])
    assert {row[:3] for row in result} == {
        (missing_id, "missing", None),
        (supplied_id, "supplied", 77),
    }
    assert all(
        row.predicted_quantity == predictions[row.transaction_id] for row in result
    )


def test_missingness_model_performs_as_well_as_country_rate_baseline(sales, scored):
    examples = [
        (row["transaction_id"], row["customer_country"], float(row["quantity"] is None))
        for row in sales
    ]
    assert {txn_id: row.is_missing for txn_id, row in scored.items()} == {
        txn_id: bool(label) for txn_id, _, label in examples if is_held_out(txn_id)
    }
    assert all(0 <= row.missing_probability <= 1 for row in scored.values())
    brier_score = fmean(
        (row.missing_probability - row.is_missing) ** 2 for row in scored.values()
    )
    assert brier_score <= 1.02 * baseline_mse(examples)


def test_holdout_missingness_does_not_leak_into_probabilities(
    spark, sales, scored, tmp_path
):
    perturbed_rows = [
        row | {"quantity": None} if is_held_out(row["transaction_id"]) else row
        for row in sales
    ]
    rescored = run(
        quantities.missing_quantity_propensity, spark, tmp_path, perturbed_rows
    )
    assert {
        txn_id: row.missing_probability for txn_id, row in rescored.items()
    } == pytest.approx(
        {txn_id: row.missing_probability for txn_id, row in scored.items()}
    )


def test_identifies_attribute_that_explains_missingness(spark, sales, tmp_path):
    examples_df = build_missingness_examples(
        flag_missing_quantities(make_df(spark, sales, LANDING_SCHEMA))
    )
    explained = EffectsModel.fit(
        examples_df, MISSINGNESS_ATTRIBUTES, "source_transaction_id", str(tmp_path)
    ).explained
    assert [name for name, share in explained.items() if share > 0.1] == [
        "customer_country"
    ]


def test_both_models_are_within_tolerance_of_baselines_on_generated_tables(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    parsed_rows = run_reference_sql("parse_numbers", data_dir).to_pylist()
    cleaned_by_id = {
        row["transaction_id"]: row
        for row in run_reference_sql("clean_strings", data_dir).to_pylist()
    }
    rows = [cleaned_by_id[row["transaction_id"]] | row for row in parsed_rows]
    labelled_rows = [row for row in rows if row["quantity"] is not None]
    product_examples = [
        (row["transaction_id"], row["product_name"], row["quantity"])
        for row in labelled_rows
    ]
    country_examples = [
        (
            row["transaction_id"],
            row["customer_country"],
            row["quantity_kind"] == "missing",
        )
        for row in rows
    ]

    predictions = quantities.impute_quantity_model(spark, data_dir).collect()
    scores = quantities.missing_quantity_propensity(spark, data_dir).collect()

    assert quantity_mse(predictions) <= 1.05**2 * baseline_mse(product_examples)
    assert fmean(
        (row.missing_probability - row.is_missing) ** 2 for row in scores
    ) <= 1.05 * baseline_mse(country_examples)
