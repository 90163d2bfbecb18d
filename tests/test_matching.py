"""Tests for customer entity resolution. All people, contact details and typos are synthetic."""

from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql.functions import lit

from tallyhouse.analytics.matching import match_customers
from tallyhouse.models import silver
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schemas import LANDING_SCHEMA
from tests.comparison import run_reference_sql
from tests.samples import make_df, landed

HOME, OFFICE = "+999-555-0101", "+999-555-0900"
SURNAME = "Featherstonehaughborne"

# Each person's sales, oldest first: first name, last name, email, phone and source customer ID.
PEOPLE = {
    "spelled in many ways": [
        ("Zoë", "O'Marrow", "zoe@shop.example", "+999-555-0111", None),
        ("ZOE", "OMarrow\t", "ZOE@shop.example", None, None),
        ("Zoe\u0308", "O Marrow", "zoe.m@mail.example", "(999) 555 0111", None),
    ],
    "married and moved": [
        ("Imre", "Tallow", "imre@shop.example", "+999-555-0122", None),
        ("Imre", "Fenwick", "imre@shop.example", "+999-555-0123", None),
        ("Imre", "Fenwick", "fenwick@mail.example", "+999-555-0123", None),
        ("Imre", "Fenwick", "fenwick@mail.example", "+999-555-0123", None),
        ("Irme", "Fenwick", "fenwick@mail.example", "N/A", None),
    ],
    "mistyped mailbox": [
        ("Odile", "Brackwater", "brackwater@shop.example", "+999-555-0133", None),
        ("Odile", "Brackwater", "brakwater@shop.example", None, None),
    ],
    "known only by number": [
        ("Tamsin", "Holloway", "tamsin@shop.example", "+999-555-0144", 44.0),
        ("Tamsin", "Underhill", None, None, 44.0),
    ],
    "given a stranger's number": [
        ("Piet", "Lantern", "piet@shop.example", "+999-555-0155", 44.0)
    ],
    "hyphen in the wrong place": [
        ("Ana-Lise", "Corrow", "corrow@shop.example", "+999-555-0166", None),
        ("Ana", "Lise-Corrow", "corrow@mail.example", "+999-555-0166", None),
    ],
    "one of a household": [("Bram", "Yewtree", "yewtrees@shop.example", HOME, None)],
    "the other of the household": [
        ("Sunniva", "Yewtree", "yewtrees@shop.example", HOME, None)
    ],
    "either of the household": [(None, "Yewtree", "yewtrees@shop.example", HOME, None)],
    "short name": [
        ("John", "Doe", "doe@shop.example", "+999-555-0177", None),
        ("Jhon", "Doe", "doe@shop.example", "+999-555-0177", None),
    ],
    "often mistyped, then married": [
        *[("Wilhelmina", SURNAME, "mina@shop.example", None, None)] * 3,
        *(
            (
                "Wilhelmina",
                SURNAME[:i] + SURNAME[i + 1 :],
                "mina@shop.example",
                None,
                None,
            )
            for i in range(20)
        ),
        ("Wilhelmina", "Oakes", "mina@shop.example", "+999-555-0188", None),
    ],
    "husband with his own phone": [
        ("Mario", "Rossini", "rossini@shop.example", "+999-555-0191", 91.0),
        ("Mari", "Rossini", "rossini@shop.example", "+999-555-0191", None),
    ],
    "wife with her own phone": [
        ("Maria", "Rossini", "rossini@shop.example", "+999-555-0192", 92.0)
    ],
    "regular": [("Paul", "Verne", "vernes@shop.example", "+999-555-0193", None)] * 4,
    "regular a letter away": [
        ("Paula", "Verne", "vernes@shop.example", "+999-555-0193", None)
    ]
    * 2,
    "clerk who married": [
        ("Robin", surname, "desk0@firm.example", OFFICE, None)
        for surname in ("Ash", "Whitlock")
    ],
    "namesake": [("Lee", "Ashgrove", "lee.ashgrove1@shop.example", None, None)],
    "other namesake": [("Lee", "Ashgrove", "lee.ashgrove2@shop.example", None, None)],
    "placeholders": [("Kit", "Ember", "N/A", "000", float("nan"))],
    "other placeholders": [("Kit", "Sedge", "N/A", "000", float("nan"))],
    "nothing known": [(None, " ", "", None, None)],
    **{
        f"clerk {i}": [
            ("Robin", f"Desk{i * 111}", f"desk{i}@firm.example", OFFICE, None)
        ]
        for i in range(1, 41)
    },
    **{
        f"walk-in {i}": [("Sam", f"Till{i * 111}", "no-mail@shop.example", None, None)]
        for i in range(1, 13)
    },
}


@pytest.fixture(scope="module")
def matched(spark) -> dict[str, list]:
    """Map each person in `PEOPLE` to the match results for their sales."""
    columns = (*silver.CUSTOMER_DETAILS, "customer_id")
    rows = [
        landed(f"{person}/{hour}", hour, **dict(zip(columns, details, strict=True)))
        for person, sales in PEOPLE.items()
        for hour, details in enumerate(sales)
    ]
    bronze_df = make_df(spark, rows, LANDING_SCHEMA)
    matches_by_key = {
        row.customer_id: row for row in match_customers(bronze_df).collect()
    }
    matches_by_person = defaultdict(list)
    for sale in silver.transaction(bronze_df).collect():
        matches_by_person[sale.source_transaction_id.split("/")[0]].append(
            matches_by_key[sale.customer_id]
        )
    return matches_by_person


def test_keys_of_same_person_resolve_to_one_person_id(matched):
    for person, rows in matched.items():
        keys = {row.customer_id for row in rows}
        assert {(row.person_id, row.member_count) for row in rows} == {
            (min(keys), len(keys))
        }, person


def test_household_members_coworkers_and_namesakes_are_not_merged(matched):
    assert len({rows[0].person_id for rows in matched.values()}) == len(PEOPLE)


def test_merged_record_has_latest_confirmed_details(matched):
    records = {
        (row.first_name, row.last_name, row.email, row.phone)
        for row in matched["married and moved"]
    }
    assert records == {("Imre", "Fenwick", "fenwick@mail.example", "+999-555-0123")}


def test_pairwise_precision_and_recall_against_held_out_source_ids(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    crosswalk = sorted(
        run_reference_sql("customer_id_crosswalk", data_dir).to_pylist(),
        key=lambda row: row["row_count"],
    )
    source_ids = {row["customer_id"]: row["source_customer_id"] for row in crosswalk}
    unlabelled_df = Inputs(spark, data_dir).landed.withColumn(
        "customer_id", lit(None).cast("double")
    )

    person_ids = dict(
        match_customers(unlabelled_df).select("customer_id", "person_id").collect()
    )

    def count_pairs(cluster_labels) -> int:
        return sum(comb(size, 2) for size in Counter(cluster_labels).values())

    true_positives = count_pairs(
        (source_id, person_ids[key]) for key, source_id in source_ids.items()
    )
    assert true_positives >= 0.98 * count_pairs(person_ids[key] for key in source_ids)
    assert true_positives >= 0.90 * count_pairs(source_ids.values())
