"""Tests for readmission matching and chains, checked against a brute-force pairwise search."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import date_at, make_df, collect_by_key, make_stay
from wardlens.operators.readmissions import readmission_chains, readmissions


def collect_readmission_matches(spark, stays, **options):
    readmissions_df = readmissions(make_df(spark, "encounters", stays), **options)
    return collect_by_key(readmissions_df, "index_encounter_id", "readmit_encounter_id")


@pytest.mark.parametrize(
    "gap, counts", [(0, False), (1, True), (30, True), (31, False)]
)
def test_readmission_window_is_one_to_thirty_days_inclusive(spark, gap, counts):
    matches = collect_readmission_matches(
        spark, [make_stay("index", 0, 5), make_stay("return", 5 + gap, 50)]
    )
    assert matches == {"index": "return" if counts else None, "return": None}


def test_matches_earliest_readmission_and_breaks_ties_by_lowest_id(spark):
    candidates = [
        make_stay("a", 25, 26),
        make_stay("d", 10, 11),
        make_stay("c", 10, 11),
        make_stay("b", 10, 11),
    ]
    assert (
        collect_readmission_matches(
            spark, [make_stay("index", 0, 5), make_stay("overlap", 3, 8), *candidates]
        )["index"]
        == "b"
    )


@pytest.mark.parametrize("disposition", ["Expired", "Against Medical Advice", None])
def test_excluded_stays_are_retained_unless_drop_excluded_is_set(spark, disposition):
    stays = [
        make_stay("index", 0, 5, discharge_disposition=disposition),
        make_stay("return", 9, 10),
    ]
    assert collect_readmission_matches(spark, stays) == {"index": None, "return": None}
    assert collect_readmission_matches(spark, stays, drop_excluded=True) == {
        "return": None
    }


def test_readmission_requires_inpatient_stay_with_same_non_null_patient_id(spark):
    stays = [
        make_stay("index", 0, 5),
        make_stay("visit", 9, 9, encounter_type="ED"),
        make_stay("stranger", 9, 9, patient_id="P2"),
        make_stay("nobody", 0, 5, patient_id=None),
        make_stay("nobody_again", 9, 9, patient_id=None),
    ]
    assert set(collect_readmission_matches(spark, stays).values()) == {None}


def test_stay_with_discharge_before_admission_never_matches_itself(spark):
    inverted_stay = make_stay("a", 10, 0)
    assert collect_readmission_matches(spark, [inverted_stay])["a"] is None
    assert (
        collect_readmission_matches(
            spark, [inverted_stay, make_stay("c", 10, 12), make_stay("b", 10, 12)]
        )["a"]
        == "b"
    )
    assert (
        collect_readmission_matches(spark, [inverted_stay, make_stay("b", 30, 32)])["a"]
        == "b"
    )
    assert (
        collect_readmission_matches(spark, [inverted_stay, make_stay("b", 31, 32)])["a"]
        is None
    )


def test_long_chain_resolves_to_final_encounter(spark):
    stays = [make_stay(f"s{n:04}", n, n, total_charges=0.1) for n in range(1500)]
    chains = collect_by_key(
        readmission_chains(make_df(spark, "encounters", stays)), "index_encounter_id"
    )
    assert chains["s0000"] == {
        "index_encounter_id": "s0000",
        "patient_id": "P1",
        "final_encounter_id": "s1499",
        "final_admission_date": date_at(1499),
        "later_readmissions": 1499,
        "chain_charges": 150.0,
    }


def find_first_readmission(index_stay, stays):
    candidates = [
        stay
        for stay in stays
        if stay is not index_stay
        and index_stay["patient_id"] is not None
        and stay["patient_id"] == index_stay["patient_id"]
        and index_stay["discharge_disposition"] == "Home"
        and index_stay["discharge_date"]
        and stay["encounter_date"]
        and 1 <= (stay["encounter_date"] - index_stay["discharge_date"]).days <= 30
    ]
    return min(
        candidates, key=lambda s: (s["encounter_date"], s["encounter_id"]), default=None
    )


day_strategy = st.sampled_from([None, 0, 1, 2, 15, 30, 31, 32, 45, 62])
stay_strategy = st.tuples(
    st.sampled_from(["P1", "P1", "P2", None]),
    day_strategy,
    day_strategy,
    st.sampled_from(["Home", "Home", "Home", "Expired", None]),
)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(stay_strategy, min_size=8, max_size=40))
def test_matches_and_chains_equal_brute_force(spark, stay_specs):
    stays = [
        make_stay(
            f"s{n}",
            start,
            end,
            patient_id=patient_id,
            discharge_disposition=disposition,
            total_charges=n * 1.0,
        )
        for n, (patient_id, start, end, disposition) in enumerate(stay_specs)
    ]
    matches = collect_readmission_matches(spark, stays)
    chains = collect_by_key(
        readmission_chains(make_df(spark, "encounters", stays)), "index_encounter_id"
    )

    for index_stay in stays:
        expected_match = find_first_readmission(index_stay, stays)
        assert matches[index_stay["encounter_id"]] == (
            expected_match and expected_match["encounter_id"]
        )

        expected_chain = [index_stay]
        while (
            next_stay := find_first_readmission(expected_chain[-1], stays)
        ) and expected_chain[-1]["encounter_date"]:
            if next_stay["encounter_date"] <= expected_chain[-1]["encounter_date"]:
                break
            expected_chain.append(next_stay)
        chain = chains[index_stay["encounter_id"]]
        assert chain["final_encounter_id"] == expected_chain[-1]["encounter_id"]
        assert chain["later_readmissions"] == len(expected_chain) - 1
        assert chain["chain_charges"] == sum(
            stay["total_charges"] for stay in expected_chain
        )
