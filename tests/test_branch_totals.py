"""Assets by branch, with totals worked out by hand."""

from __future__ import annotations

from ledgerline.plans.marts import aum_by_branch


def test_advisors_of_two_branches_count_in_both(spark):
    # made-up clients, advisors and holdings
    fact = spark.createDataFrame(
        [("K1", "d", 10.0), ("K1", "d", 5.0), ("K2", "d", 7.0), ("K3", "d", None), ("gone", "d", 1.0), (None, "d", 2.0)],
        "client_id string, as_of_date string, market_value_cad double")
    clients = spark.createDataFrame([("K1", "V1"), ("K2", "V2"), ("K3", "V3")], "client_id string, advisor_id string")
    advisors = spark.createDataFrame(
        [("V1", "North"), ("V1", "South"), ("V1", "South"), ("V2", "North"), ("V3", None)], "advisor_id string, branch string")
    found = {r.branch: tuple(r)[2:] for r in aum_by_branch(fact, clients, advisors).collect()}
    assert found == {"North": (2, 3, 22.0, 15.0), "South": (1, 2, 15.0, 15.0), None: (2, 3, 3.0, 0.0)}
