"""Test graph topologies missing from the sample datasets: long chains, and a hub large enough to trigger skew handling."""

from __future__ import annotations

from lendtally.queries import counterparties
from tests.builders import entry, loan
from tests.compare import assert_matches_sql, collect_rows


def make_companies(company_ids) -> list[dict]:
    return [
        {"company_id": company_id, "name": f"Firm {company_id}", "role": "BORROWER"}
        for company_id in company_ids
    ]


def make_loan_between(
    loan_id: int, borrower_id: int, lender_id: int, status: str = "ACTIVE"
) -> dict:
    return loan(
        loan_id,
        borrower_company_id=borrower_id,
        lender_company_id=lender_id,
        intermediary_company_id=lender_id,
        status=status,
    )


def test_long_chain_and_large_hub_each_form_one_connected_component(spark, folder_of):
    chain_loans = [make_loan_between(node, node, node + 1) for node in range(200)]
    hub_loans = [make_loan_between(spoke, spoke, 5000) for spoke in range(1000, 4000)]
    unknown_lender_loans = [
        make_loan_between(9001, 0, 7777),
        make_loan_between(9002, 1000, 7777),
    ]
    companies = make_companies([*range(201), *range(1000, 4000), 5000, 6000])
    loans = chain_loans + hub_loans + unknown_lender_loans
    groups_df = counterparties.counterparty_groups(
        spark, folder_of(companies=companies, loans=loans)
    )
    assert collect_rows(groups_df.groupBy("group_id", "group_size").count()) == [
        (0, 201, 201),
        (1000, 3001, 3001),
        (6000, 1, 1),
    ]


def test_exposure_hops_are_unbounded_and_break_ties_by_lowest_defaulter_id(
    spark, folder_of
):
    chain_loans = [make_loan_between(node, node, node + 1) for node in range(24)]
    inactive_loans = [
        make_loan_between(90, 0, 0, "DEFAULT"),
        make_loan_between(91, 24, 24, "DEFAULT"),
    ]
    inactive_loans += [
        make_loan_between(92, 0, 25, "CLOSED"),
        make_loan_between(93, 77, 12, "DEFAULT"),
    ]
    hops_df = counterparties.default_exposure_hops(
        spark,
        folder_of(
            companies=make_companies(range(26)), loans=chain_loans + inactive_loans
        ),
    )
    assert collect_rows(hops_df) == [
        (node, min(node, 24 - node), 0 if node <= 12 else 24) for node in range(25)
    ] + [(25, None, None)]


def test_pagerank_matches_sql_with_skewed_payer(spark, folder_of):
    ledger = [
        entry(1, "2025-01-01", amount=payee, from_company_id=0, to_company_id=payee)
        for payee in range(1, 3000)
    ]
    ledger += [
        entry(1, "2025-01-01", from_company_id=payer, to_company_id=payer % 3)
        for payer in range(2900, 3100)
    ]
    folder = folder_of(loan_transactions=ledger)
    assert_matches_sql(
        counterparties.funds_flow_rank(spark, folder),
        counterparties.FUNDS_FLOW_RANK_SQL,
        folder,
    )
