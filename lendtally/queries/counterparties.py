"""Queries for counterparty graph analysis and company name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendtally.operators import names, network
from lendtally.sources.parquet import read_book

_LINKS = """
WITH seats AS (
  SELECT loan_id, unnest([lender_company_id, borrower_company_id, intermediary_company_id]) AS party
  FROM loans WHERE {})
SELECT DISTINCT a.party AS company_id, b.party AS partner FROM seats a JOIN seats b USING (loan_id)
WHERE a.party IN (SELECT company_id FROM companies) AND b.party IN (SELECT company_id FROM companies)
"""


def counterparty_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of companies linked by shared loans."""
    book = read_book(spark, data_dir)
    return network.find_counterparty_groups(book.companies, book.loans)


COUNTERPARTY_GROUPS_SQL = f"""
WITH RECURSIVE links AS ({_LINKS.format("true")}),
reach AS (
  SELECT company_id, company_id AS origin FROM companies
  WHERE company_id NOT IN (SELECT company_id FROM links WHERE partner < company_id)
  UNION SELECT partner, origin FROM reach JOIN links USING (company_id) WHERE origin < partner)
SELECT company_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY company_id
"""


def default_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's hop distance to the nearest defaulted borrower through shared, non-closed loans."""
    book = read_book(spark, data_dir)
    return network.compute_default_exposure_hops(book.companies, book.loans)


DEFAULT_EXPOSURE_HOPS_SQL = f"""
WITH RECURSIVE links AS ({_LINKS.format("status <> 'CLOSED'")}),
reach (company_id, hops, nearest_defaulter_id) USING KEY (company_id) AS (
  SELECT DISTINCT borrower_company_id, 0, borrower_company_id FROM loans WHERE status = 'DEFAULT'
  UNION ALL
  SELECT partner, min(hops) + 1, min(nearest_defaulter_id) FROM reach JOIN links USING (company_id)
  WHERE partner NOT IN (SELECT company_id FROM recurring.reach) GROUP BY partner)
SELECT company_id, hops, nearest_defaulter_id FROM companies LEFT JOIN reach USING (company_id)
"""


def funds_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's PageRank in the payment graph, weighted by amount."""
    return network.funds_flow_rank(read_book(spark, data_dir).ledger)


FUNDS_FLOW_RANK_SQL = """
WITH RECURSIVE flows AS (
  SELECT from_company_id AS company_id, to_company_id AS payee,
         sum(amount) / sum(sum(amount)) OVER (PARTITION BY from_company_id) AS part
  FROM loan_transactions WHERE amount > 0 AND from_company_id <> to_company_id
  GROUP BY from_company_id, to_company_id),
members AS (SELECT *, count(*) OVER () AS n FROM (SELECT company_id FROM flows UNION SELECT payee FROM flows)),
ranks AS (
  SELECT company_id, 1 / n AS flow_score, 0 AS step FROM members
  UNION ALL (
  WITH sent AS (
    SELECT payee, sum(flow_score * coalesce(part, 1)) AS score
    FROM ranks LEFT JOIN flows USING (company_id) GROUP BY payee)
  SELECT company_id, 0.15 / n + 0.85 * (coalesce(score, 0)
                     + (SELECT coalesce(sum(score), 0) FROM sent WHERE payee IS NULL) / n), step + 1
  FROM ranks JOIN members USING (company_id) LEFT JOIN sent ON payee = company_id WHERE step < 20))
SELECT company_id, flow_score FROM ranks WHERE step = 20
"""


def match_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate companies by fuzzy name matching."""
    return names.match_company_names(read_book(spark, data_dir).companies)


MATCH_COMPANY_NAMES_SQL = r"""
WITH named AS (
  SELECT *, regexp_replace(lower(regexp_replace(trim(name, ' '), ' [^ ]*$', '')), '[^\pL\p{Nd}]', '', 'g') AS word
  FROM companies WHERE length(word) >= 6)
SELECT least(a.company_id, b.company_id) AS company_a, greatest(a.company_id, b.company_id) AS company_b,
       (a.word <> b.word)::INT AS edit_distance, a.role = b.role AS same_role
FROM named a JOIN named b ON (length(a.word), a.company_id) > (length(b.word), b.company_id)
 AND (a.word[:2] = b.word[:2] OR a.word[-2:] = b.word[-2:])
WHERE list_bool_or([a.word[:i - 1] || a.word[i + 1:] = if(length(a.word) = length(b.word),
                    b.word[:i - 1] || b.word[i + 1:], b.word) FOR i IN range(1, length(a.word) + 1)])
"""
