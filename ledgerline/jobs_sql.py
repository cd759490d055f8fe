"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each constant is one SELECT over the exports registered as views under their table names
(advisors, crm_clients, holdings, prices, fx_usdcad, fx_feed, dq_checks, dq_history). The
statements share CTE fragments for the staging and core models, built by the functions
below from the same parsing rules as the library: Unicode-space trim, guarded number,
whole-number and date parsing, and never-NULL flags.
"""

from __future__ import annotations

SEED = 20260919

# ---- expression templates ---------------------------------------------------------------

DECIMAL_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
SPECIAL_RE = r"nan|[+-]?inf|[+-]?infinity"
DATE_RE = r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}"
POSTAL_RE = r"[A-Z][0-9][A-Z] [0-9][A-Z][0-9]"


def trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def num(x: str) -> str:
    t = trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
        f"OR regexp_full_match(lower({t}), '{SPECIAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END"
    )


def whole(x: str) -> str:
    t = trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 0) AS INTEGER) END"
    )


def date(x: str) -> str:
    t = trim(x)
    return f"CASE WHEN regexp_full_match({t}, '{DATE_RE}') THEN TRY_CAST(replace({t}, '/', '-') AS DATE) END"


def postal_valid(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{POSTAL_RE}'), false)"


def digest(seed: int, salt: str, key: str) -> str:
    return f"md5('{seed}:{salt}:' || {key})"


def hex8(d: str) -> str:
    return f"CAST(('0x' || substr({d}, 1, 8)) AS BIGINT)"


# ---- model CTEs -------------------------------------------------------------------------

def stg_clients_cte(src: str = "crm_clients") -> str:
    return f"""
typed_clients AS (
  SELECT {trim('client_id')} AS client_id, {trim('first_name')} AS first_name,
         {trim('last_name')} AS last_name, lower(nullif({trim('email')}, '')) AS email,
         upper({trim('postal_code')}) AS postal_code, {trim('province')} AS province,
         {date('date_of_birth')} AS date_of_birth, {trim('advisor_id')} AS advisor_id
  FROM {src}),
flagged_clients AS (
  SELECT *, {postal_valid('postal_code')} AS postal_code_valid FROM typed_clients),
stg_clients AS (
  SELECT client_id, first_name, last_name, email, postal_code, province, date_of_birth,
         advisor_id, postal_code_valid,
         row_number() OVER (PARTITION BY client_id ORDER BY
           CASE WHEN email IS NOT NULL THEN 0 ELSE 1 END,
           CASE WHEN postal_code_valid THEN 0 ELSE 1 END,
           first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
           postal_code ASC NULLS LAST, province ASC NULLS LAST,
           date_of_birth ASC NULLS LAST, advisor_id ASC NULLS LAST) AS dedupe_rank
  FROM flagged_clients)"""


def dim_client_cte() -> str:
    return """
dim_client AS (
  SELECT client_id, first_name, last_name, email, postal_code, postal_code_valid, province,
         date_of_birth, advisor_id
  FROM stg_clients WHERE dedupe_rank = 1)"""


def dim_advisor_cte(src: str = "advisors") -> str:
    return f"""
dim_advisor AS (
  SELECT {trim('advisor_id')} AS advisor_id, {trim('advisor_name')} AS advisor_name,
         {trim('branch')} AS branch FROM {src})"""


def stg_holdings_cte(src: str = "holdings") -> str:
    return f"""
typed_holdings AS (
  SELECT {trim('holding_id')} AS holding_id, {trim('client_id')} AS client_id,
         upper({trim('ticker')}) AS ticker, {whole('quantity')} AS quantity,
         {num('book_value')} AS book_value, upper({trim('currency')}) AS currency,
         {date('as_of_date')} AS as_of_date
  FROM {src}),
expected_holdings AS (
  SELECT *, CASE WHEN ticker LIKE '%.TO' THEN 'CAD' ELSE 'USD' END AS expected_currency
  FROM typed_holdings),
stg_holdings AS (
  SELECT *, currency IS DISTINCT FROM expected_currency AS currency_mismatch,
         coalesce(quantity < 0, false) AS negative_quantity
  FROM expected_holdings)"""


def stg_prices_cte(src: str = "prices") -> str:
    return f"""
stg_prices AS (
  SELECT {date('price_date')} AS price_date, upper({trim('ticker')}) AS ticker,
         {num('close_price')} AS close_price, upper({trim('currency')}) AS currency
  FROM {src})"""


def stg_fx_cte(src: str = "fx_usdcad") -> str:
    return f"""
fx_pub AS (
  SELECT * FROM (SELECT {date('rate_date')} AS rate_date, {num('usd_cad')} AS usd_cad FROM {src})
  WHERE rate_date IS NOT NULL AND usd_cad IS NOT NULL),
fx_day AS (SELECT rate_date, max(usd_cad) AS v FROM fx_pub GROUP BY rate_date),
fx_cal AS (
  SELECT CAST(unnest(generate_series(
    CAST((SELECT min(rate_date) FROM fx_pub) AS TIMESTAMP),
    CAST((SELECT max(rate_date) FROM fx_pub) + 7 AS TIMESTAMP),
    INTERVAL 1 DAY)) AS DATE) AS rate_date),
stg_fx AS (
  SELECT rate_date, usd_cad, false AS is_carried_forward FROM fx_pub
  UNION ALL
  SELECT c.rate_date,
         (SELECT d.v FROM fx_day d WHERE d.rate_date < c.rate_date
          ORDER BY d.rate_date DESC LIMIT 1) AS usd_cad,
         true AS is_carried_forward
  FROM fx_cal c WHERE c.rate_date NOT IN (SELECT rate_date FROM fx_day))"""


FCT_HOLDING_CTE = """
fct_holding AS (
  SELECT h.holding_id, h.client_id, h.ticker, h.quantity, h.book_value, h.currency,
         h.as_of_date, h.currency_mismatch, h.negative_quantity, p.close_price, f.usd_cad,
         f.is_carried_forward AS fx_carried_forward, c.client_id IS NULL AS orphan_client,
         h.quantity * p.close_price AS market_value_local,
         CASE WHEN h.currency = 'CAD' THEN h.quantity * p.close_price
              WHEN h.currency = 'USD' THEN h.quantity * p.close_price * f.usd_cad END
           AS market_value_cad
  FROM stg_holdings h
  LEFT JOIN stg_fx f ON f.rate_date = h.as_of_date
  LEFT JOIN stg_prices p ON p.price_date = h.as_of_date AND p.ticker = h.ticker
  LEFT JOIN (SELECT DISTINCT client_id FROM dim_client) c ON c.client_id = h.client_id)"""


def models_cte(clients: str = "crm_clients", holdings: str = "holdings",
               advisors: str = "advisors", prices: str = "prices", fx: str = "fx_usdcad") -> str:
    """All seven models as CTEs over the named source relations."""
    return ",".join([
        stg_clients_cte(clients), dim_client_cte(), dim_advisor_cte(advisors),
        stg_holdings_cte(holdings), stg_prices_cte(prices), stg_fx_cte(fx), FCT_HOLDING_CTE,
    ])


def with_models(select: str, **sources: str) -> str:
    return f"WITH {models_cte(**sources)}\n{select}"


# ---- check bodies (over the model CTEs) -------------------------------------------------

CHECK_BODIES: dict[str, str] = {
    "client_id_unique":
        "SELECT client_id AS failing_key FROM stg_clients GROUP BY client_id HAVING count(*) > 1",
    "client_email_present":
        "SELECT client_id AS failing_key FROM dim_client WHERE email IS NULL",
    "client_postal_code_valid":
        "SELECT client_id AS failing_key FROM dim_client WHERE NOT postal_code_valid",
    "client_dob_not_future":
        "SELECT client_id AS failing_key FROM dim_client WHERE date_of_birth > current_date",
    "client_advisor_fk":
        "SELECT c.client_id AS failing_key FROM dim_client c "
        "WHERE NOT EXISTS (SELECT 1 FROM dim_advisor a WHERE a.advisor_id = c.advisor_id)",
    "holding_client_fk":
        "SELECT holding_id AS failing_key FROM fct_holding WHERE orphan_client",
    "holding_currency_consistent":
        "SELECT holding_id AS failing_key FROM fct_holding WHERE currency_mismatch",
    "holding_quantity_positive":
        "SELECT holding_id AS failing_key FROM fct_holding WHERE negative_quantity",
    "holding_valued":
        "SELECT holding_id AS failing_key FROM fct_holding WHERE market_value_cad IS NULL",
    "holding_id_unique":
        "SELECT holding_id AS failing_key FROM fct_holding GROUP BY holding_id HAVING count(*) > 1",
    "fx_rate_fresh":
        "SELECT CAST(h.holding_id AS VARCHAR) AS failing_key FROM fct_holding h "
        "JOIN stg_fx f ON f.rate_date = h.as_of_date WHERE f.is_carried_forward AND "
        "datediff('day', (SELECT max(rate_date) FROM stg_fx WHERE NOT is_carried_forward), "
        "h.as_of_date) > 4",
    "fx_rate_plausible":
        "SELECT strftime(rate_date, '%Y-%m-%d') AS failing_key FROM stg_fx "
        "WHERE usd_cad NOT BETWEEN 1.0 AND 2.0",
    "price_present_for_holdings":
        "SELECT holding_id AS failing_key FROM fct_holding WHERE close_price IS NULL",
    "client_row_count_plausible":
        "SELECT 'row_count' AS failing_key FROM dim_client HAVING count(*) NOT BETWEEN 400 AND 800",
}

CHECK_SQL = {name: with_models(body) for name, body in CHECK_BODIES.items()}

# ---- models -----------------------------------------------------------------------------

STG_CLIENTS_SQL = with_models("SELECT * FROM stg_clients")
STG_HOLDINGS_SQL = with_models("SELECT * FROM stg_holdings")
STG_PRICES_SQL = with_models("SELECT * FROM stg_prices")
STG_FX_SQL = with_models("SELECT * FROM stg_fx")
DIM_ADVISOR_SQL = with_models("SELECT * FROM dim_advisor")
DIM_CLIENT_SQL = with_models("SELECT * FROM dim_client")
FCT_HOLDING_SQL = with_models("SELECT * FROM fct_holding")

# ---- projections, flags, joins -----------------------------------------------------------

NORMALIZE_TEXT_SQL = f"""
SELECT {trim('client_id')} AS client_id, {trim('first_name')} AS first_name,
       {trim('province')} AS province, upper({trim('postal_code')}) AS postal_code,
       lower(nullif({trim('email')}, '')) AS email
FROM crm_clients"""

SAFE_CAST_SQL = f"""
SELECT holding_id, {whole('quantity')} AS quantity, {num('book_value')} AS book_value,
       {date('as_of_date')} AS as_of_date
FROM holdings"""

DROP_UNPARSEABLE_SQL = f"SELECT rate_date, usd_cad FROM fx_usdcad WHERE ({num('usd_cad')}) IS NOT NULL"

PATTERN_FLAG_SQL = f"""
SELECT {trim('client_id')} AS client_id, upper({trim('postal_code')}) AS postal_code,
       {postal_valid('upper(' + trim('postal_code') + ')')} AS postal_code_valid
FROM crm_clients"""

EXPECTED_BY_SUFFIX_SQL = f"""
SELECT {trim('holding_id')} AS holding_id, upper({trim('ticker')}) AS ticker,
       CASE WHEN upper({trim('ticker')}) LIKE '%.TO' THEN 'CAD' ELSE 'USD' END AS expected_currency
FROM holdings"""

MISMATCH_FLAG_SQL = with_models(
    "SELECT holding_id, currency, expected_currency, currency_mismatch FROM stg_holdings")

NEGATIVE_FLAG_SQL = f"""
SELECT {trim('holding_id')} AS holding_id, {whole('quantity')} AS quantity,
       coalesce({whole('quantity')} < 0, false) AS negative_quantity
FROM holdings"""

KEEP_SURVIVOR_SQL = with_models(
    "SELECT client_id, first_name, last_name, email, postal_code, province, date_of_birth, "
    "advisor_id, postal_code_valid FROM stg_clients WHERE dedupe_rank = 1")

QUALITY_RANK_SQL = with_models(
    "SELECT client_id, first_name, email IS NOT NULL AS has_email, postal_code_valid, "
    "dedupe_rank AS rank FROM stg_clients")

CONVERT_VALUE_SQL = with_models(
    "SELECT holding_id, market_value_local, market_value_cad FROM fct_holding")

RATE_LOOKUP_SQL = with_models(
    "SELECT h.holding_id, h.as_of_date, f.usd_cad, f.is_carried_forward AS fx_carried_forward "
    "FROM stg_holdings h LEFT JOIN stg_fx f ON f.rate_date = h.as_of_date")

PRICE_LOOKUP_SQL = with_models(
    "SELECT h.holding_id, h.ticker, h.as_of_date, p.close_price FROM stg_holdings h "
    "LEFT JOIN stg_prices p ON p.price_date = h.as_of_date AND p.ticker = h.ticker")

ORPHAN_FLAG_SQL = with_models(
    "SELECT h.holding_id, h.client_id, c.client_id IS NULL AS orphan_client FROM stg_holdings h "
    "LEFT JOIN (SELECT DISTINCT client_id FROM dim_client) c ON c.client_id = h.client_id")

CALENDAR_DENSIFY_SQL = f"""
WITH {stg_fx_cte()}
SELECT rate_date, usd_cad FROM fx_pub
UNION ALL
SELECT rate_date, NULL::DOUBLE FROM fx_cal WHERE rate_date NOT IN (SELECT rate_date FROM fx_day)"""

ANTI_JOIN_SQL = with_models(
    "SELECT c.client_id, c.advisor_id FROM dim_client c "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_advisor a WHERE a.advisor_id = c.advisor_id)")

STALE_RATE_JOIN_SQL = with_models(
    "SELECT h.holding_id, h.as_of_date, f.is_carried_forward, "
    "CAST(datediff('day', (SELECT max(rate_date) FROM stg_fx WHERE NOT is_carried_forward), "
    "h.as_of_date) AS INTEGER) AS days_past "
    "FROM fct_holding h JOIN stg_fx f ON f.rate_date = h.as_of_date")

DUPLICATE_KEYS_SQL = f"""
SELECT {trim('holding_id')} AS holding_id, count(*) AS occurrences
FROM holdings GROUP BY 1 HAVING count(*) > 1"""

SERIES_BOUNDS_SQL = f"""
WITH b AS (SELECT {date('rate_date')} AS d, ({num('usd_cad')}) IS NOT NULL AS pub FROM fx_usdcad)
SELECT 'all' AS scope, min(d) AS first_date, max(d) AS last_date, count(*) AS observations
FROM b WHERE d IS NOT NULL
UNION ALL
SELECT 'published', min(d), max(d), count(*) FROM b WHERE d IS NOT NULL AND pub"""

ROW_COUNT_BOUNDS_SQL = """
SELECT * FROM (
  SELECT 'holdings' AS table_name, count(*) AS row_count FROM holdings
  UNION ALL
  SELECT 'crm_clients', count(*) FROM crm_clients)
WHERE row_count NOT BETWEEN 1000 AND 1000000"""

FORWARD_FILL_SQL = with_models("""
SELECT ticker, price_date,
       last_value(close_price IGNORE NULLS) OVER (
         PARTITION BY ticker ORDER BY price_date, close_price ASC NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_price,
       close_price IS NULL AS is_carried_forward
FROM stg_prices WHERE price_date IS NOT NULL""")

PRICE_FF_CTE = """
pobs AS (SELECT ticker, price_date, close_price FROM stg_prices
         WHERE price_date IS NOT NULL AND close_price IS NOT NULL),
pday AS (SELECT ticker, price_date, max(close_price) AS v FROM pobs GROUP BY ticker, price_date),
pcal AS (
  SELECT ticker, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
         INTERVAL 1 DAY)) AS DATE) AS price_date
  FROM (SELECT ticker, min(price_date) AS lo, max(price_date) + 7 AS hi FROM pobs GROUP BY ticker)),
price_ff AS (
  SELECT ticker, price_date, close_price, false AS is_carried_forward FROM pobs
  UNION ALL
  SELECT c.ticker, c.price_date,
         (SELECT d.v FROM pday d WHERE d.ticker = c.ticker AND d.price_date < c.price_date
          ORDER BY d.price_date DESC LIMIT 1),
         true
  FROM pcal c
  WHERE NOT EXISTS (SELECT 1 FROM pday d WHERE d.ticker = c.ticker AND d.price_date = c.price_date))"""

PRICE_FORWARD_FILL_SQL = with_models("SELECT * FROM price_ff").replace(
    "\nSELECT * FROM price_ff", "," + PRICE_FF_CTE + "\nSELECT * FROM price_ff")

SORT_SERIES_SQL = f"""
WITH {stg_fx_cte()}
SELECT row_number() OVER (ORDER BY rate_date, usd_cad) AS position, rate_date, usd_cad
FROM fx_pub"""

HOLDING_VALUATION_FILLED_PRICES_SQL = with_models("SELECT 1").replace("\nSELECT 1", "," + PRICE_FF_CTE + """
SELECT h.holding_id, h.as_of_date, p.close_price, p.is_carried_forward AS price_carried_forward,
       f.usd_cad,
       CASE WHEN h.currency = 'CAD' THEN h.quantity * p.close_price
            WHEN h.currency = 'USD' THEN h.quantity * p.close_price * f.usd_cad END AS market_value_cad
FROM stg_holdings h
LEFT JOIN stg_fx f ON f.rate_date = h.as_of_date
LEFT JOIN price_ff p ON p.ticker = h.ticker AND p.price_date = h.as_of_date""")

AUM_BY_CLIENT_DATE_SQL = with_models("""
SELECT client_id, as_of_date, count(*) AS positions, count(market_value_cad) AS valued,
       sum(market_value_cad) AS aum_cad
FROM fct_holding GROUP BY client_id, as_of_date""")

AUM_BY_ADVISOR_SQL = with_models("""
SELECT c.advisor_id, h.as_of_date, count(DISTINCT h.client_id) AS clients,
       count(*) AS positions, sum(h.market_value_cad) AS aum_cad
FROM fct_holding h LEFT JOIN dim_client c ON c.client_id = h.client_id
GROUP BY c.advisor_id, h.as_of_date""")

AUM_BY_BRANCH_SQL = with_models("""
SELECT b.branch, h.as_of_date, count(DISTINCT h.client_id) AS clients, count(*) AS positions,
       sum(h.market_value_cad) AS aum_cad,
       coalesce(sum(h.market_value_cad) FILTER (WHERE b.branches > 1), 0) AS shared_cad
FROM fct_holding h LEFT JOIN dim_client c ON c.client_id = h.client_id
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY advisor_id) AS branches
           FROM (SELECT DISTINCT advisor_id, branch FROM dim_advisor)) b ON b.advisor_id = c.advisor_id
GROUP BY b.branch, h.as_of_date""")

AUM_MISSTATEMENT_SQL = with_models("""
SELECT *, reported_cad - repeated_cad - currency_cad - sign_cad AS corrected_cad FROM (
  SELECT as_of_date,
         coalesce(sum(market_value_cad) FILTER (WHERE isfinite(market_value_cad)), 0) AS reported_cad,
         coalesce(sum(market_value_cad) FILTER (WHERE copy > 1 AND isfinite(market_value_cad)), 0) AS repeated_cad,
         coalesce(sum(CASE WHEN isfinite(market_value_cad) THEN market_value_cad ELSE 0 END - listed)
                  FILTER (WHERE copy = 1 AND currency_mismatch AND isfinite(listed)), 0) AS currency_cad,
         coalesce(sum(2 * listed) FILTER (WHERE copy = 1 AND negative_quantity AND isfinite(listed)), 0) AS sign_cad
  FROM (SELECT *, row_number() OVER (PARTITION BY h) AS copy,
               market_value_local * CASE WHEN ticker LIKE '%.TO' THEN 1 ELSE usd_cad END AS listed
        FROM fct_holding h)
  GROUP BY as_of_date)""")

JUDGED_POSITIONS = """
  SELECT *, concat_ws(', ',
    CASE WHEN currency = 'USD' AND usd_cad NOT BETWEEN 1 AND 2 THEN 'fx_rate_plausible' END,
    CASE WHEN orphan_client THEN 'holding_client_fk' END,
    CASE WHEN currency_mismatch THEN 'holding_currency_consistent' END,
    CASE WHEN count(*) OVER (PARTITION BY holding_id) > 1 THEN 'holding_id_unique' END,
    CASE WHEN negative_quantity THEN 'holding_quantity_positive' END,
    CASE WHEN market_value_cad IS NULL OR NOT isfinite(market_value_cad) THEN 'holding_valued' END,
    CASE WHEN close_price IS NULL THEN 'price_present_for_holdings' END) AS reasons
  FROM fct_holding"""

PUBLISH_BOOK_SQL = with_models(f"""
SELECT holding_id, client_id, ticker, as_of_date, market_value_cad, reasons = '' AS published, reasons FROM ({JUDGED_POSITIONS})""")

CLIENT_STATEMENTS_SQL = with_models(f"""
, judged AS MATERIALIZED ({JUDGED_POSITIONS}),
lines AS (
  SELECT client_id, as_of_date, ticker, CAST(sum(quantity) AS BIGINT) AS quantity, sum(book_value) AS book_value, sum(market_value_cad) AS market_value_cad
  FROM judged WHERE reasons = '' GROUP BY ALL),
held AS (SELECT client_id, as_of_date, count(*) AS withheld FROM judged WHERE reasons <> '' GROUP BY ALL)
SELECT l.*, market_value_cad / nullif(sum(market_value_cad) OVER (PARTITION BY client_id, as_of_date), 0) AS weight,
       coalesce(withheld, 0) AS withheld, email IS NOT NULL AS deliverable
FROM lines l LEFT JOIN held USING (client_id, as_of_date) LEFT JOIN (SELECT client_id, email FROM dim_client) USING (client_id)""")

ORPHAN_OWNERS_SQL = with_models("""
, held AS MATERIALIZED (SELECT client_id, ticker, orphan_client FROM fct_holding),
orphans AS MATERIALIZED (SELECT client_id, count(*) AS positions FROM held WHERE orphan_client AND client_id <> '' GROUP BY client_id),
known AS MATERIALIZED (SELECT client_id AS candidate_id FROM dim_client WHERE client_id <> ''),
pairs AS MATERIALIZED (SELECT client_id, candidate_id FROM orphans, known WHERE levenshtein(client_id, candidate_id) = 1),
shared AS (
  SELECT p.client_id, p.candidate_id, count(DISTINCT a.ticker) AS shared_tickers
  FROM pairs p JOIN held a ON a.client_id = p.client_id JOIN held b ON b.client_id = p.candidate_id AND b.ticker = a.ticker GROUP BY ALL)
SELECT client_id, candidate_id, positions, count(candidate_id) OVER (PARTITION BY client_id) AS candidates, coalesce(shared_tickers, 0) AS shared_tickers
FROM orphans LEFT JOIN pairs USING (client_id) LEFT JOIN shared USING (client_id, candidate_id)""")

MARTS_MODELS_SQL = with_models("""
SELECT *, aum_cad / nullif(sum(aum_cad) OVER (PARTITION BY as_of_date), 0) AS share FROM (
  SELECT upper(c.province) AS province, h.as_of_date,
         count(DISTINCT h.client_id) + max(CASE WHEN h.client_id IS NULL THEN 1 ELSE 0 END) AS clients,
         count(*) AS positions, sum(h.market_value_cad) AS aum_cad
  FROM fct_holding h LEFT JOIN dim_client c ON c.client_id = h.client_id
  GROUP BY upper(c.province), h.as_of_date)""")

FX_RATE_FRESH_CARRIED_SQL = with_models("""
SELECT * FROM (
  SELECT h.holding_id AS failing_key,
         CAST(datediff('day', (SELECT max(p.rate_date) FROM stg_fx p
                               WHERE NOT p.is_carried_forward AND p.rate_date <= h.as_of_date),
                       h.as_of_date) AS INTEGER) AS days_stale
  FROM fct_holding h JOIN stg_fx f ON f.rate_date = h.as_of_date
  WHERE f.is_carried_forward)
WHERE days_stale > 4""")

# ---- history ----------------------------------------------------------------------------

HISTORY_DISTINCT = """
h AS (SELECT DISTINCT run_id, run_ts, check_name, severity, description, status,
                      failing_rows, sample_keys FROM dq_history)"""

DQ_HISTORY_TREND_SQL = f"""
WITH {HISTORY_DISTINCT}
SELECT run_id, min(run_ts) AS run_ts,
       count(*) FILTER (WHERE status = 'pass') AS passed,
       count(*) FILTER (WHERE status IN ('fail', 'error') AND severity = 'critical') AS critical,
       count(*) FILTER (WHERE status IN ('fail', 'error') AND severity = 'warning') AS warning,
       CAST(CASE WHEN count(*) FILTER (WHERE status IN ('fail', 'error')
                                       AND severity = 'critical') > 0 THEN 1 ELSE 0 END
            AS INTEGER) AS exit_code
FROM h GROUP BY run_id"""

DQ_LATEST_STATUS_SQL = """
SELECT check_name, run_id, run_ts, status, failing_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY run_ts DESC, run_id DESC,
           CASE status WHEN 'error' THEN 3 WHEN 'fail' THEN 2 WHEN 'pass' THEN 1 ELSE 0 END DESC,
           failing_rows DESC NULLS LAST) AS rn
  FROM dq_history)
WHERE rn = 1"""

DQ_CHECK_DAILY_SQL = f"""
WITH {HISTORY_DISTINCT}
SELECT check_name, day, runs, passes, fails, errors,
       CASE WHEN passes + fails + errors > 0
            THEN (fails + errors) / (passes + fails + errors) END AS fail_rate
FROM (
  SELECT check_name, CAST(timezone('UTC', run_ts) AS DATE) AS day,
         count(DISTINCT run_id) AS runs,
         count(*) FILTER (WHERE status = 'pass') AS passes,
         count(*) FILTER (WHERE status = 'fail') AS fails,
         count(*) FILTER (WHERE status = 'error') AS errors
  FROM h GROUP BY 1, 2)"""

# ---- sampling, set operations, defects ---------------------------------------------------


def picks_cte(name: str, table: str, key: str, k: int, salt: str, seed: int = SEED) -> str:
    return f"""
{name} AS (
  SELECT key, {digest(seed, salt, 'key')} AS digest FROM (
    SELECT DISTINCT {trim(key)} AS key FROM {table} WHERE {key} IS NOT NULL)
  ORDER BY digest, key LIMIT {k})"""


SAMPLE_EXACT_SQL = f"""
WITH {picks_cte('p', 'holdings', 'holding_id', 25, 'sample')}
SELECT row_number() OVER (ORDER BY digest, key) AS position, key AS holding_id FROM p"""

SAMPLE_FRACTION_SQL = f"""
SELECT * FROM holdings
WHERE {trim('holding_id')} IS NOT NULL
  AND {hex8(digest(SEED, 'fraction', trim('holding_id')))} / 4294967296.0 < 0.01"""

UNION_ALL_SQL = f"""
SELECT * FROM holdings
UNION ALL
SELECT * FROM holdings WHERE {trim('client_id')} = 'C00000000001'"""

CLIENT_COLS = ["client_id", "first_name", "last_name", "email", "postal_code", "province",
               "date_of_birth", "advisor_id"]
HOLDING_COLS = ["holding_id", "client_id", "ticker", "quantity", "book_value", "currency",
                "as_of_date"]

# (defect, table, key, column, k, check)
DEFECT_SPECS = [
    ("client_email_null", "crm_clients", "client_id", "email", 18, "client_email_present"),
    ("client_name_formatting", "crm_clients", "client_id", "last_name", 25, None),
    ("client_postal_invalid", "crm_clients", "client_id", "postal_code", 14,
     "client_postal_code_valid"),
    ("client_dob_future", "crm_clients", "client_id", "date_of_birth", 7, "client_dob_not_future"),
    ("holding_currency_mismatch", "holdings", "holding_id", "currency", 22,
     "holding_currency_consistent"),
    ("holding_orphan_client", "holdings", "holding_id", "client_id", 15, "holding_client_fk"),
    ("holding_negative_quantity", "holdings", "holding_id", "quantity", 9,
     "holding_quantity_positive"),
    ("client_duplicate_id", "crm_clients", "client_id", "first_name", 12, "client_id_unique"),
]

NEW_VALUE = {
    "client_email_null": "NULL",
    "client_name_formatting": "'  ' || upper(t.last_name) || ' '",
    "client_postal_invalid": f"list_extract(['98101', 'V8P', '', 'N/A'], "
                             f"CAST({hex8('p.digest')} % 4 AS INTEGER) + 1)",
    "client_dob_future": "'2031-04-02'",
    "holding_currency_mismatch": "CASE WHEN t.currency = 'CAD' THEN 'USD' "
                                 "WHEN t.currency = 'USD' THEN 'CAD' END",
    "holding_orphan_client": "'C99999'",
    "holding_negative_quantity": f"coalesce(CAST(-CAST({whole('t.quantity')} AS BIGINT) AS VARCHAR), "
                                 f"t.quantity)",
}


def injected_select(defect: str, src: str, picks: str) -> str:
    """SELECT of one injection over relation src with picks relation `picks`."""
    name, table, key, column, k, check = next(d for d in DEFECT_SPECS if d[0] == defect)
    cols = CLIENT_COLS if table == "crm_clients" else HOLDING_COLS
    if defect == "client_duplicate_id":
        copy_cols = ", ".join(
            f"upper(t.{c}) AS {c}" if c == column else f"t.{c}" for c in cols)
        return (f"SELECT * FROM {src} UNION ALL SELECT {copy_cols} FROM {src} t "
                f"JOIN {picks} p ON {trim('t.' + key)} = p.key")
    sel = ", ".join(
        f"CASE WHEN p.key IS NOT NULL THEN {NEW_VALUE[defect]} ELSE t.{c} END AS {c}"
        if c == column else f"t.{c}" for c in cols)
    return f"SELECT {sel} FROM {src} t LEFT JOIN {picks} p ON {trim('t.' + key)} = p.key"


def inject_sql(defect: str) -> str:
    name, table, key, column, k, check = next(d for d in DEFECT_SPECS if d[0] == defect)
    return f"WITH {picks_cte('p', table, key, k, name)}\n{injected_select(defect, table, 'p')}"


INJECT_NULL_SQL = inject_sql("client_email_null")
INJECT_FORMAT_NOISE_SQL = inject_sql("client_name_formatting")
INJECT_INVALID_CHOICE_SQL = inject_sql("client_postal_invalid")
INJECT_FUTURE_DATE_SQL = inject_sql("client_dob_future")
INJECT_VALUE_SWAP_SQL = inject_sql("holding_currency_mismatch")
INJECT_ORPHAN_SQL = inject_sql("holding_orphan_client")
INJECT_NEGATION_SQL = inject_sql("holding_negative_quantity")
INJECT_DUPLICATES_SQL = inject_sql("client_duplicate_id")

ALL_PICKS_CTE = ",".join(
    picks_cte(f"pick_{i}", table, key, k, name)
    for i, (name, table, key, column, k, check) in enumerate(DEFECT_SPECS))

DEFECT_MANIFEST_SQL = f"WITH {ALL_PICKS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS defect, key FROM pick_{i}"
    for i, (name, *_rest) in enumerate(DEFECT_SPECS))


def _injection_chain() -> str:
    """CTEs applying the eight injections in order to clients and holdings."""
    ctes = []
    current = {"crm_clients": "crm_clients", "holdings": "holdings"}
    for i, (name, table, *_rest) in enumerate(DEFECT_SPECS):
        rel = f"inj_{i}"
        ctes.append(f"{rel} AS ({injected_select(name, current[table], f'pick_{i}')})")
        current[table] = rel
    return ",\n".join(ctes), current


def _reconcile_sql() -> str:
    chain, current = _injection_chain()
    models = models_cte(clients=current["crm_clients"], holdings=current["holdings"])
    found = "\nUNION ALL\n".join(
        f"SELECT '{check}' AS check_name, failing_key FROM ({CHECK_BODIES[check]})"
        for (_n, _t, _k, _c, _kk, check) in DEFECT_SPECS if check)
    manifest = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS defect, key FROM pick_{i}"
        for i, (name, *_rest) in enumerate(DEFECT_SPECS))
    mapping = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS defect, {repr(check) if check else 'NULL'} AS check_name"
        for (name, _t, _k, _c, _kk, check) in DEFECT_SPECS)
    return f"""
WITH {ALL_PICKS_CTE},
{chain},
{models},
found AS (SELECT DISTINCT check_name, failing_key FROM ({found}) WHERE failing_key IS NOT NULL),
manifest AS (SELECT DISTINCT defect, key FROM ({manifest})),
mapping AS ({mapping})
SELECT m.defect, m.check_name,
       (SELECT count(*) FROM manifest x WHERE x.defect = m.defect) AS injected,
       (SELECT count(*) FROM manifest x WHERE x.defect = m.defect AND EXISTS (
          SELECT 1 FROM found f WHERE f.check_name = m.check_name AND f.failing_key = x.key))
         AS matched,
       (SELECT count(*) FROM manifest x WHERE x.defect = m.defect AND NOT EXISTS (
          SELECT 1 FROM found f WHERE f.check_name = m.check_name AND f.failing_key = x.key))
         AS missed,
       (SELECT count(*) FROM found f WHERE f.check_name = m.check_name AND NOT EXISTS (
          SELECT 1 FROM manifest x WHERE x.defect = m.defect AND x.key = f.failing_key))
         AS unexpected
FROM mapping m"""


MANIFEST_RECONCILE_SQL = _reconcile_sql()

# ---- the rate feed ----------------------------------------------------------------------


def feed_obs_cte(series: str = "FXUSDCAD") -> str:
    return f"""
feed_items AS (
  SELECT fetch_id, unnest(from_json(json_extract(payload, '$.observations'), '["JSON"]')) AS o
  FROM fx_feed
  WHERE json_valid(payload) AND json_type(payload, '$.observations') = 'ARRAY'),
feed_obs AS (
  SELECT * FROM (
    SELECT fetch_id,
           CASE WHEN regexp_full_match(o->>'d', '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                THEN TRY_CAST(o->>'d' AS DATE) END AS rate_date,
           {num(f"(o->'{series}'->>'v')")} AS value
    FROM feed_items)
  WHERE rate_date IS NOT NULL AND value IS NOT NULL),
fetch_quality AS (
  SELECT f.fetch_id, f.http_status = 200 AND coalesce(n.n, 0) > 0 AS good
  FROM fx_feed f
  LEFT JOIN (SELECT fetch_id, count(*) AS n FROM feed_obs GROUP BY fetch_id) n
    ON n.fetch_id = f.fetch_id)"""


JSON_OBSERVATIONS_SQL = f"WITH {feed_obs_cte()}\nSELECT fetch_id, rate_date, value FROM feed_obs"

SNAPSHOT_FALLBACK_SQL = f"""
WITH {feed_obs_cte()}
SELECT fetch_id, good, used_fetch_id,
       CASE WHEN good THEN 'fresh' WHEN used_fetch_id IS NOT NULL THEN 'snapshot'
            ELSE 'none' END AS source
FROM (
  SELECT fetch_id, good,
         max(CASE WHEN good THEN fetch_id END) OVER (
           ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS used_fetch_id
  FROM fetch_quality)"""

EXTRACT_FX_RATES_SQL = f"""
WITH {feed_obs_cte()}
SELECT row_number() OVER (ORDER BY rate_date, value) AS position, rate_date,
       value AS usd_cad, fetch_id
FROM feed_obs
WHERE fetch_id = (SELECT max(fetch_id) FROM fetch_quality WHERE good)"""

FX_SNAPSHOT_MERGE_SQL = f"""
WITH {feed_obs_cte()}
SELECT rate_date, final AS usd_cad, fetch_id, first_fetch_id,
       coalesce(lo <> final OR hi <> final, false) AS revised
FROM (
  SELECT o.rate_date, arg_max(o.value, o.fetch_id) AS final, max(o.fetch_id) AS fetch_id,
         min(o.fetch_id) AS first_fetch_id, min(o.value) AS lo, max(o.value) AS hi
  FROM feed_obs o JOIN fx_feed f ON f.fetch_id = o.fetch_id
  WHERE f.http_status = 200
  GROUP BY o.rate_date)"""

# ---- reports ----------------------------------------------------------------------------

FX_GAP_REPORT_SQL = f"""
WITH {stg_fx_cte()},
gaps AS (
  SELECT rate_date + 1 AS gap_start, nxt - 1 AS gap_end, v AS rate_before, v_next AS rate_after
  FROM (SELECT rate_date, v, lead(rate_date) OVER (ORDER BY rate_date) AS nxt,
               lead(v) OVER (ORDER BY rate_date) AS v_next FROM fx_day)
  WHERE datediff('day', rate_date, nxt) > 1)
SELECT * FROM (
  SELECT gap_start, gap_end, CAST(datediff('day', gap_start, gap_end) + 1 AS INTEGER) AS calendar_days,
         CAST((SELECT count(*) FROM generate_series(CAST(gap_start AS TIMESTAMP),
               CAST(gap_end AS TIMESTAMP), INTERVAL 1 DAY) g(d)
               WHERE dayofweek(d) NOT IN (0, 6)) AS INTEGER) AS business_days,
         rate_before, rate_after
  FROM gaps)
WHERE business_days >= 1"""

HOLDING_RESTATEMENTS_SQL = with_models("""
SELECT holding_id, occurrences, quantities, min_quantity, max_quantity,
       other_versions = 1 AS same_other_fields
FROM (
  SELECT holding_id, count(*) AS occurrences, count(DISTINCT quantity) AS quantities,
         min(quantity) AS min_quantity, max(quantity) AS max_quantity,
         count(DISTINCT {'c': client_id, 't': ticker, 'b': book_value, 'u': currency,
                         'd': as_of_date}) AS other_versions
  FROM stg_holdings GROUP BY holding_id)
WHERE quantities > 1""")

DQ_CHECK_FLAPPING_SQL = f"""
WITH {HISTORY_DISTINCT},
per_run AS (
  SELECT check_name, run_id, min(run_ts) AS run_ts,
         min(CASE WHEN status = 'pass' THEN 1 ELSE 0 END) AS passed
  FROM h GROUP BY check_name, run_id),
flagged AS (
  SELECT *, lag(passed) OVER (PARTITION BY check_name ORDER BY run_ts, run_id) <> passed AS flip
  FROM per_run)
SELECT check_name, count(*) AS runs, count(*) FILTER (WHERE coalesce(flip, false)) AS flips,
       arg_max(passed = 1, (run_ts, run_id)) AS passing_now
FROM flagged GROUP BY check_name"""

PRICE_STALENESS_SQL = with_models("SELECT 1").replace("\nSELECT 1", "," + PRICE_FF_CTE + """,
islands AS (
  SELECT ticker, price_date,
         price_date - CAST(row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS INTEGER)
           AS island
  FROM price_ff WHERE is_carried_forward),
runs AS (
  SELECT ticker, island, min(price_date) AS s, max(price_date) AS e, count(*) AS days
  FROM islands GROUP BY ticker, island),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY days DESC, s) AS rn FROM runs),
carried AS (SELECT ticker, sum(days) AS carried_days FROM runs GROUP BY ticker),
observed AS (SELECT ticker, max(price_date) AS last_observed FROM price_ff
             WHERE NOT is_carried_forward GROUP BY ticker)
SELECT o.ticker, CAST(coalesce(c.carried_days, 0) AS BIGINT) AS carried_days,
       CAST(coalesce(r.days, 0) AS BIGINT) AS longest_gap_days, r.s AS longest_gap_start,
       r.e AS longest_gap_end, o.last_observed
FROM observed o
LEFT JOIN carried c ON c.ticker = o.ticker
LEFT JOIN ranked r ON r.ticker = o.ticker AND r.rn = 1""")

# ---- stored tables, sinks and summaries ---------------------------------------------------

TABLE_REPLACE_SQL = "SELECT " + ", ".join(HOLDING_COLS) + " FROM holdings"

CSV_SINK_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in CLIENT_COLS) + \
    " FROM crm_clients"

RESULTS_APPEND_SQL = """
SELECT run_id, run_ts, check_name, severity, description, status, failing_rows, sample_keys
FROM dq_history"""

MANIFEST_JSON_SINK_SQL = f"""
WITH {ALL_PICKS_CTE},
manifest AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS defect, key FROM pick_{i}"
    for i, (name, *_rest) in enumerate(DEFECT_SPECS))})
SELECT defect, list_sort(list(DISTINCT key)) AS keys FROM manifest GROUP BY defect"""

SQL_MODELS_SQL = with_models("\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{model}' AS model, count(*) AS row_count FROM {model}"
    for layer, model in [
        ("staging", "stg_clients"), ("staging", "stg_fx"), ("staging", "stg_holdings"),
        ("staging", "stg_prices"), ("core", "dim_advisor"), ("core", "dim_client"),
        ("core", "fct_holding"),
    ]))


def _summary_select(name: str, with_counts: bool) -> str:
    body = CHECK_BODIES[name]
    sample = (
        f"coalesce((SELECT string_agg(k, ', ' ORDER BY k) FROM ("
        f"SELECT coalesce(CAST(failing_key AS VARCHAR), 'NULL') AS k FROM ({body}) "
        f"ORDER BY k LIMIT 5)), '')"
    )
    if not with_counts:
        return f"SELECT '{name}' AS check_name, {sample} AS sample_keys"
    n = f"(SELECT count(*) FROM ({body}))"
    return (f"SELECT '{name}' AS check_name, CASE WHEN {n} > 0 THEN 'fail' ELSE 'pass' END "
            f"AS status, {n} AS failing_rows, {sample} AS sample_keys")


SAMPLE_KEYS_SQL = with_models("\nUNION ALL\n".join(
    _summary_select(name, False) for name in CHECK_BODIES))

ROW_LEVEL_CHECKS = [
    "client_email_present", "client_postal_code_valid", "client_dob_not_future",
    "holding_client_fk", "holding_currency_consistent", "holding_quantity_positive",
    "holding_valued", "price_present_for_holdings", "fx_rate_plausible",
]

FUSED_ROW_CHECKS_SQL = with_models("\nUNION ALL\n".join(
    _summary_select(name, True) for name in ROW_LEVEL_CHECKS))

DEFECT_DRILL_SQL = MANIFEST_RECONCILE_SQL
