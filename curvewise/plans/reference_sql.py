"""Independent DuckDB statements of what several jobs return.

Each constant is one self-contained DuckDB query over the input tables,
registered as views under their own names (``rate_quotes``, ``tenor_grid``,
``positions``, ``books``, ``curves``, ``market_events``). They restate the
jobs' definitions in plain SQL, without any of the Spark code, so a test can
check a job against them. Shared steps are written once as common table
expressions and composed per query.
"""

from __future__ import annotations

from curvewise.grid import TENOR_YEARS, TENORS, WIDE_COLS

_LABELS = ", ".join(f"'{t}'" for t in TENORS)
_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"


def _parse(raw: str) -> str:
    s = f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {raw} IS NULL OR {s} IN ('.', '') THEN NULL "
        f"WHEN regexp_full_match({s}, '{_NUMBER}') THEN CAST({s} AS DOUBLE) "
        f"ELSE error('unparseable quote value: ' || {raw}) END"
    )


def _sum(terms: list[str]) -> str:
    return " + ".join(terms)


def _interp(maturity: str, rates: list[str]) -> str:
    y = TENOR_YEARS
    parts = [f"CASE WHEN {maturity} <= {y[0]!r} THEN {rates[0]}"]
    for j in range(len(y) - 1):
        slope = f"(({rates[j + 1]}) - ({rates[j]})) / {y[j + 1] - y[j]!r}"
        parts.append(f"WHEN {maturity} < {y[j + 1]!r} THEN {slope} * ({maturity} - {y[j]!r}) + ({rates[j]})")
    parts.append(f"ELSE {rates[-1]} END")
    return " ".join(parts)


def _price(face: str, coupon: str, ytm: str, n: str, m: str) -> str:
    c = f"(({face}) * ({coupon}) / ({m}))"
    r = f"(({ytm}) / ({m}))"
    return (
        f"(CASE WHEN ({n}) = 0 OR ({coupon}) = ({ytm}) THEN ({face}) WHEN {r} = 0 THEN {c} * ({n}) + ({face}) "
        f"ELSE {c} * (1 - power(1 + {r}, -({n}))) / {r} + ({face}) / power(1 + {r}, ({n})) END)"
    )


_WIDE = ", ".join(WIDE_COLS)
_NONNULL = _sum([f"CAST({c} IS NOT NULL AS INTEGER)" for c in WIDE_COLS])
_ALL = " AND ".join(f"{c} IS NOT NULL" for c in WIDE_COLS)

QUOTES_CTE = f"""
quotes AS (
  SELECT curve_id, obs_date, tenor, {_parse('raw')} AS yield_pct, loaded_at
  FROM (SELECT curve_id, obs_date, tenor, arg_max(raw_value, loaded_at) AS raw, max(loaded_at) AS loaded_at
        FROM rate_quotes WHERE tenor IN (SELECT tenor FROM tenor_grid) GROUP BY curve_id, obs_date, tenor)
)"""

PANEL_CTE = QUOTES_CTE + f""",
panel AS (
  SELECT curve_id, obs_date,
    {", ".join(f"max(yield_pct) FILTER (WHERE tenor = '{t}') AS {c}" for t, c in zip(TENORS, WIDE_COLS))}
  FROM quotes GROUP BY curve_id, obs_date
),
dense AS (SELECT * FROM panel WHERE {_NONNULL} >= 7),
filled AS (
  SELECT curve_id, obs_date,
    {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in WIDE_COLS)}
  FROM dense
  WINDOW w AS (PARTITION BY curve_id ORDER BY obs_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
clean AS (SELECT * FROM filled WHERE {_ALL})"""

CLEAN_LONG_CTE = PANEL_CTE + f""",
clean_long AS (
  SELECT curve_id, obs_date, unnest([{_LABELS}]) AS tenor, unnest([{_WIDE}]) AS yield_pct FROM clean
)"""

BASE_CTE = CLEAN_LONG_CTE + f""",
base AS (
  SELECT curve_id, max(obs_date) AS as_of, {", ".join(f"arg_max({c}, obs_date) AS {c}" for c in WIDE_COLS)}
  FROM clean GROUP BY curve_id
)"""

CHANGES_CTE = BASE_CTE + f""",
changes AS (
  SELECT * FROM (
    SELECT curve_id, obs_date, lag(obs_date) OVER w AS prev,
      {", ".join(f"{c} - lag({c}) OVER w AS {c}" for c in WIDE_COLS)}
    FROM clean WINDOW w AS (PARTITION BY curve_id ORDER BY obs_date)
  ) WHERE prev IS NOT NULL
),
changes_long AS (
  SELECT curve_id, obs_date, unnest([{_LABELS}]) AS tenor, unnest([{_WIDE}]) AS change_pct FROM changes
)"""

CURRENT_CTE = """
current_pos AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY updated_at DESC) AS rn FROM positions
  ) WHERE rn = 1
)"""

_RATES = [f"b.{c} / 100" for c in WIDE_COLS]

VALUATION_CTE = BASE_CTE + "," + CURRENT_CTE + f""",
checked AS (
  SELECT c.position_id,
    list_filter([
      CASE WHEN c.type IS NULL OR c.type NOT IN ('bond', 'swap') THEN 'unknown_type' END,
      CASE WHEN c.maturity_years IS NULL OR c.maturity_years <= 0 THEN 'bad_maturity' END,
      CASE WHEN c.notional IS NULL THEN 'missing_notional' END,
      CASE WHEN b.curve_id IS NULL THEN 'no_curve' END], lambda x: x IS NOT NULL) AS reasons
  FROM current_pos c LEFT JOIN base b ON c.curve_id = b.curve_id
),
valid AS (
  SELECT c.position_id, c.book_id, c.curve_id, c.type, c.maturity_years, c.coupon_rate,
         coalesce(c.payments_per_year, 2) AS payments_per_year, c.notional
  FROM current_pos c JOIN checked k USING (position_id) WHERE len(k.reasons) = 0
),
located AS (
  SELECT v.*, {_interp('v.maturity_years', _RATES)} AS ytm
  FROM valid v JOIN base b ON v.curve_id = b.curve_id
),
terms AS (
  SELECT position_id, book_id, curve_id, type, maturity_years, coalesce(coupon_rate, ytm) AS coupon_rate,
         payments_per_year, notional, ytm, CAST(floor(maturity_years * payments_per_year) AS INTEGER) AS n
  FROM located
),
priced AS (
  SELECT *,
    {_price('notional', 'coupon_rate', 'ytm', 'n', 'payments_per_year')} AS bond_price,
    {_price('notional', 'coupon_rate', 'ytm + CAST(0.0001 AS DOUBLE)', 'n', 'payments_per_year')} AS p_up,
    {_price('notional', 'coupon_rate', 'ytm - CAST(0.0001 AS DOUBLE)', 'n', 'payments_per_year')} AS p_down
  FROM terms
),
book AS (
  SELECT position_id, book_id, curve_id, type, maturity_years, coupon_rate, payments_per_year, notional, ytm,
    bond_price,
    CASE WHEN type = 'swap' THEN bond_price - notional ELSE bond_price END AS price,
    CASE WHEN n = 0 OR notional = 0 THEN 0.0 ELSE abs(p_up - bond_price) END AS dv01,
    CASE WHEN n = 0 OR notional = 0 THEN 0.0 ELSE
      list_sum(list_transform(range(1, n + 1), lambda t:
        (t / payments_per_year)
        * ((CASE WHEN t < n THEN notional * coupon_rate / payments_per_year
                 ELSE notional * coupon_rate / payments_per_year + notional END)
           / power(1 + ytm / payments_per_year, t))
        / bond_price)) / (1 + ytm / payments_per_year) END AS modified_duration,
    CASE WHEN n = 0 OR notional = 0 THEN 0.0 ELSE
      (p_up + p_down - 2 * bond_price) / (bond_price * CAST(1.0000000000000002e-08 AS DOUBLE)) END AS convexity
  FROM priced
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


LOAD_QUOTES_SQL = _with(QUOTES_CTE, "SELECT curve_id, obs_date, tenor, yield_pct, loaded_at FROM quotes")

PARSE_QUOTE_VALUES_SQL = (
    f"SELECT curve_id, tenor, obs_date, loaded_at, {_parse('raw_value')} AS yield_pct FROM rate_quotes\n"
)

ALIGN_TENORS_SQL = _with(PANEL_CTE, f"SELECT curve_id, obs_date, {_WIDE} FROM panel")

DROP_SPARSE_DATES_SQL = _with(PANEL_CTE, f"SELECT curve_id, obs_date, {_WIDE} FROM dense")

FORWARD_FILL_SQL = _with(PANEL_CTE, f"SELECT curve_id, obs_date, {_WIDE} FROM filled")

DROP_INCOMPLETE_DATES_SQL = _with(PANEL_CTE, f"SELECT curve_id, obs_date, {_WIDE} FROM panel WHERE {_ALL}")

CLEAN_CURVES_SQL = _with(CLEAN_LONG_CTE, "SELECT curve_id, obs_date, tenor, yield_pct FROM clean_long")

WIDE_CLEAN_HISTORY_SQL = _with(PANEL_CTE, f"SELECT curve_id, obs_date, {_WIDE} FROM clean")

LATEST_CURVE_SQL = _with(
    BASE_CTE,
    f"SELECT curve_id, unnest([{_LABELS}]) AS tenor, as_of, unnest([{_WIDE}]) AS yield_pct FROM base",
)

CURVE_AS_OF_SQL = _with(
    PANEL_CTE,
    f"""
SELECT curve_id, unnest([{_LABELS}]) AS tenor, as_of, unnest([{_WIDE}]) AS yield_pct FROM (
  SELECT curve_id, max(obs_date) AS as_of, {", ".join(f"arg_max({c}, obs_date) AS {c}" for c in WIDE_COLS)}
  FROM clean WHERE obs_date <= DATE '2020-06-30' GROUP BY curve_id)""",
)

TENOR_HISTORY_SQL = _with(
    CLEAN_LONG_CTE, "SELECT * FROM clean_long WHERE tenor IN ('2Y', '5Y', '10Y', '30Y')"
)

HISTORY_HEAD_TAIL_SQL = _with(
    PANEL_CTE,
    f"""
SELECT curve_id, obs_date, {_WIDE}, 'head' AS side FROM (
  SELECT *, row_number() OVER (PARTITION BY curve_id ORDER BY obs_date) AS rn FROM clean) WHERE rn <= 3
UNION ALL
SELECT curve_id, obs_date, {_WIDE}, 'tail' AS side FROM (
  SELECT *, row_number() OVER (PARTITION BY curve_id ORDER BY obs_date DESC) AS rn FROM clean) WHERE rn <= 3""",
)

DAILY_CHANGES_SQL = _with(CHANGES_CTE, "SELECT curve_id, obs_date, tenor, change_pct FROM changes_long")

SERIES_PROFILE_SQL = _with(
    QUOTES_CTE,
    "SELECT curve_id, tenor, count(*) AS n_rows, count(*) FILTER (WHERE yield_pct IS NULL) AS n_missing "
    "FROM quotes GROUP BY curve_id, tenor",
)

PANEL_PROFILE_SQL = _with(
    PANEL_CTE,
    """
SELECT t.curve_id, r.raw_dates, r.raw_first, r.raw_last,
       coalesce(k.clean_dates, 0) AS clean_dates, k.clean_first, k.clean_last, t.n_tenors
FROM (SELECT curve_id, CAST(count(DISTINCT tenor) AS INTEGER) AS n_tenors FROM quotes GROUP BY curve_id) t
LEFT JOIN (SELECT curve_id, count(*) AS raw_dates, min(obs_date) AS raw_first, max(obs_date) AS raw_last
           FROM panel GROUP BY curve_id) r USING (curve_id)
LEFT JOIN (SELECT curve_id, count(*) AS clean_dates, min(obs_date) AS clean_first, max(obs_date) AS clean_last
           FROM clean GROUP BY curve_id) k USING (curve_id)""",
)

CLEANING_AUDIT_SQL = _with(
    PANEL_CTE,
    """
SELECT p.curve_id, p.aligned_dates, p.aligned_dates - coalesce(d.dense, 0) AS dropped_sparse,
       coalesce(d.dense, 0) - coalesce(k.kept, 0) AS dropped_after_fill, coalesce(k.kept, 0) AS kept
FROM (SELECT curve_id, count(*) AS aligned_dates FROM panel GROUP BY curve_id) p
LEFT JOIN (SELECT curve_id, count(*) AS dense FROM dense GROUP BY curve_id) d USING (curve_id)
LEFT JOIN (SELECT curve_id, count(*) AS kept FROM clean GROUP BY curve_id) k USING (curve_id)""",
)

QUOTE_QUALITY_REPORT_SQL = f"""
WITH lines AS (
  SELECT *, {_parse('raw_value')} AS v, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day FROM rate_quotes
),
per_date AS (
  SELECT curve_id, tenor, obs_date, count(*) AS n_rows,
    count(DISTINCT (raw_value, source_file, loaded_at)) AS n_distinct,
    count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) AS n_values,
    arg_max(v IS NULL, loaded_at) AS latest_missing,
    max(load_day - obs_date) AS lag
  FROM lines GROUP BY curve_id, tenor, obs_date
)
SELECT curve_id, tenor, sum(n_rows) AS n_rows, sum(n_distinct) AS n_distinct_rows, count(*) AS n_dates,
  count(*) FILTER (WHERE n_values >= 2) AS n_corrected_dates, count(*) FILTER (WHERE latest_missing) AS n_missing,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM per_date GROUP BY curve_id, tenor
"""

EVENTS_IN_RANGE_SQL = _with(
    PANEL_CTE,
    """
SELECT r.curve_id, e.event_id, e.label, e.event_date
FROM (SELECT curve_id, min(obs_date) AS lo, max(obs_date) AS hi FROM clean GROUP BY curve_id) r
JOIN market_events e ON e.event_date BETWEEN r.lo AND r.hi""",
)

EVENT_DAY_MOVES_SQL = _with(
    CHANGES_CTE,
    """
SELECT c.curve_id, e.event_id, c.obs_date, c.tenor, c.change_pct
FROM (SELECT curve_id, min(obs_date) AS lo, max(obs_date) AS hi FROM clean GROUP BY curve_id) r
JOIN market_events e ON e.event_date BETWEEN r.lo AND r.hi
JOIN changes_long c ON c.curve_id = r.curve_id AND c.obs_date = e.event_date""",
)

CURRENT_POSITIONS_SQL = _with(CURRENT_CTE, "SELECT * FROM current_pos")

VALIDATE_POSITIONS_SQL = _with(
    VALUATION_CTE, "SELECT position_id, len(reasons) = 0 AS valid, reasons FROM checked"
)

ORPHAN_REFERENCES_SQL = _with(
    CURRENT_CTE,
    """
SELECT * FROM (
  SELECT c.position_id, c.book_id, c.curve_id,
    c.book_id IS NOT NULL AND c.book_id IN (SELECT book_id FROM books) AS book_ok,
    c.curve_id IN (SELECT curve_id FROM curves) AS curve_ok
  FROM current_pos c
) WHERE NOT book_ok OR NOT curve_ok""",
)

INTERPOLATE_YIELDS_SQL = _with(VALUATION_CTE, "SELECT position_id, curve_id, maturity_years, ytm FROM located")

PRICE_BONDS_SQL = _with(VALUATION_CTE, "SELECT position_id, ytm, bond_price FROM book")

VALUE_SWAPS_SQL = _with(
    VALUATION_CTE, "SELECT position_id, bond_price - notional AS npv FROM book WHERE type = 'swap'"
)

PRICE_BOOK_SQL = _with(
    VALUATION_CTE,
    "SELECT position_id, book_id, curve_id, type, maturity_years, coupon_rate, payments_per_year, notional, "
    "ytm, price, dv01, modified_duration, convexity FROM book",
)

POSITION_DURATION_SQL = _with(VALUATION_CTE, "SELECT position_id, modified_duration FROM book")

POSITION_CONVEXITY_SQL = _with(VALUATION_CTE, "SELECT position_id, convexity FROM book")

POSITION_DV01_SQL = _with(VALUATION_CTE, "SELECT position_id, dv01 FROM book")

PORTFOLIO_DV01_SQL = _with(
    VALUATION_CTE, "SELECT book_id, count(*) AS n_positions, sum(dv01) AS total_dv01 FROM book GROUP BY book_id"
)

TOP_DV01_POSITIONS_SQL = _with(
    VALUATION_CTE,
    """
SELECT book_id, rank_in_book, position_id, dv01 FROM (
  SELECT book_id, position_id, dv01,
    CAST(row_number() OVER (PARTITION BY book_id ORDER BY dv01 DESC, position_id) AS INTEGER) AS rank_in_book
  FROM book WHERE book_id IS NOT NULL
) WHERE rank_in_book <= 10""",
)

_BUCKET = "CASE " + " ".join(
    f"WHEN maturity_years >= {y!r} THEN '{t}'" for t, y in reversed(list(zip(TENORS, TENOR_YEARS)))
) + f" ELSE '{TENORS[0]}' END"

DV01_BY_TENOR_BUCKET_SQL = _with(
    VALUATION_CTE,
    f"SELECT book_id, curve_id, {_BUCKET} AS bucket, count(*) AS n_positions, sum(dv01) AS total_dv01 "
    "FROM book GROUP BY ALL",
)

_BUMPED = [f"(b.{c} + CASE WHEN k.i = {i} THEN 0.01 ELSE 0.0 END) / 100" for i, c in enumerate(WIDE_COLS)]

_KEY_RATE_ROWS = f"""
SELECT position_id, book_id, curve_id, tenor,
  CASE WHEN type = 'swap' THEN new_bond - notional ELSE new_bond END - price AS value_change
FROM (
  SELECT p.*, k.tenor,
    {_price('p.notional', 'p.coupon_rate', _interp('p.maturity_years', _BUMPED),
            'CAST(floor(p.maturity_years * p.payments_per_year) AS INTEGER)', 'p.payments_per_year')} AS new_bond
  FROM book p JOIN base b ON p.curve_id = b.curve_id
  CROSS JOIN (SELECT unnest(range(0, 9)) AS i, unnest([{_LABELS}]) AS tenor) k
)"""

KEY_RATE_DV01_SQL = _with(
    VALUATION_CTE, f"SELECT position_id, tenor, value_change FROM ({_KEY_RATE_ROWS})"
)

BOOK_KEY_RATE_DV01_SQL = _with(
    VALUATION_CTE,
    f"SELECT book_id, curve_id, tenor, count(*) AS n_positions, sum(value_change) AS value_change "
    f"FROM ({_KEY_RATE_ROWS}) GROUP BY book_id, curve_id, tenor",
)

BOOK_DV01_HISTORY_SQL = _with(
    VALUATION_CTE,
    f"""
, month_ends AS (
  SELECT curve_id, max(obs_date) AS obs_date, {", ".join(f"arg_max({c}, obs_date) AS {c}" for c in WIDE_COLS)}
  FROM clean GROUP BY curve_id, date_trunc('month', obs_date)
),
hist AS (
  SELECT v.book_id, v.curve_id, b.obs_date, v.maturity_years, v.payments_per_year, v.notional, v.coupon_rate,
    {_interp('v.maturity_years', _RATES)} AS y,
    CAST(floor(v.maturity_years * v.payments_per_year) AS INTEGER) AS n
  FROM valid v JOIN month_ends b ON v.curve_id = b.curve_id
)
SELECT book_id, curve_id, obs_date, count(*) AS n_positions,
  sum(CASE WHEN n = 0 OR notional = 0 THEN 0.0 ELSE abs(
    {_price('notional', 'coalesce(coupon_rate, y)', 'y + CAST(0.0001 AS DOUBLE)', 'n', 'payments_per_year')}
    - {_price('notional', 'coalesce(coupon_rate, y)', 'y', 'n', 'payments_per_year')}) END) AS total_dv01
FROM hist GROUP BY book_id, curve_id, obs_date""",
)

STANDARDIZE_CHANGES_SQL = _with(
    CHANGES_CTE,
    """
SELECT curve_id, obs_date, tenor, change_pct, mean_pct, scale_pct, (change_pct - mean_pct) / scale_pct AS z FROM (
  SELECT *, avg(change_pct) OVER w AS mean_pct,
    CASE WHEN stddev_pop(change_pct) OVER w < 2.2e-15 THEN 1.0 ELSE stddev_pop(change_pct) OVER w END AS scale_pct,
    count(*) OVER (PARTITION BY curve_id, tenor) AS n
  FROM changes_long WINDOW w AS (PARTITION BY curve_id, tenor)
) WHERE n >= 3""",
)

SQL_BY_QUERY: dict[str, str] = {
    "load_quotes": LOAD_QUOTES_SQL,
    "parse_quote_values": PARSE_QUOTE_VALUES_SQL,
    "align_tenors": ALIGN_TENORS_SQL,
    "drop_sparse_dates": DROP_SPARSE_DATES_SQL,
    "forward_fill": FORWARD_FILL_SQL,
    "drop_incomplete_dates": DROP_INCOMPLETE_DATES_SQL,
    "clean_curves": CLEAN_CURVES_SQL,
    "wide_clean_history": WIDE_CLEAN_HISTORY_SQL,
    "latest_curve": LATEST_CURVE_SQL,
    "curve_as_of": CURVE_AS_OF_SQL,
    "tenor_history": TENOR_HISTORY_SQL,
    "history_head_tail": HISTORY_HEAD_TAIL_SQL,
    "daily_changes": DAILY_CHANGES_SQL,
    "standardize_changes": STANDARDIZE_CHANGES_SQL,
    "series_profile": SERIES_PROFILE_SQL,
    "panel_profile": PANEL_PROFILE_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "quote_quality_report": QUOTE_QUALITY_REPORT_SQL,
    "events_in_range": EVENTS_IN_RANGE_SQL,
    "event_day_moves": EVENT_DAY_MOVES_SQL,
    "current_positions": CURRENT_POSITIONS_SQL,
    "validate_positions": VALIDATE_POSITIONS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "interpolate_yields": INTERPOLATE_YIELDS_SQL,
    "price_bonds": PRICE_BONDS_SQL,
    "value_swaps": VALUE_SWAPS_SQL,
    "price_book": PRICE_BOOK_SQL,
    "position_duration": POSITION_DURATION_SQL,
    "position_convexity": POSITION_CONVEXITY_SQL,
    "position_dv01": POSITION_DV01_SQL,
    "portfolio_dv01": PORTFOLIO_DV01_SQL,
    "top_dv01_positions": TOP_DV01_POSITIONS_SQL,
    "dv01_by_tenor_bucket": DV01_BY_TENOR_BUCKET_SQL,
    "key_rate_dv01": KEY_RATE_DV01_SQL,
    "book_key_rate_dv01": BOOK_KEY_RATE_DV01_SQL,
    "book_dv01_history": BOOK_DV01_HISTORY_SQL,
}
