"""Expected-result SQL (DuckDB dialect) stating what the exact reports return.

Each constant is a self-contained query over the tables registered as views
under their own names (``order_lines_raw``, ``landed_files``,
``upload_requests``, ``job_run_states``).  The tests run them in DuckDB and
compare with the Spark results.  They restate the rules independently of the
Spark code: regular expressions plus ``try_strptime`` for dates, window
ranks for exact quartiles, rounding through DECIMAL text for the ratios.
"""

from __future__ import annotations

from ordersmith.spec import EXPORT_COLUMNS, NULL_TOKENS


def _q(c: str) -> str:
    return f'"{c}"'


_COLS = ", ".join(_q(c) for c in EXPORT_COLUMNS)
_TOKENS = "(" + ", ".join("'" + t + "'" for t in NULL_TOKENS) + ")"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NUMERIC = ("Sales", "Quantity", "Discount", "Profit")
_DATES = ("Order_Date", "Ship_Date")


def _num(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END"


def _fails(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT regexp_full_match(trim({x}, ' '), '{_NUMBER}'))"


def _date(x: str, iso: bool = False) -> str:
    dash = (f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%m-%d-%Y') AS DATE) END")
    if iso:
        dash = (f"coalesce({dash}, CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")
    slash = (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
             f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END")
    return f"CASE WHEN contains({x}, '-') THEN {dash} WHEN contains({x}, '/') THEN {slash} END"


def _select(transform: dict[str, str]) -> str:
    return ", ".join(f"{transform[c]} AS {_q(c)}" if c in transform else _q(c) for c in EXPORT_COLUMNS)


def _round2(x: str) -> str:
    # Half away from zero on the shortest decimal text of the double.
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


def _all_not_null(cols) -> str:
    return " AND ".join(f"{_q(c)} IS NOT NULL" for c in cols)


_DEDUP = f"dedup AS (SELECT DISTINCT {_COLS} FROM order_lines_raw)"
_NULLED = "nulled AS (SELECT " + _select(
    {c: f"CASE WHEN {_q(c)} IN {_TOKENS} THEN NULL ELSE {_q(c)} END" for c in EXPORT_COLUMNS}) + " FROM dedup)"
_PRESENT = f"present AS (SELECT * FROM nulled WHERE {_all_not_null(_NUMERIC)})"
_TYPED = "typed AS (SELECT " + _select({c: _num(_q(c)) for c in _NUMERIC}) + " FROM present)"
_NUMOK = f"numok AS (SELECT * FROM typed WHERE {_all_not_null(_NUMERIC)})"


def _dated(iso: bool = False) -> str:
    return "dated AS (SELECT " + _select({c: _date(_q(c), iso) for c in _DATES}) + " FROM numok)"


_CLEAN = (f"clean AS (SELECT * FROM dated WHERE {_all_not_null(_DATES)} "
          f'AND "Ship_Date" >= "Order_Date")')
_CLEAN_CTES = ",\n".join([_DEDUP, _NULLED, _PRESENT, _TYPED, _NUMOK, _dated(), _CLEAN])

_QUARTILES = """vals AS (
  SELECT 'Sales' AS column_name, 1 AS ord, "Sales" AS v FROM clean
  UNION ALL SELECT 'Profit', 2, "Profit" FROM clean
  UNION ALL SELECT 'Quantity', 3, "Quantity" FROM clean),
ranked AS (
  SELECT column_name, ord, v,
         row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM vals),
quart AS (
  SELECT column_name, min(ord) AS ord, CAST(any_value(n) AS BIGINT) AS n,
         max(CASE WHEN rn = ceil(0.25 * n) THEN v END) AS q1,
         max(CASE WHEN rn = ceil(0.75 * n) THEN v END) AS q3
  FROM ranked GROUP BY column_name),
fences AS (
  SELECT column_name, ord, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM quart),
fs AS (
  SELECT max(CASE WHEN column_name = 'Sales' THEN lower END) AS s_lo,
         max(CASE WHEN column_name = 'Sales' THEN upper END) AS s_hi,
         max(CASE WHEN column_name = 'Profit' THEN lower END) AS p_lo,
         max(CASE WHEN column_name = 'Profit' THEN upper END) AS p_hi,
         max(CASE WHEN column_name = 'Quantity' THEN lower END) AS q_lo,
         max(CASE WHEN column_name = 'Quantity' THEN upper END) AS q_hi
  FROM fences)"""

_ENRICH = """clipped AS (
  SELECT """ + _select({
    "Sales": "least(greatest(c.\"Sales\", fs.s_lo), fs.s_hi)",
    "Profit": "least(greatest(c.\"Profit\", fs.p_lo), fs.p_hi)",
    "Quantity": "CAST(trunc(least(greatest(c.\"Quantity\", fs.q_lo), fs.q_hi)) AS INTEGER)",
}) + """
  FROM clean c CROSS JOIN fs),
enriched AS (
  SELECT """ + _COLS + """,
    CAST(year("Order_Date") AS INTEGER) AS "Order_Year",
    CAST(month("Order_Date") AS INTEGER) AS "Order_Month",
    CAST(quarter("Order_Date") AS INTEGER) AS "Order_Quarter",
    dayname("Order_Date") AS "Order_DayOfWeek",
    CAST("Ship_Date" - "Order_Date" AS INTEGER) AS "Delivery_Days",
    CASE WHEN "Sales" <> 0 THEN """ + _round2('"Profit" / "Sales" * 100') + """ END AS "Profit_Margin_Pct",
    CASE WHEN "Sales" < 100 THEN 'Low' WHEN "Sales" < 500 THEN 'Medium'
         WHEN "Sales" IS NOT NULL THEN 'High' END AS "Revenue_Band",
    "Profit" < 0 AS "Is_Loss",
    CASE WHEN "Discount" IS NULL OR "Discount" = 0 THEN 'None' WHEN "Discount" <= 0.2 THEN 'Low'
         ELSE 'High' END AS "Discount_Band",
    CASE WHEN "Quantity" <> 0 THEN """ + _round2('"Sales" / CAST("Quantity" AS DOUBLE)') + """ END AS "Revenue_Per_Unit",
    CASE WHEN "Quantity" <> 0 THEN """ + _round2('"Profit" / CAST("Quantity" AS DOUBLE)') + """ END AS "Profit_Per_Unit"
  FROM clipped)"""

_ENRICHED_CTES = _CLEAN_CTES + ",\n" + _QUARTILES + ",\n" + _ENRICH


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


# -- cleaning steps ----------------------------------------------------------

DROP_DUPLICATES_SQL = f"SELECT DISTINCT {_COLS} FROM order_lines_raw"
NULLIFY_SENTINELS_SQL = _with(f"dedup AS (SELECT {_COLS} FROM order_lines_raw),\n{_NULLED}", "SELECT * FROM nulled")
DROP_NULL_ROWS_SQL = _with(",\n".join([_DEDUP, _NULLED, _PRESENT]), "SELECT * FROM present")
CAST_NUMERIC_SQL = _with(",\n".join([_DEDUP, _NULLED, _PRESENT, _TYPED, _NUMOK]), "SELECT * FROM numok")
PARSE_MIXED_DATES_SQL = _with(",\n".join([_DEDUP, _NULLED, _PRESENT, _TYPED, _NUMOK, _dated()]),
                              "SELECT * FROM dated")
PARSE_DATES_ISO_FALLBACK_SQL = _with(",\n".join([_DEDUP, _NULLED, _PRESENT, _TYPED, _NUMOK, _dated(True)]),
                                     "SELECT * FROM dated")
CLEAN_ROWS_SQL = _with(_CLEAN_CTES, "SELECT * FROM clean")
DATE_FAILURES_SQL = _with(
    ",\n".join([_DEDUP, _NULLED, _PRESENT, _TYPED, _NUMOK, _dated()]),
    """SELECT 'Order_Date' AS column_name, CAST(count_if("Order_Date" IS NULL) AS BIGINT) AS failures FROM dated
UNION ALL SELECT 'Ship_Date', CAST(count_if("Ship_Date" IS NULL) AS BIGINT) FROM dated""")
DATE_ORDER_VIOLATIONS_SQL = _with(
    ",\n".join([_DEDUP, _NULLED, _PRESENT, _TYPED, _NUMOK, _dated()]),
    'SELECT CAST(count_if("Order_Date" IS NOT NULL AND "Ship_Date" IS NOT NULL '
    'AND "Ship_Date" < "Order_Date") AS BIGINT) AS violations FROM dated')

# -- profiles of the raw rows ------------------------------------------------

ROW_FUNNEL_SQL = _with(_CLEAN_CTES + """,
counts AS (
  SELECT (SELECT count(*) FROM order_lines_raw) AS k1, (SELECT count(*) FROM dedup) AS k2,
         (SELECT count(*) FROM present) AS k3, (SELECT count(*) FROM numok) AS k4,
         (SELECT count(*) FROM dated WHERE "Order_Date" IS NOT NULL AND "Ship_Date" IS NOT NULL) AS k5,
         (SELECT count(*) FROM clean) AS k6)""", """SELECT step, stage, CAST(kept AS BIGINT) AS kept, CAST(dropped AS BIGINT) AS dropped FROM (
  SELECT 1 AS step, 'read' AS stage, k1 AS kept, 0 AS dropped FROM counts
  UNION ALL SELECT 2, 'dedup', k2, k1 - k2 FROM counts
  UNION ALL SELECT 3, 'missing_numbers', k3, k2 - k3 FROM counts
  UNION ALL SELECT 4, 'bad_numbers', k4, k3 - k4 FROM counts
  UNION ALL SELECT 5, 'bad_dates', k5, k4 - k5 FROM counts
  UNION ALL SELECT 6, 'date_order', k6, k5 - k6 FROM counts
  UNION ALL SELECT 7, 'winsorize', k6, 0 FROM counts)""")

RAW_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if({_q(c)} IS NULL) AS BIGINT) AS nulls, CAST(count_if({_q(c)} IN {_TOKENS}) AS BIGINT) AS tokens,
  (count_if({_q(c)} IS NULL) + count_if({_q(c)} IN {_TOKENS})) / count(*) AS missing_share
FROM order_lines_raw"""
    for i, c in enumerate(EXPORT_COLUMNS))

CAST_FAILURE_VALUES_SQL = _with(",\n".join([_DEDUP, _NULLED, _PRESENT]), "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_q(c)} AS value, CAST(count(*) AS BIGINT) AS rows FROM present "
    f"WHERE {_fails(_q(c))} GROUP BY {_q(c)}" for c in _NUMERIC))

CONFLICTING_ROW_VERSIONS_SQL = f"""SELECT "Row_ID", CAST(count(*) AS BIGINT) AS versions, CAST(sum(k) AS BIGINT) AS copies
FROM (SELECT {_COLS}, count(*) AS k FROM order_lines_raw GROUP BY ALL)
GROUP BY "Row_ID" HAVING count(*) > 1"""

# -- per-row features of clean rows ------------------------------------------

CALENDAR_FEATURES_SQL = _with(_CLEAN_CTES, """SELECT "Row_ID", "Order_Date",
  CAST(year("Order_Date") AS INTEGER) AS "Order_Year", CAST(month("Order_Date") AS INTEGER) AS "Order_Month",
  CAST(quarter("Order_Date") AS INTEGER) AS "Order_Quarter", dayname("Order_Date") AS "Order_DayOfWeek"
FROM clean""")
DELIVERY_DAYS_SQL = _with(_CLEAN_CTES, """SELECT "Row_ID", "Order_Date", "Ship_Date",
  CAST("Ship_Date" - "Order_Date" AS INTEGER) AS "Delivery_Days" FROM clean""")
PROFIT_RATIOS_SQL = _with(_CLEAN_CTES + """,
t AS (SELECT "Row_ID", "Sales", "Profit", CAST(trunc("Quantity") AS INTEGER) AS "Quantity" FROM clean)""",
                          """SELECT "Row_ID", "Sales", "Profit", "Quantity",
  CASE WHEN "Sales" <> 0 THEN """ + _round2('"Profit" / "Sales" * 100') + """ END AS "Profit_Margin_Pct",
  CASE WHEN "Quantity" <> 0 THEN """ + _round2('"Sales" / CAST("Quantity" AS DOUBLE)') + """ END AS "Revenue_Per_Unit",
  CASE WHEN "Quantity" <> 0 THEN """ + _round2('"Profit" / CAST("Quantity" AS DOUBLE)') + """ END AS "Profit_Per_Unit"
FROM t""")
SEGMENT_BANDS_SQL = _with(_CLEAN_CTES, """SELECT "Row_ID", "Sales", "Discount", "Profit",
  CASE WHEN "Sales" < 100 THEN 'Low' WHEN "Sales" < 500 THEN 'Medium'
       WHEN "Sales" IS NOT NULL THEN 'High' END AS "Revenue_Band",
  "Profit" < 0 AS "Is_Loss",
  CASE WHEN "Discount" IS NULL OR "Discount" = 0 THEN 'None' WHEN "Discount" <= 0.2 THEN 'Low'
       ELSE 'High' END AS "Discount_Band"
FROM clean""")

# -- exact quartiles, fences and clipping ------------------------------------

EXACT_QUARTILES_SQL = _with(_CLEAN_CTES + ",\n" + _QUARTILES,
                            "SELECT column_name, n, q1, q3 FROM quart ORDER BY ord")
EXACT_IQR_FENCES_SQL = _with(_CLEAN_CTES + ",\n" + _QUARTILES,
                             "SELECT column_name, q1, q3, lower, upper FROM fences ORDER BY ord")
EXACT_CLIP_REPORT_SQL = _with(_CLEAN_CTES + ",\n" + _QUARTILES, """SELECT f.column_name, f.lower, f.upper,
  CAST(count_if(CASE f.column_name WHEN 'Sales' THEN c."Sales" WHEN 'Profit' THEN c."Profit"
                ELSE c."Quantity" END < f.lower) AS BIGINT) AS clipped_low,
  CAST(count_if(CASE f.column_name WHEN 'Sales' THEN c."Sales" WHEN 'Profit' THEN c."Profit"
                ELSE c."Quantity" END > f.upper) AS BIGINT) AS clipped_high
FROM fences f CROSS JOIN clean c GROUP BY f.column_name, f.lower, f.upper, f.ord ORDER BY f.ord""")

# -- the enriched table and its reports --------------------------------------

CLEAN_AND_ENRICH_EXACT_SQL = _with(_ENRICHED_CTES, "SELECT * FROM enriched")
WRITE_PROCESSED_CSV_SQL = CLEAN_AND_ENRICH_EXACT_SQL

NUMERIC_SUMMARY_SQL = _with(_ENRICHED_CTES, "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({_q(c)}) AS BIGINT) AS count, avg(CAST({_q(c)} AS DOUBLE)) AS mean,
  stddev_samp(CAST({_q(c)} AS DOUBLE)) AS stddev, CAST(min({_q(c)}) AS DOUBLE) AS min,
  CAST(max({_q(c)}) AS DOUBLE) AS max FROM enriched"""
    for c in ("Sales", "Profit", "Quantity", "Discount", "Delivery_Days", "Profit_Margin_Pct")))


def _value_counts(column: str) -> str:
    return _with(_ENRICHED_CTES,
                 f"SELECT {_q(column)}, CAST(count(*) AS BIGINT) AS rows FROM enriched GROUP BY {_q(column)}")


REVENUE_BAND_COUNTS_SQL = _value_counts("Revenue_Band")
DISCOUNT_BAND_COUNTS_SQL = _value_counts("Discount_Band")
LOSS_COUNTS_SQL = _value_counts("Is_Loss")
YEAR_COUNTS_SQL = _value_counts("Order_Year")
CATEGORY_COUNTS_SQL = _value_counts("Category")

NULL_COUNTS_SQL = _with(_ENRICHED_CTES, "SELECT " + ", ".join(
    f"CAST(count_if({_q(c)} IS NULL) AS BIGINT) AS {_q(c)}"
    for c in ("Delivery_Days", "Profit_Margin_Pct", "Revenue_Band", "Discount_Band",
              "Revenue_Per_Unit", "Profit_Per_Unit")) + " FROM enriched")

_ENRICHED_TYPES = (
    ["string"] * 2 + ["date"] * 2 + ["string"] * 13 + ["double", "int", "double", "double"]
    + ["int"] * 3 + ["string", "int", "double", "string", "boolean", "string", "double", "double"]
)
_ENRICHED_NAMES = list(EXPORT_COLUMNS) + [
    "Order_Year", "Order_Month", "Order_Quarter", "Order_DayOfWeek", "Delivery_Days", "Profit_Margin_Pct",
    "Revenue_Band", "Is_Loss", "Discount_Band", "Revenue_Per_Unit", "Profit_Per_Unit"]
TABLE_SHAPE_SQL = _with(_ENRICHED_CTES, "SELECT s.position, s.column_name, s.data_type, "
                        "(SELECT CAST(count(*) AS BIGINT) FROM enriched) AS rows FROM (VALUES " + ", ".join(
                            f"(CAST({i + 1} AS INTEGER), '{n}', '{t}')"
                            for i, (n, t) in enumerate(zip(_ENRICHED_NAMES, _ENRICHED_TYPES)))
                        + ") AS s(position, column_name, data_type)")

# -- dashboards --------------------------------------------------------------

_MARGIN = "CASE WHEN sum(\"Sales\") <> 0 THEN 100 * sum(\"Profit\") / sum(\"Sales\") END"

MONTHLY_SALES_TREND_SQL = _with(_ENRICHED_CTES, f"""SELECT "Order_Year", "Order_Month", CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT "Order_ID") AS BIGINT) AS orders, sum("Sales") AS sales, sum("Profit") AS profit,
  {_MARGIN} AS margin_pct
FROM enriched GROUP BY "Order_Year", "Order_Month\"""")
CATEGORY_PROFITABILITY_SQL = _with(_ENRICHED_CTES, f"""SELECT "Category", "Sub_Category", CAST(count(*) AS BIGINT) AS lines,
  sum("Sales") AS sales, sum("Profit") AS profit, CAST(count_if("Is_Loss") AS BIGINT) AS loss_lines,
  {_MARGIN} AS margin_pct
FROM enriched GROUP BY "Category", "Sub_Category\"""")
REGION_STATE_SALES_SQL = _with(_ENRICHED_CTES, """SELECT "Region", "State", CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS customers, sum("Sales") AS sales, sum("Profit") AS profit
FROM enriched GROUP BY "Region", "State\"""")
SEGMENT_SALES_SQL = _with(_ENRICHED_CTES, """SELECT "Segment", CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT "Order_ID") AS BIGINT) AS orders, CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS customers,
  sum("Sales") AS sales, sum("Profit") AS profit, avg("Discount") AS avg_discount
FROM enriched GROUP BY "Segment\"""")
TOP_PRODUCTS_BY_SALES_SQL = _with(_ENRICHED_CTES + """,
p AS (SELECT "Category", "Product_ID", sum("Sales") AS sales, CAST(count(*) AS BIGINT) AS lines
      FROM enriched WHERE "Category" IS NOT NULL AND "Product_ID" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY "Category" ORDER BY sales DESC) AS INTEGER) AS rank FROM p)""",
                                  "SELECT * FROM r WHERE rank <= 10")
TOP_CUSTOMERS_BY_SALES_SQL = _with(_ENRICHED_CTES + """,
p AS (SELECT "Customer_ID", sum("Sales") AS sales, CAST(count(DISTINCT "Order_ID") AS BIGINT) AS orders
      FROM enriched WHERE "Customer_ID" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS rank FROM p)""",
                                   "SELECT * FROM r WHERE rank <= 20")
SHIP_MODE_DELIVERY_SQL = _with(_ENRICHED_CTES, """SELECT "Ship_Mode", CAST(count(*) AS BIGINT) AS lines,
  avg("Delivery_Days") AS avg_days, min("Delivery_Days") AS min_days, max("Delivery_Days") AS max_days
FROM enriched GROUP BY "Ship_Mode\"""")
DISCOUNT_IMPACT_SQL = _with(_ENRICHED_CTES, """SELECT "Discount_Band", "Revenue_Band", CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if("Is_Loss") AS BIGINT) AS loss_lines, sum("Sales") AS sales, avg("Profit_Margin_Pct") AS avg_margin_pct
FROM enriched GROUP BY "Discount_Band", "Revenue_Band\"""")
LOSS_MAKING_PRODUCTS_SQL = _with(_ENRICHED_CTES, """SELECT "Product_ID", CAST(count(*) AS BIGINT) AS lines,
  sum("Sales") AS sales, sum("Profit") AS profit
FROM enriched WHERE "Product_ID" IS NOT NULL GROUP BY "Product_ID" HAVING sum("Profit") < 0""")
QUARTERLY_YOY_GROWTH_SQL = _with(_ENRICHED_CTES + """,
q AS (SELECT "Order_Year", "Order_Quarter", sum("Sales") AS sales FROM enriched GROUP BY ALL)""",
                                 """SELECT a."Order_Year", a."Order_Quarter", a.sales, b.sales AS prev_sales,
  CASE WHEN b.sales <> 0 THEN 100 * (a.sales - b.sales) / b.sales END AS growth_pct
FROM q a LEFT JOIN q b ON b."Order_Year" = a."Order_Year" - 1 AND b."Order_Quarter" = a."Order_Quarter\"""")
WEEKDAY_ORDER_COUNTS_SQL = _with(_ENRICHED_CTES, """SELECT "Order_DayOfWeek", CAST(count(DISTINCT "Order_ID") AS BIGINT) AS orders,
  CAST(count(*) AS BIGINT) AS lines, sum("Sales") AS sales
FROM enriched GROUP BY "Order_DayOfWeek\"""")
CUSTOMER_ORDER_SUMMARY_SQL = _with(_ENRICHED_CTES, """SELECT "Customer_ID", CAST(count(DISTINCT "Order_ID") AS BIGINT) AS orders,
  CAST(count(*) AS BIGINT) AS lines, min("Order_Date") AS first_order, max("Order_Date") AS last_order,
  sum("Sales") AS sales, sum("Profit") AS profit
FROM enriched WHERE "Customer_ID" IS NOT NULL GROUP BY "Customer_ID\"""")

# -- runs, requests and the landing folder -----------------------------------

_LATEST = """latest AS (
  SELECT run_id, state, observed_at, error_message, execution_seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY observed_at DESC,
      CASE state WHEN 'STARTING' THEN 0 WHEN 'RUNNING' THEN 1 ELSE 2 END DESC, state DESC,
      error_message DESC NULLS LAST, execution_seconds DESC NULLS LAST) AS rn
    FROM job_run_states) WHERE rn = 1)"""
_REQUESTS = """req AS (SELECT DISTINCT ON (request_id) * FROM upload_requests ORDER BY request_id)"""
_LANDED = """land AS (SELECT regexp_replace(path, '^(.*/)?landing/', '') AS object_key,
  modification_time AS landed_at, length FROM landed_files)"""

RUN_LATEST_STATE_SQL = _with(_LATEST, "SELECT * FROM latest")
RUN_STATE_SUMMARY_SQL = _with(_LATEST, """SELECT state, CAST(count(*) AS BIGINT) AS runs,
  avg(CAST(execution_seconds AS DOUBLE)) AS avg_execution_seconds FROM latest GROUP BY state""")
RUN_FAILURE_REASONS_SQL = _with(_LATEST, """SELECT state, error_message, CAST(count(*) AS BIGINT) AS runs
FROM latest WHERE state IN ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPED') GROUP BY state, error_message""")
UPLOADS_MISSED_BY_RUN_SQL = _with(_REQUESTS + ",\n" + _LANDED + """,
starts AS (SELECT run_id, min(observed_at) AS run_started_at FROM job_run_states GROUP BY run_id)""",
                                  """SELECT r.request_id, r.object_key, r.run_id, s.run_started_at, l.landed_at,
  l.landed_at > s.run_started_at AS missed
FROM req r JOIN land l ON l.object_key = r.object_key LEFT JOIN starts s ON s.run_id = r.run_id
WHERE r.run_id IS NOT NULL""")
ORPHAN_UPLOAD_REQUESTS_SQL = _with(_REQUESTS + ",\n" + _LANDED, """SELECT request_id, requested_at, object_key, file_name FROM req r
WHERE NOT EXISTS (SELECT 1 FROM land l WHERE l.object_key = r.object_key)
  AND NOT EXISTS (SELECT 1 FROM order_lines_raw o WHERE o.source_file = r.object_key)""")
REQUEST_RUN_OUTCOME_SQL = _with(_REQUESTS + ",\n" + _LATEST, """SELECT r.request_id, r.run_id, l.state, l.observed_at,
  (epoch_us(l.observed_at) - epoch_us(r.requested_at)) / 1000000.0 AS seconds
FROM req r LEFT JOIN latest l ON l.run_id = r.run_id WHERE r.run_id IS NOT NULL""")
DAILY_UPLOAD_ACTIVITY_SQL = _with(_REQUESTS + ",\n" + _LANDED + """,
lb AS (SELECT object_key, sum(length) AS bytes FROM land GROUP BY object_key),
src AS (SELECT DISTINCT source_file AS object_key FROM order_lines_raw)""",
                                  """SELECT CAST(timezone('UTC', r.requested_at) AS DATE) AS day,
  CAST(count(*) AS BIGINT) AS requests, CAST(count_if(r.run_id IS NOT NULL) AS BIGINT) AS runs_started,
  CAST(count_if(lb.object_key IS NOT NULL OR s.object_key IS NOT NULL) AS BIGINT) AS arrived,
  CAST(coalesce(sum(lb.bytes), 0) AS BIGINT) AS bytes_landed
FROM req r LEFT JOIN lb ON lb.object_key = r.object_key LEFT JOIN src s ON s.object_key = r.object_key
GROUP BY 1""")
REUPLOAD_DETECTION_SQL = """SELECT path, original_path FROM (
  SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY modification_time, path) AS original_path
  FROM landed_files) WHERE path <> original_path"""

# -- fence drift from the newest upload --------------------------------------

_UPLOAD_MS = "TRY_CAST(regexp_extract(source_file, '^(.*/)?uploads/([0-9]+)_', 2) AS BIGINT)"


def _over(sql: str, table: str) -> str:
    """``sql`` with the raw table replaced by ``table``."""
    return sql.replace("FROM order_lines_raw", f"FROM {table}")


FENCE_DRIFT_SQL = f"""WITH newest AS (SELECT max({_UPLOAD_MS}) AS m FROM order_lines_raw),
earlier_raw AS (
  SELECT * FROM order_lines_raw WHERE NOT coalesce({_UPLOAD_MS} = (SELECT m FROM newest), false)),
b AS ({_over(EXACT_IQR_FENCES_SQL, "earlier_raw")}),
a AS ({EXACT_IQR_FENCES_SQL}),
ec AS ({_over(CLEAN_ROWS_SQL, "earlier_raw")})
SELECT b.column_name, b.lower AS before_lower, b.upper AS before_upper,
  a.lower AS after_lower, a.upper AS after_upper,
  (SELECT CAST(count(*) AS BIGINT) FROM ec) AS earlier_rows,
  (SELECT CAST(count_if(
     least(greatest(CASE b.column_name WHEN 'Sales' THEN ec."Sales" WHEN 'Profit' THEN ec."Profit"
                    ELSE ec."Quantity" END, b.lower), b.upper)
     <> least(greatest(CASE b.column_name WHEN 'Sales' THEN ec."Sales" WHEN 'Profit' THEN ec."Profit"
                       ELSE ec."Quantity" END, a.lower), a.upper)) AS BIGINT) FROM ec) AS changed_rows
FROM b JOIN a ON a.column_name = b.column_name"""

# -- backlog, customer scores and bursts of uploads ---------------------------

ORDER_BACKLOG_SQL = _with(_CLEAN_CTES + """,
days AS (SELECT "Order_Date" AS day FROM clean UNION SELECT "Ship_Date" FROM clean)""", """SELECT day,
  CAST((SELECT count(*) FROM clean WHERE "Order_Date" = day) AS BIGINT) AS ordered,
  CAST((SELECT count(*) FROM clean WHERE "Ship_Date" = day) AS BIGINT) AS shipped,
  CAST((SELECT count(*) FROM clean WHERE "Order_Date" <= day AND "Ship_Date" > day) AS BIGINT) AS waiting,
  (SELECT min("Order_Date") FROM clean WHERE "Order_Date" <= day AND "Ship_Date" > day) AS oldest_order
FROM days""")
_scored = """1 + CAST(floor(5 * (rank() OVER (ORDER BY {0}) - 1) / (count(*) OVER ())) AS INT) AS {1}"""
CUSTOMER_VALUE_SCORES_SQL = f"""SELECT "Customer_ID", last_order, orders, sales, {_scored.format("last_order", "recency_score")},
  {_scored.format("orders", "frequency_score")}, {_scored.format("round(sales * 100)", "money_score")}
FROM ({CUSTOMER_ORDER_SUMMARY_SQL})"""
UPLOAD_BURSTS_SQL = _with(_REQUESTS + ",\n" + _LATEST + """,
gaps AS (SELECT *, coalesce(epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (ORDER BY requested_at)) < 300000000, false) AS near FROM req),
numbered AS (SELECT *, count_if(NOT near) OVER (ORDER BY requested_at) AS burst FROM gaps),
bursts AS (SELECT burst, min(requested_at) AS burst_start, max(requested_at) AS burst_end, count(*) AS requests FROM numbered GROUP BY burst),
ran AS (SELECT DISTINCT burst, run_id FROM numbered WHERE run_id IS NOT NULL)""", """SELECT burst_start, burst_end, CAST(requests AS BIGINT) AS requests,
  CAST((SELECT count(*) FROM ran WHERE ran.burst = bursts.burst) AS BIGINT) AS runs,
  CAST(coalesce((SELECT sum(execution_seconds) FROM ran JOIN latest USING (run_id) WHERE ran.burst = bursts.burst), 0) AS BIGINT) AS run_seconds
FROM bursts""")
CONCURRENT_RUNS_SQL = """WITH spans AS (SELECT min(observed_at) AS s, max(observed_at) AS e FROM job_run_states GROUP BY run_id),
times AS (SELECT s AS t FROM spans UNION SELECT e FROM spans),
counted AS (SELECT t, (SELECT count(*) FROM spans WHERE s <= t AND t < e) AS runs FROM times),
changed AS (SELECT t, runs FROM counted QUALIFY runs != lag(runs, 1, 0) OVER (ORDER BY t)),
periods AS (SELECT t AS period_start, lead(t) OVER (ORDER BY t) AS period_end, CAST(runs AS BIGINT) AS runs FROM changed)
SELECT * FROM periods WHERE runs > 0"""

# -- drill-down, late arrivals and published outputs ---------------------------

_drill = "CASE WHEN grouping({1}) = 0 THEN '{3}' WHEN grouping({0}) = 0 THEN '{2}' ELSE 'all' END AS {4}"
_cuts = lambda coarse, fine: f"GROUPING SETS ((), ({coarse}), ({coarse}, {fine}))"
DASHBOARD_CUBE_SQL = f"""SELECT {_drill.format("Order_Year", "Order_Month", "year", "month", "time_level")},
  {_drill.format("Region", "State", "region", "state", "place_level")},
  {_drill.format("Category", "Sub_Category", "category", "sub_category", "product_level")},
  "Order_Year", "Order_Month", "Region", "State", "Category", "Sub_Category", CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT "Order_ID") AS BIGINT) AS orders, CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS customers,
  sum("Sales") AS sales, sum("Profit") AS profit
FROM ({CLEAN_AND_ENRICH_EXACT_SQL})
GROUP BY {_cuts("Order_Year", "Order_Month")}, {_cuts("Region", "State")}, {_cuts("Category", "Sub_Category")}"""
_RAW_TIME = "coalesce(TRY_CAST(regexp_extract(source_file, '^uploads/([0-9]+)', 1) AS BIGINT), 0)"
_ARRIVED = f"""timed AS (SELECT min({_RAW_TIME}) AS ms, {_COLS} FROM order_lines_raw GROUP BY {_COLS})"""
MONTH_COMPLETENESS_SQL = f"""WITH fence AS (SELECT lower, upper FROM ({EXACT_IQR_FENCES_SQL}) WHERE column_name = 'Sales'),
{_ARRIVED},
typed AS (SELECT ms, {_num(f"CASE WHEN Sales NOT IN {_TOKENS} THEN Sales END")} AS s, {_date("Order_Date")} AS o, {_date("Ship_Date")} AS d,
  {", ".join(f"{_num(_q(c))} AS n{i}" for i, c in enumerate(_NUMERIC))} FROM timed),
lines AS (SELECT CAST(date_trunc('month', o) AS DATE) AS order_month, CAST(date_trunc('month', make_timestamp(ms * 1000)) AS DATE) AS arrival_month,
  least(greatest(s, (SELECT lower FROM fence)), (SELECT upper FROM fence)) AS s
  FROM typed WHERE d >= o AND n0 + n1 + n2 + n3 IS NOT NULL)
SELECT order_month, arrival_month, CAST((SELECT count(*) FROM lines l WHERE l.order_month = m.order_month AND l.arrival_month <= m.arrival_month) AS BIGINT) AS lines,
  (SELECT sum(s) FROM lines l WHERE l.order_month = m.order_month AND l.arrival_month <= m.arrival_month) AS sales,
  (SELECT count_if(l.arrival_month <= m.arrival_month) / count(*) FROM lines l WHERE l.order_month = m.order_month) AS share
FROM (SELECT DISTINCT order_month, arrival_month FROM lines) m"""
PUBLISHED_OUTPUT_CHANGES_SQL = _with(_LATEST + """,
done AS (SELECT l.run_id, l.observed_at, min(i.listed_at) AS listed_at FROM latest l JOIN run_inputs i USING (run_id) WHERE l.state = 'SUCCEEDED' GROUP BY ALL),
numbered AS (SELECT *, lag(run_id) OVER w AS previous, coalesce(listed_at < lag(listed_at) OVER w, false) AS rollback FROM done
  WINDOW w AS (ORDER BY observed_at, run_id)),
gained AS (SELECT run_id, object_key FROM numbered JOIN run_inputs USING (run_id) EXCEPT SELECT n.run_id, object_key FROM numbered n JOIN run_inputs i ON i.run_id = n.previous),
lost AS (SELECT n.run_id, object_key FROM numbered n JOIN run_inputs i ON i.run_id = n.previous EXCEPT SELECT run_id, object_key FROM run_inputs)""",
                                       """SELECT run_id, observed_at AS published_at, object_key, change, rollback FROM numbered
JOIN (SELECT *, 'gained' AS change FROM gained UNION ALL SELECT *, 'lost' FROM lost) USING (run_id)""")
