"""DuckDB SQL that states independently what the core queries return.

These are tests of the Spark plans, not used by them: each constant reads the input
tables as views under their own names (``sale_rows``, ``lake_rows``, ...) and spells
out the same rules in plain SQL, with integer arithmetic for every rounding.
"""

# Validity rules, as a reason per raw row (null when the row is accepted). NaN is
# detected through its text form: DuckDB folds isnan(x) to false under a filter x > 0.
REASON_EXPR = """CASE
      WHEN order_id IS NULL THEN 'null_order_id'
      WHEN unit_price IS NULL OR CAST(unit_price AS VARCHAR) = 'nan' THEN 'null_unit_price'
      WHEN unit_price < 0 THEN 'negative_unit_price'
      WHEN quantity IS NULL THEN 'null_quantity'
      WHEN quantity <= 0 THEN 'zero_or_negative_quantity'
    END"""

RAW_COLS = ("order_id, order_date, customer_id, product_name, category, region, quantity, "
            "unit_price, discount_pct, revenue, payment_mode")

# Half-up rounding of an integer ratio a / b (b > 0 or < 0), as an integer.
def _round_div(a: str, b: str) -> str:
    return (f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END "
            f"* ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))")


def _cents_to_double(cents: str) -> str:
    return f"CAST(CAST(CAST({cents} AS HUGEINT) * 0.01 AS VARCHAR) AS DOUBLE)"


def _tenths_to_double(tenths: str) -> str:
    return f"CAST(CAST(CAST({tenths} AS HUGEINT) * 0.1 AS VARCHAR) AS DOUBLE)"


# Exact cents of a double amount, rounded half-up (null for NaN / null).
def _cents(x: str) -> str:
    return (f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)) * 100) AS HUGEINT)")


ACCEPTED_ROWS_SQL = f"""
SELECT {RAW_COLS} FROM sale_rows WHERE ({REASON_EXPR}) IS NULL
"""

QUARANTINE_ROWS_SQL = f"""
SELECT {RAW_COLS}, {REASON_EXPR} AS quarantine_reason
FROM sale_rows WHERE ({REASON_EXPR}) IS NOT NULL
"""

_REGION = ("CASE WHEN region IS NULL THEN NULL ELSE array_to_string(list_transform("
           "string_split(trim(region, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END")

_DATE = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END")

# Clean rows without the run stamp; revenue in cents kept for exact sums.
def clean_base(source: str = "sale_rows", reason: str = REASON_EXPR) -> str:
    return f"""
SELECT order_id, {_DATE} AS order_date, coalesce(customer_id, 'ANONYMOUS') AS customer_id,
       trim(product_name, ' ') AS product_name, category, {_REGION} AS region,
       quantity, unit_price, discount_pct, payment_mode, revenue,
       {_round_div(f"CAST(quantity AS HUGEINT) * {_cents('unit_price')} * (100 - CAST(discount_pct AS HUGEINT))", "100")} AS rev_cents
FROM {source} WHERE ({reason}) IS NULL
"""


CLEAN_BASE_SQL = clean_base()


def stg_base(clean_sql: str = CLEAN_BASE_SQL) -> str:
    return f"""
SELECT order_id, order_date, customer_id, product_name, trim(category, ' ') AS category, region,
       quantity, unit_price, discount_pct, payment_mode,
       strftime(order_date, '%A') AS day_of_week, dayofweek(order_date) IN (0, 6) AS is_weekend,
       rev_cents, date_trunc('month', order_date)::DATE AS month
FROM ({clean_sql}) c
WHERE order_date IS NOT NULL AND unit_price > 0 AND quantity > 0
"""


STG_BASE_SQL = stg_base()


def lake_stg(source: str = "lake_rows") -> str:
    """Staging rules over rows already in the lake layout (text normalized again)."""
    return f"""
SELECT order_id, order_date, coalesce(customer_id, 'ANONYMOUS') AS customer_id,
       trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, {_REGION} AS region,
       quantity, unit_price, discount_pct, payment_mode, day_of_week, is_weekend,
       {_cents('revenue_clean')} AS rev_cents, date_trunc('month', order_date)::DATE AS month
FROM {source}
WHERE order_date IS NOT NULL AND order_id IS NOT NULL AND unit_price > 0 AND quantity > 0
"""


def with_stg(body: str, stg: str | None = None) -> str:
    return f"WITH stg AS ({stg or STG_BASE_SQL})\n{body}"


def mean_cents(sum_cents: str = "sum(rev_cents)", n: str = "count(rev_cents)") -> str:
    return f"CASE WHEN {n} > 0 THEN {_cents_to_double(_round_div(sum_cents, n))} END"


def cents(sum_cents: str = "sum(rev_cents)") -> str:
    return _cents_to_double(sum_cents)


def mart_sales_by_region_sql(stg: str | None = None) -> str:
    return with_stg(f"""
, g AS (
  SELECT month, region, category, count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_id) AS unique_customers, sum(quantity) AS total_units_sold,
         sum(rev_cents) AS rc, count(rev_cents) AS n
  FROM stg GROUP BY ALL)
SELECT month, region, category, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(total_units_sold AS BIGINT) AS total_units_sold,
       {cents("rc")} AS total_revenue, {mean_cents("rc", "n")} AS avg_order_value,
       {cents("sum(rc) OVER (PARTITION BY region ORDER BY month, category NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cumulative_revenue
FROM g
""", stg)


MART_SALES_BY_REGION_SQL = mart_sales_by_region_sql()

def mart_product_performance_sql(stg: str | None = None) -> str:
    return with_stg(f"""
, g AS (
  SELECT product_name, category, count(DISTINCT order_id) AS total_orders,
         sum(quantity) AS units_sold, sum(rev_cents) AS rc, count(rev_cents) AS n,
         sum(discount_pct) AS sd, count(discount_pct) AS nd,
         count(DISTINCT customer_id) AS unique_buyers
  FROM stg GROUP BY ALL)
SELECT product_name, category, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(units_sold AS BIGINT) AS units_sold, {cents("rc")} AS total_revenue,
       {mean_cents("rc", "n")} AS avg_order_value,
       CASE WHEN nd > 0 THEN {_tenths_to_double(_round_div("sd * 10", "nd"))} END AS avg_discount_pct,
       CAST(unique_buyers AS BIGINT) AS unique_buyers,
       CAST(rank() OVER (PARTITION BY category ORDER BY rc DESC NULLS LAST) AS INTEGER) AS revenue_rank_in_category
FROM g
""", stg)


MART_PRODUCT_PERFORMANCE_SQL = mart_product_performance_sql()

FIRST_PURCHASE_SQL = with_stg("""
SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
FROM stg WHERE customer_id <> 'ANONYMOUS' GROUP BY customer_id
""")

_COHORT_ACTIVITY = """
, fp AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
         FROM stg WHERE customer_id <> 'ANONYMOUS' GROUP BY customer_id)
, act AS (
  SELECT fp.cohort_month, s.month AS activity_month,
         CAST((year(s.month) * 12 + month(s.month)) - (year(fp.cohort_month) * 12 + month(fp.cohort_month)) AS INTEGER) AS months_since_first,
         s.customer_id, s.rev_cents
  FROM stg s JOIN fp USING (customer_id))
"""

COHORT_ACTIVITY_SQL = with_stg(_COHORT_ACTIVITY + f"""
SELECT cohort_month, activity_month, months_since_first, customer_id,
       {cents("rev_cents")} AS revenue
FROM act
""")

def mart_customer_cohorts_sql(stg: str | None = None) -> str:
    return with_stg(_COHORT_ACTIVITY + f"""
SELECT cohort_month, months_since_first, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       {cents("sum(rev_cents)")} AS cohort_revenue, {mean_cents()} AS avg_revenue_per_customer
FROM act GROUP BY ALL
""", stg)


MART_CUSTOMER_COHORTS_SQL = mart_customer_cohorts_sql()

REVENUE_BY_REGION_SQL = f"""
SELECT region, {cents(f"sum({_cents('revenue_clean')})")} AS revenue FROM lake_rows GROUP BY region
"""

MONTHLY_TREND_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS orders, {cents(f"sum({_cents('revenue_clean')})")} AS revenue
FROM lake_rows GROUP BY year, month
"""

# ---------------------------------------------------------------- reports over staging

PAYMENT_MODE_MIX_SQL = with_stg(f"""
SELECT month, payment_mode, count(*) AS "rows", {cents()} AS revenue FROM stg GROUP BY ALL
""")

WEEKDAY_REVENUE_SQL = with_stg(f"""
SELECT day_of_week, count(*) AS "rows", {cents()} AS revenue, {mean_cents()} AS avg_revenue
FROM stg GROUP BY ALL
""")

CUSTOMER_SUMMARY_SQL = with_stg(f"""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {cents()} AS revenue
FROM stg WHERE customer_id <> 'ANONYMOUS' GROUP BY customer_id
""")

CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS ({CUSTOMER_SUMMARY_SQL}), n AS (SELECT count(*) AS n FROM c)
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // n AS INTEGER) AS money_score
FROM c, n
"""

ORDER_TOTALS_SQL = with_stg(f"""
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, {cents()} AS revenue,
       min(order_date) AS first_order_date, count(DISTINCT customer_id) AS customers
FROM stg GROUP BY order_id
""")

COHORT_RETENTION_SQL = f"""
WITH m AS ({MART_CUSTOMER_COHORTS_SQL})
SELECT m.cohort_month, m.months_since_first, m.active_customers, z.active_customers AS cohort_size,
       m.active_customers / z.active_customers AS retention
FROM m LEFT JOIN m z ON z.cohort_month = m.cohort_month AND z.months_since_first = 0
"""

TOP_CUSTOMERS_BY_REGION_SQL = with_stg(f"""
, per AS (SELECT region, customer_id, sum(rev_cents) AS rc FROM stg
          WHERE customer_id <> 'ANONYMOUS' AND rev_cents IS NOT NULL GROUP BY ALL)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY rc DESC, customer_id) AS INTEGER) AS rank,
       customer_id, {cents("rc")} AS revenue
FROM per QUALIFY rank <= 10
""")

TOP_PRODUCTS_BY_MONTH_SQL = with_stg("""
, per AS (SELECT month, product_name, CAST(sum(quantity) AS BIGINT) AS units FROM stg
          WHERE product_name IS NOT NULL GROUP BY ALL)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY units DESC, product_name) AS INTEGER) AS rank,
       product_name, units
FROM per QUALIFY rank <= 5
""")

_REGION_MONTHS = """
, rm AS (SELECT region, month, sum(rev_cents) AS rc FROM stg GROUP BY ALL)
"""

REGION_MONTH_YOY_SQL = with_stg(_REGION_MONTHS + f"""
SELECT c.region, c.month, {cents("c.rc")} AS revenue, {cents("p.rc")} AS prev_year_revenue,
       {cents("c.rc - p.rc")} AS change
FROM rm c LEFT JOIN rm p ON p.region IS NOT DISTINCT FROM c.region
                        AND p.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
""")

MONTHLY_GROWTH_SQL = with_stg(_REGION_MONTHS + f"""
SELECT c.region, c.month, {cents("c.rc")} AS revenue, {cents("p.rc")} AS prev_revenue,
       CASE WHEN p.rc <> 0 THEN {_cents_to_double(_round_div("(c.rc - p.rc) * 10000", "p.rc"))} END AS growth_pct
FROM rm c LEFT JOIN rm p ON p.region IS NOT DISTINCT FROM c.region
                        AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
""")

REGION_CATEGORY_ROLLUP_SQL = with_stg(f"""
SELECT CAST(3 - (GROUPING(month) + GROUPING(region) + GROUPING(category)) AS INTEGER) AS level,
       month, region, category, count(DISTINCT order_id) AS orders, {cents()} AS revenue
FROM stg GROUP BY ROLLUP (month, region, category)
""")

PRICE_BAND_OUTLIERS_SQL = with_stg("""
SELECT b.product_name, b.category,
       count(*) FILTER (WHERE s.unit_price < b.min_price) AS below,
       count(*) FILTER (WHERE s.unit_price >= b.min_price AND s.unit_price <= b.max_price) AS inside,
       count(*) FILTER (WHERE s.unit_price > b.max_price) AS above
FROM stg s JOIN product_bands b ON s.product_name = b.product_name
GROUP BY b.product_name, b.category
""")

CATEGORY_CONSISTENCY_SQL = with_stg("""
SELECT product_name, list_sort(list(DISTINCT category)) AS categories, count(*) AS "rows"
FROM stg WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT category) >= 2
""")

def daily_sales_summary_sql(stg: str | None = None) -> str:
    return with_stg(f"""
SELECT order_date AS summary_date, region, category,
       CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders, {cents()} AS total_revenue,
       {mean_cents()} AS avg_order_value, CAST(count(DISTINCT customer_id) AS INTEGER) AS unique_customers
FROM stg GROUP BY ALL
""", stg)


DAILY_SALES_SUMMARY_SQL = daily_sales_summary_sql()

BASKET_PAIRS_SQL = with_stg("""
, items AS (SELECT DISTINCT order_id, product_name FROM stg WHERE product_name IS NOT NULL)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY ALL
""")

# ---------------------------------------------------------------- audits and checks

_CLEAN_FLAGS = f"""
WITH c AS (
  SELECT *, abs({_cents('revenue')} - rev_cents) AS gap_cents,
         abs({_cents('revenue')} - rev_cents) > 1 AS revenue_mismatch
  FROM ({CLEAN_BASE_SQL}) b)
"""

REVENUE_MISMATCH_SUMMARY_SQL = _CLEAN_FLAGS + f"""
SELECT region, count(*) AS "rows", count(*) FILTER (WHERE revenue_mismatch) AS mismatches,
       count(*) FILTER (WHERE revenue_mismatch IS NULL) AS unknown,
       {cents("coalesce(sum(gap_cents) FILTER (WHERE revenue_mismatch), 0)")} AS gap
FROM c GROUP BY region
"""

AUDIT_CLEAN_SQL = _CLEAN_FLAGS + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE customer_id = 'ANONYMOUS') AS anonymous_customers,
       count(*) FILTER (WHERE revenue_mismatch) AS revenue_mismatches
FROM c
"""

REGION_COUNTS_SQL = f"""
SELECT region, count(*) AS "rows" FROM ({CLEAN_BASE_SQL}) c WHERE region IS NOT NULL GROUP BY region
"""

AUDIT_RAW_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
       count(*) FILTER (WHERE unit_price < 0) AS negative_prices,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantities,
       count(*) FILTER (WHERE starts_with(product_name, ' ')) AS padded_products
FROM sale_rows
"""

REGION_SPELLING_VARIANTS_SQL = f"""
SELECT region AS raw_region, {_REGION} AS cleaned, count(*) AS "rows"
FROM sale_rows WHERE region IS NOT NULL GROUP BY region
"""

PROFILE_SQL = """
SELECT CAST(p AS INTEGER) AS position, n AS column_name, t AS data_type, (SELECT count(*) FROM sale_rows) AS "rows"
FROM (VALUES (1, 'order_id', 'string'), (2, 'order_date', 'string'), (3, 'customer_id', 'string'),
             (4, 'product_name', 'string'), (5, 'category', 'string'), (6, 'region', 'string'),
             (7, 'quantity', 'int'), (8, 'unit_price', 'double'), (9, 'discount_pct', 'int'),
             (10, 'revenue', 'double'), (11, 'payment_mode', 'string'), (12, 'source_file', 'string'),
             (13, 'line_no', 'int'), (14, 'landed_at', 'timestamp')) v(p, n, t)
"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id NULLS LAST, order_date NULLS LAST, customer_id NULLS LAST,
                               product_name NULLS LAST, revenue_clean NULLS LAST) AS INTEGER) AS rank,
       order_id, order_date, customer_id, product_name, revenue_clean
FROM lake_rows
ORDER BY order_id NULLS LAST, order_date NULLS LAST, customer_id NULLS LAST, product_name NULLS LAST,
         revenue_clean NULLS LAST
LIMIT 10
"""

_WIDTHS = [("order_id", 20), ("customer_id", 20), ("product_name", 100), ("category", 50),
           ("region", 50), ("payment_mode", 50), ("day_of_week", 20), ("pipeline_version", 10)]

VARCHAR_WIDTH_VIOLATIONS_SQL = f"""
WITH c AS (SELECT *, strftime(order_date, '%A') AS day_of_week, 'v1.0' AS pipeline_version
           FROM ({CLEAN_BASE_SQL}) b WHERE order_date IS NOT NULL)
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {w} AS width, count(*) FILTER (WHERE length({c}) > {w}) AS rows_over, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM c" for c, w in _WIDTHS) + """
) WHERE rows_over > 0
"""

CHECK_NOT_NULL_SQL = f"""
WITH src AS (SELECT * FROM ({CLEAN_BASE_SQL}) b WHERE order_date IS NOT NULL),
     r AS ({MART_SALES_BY_REGION_SQL}),
     p AS ({MART_PRODUCT_PERFORMANCE_SQL}),
     k AS ({MART_CUSTOMER_COHORTS_SQL}),
     t AS (
       SELECT 'sales_raw' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM src
       UNION ALL SELECT 'sales_raw', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM src
       UNION ALL SELECT 'mart_sales_by_region', 'month', count(*) FILTER (WHERE month IS NULL) FROM r
       UNION ALL SELECT 'mart_sales_by_region', 'region', count(*) FILTER (WHERE region IS NULL) FROM r
       UNION ALL SELECT 'mart_sales_by_region', 'total_revenue', count(*) FILTER (WHERE total_revenue IS NULL) FROM r
       UNION ALL SELECT 'mart_product_performance', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM p
       UNION ALL SELECT 'mart_customer_cohorts', 'cohort_month', count(*) FILTER (WHERE cohort_month IS NULL) FROM k)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM t
"""

CHECK_PRIMARY_KEY_SQL = with_stg("""
, fact AS (SELECT row_number() OVER (ORDER BY order_date) AS sale_key FROM stg)
, summary AS (SELECT order_date AS summary_date, region, category FROM stg GROUP BY ALL)
, f AS (SELECT 'fact_sales' AS table_name,
               (SELECT count(*) FROM fact WHERE sale_key IS NULL) AS null_key_rows,
               (SELECT count(*) FROM (SELECT sale_key FROM fact WHERE sale_key IS NOT NULL
                                      GROUP BY sale_key HAVING count(*) > 1)) AS repeated_keys)
, s AS (SELECT 'daily_sales_summary' AS table_name,
               (SELECT count(*) FROM summary WHERE summary_date IS NULL OR region IS NULL OR category IS NULL) AS null_key_rows,
               (SELECT count(*) FROM (SELECT summary_date, region, category FROM summary
                                      WHERE summary_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
                                      GROUP BY summary_date, region, category HAVING count(*) > 1)) AS repeated_keys)
SELECT table_name, null_key_rows, repeated_keys, null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM (SELECT * FROM f UNION ALL SELECT * FROM s)
""")

MART_RECONCILIATION_SQL = f"""
WITH stg AS ({STG_BASE_SQL}),
     r AS ({MART_SALES_BY_REGION_SQL}),
     p AS ({MART_PRODUCT_PERFORMANCE_SQL}),
     k AS ({MART_CUSTOMER_COHORTS_SQL}),
     rl AS (SELECT region, arg_max(cumulative_revenue, (month, category IS NOT NULL, category)) AS last_cum
            FROM r GROUP BY region),
     t AS (
       SELECT 'split' AS check_name, (SELECT count(*) FROM sale_rows) * 100 AS e,
              ((SELECT count(*) FROM ({ACCEPTED_ROWS_SQL})) + (SELECT count(*) FROM ({QUARANTINE_ROWS_SQL}))) * 100 AS a,
              0 AS g
       UNION ALL SELECT 'region_mart', (SELECT coalesce(sum(rev_cents), 0) FROM stg),
              (SELECT coalesce(sum({_cents('total_revenue')}), 0) FROM r), (SELECT count(total_revenue) FROM r)
       UNION ALL SELECT 'product_mart', (SELECT coalesce(sum(rev_cents), 0) FROM stg),
              (SELECT coalesce(sum({_cents('total_revenue')}), 0) FROM p), (SELECT count(total_revenue) FROM p)
       UNION ALL SELECT 'cohort_mart', (SELECT coalesce(sum(rev_cents), 0) FROM stg WHERE customer_id <> 'ANONYMOUS'),
              (SELECT coalesce(sum({_cents('cohort_revenue')}), 0) FROM k), (SELECT count(cohort_revenue) FROM k)
       UNION ALL SELECT 'running_total', (SELECT coalesce(sum({_cents('total_revenue')}), 0) FROM r),
              (SELECT coalesce(sum({_cents('last_cum')}), 0) FROM rl), (SELECT count(last_cum) FROM rl))
SELECT check_name, {_cents_to_double('e')} AS expected, {_cents_to_double('a')} AS actual, abs(e - a) <= g AS passed FROM t
"""

# ---------------------------------------------------------------- landing reports

_VALID_DATE = "regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL"
_LANDING_MONTH = "CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE)"

LATEST_FILE_VERSIONS_SQL = f"""
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM sale_rows GROUP BY source_file)
SELECT s.* FROM sale_rows s JOIN latest USING (source_file, landed_at)
QUALIFY row_number() OVER (PARTITION BY s.source_file, s.landed_at, s.line_no) = 1
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT source_file, landed_at, line_no, count(*) AS copies FROM sale_rows
GROUP BY {RAW_COLS}, source_file, line_no, landed_at HAVING count(*) >= 2
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS "rows", count(DISTINCT source_file) AS files,
       count(DISTINCT order_date) AS order_dates, count(DISTINCT customer_id) AS customers
FROM sale_rows WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

LATE_ROWS_SQL = f"""
WITH d AS (SELECT {_LANDING_MONTH} AS landing_month,
                  CAST(date_trunc('month', try_strptime(order_date, '%Y-%m-%d')) AS DATE) AS order_month,
                  source_file
           FROM sale_rows WHERE {_VALID_DATE})
SELECT landing_month, order_month, count(*) AS "rows", count(DISTINCT source_file) AS files
FROM d WHERE order_month < landing_month GROUP BY ALL
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT {_LANDING_MONTH} AS landing_month, {REASON_EXPR} AS quarantine_reason, count(*) AS "rows",
       count(DISTINCT source_file) AS files
FROM sale_rows WHERE ({REASON_EXPR}) IS NOT NULL GROUP BY ALL
"""

FILE_QUALITY_SCORECARD_SQL = f"""
WITH t AS (
  SELECT source_file, landed_at, ({REASON_EXPR}) IS NULL AS ok, {_VALID_DATE} AS valid_date,
         abs({_cents('revenue')} - {_round_div(f"CAST(quantity AS HUGEINT) * {_cents('unit_price')} * (100 - CAST(discount_pct AS HUGEINT))", "100")}) > 1 AS mismatch
  FROM sale_rows),
per AS (
  SELECT source_file AS object_key, landed_at, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS q,
         count(*) FILTER (WHERE ok) AS acc, count(*) FILTER (WHERE ok AND NOT coalesce(valid_date, false)) AS bad_dates,
         count(*) FILTER (WHERE ok AND mismatch) AS mm
  FROM t GROUP BY ALL),
copies AS (SELECT DISTINCT object_key, landed_at FROM landed_objects)
SELECT c.object_key, c.landed_at, coalesce(n, 0) AS "rows", coalesce(q, 0) AS quarantined,
       coalesce(acc, 0) AS accepted, coalesce(bad_dates, 0) AS invalid_dates, coalesce(mm, 0) AS mismatches
FROM copies c LEFT JOIN per USING (object_key, landed_at)
"""

FEED_FRESHNESS_SQL = """
WITH f AS (
  SELECT object_key, regexp_extract(object_key, 'sales_([0-9]{8})_([^/]+)\\.csv$', 2) AS feed,
         CAST(try_strptime(regexp_extract(object_key, 'sales_([0-9]{8})_([^/]+)\\.csv$', 1), '%Y%m%d') AS DATE) AS business_date,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM landed_objects GROUP BY ALL)
SELECT feed, count(*) AS files, max(last_landed) AS last_landed_at, max(business_date) AS last_business_date,
       CAST(max(CAST(timezone('UTC', first_landed) AS DATE) - business_date) AS INTEGER) AS max_delay_days
FROM f GROUP BY feed
"""

FILE_INVENTORY_SQL = """
SELECT object_key,
       TRY_CAST(nullif(regexp_extract(object_key, '(?:^|/)year=([0-9]+)(?:/|$)', 1), '') AS INTEGER) AS year,
       TRY_CAST(nullif(regexp_extract(object_key, '(?:^|/)month=([0-9]+)(?:/|$)', 1), '') AS INTEGER) AS month,
       arg_max(size_bytes, landed_at) AS size_bytes, max(landed_at) AS landed_at,
       count(DISTINCT landed_at) AS copies
FROM landed_objects GROUP BY object_key
"""

QUARANTINE_RECOVERED_SQL = f"""
WITH t AS (SELECT source_file, line_no, landed_at, {REASON_EXPR} AS reason FROM sale_rows),
latest AS (SELECT source_file, max(landed_at) AS latest FROM sale_rows GROUP BY source_file),
ok AS (SELECT DISTINCT t.source_file, t.line_no, latest AS recovered_at FROM t JOIN latest USING (source_file)
       WHERE t.landed_at = latest AND reason IS NULL),
before AS (SELECT t.source_file, t.line_no, arg_max(reason, t.landed_at) AS reason
           FROM t JOIN latest USING (source_file) WHERE t.landed_at < latest AND reason IS NOT NULL GROUP BY ALL)
SELECT source_file, line_no, reason, recovered_at FROM ok JOIN before USING (source_file, line_no)
"""

LAKE_DEDUPE_SQL = """
SELECT order_id, order_date, customer_id, product_name, category, region, quantity, unit_price, discount_pct,
       payment_mode, year, month, day, day_of_week, is_weekend, revenue_clean, revenue_mismatch,
       max(processed_at) AS processed_at, pipeline_version
FROM lake_rows GROUP BY ALL
"""

_OLD = "pipeline_version IS DISTINCT FROM 'v1.0'"

# Without the run stamp of rows cleaned anew.
REPROCESS_OLD_VERSIONS_SQL = f"""
SELECT order_id, order_date, customer_id, category, quantity, unit_price, discount_pct, payment_mode, revenue_mismatch,
       CASE WHEN {_OLD} THEN trim(product_name, ' ') ELSE product_name END AS product_name,
       CASE WHEN {_OLD} THEN {_REGION} ELSE region END AS region,
       CASE WHEN {_OLD} THEN CAST(year(order_date) AS INTEGER) ELSE year END AS year,
       CASE WHEN {_OLD} THEN CAST(month(order_date) AS INTEGER) ELSE month END AS month,
       CASE WHEN {_OLD} THEN CAST(day(order_date) AS INTEGER) ELSE day END AS day,
       CASE WHEN {_OLD} THEN dayname(order_date) ELSE day_of_week END AS day_of_week,
       CASE WHEN {_OLD} THEN isodow(order_date) > 5 ELSE is_weekend END AS is_weekend,
       CASE WHEN {_OLD} THEN {_cents_to_double(_round_div(f"quantity * {_cents('unit_price')} * (100 - discount_pct)", "100"))}
            ELSE revenue_clean END AS revenue_clean,
       'v1.0' AS pipeline_version
FROM lake_rows
"""

ANONYMISE_INACTIVE_CUSTOMERS_SQL = """
WITH last AS (SELECT lower(trim(customer_id, ' ')) AS person, max(order_date) AS seen FROM lake_rows GROUP BY ALL),
     gone AS (SELECT person FROM last WHERE seen < (SELECT max(order_date) - INTERVAL 24 MONTH FROM lake_rows))
SELECT * REPLACE (CASE WHEN lower(trim(customer_id, ' ')) IN (SELECT person FROM gone WHERE person IS NOT NULL)
                       THEN 'ANONYMOUS' ELSE customer_id END AS customer_id)
FROM lake_rows
"""

# ---------------------------------------------------------------- landed CSV text

_SPLIT = """list_transform(regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,]*)', 1),
             lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                   THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, ''))"""

_CSV_FIELDS = f"""
WITH l AS (
  SELECT object_key, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS txt
  FROM csv_lines),
f AS (SELECT object_key, line_no, txt, {_SPLIT} AS fields FROM l)
"""

_INT_OK = "regexp_full_match({0}, '-?[0-9]+')"
_DBL_OK = "regexp_full_match({0}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"

CSV_TYPED_SQL = _CSV_FIELDS + f"""
SELECT object_key, line_no, fields[1] AS order_id, fields[2] AS order_date, fields[3] AS customer_id,
       fields[4] AS product_name, fields[5] AS category, fields[6] AS region,
       CASE WHEN {_INT_OK.format('fields[7]')} THEN TRY_CAST(fields[7] AS INTEGER) END AS quantity,
       CASE WHEN {_DBL_OK.format('fields[8]')} THEN TRY_CAST(fields[8] AS DOUBLE) END AS unit_price,
       CASE WHEN {_INT_OK.format('fields[9]')} THEN TRY_CAST(fields[9] AS INTEGER) END AS discount_pct,
       CASE WHEN {_DBL_OK.format('fields[10]')} THEN TRY_CAST(fields[10] AS DOUBLE) END AS revenue,
       fields[11] AS payment_mode
FROM f WHERE line_no > 1 AND txt <> ''
"""

_HEADER = "['order_id', 'order_date', 'customer_id', 'product_name', 'category', 'region', " \
          "'quantity', 'unit_price', 'discount_pct', 'revenue', 'payment_mode']"

# Each file's columns, and the first type that fits all of a column's values.
INFER_CSV_SCHEMA_SQL = _CSV_FIELDS + f"""
, h AS (SELECT object_key, unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS column_name FROM f WHERE line_no = 1),
v AS (SELECT object_key, unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS value FROM f WHERE line_no > 1 AND txt <> ''),
t AS (SELECT object_key, position, count(*) AS n,
             bool_and({_INT_OK.format('value')} AND TRY_CAST(value AS INTEGER) IS NOT NULL) AS is_int,
             bool_and({_INT_OK.format('value')} AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS is_bigint,
             bool_and({_DBL_OK.format('value')} OR value = 'NaN') AS is_double,
             bool_and(regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL) AS is_date
      FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT object_key, CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double' WHEN is_date THEN 'date' ELSE 'string' END AS data_type,
       coalesce(n, 0) AS filled_rows
FROM h LEFT JOIN t USING (object_key, position)
"""

CSV_STRICT_SQL = _CSV_FIELDS + f"""
, d AS (
  SELECT object_key, line_no,
         CASE WHEN len(fields) <> 11 THEN 'field_count'
              WHEN (fields[7] IS NOT NULL AND NOT {_INT_OK.format('fields[7]')})
                OR (fields[7] IS NOT NULL AND TRY_CAST(fields[7] AS INTEGER) IS NULL)
                OR (fields[9] IS NOT NULL AND (NOT {_INT_OK.format('fields[9]')} OR TRY_CAST(fields[9] AS INTEGER) IS NULL))
                OR (fields[8] IS NOT NULL AND NOT {_DBL_OK.format('fields[8]')})
                OR (fields[10] IS NOT NULL AND NOT {_DBL_OK.format('fields[10]')}) THEN 'bad_value' END AS reason
  FROM f WHERE line_no > 1 AND txt <> ''),
h AS (SELECT object_key, bool_or(line_no = 1 AND coalesce(fields = {_HEADER}, false)) AS header_ok
      FROM f GROUP BY object_key),
b AS (SELECT object_key, min(line_no) AS first_bad, arg_min(reason, line_no) AS reason
      FROM d WHERE reason IS NOT NULL GROUP BY object_key)
SELECT h.object_key, header_ok AND b.first_bad IS NULL AS ok,
       CASE WHEN NOT header_ok THEN 'header' ELSE b.reason END AS reason,
       CAST(CASE WHEN header_ok THEN b.first_bad END AS INTEGER) AS first_bad_line
FROM h LEFT JOIN b USING (object_key)
"""

# ---------------------------------------------------------------- stored data read back

_LAKE_COLS = ("order_id, order_date, customer_id, product_name, category, region, quantity, unit_price, "
              "discount_pct, payment_mode, year, month, day, day_of_week, is_weekend, revenue_clean, "
              "revenue_mismatch, processed_at, pipeline_version")

LAKE_ROWS_SQL = f"SELECT {_LAKE_COLS} FROM lake_rows"
CATALOG_SQL_SQL = LAKE_ROWS_SQL
COMPACT_LAKE_SQL = LAKE_ROWS_SQL
TIMESTAMP_REWRITE_SQL = LAKE_ROWS_SQL
MONTH_SLICE_SQL = f"SELECT {_LAKE_COLS} FROM lake_rows WHERE year = 2024 AND month = 1"
QUARANTINE_ROUNDTRIP_SQL = QUARANTINE_ROWS_SQL

_LATEST = f"({LATEST_FILE_VERSIONS_SQL})"

LAND_RAW_SQL = f"""
SELECT nullif(order_id, '') AS order_id, nullif(order_date, '') AS order_date,
       nullif(customer_id, '') AS customer_id, nullif(product_name, '') AS product_name,
       nullif(category, '') AS category, nullif(region, '') AS region, quantity,
       CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price, discount_pct,
       CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue, nullif(payment_mode, '') AS payment_mode,
       'sales/year=' || strftime(timezone('UTC', landed_at), '%Y') || '/month=' || strftime(timezone('UTC', landed_at), '%m') AS landing_dir
FROM {_LATEST} v
"""

RUN_COUNTS_SQL = f"""
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE ({REASON_EXPR}) IS NOT NULL) AS quarantined_rows,
       count(*) FILTER (WHERE ({REASON_EXPR}) IS NULL) AS clean_rows,
       count(*) FILTER (WHERE ({REASON_EXPR}) IS NULL) AS written_rows
FROM sale_rows
"""

# The staging view over loaded rows (clean rows with a date), as the warehouse holds them.
_LOADED_LAKE = f"""(SELECT order_id, order_date, customer_id, product_name, category, region, quantity,
       unit_price, discount_pct, payment_mode, strftime(order_date, '%A') AS day_of_week,
       dayofweek(order_date) IN (0, 6) AS is_weekend,
       {_cents_to_double('rev_cents')} AS revenue_clean
FROM ({CLEAN_BASE_SQL}) c WHERE order_date IS NOT NULL)"""

MATERIALIZE_MARTS_SQL = f"""
WITH s AS ({lake_stg(_LOADED_LAKE)})
SELECT 'analytics_staging' AS schema_name, 'stg_sales' AS object_name, 'view' AS kind, (SELECT count(*) FROM s) AS "rows"
UNION ALL SELECT 'analytics_analytics', 'mart_sales_by_region', 'table', (SELECT count(*) FROM ({mart_sales_by_region_sql(lake_stg(_LOADED_LAKE))}))
UNION ALL SELECT 'analytics_analytics', 'mart_product_performance', 'table', (SELECT count(*) FROM ({mart_product_performance_sql(lake_stg(_LOADED_LAKE))}))
UNION ALL SELECT 'analytics_analytics', 'mart_customer_cohorts', 'table', (SELECT count(*) FROM ({mart_customer_cohorts_sql(lake_stg(_LOADED_LAKE))}))
"""


def _not_null_tests(source: str, stg: str) -> str:
    return f"""
WITH src AS (SELECT * FROM {source}),
     r AS ({mart_sales_by_region_sql(stg)}),
     p AS ({mart_product_performance_sql(stg)}),
     k AS ({mart_customer_cohorts_sql(stg)}),
     t AS (
       SELECT 'sales_raw' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM src
       UNION ALL SELECT 'sales_raw', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM src
       UNION ALL SELECT 'mart_sales_by_region', 'month', count(*) FILTER (WHERE month IS NULL) FROM r
       UNION ALL SELECT 'mart_sales_by_region', 'region', count(*) FILTER (WHERE region IS NULL) FROM r
       UNION ALL SELECT 'mart_sales_by_region', 'total_revenue', count(*) FILTER (WHERE total_revenue IS NULL) FROM r
       UNION ALL SELECT 'mart_product_performance', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM p
       UNION ALL SELECT 'mart_customer_cohorts', 'cohort_month', count(*) FILTER (WHERE cohort_month IS NULL) FROM k)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM t
"""


BUILD_MARTS_SQL = _not_null_tests("lake_rows", lake_stg("lake_rows"))

# The date-replacing load: target rows on dates outside the batch, plus the batch.
_VALID_REASON = REASON_EXPR.replace(
    "    END", f"      WHEN NOT coalesce({_VALID_DATE.replace('order_date', 'order_date')}, false) THEN 'invalid_order_date'\n    END")
_BATCH = f"""(SELECT order_id, order_date, customer_id, product_name, category, region, quantity, unit_price,
       discount_pct, payment_mode, strftime(order_date, '%A') AS day_of_week,
       dayofweek(order_date) IN (0, 6) AS is_weekend, {_cents_to_double('rev_cents')} AS revenue_clean
FROM ({clean_base(_LATEST)}) c WHERE order_date IS NOT NULL)"""
_LOADED_TARGET = f"""(SELECT order_id, order_date, customer_id, product_name, category, region, quantity, unit_price,
       discount_pct, payment_mode, day_of_week, is_weekend, revenue_clean FROM lake_rows
WHERE order_date IS NULL OR order_date NOT IN (SELECT order_date FROM {_BATCH} b)
UNION ALL SELECT * FROM {_BATCH} b2)"""

INCREMENTAL_REGION_MART_SQL = mart_sales_by_region_sql(lake_stg(_LOADED_TARGET))

RUN_BATCH_SQL = f"""
WITH tests AS ({_not_null_tests(_LOADED_TARGET, lake_stg(_LOADED_TARGET))})
SELECT (SELECT count(*) FROM {_LATEST} a) AS raw_rows,
       (SELECT count(*) FROM {_LATEST} a WHERE ({_VALID_REASON}) IS NOT NULL) AS quarantined_rows,
       (SELECT count(*) FROM {_LATEST} a WHERE ({_VALID_REASON}) IS NULL) AS loaded_rows,
       (SELECT count(*) FROM {_LOADED_TARGET} t) AS warehouse_rows,
       (SELECT count(*) FROM ({lake_stg(_LOADED_TARGET)}) s) AS staged_rows,
       CAST((SELECT count(*) FROM tests WHERE NOT passed) AS INTEGER) AS failed_checks,
       CASE WHEN (SELECT count(*) FROM tests WHERE NOT passed) = 0 THEN 'ok' ELSE 'failed' END AS status
"""

STREAMING_DAILY_SUMMARY_SQL = daily_sales_summary_sql(stg_base(clean_base(_LATEST, _VALID_REASON)))

STREAMING_QUARANTINE_MONITOR_SQL = f"""
SELECT timezone('UTC', date_trunc('day', timezone('UTC', landed_at))) AS window_start, count(*) AS "rows",
       count(*) FILTER (WHERE ({REASON_EXPR}) IS NOT NULL) AS quarantined, count(DISTINCT source_file) AS files
FROM sale_rows GROUP BY ALL
"""

# The ingested lake (run stamp aside): clean rows of every file's latest copy.
INGESTED_LAKE_SQL = f"""
SELECT order_id, order_date, customer_id, product_name, category, region, quantity, unit_price,
       discount_pct, payment_mode, year(order_date) AS year, month(order_date) AS month,
       day(order_date) AS day, strftime(order_date, '%A') AS day_of_week,
       dayofweek(order_date) IN (0, 6) AS is_weekend, {_cents_to_double('rev_cents')} AS revenue_clean,
       abs({_cents('revenue')} - rev_cents) > 1 AS revenue_mismatch, 'v1.0' AS pipeline_version, source_file
FROM ({clean_base(_LATEST, _VALID_REASON).replace("SELECT order_id,", "SELECT source_file, order_id,", 1)}) c
"""


def clean_lake_sql(latest: bool = False) -> str:
    """Clean rows of every landed row (or of the latest file copies), run stamp aside."""
    source = _LATEST if latest else "sale_rows"
    return f"""
SELECT order_id, order_date, customer_id, product_name, category, region, quantity, unit_price,
       discount_pct, payment_mode, year(order_date) AS year, month(order_date) AS month,
       day(order_date) AS day, strftime(order_date, '%A') AS day_of_week,
       dayofweek(order_date) IN (0, 6) AS is_weekend, {_cents_to_double('rev_cents')} AS revenue_clean,
       abs({_cents('revenue')} - rev_cents) > 1 AS revenue_mismatch, 'v1.0' AS pipeline_version
FROM ({clean_base(source)}) c
"""

# ---------------------------------------------------------------- added reports

REUPLOAD_DIFFS_SQL = f"""
WITH lines AS (SELECT * FROM sale_rows QUALIFY row_number() OVER (PARTITION BY source_file, landed_at, line_no) = 1),
copies AS (SELECT DISTINCT source_file, landed_at FROM lines),
pairs AS (SELECT source_file, landed_at, lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS previous_landed_at
          FROM copies QUALIFY previous_landed_at IS NOT NULL),
t AS (SELECT source_file, landed_at, line_no,
             (order_id, order_date, customer_id, product_name, category, region, quantity, unit_price,
              discount_pct, revenue, payment_mode) AS row_value,
             CASE WHEN ({REASON_EXPR}) IS NULL THEN
               {_round_div(f"CAST(quantity AS HUGEINT) * {_cents('unit_price')} * (100 - CAST(discount_pct AS HUGEINT))", "100")}
             END AS rc
      FROM lines),
n AS (SELECT t.source_file, t.landed_at, p.previous_landed_at, t.line_no, t.row_value AS new_row, t.rc AS new_rc
      FROM t JOIN pairs p USING (source_file, landed_at)),
o AS (SELECT t.source_file, p.landed_at, p.previous_landed_at, t.line_no, t.row_value AS old_row, t.rc AS old_rc
      FROM t JOIN pairs p ON t.source_file = p.source_file AND t.landed_at = p.previous_landed_at),
b AS (SELECT * FROM n FULL OUTER JOIN o USING (source_file, landed_at, previous_landed_at, line_no))
SELECT source_file, landed_at, previous_landed_at,
       count(*) FILTER (WHERE old_row IS NULL) AS lines_added,
       count(*) FILTER (WHERE new_row IS NULL) AS lines_removed,
       count(*) FILTER (WHERE new_row IS NOT NULL AND old_row IS NOT NULL AND new_row IS DISTINCT FROM old_row) AS lines_changed,
       {cents("sum(old_rc)")} AS revenue_before, {cents("sum(new_rc)")} AS revenue_after
FROM b GROUP BY ALL
"""

LATE_REVENUE_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, landing_month, rev_cents
  FROM ({clean_base(f"(SELECT *, {_LANDING_MONTH} AS landing_month FROM {_LATEST} v)").replace("SELECT order_id,", "SELECT landing_month, order_id,", 1)}) x
  WHERE order_date IS NOT NULL AND unit_price > 0 AND quantity > 0),
g AS (SELECT order_month, count(*) FILTER (WHERE landing_month <= order_month) AS rows_on_time,
             count(*) FILTER (WHERE landing_month > order_month) AS rows_late,
             coalesce(sum(rev_cents) FILTER (WHERE landing_month <= order_month), 0) AS on_c,
             coalesce(sum(rev_cents) FILTER (WHERE landing_month > order_month), 0) AS late_c
      FROM c GROUP BY order_month)
SELECT order_month, rows_on_time, rows_late, {cents("on_c")} AS revenue_on_time, {cents("late_c")} AS revenue_late,
       CASE WHEN on_c + late_c <> 0 THEN CAST(CAST(CAST({_round_div("late_c * 10000", "on_c + late_c")} AS HUGEINT) * 0.0001 AS VARCHAR) AS DOUBLE) END AS late_share
FROM g
"""

FEED_STALL_ALERTS_SQL = f"""
WITH f AS (SELECT regexp_extract(object_key, 'sales_([0-9]{{8}})_([^/]+)\\.csv$', 2) AS feed, object_key,
                  min(landed_at) AS first_at, max(landed_at) AS last_at
           FROM landed_objects GROUP BY ALL),
g AS (SELECT feed, count(*) AS files, epoch_us(min(first_at)) AS s, max(first_at) AS last_new_file_at,
             epoch_us(max(first_at)) AS l, max(last_at) AS feed_last FROM f GROUP BY feed),
h AS (SELECT *, epoch_us(max(feed_last) OVER ()) - l AS silence, l - s AS span, files - 1 AS gaps FROM g)
SELECT feed, files, last_new_file_at,
       CASE WHEN gaps > 0 THEN {_cents_to_double(_round_div("CAST(span AS HUGEINT) * 100", "CAST(gaps AS HUGEINT) * 3600000000"))} END AS mean_gap_hours,
       {_cents_to_double(_round_div("CAST(silence AS HUGEINT) * 100", "3600000000"))} AS silence_hours,
       gaps > 0 AND CAST(silence AS HUGEINT) * gaps > 3 * CAST(span AS HUGEINT) AS stalled
FROM h
"""

# The lake after a date-replacing load of the current landing (run stamp aside).
_NO_STAMP = ("order_id, order_date, customer_id, product_name, category, region, quantity, unit_price, "
             "discount_pct, payment_mode, year, month, day, day_of_week, is_weekend, revenue_clean, "
             "revenue_mismatch, pipeline_version")

REPLACE_DATES_SQL = f"""
WITH bd AS (SELECT * FROM ({clean_lake_sql(latest=True)}) b WHERE order_date IS NOT NULL)
SELECT {_NO_STAMP} FROM lake_rows
WHERE order_date IS NULL OR order_date NOT IN (SELECT order_date FROM bd)
UNION ALL SELECT {_NO_STAMP} FROM bd
"""

# The typed warehouse tables: rows that fit their columns, what is staged of them, and the rest.
_FITS = " AND ".join(f"coalesce(length({column}) <= {width}, true)" for column, width in _WIDTHS)

LOAD_WAREHOUSE_SQL = f"""
WITH s AS ({lake_stg(f"(SELECT * FROM lake_rows WHERE {_FITS})")})
SELECT 'staging.sales_raw' AS table_name, count(*) AS "rows", {cents(f"sum({_cents('revenue_clean')})")} AS revenue FROM lake_rows WHERE {_FITS}
UNION ALL SELECT 'staging.sales_rejected', count(*), {cents(f"sum({_cents('revenue_clean')})")} FROM lake_rows WHERE NOT ({_FITS})
UNION ALL SELECT 'analytics.fact_sales', count(*), {cents("sum(rev_cents)")} FROM s
UNION ALL SELECT 'analytics.daily_sales_summary', (SELECT count(*) FROM (SELECT DISTINCT order_date, region, category FROM s)), {cents("sum(rev_cents)")} FROM s
"""
