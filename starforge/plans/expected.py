"""Independent SQL statements of what the jobs return, for cross-checking on another engine.

Each constant is one self-contained query over the staged tables, registered as views
under their own names (raw_customer, raw_transaction, raw_transaction_next, ...). They
state the rules directly, with window functions and plain joins, and are written for
DuckDB; the tests compare them with the Spark jobs. Expression helpers below keep the
conversion rules in one place.
"""

from __future__ import annotations

_DATE_RE = r"(?s)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( .*)?"
_PRICE_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_INT_RE = r"[+-]?[0-9]+"
_TRUE = "('t','tr','tru','true','y','ye','yes','on','1')"
_FALSE = "('f','fa','fal','fals','false','n','no','of','off','0')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '')"


def _date(x: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DATE_RE}') THEN try_cast("
        f"regexp_extract({t}, '^([0-9]{{4}})', 1) || '-' || "
        f"lpad(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), 2, '0') AS DATE) END)"
    )


def _date_ok(x: str) -> str:
    return f"({_blank(x)} OR {_date(x)} IS NOT NULL)"


def _flag(x: str) -> str:
    t = f"lower(trim({x}))"
    return f"(CASE WHEN {t} IN {_TRUE} THEN true WHEN {t} IN {_FALSE} THEN false END)"


def _flag_ok(x: str) -> str:
    return f"({_blank(x)} OR {_flag(x)} IS NOT NULL)"


def _price(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{_PRICE_RE}') THEN try_cast(trim({x}) AS DOUBLE) END)"


def _price_ok(x: str) -> str:
    return f"({_blank(x)} OR {_price(x)} IS NOT NULL)"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{_INT_RE}') THEN try_cast(trim({x}) AS INTEGER) END)"


def _int_ok(x: str) -> str:
    return f"({x} IS NULL OR {_int(x)} IS NOT NULL)"


def _nl(cols: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c} NULLS LAST" for c in cols)


_CUSTOMER = ["customer_id", "first_name", "last_name", "gender", "dob", "job_title", "job_industry_category",
             "wealth_segment", "deceased_indicator", "owns_car", "address", "postcode", "state", "country",
             "property_valuation"]
_TRANSACTION = ["transaction_id", "product_id", "customer_id", "transaction_date", "online_order", "order_status",
                "brand", "product_line", "product_class", "product_size", "list_price", "standard_cost"]
_PRODUCT = ["product_id", "brand", "product_line", "product_class", "product_size"]
_ATTRS = ["brand", "product_line", "product_class", "product_size"]
_LOADABLE = (f"{_date_ok('transaction_date')} AND {_flag_ok('online_order')} AND {_price_ok('list_price')} "
             f"AND {_price_ok('standard_cost')} AND NOT {_blank('transaction_date')} AND NOT {_blank('list_price')}")


def _customer_dim_ctes(stub: str | None = "5034") -> str:
    """CTEs ``survivors`` and ``t_customer``."""
    others = [c for c in _CUSTOMER if c not in ("customer_id", "first_name", "last_name", "dob")]
    typed = ", ".join(
        f"{_date('dob')} AS dob" if c == "dob" else f"{_int(c)} AS property_valuation" if c == "property_valuation"
        else c for c in _CUSTOMER[1:])
    nulls = ", ".join(
        "CAST(NULL AS DATE)" if c == "dob" else "CAST(NULL AS INTEGER)" if c == "property_valuation"
        else "CAST(NULL AS VARCHAR)" for c in _CUSTOMER[1:])
    stub_part = (f" UNION ALL SELECT CAST((SELECT count(*) FROM survivors) + 1 AS BIGINT), '{stub}', {nulls}"
                 if stub else "")
    return f"""
    ok AS (SELECT * FROM raw_customer WHERE {_date_ok('dob')} AND {_int_ok('property_valuation')}),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY first_name, last_name, dob
                                            ORDER BY customer_id NULLS LAST, {_nl(others)}) AS rn FROM ok),
    survivors AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
    numbered AS (SELECT row_number() OVER (ORDER BY {_nl(_CUSTOMER)}) AS sk, * FROM survivors),
    t_customer AS (SELECT CAST(sk AS BIGINT) AS customer_id, customer_id AS customer_id_old, {typed}
                   FROM numbered{stub_part})"""


_PRODUCT_DIM_CTE = f"""
    t_product AS (SELECT CAST(row_number() OVER (ORDER BY {_nl(_PRODUCT)}) AS BIGINT) AS product_id,
                         product_id AS product_id_old, {', '.join(_ATTRS)}
                  FROM (SELECT DISTINCT {', '.join(_PRODUCT)} FROM raw_transaction))"""

_PRODUCT_MATCH = " AND ".join(
    [f"r.product_id IS NOT DISTINCT FROM p.product_id_old"] + [f"r.{c} IS NOT DISTINCT FROM p.{c}" for c in _ATTRS])

_FACT_COLS = ["transaction_id_old", "product_id", "customer_id", "transaction_date", "online_order", "order_status",
              "list_price", "standard_cost"]

_FACT_CTE = f"""
    sales AS (SELECT r.transaction_id AS transaction_id_old, p.product_id, c.customer_id,
                     {_date('r.transaction_date')} AS transaction_date, {_flag('r.online_order')} AS online_order,
                     r.order_status, {_price('r.list_price')} AS list_price,
                     {_price('r.standard_cost')} AS standard_cost
              FROM raw_transaction r JOIN t_product p ON {_PRODUCT_MATCH}
                   JOIN t_customer c ON r.customer_id = c.customer_id_old
              WHERE {_LOADABLE}),
    t_transaction AS (SELECT CAST(row_number() OVER (ORDER BY {_nl(_FACT_COLS)}) AS BIGINT) AS transaction_id, *
                      FROM sales)"""

_STAR_CTES = f"WITH {_customer_dim_ctes()},{_PRODUCT_DIM_CTE},{_FACT_CTE}"

CUSTOMER_DIMENSION = f"WITH {_customer_dim_ctes()} SELECT * FROM t_customer"

PRODUCT_DIMENSION = f"WITH {_PRODUCT_DIM_CTE} SELECT * FROM t_product"

TRANSACTION_FACT = f"{_STAR_CTES} SELECT * FROM t_transaction"

DENORMALISED_SALES = f"""{_STAR_CTES}
SELECT t.transaction_id, t.transaction_id_old, p.product_id_old, c.customer_id_old, p.brand, p.product_line,
       p.product_class, p.product_size, t.transaction_date, t.online_order, t.order_status, t.list_price,
       t.standard_cost, c.first_name, c.last_name, c.wealth_segment
FROM t_transaction t JOIN t_product p ON t.product_id = p.product_id JOIN t_customer c ON t.customer_id = c.customer_id"""

DENSE_TRANSACTION_NUMBERS = """
SELECT transaction_id, CAST(row_number() OVER (ORDER BY transaction_id) AS BIGINT) AS seq
FROM (SELECT DISTINCT transaction_id FROM raw_transaction WHERE transaction_id IS NOT NULL)"""

PRODUCT_KEYS_PER_SALE = f"""WITH {_PRODUCT_DIM_CTE}
SELECT r.transaction_id, p.product_id FROM raw_transaction r JOIN t_product p ON {_PRODUCT_MATCH}"""

CUSTOMER_KEYS_PER_SALE = f"""WITH {_customer_dim_ctes()}
SELECT r.transaction_id, c.customer_id_old, c.customer_id
FROM raw_transaction r JOIN t_customer c ON r.customer_id = c.customer_id_old"""

ORPHAN_SALES = f"""WITH {_customer_dim_ctes()}
SELECT r.transaction_id, r.customer_id FROM raw_transaction r
WHERE r.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM t_customer c WHERE c.customer_id_old = r.customer_id)"""

_REASON = f"""CASE WHEN r.customer_id IS NULL THEN 'null_customer'
     WHEN NOT EXISTS (SELECT 1 FROM t_customer c WHERE c.customer_id_old = r.customer_id) THEN 'unknown_customer'
     WHEN NOT {_date_ok('r.transaction_date')} THEN 'bad_date'
     WHEN {_blank('r.transaction_date')} THEN 'missing_date'
     WHEN NOT {_flag_ok('r.online_order')} THEN 'bad_flag'
     WHEN NOT {_price_ok('r.list_price')} THEN 'bad_list_price'
     WHEN {_blank('r.list_price')} THEN 'missing_list_price'
     WHEN NOT {_price_ok('r.standard_cost')} THEN 'bad_standard_cost' END"""

UNLOADED_SALES = f"""WITH {_customer_dim_ctes()}
SELECT * FROM (SELECT r.*, {_REASON} AS reason FROM raw_transaction r) WHERE reason IS NOT NULL"""

CUSTOMER_COUNTS = f"""WITH {_customer_dim_ctes()}
SELECT (SELECT count(*) FROM (SELECT DISTINCT first_name, last_name, dob FROM raw_customer)) AS raw_count,
       (SELECT count(*) FROM t_customer) AS t_customer_count"""

TRANSACTION_COUNTS = f"""{_STAR_CTES}
SELECT (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM raw_transaction)) AS raw_count,
       (SELECT count(*) FROM t_transaction) AS t_transaction_count"""

DAILY_TOTALS = f"""{_STAR_CTES},
raw AS (SELECT d AS transaction_date, count(*) AS raw_rows, sum(p) AS raw_amount
        FROM (SELECT {_date('transaction_date')} AS d, {_price('list_price')} AS p FROM raw_transaction)
        WHERE d IS NOT NULL AND p IS NOT NULL GROUP BY d),
loaded AS (SELECT transaction_date, count(*) AS loaded_rows, sum(list_price) AS loaded_amount
           FROM t_transaction GROUP BY transaction_date)
SELECT coalesce(raw.transaction_date, loaded.transaction_date) AS transaction_date,
       CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows, coalesce(raw_amount, 0.0) AS raw_amount,
       CAST(coalesce(loaded_rows, 0) AS BIGINT) AS loaded_rows, coalesce(loaded_amount, 0.0) AS loaded_amount
FROM raw FULL OUTER JOIN loaded ON raw.transaction_date = loaded.transaction_date"""

_TCOLS = ", ".join(_TRANSACTION)
NEXT_ROWS_NOT_IN_FIRST_SHEET = f"""
SELECT {_TCOLS} FROM raw_transaction_next EXCEPT SELECT {_TCOLS} FROM raw_transaction"""

REPEATED_TRANSACTION_IDS = f"""
SELECT transaction_id, count(*) AS occurrences, count(DISTINCT ({_TCOLS})) AS distinct_rows
FROM raw_transaction GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1"""

_CCOLS = ", ".join(_CUSTOMER)
REPEATED_CUSTOMER_IDS = f"""
SELECT customer_id, count(*) AS occurrences, count(DISTINCT ({_CCOLS})) AS distinct_rows
FROM raw_customer GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1"""

UNKNOWN_CUSTOMER_REFERENCES = """
SELECT customer_id, count(*) AS transactions FROM raw_transaction r
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customer c WHERE c.customer_id = r.customer_id)
GROUP BY customer_id"""

MISSING_REQUIRED_VALUES = f"""
SELECT 'product_id' AS column_name, CAST(count_if(product_id IS NULL) AS BIGINT) AS missing FROM raw_transaction
UNION ALL SELECT 'transaction_date', CAST(count_if({_blank('transaction_date')}) AS BIGINT) FROM raw_transaction
UNION ALL SELECT 'order_status', CAST(count_if(order_status IS NULL) AS BIGINT) FROM raw_transaction
UNION ALL SELECT 'list_price', CAST(count_if({_blank('list_price')}) AS BIGINT) FROM raw_transaction"""

PERSON_KEY_CONFLICTS = """
SELECT first_name, last_name, dob, count(*) AS row_count, count(DISTINCT ROW(customer_id)) AS customer_ids
FROM raw_customer GROUP BY first_name, last_name, dob HAVING count(DISTINCT ROW(customer_id)) > 1"""

ADDRESS_KEY_CONFLICTS = """
SELECT address, postcode, state, country, count(*) AS row_count, count(DISTINCT ROW(customer_id)) AS customer_ids
FROM raw_customer GROUP BY address, postcode, state, country HAVING count(DISTINCT ROW(customer_id)) > 1"""

PRODUCT_ID_DEPENDENCY = """
SELECT product_id, count(DISTINCT ROW(brand, product_line, product_class, product_size)) AS tuples,
       count(*) AS row_count
FROM raw_transaction GROUP BY product_id
HAVING count(DISTINCT ROW(brand, product_line, product_class, product_size)) > 1"""

INVALID_DATE_TEXTS = f"""
SELECT column_name, value, count(*) AS row_count FROM (
  SELECT 'dob' AS column_name, dob AS value FROM raw_customer
  UNION ALL SELECT 'transaction_date', transaction_date FROM raw_transaction)
WHERE NOT {_date_ok('value')} GROUP BY column_name, value"""

PARSED_DATE_TEXTS = f"""
SELECT column_name, value AS raw_value, {_date('value')} AS parsed, strftime({_date('value')}, '%Y-%m-%d') AS canonical,
       {_date_ok('value')} AS valid
FROM (SELECT DISTINCT column_name, value FROM (
  SELECT 'dob' AS column_name, dob AS value FROM raw_customer
  UNION ALL SELECT 'transaction_date', transaction_date FROM raw_transaction))"""

FLAG_SPELLINGS = f"""
SELECT raw_value, {_flag('raw_value')} AS value, {_flag_ok('raw_value')} AS valid FROM (
  SELECT online_order AS raw_value FROM raw_transaction UNION SELECT online_order FROM raw_transaction_next)"""

PRICE_TEXTS = f"""
SELECT raw_value, {_price('raw_value')} AS value, {_price_ok('raw_value')} AS valid FROM (
  SELECT list_price AS raw_value FROM raw_transaction UNION SELECT standard_cost FROM raw_transaction
  UNION SELECT list_price FROM raw_transaction_next UNION SELECT standard_cost FROM raw_transaction_next)"""

CANONICAL_DECIMAL_TEXTS = f"""
SELECT raw_value,
       (CASE WHEN starts_with(trim(raw_value), '-') THEN '-' ELSE '' END)
       || coalesce(nullif(ltrim(regexp_extract(trim(raw_value), '^[+-]?([0-9]*)', 1), '0'), ''), '0')
       || (CASE WHEN regexp_extract(trim(raw_value), '\\.([0-9]*)$', 1) <> ''
                THEN '.' || regexp_extract(trim(raw_value), '\\.([0-9]*)$', 1) ELSE '' END) AS canonical
FROM (SELECT list_price AS raw_value FROM raw_transaction UNION SELECT standard_cost FROM raw_transaction)
WHERE regexp_full_match(trim(raw_value), '{_PRICE_RE}')"""

MONTHLY_BRAND_SALES = f"""{_STAR_CTES},
star AS (SELECT t.*, p.brand FROM t_transaction t JOIN t_product p ON t.product_id = p.product_id)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, brand,
       CAST(count(*) AS BIGINT) AS sales,
       CAST(count_if(lower(trim(order_status)) = 'cancelled') AS BIGINT) AS cancelled,
       coalesce(sum(list_price) FILTER (WHERE lower(trim(order_status)) IS DISTINCT FROM 'cancelled'), 0.0)
         AS revenue,
       coalesce(sum(list_price - standard_cost) FILTER (WHERE lower(trim(order_status)) IS DISTINCT FROM 'cancelled'
                                                       AND standard_cost IS NOT NULL), 0.0) AS margin
FROM star GROUP BY ALL"""

CUSTOMER_RETENTION = f"""{_STAR_CTES},
live AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS bought, list_price
         FROM t_transaction WHERE lower(trim(order_status)) IS DISTINCT FROM 'cancelled'),
joined AS (SELECT customer_id, min(bought) AS cohort_month FROM live GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, bought) AS INTEGER) AS months_later, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(list_price) AS revenue
FROM live JOIN joined USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, bought, cohort_size"""

CUSTOMER_VALUE = f"""{_STAR_CTES}
SELECT c.customer_id, c.customer_id_old, CAST(count(*) AS BIGINT) AS sales,
       coalesce(sum(t.list_price) FILTER (WHERE lower(trim(t.order_status)) IS DISTINCT FROM 'cancelled'), 0.0)
         AS revenue,
       min(t.transaction_date) AS first_date, max(t.transaction_date) AS last_date
FROM t_transaction t JOIN t_customer c ON t.customer_id = c.customer_id GROUP BY c.customer_id, c.customer_id_old"""

TOP_CUSTOMERS = f"""{_STAR_CTES},
rev AS (SELECT c.customer_id, c.customer_id_old, sum(t.list_price) AS revenue, CAST(count(*) AS BIGINT) AS sales
        FROM t_transaction t JOIN t_customer c ON t.customer_id = c.customer_id
        GROUP BY c.customer_id, c.customer_id_old)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id_old NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, customer_id_old, revenue, sales
FROM rev QUALIFY rank <= 10"""

ONLINE_SHARE = f"""{_STAR_CTES}
SELECT c.wealth_segment, CAST(count(*) AS BIGINT) AS sales, CAST(count(t.online_order) AS BIGINT) AS flagged,
       CAST(count_if(t.online_order) AS BIGINT) AS online,
       CASE WHEN count(t.online_order) > 0 THEN count_if(t.online_order) / count(t.online_order) END AS online_share
FROM t_transaction t JOIN t_customer c ON t.customer_id = c.customer_id GROUP BY c.wealth_segment"""

PRODUCT_MARGIN = f"""{_STAR_CTES}
SELECT p.product_id, p.product_id_old, CAST(count(*) AS BIGINT) AS sales, avg(t.list_price) AS avg_list_price,
       avg(t.list_price - t.standard_cost) AS avg_margin
FROM t_transaction t JOIN t_product p ON t.product_id = p.product_id GROUP BY p.product_id, p.product_id_old"""

INFERRED_CUSTOMERS = f"""WITH {_customer_dim_ctes(stub=None)},
fresh AS (SELECT DISTINCT customer_id AS id FROM raw_transaction r WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM t_customer c WHERE c.customer_id_old = r.customer_id))
SELECT * FROM t_customer
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_id), 0) FROM t_customer) + row_number() OVER (ORDER BY id) AS BIGINT),
       id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM fresh"""


def _dtext(x: str) -> str:
    """Shortest round-trip text of a double, without a trailing '.0'."""
    return f"regexp_replace(CAST({x} AS VARCHAR), '\\.0$', '')"


CONVERTED_SALES = f"""
SELECT transaction_id, product_id, customer_id, {_date('transaction_date')} AS transaction_date,
       {_flag('online_order')} AS online_order, order_status, brand, product_line, product_class, product_size,
       {_price('list_price')} AS list_price, {_price('standard_cost')} AS standard_cost,
       CASE WHEN NOT {_date_ok('transaction_date')} THEN 'transaction_date'
            WHEN NOT {_flag_ok('online_order')} THEN 'online_order'
            WHEN NOT {_price_ok('list_price')} THEN 'list_price'
            WHEN NOT {_price_ok('standard_cost')} THEN 'standard_cost' END AS error
FROM raw_transaction"""

CONVERTED_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, gender, {_date('dob')} AS dob, job_title, job_industry_category,
       wealth_segment, deceased_indicator, owns_car, address, postcode, state, country,
       {_int('property_valuation')} AS property_valuation,
       CASE WHEN NOT {_date_ok('dob')} THEN 'dob'
            WHEN NOT {_int_ok('property_valuation')} THEN 'property_valuation' END AS error
FROM raw_customer"""

# Declared target widths and the sheet column each is loaded from.
_WIDTHS = [
    ("t_customer", "customer_id_old", 10, "raw_customer", "customer_id"),
    ("t_customer", "first_name", 50, "raw_customer", "first_name"),
    ("t_customer", "last_name", 50, "raw_customer", "last_name"),
    ("t_customer", "gender", 10, "raw_customer", "gender"),
    ("t_customer", "job_title", 100, "raw_customer", "job_title"),
    ("t_customer", "job_industry_category", 50, "raw_customer", "job_industry_category"),
    ("t_customer", "wealth_segment", 50, "raw_customer", "wealth_segment"),
    ("t_customer", "deceased_indicator", 1, "raw_customer", "deceased_indicator"),
    ("t_customer", "owns_car", 3, "raw_customer", "owns_car"),
    ("t_customer", "address", 100, "raw_customer", "address"),
    ("t_customer", "postcode", 4, "raw_customer", "postcode"),
    ("t_customer", "state", 50, "raw_customer", "state"),
    ("t_customer", "country", 20, "raw_customer", "country"),
    ("t_product", "product_id_old", 10, "raw_transaction", "product_id"),
    ("t_product", "brand", 100, "raw_transaction", "brand"),
    ("t_product", "product_line", 100, "raw_transaction", "product_line"),
    ("t_product", "product_class", 100, "raw_transaction", "product_class"),
    ("t_product", "product_size", 50, "raw_transaction", "product_size"),
    ("t_transaction", "transaction_id_old", 10, "raw_transaction", "transaction_id"),
    ("t_transaction", "order_status", 50, "raw_transaction", "order_status"),
]

LENGTH_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({w} AS INTEGER) AS width, "
    f"CAST(count_if(length(rtrim({src})) > {w}) AS BIGINT) AS violations FROM {sheet}"
    for t, c, w, sheet, src in _WIDTHS)

COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(value IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(value, '\\s*')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM (FROM {t} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(cols)}))) GROUP BY column_name"""
    for t, cols in (("raw_customer", _CUSTOMER), ("raw_transaction", _TRANSACTION)))

_CUSTOMER_TEXT = ", ".join(_CUSTOMER[1:])

CUSTOMER_TEXT_CHECK = f"""WITH {_customer_dim_ctes()}
SELECT customer_id_old AS customer_id, {_CUSTOMER_TEXT.replace('property_valuation', 'CAST(property_valuation AS VARCHAR) AS property_valuation')}
FROM t_customer
EXCEPT
SELECT customer_id, {_CUSTOMER_TEXT.replace('dob', _date('dob') + ' AS dob')}
FROM raw_customer WHERE {_date_ok('dob')}"""

CUSTOMERS_TWO_WAY = f"""WITH {_customer_dim_ctes()},
src AS (SELECT customer_id, {_CUSTOMER_TEXT.replace('dob', _date('dob') + ' AS dob').replace(
    'property_valuation', _int('property_valuation') + ' AS property_valuation')} FROM raw_customer),
tgt AS (SELECT customer_id_old AS customer_id, {_CUSTOMER_TEXT} FROM t_customer)
SELECT 'source_only' AS side, * FROM (SELECT * FROM src EXCEPT SELECT * FROM tgt)
UNION ALL
SELECT 'target_only' AS side, * FROM (SELECT * FROM tgt EXCEPT SELECT * FROM src)"""

_STAR_SOURCE = """SELECT t.transaction_id_old AS transaction_id, c.customer_id_old AS customer_id,
       p.product_id_old AS product_id, p.brand, p.product_line, p.product_class, p.product_size,
       t.transaction_date, t.online_order, t.order_status, t.list_price, t.standard_cost
FROM t_transaction t JOIN t_product p ON t.product_id = p.product_id JOIN t_customer c ON t.customer_id = c.customer_id"""

TRANSACTIONS_TWO_WAY = f"""{_STAR_CTES},
src AS (SELECT transaction_id, customer_id, product_id, brand, product_line, product_class, product_size,
               {_date('transaction_date')} AS transaction_date, {_flag('online_order')} AS online_order,
               order_status, {_price('list_price')} AS list_price, {_price('standard_cost')} AS standard_cost
        FROM raw_transaction),
tgt AS ({_STAR_SOURCE})
SELECT 'source_only' AS side, * FROM (SELECT * FROM src EXCEPT SELECT * FROM tgt)
UNION ALL
SELECT 'target_only' AS side, * FROM (SELECT * FROM tgt EXCEPT SELECT * FROM src)"""

_CANON = """(CASE WHEN {x} IS NULL OR NOT regexp_full_match(trim({x}), '{re}') THEN NULL ELSE
       (CASE WHEN starts_with(trim({x}), '-') THEN '-' ELSE '' END)
       || coalesce(nullif(ltrim(regexp_extract(trim({x}), '^[+-]?([0-9]*)', 1), '0'), ''), '0')
       || (CASE WHEN regexp_extract(trim({x}), '\\.([0-9]*)$', 1) <> ''
                THEN '.' || regexp_extract(trim({x}), '\\.([0-9]*)$', 1) ELSE '' END) END)"""

TEXT_FORM_SALES_CHECK = f"""{_STAR_CTES},
loaded AS (SELECT transaction_id, customer_id, product_id, strftime(transaction_date, '%Y-%m-%d') AS transaction_date,
                  CAST(online_order AS VARCHAR) AS online_order, order_status,
                  {_dtext('list_price')} AS list_price, {_dtext('standard_cost')} AS standard_cost
           FROM ({_STAR_SOURCE})),
raw AS (SELECT transaction_id, customer_id, product_id, strftime({_date('transaction_date')}, '%Y-%m-%d'),
               lower(nullif(online_order, '')), order_status,
               {_CANON.format(x="nullif(list_price, '')", re=_PRICE_RE)},
               {_CANON.format(x="nullif(standard_cost, '')", re=_PRICE_RE)}
        FROM raw_transaction
        WHERE {_date_ok('transaction_date')} AND {_price_ok('list_price')} AND {_price_ok('standard_cost')})
SELECT * FROM loaded EXCEPT SELECT * FROM raw"""

SHORTEST_PRICE_TEXT = f"""
SELECT value, {_dtext('value')} AS text FROM (
  SELECT DISTINCT {_price('v')} AS value FROM (
    SELECT list_price AS v FROM raw_transaction UNION ALL SELECT standard_cost FROM raw_transaction))
WHERE value IS NOT NULL"""

HEAVY_HITTERS = """
SELECT customer_id, count(*) AS row_count FROM raw_transaction GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_transaction)"""

DUPLICATE_FILES = """
SELECT f.file_id, f.file_name, min(g.file_id) AS same_as
FROM source_files f JOIN source_files g ON f.content = g.content AND g.file_id < f.file_id
GROUP BY f.file_id, f.file_name"""

LATEST_VERSIONS = f"""
WITH cands AS (SELECT {_TCOLS}, CAST(NULL AS TIMESTAMPTZ) AS extracted_at FROM raw_transaction
               UNION ALL SELECT {_TCOLS}, extracted_at FROM raw_transaction_next)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY extracted_at DESC NULLS LAST, {_nl(_TRANSACTION[1:])}) AS rn
  FROM cands WHERE transaction_id IS NOT NULL) WHERE rn = 1"""

SALES_PER_MONTH = f"""{_STAR_CTES}
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS row_count FROM t_transaction GROUP BY 1"""

STRICT_LOAD_VIOLATIONS = f"""WITH {_customer_dim_ctes()},{_PRODUCT_DIM_CTE},
cand AS (SELECT r.* FROM raw_transaction r JOIN t_product p ON {_PRODUCT_MATCH}
         JOIN t_customer c ON r.customer_id = c.customer_id_old),
v AS (
  SELECT 'conversion' AS rule, 'transaction_date' AS column_name, count_if(NOT {_date_ok('transaction_date')}) AS n FROM cand
  UNION ALL SELECT 'conversion', 'online_order', count_if(NOT {_flag_ok('online_order')}) FROM cand
  UNION ALL SELECT 'conversion', 'list_price', count_if(NOT {_price_ok('list_price')}) FROM cand
  UNION ALL SELECT 'conversion', 'standard_cost', count_if(NOT {_price_ok('standard_cost')}) FROM cand
  UNION ALL SELECT 'not_null', 'transaction_date', count_if({_blank('transaction_date')}) FROM cand
  UNION ALL SELECT 'not_null', 'order_status', count_if(order_status IS NULL) FROM cand
  UNION ALL SELECT 'not_null', 'list_price', count_if({_blank('list_price')}) FROM cand
  UNION ALL SELECT 'length', 'transaction_id_old', count_if(length(rtrim(transaction_id)) > 10) FROM cand
  UNION ALL SELECT 'length', 'order_status', count_if(length(rtrim(order_status)) > 50) FROM cand)
SELECT rule, column_name, CAST(n AS BIGINT) AS violations FROM v WHERE n > 0"""

LOAD_REPORT = f"""{_STAR_CTES}
SELECT 't_customer' AS table_name, (SELECT count(*) FROM t_customer) AS rows_loaded,
       (SELECT count(*) FROM raw_customer) AS source_rows,
       (SELECT count(*) FROM (SELECT DISTINCT first_name, last_name, dob FROM raw_customer)) AS source_distinct,
       (SELECT count(*) FROM raw_customer WHERE NOT ({_date_ok('dob')} AND {_int_ok('property_valuation')}))
         AS rows_quarantined
UNION ALL
SELECT 't_product', (SELECT count(*) FROM t_product), (SELECT count(*) FROM raw_transaction),
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_PRODUCT)} FROM raw_transaction)), 0
UNION ALL
SELECT 't_transaction', (SELECT count(*) FROM t_transaction), (SELECT count(*) FROM raw_transaction),
       (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM raw_transaction)),
       (SELECT count(*) FROM (SELECT r.*, {_REASON} AS reason FROM raw_transaction r) WHERE reason IS NOT NULL)"""

PRODUCT_KEY_DRIFT = f"""
WITH before AS (SELECT DISTINCT {', '.join(_PRODUCT)} FROM raw_transaction),
fresh AS (SELECT DISTINCT {', '.join(_PRODUCT)} FROM raw_transaction_next
          EXCEPT SELECT {', '.join(_PRODUCT)} FROM before)
SELECT f.product_id, b.tuples_before, f.new_tuples
FROM (SELECT product_id, count(*) AS new_tuples FROM fresh GROUP BY product_id) f
JOIN (SELECT product_id, count(*) AS tuples_before FROM before GROUP BY product_id) b
  ON f.product_id IS NOT DISTINCT FROM b.product_id"""

_ATTRS14 = _CUSTOMER[1:]
_CHANGED = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in _ATTRS14)

CUSTOMER_HISTORY = f"""
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_nl(_ATTRS14)}) AS rn
    FROM raw_customer WHERE customer_id IS NOT NULL) WHERE rn = 1),
cands AS (SELECT {_CCOLS}, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM first
          UNION ALL
          SELECT {_CCOLS}, extracted_at FROM raw_customer_next WHERE customer_id IS NOT NULL),
flagged AS (SELECT *, (row_number() OVER w = 1 OR {_CHANGED}) AS starts
            FROM cands WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, {_nl(_ATTRS14)})),
versions AS (SELECT * FROM flagged WHERE starts)
SELECT customer_id,
       CAST(row_number() OVER v AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current, {', '.join(_ATTRS14)}
FROM versions WINDOW v AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, {_nl(_ATTRS14)})"""

_TOTHERS = _TRANSACTION[1:]

CHANGE_LOG = f"""
WITH cands AS (SELECT * FROM (
                 SELECT {_TCOLS}, CAST(NULL AS TIMESTAMPTZ) AS extracted_at FROM raw_transaction
                 UNION ALL SELECT {_TCOLS}, extracted_at FROM raw_transaction_next) WHERE transaction_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY transaction_id, extracted_at
                                          ORDER BY {', '.join(f'{c} NULLS LAST' for c in _TOTHERS)}) = 1),
ordered AS (SELECT *, row_number() OVER w AS n, {', '.join(f'lag({c}) OVER w AS prev_{c}' for c in _TOTHERS)}
            FROM cands WINDOW w AS (PARTITION BY transaction_id ORDER BY extracted_at NULLS FIRST))
""" + "\nUNION ALL\n".join(
    f"SELECT transaction_id, extracted_at, '{c}' AS column_name, prev_{c} AS old_value, {c} AS new_value "
    f"FROM ordered WHERE n > 1 AND prev_{c} IS DISTINCT FROM {c}" for c in _TOTHERS)

_COMPLETE = " AND ".join(f"regexp_matches({c}, '\\S')" for c in _ATTRS)
SALES_OF_MERGED_PRODUCTS = f"""{_STAR_CTES},
kept AS (SELECT product_id, product_id_old,
                CASE WHEN {_COMPLETE} THEN min(product_id) OVER (PARTITION BY {', '.join(_ATTRS)}) ELSE product_id END AS kept_id
         FROM t_product)
SELECT t.* REPLACE (k.kept_id AS product_id), k.product_id_old FROM t_transaction t JOIN kept k ON t.product_id = k.product_id"""

_LAST_KEY = "(SELECT coalesce(max(transaction_id), 0) FROM t_transaction)"
SALES_OF_REMOVED_CUSTOMERS = f"""{_STAR_CTES},
removed AS (SELECT o.customer_id AS customer_id_old, CAST(min(n.sk) AS BIGINT) AS customer_id
            FROM ok o JOIN numbered n ON o.first_name IS NOT DISTINCT FROM n.first_name
                 AND o.last_name IS NOT DISTINCT FROM n.last_name AND o.dob IS NOT DISTINCT FROM n.dob
            WHERE o.customer_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM t_customer c WHERE c.customer_id_old = o.customer_id)
            GROUP BY o.customer_id),
found AS (SELECT r.transaction_id AS transaction_id_old, p.product_id, c.customer_id,
                 {_date('r.transaction_date')} AS transaction_date, {_flag('r.online_order')} AS online_order, r.order_status,
                 {_price('r.list_price')} AS list_price, {_price('r.standard_cost')} AS standard_cost
          FROM raw_transaction r JOIN t_product p ON {_PRODUCT_MATCH} JOIN removed c ON r.customer_id = c.customer_id_old
          WHERE {_LOADABLE})
SELECT CAST({_LAST_KEY} + row_number() OVER (ORDER BY {_nl(_FACT_COLS)}) AS BIGINT) AS transaction_id, * FROM found"""


def _point(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), ',[0-9]{{1,2}}$') THEN regexp_replace(trim({x}), ',([0-9]{{1,2}})$', '.\\1') ELSE {x} END"


REPAIRED_SALES = f"""{_STAR_CTES},
rejected AS (SELECT * FROM (SELECT r.*, {_REASON} AS reason FROM raw_transaction r) WHERE reason IS NOT NULL),
read AS (SELECT r.* REPLACE ({_point('list_price')} AS list_price, {_point('standard_cost')} AS standard_cost),
                {_point('list_price')} IS DISTINCT FROM list_price
                OR {_point('standard_cost')} IS DISTINCT FROM standard_cost AS price_repaired
         FROM rejected r),
named AS (SELECT r.*, c.customer_id AS customer_key, false AS customer_repaired
          FROM read r JOIN t_customer c ON r.customer_id = c.customer_id_old
          UNION ALL
          SELECT r.*, (SELECT min(c.customer_id) FROM t_customer c
                       WHERE ltrim(trim(c.customer_id_old), '0') = ltrim(trim(r.customer_id), '0')), true
          FROM read r WHERE ltrim(trim(r.customer_id), '0') <> ''
            AND NOT EXISTS (SELECT 1 FROM t_customer c WHERE c.customer_id_old = r.customer_id)),
found AS (SELECT r.transaction_id AS transaction_id_old, p.product_id, r.customer_key AS customer_id,
                 {_date('r.transaction_date')} AS transaction_date, {_flag('r.online_order')} AS online_order, r.order_status,
                 {_price('r.list_price')} AS list_price, {_price('r.standard_cost')} AS standard_cost,
                 r.customer_repaired, r.price_repaired
          FROM named r JOIN t_product p ON {_PRODUCT_MATCH} WHERE r.customer_key IS NOT NULL AND {_LOADABLE})
SELECT CAST({_LAST_KEY} + row_number() OVER (ORDER BY {_nl(_FACT_COLS)}, customer_repaired, price_repaired) AS BIGINT)
       AS transaction_id, * FROM found"""

POINT_IN_TIME_SALES = f"""
WITH history AS ({CUSTOMER_HISTORY}),
sales AS (SELECT transaction_id, customer_id, {_date('transaction_date')} AS transaction_date, {_price('list_price')} AS list_price
          FROM ({LATEST_VERSIONS})),
matched AS (SELECT s.*, h.version, h.wealth_segment, h.postcode, h.state,
                   NOT (h.valid_from IS NULL OR h.valid_from < CAST(s.transaction_date + INTERVAL 1 DAY AS TIMESTAMPTZ)) AS assumed
            FROM sales s JOIN history h ON s.customer_id = h.customer_id
            WHERE s.transaction_date IS NOT NULL AND s.list_price IS NOT NULL)
SELECT * FROM matched WHERE NOT assumed OR version = 1
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY assumed, version DESC) = 1"""

PRODUCT_PRICE_PERIODS = f"""{_STAR_CTES},
counted AS (SELECT product_id, transaction_date, list_price, count(*) AS n FROM t_transaction GROUP BY ALL),
days AS (SELECT *, sum(n) OVER (PARTITION BY product_id, transaction_date) AS day_sales FROM counted
         QUALIFY row_number() OVER (PARTITION BY product_id, transaction_date ORDER BY n DESC, list_price) = 1),
changes AS (SELECT *, lag(list_price) OVER w IS DISTINCT FROM list_price AS starts FROM days
            WINDOW w AS (PARTITION BY product_id ORDER BY transaction_date)),
dated AS (SELECT *, count_if(starts) OVER (PARTITION BY product_id ORDER BY transaction_date) AS period FROM changes),
periods AS (SELECT product_id, period, min(transaction_date) AS valid_from, max(transaction_date) AS valid_to,
                   min(list_price) AS list_price, sum(day_sales) AS sales, sum(day_sales - n) AS other_price_sales
            FROM dated GROUP BY product_id, period)
SELECT q.product_id, p.product_id_old, q.valid_from, q.valid_to, q.list_price,
       lag(q.list_price) OVER (PARTITION BY q.product_id ORDER BY q.period) AS previous_price,
       CAST(q.sales AS BIGINT) AS sales, CAST(q.other_price_sales AS BIGINT) AS other_price_sales
FROM periods q JOIN t_product p ON q.product_id = p.product_id"""
