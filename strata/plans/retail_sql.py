"""Reference SQL (DuckDB dialect) stating what each batch step of the retail job returns.

Each constant is a whole query over the stored tables registered as views under their names
(``invoices_bronze``, ``customers_bronze``, ``expectation_rules``). The tests run these in
DuckDB and compare them with the Spark jobs. The row-level rules are written out here as SQL,
keyed by rule name, because DuckDB cannot evaluate predicate text stored in a table.
"""

# Conformed and clean tables shared by the queries below.
CLEAN_TABLES = r"""
WITH conformed_customers AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(CustomerID, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER) AS customer_id,
           CustomerName AS customer_name, load_time, source_file, CustomerID AS customer_id_text
    FROM customers_bronze),
customer_checks AS (
    SELECT *, customer_id IS NOT NULL AS r_customer_id_not_null,
           coalesce(length(customer_name) > 1, false) AS r_customer_name_more_than_one_char
    FROM conformed_customers),
customer_silver AS (
    SELECT customer_id, customer_name, load_time FROM customer_checks
    WHERE r_customer_id_not_null AND r_customer_name_more_than_one_char),
conformed_invoices AS (
    SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
           CAST(Quantity AS BIGINT) AS quantity,
           CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]+ [0-9]{1,2}\.[0-9]{1,2}')
                THEN CAST(try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') AS DATE) END AS invoice_date,
           UnitPrice AS unit_price, CAST(CustomerID AS BIGINT) AS customer_id, Country AS country,
           load_time, source_file, InvoiceDate AS invoice_date_text
    FROM invoices_bronze),
invoice_checks AS (
    SELECT *, CAST(year(invoice_date) AS INTEGER) AS invoice_year, CAST(month(invoice_date) AS INTEGER) AS invoice_month,
           invoice_no IS NOT NULL AS r_invoice_no_not_null_and_number,
           customer_id IS NOT NULL AS r_customer_id_not_null,
           coalesce(quantity >= 0, false) AS "r_quantity_non-negative",
           invoice_date IS NOT NULL AS "r_invoice date parsed",
           coalesce(unit_price > 0, false) AS r_unit_price_positive
    FROM conformed_invoices),
invoices_silver AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
           country, invoice_year, invoice_month, load_time
    FROM invoice_checks
    WHERE r_invoice_no_not_null_and_number AND r_customer_id_not_null AND "r_quantity_non-negative")
"""

CONFORMED_CUSTOMER_ROWS = CLEAN_TABLES + "SELECT customer_id, customer_name, load_time FROM conformed_customers"

CONFORMED_INVOICE_LINES = CLEAN_TABLES + """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       invoice_year, invoice_month, load_time FROM invoice_checks"""

CLEAN_CUSTOMERS = CLEAN_TABLES + "SELECT * FROM customer_silver"

CLEAN_INVOICES = CLEAN_TABLES + "SELECT * FROM invoices_silver"

UK_DAILY_SALES_2022 = CLEAN_TABLES + """
SELECT country, invoice_date, round(sum(quantity * unit_price), 2) AS total_sales
FROM invoices_silver WHERE invoice_year = 2022 AND country = 'United Kingdom'
GROUP BY country, invoice_date"""

DAILY_SALES_EVERY_COUNTRY = CLEAN_TABLES + """
SELECT country, invoice_date, round(sum(quantity * unit_price), 2) AS total_sales, count(*) AS lines
FROM invoices_silver WHERE invoice_date IS NOT NULL GROUP BY country, invoice_date"""

MONTHLY_SALES_PER_COUNTRY = CLEAN_TABLES + """
SELECT country, invoice_year, invoice_month, round(sum(quantity * unit_price), 2) AS total_sales,
       count(*) AS lines, count(DISTINCT invoice_no) AS invoices
FROM invoices_silver WHERE invoice_date IS NOT NULL GROUP BY country, invoice_year, invoice_month"""

# Per-rule outcome columns of the two row-level datasets, unpivoted to one row per rule.
_RULE_OUTCOMES = """
, customer_outcomes AS (
    SELECT source_file, customer_id_text, customer_id, customer_name, 'customer_silver' AS dataset, rule_name, ok
    FROM customer_checks UNPIVOT (ok FOR rule_name IN (
        r_customer_id_not_null AS 'customer_id_not_null',
        r_customer_name_more_than_one_char AS 'customer_name_more_than_one_char'))),
invoice_outcomes AS (
    SELECT source_file, invoice_no, stock_code, quantity, customer_id, invoice_date_text, 'invoices_silver' AS dataset, rule_name, ok
    FROM invoice_checks UNPIVOT (ok FOR rule_name IN (
        r_invoice_no_not_null_and_number AS 'invoice_no_not_null_and_number',
        r_customer_id_not_null AS 'customer_id_not_null',
        "r_quantity_non-negative" AS 'quantity_non-negative',
        "r_invoice date parsed" AS 'invoice date parsed',
        r_unit_price_positive AS 'unit_price_positive'))),
row_rules AS (
    SELECT dataset, rule_name, action FROM expectation_rules
    WHERE dataset IN ('customer_silver', 'invoices_silver') AND action IN ('drop', 'warn'))
"""

RULE_PASS_FAIL_COUNTS = CLEAN_TABLES + _RULE_OUTCOMES + """
, outcomes AS (
    SELECT dataset, rule_name, ok FROM customer_outcomes
    UNION ALL SELECT dataset, rule_name, ok FROM invoice_outcomes)
SELECT r.dataset, r.rule_name, r.action,
       count(*) FILTER (WHERE o.ok) AS passed_records, count(*) FILTER (WHERE NOT o.ok) AS failed_records
FROM row_rules r JOIN outcomes o USING (dataset, rule_name)
GROUP BY r.dataset, r.rule_name, r.action"""

INVOICE_LINE_VIOLATIONS = CLEAN_TABLES + _RULE_OUTCOMES + """
SELECT o.source_file, o.invoice_no, o.stock_code, o.quantity, o.customer_id, o.invoice_date_text, o.rule_name, r.action
FROM invoice_outcomes o JOIN row_rules r USING (dataset, rule_name) WHERE NOT o.ok"""

CUSTOMER_ROW_VIOLATIONS = CLEAN_TABLES + _RULE_OUTCOMES + """
SELECT o.source_file, o.customer_id_text, o.customer_id, o.customer_name, o.rule_name
FROM customer_outcomes o JOIN row_rules r USING (dataset, rule_name) WHERE NOT o.ok AND r.action = 'drop'"""

RULE_COUNTS_PER_FILE = CLEAN_TABLES + _RULE_OUTCOMES + """
, outcomes AS (
    SELECT source_file, dataset, rule_name, ok FROM customer_outcomes
    UNION ALL SELECT source_file, dataset, rule_name, ok FROM invoice_outcomes)
SELECT o.source_file, o.dataset, o.rule_name,
       count(*) FILTER (WHERE o.ok) AS passed_records, count(*) FILTER (WHERE NOT o.ok) AS failed_records
FROM outcomes o JOIN row_rules r USING (dataset, rule_name)
GROUP BY o.source_file, o.dataset, o.rule_name"""

ORPHAN_LINE_COUNT = CLEAN_TABLES + """
SELECT count(*) AS counter FROM invoices_silver i
WHERE NOT EXISTS (SELECT 1 FROM customer_silver c WHERE CAST(c.customer_id AS BIGINT) = i.customer_id)"""

ORPHAN_CUSTOMERS = CLEAN_TABLES + """
SELECT customer_id, count(*) AS lines, count(DISTINCT invoice_no) AS invoices FROM invoices_silver i
WHERE NOT EXISTS (SELECT 1 FROM customer_silver c WHERE CAST(c.customer_id AS BIGINT) = i.customer_id)
GROUP BY customer_id"""

LINES_PER_INVOICE_KEY = CLEAN_TABLES + """
SELECT invoice_no, stock_code, count(*) AS counter FROM invoices_silver GROUP BY invoice_no, stock_code"""

REPEATED_INVOICE_KEYS = CLEAN_TABLES + """
, per_row AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
           country, invoice_year, invoice_month, count(*) AS copies
    FROM invoices_silver GROUP BY ALL)
SELECT invoice_no, stock_code, sum(copies)::BIGINT AS counter, count(*) AS distinct_rows
FROM per_row GROUP BY invoice_no, stock_code HAVING sum(copies) >= 2"""

INVOICE_CUSTOMER_PAIRS = CLEAN_TABLES + "SELECT DISTINCT invoice_no, customer_id FROM invoices_silver"

CUSTOMERS_PER_INVOICE = CLEAN_TABLES + """
SELECT invoice_no, count(*) AS counter FROM (SELECT DISTINCT invoice_no, customer_id FROM invoices_silver)
GROUP BY invoice_no"""

INVOICES_WITH_SEVERAL_CUSTOMERS = CLEAN_TABLES + """
SELECT invoice_no, count(*) AS counter, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT invoice_no, customer_id FROM invoices_silver)
GROUP BY invoice_no HAVING count(*) >= 2"""

INTEGRITY_RULE_COUNTS = CLEAN_TABLES + """
, referential AS (
    SELECT count(*) AS counter FROM invoices_silver i
    WHERE NOT EXISTS (SELECT 1 FROM customer_silver c WHERE CAST(c.customer_id AS BIGINT) = i.customer_id)),
keys AS (SELECT count(*) AS counter FROM invoices_silver GROUP BY invoice_no, stock_code),
single AS (SELECT count(*) AS counter FROM (SELECT DISTINCT invoice_no, customer_id FROM invoices_silver) GROUP BY invoice_no),
outcomes AS (
    SELECT 'expect_customer_id_both_tables' AS dataset, counter = 0 AS ok FROM referential
    UNION ALL SELECT 'invoice_no_stock_code_pk', counter < 2 FROM keys
    UNION ALL SELECT 'one_customer_id_per_invoice_no', counter < 2 FROM single),
fail_rules AS (SELECT dataset, rule_name FROM expectation_rules WHERE action = 'fail')
SELECT r.dataset, r.rule_name,
       count(o.ok) FILTER (WHERE o.ok) AS passed_records,
       count(o.ok) FILTER (WHERE NOT o.ok) AS failed_records,
       count(o.ok) FILTER (WHERE NOT o.ok) > 0 AS violated
FROM fail_rules r LEFT JOIN outcomes o USING (dataset)
GROUP BY r.dataset, r.rule_name"""

CUSTOMER_AUDIT_COUNTS = CLEAN_TABLES + """
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_id,
       count(*) FILTER (WHERE length(CAST(customer_id AS VARCHAR)) > 1) AS length_id
FROM customer_silver"""

INVOICE_AUDIT_COUNTS = CLEAN_TABLES + r"""
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_count,
       count(*) FILTER (WHERE invoice_no IS NULL) AS invoice_no_null_count,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(invoice_no, '\s*[+-]?[0-9]+\s*')
                                           AND TRY_CAST(trim(invoice_no) AS INTEGER) IS NOT NULL, false)) AS invoice_no_number_count,
       count(*) FILTER (WHERE NOT coalesce(quantity >= 1, false)) AS quantity_count
FROM invoices_silver"""

GOLD_ROW_COUNT = CLEAN_TABLES + """
SELECT count(*) AS row_count FROM (
    SELECT country, invoice_date FROM invoices_silver
    WHERE invoice_year = 2022 AND country = 'United Kingdom' GROUP BY country, invoice_date)"""

INTEGRATION_CONSTRAINTS = CLEAN_TABLES + r"""
, c AS (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_id,
               count(*) FILTER (WHERE length(CAST(customer_id AS VARCHAR)) > 1) AS length_id FROM customer_silver),
i AS (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_count,
             count(*) FILTER (WHERE invoice_no IS NULL) AS invoice_no_null_count,
             count(*) FILTER (WHERE NOT coalesce(regexp_full_match(invoice_no, '\s*[+-]?[0-9]+\s*')
                                                 AND TRY_CAST(trim(invoice_no) AS INTEGER) IS NOT NULL, false)) AS invoice_no_number_count,
             count(*) FILTER (WHERE NOT coalesce(quantity >= 1, false)) AS quantity_count FROM invoices_silver),
g AS (SELECT count(*) AS row_count FROM (SELECT DISTINCT invoice_date FROM invoices_silver
                                          WHERE invoice_year = 2022 AND country = 'United Kingdom'))
SELECT 'TEST_customer_silver' AS dataset, 'no_nulls' AS rule_name, null_id AS value, null_id = 0 AS passed FROM c
UNION ALL SELECT 'TEST_customer_silver', 'length_greater_than_1', length_id, length_id = 1 FROM c
UNION ALL SELECT 'TEST_invoice_silver', 'no_null_cust_id', customer_id_count, customer_id_count = 0 FROM i
UNION ALL SELECT 'TEST_invoice_silver', 'no_null_invoice_id', invoice_no_null_count, invoice_no_null_count = 0 FROM i
UNION ALL SELECT 'TEST_invoice_silver', 'number_invoice_id', invoice_no_number_count, invoice_no_number_count = 0 FROM i
UNION ALL SELECT 'TEST_invoice_silver', 'quantity_greater_than_zero', quantity_count, quantity_count = 0 FROM i
UNION ALL SELECT 'TEST_uk_aggregation', 'aggregation_count', row_count, row_count = 2 FROM g"""

CUSTOMER_NAME_VERSIONS = CLEAN_TABLES + """
SELECT customer_id, count(*) AS deliveries, count(DISTINCT customer_name) AS names,
       min(load_time) AS first_load_time, max(load_time) AS last_load_time,
       (list(customer_name ORDER BY load_time DESC, customer_name DESC))[1] AS latest_name
FROM customer_silver GROUP BY customer_id"""

LATE_LINES_PER_FILE = CLEAN_TABLES + """
, clean_lines AS (
    SELECT source_file, invoice_date,
           floor(epoch(load_time) / 86400) - (invoice_date - DATE '1970-01-01') AS delay
    FROM invoice_checks
    WHERE r_invoice_no_not_null_and_number AND r_customer_id_not_null AND "r_quantity_non-negative")
SELECT source_file, count(*) AS lines, count(invoice_date) AS dated_lines,
       count(*) FILTER (WHERE delay > 30) AS late_lines, CAST(max(delay) AS BIGINT) AS max_delay_days
FROM clean_lines GROUP BY source_file"""

SALES_PER_CUSTOMER = CLEAN_TABLES + """
, names AS (SELECT customer_id, (list(customer_name ORDER BY load_time DESC, customer_name DESC))[1] AS customer_name
            FROM customer_silver GROUP BY customer_id)
SELECT i.customer_id, any_value(n.customer_name) AS customer_name, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices, min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date, round(sum(quantity * unit_price), 2) AS total_sales
FROM invoices_silver i LEFT JOIN names n ON i.customer_id = n.customer_id GROUP BY i.customer_id"""

SPELLINGS_PER_COUNTRY = CLEAN_TABLES + """
, spelled AS (SELECT lower(trim(country, ' ')) AS same, country, count(*) AS n FROM invoices_silver
              WHERE country IS NOT NULL GROUP BY ALL),
main AS (SELECT same, (list(country ORDER BY n DESC, country))[1] AS main FROM spelled GROUP BY same)
SELECT main AS country, count(DISTINCT i.country) AS spellings, count(*) AS lines,
       count(*) FILTER (WHERE i.country <> main) AS other_lines,
       round(sum(quantity * unit_price) FILTER (WHERE i.country <> main), 2) AS other_sales
FROM invoices_silver i JOIN main ON lower(trim(i.country, ' ')) = same GROUP BY same, main"""

FILES_LISTED_AND_LOADED = """
WITH raw AS (SELECT 'invoices' AS feed, source_file AS file_name, load_time FROM invoices_bronze
             UNION ALL SELECT 'customers', source_file, load_time FROM customers_bronze),
loaded AS (SELECT feed, file_name, min(load_time) AS first_load_time, count(*) AS n,
                  count(DISTINCT load_time) AS times FROM raw GROUP BY feed, file_name)
SELECT feed, file_name, arrival_time, first_load_time, coalesce(n, 0) AS rows, coalesce(times, 0) AS loads,
       CASE WHEN header_only IS NULL THEN 'unlisted' WHEN n IS NULL AND header_only THEN 'empty'
            WHEN n IS NULL THEN 'missing' WHEN header_only THEN 'unexpected'
            WHEN times > 1 THEN 'repeated' ELSE 'loaded' END AS state
FROM landing_files FULL JOIN loaded USING (feed, file_name)"""

RETURNS_PER_CUSTOMER_AND_PRODUCT = CLEAN_TABLES + """
, known AS (SELECT *, greatest(quantity, 0) AS bought, greatest(-quantity, 0) AS returned FROM conformed_invoices
            WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL
              AND invoice_date IS NOT NULL AND quantity IS NOT NULL),
running AS (SELECT *, sum(returned - bought) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date
                                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS short FROM known)
SELECT customer_id, stock_code, CAST(sum(bought) AS BIGINT) AS bought_units, CAST(sum(returned) AS BIGINT) AS returned_units,
       round(sum(returned * unit_price) FILTER (WHERE quantity < 0), 2) AS returned_sales,
       CAST(greatest(max(short), 0) AS BIGINT) AS unmatched_units
FROM running GROUP BY customer_id, stock_code HAVING min(quantity) < 0"""

FIRST_DELIVERY_PER_FILE = CLEAN_TABLES + """
, contents AS (
    SELECT source_file, min(load_time) AS loaded, count(*) AS lines,
           list_sort(list(DISTINCT {'a': InvoiceNo, 'b': StockCode, 'c': Description, 'd': Quantity, 'e': InvoiceDate,
                                    'f': UnitPrice, 'g': CustomerID, 'h': Country})) AS content
    FROM invoices_bronze GROUP BY source_file),
first_ones AS (SELECT *, first_value(source_file) OVER (PARTITION BY content ORDER BY loaded, source_file) AS original_file
               FROM contents),
clean AS (SELECT source_file, round(sum(quantity * unit_price), 2) AS clean_sales FROM invoice_checks
          WHERE r_invoice_no_not_null_and_number AND r_customer_id_not_null AND "r_quantity_non-negative" GROUP BY source_file)
SELECT source_file, original_file, source_file <> original_file AS resent, lines, clean_sales
FROM first_ones LEFT JOIN clean USING (source_file)"""

SALES_UNDER_AUDITED_RULES = CLEAN_TABLES + """
, lines_judged AS (
    SELECT *, regexp_full_match(invoice_no, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(invoice_no) AS INTEGER) IS NOT NULL
              AND quantity >= 1 AS stays FROM invoices_silver WHERE invoice_date IS NOT NULL)
SELECT country, invoice_date, count(*) AS old_lines, round(sum(quantity * unit_price), 2) AS old_sales,
       count(*) FILTER (WHERE stays) AS new_lines, round(sum(quantity * unit_price) FILTER (WHERE stays), 2) AS new_sales
FROM lines_judged GROUP BY country, invoice_date"""
