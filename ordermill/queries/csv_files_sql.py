"""DuckDB reference SQL for the CSV parsing queries."""

_FIELD_CTES = r"""
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(if(regexp_full_match(field, '"([^"]|"")*"'),
                                    replace(field[2:-2], '""', '"'), field), '')) AS fields
        FROM order_file_lines),
    headers AS (
        SELECT file_name, unnest(fields) AS column_name,
               generate_subscripts(fields, 1)::INT AS column_no
        FROM split WHERE line_no = 1),
    texts AS (
        SELECT file_name, line_no, line_text, trim(unnest(fields), ' ') AS bare,
               unnest(fields) AS verbatim, generate_subscripts(fields, 1)::INT AS column_no
        FROM split WHERE line_no <> 1 AND line_text <> ''),
    cells AS (
        SELECT *,
            CASE WHEN regexp_full_match(bare, '[+-]?\d+')
                 THEN try_cast(bare AS BIGINT) END AS as_integer,
            CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(bare AS DOUBLE))
                 THEN try_cast(bare AS DOUBLE) END AS as_amount,
            CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T].*)?') AND bare[:4] <> '0000'
                 THEN try_cast(bare[:10] AS DATE) END AS as_date
        FROM texts)"""

_PARSED_LINES = f"""(
    WITH {_FIELD_CTES},
    places AS (
        SELECT file_name, lower(column_name) AS name, min(column_no) AS column_no
        FROM headers GROUP BY ALL)
    SELECT file_name, line_no, line_text,
           any_value(as_integer) FILTER (name = 'id') AS id,
           any_value(as_integer) FILTER (name = 'customer_id') AS customer_id,
           any_value(as_date) FILTER (name = 'order_date') AS order_date,
           any_value(as_amount) FILTER (name = 'amount') AS amount,
           any_value(verbatim) FILTER (name = 'city') AS city,
           string_agg(name, ',' ORDER BY list_position(
               ['id', 'customer_id', 'order_date', 'amount'], name)
           ) FILTER (verbatim IS NOT NULL AND CASE name
               WHEN 'id' THEN as_integer IS NULL WHEN 'customer_id' THEN as_integer IS NULL
               WHEN 'order_date' THEN as_date IS NULL WHEN 'amount' THEN as_amount IS NULL END
           ) AS bad_columns
    FROM cells LEFT JOIN places USING (file_name, column_no)
    GROUP BY file_name, line_no, line_text)"""

PARSED_ORDERS = f"""
    SELECT * EXCLUDE (line_text, bad_columns) FROM {_PARSED_LINES} WHERE bad_columns IS NULL"""

MALFORMED_LINES = f"""
    SELECT file_name, line_no, line_text, bad_columns
    FROM {_PARSED_LINES} WHERE bad_columns IS NOT NULL"""

INFERRED_COLUMN_TYPES = f"""
    WITH {_FIELD_CTES}
    SELECT file_name, column_no, column_name, count(verbatim) AS filled_values,
           CASE filled_values WHEN 0 THEN 'string' WHEN count(as_integer) THEN 'bigint'
                WHEN count(as_amount) THEN 'double' WHEN count(as_date) THEN 'date'
                ELSE 'string' END AS inferred_type,
           CASE lower(column_name) WHEN 'id' THEN 'bigint' WHEN 'customer_id' THEN 'bigint'
                WHEN 'order_date' THEN 'date' WHEN 'amount' THEN 'double'
                WHEN 'city' THEN 'string' END AS expected_type
    FROM headers LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, column_no, column_name"""
