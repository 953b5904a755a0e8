WITH lines AS (
    SELECT
        feed, record_id, line_no,
        [
            nullif(
                if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''
            ) FOR f IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM landing_records
    WHERE regexp_full_match(body || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),)+')
),
cells AS (
    SELECT
        feed, record_id, line_no,
        len(fields) AS width,
        generate_subscripts(fields, 1)::INT AS position,
        unnest(fields) AS v
    FROM lines
),
names AS (
    SELECT feed, width, position, v AS column_name
    FROM cells
    WHERE record_id IN (
        SELECT min(record_id)
        FROM landing_records
        WHERE line_no = 0 AND body IS NOT NULL
        GROUP BY feed
    )
),
kinds AS (
    SELECT
        feed, width, position,
        CASE
            WHEN regexp_full_match(v, '-?\d{1,18}') THEN 'bigint'
            WHEN regexp_full_match(v, '-?\d+(\.\d+)?') THEN 'double'
            WHEN len(v) = 10 AND try_cast(v AS DATE)::VARCHAR = v THEN 'date'
            WHEN len(v) = 19 AND try_cast(v AS TIMESTAMP)::VARCHAR = v THEN 'timestamp'
            ELSE 'string'
        END AS kind
    FROM cells
    WHERE line_no > 0 AND v IS NOT NULL
)
SELECT
    feed, position, column_name,
    count(kind) AS filled,
    count(*) FILTER (kind = 'string') AS text_values,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM names
LEFT JOIN kinds USING (feed, width, position)
GROUP BY feed, position, column_name
