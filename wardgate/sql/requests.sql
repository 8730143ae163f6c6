-- The requests for the six tables that the log may write to, each once.
feed_requests AS (
    SELECT DISTINCT * FROM change_requests
    WHERE table_name IN ('doctors', 'staff', 'patients', 'appointments', 'payment_methods', 'reviews')
);

-- Every cell, with the kind of the non-key column that it names, if any, and its value in that kind.
request_cells AS (
    SELECT c.*, kind,
        CASE WHEN regexp_full_match(raw, ' *[+-]?\d+ *') THEN
            CASE kind WHEN 'bigint' THEN try_cast(raw AS BIGINT) WHEN 'int' THEN try_cast(raw AS INT) END
        END AS integer_value,
        CASE WHEN kind IS DISTINCT FROM 'boolean' THEN NULL
            WHEN lower(trim(raw, ' ')) IN ('true', 'false') THEN lower(trim(raw, ' ')) = 'true'
            WHEN regexp_full_match(raw, ' *[+-]?\d+(\.\d+)? *') THEN trim(raw, ' +-.0') <> ''
        END AS flag_value,
        CASE WHEN kind = 'decimal(10,2)' AND regexp_full_match(raw, ' *[+-]?\d+(\.\d+)? *')
            AND abs(try_cast(regexp_extract(raw, '[+-]?\d+(\.\d{1,3})?') AS DECIMAL(30, 3))) < 99999999.995
            THEN round(regexp_extract(raw, '[+-]?\d+(\.\d{1,3})?')::DECIMAL(30, 3), 2)::DECIMAL(10, 2)
        END AS amount_value,
        CASE WHEN kind = 'date' AND regexp_full_match(raw, ' *\d{4}-\d\d-\d\d *') AND trim(raw, ' ') >= '0001'
            THEN try_cast(raw AS DATE)
        END AS date_value,
        CASE WHEN kind = 'time' AND regexp_full_match(raw, ' *([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)? *')
            THEN datediff('microsecond', TIME '00:00', try_cast(trim(raw, ' ')[:15] AS TIME))
        END AS time_micros
    FROM (
        SELECT change_id, table_name, op, generate_subscripts(cells, 1)::INT AS cell_position,
            lower(unnest(cells).col) AS column_name, unnest(cells).raw AS raw
        FROM feed_requests
    ) c
    LEFT JOIN (FROM declared_columns WHERE column_position > key_size) USING (table_name, column_name)
);
converted_cells AS (
    SELECT * EXCLUDE (op), raw IS NOT NULL AND integer_value IS NULL AND flag_value IS NULL AND amount_value IS NULL
        AND date_value IS NULL AND time_micros IS NULL AS failed
    FROM request_cells WHERE op IN ('insert', 'update') AND kind <> 'string'
);
