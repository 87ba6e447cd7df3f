WITH r AS (SELECT DISTINCT consumption_id, object_id, start_date, end_date, object_type FROM readings),
n AS (SELECT object_id, count(*) AS n FROM r GROUP BY 1),
latest AS (
    SELECT object_id, object_type AS read_type FROM r WHERE object_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY end_date DESC NULLS LAST, start_date DESC NULLS LAST, consumption_id DESC) = 1
)
SELECT object_id, 'not_in_register' AS issue, CAST(NULL AS VARCHAR) AS registered, CAST(n AS VARCHAR) AS found FROM n ANTI JOIN object_register USING (object_id)
UNION ALL SELECT object_id, 'never_read', CAST(readings_count AS VARCHAR), '0' FROM object_register ANTI JOIN n USING (object_id)
UNION ALL SELECT object_id, 'count_differs', CAST(readings_count AS VARCHAR), CAST(n AS VARCHAR) FROM object_register JOIN n USING (object_id) WHERE readings_count <> n
UNION ALL SELECT object_id, 'type_differs', object_type, read_type FROM object_register JOIN latest USING (object_id) WHERE object_type <> read_type
