WITH records AS (
    SELECT json_extract_string(line, '$.nct_id') AS nct_id,
           json_extract_string(line, '$.source_batch') AS source_batch,
           json_extract(line, '$.payload') AS payload,
           file_name
    FROM batch_lines
    WHERE regexp_matches(file_name, '^studies_[^/]*\.ndjson$')
      AND json_type(json_extract(line, '$.nct_id')) = 'VARCHAR'
      AND json_extract_string(line, '$.nct_id') <> ''
),
current_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY source_batch DESC) = 1
),
texts AS (
    SELECT nct_id, json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') AS t FROM current_records
),
positions AS (
    SELECT nct_id, t, length(t) AS chars,
           instr(translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'inclusion criteria') AS i,
           instr(translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'exclusion criteria') AS e
    FROM texts WHERE t IS NOT NULL
),
lenient AS (
    SELECT nct_id, t AS criteria_text, chars::INTEGER AS criteria_chars,
           CASE WHEN i > 0 AND i < e THEN trim(substring(t, i, e - i), ' ')
                WHEN i > 0 THEN trim(substring(t, i), ' ') END AS inclusion_text,
           CASE WHEN e > 0 THEN trim(substring(t, e), ' ') END AS exclusion_text,
           CASE WHEN i > 0 AND i < e THEN 'BOTH_HEADERS'
                WHEN i > 0 AND e = 0 THEN 'INCLUSION_ONLY'
                WHEN i = 0 AND e > 0 THEN 'EXCLUSION_ONLY'
                WHEN e > 0 AND e < i THEN 'EXCLUSION_FIRST'
                ELSE 'NO_HEADERS' END AS split_method
    FROM positions
),
total AS (SELECT count(*) AS total FROM lenient),
g AS (SELECT split_method, count(*) AS n,
             sum(length(inclusion_text)) AS isum, count(inclusion_text) AS icnt,
             sum(length(exclusion_text)) AS esum, count(exclusion_text) AS ecnt
      FROM lenient GROUP BY split_method)
SELECT split_method, n, ((n * 100) * 200 + (total)) // (2 * (total)) / 100.0 AS pct,
       CASE WHEN icnt > 0 THEN ((isum * 2 + icnt) // (2 * icnt))::BIGINT END AS avg_incl_chars,
       CASE WHEN ecnt > 0 THEN ((esum * 2 + ecnt) // (2 * ecnt))::BIGINT END AS avg_excl_chars
FROM g, total
