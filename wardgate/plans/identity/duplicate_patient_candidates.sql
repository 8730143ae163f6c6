WITH people AS (
    SELECT patient_id, dob, lower(rtrim(first_name, ' ')) AS given, lower(rtrim(last_name, ' ')) AS family,
        lower(rtrim(address, ' ')) AS home
    FROM keyed_patients WHERE given <> '' AND family <> ''
), paired AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, dob,
        coalesce(a.home = b.home, false) AS same_address,
        regexp_extract_all(if(a.given = b.given, a.family, a.given), '(?s).') AS name_a,
        regexp_extract_all(if(a.given = b.given, b.family, b.given), '(?s).') AS name_b
    FROM people a JOIN people b USING (dob)
    WHERE a.patient_id < b.patient_id AND (a.given = b.given OR a.family = b.family)
)
-- DuckDB's edit distance counts bytes, so each code point is first replaced by one byte.
SELECT patient_id_a, patient_id_b, dob,
    levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN name_a], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN name_b], '')
    )::INT AS name_edits,
    same_address
FROM (SELECT *, list_distinct(name_a || name_b) AS letters FROM paired)
WHERE name_edits <= 2
