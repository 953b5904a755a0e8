WITH lines AS (
    SELECT
        record_id,
        nullif(split_part(body, ',', 1), '') AS id,
        nullif(split_part(body, ',', 2), '') AS name,
        string_split(nullif(split_part(body, ',', 3), ''), ':') AS skills,
        string_split(nullif(split_part(body, ',', 4), ''), '|') AS entries
    FROM landing_records
    WHERE feed = 'staff_skills' AND body IS NOT NULL
),
details AS (
    SELECT
        *,
        [split_part(e, ':', 1) FOR e IN entries] AS ks,
        [if(contains(e, ':'), e[strpos(e, ':') + 1:], NULL) FOR e IN entries] AS vs
    FROM lines
)
SELECT
    record_id, id, name,
    skills[1] AS prime_skill,
    len(skills)::INT AS skill_count,
    list_contains(skills, 'HADOOP') AS knows_hadoop,
    list_sort(skills) AS sorted_skills,
    vs[list_position(ks, 'gender')] AS gender,
    list_sort(list_distinct(ks)) AS detail_keys,
    [vs[list_position(ks, k)] FOR k IN list_sort(list_distinct(ks))] AS detail_values
FROM details
