-- uses: codings_in_force
WITH terms AS (SELECT *, regexp_replace(trim(lower(value), ' '), ' +', ' ', 'g') AS term FROM codings_in_force),
counted AS (SELECT *, count(*) OVER (PARTITION BY dictionary_name, term, code) AS uses FROM terms WHERE term <> '')
SELECT dictionary_name, term, count(*) AS coding_count, count(DISTINCT code) AS code_count,
       count(DISTINCT study_key) AS study_count, first(code ORDER BY uses DESC, code) AS main_code,
       count(*) - max(uses) AS other_count
FROM counted GROUP BY dictionary_name, term HAVING code_count >= 2
