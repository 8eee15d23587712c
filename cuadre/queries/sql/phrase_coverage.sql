WITH worded AS (
    SELECT <<squeeze: regexp_replace(lower(strip_accents(detail)), '[^ -~]', '', 'g')>> AS wording, amount
    FROM clean_charges WHERE detail IS NOT NULL),
decided AS (
    SELECT *, (SELECT first(term ORDER BY length(term) DESC, term) FROM glossary
               WHERE kind = 'phrase' AND contains(wording, term)) AS winner
    FROM worded),
phrases AS (
    SELECT term AS phrase, meaning AS category, (SELECT count(*) FROM worded WHERE contains(wording, term)) AS matched
    FROM glossary WHERE kind = 'phrase'
    UNION SELECT NULL, 'other', 0 FROM decided WHERE winner IS NULL)
SELECT phrase, category,
       CASE WHEN phrase IS NULL THEN 'unmatched' WHEN matched = 0 THEN 'unused' WHEN count(wording) = 0 THEN 'shadowed'
            ELSE 'in_use' END AS finding,
       matched, count(DISTINCT wording) AS wordings, count(wording) AS charges, <<sum: amount>> AS amount
FROM phrases LEFT JOIN decided ON phrase IS NOT DISTINCT FROM winner GROUP BY phrase, category, matched
