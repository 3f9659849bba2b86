-- The match for each distinct `written` country in `spellings`.
WITH names AS (
    SELECT DISTINCT
        written,
        nullif(trim(written, $white_space), '') AS raw_name,
        strip_accents(lower(raw_name)) AS folded_name
    FROM spellings
),
dictionary AS (SELECT DISTINCT *, strip_accents(lower(spelling)) AS folded FROM country_names),
-- DuckDB counts edits in bytes, so each pair's letters are first replaced by single bytes.
pairs AS (
    SELECT
        written,
        country,
        contains(' ' || folded || ' ', ' ' || folded_name || ' ') AS has_words,
        array_to_string(list_distinct(regexp_extract_all(folded, '[^[:ascii:]]')), '') AS wide,
        left('ABCDEFGHIJKLMNOPQRSTUVWXY', length(wide)) AS narrow,
        levenshtein(
            regexp_replace(translate(folded_name, wide, narrow), '[^[:ascii:]]', 'Z', 'g'),
            translate(folded, wide, narrow)
        ) AS edits,
        length(folded_name) + length(folded) AS letters
    FROM names, dictionary
    WHERE kind = 'official'
),
fuzzy AS (
    SELECT
        written,
        if(count_if(has_words) = 1, min(country) FILTER (has_words), NULL) AS by_words,
        first(country ORDER BY edits / letters, country) FILTER (100 * edits <= 8 * letters)
            AS by_similarity,
        100 * (1 - min(edits / letters)) AS best_similarity
    FROM pairs
    GROUP BY written
)
SELECT
    written,
    raw_name,
    coalesce(a.country, b.country, o.country, by_words, by_similarity, 'Unknown') AS canonical,
    CASE WHEN by_words NOT NULL THEN 'words' WHEN by_similarity NOT NULL THEN 'similar' END
        AS method,
    coalesce(a.kind, b.kind, o.kind, if(method IS NULL, 'none', 'fuzzy')) AS matched_by,
    best_similarity
FROM names
LEFT JOIN dictionary AS a ON a.kind = 'alias' AND a.spelling = raw_name
LEFT JOIN dictionary AS b ON b.kind = 'abbreviation' AND b.spelling = lower(raw_name)
LEFT JOIN dictionary AS o ON o.kind = 'official' AND o.spelling = lower(raw_name)
LEFT JOIN fuzzy USING (written)
