WITH spellings AS (SELECT country AS written FROM order_lines)
SELECT * FROM ($country_match)
