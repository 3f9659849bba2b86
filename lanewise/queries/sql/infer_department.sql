SELECT
    scenario_id,
    category,
    CASE
        WHEN regexp_matches(lower(category), 'computer|electronic|camera|video game')
            THEN 'Technology'
        WHEN contains(lower(category), 'book') THEN 'Book Shop'
        WHEN contains(lower(category), 'pet') THEN 'Pet Shop'
        WHEN regexp_matches(lower(category), 'health|beauty') THEN 'Health and Beauty '
        WHEN contains(lower(category), 'golf') THEN 'Golf'
        WHEN regexp_matches(lower(category), 'apparel|clothing|footwear|cleats') THEN 'Apparel'
        ELSE 'Outdoors'
    END AS department
FROM validate_scenarios
WHERE accepted
