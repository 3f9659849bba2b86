from lanewise.operators.countries import fuzzy_matches, with_canonical_country
from tests.builders import make_line
from tests.comparison import index_by_key

# The misspellings are intentional test data.
COUNTRY_SPELLING_CASES = {
    "\tFrancia ": ("France", "alias"),
    "U.S.": ("USA", "abbreviation"),
    "UNITED KINGDOM": ("UK", "official"),
    "Kingdom": ("UK", "fuzzy"),
    "Cote d'Ivoire": ("Ivory Coast", "fuzzy"),
    "Somalla": ("Somalia", "fuzzy"),
    "north urlandia": ("Arlandia", "fuzzy"),
    "JAPÓN": ("Unknown", "none"),
    "united": ("Unknown", "none"),
    "king": ("Unknown", "none"),
    "Frankreich": ("Unknown", "none"),
    " ": ("Unknown", "none"),
    None: ("Unknown", "none"),
}


def test_match_tiers_apply_in_order_without_duplicating_lines(make_tables):
    tables = make_tables(
        order_lines=[
            make_line(i, country=text) for i, text in enumerate(COUNTRY_SPELLING_CASES)
        ]
    )
    lines_by_id = index_by_key(
        with_canonical_country(tables.order_lines, tables.country_names), "line_id"
    )
    matches = [
        (lines_by_id[i].country, lines_by_id[i].matched_by) for i in sorted(lines_by_id)
    ]
    assert matches == list(COUNTRY_SPELLING_CASES.values())


def test_similarity_of_exactly_92_matches_regardless_of_length_difference(make_tables):
    name = "abcdefghijklmnopqrstuvw"
    tables = make_tables(
        country_names=[{"spelling": name, "kind": "official", "country": "Alphabet"}],
        order_lines=[
            make_line(1, country=name + "1234"),
            make_line(2, country=name + "12345"),
        ],
    )
    matches = index_by_key(
        fuzzy_matches(tables.order_lines, tables.country_names), "raw_name"
    )
    assert matches[name + "1234"][1:4] == ("Alphabet", "similar", 92.0)
    assert matches[name + "12345"][1:4] == ("Unknown", "none", None)
