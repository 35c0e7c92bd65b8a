"""The conversions as DuckDB expressions.

Each package has a module of this name that restates its queries for DuckDB, in the most direct way
and without regard to scale. The tests compare the two.
"""

WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_PURCHASE_TIME_TEXT = f"trim(date_of_purchase, {WHITESPACE})"
PURCHASE_DATE = f"""
CASE WHEN regexp_full_match({_PURCHASE_TIME_TEXT}, '(?s)[0-9]{{4}}(-[0-9][0-9]?(-[0-9][0-9]?([ T].*)?)?)?')
     THEN TRY_CAST(
         nullif(left({_PURCHASE_TIME_TEXT}, 4), '0000')
         || '-' || coalesce(nullif(regexp_extract({_PURCHASE_TIME_TEXT}, '^[0-9]+-([0-9]+)', 1), ''), '1')
         || '-' || coalesce(nullif(regexp_extract({_PURCHASE_TIME_TEXT}, '^[0-9]+-[0-9]+-([0-9]+)', 1), ''), '1') AS DATE)
END"""

_SCORE_TEXT = f"trim(loyalty_score, {WHITESPACE})"
INTEGER_SCORE = f"""
CASE WHEN regexp_full_match({_SCORE_TEXT}, '[+-]?[0-9]+([.][0-9]*)?')
     THEN TRY_CAST(split_part({_SCORE_TEXT}, '.', 1) AS INTEGER)
END"""

REVENUE = "CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue"
