"""DuckDB SQL fragments that state the parsing rules of revlens.functions.

They build the oracle SQL kept beside each report, which tests run in
DuckDB over the raw tables to check the Spark results independently.
"""

# Unicode white space, spelled out because DuckDB's regular expressions treat
# \s as ASCII only.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def wallclock(x: str) -> str:
    """Text to TIMESTAMP with the rules of parse_wallclock; NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"AND (length({x}) = 10 OR (try_cast(substr({x}, 12, 2) AS INT) < 24 "
        f"AND try_cast(substr({x}, 15, 2) AS INT) < 60 AND try_cast(substr({x}, 18, 2) AS INT) < 60)) "
        f"THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) END)"
    )


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def item_list(x: str) -> str:
    """Delimited or JSON array text to a list with the rules of parse_list."""
    raw = f"(CASE WHEN starts_with({x}, '[') THEN try(from_json({x}, '[\"VARCHAR\"]')) ELSE string_split({x}, ',') END)"
    kept = f"list_filter(list_transform({raw}, lambda s: {trim_ws('s')}), lambda s: s IS NOT NULL AND s <> '')"
    return f"(CASE WHEN {x} IS NULL OR {x} IN ('', 'None') THEN []::VARCHAR[] ELSE coalesce({kept}, []::VARCHAR[]) END)"


REVIEWS = f"""reviews AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, {wallclock('date')} AS date
  FROM review)"""

DISTINCT_REVIEWS = f"""{REVIEWS},
dreviews AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)"""

USERS = f"""users AS (
  SELECT user_id, name, review_count, {wallclock('member_since')} AS joined_at, useful, funny, cool, fans,
         {item_list('friends')} AS friends, {item_list('elite')} AS elite, average_stars
  FROM reviewer)"""

BUSINESS = f"""biz AS (
  SELECT business_id, name, city, state, stars, review_count, {item_list('categories')} AS categories
  FROM business)"""

VISITS = f"""visit_items AS (
  SELECT business_id,
         unnest(CASE WHEN date IS NULL OR date = '' THEN [NULL::VARCHAR] ELSE string_split(date, ',') END) AS item
  FROM checkin),
visits AS (SELECT business_id, {wallclock(trim_ws('item'))} AS date FROM visit_items)"""

TIPS = f"""tips AS (
  SELECT user_id, business_id, text, {wallclock('date')} AS date, compliment_count FROM tip)"""

# A piece of plain words: only letters a-z.
PLAIN_WORD = "^[a-z]+$"

# Letters of any script only.
LETTERS_ONLY = r"^\p{L}+$"

# Word and punctuation tokens (see revlens.functions.text.TOKEN_PATTERN).
TOKEN = rf"[\p{{L}}\p{{N}}]+(?:['-][\p{{L}}\p{{N}}]+)*|[^{WS}\p{{L}}\p{{N}}]"


def ws_words(x: str) -> str:
    """Lower-cased letter-only pieces of text split on any white space."""
    return (
        f"coalesce(list_filter(regexp_split_to_array(lower({x}), '[{WS}]+'), "
        f"lambda s: regexp_full_match(s, '\\p{{L}}+')), []::VARCHAR[])"
    )


def quote(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"
