"""What each report returns, stated independently in DuckDB's SQL over a data folder's tables.

These statements take the plain road that the reports avoid: they build every joined row and every pair.
"""

from __future__ import annotations

from feedloom.entities import GEO, PIN
from feedloom.functions import sql as fn
from feedloom.operators.sql import (
    CLEAN_GEO,
    CLEAN_PIN,
    CLEAN_USER,
    cleaned_locations,
    cleaned_pins,
    decoded_stream_sql,
)

_POSTS = f"""
WITH RECURSIVE pins AS ({CLEAN_PIN}), places AS ({CLEAN_GEO}), users AS ({CLEAN_USER}),
located AS (SELECT *, {fn.year('"timestamp"')} AS "year" FROM pins JOIN places USING (ind)),
complete AS (
    SELECT *, {fn.age_group("age")} AS age_group, {fn.year("date_joined")} AS post_year
    FROM located JOIN users USING (ind)
)"""
_MEDIAN = "quantile_disc(follower_count, 0.5) AS median_follower_count"

JOIN_PIN_GEO = f"""{_POSTS}
SELECT p.*, g.ind AS ind_geo, g.* EXCLUDE (ind) FROM pins p JOIN places g ON p.ind = g.ind"""

JOIN_PIN_GEO_USER = f"""{_POSTS}
SELECT {fn.age_group("age")} AS age_group, p.*, g.ind AS ind_geo, g.* EXCLUDE (ind), u.* EXCLUDE (ind)
FROM pins p JOIN places g ON p.ind = g.ind JOIN users u ON p.ind = u.ind"""

DEDUPLICATED_POSTS = f"""{_POSTS}
SELECT DISTINCT * EXCLUDE ("year", age_group, post_year) FROM complete"""

CATEGORY_COUNTS_BY_COUNTRY = f"""{_POSTS}
SELECT country, category, count(category) AS category_count FROM located GROUP BY ALL ORDER BY country NULLS FIRST"""

TOP_CATEGORY_BY_COUNTRY = f"""
SELECT * FROM ({CATEGORY_COUNTS_BY_COUNTRY})
QUALIFY row_number() OVER (PARTITION BY country ORDER BY category_count DESC, category NULLS LAST) = 1
ORDER BY country NULLS FIRST"""

CATEGORY_COUNTS_BY_YEAR = f"""{_POSTS}
SELECT category, "year", count(category) AS category_count FROM located
WHERE "year" BETWEEN 2018 AND 2022 GROUP BY ALL ORDER BY "year" """

TOP_POSTERS_BY_COUNTRY = f"""{_POSTS}
SELECT DISTINCT country, poster_name, follower_count FROM complete
QUALIFY follower_count = max(follower_count) OVER (PARTITION BY country)"""

COUNTRIES_BY_MAX_FOLLOWERS = f"""{_POSTS}
SELECT country, max(follower_count) AS max_follower_count FROM complete WHERE follower_count IS NOT NULL
GROUP BY country ORDER BY max_follower_count DESC, country NULLS LAST"""

TOP_COUNTRY_BY_FOLLOWERS = f"{COUNTRIES_BY_MAX_FOLLOWERS} LIMIT 1"

SQL_VIEW = f"{_POSTS} SELECT country, age_group, count(*) AS joined_rows FROM complete GROUP BY ALL"

SQL_VIEW_CATEGORY_RANKS = f"""{_POSTS}
SELECT age_group, category, count(category) AS category_count, CAST(row_number() OVER (
    PARTITION BY age_group ORDER BY count(category) DESC, category NULLS LAST) AS INTEGER) AS category_rank
FROM complete GROUP BY age_group, category"""

TOP_CATEGORY_BY_AGE_GROUP = f"""
SELECT age_group, category, category_count FROM ({SQL_VIEW_CATEGORY_RANKS}) WHERE category_rank = 1"""

MEDIAN_FOLLOWERS_BY_AGE_GROUP = f"""{_POSTS}
SELECT age_group, {_MEDIAN} FROM complete GROUP BY ALL ORDER BY age_group"""

USERS_JOINED_BY_YEAR = f"""{_POSTS}
SELECT post_year, count(user_name) AS users_joined FROM complete WHERE post_year BETWEEN 2015 AND 2020 GROUP BY ALL"""

MEDIAN_FOLLOWERS_BY_JOIN_YEAR = f"""{_POSTS}
SELECT post_year, {_MEDIAN} FROM complete WHERE post_year BETWEEN 2015 AND 2020 GROUP BY ALL"""

MEDIAN_FOLLOWERS_BY_AGE_AND_YEAR = f"""{_POSTS}
SELECT age_group, post_year, {_MEDIAN} FROM complete WHERE post_year BETWEEN 2015 AND 2020
GROUP BY ALL ORDER BY age_group, post_year"""

CATEGORY_COUNTS_FROM_BOTH_ROUTES = f"""
SELECT country, category, count(DISTINCT ind) AS post_count
FROM ({CLEAN_PIN} UNION ALL {cleaned_pins(decoded_stream_sql(PIN))})
JOIN ({CLEAN_GEO} UNION ALL {cleaned_locations(decoded_stream_sql(GEO))}) USING (ind) GROUP BY ALL"""

TOP_POSTERS_BY_TRUE_FOLLOWERS = f"""{_POSTS},
shown AS (
    SELECT "index" AS ind, {fn.nullify_sentinel("poster_name")} AS poster_name,
           {fn.true_followers("follower_count")} AS follower_count
    FROM raw_pin
)
SELECT DISTINCT country, poster_name, follower_count FROM shown JOIN places USING (ind) JOIN users USING (ind)
QUALIFY follower_count = max(follower_count) OVER (PARTITION BY country)"""

EXACT_MEDIAN_BY_STRICT_AGE_GROUP = f"""{_POSTS}
SELECT {fn.age_group("age", strict=True)} AS age_group, count(follower_count) AS value_count, {_MEDIAN}
FROM complete GROUP BY 1"""

DISTINCT_USERS_JOINED_BY_YEAR = f"""{_POSTS}
SELECT post_year, count(user_name) AS users_joined
FROM (SELECT DISTINCT post_year, user_name, date_joined FROM complete)
WHERE post_year BETWEEN 2015 AND 2020 GROUP BY ALL"""

POSTS_SORTED_BY_FOLLOWERS = f"""{_POSTS}
SELECT row_number() OVER (
    ORDER BY follower_count DESC NULLS LAST, ind NULLS FIRST, poster_name NULLS FIRST) AS list_position, *
FROM (SELECT DISTINCT ind, poster_name, follower_count FROM pins)"""

POST_COUNTS_CUBE = f"""{_POSTS}
SELECT grouping(country) = 0 AS by_country, grouping(age_group) = 0 AS by_age_group,
       grouping(category) = 0 AS by_category, country, age_group, category,
       count(DISTINCT ind) AS post_count, count(DISTINCT poster_name) AS poster_count
FROM complete GROUP BY CUBE (country, age_group, category) HAVING count(*) > 0"""

CATEGORY_YEAR_OVER_YEAR = f"""{_POSTS},
counts AS (
    SELECT category, "year", count(DISTINCT ind) AS posts FROM located
    WHERE category IS NOT NULL AND "year" BETWEEN 2018 AND 2022 GROUP BY ALL
), calendar AS (
    SELECT category, CAST(unnest(range(2018, 2023)) AS INTEGER) AS "year" FROM (SELECT DISTINCT category FROM counts)
)
SELECT category, "year", coalesce(posts, 0) AS post_count,
       lag(coalesce(posts, 0)) OVER (PARTITION BY category ORDER BY "year") AS previous_count,
       (post_count - previous_count) / nullif(previous_count, 0) AS growth
FROM calendar LEFT JOIN counts USING (category, "year")"""

CATEGORY_AFFINITY_BY_COUNTRY = f"""{_POSTS},
counts AS (
    SELECT country, category, count(DISTINCT ind) AS post_count FROM located
    WHERE country IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT *, post_count / sum(post_count) OVER (PARTITION BY country) AS country_share,
       country_share / (sum(post_count) OVER (PARTITION BY category) / sum(post_count) OVER ()) AS lift
FROM counts"""

MEDIA_MIX_BY_CATEGORY = f"""
SELECT category, is_image_or_video, count(DISTINCT ind) AS post_count,
       post_count / sum(count(DISTINCT ind)) OVER (PARTITION BY category) AS category_share,
       count(DISTINCT ind) FILTER (downloaded = 1) AS downloaded_posts, downloaded_posts / post_count AS download_rate
FROM ({cleaned_pins("raw_pin", "downloaded")}) WHERE ind IS NOT NULL GROUP BY category, is_image_or_video"""

MAP_GRID_TOP_CATEGORY = f"""{_POSTS},
placed AS (
    SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell, ind, category
    FROM pins JOIN raw_geo USING (ind) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), leaders AS (
    SELECT lat_cell, lon_cell, category, count(DISTINCT ind) AS posts FROM placed WHERE category IS NOT NULL
    GROUP BY lat_cell, lon_cell, category
    QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY posts DESC, category) = 1
)
SELECT lat_cell, lon_cell, post_count, category AS top_category, coalesce(posts, 0) AS top_category_posts
FROM (SELECT lat_cell, lon_cell, count(DISTINCT ind) AS post_count FROM placed GROUP BY ALL)
LEFT JOIN leaders USING (lat_cell, lon_cell)"""

SIGNUP_COHORT_ACTIVITY = f"""{_POSTS},
people AS (
    SELECT ind, (user_name, date_joined) AS person, {fn.year("date_joined")} AS join_year FROM users
    WHERE user_name IS NOT NULL AND year(date_joined) BETWEEN 2015 AND 2020
), active AS (
    SELECT join_year, {fn.year('"timestamp"')} - join_year AS years_since, count(DISTINCT person) AS active_users
    FROM people JOIN places USING (ind) WHERE year("timestamp") >= join_year GROUP BY ALL
)
SELECT *, active_users / cohort_users AS active_share
FROM active
JOIN (SELECT join_year, count(DISTINCT person) AS cohort_users FROM people GROUP BY ALL) USING (join_year)"""

ROLLING_POSTS_BY_COUNTRY = f"""{_POSTS},
daily AS (
    SELECT country, CAST("timestamp" AS DATE) AS post_date, count(DISTINCT ind) AS post_count FROM places
    WHERE ind IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT *,
       CAST(sum(post_count) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS posts_7d,
       CAST(sum(post_count) OVER timeline AS BIGINT) AS posts_to_date
FROM daily WINDOW timeline AS (PARTITION BY country ORDER BY post_date)"""

POSTER_PROFILES = f"""{_POSTS},
signed AS (SELECT * FROM pins WHERE ind IS NOT NULL AND poster_name IS NOT NULL),
favourites AS (
    SELECT poster_name, category AS favourite FROM signed WHERE category IS NOT NULL GROUP BY poster_name, category
    QUALIFY row_number() OVER (PARTITION BY poster_name ORDER BY count(DISTINCT ind) DESC, category) = 1
)
SELECT poster_name, count(DISTINCT ind) AS post_count, max(follower_count) AS max_follower_count,
       min(favourite) AS top_category, min("timestamp") AS first_post, max("timestamp") AS last_post,
       count(DISTINCT country) AS country_count
FROM signed LEFT JOIN places USING (ind) LEFT JOIN favourites USING (poster_name) GROUP BY poster_name"""

POSTER_FOLLOWER_HISTORY = f"""{_POSTS},
changes AS (
    SELECT poster_name, "timestamp" AS valid_from, max(follower_count) AS followers FROM located
    WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY poster_name, "timestamp"
    QUALIFY followers IS DISTINCT FROM lag(followers) OVER (PARTITION BY poster_name ORDER BY valid_from)
)
SELECT poster_name, valid_from, lead(valid_from) OVER (PARTITION BY poster_name ORDER BY valid_from) AS valid_to,
       followers AS follower_count
FROM changes"""

REPOST_COMMUNITIES = f"""{_POSTS},
links AS (
    SELECT DISTINCT a.poster_name AS one, b.poster_name AS other
    FROM pins a JOIN pins b ON a.image_src = b.image_src AND a.poster_name <> b.poster_name WHERE a.image_src <> ''
), reached(poster_name, origin) AS (
    SELECT DISTINCT poster_name, poster_name FROM pins WHERE poster_name IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = poster_name WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY community) AS community_size
FROM (SELECT poster_name, min(origin) AS community FROM reached GROUP BY poster_name)"""

_TAGS = f"""{_POSTS},
uses AS (SELECT ind, category, unnest({fn.parse_tags("tag_list")}) AS tag FROM pins),
post_tags AS (SELECT DISTINCT ind, tag FROM uses WHERE ind IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_posts
    FROM post_tags a JOIN post_tags b ON a.ind = b.ind AND a.tag <> b.tag GROUP BY ALL
)"""

TOP_TAGS_BY_CATEGORY = f"""{_TAGS}
SELECT category, tag, count(DISTINCT ind) AS post_count,
       CAST(row_number() OVER (PARTITION BY category ORDER BY count(DISTINCT ind) DESC, tag) AS INTEGER) AS tag_rank
FROM uses WHERE ind IS NOT NULL AND category IS NOT NULL GROUP BY category, tag QUALIFY tag_rank <= 10"""

RELATED_TAGS = f"""{_TAGS},
totals AS (SELECT tag, count(*) AS posts FROM post_tags GROUP BY tag)
SELECT tag_a, tag_b, shared_posts, shared_posts / (a.posts + b.posts - shared_posts) AS overlap
FROM links JOIN totals a ON a.tag = tag_a JOIN totals b ON b.tag = tag_b WHERE tag_a < tag_b AND shared_posts >= 3"""

_PAGE_RANK_STEPS = ",".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT tag_b AS tag, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * shared_posts / total) AS score
    FROM links JOIN (scores_{step} JOIN nodes USING (tag)) ON tag = tag_a GROUP BY tag_b
)""" for step in range(10))
TAG_IMPORTANCE = f"""{_TAGS},
nodes AS MATERIALIZED (SELECT tag_a AS tag, count(*) AS link_count, sum(shared_posts) AS total FROM links GROUP BY 1),
scores_0 AS (SELECT tag, 1 / count(*) OVER () AS score FROM nodes), {_PAGE_RANK_STEPS}
SELECT tag, link_count, score FROM nodes JOIN scores_10 USING (tag)"""

# The exact values that the three estimates are measured against.
DISTINCT_POSTERS = f"""{_POSTS}
SELECT country, "year", count(DISTINCT poster_name) AS posters FROM located
WHERE poster_name IS NOT NULL AND "year" IS NOT NULL GROUP BY GROUPING SETS ((country, "year"), (country))"""

SORTED_FOLLOWERS_BY_CATEGORY = f"""{_POSTS}
SELECT category, coalesce(list(follower_count ORDER BY follower_count) FILTER (follower_count IS NOT NULL), [])
FROM pins GROUP BY category"""

TAG_COUNTS = f"{_TAGS} SELECT tag, count(*) AS uses FROM uses GROUP BY tag"
