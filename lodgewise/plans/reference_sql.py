"""DuckDB SQL stating what some jobs return, used as independent checks.

Each constant reads the raw landing tables registered as views under their
own names (``listing_rows``, ``places``, ``country_codes``,
``cost_of_living``, ``happiness``, ``proxy_map``).  Nearest place is
computed by brute force over every (point, place) pair, which is what the
grid join in the geocoder must equal.  Jobs that parse HTML, fit models or
read the loaded warehouse have no SQL twin here.
"""

from __future__ import annotations

from lodgewise.operators.listing_files_compared import DRIFT_FEATURES
from lodgewise.schemas import LISTING_FIELDS
from pyspark.sql import types as T

_DOUBLES = [n for n, t in LISTING_FIELDS if isinstance(t, T.DoubleType)]


def _clean(name: str) -> str:
    if name in _DOUBLES:
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return name


_DAY_TYPE = "CASE WHEN contains(src_file, 'weekday') THEN 'weekday' ELSE 'weekend' END"

BRONZE_LISTINGS_SQL = (
    "SELECT " + ", ".join(_clean(n) for n, _ in LISTING_FIELDS)
    + f", {_DAY_TYPE} AS day_type FROM listing_rows"
)

NEAREST_PLACE_SQL = """
WITH pts AS (
  SELECT DISTINCT lat, lng FROM listing_rows
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
), pairs AS (
  SELECT p.lat, p.lng, g.place_id, g.name AS place_name, g.cc,
         sqrt((p.lat - g.lat) * (p.lat - g.lat) + (p.lng - g.lng) * (p.lng - g.lng)) AS d
  FROM pts p CROSS JOIN places g
), best AS (
  SELECT lat, lng, arg_min(struct_pack(place_id := place_id, place_name := place_name, cc := cc, d := d),
                           struct_pack(d := d, place_id := place_id)) AS b
  FROM pairs GROUP BY lat, lng
)
SELECT lat, lng, b.place_id AS place_id, b.place_name AS place_name, b.cc AS cc, b.d AS distance_deg FROM best
"""

COUNTRY_NAME_LOOKUP_SQL = """
SELECT p.place_id, p.cc, c.name AS country
FROM places p JOIN country_codes c ON c.alpha_2 = p.cc
"""

_GEOCODED = f"""
WITH near AS ({NEAREST_PLACE_SQL}),
lookup AS ({COUNTRY_NAME_LOOKUP_SQL}),
rows AS (
  SELECT src_file, row_index,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         CASE WHEN isnan(lng) THEN NULL ELSE lng END AS lng
  FROM listing_rows
),
geocoded AS (
  SELECT r.src_file, r.row_index, r.lat, r.lng, n.place_name AS city, k.country, n.place_id, n.distance_deg
  FROM rows r
  LEFT JOIN near n ON n.lat = r.lat AND n.lng = r.lng
  LEFT JOIN lookup k ON k.place_id = n.place_id
)
"""

GEOCODED_LISTINGS_SQL = _GEOCODED + "SELECT src_file, row_index, lat, lng, city, country FROM geocoded"

COUNTRY_METRICS_SQL = """
SELECT c.country,
       CASE WHEN isnan(c.cost_of_living_index) THEN NULL ELSE c.cost_of_living_index END AS cost_of_living_index,
       CASE WHEN isnan(c.rent_index) THEN NULL ELSE c.rent_index END AS rent_index,
       CASE WHEN isnan(c.groceries_index) THEN NULL ELSE c.groceries_index END AS groceries_index,
       CASE WHEN isnan(c.restaurant_price_index) THEN NULL ELSE c.restaurant_price_index END AS restaurant_price_index,
       CASE WHEN isnan(h.happiness_score) THEN NULL ELSE h.happiness_score END AS happiness_score,
       CASE WHEN isnan(h.economy_gdp_per_capita) THEN NULL ELSE h.economy_gdp_per_capita END AS gdp_per_capita
FROM cost_of_living c JOIN happiness h ON c.country = h.country
"""

_ENRICHED = _GEOCODED + f""",
metrics AS ({COUNTRY_METRICS_SQL}),
enriched AS (
  SELECT g.src_file, g.row_index, g.city, g.country, m.cost_of_living_index, m.rent_index,
         m.groceries_index, m.restaurant_price_index, m.happiness_score, m.gdp_per_capita
  FROM geocoded g LEFT JOIN metrics m ON m.country = g.country
)
"""

ENRICHED_LISTINGS_SQL = _ENRICHED + "SELECT * FROM enriched"

UNMATCHED_COUNTRIES_SQL = _ENRICHED + "SELECT DISTINCT country FROM enriched WHERE happiness_score IS NULL"

TARGET_ROWS_PRESENT_SQL = _ENRICHED + """
SELECT t.target, coalesce(count(e.country), 0) > 0 AS has_rows, CAST(count(e.country) AS BIGINT) AS row_count
FROM (SELECT DISTINCT target FROM proxy_map) t LEFT JOIN enriched e ON e.country = t.target
GROUP BY t.target
"""

COUNTRY_ROW_COUNTS_SQL = _GEOCODED + """
SELECT country, CAST(count(*) AS BIGINT) AS row_count FROM geocoded
WHERE country IS NOT NULL GROUP BY country ORDER BY row_count DESC, country
"""

TOP_CITIES_SQL = _GEOCODED + """
SELECT city, CAST(count(*) AS BIGINT) AS row_count FROM geocoded
WHERE city IS NOT NULL GROUP BY city ORDER BY row_count DESC, city LIMIT 5
"""

PLACE_DISTANCE_SQL = _GEOCODED + """
SELECT place_id, city, country, CAST(count(*) AS BIGINT) AS listing_rows,
       avg(distance_deg) AS mean_distance_deg, max(distance_deg) AS max_distance_deg
FROM geocoded WHERE place_id IS NOT NULL GROUP BY place_id, city, country
"""

MEAN_HAPPINESS_GDP_SQL = f"""
SELECT avg(happiness_score) AS avg_happiness_score, avg(gdp_per_capita) AS avg_gdp_per_capita
FROM ({COUNTRY_METRICS_SQL})
"""

RANKED_COUNTRY_MEANS_SQL = f"""
SELECT country, avg(happiness_score) AS mean_happiness_score, avg(gdp_per_capita) AS mean_gdp_per_capita
FROM ({COUNTRY_METRICS_SQL}) WHERE country IS NOT NULL GROUP BY country
ORDER BY mean_happiness_score DESC NULLS LAST, country
"""

DUPLICATE_ROWS_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM (
  SELECT *, count(*) AS n
  FROM ({BRONZE_LISTINGS_SQL.replace('FROM listing_rows', ', row_index FROM listing_rows')})
  GROUP BY ALL
)
"""

ROOM_TYPE_VALUES_SQL = "SELECT DISTINCT room_type FROM listing_rows"

_ORDERED_ROWS = f"""
SELECT src_file, row_index, CASE WHEN isnan(realSum) THEN NULL ELSE realSum END AS realSum, room_type,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat, CASE WHEN isnan(lng) THEN NULL ELSE lng END AS lng,
       {_DAY_TYPE} AS day_type
FROM listing_rows
"""

FIRST_ROWS_SQL = _ORDERED_ROWS + " ORDER BY src_file, row_index LIMIT 5"

LAST_ROWS_SQL = f"""
SELECT * FROM ({_ORDERED_ROWS} ORDER BY src_file DESC, row_index DESC LIMIT 5)
ORDER BY src_file, row_index
"""

FILE_QUALITY_SQL = f"""
WITH g AS (SELECT *, count(*) AS k FROM listing_rows GROUP BY ALL)
SELECT src_file, {_DAY_TYPE} AS day_type,
       CAST(sum(k) AS BIGINT) AS rows,
       CAST(sum(k - 1) AS BIGINT) AS duplicate_rows,
       CAST(sum(CASE WHEN lat IS NULL OR isnan(lat) OR lng IS NULL OR isnan(lng) THEN k ELSE 0 END) AS BIGINT) AS null_coordinates,
       CAST(sum(CASE WHEN dist IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_dist,
       CAST(sum(CASE WHEN guest_satisfaction_overall IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_satisfaction,
       CAST(sum(CASE WHEN person_capacity = 0 THEN k ELSE 0 END) AS BIGINT) AS zero_capacity,
       CAST(sum(CASE WHEN room_type IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_room_type,
       max(CASE WHEN isnan(realSum) THEN NULL ELSE realSum END) AS max_price
FROM g GROUP BY src_file
"""

_SPARK_TYPE_NAMES = {"DoubleType": "double", "StringType": "string", "BooleanType": "boolean",
                     "IntegerType": "int"}

LISTING_SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, "
    f"'{_SPARK_TYPE_NAMES[type(t).__name__]}' AS data_type, "
    + (f"CAST(count(CASE WHEN NOT isnan({name}) THEN 1 END) AS BIGINT)" if name in _DOUBLES
       else f"CAST(count({name}) AS BIGINT)")
    + " AS non_null, CAST(count(*) AS BIGINT) AS rows FROM listing_rows"
    for i, (name, t) in enumerate(LISTING_FIELDS)
) + (" UNION ALL SELECT CAST(20 AS INTEGER), 'day_type', 'string', CAST(count(*) AS BIGINT), "
     "CAST(count(*) AS BIGINT) FROM listing_rows")

_KEYED_LOOKUPS = [
    ("cost_of_living", "country"), ("happiness", "country"), ("country_codes", "alpha_2"),
    ("places", "place_id"), ("proxy_map", "target"),
]

# A lookup row compares as a whole-row struct, so NULL equals NULL.
LOOKUP_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{key}' AS key_column, CAST({key} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences, count(DISTINCT t) > 1 AS conflicting "
    f"FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    for table, key in _KEYED_LOOKUPS
)


# ---- gold reports -------------------------------------------------------------------------------
# The fact table holds one row per silver row with a city, a country and a
# room-type label; silver keeps the multiplicity of the metric join.  A double
# narrows to a decimal through its shortest text form, rounded half up.

def _narrow(name: str, precision: int, scale: int) -> str:
    return f"CAST(CAST({name} AS VARCHAR) AS DECIMAL({precision},{scale}))"


def _half_up(num: str, den: str, places: int) -> str:
    """Integer num / den rounded half away from zero, in units of 10^-places, as a double."""
    return (f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // nullif(2 * abs({den}), 0))"
            f" / {10 ** places}.0)")


def _half_up_int(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero to a whole number."""
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


_FACT = f"""
WITH near AS ({NEAREST_PLACE_SQL}),
lookup AS ({COUNTRY_NAME_LOOKUP_SQL}),
metrics AS ({COUNTRY_METRICS_SQL}),
bronze AS ({BRONZE_LISTINGS_SQL}),
silver AS (
  SELECT b.*, n.place_name AS city, k.country
  FROM bronze b
  LEFT JOIN near n ON n.lat = b.lat AND n.lng = b.lng
  LEFT JOIN lookup k ON k.place_id = n.place_id
  LEFT JOIN metrics m ON m.country = k.country
),
fact AS (
  SELECT city, country, room_type, room_shared, room_private, host_is_superhost,
         coalesce(multi = 1, false) AS is_multi_listing, coalesce(biz = 1, false) AS is_business_listing,
         day_type, {_narrow('realSum', 10, 2)} AS price, {_narrow('person_capacity', 4, 1)} AS person_capacity,
         {_narrow('guest_satisfaction_overall', 5, 2)} AS guest_satisfaction_overall,
         {_narrow('dist', 8, 4)} AS dist
  FROM silver
  WHERE city IS NOT NULL AND country IS NOT NULL AND room_type IS NOT NULL
)
"""

PRICE_BY_CITY_DAY_TYPE_SQL = _FACT + f"""
SELECT city, day_type, {_half_up(_cents('sum(price)'), 'count(price)', 2)} AS avg_price,
       CAST(count(*) AS BIGINT) AS listing_count
FROM fact GROUP BY city, day_type ORDER BY avg_price DESC, city, day_type
"""

PRICE_BY_ROOM_TYPE_SQL = _FACT + f"""
SELECT room_type, {_half_up(_cents('sum(price)'), 'count(price)', 2)} AS avg_price,
       CAST(count(*) AS BIGINT) AS listing_count
FROM fact GROUP BY room_type ORDER BY avg_price DESC, room_type
"""

SUPERHOST_COMPARISON_SQL = _FACT + f"""
SELECT host_is_superhost, {_half_up(_cents('sum(price)'), 'count(price)', 2)} AS avg_price,
       {_half_up(_cents('sum(guest_satisfaction_overall)'), 'count(guest_satisfaction_overall)', 2)}
         AS avg_satisfaction,
       CAST(count(*) AS BIGINT) AS listing_count
FROM fact GROUP BY host_is_superhost
"""

ROOM_TYPE_SHARE_BY_COUNTRY_SQL = _FACT + f"""
SELECT country, room_type, CAST(n AS BIGINT) AS listing_count,
       {_half_up('CAST(n AS HUGEINT) * 10000', 'CAST(sum(n) OVER (PARTITION BY country) AS HUGEINT)', 4)} AS share
FROM (SELECT country, room_type, count(*) AS n FROM fact GROUP BY country, room_type)
"""

PRICE_BY_CITY_ROOM_DAY_SQL = _FACT + f"""
SELECT city, country, room_type, day_type, {_half_up(_cents('sum(price)'), 'count(price)', 2)} AS avg_price,
       CAST(count(*) AS BIGINT) AS listing_count
FROM fact GROUP BY city, country, room_type, day_type
"""

# Two exact means compared through their common denominator: a/b - c/d = (a*d - c*b) / (b*d).
DAY_TYPE_PRICE_GAP_BY_CITY_SQL = _FACT + f"""
SELECT city, country, {_half_up('wd_s', 'wd_n', 2)} AS weekday_avg, {_half_up('we_s', 'we_n', 2)} AS weekend_avg,
       {_half_up('we_s * wd_n - wd_s * we_n', 'CAST(wd_n AS HUGEINT) * we_n', 2)} AS gap
FROM (
  SELECT city, country,
         {_cents("sum(CASE WHEN day_type = 'weekday' THEN price END)")} AS wd_s,
         count(CASE WHEN day_type = 'weekday' THEN price END) AS wd_n,
         {_cents("sum(CASE WHEN day_type = 'weekend' THEN price END)")} AS we_s,
         count(CASE WHEN day_type = 'weekend' THEN price END) AS we_n
  FROM fact GROUP BY city, country
)
"""

# premium = (a/b) / (c/d) - 1 = (a*d - c*b) / (c*b), with sums in cents.
SUPERHOST_PREMIUM_BY_CITY_SQL = _FACT + f"""
SELECT city, country, {_half_up('sh_s', 'sh_n', 2)} AS avg_price_superhost,
       {_half_up('ot_s', 'ot_n', 2)} AS avg_price_other,
       {_half_up('(sh_s * ot_n - ot_s * sh_n) * 10000', 'ot_s * sh_n', 4)} AS premium
FROM (
  SELECT city, country,
         {_cents("sum(CASE WHEN host_is_superhost THEN price END)")} AS sh_s,
         count(CASE WHEN host_is_superhost THEN price END) AS sh_n,
         {_cents("sum(CASE WHEN NOT host_is_superhost THEN price END)")} AS ot_s,
         count(CASE WHEN NOT host_is_superhost THEN price END) AS ot_n
  FROM fact GROUP BY city, country
)
"""

# Each ratio in units of 10^-19, rounded half up: price / capacity = cents * 10^18 / tenths.
PRICE_PER_GUEST_SQL = _FACT + f"""
SELECT city, {_half_up('sum(r)', f'CAST(count(r) AS HUGEINT) * {10 ** 17}', 2)} AS avg_price_per_guest
FROM (
  SELECT city, CASE WHEN person_capacity <> 0 THEN
           {_half_up_int(_cents('price') + f' * {10 ** 18}', 'CAST(person_capacity * 10 AS HUGEINT)')} END AS r
  FROM fact
) GROUP BY city ORDER BY avg_price_per_guest DESC NULLS LAST, city
"""

DISTANCE_PRICE_CORRELATION_SQL = _FACT + """
SELECT city, round(CASE WHEN stddev_pop(x) * stddev_pop(y) <> 0
                        THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END, 3) AS dist_price_correlation
FROM (SELECT city, country, CAST(coalesce(dist, 0) AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y FROM fact)
GROUP BY city, country ORDER BY dist_price_correlation ASC NULLS FIRST, city
"""

NAMESAKE_CITIES_SQL = _FACT.replace("fact AS (", "unused AS (") + """
SELECT city, CAST(count(*) AS BIGINT) AS country_count, list(country ORDER BY country) AS countries
FROM (SELECT DISTINCT city, country FROM silver WHERE city IS NOT NULL AND country IS NOT NULL)
GROUP BY city HAVING count(*) > 1
"""

WAREHOUSE_ROW_COUNTS_SQL = _FACT + """
SELECT
  (SELECT CAST(count(DISTINCT country) AS BIGINT) FROM silver) AS country_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT city, country FROM silver
     WHERE city IS NOT NULL AND country IS NOT NULL)) AS city_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT room_type, room_shared, room_private FROM silver
     WHERE room_type IS NOT NULL)) AS room_type_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT host_is_superhost, coalesce(multi = 1, false),
     coalesce(biz = 1, false) FROM silver)) AS host_profile_count,
  (SELECT CAST(count(DISTINCT day_type) AS BIGINT) FROM silver) AS day_type_count,
  (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_row_count
"""

RECONCILE_ROW_COUNTS_SQL = _FACT + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM silver) AS silver_row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS gold_row_count
"""

PRICE_QUANTILES_BY_CITY_SQL = _FACT + """
SELECT city, country, day_type, CAST(count(*) AS BIGINT) AS listings,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75
FROM fact GROUP BY city, country, day_type
"""

QUARANTINE_SQL = _FACT + """
SELECT CASE WHEN country IS NULL THEN 'no_country' WHEN city IS NULL THEN 'no_city'
            WHEN room_type IS NULL THEN 'no_room_type' ELSE 'no_day_type' END AS reason,
       realSum, room_type, day_type, lat, lng, city, country
FROM silver WHERE country IS NULL OR city IS NULL OR room_type IS NULL OR day_type IS NULL
"""

_NUMERIC_STATS = [
    ("count", "CAST(count({c}) AS DOUBLE)"), ("mean", "avg({c})"),
    ("std", "CASE WHEN count({c}) > 1 THEN stddev_samp({c}) END"), ("min", "CAST(min({c}) AS DOUBLE)"),
    ("25%", "quantile_cont({c}, 0.25)"), ("50%", "quantile_cont({c}, 0.5)"),
    ("75%", "quantile_cont({c}, 0.75)"), ("max", "CAST(max({c}) AS DOUBLE)"),
]


def _describe_numeric(c: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{stat}' AS statistic, CAST({expr.format(c=c)} AS DOUBLE) AS num_value, "
        f"CAST(NULL AS VARCHAR) AS text_value FROM bronze"
        for stat, expr in _NUMERIC_STATS
    )


def _describe_text(c: str) -> str:
    counts = (f"(SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM bronze "
              f"WHERE {c} IS NOT NULL GROUP BY {c})")
    return (
        f"SELECT '{c}', 'count', CAST(count({c}) AS DOUBLE), NULL FROM bronze UNION ALL "
        f"SELECT '{c}', 'unique', CAST(count(DISTINCT {c}) AS DOUBLE), NULL FROM bronze UNION ALL "
        f"SELECT '{c}', 'freq', CAST(max(n) AS DOUBLE), NULL FROM {counts} UNION ALL "
        f"SELECT '{c}', 'top', NULL, arg_min(v, struct_pack(m := -n, v := v)) FROM {counts}"
    )


_BRONZE_COLUMNS = [n for n, _ in LISTING_FIELDS] + ["day_type"]
_TEXT_COLUMNS = {n for n, t in LISTING_FIELDS if isinstance(t, (T.StringType, T.BooleanType))} | {"day_type"}

DESCRIBE_LISTINGS_SQL = f"WITH bronze AS ({BRONZE_LISTINGS_SQL}) " + " UNION ALL ".join(
    _describe_text(c) if c in _TEXT_COLUMNS else _describe_numeric(c) for c in _BRONZE_COLUMNS
)

# The greatest distance between two cumulative shares lies at one of the values.
LISTING_FILE_DRIFT_SQL = """
WITH cells AS (
  UNPIVOT (SELECT src_file, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DRIFT_FEATURES) + """ FROM listing_rows)
  ON """ + ", ".join(DRIFT_FEATURES) + """ INTO NAME feature VALUE v
), vals AS (SELECT * FROM cells WHERE NOT isnan(v)),
files AS (SELECT DISTINCT src_file FROM listing_rows),
steps AS (SELECT DISTINCT feature, v FROM vals),
counts AS (SELECT feature, v, src_file, count(*) AS n FROM vals GROUP BY ALL),
grid AS (
  SELECT f.src_file, s.feature, s.v, coalesce(c.n, 0) AS mine, t.n - coalesce(c.n, 0) AS others
  FROM files f CROSS JOIN steps s
  JOIN (SELECT feature, v, sum(n) AS n FROM counts GROUP BY ALL) t ON t.feature = s.feature AND t.v = s.v
  LEFT JOIN counts c ON c.feature = s.feature AND c.v = s.v AND c.src_file = f.src_file
), running AS (
  SELECT src_file, feature, sum(mine) OVER w AS mine, sum(others) OVER w AS others,
         sum(mine) OVER a AS all_mine, sum(others) OVER a AS all_others
  FROM grid WINDOW a AS (PARTITION BY src_file, feature), w AS (PARTITION BY src_file, feature ORDER BY v)
), gaps AS (
  SELECT src_file, feature, max(abs(mine / nullif(all_mine, 0) - others / nullif(all_others, 0))) AS gap
  FROM running GROUP BY ALL
), medians AS (
  SELECT f.src_file, v.feature,
         count(*) FILTER (v.src_file = f.src_file) AS file_values, count(*) FILTER (v.src_file <> f.src_file) AS other_values,
         median(v.v) FILTER (v.src_file = f.src_file) AS file_median, median(v.v) FILTER (v.src_file <> f.src_file) AS other_median
  FROM files f CROSS JOIN vals v GROUP BY ALL
)
SELECT f.src_file, n.feature, coalesce(file_values, 0) AS file_values, coalesce(other_values, 0) AS other_values,
       file_median, other_median, gap
FROM files f CROSS JOIN (SELECT unnest([""" + ", ".join(f"'{c}'" for c in DRIFT_FEATURES) + """]) AS feature) n
LEFT JOIN medians m ON m.src_file = f.src_file AND m.feature = n.feature
LEFT JOIN gaps g ON g.src_file = f.src_file AND g.feature = n.feature
"""

BEST_VALUE_LISTINGS_SQL = """
WITH offers AS (
  SELECT *, lower(trim(room_type)) AS label FROM listing_rows
  WHERE room_type IS NOT NULL AND NOT isnan(realSum) AND NOT isnan(guest_satisfaction_overall)
    AND NOT isnan(dist) AND NOT isnan(person_capacity)
)
SELECT src_file, row_index, room_type, realSum, guest_satisfaction_overall, dist, person_capacity, lat, lng
FROM offers a
WHERE NOT EXISTS (
  SELECT 1 FROM offers b
  WHERE b.src_file = a.src_file AND b.label = a.label AND b.realSum <= a.realSum AND b.dist <= a.dist
    AND b.guest_satisfaction_overall >= a.guest_satisfaction_overall AND b.person_capacity >= a.person_capacity
    AND (b.realSum < a.realSum OR b.dist < a.dist OR b.guest_satisfaction_overall > a.guest_satisfaction_overall
         OR b.person_capacity > a.person_capacity))
"""

REPAIRED_LISTINGS_SQL = """
WITH landed AS (SELECT src_file, row_index, """ + ", ".join(_clean(n) for n, _ in LISTING_FIELDS) + """ FROM listing_rows),
centres AS (
  SELECT src_file, median(lat) AS mid_lat, median(lng) AS mid_lng FROM landed
  WHERE isfinite(lat) AND isfinite(lng) GROUP BY src_file
), spellings AS (
  SELECT room_type, lower(trim(room_type)) AS label, count(*) AS n FROM landed WHERE room_type IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT room_type, first_value(room_type) OVER (PARTITION BY label ORDER BY n DESC, room_type) AS usual_label FROM spellings
), judged AS (
  SELECT l.*, u.usual_label, coalesce(
           isfinite(lat) AND isfinite(lng)
           AND sqrt((lng - mid_lat) ** 2 + (lat - mid_lng) ** 2) < sqrt((lat - mid_lat) ** 2 + (lng - mid_lng) ** 2), false) AS swapped
  FROM landed l LEFT JOIN centres c ON c.src_file = l.src_file LEFT JOIN usual u ON u.room_type = l.room_type
)
SELECT src_file, row_index, """ + ", ".join(
    {"room_type": "usual_label AS room_type", "lat": "CASE WHEN swapped THEN lng ELSE lat END AS lat",
     "lng": "CASE WHEN swapped THEN lat ELSE lng END AS lng"}.get(n, n) for n, _ in LISTING_FIELDS) + """,
  swapped AS coordinates_swapped, coalesce(room_type <> usual_label, false) AS label_changed
FROM judged
"""
