"""The jobs' results stated as plain SQL over the raw tables.

Each constant is a self-contained DuckDB query over views named ``listings``,
``property_sales`` and ``weather_sheet``.  They restate the cleaning rules and
metrics independently of the Spark plans (no map-side tricks, the listing-sale
pairs built in full), so the tests can check the Spark jobs against them.
The reporting date is the jobs' (2025-12-31) and the weather skips 9 rows.

Differences between the engines are handled explicitly: DuckDB rounds when
casting to an integer (so ``trunc`` first), sorts NULLs last (so ``NULLS
FIRST``), divides by zero to infinity (so ``NULLIF``), and rounds doubles
through ``DECIMAL(38,10)`` to round half up as Spark does.
"""

from __future__ import annotations

from estatelake.functions.areas import BOROUGH_NAMES
from estatelake.functions.calendar import SEASON_MONTHS
from estatelake.functions.parsing import DECIMAL_TEXT, ISO_DAY_TEXT, SALE_DATE_TEXT

_INT_PART = r"^\s*([+-]?[0-9]*)"


def _int_text(col: str) -> str:
    whole = f"regexp_extract({col}, '{_INT_PART}', 1)"
    return (f"CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT}') THEN TRY_CAST("
            f"CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS INTEGER) END")


def _num_text(col: str, to: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT}') THEN "
            f"TRY_CAST(regexp_extract({col}, '{DECIMAL_TEXT}', 1) AS {to}) END")


def _round2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def _borough(col: str) -> str:
    arms = " ".join(f"WHEN {code} THEN '{name}'" for code, name in BOROUGH_NAMES.items())
    return f"CASE {col} {arms} ELSE 'Unknown' END"


def _season(month_expr: str) -> str:
    arms = " ".join(f"WHEN {month_expr} IN ({', '.join(map(str, months))}) THEN '{name}'"
                    for name, months in SEASON_MONTHS.items())
    return f"CASE {arms} END"


def _area(col: str) -> str:
    return f"upper(trim({col}))"


SILVER_LISTINGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listings),
r AS (SELECT * FROM d WHERE price IS NOT NULL AND neighbourhood_group IS NOT NULL
      AND availability_365 IS NOT NULL),
c AS (SELECT id, name, host_id, host_name, neighbourhood_group, neighbourhood,
        CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude, room_type,
        {_int_text('price')} AS price,
        TRY_CAST(minimum_nights AS INTEGER) AS minimum_nights,
        TRY_CAST(number_of_reviews AS INTEGER) AS number_of_reviews,
        last_review,
        TRY_CAST(trunc(reviews_per_month) AS INTEGER) AS reviews_per_month,
        TRY_CAST(availability_365 AS INTEGER) AS availability_365,
        last_scraped
      FROM r)
SELECT * FROM c
WHERE price > 20 AND minimum_nights >= 1 AND number_of_reviews > 0
  AND availability_365 > 30 AND availability_365 <= 365
"""

SILVER_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM property_sales),
r AS (SELECT * FROM d WHERE borough IS NOT NULL AND sale_price IS NOT NULL),
c AS (SELECT * REPLACE ({_int_text('sale_price')} AS sale_price,
                        {_int_text('land_square_feet')} AS land_square_feet,
                        {_int_text('gross_square_feet')} AS gross_square_feet,
                        TRY_CAST(year_built AS INTEGER) AS year_built)
      FROM r),
f AS (SELECT * FROM c WHERE sale_price > 10000 AND gross_square_feet > 0 AND land_square_feet > 0
      AND year_built >= 1800 AND year_built <= 2025)
SELECT borough, upper(neighborhood) AS neighborhood, building_class_category, tax_class_at_present,
       block, lot, building_class_at_present, address, apartment_number, zip_code,
       residential_units, commercial_units, total_units, land_square_feet, gross_square_feet,
       year_built, tax_class_at_time_of_sale, building_class_at_time_of_sale, sale_price,
       CASE WHEN regexp_matches(sale_date, '{SALE_DATE_TEXT}')
            THEN CAST(try_strptime(regexp_extract(sale_date, '{SALE_DATE_TEXT}', 1), '%Y-%m-%d') AS DATE)
       END AS sale_date,
       {_borough('borough')} AS borough_name
FROM f
"""

SILVER_WEATHER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM weather_sheet),
n AS (SELECT *, row_number() OVER (ORDER BY location ASC NULLS FIRST, new_york1 ASC NULLS FIRST,
                                  new_york2 ASC NULLS FIRST, new_york3 ASC NULLS FIRST) AS rn FROM d),
k AS (SELECT * FROM n WHERE rn > 9),
v AS (SELECT CASE WHEN regexp_matches(location, '{ISO_DAY_TEXT}')
                  THEN CAST(try_strptime(location, '%Y-%m-%dT%H:%M:%S') AS DATE) END AS date,
             {_num_text('new_york1', 'FLOAT')} AS hi,
             {_num_text('new_york2', 'FLOAT')} AS lo,
             {_num_text('new_york3', 'FLOAT')} AS mid,
             {_num_text('new_york3', 'DOUBLE')} AS mean_d
      FROM k)
SELECT date, hi AS maximum_temperature, lo AS minimum_temperature, mean_d AS mean_temperature,
       {_season('month(date)')} AS season
FROM v
WHERE date IS NOT NULL AND hi > 0 AND hi < 50 AND lo > -20 AND lo < 50 AND mid > -20 AND mid < 50
  AND lo <= hi AND mid >= lo AND mid <= hi
"""

_SILVER = f"""silver_listings AS ({SILVER_LISTINGS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_weather AS ({SILVER_WEATHER_SQL})"""

_STATS = f"""nstats AS (
  SELECT {_area('neighbourhood')} AS area, neighbourhood_group, min(neighbourhood) AS neighbourhood,
         count(*) AS listing_count, avg(price) AS avg_rental_price,
         avg(number_of_reviews) AS avg_reviews, avg(availability_365) AS avg_availability
  FROM silver_listings GROUP BY 1, 2),
pstats AS (
  SELECT {_area('neighborhood')} AS area, borough_name, min(neighborhood) AS neighborhood,
         avg(sale_price) AS avg_sale_price, count(*) AS sales_count
  FROM silver_sales GROUP BY 1, 2),
opps AS (
  SELECT p.neighborhood, p.borough_name, p.avg_sale_price, n.avg_rental_price,
         n.avg_rental_price * 365 * 0.7 / NULLIF(p.avg_sale_price, 0) * 100 AS rental_yield,
         p.avg_sale_price / NULLIF(n.avg_rental_price * 12, 0) AS price_to_rent_ratio,
         (365 - n.avg_availability) / 365 * 100 AS occupancy_rate,
         n.listing_count, p.sales_count
  FROM nstats n JOIN pstats p ON n.area = p.area AND n.neighbourhood_group = p.borough_name)"""


def _with(body: str, extra: str = "") -> str:
    ctes = _SILVER + ",\n" + _STATS + ("," + extra if extra else "")
    return f"WITH {ctes}\n{body}"


def _band(col: str) -> str:
    return (f"CASE WHEN {col} < 3 THEN 'Low' WHEN {col} < 5 THEN 'Moderate' "
            f"WHEN {col} <= 7 THEN 'Good' WHEN {col} > 7 THEN 'High' END")


CLEAN_LISTINGS_SQL = _with("SELECT * FROM silver_listings")
CLEAN_PROPERTY_SALES_SQL = _with("SELECT * FROM silver_sales")
CLEAN_WEATHER_SQL = _with("SELECT * FROM silver_weather")

BOROUGH_SALE_PRICES_SQL = _with(f"""
SELECT borough_name, {_round2('avg(sale_price)')} AS avg_property_price
FROM silver_sales GROUP BY borough_name""")

_BOROUGH_REVENUE = f"""rev AS (
  SELECT borough_name, avg_availability_365, avg_nightly_price,
         {_round2('avg_nightly_price * avg_availability_365 * 0.8')} AS estimated_annual_revenue
  FROM (SELECT neighbourhood_group AS borough_name,
               {_round2('avg(availability_365)')} AS avg_availability_365,
               {_round2('avg(price)')} AS avg_nightly_price
        FROM silver_listings GROUP BY neighbourhood_group)),
prices AS (SELECT borough_name, {_round2('avg(sale_price)')} AS avg_property_price
           FROM silver_sales GROUP BY borough_name),
roi AS (SELECT r.borough_name, p.avg_property_price, r.estimated_annual_revenue,
               {_round2('r.estimated_annual_revenue / NULLIF(p.avg_property_price, 0) * 100')} AS roi
        FROM rev r JOIN prices p ON r.borough_name = p.borough_name)"""

BOROUGH_REVENUE_SQL = _with("SELECT * FROM rev", _BOROUGH_REVENUE)
PROPERTY_REVENUE_SQL = _with("SELECT * FROM roi", _BOROUGH_REVENUE)
BOROUGH_ROI_BANDS_SQL = _with(f"SELECT *, {_band('roi')} AS roi_band FROM roi", _BOROUGH_REVENUE)

NEIGHBORHOOD_STATS_SQL = _with("""
SELECT neighbourhood, neighbourhood_group, listing_count, avg_rental_price, avg_reviews, avg_availability
FROM nstats""")

PROPERTY_STATS_SQL = _with("SELECT neighborhood, borough_name, avg_sale_price, sales_count FROM pstats")

RENTAL_YIELD_BY_AREA_SQL = _with("""
SELECT n.neighbourhood, n.neighbourhood_group, n.avg_rental_price, p.avg_sale_price,
       n.avg_rental_price * 365 * 0.7 / NULLIF(p.avg_sale_price, 0) * 100 AS rental_yield
FROM nstats n JOIN pstats p ON n.area = p.area AND n.neighbourhood_group = p.borough_name""")

INVESTMENT_OPPORTUNITIES_SQL = _with("SELECT * FROM opps")

_SCORE = "rental_yield + 100 / NULLIF(price_to_rent_ratio, 0) + occupancy_rate / 2"

YIELD_BANDS_SQL = _with(f"SELECT neighborhood, borough_name, rental_yield, {_band('rental_yield')} AS yield_band FROM opps")
AREA_SCORECARD_SQL = _with(f"SELECT *, {_SCORE} AS investment_score, {_band('rental_yield')} AS yield_band FROM opps")

_OPP_COLS = ("neighborhood", "borough_name", "avg_sale_price", "avg_rental_price", "rental_yield",
             "price_to_rent_ratio", "occupancy_rate", "listing_count", "sales_count")


def _order_rest(first: list[str], cols: tuple[str, ...]) -> str:
    rest = [f"{c} ASC NULLS FIRST" for c in cols if c not in [f.split()[0] for f in first]]
    return ", ".join(first + rest)


HIGH_DEMAND_NEIGHBORHOODS_SQL = _with(f"""
SELECT neighbourhood, neighbourhood_group, listing_count, avg_rental_price, avg_reviews, avg_availability
FROM nstats ORDER BY {_order_rest(['listing_count DESC NULLS LAST', 'avg_rental_price DESC NULLS LAST'],
                                  ('neighbourhood', 'neighbourhood_group', 'avg_reviews', 'avg_availability'))}
LIMIT 10""")

TOP_AREAS_BY_YIELD_SQL = _with(f"""
SELECT * FROM opps ORDER BY {_order_rest(['rental_yield DESC NULLS LAST'], _OPP_COLS)} LIMIT 10""")

TOP_AREAS_BY_OCCUPANCY_SQL = _with(f"""
SELECT * FROM opps ORDER BY {_order_rest(['occupancy_rate DESC NULLS LAST', 'listing_count DESC NULLS LAST'],
                                         _OPP_COLS)} LIMIT 10""")

TOP_AREAS_BY_SCORE_SQL = _with(f"""
SELECT * FROM (SELECT *, {_SCORE} AS investment_score FROM opps)
ORDER BY {_order_rest(['investment_score DESC NULLS LAST'], _OPP_COLS)} LIMIT 10""")

_SALE_SCORES = f"""scored_sales AS (
  SELECT s.address, s.neighborhood, s.borough_name, s.sale_price, s.building_class_category,
         o.avg_sale_price AS area_avg_sale_price, o.rental_yield, o.price_to_rent_ratio, o.occupancy_rate,
         (s.sale_price - o.avg_sale_price) / NULLIF(o.avg_sale_price, 0) * 100 AS price_difference_percentage,
         {_area('s.neighborhood')} AS area
  FROM silver_sales s JOIN opps o
    ON {_area('s.neighborhood')} = {_area('o.neighborhood')} AND s.borough_name = o.borough_name),
prop AS (
  SELECT *, rental_yield + 100 / NULLIF(price_to_rent_ratio, 0) + occupancy_rate / 2
            - abs(price_difference_percentage) AS property_score FROM scored_sales),
ranked_prop AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY property_score DESC NULLS LAST) AS INTEGER) AS rank
  FROM prop)"""

_TOP_PROPERTY_COLS = ("address", "neighborhood", "borough_name", "sale_price", "building_class_category",
                      "rental_yield", "price_to_rent_ratio", "occupancy_rate", "property_score")

RANKED_PROPERTIES_SQL = _with(f"""
SELECT {', '.join(_TOP_PROPERTY_COLS)}, rank FROM ranked_prop WHERE rank <= 3""", _SALE_SCORES)

TOP_PROPERTIES_SQL = _with(f"""
SELECT {', '.join(_TOP_PROPERTY_COLS)} FROM ranked_prop WHERE rank <= 3
ORDER BY {_order_rest(['property_score DESC NULLS LAST'], _TOP_PROPERTY_COLS)} LIMIT 10""", _SALE_SCORES)

SALE_PRICE_GAPS_SQL = _with("""
SELECT address, neighborhood, borough_name, sale_price, area_avg_sale_price AS avg_sale_price,
       price_difference_percentage FROM scored_sales""", _SALE_SCORES)

_LISTING_COLS = ("id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude",
                 "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
                 "reviews_per_month", "availability_365", "last_scraped")

_LISTING_SCORES = f"""scored_listings AS (
  SELECT {', '.join('l.' + c for c in _LISTING_COLS)}, {', '.join('o.' + c for c in _OPP_COLS)},
         (l.price - o.avg_rental_price) / NULLIF(o.avg_rental_price, 0) * 100 AS price_difference_percentage,
         {_area('l.neighbourhood')} AS area
  FROM silver_listings l JOIN opps o
    ON {_area('l.neighbourhood')} = {_area('o.neighborhood')} AND l.neighbourhood_group = o.borough_name),
lscore AS (
  SELECT *, rental_yield + occupancy_rate / 2 + number_of_reviews / 10
            - abs(price_difference_percentage) AS airbnb_score FROM scored_listings),
ranked_lst AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY airbnb_score DESC NULLS LAST) AS INTEGER) AS rank
  FROM lscore)"""

_TOP_LISTING_COLS = _LISTING_COLS + _OPP_COLS + ("price_difference_percentage", "airbnb_score", "rank")

TOP_LISTINGS_SQL = _with(f"""
SELECT {', '.join(_TOP_LISTING_COLS)} FROM ranked_lst WHERE rank <= 3
ORDER BY {_order_rest(['airbnb_score DESC NULLS LAST'], _TOP_LISTING_COLS)} LIMIT 10""", _LISTING_SCORES)

RANKED_LISTINGS_SQL = _with("""
SELECT id, name, neighbourhood, neighbourhood_group, price, room_type, rental_yield, occupancy_rate,
       number_of_reviews, airbnb_score, rank
FROM ranked_lst WHERE rank <= 3""", _LISTING_SCORES)

LISTING_PRICE_GAPS_SQL = _with("""
SELECT id, neighbourhood, neighbourhood_group, price, avg_rental_price, price_difference_percentage
FROM scored_listings""", _LISTING_SCORES)

UNMATCHED_AREAS_SQL = _with("""
SELECT 'listings_only' AS side, n.area AS area_name, n.neighbourhood_group AS borough, n.listing_count AS row_count
FROM nstats n WHERE NOT EXISTS (SELECT 1 FROM pstats p WHERE p.area = n.area AND p.borough_name = n.neighbourhood_group)
UNION ALL
SELECT 'sales_only', p.area, p.borough_name, p.sales_count
FROM pstats p WHERE NOT EXISTS (SELECT 1 FROM nstats n WHERE p.area = n.area AND p.borough_name = n.neighbourhood_group)""")

NEIGHBOURHOOD_SPELLINGS_SQL = _with(f"""
SELECT 'listings' AS source, neighbourhood_group AS borough, neighbourhood AS spelling,
       {_area('neighbourhood')} AS area_name, count(*) AS row_count
FROM silver_listings WHERE neighbourhood IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'sales', borough_name, neighborhood, {_area('neighborhood')}, count(*)
FROM silver_sales WHERE neighborhood IS NOT NULL GROUP BY 1, 2, 3, 4""")

_RENTALS = f"""pairs AS (
  SELECT l.id, l.neighbourhood, l.neighbourhood_group, l.price, s.sale_date, s.sale_price,
         s.building_class_category
  FROM silver_listings l JOIN silver_sales s
    ON {_area('l.neighbourhood')} = {_area('s.neighborhood')} AND l.neighbourhood_group = s.borough_name),
trends AS (
  SELECT w.season, CAST(month(p.sale_date) AS INTEGER) AS month, avg(p.price) AS avg_rental_price,
         avg(w.mean_temperature) AS avg_temperature, count(*) AS rental_count
  FROM pairs p JOIN silver_weather w ON p.sale_date = w.date
  GROUP BY 1, 2)"""

RENTAL_PAIR_COUNTS_SQL = _with("""
SELECT n.area AS area_name, n.neighbourhood_group AS borough_name, n.listing_count, p.sales_count,
       n.listing_count * p.sales_count AS pair_count
FROM (SELECT area, neighbourhood_group, count(*) AS listing_count FROM nstats_rows GROUP BY 1, 2) n
JOIN (SELECT area, borough_name, count(*) AS sales_count FROM pstats_rows GROUP BY 1, 2) p
  ON n.area = p.area AND n.neighbourhood_group = p.borough_name""", f"""
nstats_rows AS (SELECT {_area('neighbourhood')} AS area, neighbourhood_group FROM silver_listings
                WHERE neighbourhood IS NOT NULL),
pstats_rows AS (SELECT {_area('neighborhood')} AS area, borough_name FROM silver_sales
                WHERE neighborhood IS NOT NULL)""")
SEASONAL_TRENDS_SQL = _with("SELECT * FROM trends", _RENTALS)

PEAK_MONTHS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY rental_count DESC, season ASC NULLS FIRST, month ASC NULLS FIRST,
             avg_rental_price ASC NULLS FIRST, avg_temperature ASC NULLS FIRST) AS INTEGER) AS position,
       season, month, avg_rental_price, avg_temperature, rental_count
FROM trends ORDER BY position""", _RENTALS)

OFF_SEASON_MONTHS_SQL = _with("""
SELECT season, month, avg_rental_price, avg_temperature, rental_count FROM trends
ORDER BY rental_count ASC NULLS FIRST, season ASC NULLS FIRST, month ASC NULLS FIRST,
         avg_rental_price ASC NULLS FIRST, avg_temperature ASC NULLS FIRST LIMIT 3""", _RENTALS)

PROPERTY_TYPES_SQL = _with(f"""
SELECT {_area('neighbourhood')} AS neighbourhood, building_class_category, count(*) AS count
FROM pairs
WHERE {_area('neighbourhood')} IN (
  SELECT {_area('neighbourhood')} FROM (
    SELECT neighbourhood FROM nstats
    ORDER BY listing_count DESC, avg_rental_price DESC, neighbourhood ASC NULLS FIRST,
             neighbourhood_group ASC NULLS FIRST, avg_reviews ASC NULLS FIRST, avg_availability ASC NULLS FIRST
    LIMIT 10))
GROUP BY 1, 2""", _RENTALS)

WEATHER_TRENDS_SQL = _with("""
SELECT season, CAST(month(date) AS INTEGER) AS month, avg(maximum_temperature) AS avg_max_temperature,
       avg(minimum_temperature) AS avg_min_temperature, avg(mean_temperature) AS avg_mean_temperature,
       count(*) AS day_count
FROM silver_weather GROUP BY 1, 2""")

DAILY_SALES_WEATHER_SQL = _with(f"""
SELECT s.sale_date, {_season('month(s.sale_date)')} AS season, s.sales_count, s.avg_sale_price,
       w.avg_mean_temperature
FROM (SELECT sale_date, count(*) AS sales_count, avg(sale_price) AS avg_sale_price
      FROM silver_sales WHERE sale_date IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT date, avg(mean_temperature) AS avg_mean_temperature FROM silver_weather GROUP BY 1) w
  ON s.sale_date = w.date""")

MONTHLY_SALES_WEATHER_SQL = _with(f"""
SELECT m.month, {_season('m.month')} AS season, coalesce(s.sales_count, 0) AS sales_count,
       s.avg_sale_price, w.avg_mean_temperature
FROM (SELECT CAST(month(sale_date) AS INTEGER) AS month FROM silver_sales WHERE sale_date IS NOT NULL
      UNION SELECT CAST(month(date) AS INTEGER) FROM silver_weather) m
LEFT JOIN (SELECT CAST(month(sale_date) AS INTEGER) AS month, count(*) AS sales_count,
                  avg(sale_price) AS avg_sale_price
           FROM silver_sales WHERE sale_date IS NOT NULL GROUP BY 1) s ON s.month = m.month
LEFT JOIN (SELECT CAST(month(date) AS INTEGER) AS month, avg(mean_temperature) AS avg_mean_temperature
           FROM silver_weather GROUP BY 1) w ON w.month = m.month""")

WEATHER_GAPS_SQL = _with("""
SELECT CAST(d AS DATE) AS date
FROM (SELECT min(date) AS lo, max(date) AS hi FROM silver_weather) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
WHERE b.lo IS NOT NULL AND CAST(d AS DATE) NOT IN (SELECT date FROM silver_weather)""")

MONTHLY_SALES_SQL = _with("""
SELECT borough_name, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales_count,
       CAST(sum(sale_price) AS BIGINT) AS total_sale_price, avg(sale_price) AS avg_sale_price
FROM silver_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2""")

YEARLY_BOROUGH_PRICES_SQL = _with("""
SELECT borough_name, CAST(year(sale_date) AS INTEGER) AS sale_year, count(*) AS sales_count,
       avg(sale_price) AS avg_sale_price
FROM silver_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2""")

YEARLY_AREA_PRICES_SQL = _with(f"""
SELECT y.*, (y.avg_sale_price - p.avg_sale_price) / NULLIF(p.avg_sale_price, 0) * 100 AS change_pct
FROM (SELECT {_area('neighborhood')} AS area_name, borough_name, CAST(year(sale_date) AS INTEGER) AS sale_year,
             count(*) AS sales_count, avg(sale_price) AS avg_sale_price
      FROM silver_sales WHERE sale_date IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2, 3) y
LEFT JOIN (SELECT {_area('neighborhood')} AS area_name, borough_name, CAST(year(sale_date) AS INTEGER) AS sale_year,
                  avg(sale_price) AS avg_sale_price
           FROM silver_sales WHERE sale_date IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2, 3) p
  ON p.area_name = y.area_name AND p.borough_name = y.borough_name AND p.sale_year = y.sale_year - 1""")

BUILDING_CLASS_PRICES_SQL = _with("""
SELECT borough_name, trim(building_class_category) AS building_class_category, count(*) AS sales_count,
       avg(sale_price) AS avg_sale_price
FROM silver_sales GROUP BY 1, 2""")

ROOM_TYPE_PRICES_SQL = _with("""
SELECT neighbourhood_group, room_type, count(*) AS listing_count, avg(price) AS avg_price,
       avg(availability_365) AS avg_availability
FROM silver_listings GROUP BY 1, 2""")


# ----------------------------------------------------------------- quarantine

_RAW_LISTING_COLS = _LISTING_COLS
_RAW_SALES_COLS = ("_c0", "borough", "neighborhood", "building_class_category", "tax_class_at_present", "block",
                   "lot", "building_class_at_present", "address", "apartment_number", "zip_code",
                   "residential_units", "commercial_units", "total_units", "land_square_feet",
                   "gross_square_feet", "year_built", "tax_class_at_time_of_sale",
                   "building_class_at_time_of_sale", "sale_price", "sale_date")
_RAW_WEATHER_COLS = ("location", "new_york1", "new_york2", "new_york3")


def _copies(table: str, cols: tuple[str, ...]) -> str:
    return f"SELECT *, row_number() OVER (PARTITION BY {', '.join(cols)}) AS copy_no FROM {table}"


TAGGED_LISTINGS_SQL = f"""
SELECT {', '.join(_RAW_LISTING_COLS)},
  CASE WHEN copy_no > 1 THEN 'duplicate'
       WHEN price IS NULL OR neighbourhood_group IS NULL OR availability_365 IS NULL THEN 'missing_required'
       WHEN NOT coalesce({_int_text('price')} > 20, false) THEN 'price'
       WHEN NOT coalesce(TRY_CAST(minimum_nights AS INTEGER) >= 1, false) THEN 'minimum_nights'
       WHEN NOT coalesce(TRY_CAST(number_of_reviews AS INTEGER) > 0, false) THEN 'number_of_reviews'
       WHEN NOT coalesce(TRY_CAST(availability_365 AS INTEGER) > 30
                         AND TRY_CAST(availability_365 AS INTEGER) <= 365, false) THEN 'availability'
  END AS reject_reason
FROM ({_copies('listings', _RAW_LISTING_COLS)})"""

TAGGED_SALES_SQL = f"""
SELECT {', '.join(_RAW_SALES_COLS)},
  CASE WHEN copy_no > 1 THEN 'duplicate'
       WHEN borough IS NULL OR sale_price IS NULL THEN 'missing_required'
       WHEN NOT coalesce({_int_text('sale_price')} > 10000, false) THEN 'sale_price'
       WHEN NOT coalesce({_int_text('gross_square_feet')} > 0, false) THEN 'gross_square_feet'
       WHEN NOT coalesce({_int_text('land_square_feet')} > 0, false) THEN 'land_square_feet'
       WHEN NOT coalesce(year_built >= 1800 AND year_built <= 2025, false) THEN 'year_built'
  END AS reject_reason
FROM ({_copies('property_sales', _RAW_SALES_COLS)})"""

TAGGED_WEATHER_SQL = f"""
WITH c AS ({_copies('weather_sheet', _RAW_WEATHER_COLS)}),
n AS (SELECT *, CASE WHEN copy_no = 1 THEN row_number() OVER (
        ORDER BY copy_no, location ASC NULLS FIRST, new_york1 ASC NULLS FIRST,
                 new_york2 ASC NULLS FIRST, new_york3 ASC NULLS FIRST) END AS pos FROM c),
v AS (SELECT *, {_num_text('new_york1', 'FLOAT')} AS hi, {_num_text('new_york2', 'FLOAT')} AS lo,
             {_num_text('new_york3', 'FLOAT')} AS mid FROM n)
SELECT {', '.join(_RAW_WEATHER_COLS)},
  CASE WHEN copy_no > 1 THEN 'duplicate'
       WHEN pos <= 9 THEN 'skipped'
       WHEN NOT coalesce(regexp_matches(location, '{ISO_DAY_TEXT}')
                         AND try_strptime(location, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) THEN 'bad_date'
       WHEN NOT coalesce(hi > 0 AND hi < 50 AND lo > -20 AND lo < 50 AND mid > -20 AND mid < 50
                         AND lo <= hi AND mid >= lo AND mid <= hi, false) THEN 'temperature'
  END AS reject_reason
FROM v"""

REJECTED_LISTINGS_SQL = f"SELECT * FROM ({TAGGED_LISTINGS_SQL}) WHERE reject_reason IS NOT NULL"
REJECTED_SALES_SQL = f"SELECT * FROM ({TAGGED_SALES_SQL}) WHERE reject_reason IS NOT NULL"
REJECTED_WEATHER_ROWS_SQL = f"SELECT * FROM ({TAGGED_WEATHER_SQL}) WHERE reject_reason IS NOT NULL"

CLEANING_SUMMARY_SQL = f"""
SELECT 'listings' AS table_name, coalesce(reject_reason, 'kept') AS outcome, count(*) AS row_count
FROM ({TAGGED_LISTINGS_SQL}) GROUP BY 1, 2
UNION ALL
SELECT 'property_sales', coalesce(reject_reason, 'kept'), count(*) FROM ({TAGGED_SALES_SQL}) GROUP BY 1, 2
UNION ALL
SELECT 'weather_sheet', coalesce(reject_reason, 'kept'), count(*) FROM ({TAGGED_WEATHER_SQL}) GROUP BY 1, 2"""

LATEST_LISTING_SNAPSHOT_SQL = _with("""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST) AS rn
  FROM silver_listings) WHERE rn = 1""")

STREAM_BOROUGH_PRICES_SQL = _with(f"""
SELECT borough_name, count(*) AS sales_count, {_round2('avg(sale_price)')} AS avg_property_price
FROM silver_sales GROUP BY borough_name""")

_SILVER_SALES_COLS = ("borough", "neighborhood", "building_class_category", "tax_class_at_present", "block", "lot",
                      "building_class_at_present", "address", "apartment_number", "zip_code",
                      "residential_units", "commercial_units", "total_units", "land_square_feet",
                      "gross_square_feet", "year_built", "tax_class_at_time_of_sale",
                      "building_class_at_time_of_sale", "sale_price", "sale_date", "borough_name")

PUBLISH_MERGE_SCHEMA_SQL = _with(f"""
SELECT * REPLACE (CAST(NULL AS INTEGER) AS zip_code), 'v2' AS note FROM silver_sales""")

PUBLISH_REPLACE_SCHEMA_SQL = _with(f"""
SELECT {', '.join(c for c in _SILVER_SALES_COLS if c != 'zip_code')}, 'v2' AS note FROM silver_sales""")

# CSV landing reads empty text back as NULL.
_LISTING_TEXT = ("name", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "price")
_SALES_TEXT = ("neighborhood", "building_class_category", "tax_class_at_present", "building_class_at_present",
               "address", "apartment_number", "land_square_feet", "gross_square_feet",
               "building_class_at_time_of_sale", "sale_price", "sale_date")

INGEST_LISTINGS_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" if c in _LISTING_TEXT else c for c in _LISTING_COLS) + " FROM listings"

INGEST_PROPERTY_SALES_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c.upper()}" if c in _SALES_TEXT else f"{c} AS {c.upper()}"
    for c in _RAW_SALES_COLS) + " FROM property_sales"

INGEST_WEATHER_WORKBOOKS_SQL = """
SELECT location, new_york1 AS New_York1, new_york2 AS New_York2, new_york3 AS New_York3 FROM weather_sheet"""

AREA_HOST_CONCENTRATION_SQL = _with(f"""
SELECT area_name, neighbourhood_group, sum(n) AS listing_count, count(*) AS host_count,
       max(n) AS top_host_listings, max(n) / sum(n) AS top_host_share
FROM (SELECT {_area('neighbourhood')} AS area_name, neighbourhood_group, host_id, count(*) AS n
      FROM silver_listings WHERE neighbourhood IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2""")

_REFRESH_TABLES = [
    ("bronze", "listings", "SELECT * FROM listings"),
    ("bronze", "property_sales", "SELECT * FROM property_sales"),
    ("bronze", "weather", "SELECT * FROM weather_sheet"),
    ("silver", "listings", CLEAN_LISTINGS_SQL),
    ("silver", "property_sales", CLEAN_PROPERTY_SALES_SQL),
    ("silver", "weather", CLEAN_WEATHER_SQL),
    ("gold", "neighborhood_stats", NEIGHBORHOOD_STATS_SQL),
    ("gold", "property_stats", PROPERTY_STATS_SQL),
    ("gold", "weather_trends", WEATHER_TRENDS_SQL),
    ("gold", "property_revenue", PROPERTY_REVENUE_SQL),
    ("gold", "high_demand_neighborhoods", HIGH_DEMAND_NEIGHBORHOODS_SQL),
    ("gold", "rental_yield", RENTAL_YIELD_BY_AREA_SQL),
    ("gold", "seasonal_trends", SEASONAL_TRENDS_SQL),
    ("gold", "investment_opportunities", INVESTMENT_OPPORTUNITIES_SQL),
    ("gold", "top_properties", TOP_PROPERTIES_SQL),
    ("gold", "top_listings", TOP_LISTINGS_SQL),
]

# One row per table a full refresh writes, with the rows that table holds.
FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for layer, name, sql in _REFRESH_TABLES)

_YEARLY_CHANGES = f"""yearly_area AS (
  SELECT {_area('neighborhood')} AS area_name, borough_name, CAST(year(sale_date) AS INTEGER) AS sale_year,
         count(*) AS sales_count, avg(sale_price) AS avg_sale_price
  FROM silver_sales WHERE sale_date IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2, 3),
yearly_borough AS (
  SELECT borough_name, CAST(year(sale_date) AS INTEGER) AS sale_year, avg(sale_price) AS avg_sale_price
  FROM silver_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2),
area_change AS (
  SELECT y.area_name, y.borough_name, y.sale_year, y.sales_count,
         (y.avg_sale_price - p.avg_sale_price) / NULLIF(p.avg_sale_price, 0) * 100 AS change_pct
  FROM yearly_area y JOIN yearly_area p
    ON p.area_name = y.area_name AND p.borough_name = y.borough_name AND p.sale_year = y.sale_year - 1),
borough_change AS (
  SELECT y.borough_name, y.sale_year,
         (y.avg_sale_price - p.avg_sale_price) / NULLIF(p.avg_sale_price, 0) * 100 AS change_pct
  FROM yearly_borough y JOIN yearly_borough p ON p.borough_name = y.borough_name AND p.sale_year = y.sale_year - 1)"""

AREA_VS_BOROUGH_PRICE_CHANGE_SQL = _with("""
SELECT a.area_name, a.borough_name, a.sale_year, a.sales_count, a.change_pct AS area_change_pct,
       b.change_pct AS borough_change_pct, a.change_pct - b.change_pct AS difference_pct_points,
       abs(a.change_pct - b.change_pct) > 20 AS diverges
FROM area_change a JOIN borough_change b ON a.borough_name = b.borough_name AND a.sale_year = b.sale_year""",
                                         _YEARLY_CHANGES)

LISTING_REVIEW_VELOCITY_SQL = _with(f"""
SELECT area_name, neighbourhood_group, count(*) AS rescraped_listings,
       avg((last_reviews - first_reviews)
           / ((epoch_us(last_t::TIMESTAMP) - epoch_us(first_t::TIMESTAMP)) / 86400000000.0) * 30)
         AS reviews_per_30_days
FROM (SELECT id, min(last_scraped) AS first_t, max(last_scraped) AS last_t,
             arg_min(number_of_reviews, struct_pack(t := last_scraped, r := number_of_reviews)) AS first_reviews,
             arg_max(number_of_reviews, struct_pack(t := last_scraped, r := number_of_reviews)) AS last_reviews,
             arg_max({_area('neighbourhood')}, struct_pack(t := last_scraped, r := number_of_reviews)) AS area_name,
             arg_max(neighbourhood_group, struct_pack(t := last_scraped, r := number_of_reviews))
               AS neighbourhood_group
      FROM silver_listings WHERE last_scraped IS NOT NULL AND neighbourhood IS NOT NULL GROUP BY id)
WHERE last_t > first_t
GROUP BY 1, 2""")

HOST_PORTFOLIO_RETURNS_SQL = _with(f"""
SELECT host_id, count(*) AS listing_count, sum(CAST(c.price AS DOUBLE) * 365 * 0.7) AS yearly_rent,
       sum(p.avg_sale_price) AS property_value,
       sum(CAST(c.price AS DOUBLE) * 365 * 0.7) / NULLIF(sum(p.avg_sale_price), 0) * 100 AS portfolio_yield
FROM (SELECT id,
             arg_max(struct_pack(host_id := host_id, area := {_area('neighbourhood')},
                                 neighbourhood_group := neighbourhood_group, price := price),
                     struct_pack(known := last_scraped IS NOT NULL, t := last_scraped, p := price)) AS c
      FROM silver_listings WHERE neighbourhood IS NOT NULL GROUP BY id) x,
     LATERAL (SELECT x.c.host_id AS host_id, x.c.area AS area, x.c.neighbourhood_group AS neighbourhood_group,
                     x.c.price AS price) c
JOIN pstats p ON p.area = c.area AND p.borough_name = c.neighbourhood_group
GROUP BY host_id
HAVING count(*) >= 2""")

AREA_SUPPLY_GROWTH_SQL = _with(f"""
SELECT a.area_name, a.neighbourhood_group, a.month, count(*) FILTER (WHERE b.month = a.month) AS new_listings,
       count(*) AS total_listings,
       count(*) FILTER (WHERE b.month = a.month) / NULLIF(count(*) FILTER (WHERE b.month < a.month), 0) * 100 AS growth_pct
FROM (SELECT DISTINCT area_name, neighbourhood_group, month FROM appeared) a
JOIN appeared b ON b.area_name IS NOT DISTINCT FROM a.area_name
  AND b.neighbourhood_group = a.neighbourhood_group AND b.month <= a.month
GROUP BY 1, 2, 3""".replace("appeared", f"""(
  SELECT {_area('neighbourhood')} AS area_name, neighbourhood_group, id,
         CAST(date_trunc('month', min(last_scraped)) AS DATE) AS month
  FROM silver_listings WHERE last_scraped IS NOT NULL GROUP BY 1, 2, 3)"""))

LISTING_HISTORY_SQL = _with("""
SELECT id, CAST(version AS INTEGER) AS version, t.price AS price, t.minimum_nights AS minimum_nights,
       t.availability_365 AS availability_365, min(last_scraped) AS valid_from,
       lead(min(last_scraped)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM (SELECT *, sum(CASE WHEN t IS NOT DISTINCT FROM earlier THEN 0 ELSE 1 END)
                OVER (PARTITION BY id ORDER BY last_scraped) AS version
      FROM (SELECT *, lag(t) OVER (PARTITION BY id ORDER BY last_scraped) AS earlier
            FROM (SELECT id, last_scraped, max(struct_pack(price := price, minimum_nights := minimum_nights,
                                                           availability_365 := availability_365)) AS t
                  FROM silver_listings WHERE last_scraped IS NOT NULL GROUP BY 1, 2)))
GROUP BY id, version, t""")

RESALE_GAINS_SQL = _with(f"""
SELECT s.borough_name, s.address, b.day AS bought_date, s.day AS sold_date, CAST(s.day - b.day AS INTEGER) AS days_held,
       b.price AS bought_price, s.price AS sold_price, (s.price / b.price - 1) * 100 AS gain_pct,
       CASE WHEN s.day - b.day >= 365 THEN (pow(s.price / b.price, 365 / (s.day - b.day)) - 1) * 100 END AS yearly_gain_pct
FROM days s ASOF JOIN days b ON b.borough_name = s.borough_name AND b.address = s.address AND s.day > b.day
""".replace("days s", "(days) s").replace("days b", "(days) b").replace("(days)", f"""(
  SELECT borough_name, {_area('address')} AS address, sale_date AS day, max(sale_price) AS price
  FROM silver_sales WHERE sale_date IS NOT NULL AND trim(address) <> '' GROUP BY 1, 2, 3)"""))

COMPARABLE_SALE_VALUES_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS row_id, address, {_area('neighborhood')} AS area_name, borough_name,
             {_area('building_class_category')} AS category, sale_date, sale_price, gross_square_feet
           FROM ({SILVER_SALES_SQL}) WHERE sale_date IS NOT NULL AND neighborhood IS NOT NULL),
v AS (SELECT a.row_id, count(*) AS n, CAST(sum(b.sale_price) AS DOUBLE) / sum(b.gross_square_feet) AS per_foot
      FROM s a JOIN s b ON a.borough_name = b.borough_name AND a.area_name = b.area_name
        AND a.category IS NOT DISTINCT FROM b.category
        AND b.sale_date < a.sale_date AND date_diff('day', b.sale_date, a.sale_date) <= 365
      GROUP BY a.row_id)
SELECT address, area_name, borough_name, category, sale_date, sale_price, coalesce(n, 0) AS comparable_count,
  gross_square_feet * per_foot AS estimated_value,
  (sale_price - gross_square_feet * per_foot) / (gross_square_feet * per_foot) * 100 AS value_gap_pct
FROM s LEFT JOIN v ON s.row_id = v.row_id
"""

SALES_TOTALS_BY_LEVEL_SQL = f"""
WITH s AS (SELECT borough_name, {_area('neighborhood')} AS area_name, {_area('building_class_category')} AS category,
             year(sale_date) AS sale_year, sale_price FROM ({SILVER_SALES_SQL}))
SELECT CASE WHEN grouping(area_name) = 0 THEN 'area' WHEN grouping(borough_name) = 0 THEN 'borough' ELSE 'city' END AS place_level,
  borough_name, area_name, grouping(category) = 0 AS by_category, category, grouping(sale_year) = 0 AS by_year, sale_year,
  count(*) AS sales_count, CAST(sum(sale_price) AS BIGINT) AS total_sale_price, avg(sale_price) AS avg_sale_price
FROM s GROUP BY ROLLUP (borough_name, area_name), CUBE (category), CUBE (sale_year)
"""

SALES_LAST_KNOWN_WEATHER_SQL = f"""
WITH w AS (SELECT date, avg(mean_temperature) AS mean_temperature FROM ({SILVER_WEATHER_SQL}) GROUP BY date)
SELECT address, borough_name, sale_date, sale_price, date AS weather_date,
  CAST(date_diff('day', date, sale_date) AS INTEGER) AS days_old, mean_temperature
FROM (SELECT * FROM ({SILVER_SALES_SQL}) WHERE sale_date IS NOT NULL) s ASOF LEFT JOIN w ON s.sale_date >= w.date
"""
