"""Reference DuckDB SQL for the housing queries, run over the raw tables.

These statements favour readability over speed; the tests compare the Spark results against them.
"""

from tallyhouse.functions.sql import normalize_label

_RECODED = f"""CASE {normalize_label("sold_as_vacant")} WHEN 'y' THEN 'Yes' WHEN 'n' THEN 'No'
    ELSE sold_as_vacant END"""

_WITH_COPIES = """
WITH filled AS (
    SELECT *, coalesce(property_address, (SELECT min(property_address) FROM housing
                                          WHERE parcel_id = record.parcel_id)) AS address
    FROM housing record
), copies AS (
    SELECT *, min(unique_id) OVER sale AS kept_unique_id, count(*) OVER sale AS group_size,
           string_split(address, ',') AS site, string_split(owner_address, ',') AS home
    FROM filled
    WINDOW sale AS (PARTITION BY parcel_id, address, sale_price, sale_date, legal_reference)
)"""

HOUSING_CLEANING_JOB = f"""{_WITH_COPIES}
SELECT unique_id, parcel_id, sale_price, legal_reference, {_RECODED} AS sold_as_vacant,
       sale_date::DATE AS sale_date_converted, trim(site[1], ' ') AS property_split_address,
       if(len(site) > 1, trim(array_to_string(site[2:], ','), ' '), NULL) AS property_split_city,
       trim(home[-3], ' ') AS owner_split_address, trim(home[-2], ' ') AS owner_split_city,
       trim(home[-1], ' ') AS owner_split_state
FROM copies WHERE unique_id = kept_unique_id"""

FILLED_ADDRESSES = f"""{_WITH_COPIES}
SELECT unique_id, parcel_id, address AS filled_address,
       (SELECT count(DISTINCT property_address) FROM housing WHERE parcel_id = filled.parcel_id)
           AS candidate_addresses
FROM filled WHERE property_address IS NULL"""

VACANT_VALUE_COUNTS = f"""
SELECT sold_as_vacant, {_RECODED} AS recoded, count(sold_as_vacant) AS value_count
FROM housing GROUP BY ALL"""

DUPLICATE_SALE_RECORDS = f"""{_WITH_COPIES}
SELECT unique_id, kept_unique_id, group_size FROM copies WHERE unique_id <> kept_unique_id"""

CITY_PRICE_TREND = f"""
WITH years AS (
    SELECT upper(property_split_city) AS city, year(sale_date_converted)::INT AS sale_year,
           count(*) AS sale_count, median(sale_price) AS median_price
    FROM ({HOUSING_CLEANING_JOB})
    WHERE sale_date_converted IS NOT NULL AND sale_price > 0 AND property_split_city <> ''
    GROUP BY ALL
)
SELECT *, median_price / (SELECT median_price FROM years
                          WHERE city = y.city AND sale_year = y.sale_year - 1) AS price_ratio
FROM years y"""

REPEAT_SALE_TREND = f"""
WITH sales AS ({HOUSING_CLEANING_JOB}), prices AS (
    SELECT parcel_id, sale_date_converted AS sold, max(sale_price) AS price
    FROM sales ANTI JOIN (
        SELECT legal_reference FROM sales WHERE trim(legal_reference, ' ') <> ''
        GROUP BY 1 HAVING count(DISTINCT parcel_id) > 1) USING (legal_reference)
    WHERE sale_price > 0 AND parcel_id IS NOT NULL AND sold IS NOT NULL GROUP BY ALL
), market AS (FROM prices WHERE price > 1000), growth AS (
    SELECT year(b.sold)::INT AS resale_year, count(*) AS resales,
           median(100 * (pow(b.price / a.price, 365 / (b.sold - a.sold)) - 1)) AS median_growth_pct
    FROM market b ASOF JOIN market a ON b.parcel_id = a.parcel_id AND b.sold > a.sold
    WHERE b.sold - a.sold >= 365 GROUP BY ALL
), nominal AS (
    SELECT year(sold)::INT AS resale_year, count(*) AS n FROM prices WHERE price <= 1000 GROUP BY 1
)
SELECT resale_year, coalesce(resales, 0) AS resales, median_growth_pct,
       coalesce(n, 0) AS nominal_sales
FROM growth FULL JOIN nominal USING (resale_year)"""

LINKED_PARCEL_GROUPS = """
WITH RECURSIVE deeds AS (
    SELECT DISTINCT parcel_id, legal_reference FROM housing
    WHERE parcel_id IS NOT NULL AND trim(legal_reference, ' ') <> ''
), reach AS (
    SELECT parcel_id, parcel_id AS origin FROM housing WHERE parcel_id IS NOT NULL
    UNION
    SELECT there.parcel_id, origin
    FROM reach JOIN deeds here USING (parcel_id) JOIN deeds there USING (legal_reference)
    WHERE origin < there.parcel_id
)
SELECT *, count(*) OVER (PARTITION BY group_parcel_id) AS group_size
FROM (SELECT parcel_id, min(origin) AS group_parcel_id FROM reach GROUP BY ALL)"""
