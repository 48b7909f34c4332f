-- uses: cleaned_lots, profile_duplicate_keys
WITH texts AS (
    SELECT *, trim(source.unitsres, ' ') AS homes, trim(source.bldgarea, ' ') AS area,
           trim(source.yearbuilt, ' ') AS built
    FROM cleaned_lots
)
SELECT count(*) AS record_count, count(*) - count(bbl) AS unusable_bbls,
       (SELECT count(*) FROM profile_duplicate_keys WHERE dataset = 'lots') AS repeated_bbls,
       count(*) - count(homes) AS unitsres_null,
       count(*) FILTER (homes = '') AS unitsres_empty,
       count(*) FILTER (regexp_full_match(homes, '0+')) AS unitsres_zero,
       count(*) FILTER (NOT regexp_full_match(homes, '\d*|\d{1,3}(,\d{3})+')) AS unitsres_invalid,
       count(*) FILTER (regexp_full_match(homes, '\d{1,3}(,\d{3})+')) AS unitsres_comma_formatted,
       count(*) - count(area) AS bldgarea_null,
       count(*) FILTER (area = '') AS bldgarea_empty,
       count(*) FILTER (regexp_full_match(area, '0+')) AS bldgarea_zero,
       count(*) FILTER (NOT regexp_full_match(area, '\d*|\d{1,3}(,\d{3})+')) AS bldgarea_invalid,
       count(*) - count(built) AS yearbuilt_null,
       count(*) FILTER (built = '') AS yearbuilt_empty,
       count(*) FILTER (regexp_full_match(built, '0+')) AS yearbuilt_zero,
       count(*) FILTER (NOT regexp_full_match(built, '0?|\d{4}')) AS yearbuilt_invalid,
       min(yearbuilt) AS earliest_year, max(yearbuilt) AS latest_year, max(bldgarea) AS max_bldgarea,
       count(*) FILTER (bldgarea > 1000000) AS bldgarea_above_million
FROM texts
