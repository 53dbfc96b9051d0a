-- Every raw row, repeats included (DuckDB dialect).
SELECT ad_id, list_id, list_time, account_id, subject, category, region_v2, area_v2, ward, price, rooms, has_video, special_display FROM raw_ads
