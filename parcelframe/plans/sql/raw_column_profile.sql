-- Per raw column: rows, NULLs, NaNs, 'nan' text, blank text, distinct values (DuckDB dialect).
SELECT 'ad_id' AS column_name, count(*) AS total_rows, count(*) - count(ad_id) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT ad_id) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'list_id' AS column_name, count(*) AS total_rows, count(*) - count(list_id) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(list_id, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(list_id, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT list_id) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'list_time' AS column_name, count(*) AS total_rows, count(*) - count(list_time) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT list_time) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'date' AS column_name, count(*) AS total_rows, count(*) - count(date) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(date, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(date, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT date) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'account_id' AS column_name, count(*) AS total_rows, count(*) - count(account_id) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(account_id, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(account_id, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT account_id) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'account_oid' AS column_name, count(*) AS total_rows, count(*) - count(account_oid) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(account_oid, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(account_oid, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT account_oid) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'account_name' AS column_name, count(*) AS total_rows, count(*) - count(account_name) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(account_name, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(account_name, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT account_name) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'state' AS column_name, count(*) AS total_rows, count(*) - count(state) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(state, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT state) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'subject' AS column_name, count(*) AS total_rows, count(*) - count(subject) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(subject, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(subject, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT subject) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'body' AS column_name, count(*) AS total_rows, count(*) - count(body) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(body, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(body, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT body) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'category' AS column_name, count(*) AS total_rows, count(*) - count(category) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT category) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'category_name' AS column_name, count(*) AS total_rows, count(*) - count(category_name) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(category_name, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(category_name, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT category_name) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'area' AS column_name, count(*) AS total_rows, count(*) - count(area) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT area) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'area_name' AS column_name, count(*) AS total_rows, count(*) - count(area_name) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(area_name, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(area_name, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT area_name) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'region' AS column_name, count(*) AS total_rows, count(*) - count(region) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT region) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'region_name' AS column_name, count(*) AS total_rows, count(*) - count(region_name) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(region_name, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(region_name, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT region_name) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'company_ad' AS column_name, count(*) AS total_rows, count(*) - count(company_ad) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(company_ad, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(company_ad, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT company_ad) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'type' AS column_name, count(*) AS total_rows, count(*) - count(type) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(type, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT type) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'price' AS column_name, count(*) AS total_rows, count(*) - count(price) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT price) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'price_string' AS column_name, count(*) AS total_rows, count(*) - count(price_string) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(price_string, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(price_string, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT price_string) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'number_of_images' AS column_name, count(*) AS total_rows, count(*) - count(number_of_images) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(number_of_images, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(number_of_images, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT number_of_images) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'rooms' AS column_name, count(*) AS total_rows, count(*) - count(rooms) AS nulls, count(*) FILTER (WHERE rooms::VARCHAR IN ('nan', '-nan')) AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT CASE WHEN rooms::VARCHAR IN ('nan', '-nan') THEN 'NaN' WHEN rooms = 0 THEN '0' ELSE rooms::VARCHAR END) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'property_legal_document' AS column_name, count(*) AS total_rows, count(*) - count(property_legal_document) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(property_legal_document, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(property_legal_document, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT property_legal_document) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'size' AS column_name, count(*) AS total_rows, count(*) - count(size) AS nulls, count(*) FILTER (WHERE size::VARCHAR IN ('nan', '-nan')) AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT CASE WHEN size::VARCHAR IN ('nan', '-nan') THEN 'NaN' WHEN size = 0 THEN '0' ELSE size::VARCHAR END) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'region_v2' AS column_name, count(*) AS total_rows, count(*) - count(region_v2) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT region_v2) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'area_v2' AS column_name, count(*) AS total_rows, count(*) - count(area_v2) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT area_v2) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'ward' AS column_name, count(*) AS total_rows, count(*) - count(ward) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT ward) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'ward_name' AS column_name, count(*) AS total_rows, count(*) - count(ward_name) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(ward_name, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(ward_name, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT ward_name) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'direction' AS column_name, count(*) AS total_rows, count(*) - count(direction) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(direction, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(direction, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT direction) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'toilets' AS column_name, count(*) AS total_rows, count(*) - count(toilets) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(toilets, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(toilets, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT toilets) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'floors' AS column_name, count(*) AS total_rows, count(*) - count(floors) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(floors, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(floors, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT floors) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'price_million_per_m2' AS column_name, count(*) AS total_rows, count(*) - count(price_million_per_m2) AS nulls, count(*) FILTER (WHERE price_million_per_m2::VARCHAR IN ('nan', '-nan')) AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT CASE WHEN price_million_per_m2::VARCHAR IN ('nan', '-nan') THEN 'NaN' WHEN price_million_per_m2 = 0 THEN '0' ELSE price_million_per_m2::VARCHAR END) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'house_type' AS column_name, count(*) AS total_rows, count(*) - count(house_type) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(house_type, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(house_type, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT house_type) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'furnishing_sell' AS column_name, count(*) AS total_rows, count(*) - count(furnishing_sell) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(furnishing_sell, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(furnishing_sell, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT furnishing_sell) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'width' AS column_name, count(*) AS total_rows, count(*) - count(width) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(width, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(width, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT width) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'length' AS column_name, count(*) AS total_rows, count(*) - count(length) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(length, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(length, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT length) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'contain_videos' AS column_name, count(*) AS total_rows, count(*) - count(contain_videos) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(contain_videos, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(contain_videos, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT contain_videos) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'location' AS column_name, count(*) AS total_rows, count(*) - count(location) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(location, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT location) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS total_rows, count(*) - count(longitude) AS nulls, count(*) FILTER (WHERE longitude::VARCHAR IN ('nan', '-nan')) AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT CASE WHEN longitude::VARCHAR IN ('nan', '-nan') THEN 'NaN' WHEN longitude = 0 THEN '0' ELSE longitude::VARCHAR END) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS total_rows, count(*) - count(latitude) AS nulls, count(*) FILTER (WHERE latitude::VARCHAR IN ('nan', '-nan')) AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT CASE WHEN latitude::VARCHAR IN ('nan', '-nan') THEN 'NaN' WHEN latitude = 0 THEN '0' ELSE latitude::VARCHAR END) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'phone_hidden' AS column_name, count(*) AS total_rows, count(*) - count(phone_hidden) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(phone_hidden, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(phone_hidden, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT phone_hidden) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'owner' AS column_name, count(*) AS total_rows, count(*) - count(owner) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(owner, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(owner, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT owner) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'street_number' AS column_name, count(*) AS total_rows, count(*) - count(street_number) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(street_number, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(street_number, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT street_number) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'street_name' AS column_name, count(*) AS total_rows, count(*) - count(street_name) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(street_name, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(street_name, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT street_name) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'streetnumber_display' AS column_name, count(*) AS total_rows, count(*) - count(streetnumber_display) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(streetnumber_display, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(streetnumber_display, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT streetnumber_display) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'living_size' AS column_name, count(*) AS total_rows, count(*) - count(living_size) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(living_size, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(living_size, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT living_size) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'detail_address' AS column_name, count(*) AS total_rows, count(*) - count(detail_address) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(detail_address, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(detail_address, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT detail_address) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'has_video' AS column_name, count(*) AS total_rows, count(*) - count(has_video) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT has_video) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'special_display' AS column_name, count(*) AS total_rows, count(*) - count(special_display) AS nulls, 0 AS nans, 0 AS nan_text, 0 AS blank_text, count(DISTINCT special_display) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'apartment_type' AS column_name, count(*) AS total_rows, count(*) - count(apartment_type) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(apartment_type, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(apartment_type, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT apartment_type) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'property_status' AS column_name, count(*) AS total_rows, count(*) - count(property_status) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(property_status, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(property_status, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT property_status) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'company_logo' AS column_name, count(*) AS total_rows, count(*) - count(company_logo) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(company_logo, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(company_logo, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT company_logo) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'land_type' AS column_name, count(*) AS total_rows, count(*) - count(land_type) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(land_type, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(land_type, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT land_type) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'projectid' AS column_name, count(*) AS total_rows, count(*) - count(projectid) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(projectid, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(projectid, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT projectid) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'project_oid' AS column_name, count(*) AS total_rows, count(*) - count(project_oid) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(project_oid, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(project_oid, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT project_oid) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'block' AS column_name, count(*) AS total_rows, count(*) - count(block) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(block, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(block, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT block) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'floornumber' AS column_name, count(*) AS total_rows, count(*) - count(floornumber) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(floornumber, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(floornumber, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT floornumber) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'balconydirection' AS column_name, count(*) AS total_rows, count(*) - count(balconydirection) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(balconydirection, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(balconydirection, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT balconydirection) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'unitnumber' AS column_name, count(*) AS total_rows, count(*) - count(unitnumber) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(unitnumber, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(unitnumber, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT unitnumber) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'projectimages' AS column_name, count(*) AS total_rows, count(*) - count(projectimages) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(projectimages, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(projectimages, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT projectimages) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'address' AS column_name, count(*) AS total_rows, count(*) - count(address) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(address, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT address) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'unitnumber_display' AS column_name, count(*) AS total_rows, count(*) - count(unitnumber_display) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(unitnumber_display, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(unitnumber_display, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT unitnumber_display) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'apartment_feature' AS column_name, count(*) AS total_rows, count(*) - count(apartment_feature) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(apartment_feature, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(apartment_feature, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT apartment_feature) AS distinct_values FROM raw_ads
UNION ALL
SELECT 'commercial_type' AS column_name, count(*) AS total_rows, count(*) - count(commercial_type) AS nulls, 0 AS nans, count(*) FILTER (WHERE lower(regexp_replace(commercial_type, '^\s+|\s+$', '', 'g')) = 'nan') AS nan_text, count(*) FILTER (WHERE regexp_replace(commercial_type, '^\s+|\s+$', '', 'g') = '') AS blank_text, count(DISTINCT commercial_type) AS distinct_values FROM raw_ads
