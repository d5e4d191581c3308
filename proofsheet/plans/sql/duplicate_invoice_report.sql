-- Invoice lines delivered more than once, and whether the copies differ
-- in any column other than fetched_at (nulls equal to each other).
SELECT invoice_item_number, count(*) AS copies, count(DISTINCT fetched_at) AS fetches,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT row(date, store_number, store_name, address, city, zip_code, store_location, county_number, county, category, category_name, vendor_number, vendor_name, item_number, item_description, pack, bottle_volume_ml, state_bottle_cost, state_bottle_retail, bottles_sold, sale_dollars, volume_sold_liters, volume_sold_gallons)) > 1 AS changed
FROM liquor_sales
GROUP BY invoice_item_number
HAVING count(*) >= 2
