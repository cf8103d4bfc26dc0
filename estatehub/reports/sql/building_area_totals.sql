SELECT
    bygg_id,
    exact_sum(physical) AS total_area,
    exact_sum(rented) AS rented_area,
    coalesce(exact_sum(vacant), 0) AS vacant_area,
    coalesce(exact_sum(price), 0) AS vacant_market_price
FROM lettable_areas WHERE bygg_id IS NOT NULL GROUP BY bygg_id
