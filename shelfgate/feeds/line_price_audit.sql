SELECT l.product_id,
    count(*) FILTER (price IS NULL) AS unpriced_lines,
    count(*) FILTER (list_price = price) AS equal_lines,
    count(*) FILTER (list_price < price) AS below_lines,
    count(*) FILTER (list_price > price) AS above_lines,
    coalesce(sum(quantity::DECIMAL(20, 0) * (list_price - price)), 0)::DOUBLE AS price_gap
FROM dated_lines l
ASOF LEFT JOIN catalogue_prices p ON l.product_id = p.product_id AND ordered_at >= changed_at
GROUP BY ALL
