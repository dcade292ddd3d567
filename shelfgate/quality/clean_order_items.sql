SELECT * REPLACE (list_price::DOUBLE AS list_price, discount::DOUBLE AS discount),
    count(*) OVER () = (
        SELECT count(*) FROM cleaned_lines
        WHERE COLUMNS('_id') IS NOT NULL AND quantity > 0 AND coalesce(list_price > 0, true)
    ) AS published
FROM cleaned_lines
