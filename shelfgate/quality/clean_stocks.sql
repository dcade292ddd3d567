SELECT *, (SELECT count(*) FROM accepted_stocks) = count(*) OVER () AS published FROM typed_stocks
