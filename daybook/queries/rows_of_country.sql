SELECT *
FROM IDENTIFIER(:table)
WHERE country = :country
