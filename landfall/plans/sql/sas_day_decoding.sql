-- uses: fact
SELECT cicid, strftime(arrdate, '%Y-%m-%d') AS arrival_text, strftime(depdate, '%Y-%m-%d') AS departure_text
FROM fact
