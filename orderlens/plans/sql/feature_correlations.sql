WITH cells AS (
    SELECT row_no, unnest(range(10)) AS place, unnest([is_low_rating::DOUBLE] || $feature_vector) AS value
    FROM (SELECT *, row_number() OVER () AS row_no FROM $order_features)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY place ORDER BY value) + count(*) OVER (PARTITION BY place, value) / 2 AS midrank
    FROM cells),
measured AS (
    SELECT a.place AS place_a, b.place AS place_b, count(*) AS row_count,
           nullif(corr(a.value, b.value), 'NaN') AS pearson, nullif(corr(a.midrank, b.midrank), 'NaN') AS spearman
    FROM ranked a JOIN ranked b USING (row_no) GROUP BY ALL),
names AS (SELECT unnest(range(10)) AS place, unnest(['is_low_rating'] || $feature_names) AS name)
SELECT a.name AS column_a, b.name AS column_b, ifnull(row_count, 0) AS row_count, pearson, spearman
FROM names a JOIN names b ON a.place < b.place LEFT JOIN measured ON place_a = a.place AND place_b = b.place
