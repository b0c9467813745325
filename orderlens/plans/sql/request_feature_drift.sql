WITH baseline AS MATERIALIZED (SELECT * FROM $feature_values),
scales AS (
    SELECT feature, sorted[1] AS lowest, sorted[-1] AS highest,
           list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM baseline GROUP BY feature)),
binned AS (
    SELECT request_date, feature, len(cuts) + 1 AS bins, count(*) AS size,
           count(*) FILTER (value < lowest OR value > highest) AS outside,
           histogram(len([cut FOR cut IN cuts IF cut < value])) AS counts
    FROM (SELECT NULL AS request_date, feature, value FROM baseline
          UNION ALL
          SELECT received_at::DATE, unnest($feature_names), unnest(x) FROM $checked_requests WHERE error IS NULL)
    JOIN scales USING (feature) GROUP BY 1, 2, 3),
shares AS (
    SELECT *, (ifnull(counts[bin], 0) + 0.5) / (size + 0.5 * bins) AS share
    FROM (SELECT *, unnest(range(bins)) AS bin FROM binned))
SELECT a.request_date, feature, a.size AS request_count, a.outside AS out_of_range_count,
       sum((a.share - e.share) * ln(a.share / e.share)) AS stability_index
FROM shares a JOIN shares e USING (feature, bin)
WHERE a.request_date IS NOT NULL AND e.request_date IS NULL
GROUP BY 1, 2, 3, 4
