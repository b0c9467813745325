-- An expression: the standard normal probability above z_score, by Simpson's rule; 0 below 1e-300.
list_transform(
    [exp(-z_score * z_score / 2) / sqrt(2 * pi()) / (300 * (abs(z_score) + 4)) * list_sum([
        if(i IN (0, 4000), 1, 2 + 2 * (i % 2))
            * exp(-(abs(z_score) + i / (200 * (abs(z_score) + 4))) * i / (100 * (abs(z_score) + 4)))
        FOR i IN range(4001)])],
    lambda beyond: CASE WHEN z_score < 0 THEN 1 - beyond WHEN beyond < 1e-300 THEN 0 ELSE beyond END)[1]
