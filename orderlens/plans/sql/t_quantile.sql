-- An expression: the 0.975 quantile of Student's t for the column "degrees". With t = sqrt(degrees) * tan(angle),
-- the angle's density is a power of its cosine. Simpson's rule integrates it, and Newton's method inverts that.
sqrt(degrees) * tan(list_reduce(
    [0.0::DOUBLE FOR pass IN range(12)],
    lambda angle, unused: angle + (
        0.95 * sqrt(pi()) / 2 * exp(lgamma(degrees / 2) - lgamma((degrees + 1) / 2))
        - angle / 1200 * list_sum([
            if(i IN (0, 400), 1, 2 + 2 * (i % 2)) * pow(cos(angle * i / 400), degrees - 1) FOR i IN range(401)])
    ) / pow(cos(angle), degrees - 1)))
